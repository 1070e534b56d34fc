"""Places of rows in groups too large for one task."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tollgate.session import Scratch


def numbered(rows: DataFrame, group: str, order: list[str], work: Scratch, name: str) -> DataFrame:
    """``rows`` with their ``place`` within ``group`` (from 0, by ``order``) and the ``size`` of the group.

    The rows are sorted in ranges, which a large group may cross.  Only one figure per
    range and group is added up over the ranges.  ``group`` is a column without NULLs.
    """
    ranges = int(work.spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = rows.repartitionByRange(ranges, group, *order).sortWithinPartitions(group, *order)
    ranged = work.keep(ranged.withColumn("serial", F.monotonically_increasing_id()), f"{name}-sorted").withColumn("range", F.shiftright("serial", 33))
    parts = ranged.groupBy(group, "range").agg(F.min("serial").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy(group)
    starts = parts.select(
        group, "range", (F.sum("n").over(whole.orderBy("range")) - F.col("n") - F.col("first")).alias("shift"), F.sum("n").over(whole).alias("size"))
    return ranged.join(work.keep(starts, f"{name}-starts"), [group, "range"]).withColumn("place", F.col("serial") + F.col("shift")).drop("range", "serial", "shift")
