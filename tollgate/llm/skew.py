"""Joins on keys of which a few may hold most rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_by_frequency(rows: DataFrame, totals: DataFrame, key: str) -> DataFrame:
    """The inner join of ``rows`` with ``totals``, which has one row per key and its ``copies`` in ``rows``.

    Keys with more than a partition's fair share of all copies are fewer than there are
    partitions, so their totals are broadcast and their rows stay where they are.  The others are
    joined by the key.  ``rows`` should be stored, as it is read twice.
    """
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    share = (totals.agg(F.sum("copies")).first()[0] or 0) // partitions
    frequent = F.broadcast(totals.filter(F.col("copies") > share))
    rest = rows.join(frequent.select(key), key, "left_anti").join(totals.filter(F.col("copies") <= share), key)
    return rows.join(frequent, key).unionByName(rest)
