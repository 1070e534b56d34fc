"""Landed export lines: parse them into typed records.

Input is one row per physical line, either the landed-lines table
``(line_id, path, line_no, line)`` or the text files of a landing folder.
Parsing is JVM-side (see ``tollgate.functions.linecodec``) and map-only, so it
scales with the number of file splits and never shuffles.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.schema import LANDING_LINE_SCHEMA, RECORD_COLUMNS
from tollgate.sources.textfiles import parse_lines, read_delimited, read_lines

PARSED_COLUMNS = ["line_id", "malformed", *RECORD_COLUMNS, "raw"]


def read_landing_lines(spark: SparkSession, path: str) -> DataFrame:
    """The landed-lines table at ``path`` with its declared schema."""
    return spark.read.schema(LANDING_LINE_SCHEMA).parquet(path)


def parse_landing(lines: DataFrame, sep: str = ",") -> DataFrame:
    """One row per non-empty landed line: ``line_id``, ``malformed``, the ten typed
    columns (all NULL when malformed) and ``raw``, the line after dropping one
    byte-order mark and one trailing carriage return.  Repeated lines stay
    separate rows."""
    if "line_id" not in lines.columns:
        lines = lines.withColumn("line_id", F.lit(None).cast("bigint"))
    return parse_lines(lines.select("line_id", "line"), sep).select(*PARSED_COLUMNS)


def read_landing_folder(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Parse every file under a landing folder, all parts included."""
    return parse_landing(read_lines(spark, path).drop("path"), sep)


def read_extract(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """The rows that the extract job landed, in the columns of ``parse_landing``.

    Every value comes back as it was, texts with line feeds included; none is malformed.
    """
    records = read_delimited(spark, path, sep=sep)
    return records.select(
        F.lit(None).cast("bigint").alias("line_id"), F.lit(False).alias("malformed"), *RECORD_COLUMNS, F.lit(None).cast("string").alias("raw"))
