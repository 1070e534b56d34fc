"""Headerless delimited text: the landing format, also used by the text quarantines.

Writing goes through Spark's CSV writer, tuned so that the bytes follow the
landing format exactly (no trimming, quoted empty strings, doubled quotes).
Files written that way are read back with Spark's CSV reader; landed files of other
origin, which may hold malformed lines, go through the text reader and the line parser.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tollgate.functions.linecodec import parse_into, plain_double, strip_line
from tollgate.schema import RECORD_SCHEMA
from tollgate.session import ROWS_PER_FILE, computed_once

WRITE_OPTIONS = {
    "header": "false",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}

# Stands for a quoted empty field while reading, to keep it apart from NULL.
EMPTY_MARK = "\ufdd0"


def write_delimited(
    df: DataFrame,
    path: str,
    sep: str = ",",
    n_files: int | None = None,
    mode: str = "errorifexists",
) -> None:
    """Write ``df`` as headerless delimited text.

    ``n_files`` fixes the number of writer files with a round-robin shuffle, so each
    file gets a share of the rows; without it every input partition writes its own files,
    of a limited length.
    ``mode`` is Spark's save mode; the default fails on an existing target.
    """
    plain = df.select(*(plain_double(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.DoubleType) else f.name for f in df.schema))
    out = plain.repartition(n_files).write if n_files else plain.write.option("maxRecordsPerFile", ROWS_PER_FILE)
    out.mode(mode).options(**WRITE_OPTIONS).option("sep", sep).csv(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every physical line of every file under ``path``, with its file path."""
    return (
        spark.read.option("recursiveFileLookup", "true")
        .option("lineSep", "\n")
        .text(path)
        .select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("line"))
    )


def parse_lines(lines: DataFrame, sep: str = ",", schema: T.StructType = RECORD_SCHEMA, line_col: str = "line") -> DataFrame:
    """Parse text lines into ``malformed``, the typed schema columns and ``raw``.

    One leading byte-order mark and one trailing carriage return are dropped first;
    lines that are then empty are skipped.  Other columns of ``lines`` are kept.
    """
    keep = [c for c in lines.columns if c != line_col]
    stripped = lines.select(*keep, strip_line(F.col(line_col)).alias("raw")).filter(F.col("raw") != "")
    parsed = parse_into(stripped, "raw", sep, schema)
    return computed_once(parsed.select(*keep, "malformed", *[f.name for f in schema.fields], "raw"))


def read_delimited(spark: SparkSession, path: str | list[str], schema: T.StructType = RECORD_SCHEMA, sep: str = ",") -> DataFrame:
    """Read back what ``write_delimited`` wrote under ``path``, line feeds in fields included.

    Text that does not fit the schema raises an error; no row is dropped.  A file is
    read by one task, so the writers should leave many files of a limited length.
    """
    reader = spark.read.schema(schema).options(**WRITE_OPTIONS).options(
        sep=sep, emptyValue=EMPTY_MARK, multiLine="true", mode="FAILFAST", recursiveFileLookup="true")
    texts = {f.name for f in schema.fields if isinstance(f.dataType, T.StringType)}
    return reader.csv(path).select(
        *(F.when(F.col(f.name) == EMPTY_MARK, "").otherwise(F.col(f.name)).alias(f.name) if f.name in texts else f.name for f in schema.fields))
