"""Plain zone sinks: create a dataset (failing on an existing target) or append to it.

These are the building blocks the zones use, exposed for direct use: a text
quarantine, an Avro dataset and a Parquet dataset, each read back from storage.
"""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tollgate.schema import RECORD_COLUMNS, RECORD_SCHEMA
from tollgate.session import avro_format
from tollgate.sources import fs
from tollgate.sources.textfiles import read_delimited, write_delimited


class TargetNotEmptyError(RuntimeError):
    """The target folder already holds data."""


def write_text_quarantine(spark: SparkSession, df: DataFrame, path: str) -> None:
    """Headerless comma-separated text into a new or empty folder.

    A folder that already holds data makes the write fail and stays untouched; an
    existing empty folder receives the files without being removed first.
    """
    if fs.holds_data(spark, path):
        raise TargetNotEmptyError(f"{path} already holds data")
    mode = "append" if fs.exists(spark, path) else "errorifexists"
    write_delimited(df.select(*RECORD_COLUMNS), path, mode=mode)


def read_text_quarantine(spark: SparkSession, path: str) -> DataFrame:
    return read_delimited(spark, path, RECORD_SCHEMA)


def create_dataset(spark: SparkSession, df: DataFrame, path: str, fmt: str) -> None:
    """Create an Avro or Parquet dataset; fails if ``path`` exists.

    An empty input still yields a readable dataset carrying the schema.
    """
    writer = df.write.mode("errorifexists")
    if fmt == "avro":
        writer.format(avro_format(spark)).save(path)
    else:
        writer.parquet(path)


def append_dataset(spark: SparkSession, df: DataFrame, path: str, fmt: str, batch_id: str) -> int:
    """Append ``df`` once per ``batch_id`` and return the rows written.

    The rows go to ``<path>/batch=<batch_id>``; repeating a batch id rewrites that
    folder instead of adding the rows again.  A failed write raises.
    """
    obs = Observation(f"append_{batch_id}_{id(df)}")
    target = f"{path}/batch={batch_id}"
    out = df.observe(obs, F.count(F.lit(1)).alias("n")).write.mode("overwrite")
    if fmt == "avro":
        out.format(avro_format(spark)).save(target)
    else:
        out.parquet(target)
    return int(obs.get["n"])


def read_dataset(spark: SparkSession, path: str, fmt: str, schema=RECORD_SCHEMA) -> DataFrame:
    """Read a dataset afresh from storage, every sub-folder included."""
    if not fs.exists(spark, path):
        return spark.createDataFrame([], schema)
    reader = spark.read.schema(schema).option("recursiveFileLookup", "true")
    if fmt == "avro":
        return reader.format(avro_format(spark)).load(path)
    return reader.parquet(path)
