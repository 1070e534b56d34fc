"""Jobs over the metrics topics, read from the earliest offset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.operators import metric_analysis as ma
from tollgate.schema import TOPIC_RECORD_SCHEMA, table_path
from tollgate.sources.messages import decode_records

METRIC_TOPICS = ["test", "kafkatopic1"]


def topic_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All metrics records in the broker's record layout (key and value as bytes)."""
    return spark.read.schema(TOPIC_RECORD_SCHEMA).parquet(table_path(tables_dir, "metric_log"))


def metrics_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of both topics with key and value decoded as text."""
    return decode_records(topic_records(spark, tables_dir).filter(F.col("topic").isin(METRIC_TOPICS)))


def metrics_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each topic record turned back into its job and two counts, NULL when unparsed."""
    return ma.parse_records(decode_records(topic_records(spark, tables_dir)))


def metrics_redeliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records repeating an earlier delivery within ten seconds, with the original offset."""
    return ma.redeliveries(topic_records(spark, tables_dir))


def metrics_latest_per_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most recent parsed message of each job by producer time."""
    return ma.latest_per_job(metrics_parse(spark, tables_dir))


def metrics_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic and UTC day: records, parsed, redeliveries and summed counts."""
    return ma.daily(ma.parse_and_flag(topic_records(spark, tables_dir)))


def metrics_late_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that reached the broker after records produced later, and by how much."""
    return ma.late_records(topic_records(spark, tables_dir))


def metrics_recovery_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per recovery job and UTC month: readmitted and not readmitted rows, and the share."""
    return ma.recovery_rates(ma.parse_and_flag(topic_records(spark, tables_dir)))


def metrics_run_reconstruct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chain runs rebuilt from their messages, with completeness and count agreement."""
    return ma.reconstruct_runs(ma.parse_and_flag(topic_records(spark, tables_dir)))
