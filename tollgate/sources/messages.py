"""Metrics messages: publishing ``(topic, key, value)`` rows and reading topics back.

Two transports share one frame layout.  With ``bootstrap_servers`` the rows go to
Kafka through Spark's Kafka sink with leader acknowledgement (``acks=1``); without
it they are added to a Parquet log folder, one file per message, in the
broker's record layout.  Readers decode key and value as UTF-8 text.

A message may carry an identifier of what it reports.  A job that is stopped between its message and
its completion row sends the message again when it is resumed; readers then take only the first one.
Publishing never reads the topic, so any number of jobs can publish at the same time.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tollgate.schema import TOPIC_RECORD_SCHEMA

MESSAGE_ID = "message-id"  # name of the header that carries the identifier
_LOG_SCHEMA = T.StructType([f for f in TOPIC_RECORD_SCHEMA if f.name not in ("partition", "offset")] + [T.StructField("id", T.StringType())])


class MessageLog:
    """Where the jobs publish their metrics messages."""

    def __init__(self, path: str | None = None, bootstrap_servers: str | None = None):
        if not path and not bootstrap_servers:
            raise ValueError("give a log folder or Kafka bootstrap servers")
        self.path = path
        self.bootstrap_servers = bootstrap_servers

    def publish(self, spark: SparkSession, topic: str, key: str, value: str, message_id: str | None = None) -> None:
        """Send one message; returns only once the transport acknowledged it.

        Of messages with the same ``message_id``, readers see the first.
        """
        if self.bootstrap_servers:
            msg = spark.createDataFrame([(topic, key, value)], "topic string, key string, value string")
            if message_id is not None:
                header = F.struct(F.lit(MESSAGE_ID).alias("key"), F.lit(message_id).cast("binary").alias("value"))
                msg = msg.withColumn("headers", F.array(header))
            (
                msg.write.format("kafka")
                .option("kafka.bootstrap.servers", self.bootstrap_servers)
                .option("kafka.acks", "1")
                .save()
            )
            return
        row = (key.encode("utf-8"), value.encode("utf-8"), topic, dt.datetime.now(dt.timezone.utc), 0, message_id)
        spark.createDataFrame([row], _LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self.path)

    def read(self, spark: SparkSession, topics: list[str] | None = None) -> DataFrame:
        """Every published message from the earliest offset, in the record layout, repeats left out."""
        if self.bootstrap_servers:
            raw = (
                spark.read.format("kafka")
                .option("kafka.bootstrap.servers", self.bootstrap_servers)
                .option("subscribe", ",".join(topics or []))
                .option("startingOffsets", "earliest")
                .option("includeHeaders", "true")
                .load()
            )
            named = F.filter("headers", lambda h: h["key"] == MESSAGE_ID)
            return first_of_each(raw.withColumn("id", F.get(named, 0)["value"].cast("string"))).select(*TOPIC_RECORD_SCHEMA.names)
        raw = spark.read.schema(_LOG_SCHEMA).parquet(self.path)
        first = first_of_each(raw if not topics else raw.filter(F.col("topic").isin(topics)))
        # The log has one partition per topic; offsets number its messages by time.
        place = F.row_number().over(Window.partitionBy("topic").orderBy("timestamp", "id")).cast("long") - 1
        return first.select(*((F.lit(0) if n == "partition" else place if n == "offset" else F.col(n)).alias(n) for n in TOPIC_RECORD_SCHEMA.names))


def first_of_each(records: DataFrame) -> DataFrame:
    """``records`` without those whose topic and ``id`` an earlier one has; a NULL ``id`` repeats nothing."""
    columns = records.columns
    named = records.filter("id is not null").groupBy("topic", "id").agg(F.min_by(F.struct(*columns), "timestamp").alias("first"))
    return named.select("first.*").unionByName(records.filter("id is null"))


def decode_records(records: DataFrame) -> DataFrame:
    """Topic records with key and value decoded as UTF-8 (invalid bytes become U+FFFD)."""
    return records.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        F.make_valid_utf8(F.col("key").cast("string")).alias("key"),
        F.make_valid_utf8(F.col("value").cast("string")).alias("value"),
    )
