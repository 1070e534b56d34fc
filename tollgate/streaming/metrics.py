"""Streams over the metrics topics: running totals per job and latest message per job.

Records arrive in offset order per topic partition and up to three days after
their timestamp.  Redeliveries are dropped by a stateful processor keyed by topic,
partition and group of messages.  It remembers the times of a message's deliveries in slices as
wide as a redelivery may be late, so a delivery looks at three slices however often the message was
sent.  The slices of a period are stored as one, because every access to the state costs far more than
a record.  A period expires once no record near it can arrive any more.

No event-time watermark is used, because topic partitions advance at different event times
and a global watermark would drop records of the slower ones.
"""

import pickle
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from tollgate.operators import metric_analysis as ma
from tollgate.schema import TOPIC_RECORD_SCHEMA
from tollgate.session import ship_package
from tollgate.sources.messages import decode_records

MAX_LATENESS_MS = 3 * 86_400_000
MESSAGE_GROUPS = 32  # of a topic partition
_PERIOD = MAX_LATENESS_MS // ma.REDELIVERY_TOLERANCE_MS  # slices stored as one
_RECORD_DDL = "topic string, partition int, offset bigint, timestamp timestamp, key binary, value binary"
# Settings of a stream with state: where the state lives, and no empty batches, which would keep a
# run over the available records from ending while state expires.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


@contextmanager
def _stream_settings(spark: SparkSession) -> Iterator[None]:
    """The settings above for streams that start inside; a stream keeps the settings of its start.

    Every batch opens and stores each part of the state, and the states here are small, so there are only as many parts as cores.
    """
    settings = _STATE_SETTINGS | {"spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)}
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def topic_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Topic records (broker layout) as a stream of files from ``source_dir``."""
    reader = spark.readStream.schema(TOPIC_RECORD_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


class FirstDeliveries(StatefulProcessor):
    """Passes the deliveries of a group of messages that repeat no earlier one.

    A delivery repeats an earlier one of the same key and value if it was produced within the tolerance of it.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        # By period, the first and last time of each message in each slice of deliveries that have been seen.
        self.seen = handle.getMapState("seen", "period long", "slices binary", ttlDurationMs=MAX_LATENESS_MS + ma.REDELIVERY_TOLERANCE_MS)

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        width, periods, changed, fresh = ma.REDELIVERY_TOLERANCE_MS, {}, set(), []

        def slices(place: int) -> dict:
            """The slices of the period that holds ``place``, read once."""
            period = place // _PERIOD
            if period not in periods:
                stored = self.seen.getValue((period,))
                periods[period] = pickle.loads(stored[0]) if stored else {}
            return periods[period]

        for row in sorted(rows, key=lambda r: r.offset):
            at, message = row.millis // width, tuple(None if part is None else bytes(part) for part in (row.key, row.value))
            before, here, after = (slices(place).get((place, message)) for place in (at - 1, at, at + 1))
            near = here or (before and row.millis - before[1] <= width) or (after and after[0] - row.millis <= width)
            first, last = here or (row.millis, row.millis)
            slices(at)[at, message] = min(first, row.millis), max(last, row.millis)
            changed.add(at // _PERIOD)
            if not near:
                fresh.append(Row(topic=row.topic, partition=row.partition, offset=row.offset, timestamp=row.timestamp, key=row.key, value=row.value))
        for period in changed:
            self.seen.updateValue((period,), (pickle.dumps(periods[period]),))
        return iter(fresh)

    def close(self) -> None:
        pass


def first_deliveries(stream: DataFrame) -> DataFrame:
    """The stream without redeliveries."""
    group = F.pmod(F.xxhash64("key", "value"), F.lit(MESSAGE_GROUPS))
    timed = stream.withColumn("millis", F.unix_millis("timestamp")).withColumn("message_group", group)
    return timed.groupBy("topic", "partition", "message_group").transformWithState(FirstDeliveries(), _RECORD_DDL, "Append", "ProcessingTime")


def start_tally(
    spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
    files_per_batch: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Keep running totals per topic and job of the first deliveries.

    Each micro-batch writes its contribution under ``deltas/batch=<id>``
    (overwritten on replay); ``read_tally`` folds them into the totals.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = ma.parse_records(decode_records(batch))
        delta = parsed.groupBy("topic", "job").agg(
            F.count(F.lit(1)).alias("messages"), F.sum("passed").alias("passed_sum"), F.sum("failed").alias("failed_sum")
        )
        delta.write.mode("overwrite").parquet(f"{out_dir}/deltas/batch={batch_id}")

    ship_package(spark)
    writer = first_deliveries(topic_stream(spark, source_dir, files_per_batch)).writeStream.foreachBatch(handle)
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    with _stream_settings(spark):
        return writer.start()


def read_tally(spark: SparkSession, out_dir: str) -> DataFrame:
    """Running totals per topic and job from the stored batch contributions."""
    deltas = spark.read.schema(
        "topic string, job string, messages bigint, passed_sum bigint, failed_sum bigint"
    ).option("recursiveFileLookup", "true").parquet(f"{out_dir}/deltas")
    return deltas.groupBy("topic", "job").agg(
        F.sum("messages").alias("messages"), F.sum("passed_sum").alias("passed_sum"), F.sum("failed_sum").alias("failed_sum")
    )


def start_latest(
    spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
    files_per_batch: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Maintain the latest parsed message per job and topic as records arrive.

    A streaming aggregation keeps one row per job and topic in its state, so a
    late record with a greater timestamp still wins.  Each batch rewrites the
    small complete result.
    """
    parsed = ma.parse_records(decode_records(topic_stream(spark, source_dir, files_per_batch))).filter(
        F.col("job").isNotNull()
    )
    best = parsed.groupBy("job", "topic").agg(
        F.max_by(
            F.struct("partition", "offset", "timestamp", "passed", "failed"),
            F.struct(F.col("timestamp"), F.col("partition"), F.col("offset")),
        ).alias("best")
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/latest")

    writer = best.writeStream.outputMode("complete").foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    with _stream_settings(spark):
        return writer.start()


def read_latest(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest message per job, ties to the smaller topic, larger partition, larger offset."""
    per_topic = spark.read.parquet(f"{out_dir}/latest")
    flat = per_topic.select(
        "job", "topic", F.col("best.partition").alias("partition"), F.col("best.offset").alias("offset"),
        F.col("best.timestamp").alias("timestamp"), F.col("best.passed").alias("passed"), F.col("best.failed").alias("failed"),
    )
    return ma.latest_per_job(flat)
