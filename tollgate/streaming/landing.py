"""Streams over arriving landed files: parse, date gate and the whole chain.

The source is a folder that receives files of landed lines
``(line_id, path, line_no, line)``; new files are picked up as they arrive,
whole files per micro-batch.
"""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tollgate.functions import messages
from tollgate.operators.gate import DATE_GATE, classify_chain
from tollgate.plans.jobs import route, write_outcomes
from tollgate.plans.layout import FlowLayout
from tollgate.schema import LANDING_LINE_SCHEMA
from tollgate.sources.landing import PARSED_COLUMNS, parse_landing
from tollgate.sources.messages import MessageLog

# Where each final zone of the chain lives in the flow layout.
_CHAIN_ZONES = {
    "master": "master",
    "date_dead_letter": "date_dead_letter",
    "type_dead_letter": "type_dead_letter",
    "date_unknown": "date_unknown",
    "type_unknown": "type_unknown",
    "malformed": "malformed",
}


def landed_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Landed lines as a stream of whole files from ``source_dir``."""
    reader = spark.readStream.schema(LANDING_LINE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def _run_id(checkpoint: str, batch_id: int) -> str:
    """The run id of a batch: streams with different checkpoints never share one."""
    return f"stream-{hashlib.sha256(checkpoint.encode()).hexdigest()[:12]}-{batch_id}"


def _start(df: DataFrame, handler, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = df.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_landing_parse(
    spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
    files_per_batch: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Parse arriving lines; well-formed and malformed rows go to ``out_dir/parsed``.

    Each batch is written under ``batch=<id>``; a replayed batch overwrites its own
    folder.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        parse_landing(batch).write.mode("overwrite").parquet(f"{out_dir}/parsed/batch={batch_id}")

    return _start(landed_stream(spark, source_dir, files_per_batch), handle, checkpoint, available_now)


def read_parsed(spark: SparkSession, out_dir: str) -> DataFrame:
    """Everything the parse stream wrote so far."""
    return spark.read.option("recursiveFileLookup", "true").parquet(f"{out_dir}/parsed").select(*PARSED_COLUMNS)


def start_date_gate(
    spark: SparkSession, layout: FlowLayout, source_dir: str, checkpoint: str,
    files_per_batch: int | None = None, available_now: bool = True, log: MessageLog | None = None,
) -> StreamingQuery:
    """Run the date gate on arriving lines into raw, quarantine, unknown and malformed.

    Every batch appends its rows to the zones under its own batch id and publishes
    one message with the batch's counts.
    """
    log = log or MessageLog(path=layout.messages_path)

    def handle(batch: DataFrame, batch_id: int) -> None:
        routes = {
            "accepted": (layout.zone("raw"), "append"),
            "rejected": (layout.zone("date_quarantine"), "append"),
            "unknown": (layout.zone("date_unknown"), "append"),
            "malformed": (layout.zone("malformed"), "append"),
        }
        parsed = parse_landing(batch).select(*PARSED_COLUMNS)
        run_id = _run_id(checkpoint, batch_id)
        counts = route(batch.sparkSession, DATE_GATE, parsed, routes, run_id)
        log.publish(batch.sparkSession, messages.DATE_TOPIC, messages.MESSAGE_KEY,
                    messages.render("date_gate", counts["accepted"], counts["rejected"]), run_id)

    return _start(landed_stream(spark, source_dir, files_per_batch), handle, checkpoint, available_now)


def start_chain(
    spark: SparkSession, layout: FlowLayout, source_dir: str, checkpoint: str,
    files_per_batch: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Carry arriving lines through all four gates into their final zones.

    A row's fate depends on its own values only, so each batch is classified in
    one projection and every final zone receives its rows under the batch id.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        routes = {zone: (layout.zone(name), "append") for zone, name in _CHAIN_ZONES.items()}
        write_outcomes(batch.sparkSession, classify_chain(parse_landing(batch)), "final_zone", routes, _run_id(checkpoint, batch_id), "chain")

    return _start(landed_stream(spark, source_dir, files_per_batch), handle, checkpoint, available_now)

