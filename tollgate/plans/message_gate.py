"""The metrics messages brought to one wording by the gate and repair jobs.

The jobs publish their two counts in three wordings.  Consumers that know only the
gates' wording can read every message after this flow: it repairs the others.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.operators.gate import Gate
from tollgate.plans.jobs import gate_and_repair
from tollgate.plans.layout import FlowLayout
from tollgate.plans.metric_queries import topic_records
from tollgate.session import new_workspace
from tollgate.sources.messages import MessageLog, decode_records
from tollgate.sources.zones import Zone

GATE_WORDING = "Registros sin errores: [0-9]+ Registros con errores: [0-9]+"
REPAIR_WORDING = r"Registros recuperad[op]s: ([0-9]+)[ \n]+Registros (no recuperados|con errores): ([0-9]+)"

MESSAGE_GATE = Gate("message_gate", "value", lambda value: value.rlike(GATE_WORDING))
MESSAGE_REPAIR = Gate(
    "message_repair", "value", lambda value: value.rlike(GATE_WORDING), "repaired", "dead",
    repair=lambda value: F.regexp_replace(value, REPAIR_WORDING, "Registros sin errores: $1 Registros con errores: $3"),
    null_outcome=None,
)
TOPIC = "message_wording"

# What each message came to, as DuckDB SQL over ``metric_log``.
MESSAGE_OUTCOMES_SQL = f"""
WITH d AS (SELECT topic, "partition", "offset", decode(value) AS before FROM metric_log),
r AS (
  SELECT *, regexp_replace(before, E'{REPAIR_WORDING}',
                           'Registros sin errores: \\1 Registros con errores: \\3', 'g') AS after
  FROM d
)
SELECT topic, "partition", "offset",
       CASE WHEN before IS NULL THEN 'unknown'
            WHEN regexp_matches(before, '{GATE_WORDING}') THEN 'accepted'
            WHEN regexp_matches(after, '{GATE_WORDING}') THEN 'repaired'
            ELSE 'dead' END AS outcome,
       CASE WHEN regexp_matches(before, '{GATE_WORDING}') THEN before ELSE after END AS value
FROM r
"""


def unify_messages(spark: SparkSession, messages: DataFrame, folder: str, run_id: str) -> DataFrame:
    """Gate and repair decoded ``messages`` into zones below ``folder``; return what these hold.

    One row per message, redelivered ones included, with its ``outcome``: ``accepted``,
    ``repaired``, ``dead`` (also the empty text) or ``unknown`` (NULL).
    """
    zones = {name: Zone(name, f"{folder}/{name}", "parquet", messages.schema) for name in ("accepted", "quarantine", "dead_letter", "unknown")}
    layout = FlowLayout(folder)
    gate_and_repair(spark, layout, messages, MESSAGE_GATE, MESSAGE_REPAIR, zones, run_id, MessageLog(path=layout.messages_path), TOPIC)
    parts = {
        "accepted": zones["accepted"].read(spark, run_id, MESSAGE_GATE.job),
        "repaired": zones["accepted"].read(spark, run_id, MESSAGE_REPAIR.job),
        "dead": zones["dead_letter"].read(spark, run_id),
        "unknown": zones["unknown"].read(spark, run_id),
    }
    accepted, *others = (part.withColumn("outcome", F.lit(outcome)) for outcome, part in parts.items())
    for other in others:
        accepted = accepted.union(other)
    return accepted


def job_message_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bring all metrics messages to the gates' wording; report each one's outcome and stored text."""
    messages = decode_records(topic_records(spark, tables_dir))
    unified = unify_messages(spark, messages, new_workspace(spark, "job_message_gate"), "run-1")
    return unified.select("topic", "partition", "offset", "outcome", "value")
