"""The four jobs of the flow, each a gate routed to zones, plus the extract.

Every job follows the same plan:

1. skip if the run already holds this job's completion row;
2. tag its input with the gate (one projection, no shuffle);
3. write the accepted rows, which are most, to their zone straight from the scan;
4. write the other outcomes to theirs from a cache of those rows alone, counting each outcome
   with an ``Observation`` on the write itself (no extra pass);
5. publish the job's message, then write the completion row with the counts.

A job that fails in a write raises before anything is published, and a replay
with the same run id rewrites only that run's own sub-folders.

By default a job creates its zones and refuses those that hold another run.  With
``next_load`` it adds to the zones of earlier runs instead, and reads only what its own
run has written, so no row is judged twice.
"""

import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tollgate.functions import messages
from tollgate.operators.gate import DATE_GATE, DATE_REPAIR, MALFORMED, TYPE_GATE, TYPE_RECOVERY, UNKNOWN, Gate
from tollgate.plans.layout import JOB_METRICS_FOLDER, FlowLayout
from tollgate.schema import JOB_METRICS_SCHEMA
from tollgate.sources import fs
from tollgate.sources.messages import MessageLog
from tollgate.sources.textfiles import write_delimited
from tollgate.sources.zones import Zone, ZoneConflictError


@dataclass(frozen=True)
class JobReport:
    """Counts of one job of one run."""

    run_id: str
    job: str
    total: int
    accepted: int
    rejected: int
    unknown: int = 0
    malformed: int = 0

    @property
    def message(self) -> str:
        if self.job == "date_repair":
            # The repair reports its remainder as input minus repaired rows.
            return messages.render(self.job, self.accepted, self.total - self.accepted)
        return messages.render(self.job, self.accepted, self.rejected)

    @property
    def topic(self) -> str:
        return messages.JOB_TOPIC[self.job]


def _job_path(spark: SparkSession, layout: FlowLayout, run_id: str, job: str) -> str:
    return f"{layout.root}/{layout.versions.current(spark).job_folder(JOB_METRICS_FOLDER, run_id, job)}"


def finished_report(spark: SparkSession, layout: FlowLayout, run_id: str, job: str) -> JobReport | None:
    """The completion row of ``job`` in ``run_id``, if the job finished."""
    path = _job_path(spark, layout, run_id, job)
    if not fs.exists(spark, f"{path}/_SUCCESS"):
        return None
    row = spark.read.schema(JOB_METRICS_SCHEMA).parquet(path).first()
    return JobReport(row.run_id, row.job, row.total, row.accepted, row.rejected, row.unknown, row.malformed)


def finish(
    spark: SparkSession, layout: FlowLayout, report: JobReport, log: MessageLog | None, topic: str | None = None
) -> JobReport:
    """Publish the job's message to ``topic`` (default: the job's own), then write its completion row.

    The row goes last: a stop between the two leaves the job unfinished, so a
    replay publishes again rather than never.  Readers drop the repeat, as both messages
    are named after the row.
    """
    path = _job_path(spark, layout, report.run_id, report.job)
    if log is not None:
        log.publish(spark, topic or report.topic, messages.MESSAGE_KEY, report.message, path)
    row = (report.run_id, report.job, report.total, report.accepted, report.rejected, report.unknown, report.malformed)
    spark.createDataFrame([row], JOB_METRICS_SCHEMA).coalesce(1).write.mode("overwrite").parquet(path)
    return report


def write_outcomes(
    spark: SparkSession, tagged: DataFrame, outcome_col: str, routes: dict, run_id: str, job: str
) -> dict[str, int]:
    """Write the rows of each outcome of ``tagged`` to its zone.

    ``routes`` maps an outcome to ``(zone, "create" | "append")``, that of most rows first; creates refuse
    a zone holding another run's data before anything is written.  The rows of the first outcome are
    written from a scan of their own; a second scan caches those of the others, which are few, for their
    writes.  All writes run side by side where they can.  Returns each outcome's row count,
    observed during its write.  Any failed write raises once the others finish.
    """
    for zone, mode in routes.values():
        if mode == "create":
            conflicts = zone.other_runs(spark, run_id)
            if conflicts:
                raise ZoneConflictError(f"zone {zone.name} at {zone.root} holds other data: {conflicts}")

    def write(rows: DataFrame, outcome: str) -> int:
        obs = Observation(f"{job}_{outcome}_{uuid.uuid4().hex}")
        part = rows.filter(F.col(outcome_col) == outcome).observe(obs, F.count(F.lit(1)).alias("n"))
        routes[outcome][0].append(spark, part, run_id, job)
        return int(obs.get["n"])

    most, *others = routes
    rest = tagged.filter(F.col(outcome_col).isin(others))
    if len(others) > 1:
        rest = rest.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        with ThreadPoolExecutor(max_workers=len(routes)) as pool:
            futures = {most: pool.submit(write, tagged, most)}
            for outcome in others[:1]:
                futures[outcome] = pool.submit(write, rest, outcome)
                futures[outcome].result()  # the cache is filled now
            futures |= {outcome: pool.submit(write, rest, outcome) for outcome in others[1:]}
        return {outcome: future.result() for outcome, future in futures.items()}
    finally:
        rest.unpersist()


def route(
    spark: SparkSession,
    gate: Gate,
    rows: DataFrame,
    routes: dict,
    run_id: str,
) -> dict[str, int]:
    """Tag ``rows`` with ``gate`` and write each outcome to its zone."""
    return write_outcomes(spark, gate.tag(rows), "outcome", routes, run_id, gate.job)


def gate_job(
    spark: SparkSession,
    layout: FlowLayout,
    gate: Gate,
    rows: DataFrame,
    routes: dict,
    run_id: str,
    log: MessageLog | None,
    topic: str | None = None,
) -> JobReport:
    """Run ``gate`` over ``rows`` as one job of ``run_id``, unless it has finished before.

    Rule, repair, table, zones and topic are all the caller's; ``layout`` only says where
    completion rows are kept.  ``routes`` is as for ``write_outcomes``.
    """
    done = finished_report(spark, layout, run_id, gate.job)
    if done:
        return done
    counts = route(spark, gate, rows, routes, run_id)
    report = JobReport(
        run_id, gate.job, sum(counts.values()), counts[gate.accepted], counts[gate.rejected],
        counts.get(UNKNOWN, 0), counts.get(MALFORMED, 0))
    return finish(spark, layout, report, log, topic)


def gate_and_repair(
    spark: SparkSession,
    layout: FlowLayout,
    rows: DataFrame,
    gate: Gate,
    repair: Gate,
    zones: dict[str, Zone],
    run_id: str,
    log: MessageLog | None,
    topic: str,
) -> list[JobReport]:
    """Bring any table under a rule: gate its rows, repair those that fail, keep the rest apart.

    ``zones`` names where rows go: ``accepted`` (those that pass at once or after the
    repair), ``quarantine`` (those that fail at first), ``dead_letter`` (those that
    still fail) and ``unknown`` (NULL in the tested column).  Returns one report per job.
    """
    first = gate_job(spark, layout, gate, rows, {
        gate.accepted: (zones["accepted"], "create"),
        gate.rejected: (zones["quarantine"], "create"),
        gate.null_outcome: (zones["unknown"], "create"),
    }, run_id, log, topic)
    second = gate_job(spark, layout, repair, zones["quarantine"].read(spark, run_id), {
        repair.accepted: (zones["accepted"], "append"),
        repair.rejected: (zones["dead_letter"], "create"),
    }, run_id, log, topic)
    return [first, second]


def _with_line_id(df: DataFrame) -> DataFrame:
    return df if "line_id" in df.columns else df.withColumn("line_id", F.lit(None).cast("bigint"))


def _first_mode(next_load: bool) -> str:
    return "append" if next_load else "create"


def date_gate_job(
    spark: SparkSession, layout: FlowLayout, landed: DataFrame, run_id: str, log: MessageLog | None, next_load: bool = False
) -> JobReport:
    """Split parsed landing rows by the date rule into raw and the date quarantine.

    ``landed`` is the output of the landing parser (``malformed``, the record
    columns and ``raw``, optionally ``line_id``).  NULL dates go to the date
    unknown zone and malformed lines to the malformed zone.
    """
    routes = {
        "accepted": (layout.zone("raw"), _first_mode(next_load)),
        "rejected": (layout.zone("date_quarantine"), _first_mode(next_load)),
        "unknown": (layout.zone("date_unknown"), _first_mode(next_load)),
        "malformed": (layout.zone("malformed"), _first_mode(next_load)),
    }
    return gate_job(spark, layout, DATE_GATE, _with_line_id(landed), routes, run_id, log)


def date_repair_job(
    spark: SparkSession, layout: FlowLayout, run_id: str, log: MessageLog | None, next_load: bool = False,
    gate: Gate = DATE_REPAIR, quarantine: DataFrame | None = None,
) -> JobReport:
    """Rewrite day-first dates of the date quarantine and recheck them.

    Repaired rows are appended to raw (once per run id); the rest go, rewritten,
    to the date dead letter.  Another repair comes with its own ``gate``, and other rows
    than those of the date quarantine as ``quarantine``.
    """
    routes = {
        "repaired": (layout.zone("raw"), "append"),
        "dead": (layout.zone("date_dead_letter"), _first_mode(next_load)),
    }
    if quarantine is None:
        quarantine = layout.zone("date_quarantine").read(spark, run_id if next_load else None)
    return gate_job(spark, layout, gate, quarantine, routes, run_id, log)


def type_gate_job(
    spark: SparkSession, layout: FlowLayout, run_id: str, log: MessageLog | None, next_load: bool = False
) -> JobReport:
    """Split the raw zone by the type rule into master and the type quarantine."""
    routes = {
        "accepted": (layout.zone("master"), _first_mode(next_load)),
        "rejected": (layout.zone("type_quarantine"), _first_mode(next_load)),
        "unknown": (layout.zone("type_unknown"), _first_mode(next_load)),
    }
    raw = layout.zone("raw").read(spark, run_id if next_load else None)
    return gate_job(spark, layout, TYPE_GATE, raw, routes, run_id, log)


def type_recovery_job(
    spark: SparkSession, layout: FlowLayout, run_id: str, log: MessageLog | None, next_load: bool = False
) -> JobReport:
    """Append quarantined types with a hyphen and two digits to master, unchanged.

    The rest go to the type dead letter.  A failed append raises, so nothing is
    reported for it.
    """
    routes = {
        "recovered": (layout.zone("master"), "append"),
        "unrecovered": (layout.zone("type_dead_letter"), _first_mode(next_load)),
    }
    quarantine = layout.zone("type_quarantine").read(spark, run_id if next_load else None)
    return gate_job(spark, layout, TYPE_RECOVERY, quarantine, routes, run_id, log)


def extract_job(
    spark: SparkSession,
    source: DataFrame,
    layout: FlowLayout,
    run_id: str,
    sep: str = ",",
    n_files: int | None = None,
) -> str:
    """Copy every row and column of ``source`` into the landing zone as text.

    ``n_files`` fixes the number of files; by default each input partition writes
    its own files, so the extract scales with the source.  Fails if the landing
    zone holds another run's files; a replay of the same run rewrites its own
    files.  Returns the folder written.
    """
    landing = layout.zone("landing")
    others = landing.other_runs(spark, run_id)
    if others:
        raise ZoneConflictError(f"landing zone {landing.root} holds other data: {others}")
    path = landing.run_path(spark, run_id, "extract")
    write_delimited(source.select(*[f.name for f in landing.schema.fields]), path, sep=sep, n_files=n_files, mode="overwrite")
    return path

