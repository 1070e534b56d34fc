"""Changes of a running flow: loads with other columns, loads taken back, and dead letters sent through again.

The last two change what counts in many zones at once, so they go through the flow's versions
(``tollgate.sources.versions``): no stored file is touched, and a correction that was
stopped has no effect until it is made again.
"""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.operators.gate import DATE_REPAIR
from tollgate.plans.chain import run_chain
from tollgate.plans.jobs import JobReport, date_repair_job, type_gate_job, type_recovery_job
from tollgate.plans.layout import JOB_METRICS_FOLDER, ZONE_FORMATS, FlowLayout
from tollgate.sources.messages import MessageLog
from tollgate.sources.zones import merged_schema

# Where rows of a load may rest; the landed files are not the flow's to change.
LOAD_ZONES = tuple(name for name in ZONE_FORMATS if name != "landing")
REDRIVE = "+"  # between the run id of a load and the name of a redrive of its dead letters


def run_changed_load(spark: SparkSession, layout: FlowLayout, landed: DataFrame, run_id: str, log: MessageLog | None = None) -> dict[str, JobReport]:
    """Take a load with a schema of its own, that of ``layout``, into zones that other loads have filled.

    Added columns travel with their rows through every zone.  Files of earlier loads stay as they are;
    ``Zone.read_merged`` gives all loads as one table.  A schema that contradicts a stored column is refused before
    anything is written.
    """
    for name in LOAD_ZONES:
        if name != "malformed":
            merged_schema(layout.zone(name).stored_schema(spark), layout.schema)
    return run_chain(spark, layout, landed, run_id, log, next_load=True)


def withdraw_load(spark: SparkSession, layout: FlowLayout, run_id: str) -> DataFrame:
    """Take everything that the run ``run_id`` brought out of all zones, as if it had never come.

    Its completion marks go too, so the load can be run anew.  Messages stay published.
    Returns ``zone``, ``removed`` and ``remaining`` rows, one row per zone.  A run that
    is unknown or withdrawn already removes nothing.
    """
    def of_load(zone: str) -> list[str]:
        folders = ((folder, folder.split("/")[1].removeprefix("run=")) for folder in layout.versions.folders(spark, zone))
        return [folder for folder, run in folders if run == run_id or run.startswith(f"{run_id}{REDRIVE}")]

    leaving = {zone: of_load(zone) for zone in (*LOAD_ZONES, JOB_METRICS_FOLDER)}
    layout.versions.retire(spark, [folder for folders in leaving.values() for folder in folders])
    counted = None
    for name in LOAD_ZONES:
        zone = layout.zone(name)
        for rows, removed in ((zone.read_folders(spark, leaving[name]), 1), (zone.read(spark), 0)):
            part = rows.select(F.lit(name).alias("zone"), F.lit(removed).alias("removed"))
            counted = part if counted is None else counted.union(part)
    counts = counted.groupBy("zone").agg(F.sum("removed").alias("removed"), F.count_if(F.col("removed") == 0).alias("remaining"))
    zones = spark.createDataFrame([(name,) for name in LOAD_ZONES], "zone string")
    return zones.join(counts, "zone", "left").na.fill(0)


def redrive_dead_letters(
    spark: SparkSession, layout: FlowLayout, repair: Callable[[Column], Column], name: str, log: MessageLog | None = None,
) -> dict[str, list[JobReport]]:
    """Give the dead-lettered dates another repair and take those that now pass through the type jobs.

    Repaired rows are added to raw and, where their type allows it, to master; the date dead letter is
    replaced by the rows that still fail.  Readers see all of it at once, at the end.  The letters of
    every load are a run of their own, so they can still be withdrawn with the load.

    A redrive with a ``name`` that was used before only takes the letters of loads that have come since, or
    finishes what was stopped.  Returns the job reports by run.
    """
    log = log or MessageLog(path=layout.messages_path)
    dead, letters = layout.zone("date_dead_letter"), {}
    for folder in layout.versions.folders(spark, dead.folder):
        load = folder.split("/")[1].removeprefix("run=")
        if not load.endswith(f"{REDRIVE}{name}"):
            letters.setdefault(f"{load}{REDRIVE}{name}", []).append(folder)
    reports = {}
    for run, folders in layout.versions.stage(spark, letters).items():
        gate, rows = replace(DATE_REPAIR, repair=repair), dead.read_folders(spark, folders)
        reports[run] = [
            date_repair_job(spark, layout, run, log, next_load=True, gate=gate, quarantine=rows),
            type_gate_job(spark, layout, run, log, next_load=True),
            type_recovery_job(spark, layout, run, log, next_load=True),
        ]
    layout.versions.publish(spark, reports)
    return reports
