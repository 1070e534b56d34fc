"""The chain: date gate, date repair, type gate and type recovery, in that order.

Each job reads its input zone from storage, as the jobs of the flow always do,
so the chain can stop after any job and be resumed or replayed with the same run
id: finished jobs are skipped and unfinished ones rewrite only their own run's
sub-folders.
"""

from pyspark.sql import DataFrame, SparkSession

from tollgate.plans.jobs import (
    JobReport,
    date_gate_job,
    date_repair_job,
    type_gate_job,
    type_recovery_job,
)
from tollgate.plans.layout import FlowLayout
from tollgate.sources.messages import MessageLog


def run_chain(
    spark: SparkSession,
    layout: FlowLayout,
    landed: DataFrame,
    run_id: str,
    log: MessageLog | None = None,
    stop_after: str | None = None,
    next_load: bool = False,
) -> dict[str, JobReport]:
    """Run the four jobs over parsed landing rows; return each job's report.

    ``stop_after`` ends the chain early after the named job (used to resume).
    ``next_load`` adds the run to the zones that earlier runs filled; without it,
    zones that hold another run are refused.
    """
    if log is None:
        log = MessageLog(path=layout.messages_path)
    reports = {}
    steps = [
        ("date_gate", lambda: date_gate_job(spark, layout, landed, run_id, log, next_load)),
        ("date_repair", lambda: date_repair_job(spark, layout, run_id, log, next_load)),
        ("type_gate", lambda: type_gate_job(spark, layout, run_id, log, next_load)),
        ("type_recovery", lambda: type_recovery_job(spark, layout, run_id, log, next_load)),
    ]
    for job, step in steps:
        reports[job] = step()
        if job == stop_after:
            break
    return reports
