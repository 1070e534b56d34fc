"""Incremental date gate: repeated batches over landed files not yet processed.

Progress lives next to the zones:

* ``_batches/batch=<n>`` holds the planned file paths of batch ``n``; a plan is
  written before the batch runs, so a restart resumes the same files;
* ``_jobs/run=incremental-<n>/job=date_gate`` is the completion row of batch ``n``.

Each batch appends to the zones under run id ``incremental-<n>``, so redoing an
interrupted batch rewrites its own rows instead of adding them again.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.plans.jobs import JobReport, finished_report, gate_job
from tollgate.operators.gate import DATE_GATE
from tollgate.plans.layout import FlowLayout
from tollgate.session import ROWS_PER_FILE
from tollgate.sources import fs
from tollgate.sources.landing import parse_landing
from tollgate.sources.messages import MessageLog


def _plans(spark: SparkSession, layout: FlowLayout) -> dict[int, list[str]]:
    root = f"{layout.root}/_batches"
    if not fs.exists(spark, root):
        return {}
    rows = spark.read.schema("batch int, path string").option("recursiveFileLookup", "true").parquet(root).collect()
    plans: dict[int, list[str]] = {}
    for r in rows:
        plans.setdefault(r.batch, []).append(r.path)
    return plans


def plan_batches(spark: SparkSession, layout: FlowLayout, lines: DataFrame, files_per_batch: int) -> dict[int, list[str]]:
    """Plan batches for every landed file that no batch covers yet.

    Only the list of file paths reaches the driver, never their lines.
    """
    plans = _plans(spark, layout)
    covered = {p for paths in plans.values() for p in paths}
    pending = sorted(r.path for r in lines.select("path").distinct().collect() if r.path not in covered)
    next_id = max(plans) + 1 if plans else 0
    for i in range(0, len(pending), files_per_batch):
        paths = pending[i : i + files_per_batch]
        spark.createDataFrame([(next_id, p) for p in paths], "batch int, path string").coalesce(1).write.mode(
            "overwrite"
        ).parquet(f"{layout.root}/_batches/batch={next_id}")
        plans[next_id] = paths
        next_id += 1
    return plans


def run_incremental_date_gate(
    spark: SparkSession,
    layout: FlowLayout,
    lines: DataFrame,
    files_per_batch: int = 1,
    max_batches: int | None = None,
    log: MessageLog | None = None,
) -> list[JobReport]:
    """Run the date gate batch by batch over files of ``lines`` not yet done.

    ``lines`` are landed lines ``(line_id, path, line_no, line)``.  Stops after
    ``max_batches`` batches if given; calling again resumes.  Returns the reports
    of the batches run now.
    """
    log = log or MessageLog(path=layout.messages_path)
    plans = plan_batches(spark, layout, lines, files_per_batch)
    due = [n for n in sorted(plans) if not finished_report(spark, layout, f"incremental-{n}", DATE_GATE.job)][:max_batches]
    if not due:
        return []
    # The lines are dealt by batch once, so every batch reads its own part only.
    batch_of = spark.createDataFrame([(n, path) for n in due for path in plans[n]], "batch int, path string")
    staging = f"{layout.root}/_batch_lines/{uuid.uuid4().hex}"
    dealt = lines.join(batch_of, "path")
    dealt.write.option("maxRecordsPerFile", ROWS_PER_FILE).partitionBy("batch").parquet(staging)
    staged, reports = spark.read.schema(dealt.schema).parquet(staging), []
    for n in due:
        routes = {
            "accepted": (layout.zone("raw"), "append"),
            "rejected": (layout.zone("date_quarantine"), "append"),
            "unknown": (layout.zone("date_unknown"), "append"),
            "malformed": (layout.zone("malformed"), "append"),
        }
        batch = parse_landing(staged.filter(F.col("batch") == n))
        reports.append(gate_job(spark, layout, DATE_GATE, batch, routes, f"incremental-{n}", log))
    return reports
