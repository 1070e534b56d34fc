"""Jobs over the completion rows that finished jobs leave."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tollgate.operators.places import numbered
from tollgate.session import Scratch

JOBS = ("date_gate", "date_repair", "type_gate", "type_recovery")  # in the order in which they should run
QUARANTINES = (("date", "date_gate", "date_repair"), ("type", "type_gate", "type_recovery"))


def _by_run(completions: DataFrame) -> DataFrame:
    """One row per run with a struct column per job, NULL where the job has not finished."""
    row = F.struct("finished_at", "total", "accepted", "rejected")
    return completions.groupBy("run_id").agg(
        F.max("finished_at").alias("last_finished_at"), *(F.max(F.when(F.col("job") == job, row)).alias(job) for job in JOBS))


def quarantine_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and quarantine: how long its rows waited before the next job settled them.

    Rows that still wait are aged up to the latest completion in the table.
    """
    completions = spark.read.parquet(f"{tables_dir}/job_completions.parquet")
    now = completions.agg(F.max("finished_at")).scalar()

    def stay(name: str, gate: str, settling: str) -> Column:
        entered, left = F.col(f"{gate}.finished_at"), F.col(f"{settling}.finished_at")
        return F.struct(
            F.lit(name).alias("quarantine"), F.col(f"{gate}.rejected").alias("quarantined"),
            F.col(f"{settling}.accepted").alias("readmitted"), F.col(f"{settling}.rejected").alias("dead_lettered"),
            entered.alias("entered_at"), left.alias("left_at"),
            (F.unix_millis(F.coalesce(left, F.col("now"))) - F.unix_millis(entered)).alias("waited_ms"))

    runs = _by_run(completions).withColumn("now", now)
    return runs.select("run_id", F.inline(F.array(*(stay(*q) for q in QUARANTINES)))).filter("quarantined > 0")


def run_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: the job to start next, and the raw rows that its type gate did not read.

    A repair that finishes after the type gate adds rows to raw that never reach master.
    """
    runs = _by_run(spark.read.parquet(f"{tables_dir}/job_completions.parquet"))
    reached_raw = F.coalesce("date_gate.accepted", F.lit(0)) + F.coalesce("date_repair.accepted", F.lit(0))
    return runs.select(
        "run_id", F.coalesce(*(F.when(F.col(job).isNull(), job) for job in JOBS)).alias("next_job"),
        "last_finished_at", (reached_raw - F.col("type_gate.total")).alias("missed_rows"))


ALERT_BLOCK = 4096  # completions of a job that one task judges together


def share_alerts(completions: DataFrame, before: int = 30) -> DataFrame:
    """Completions of the gates that rejected a larger share of rows than each of the ``before`` ones of their job.

    Runs that judged no row are left out; the first ``before`` of a job have too few to compare with.
    The completions are numbered and dealt in blocks, each with the end of the one before it, so a job's whole
    history never meets in one task.
    """
    judged = completions.filter(F.col("job").isin("date_gate", "type_gate") & (F.col("accepted") + F.col("rejected") > 0))
    shares = judged.select("run_id", "job", "finished_at", (F.col("rejected") / (F.col("accepted") + F.col("rejected"))).alias("reject_share"))
    placed = numbered(shares, "job", ["finished_at", "run_id"], Scratch(completions.sparkSession, "share_alerts"), "shares")
    size = max(ALERT_BLOCK, before)
    own = F.floor(F.col("place") / size)
    dealt = placed.withColumn("block", F.explode(F.array_distinct(F.array(own, F.floor((F.col("place") + before) / size)))))
    recent = Window.partitionBy("job", "block").orderBy("place").rowsBetween(-before, -1)
    found = dealt.withColumn("highest_before", F.max("reject_share").over(recent)).filter(own == F.col("block"))
    return found.filter((F.col("place") >= before) & (F.col("reject_share") > F.col("highest_before"))).select(
        "run_id", "job", "finished_at", "reject_share", "highest_before")


def reject_share_alerts(spark: SparkSession, tables_dir: str, before: int = 30) -> DataFrame:
    """Gate runs that turned away a larger share of rows than any of the last ``before``."""
    return share_alerts(spark.read.parquet(f"{tables_dir}/job_completions.parquet"), before)


REJECT_SHARE_ALERTS_SQL = """
SELECT run_id, job, finished_at, reject_share, highest_before FROM (
  SELECT *, max(reject_share) OVER w AS highest_before, count(*) OVER w AS n
  FROM (
    SELECT run_id, job, finished_at, rejected / (accepted + rejected) AS reject_share
    FROM job_completions WHERE job IN ('date_gate', 'type_gate') AND accepted + rejected > 0
  ) WINDOW w AS (PARTITION BY job ORDER BY finished_at, run_id ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
) WHERE n = 30 AND reject_share > highest_before
"""
