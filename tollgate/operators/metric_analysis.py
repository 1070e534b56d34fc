"""Analysis of the metrics topics: parsing, redeliveries, late records, runs.

Topic partitions can be very large and a retrying producer can repeat one
message many times, so no step here puts a whole topic partition or a whole
group of equal messages into one task:

* redeliveries are found with a range window over one-minute buckets (each
  record is also copied as context into the neighbouring bucket when it lies
  within the tolerance of the border), so a group of equal messages splits by
  time;
* late records use a two-level prefix maximum: per offset chunk, then across
  chunk summaries;
* runs are linked by equal row counts, matched day by day.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tollgate.functions import messages
from tollgate.session import Scratch

REDELIVERY_TOLERANCE_MS = 10_000
_TIME_BUCKET_MS = 60_000
_OFFSET_CHUNK = 1 << 16
_DAY_MS = 86_400_000
RUN_LOOKBACK_HOURS = 24


def parse_records(decoded: DataFrame) -> DataFrame:
    """Decoded topic records with ``job``, ``passed`` and ``failed`` (NULL if unparsed)."""
    job, passed, failed = messages.parse_columns(F.col("topic"), F.col("value"))
    return decoded.select("topic", "partition", "offset", "timestamp", job.alias("job"), passed.alias("passed"), failed.alias("failed"))


_PARSED = ("timestamp", "job", "passed", "failed")


def parse_and_flag(records: DataFrame) -> DataFrame:
    """Raw topic records parsed and flagged for redelivery in one pass, no join."""
    job, passed, failed = messages.parse_columns(
        F.col("topic"), F.make_valid_utf8(F.col("value").cast("string"))
    )
    with_parse = records.select(
        "topic", "partition", "offset", "timestamp", "key", "value",
        job.alias("job"), passed.alias("passed"), failed.alias("failed"),
    )
    return flag_redeliveries(with_parse, keep=_PARSED)


def flag_redeliveries(
    records: DataFrame, tolerance_ms: int = REDELIVERY_TOLERANCE_MS, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Every record with ``original_offset``: the smallest offset of an earlier record
    in the same topic partition with the same key (NULL equal to NULL) and value
    bytes, produced within ``tolerance_ms``; NULL when the record is no redelivery.
    Columns named in ``keep`` are carried along, so callers need no join back.
    """
    base = records.select(
        "topic", "partition", "offset", "key", "value", *keep, F.unix_millis("timestamp").alias("_ms")
    )
    home = F.floor(F.col("_ms") / _TIME_BUCKET_MS)
    lo = F.floor((F.col("_ms") - tolerance_ms) / _TIME_BUCKET_MS)
    hi = F.floor((F.col("_ms") + tolerance_ms) / _TIME_BUCKET_MS)
    spread = base.select(
        "*",
        F.explode(
            F.array_distinct(
                F.array(
                    F.struct(home.alias("bucket"), F.lit(True).alias("is_home")),
                    F.struct(lo.alias("bucket"), (lo == home).alias("is_home")),
                    F.struct(hi.alias("bucket"), (hi == home).alias("is_home")),
                )
            )
        ).alias("_b"),
    ).select("*", F.col("_b.bucket").alias("_bucket"), F.col("_b.is_home").alias("_home"))
    w = (
        Window.partitionBy("topic", "partition", "key", "value", "_bucket")
        .orderBy("_ms")
        .rangeBetween(-tolerance_ms, tolerance_ms)
    )
    nearest = spread.withColumn("_min_offset", F.min("offset").over(w)).filter(F.col("_home"))
    return nearest.select(
        "topic",
        "partition",
        "offset",
        *keep,
        F.when(F.col("_min_offset") < F.col("offset"), F.col("_min_offset")).alias("original_offset"),
    )


def redeliveries(records: DataFrame) -> DataFrame:
    """Records that repeat an earlier one within the tolerance, with the original offset."""
    return flag_redeliveries(records).filter(F.col("original_offset").isNotNull())


def late_records(records: DataFrame) -> DataFrame:
    """Records with an earlier offset in their topic partition carrying a later
    timestamp, and by how many milliseconds the latest such timestamp exceeds theirs."""
    base = records.select(
        "topic", "partition", "offset", "timestamp", F.unix_millis("timestamp").alias("_ms"),
        F.floor(F.col("offset") / _OFFSET_CHUNK).alias("_chunk"),
    )
    tp = ["topic", "partition"]
    local_w = Window.partitionBy(*tp, "_chunk").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    local = base.withColumn("_local_max", F.max("_ms").over(local_w))
    chunk_max = base.groupBy(*tp, "_chunk").agg(F.max("_ms").alias("_chunk_max"))
    prefix_w = Window.partitionBy(*tp).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunk_prefix = chunk_max.withColumn("_before", F.max("_chunk_max").over(prefix_w)).select(*tp, "_chunk", "_before")
    joined = local.join(chunk_prefix, [*tp, "_chunk"], "left")
    earlier = F.greatest(F.col("_local_max"), F.col("_before"))
    return joined.filter(earlier > F.col("_ms")).select(
        *tp, "offset", "timestamp", (earlier - F.col("_ms")).cast("bigint").alias("lateness_ms")
    )


def latest_per_job(parsed: DataFrame) -> DataFrame:
    """The most recent parsed record of each job by timestamp; ties go to the smaller
    topic, then the larger partition, then the larger offset."""
    ok = parsed.filter(F.col("job").isNotNull())
    per_topic = ok.groupBy("job", "topic").agg(
        F.max_by(
            F.struct("partition", "offset", "timestamp", "passed", "failed"),
            F.struct(F.col("timestamp"), F.col("partition"), F.col("offset")),
        ).alias("best")
    )
    # At most one row per job and topic remains, so this window is small.
    w = Window.partitionBy("job").orderBy(F.desc("best.timestamp"), F.asc("topic"), F.desc("best.partition"), F.desc("best.offset"))
    return (
        per_topic.withColumn("_rank", F.row_number().over(w))
        .filter(F.col("_rank") == 1)
        .select("job", "topic", "best.partition", "best.offset", "best.timestamp", "best.passed", "best.failed")
    )


def utc_day(ts) -> "F.Column":
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def daily(both: DataFrame) -> DataFrame:
    """Per topic and UTC day: records, parsed records, redeliveries, summed counts.

    Input: ``parse_and_flag`` output.
    """
    counted = F.col("job").isNotNull() & F.col("original_offset").isNull()
    return (
        both.groupBy("topic", utc_day(F.col("timestamp")).alias("day"))
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_if(F.col("job").isNotNull()).alias("parsed"),
            F.count_if(F.col("original_offset").isNotNull()).alias("redeliveries"),
            F.coalesce(F.sum(F.when(counted, F.col("passed"))), F.lit(0)).cast("bigint").alias("passed_sum"),
            F.coalesce(F.sum(F.when(counted, F.col("failed"))), F.lit(0)).cast("bigint").alias("failed_sum"),
        )
    )


def recovery_rates(flagged: DataFrame) -> DataFrame:
    """Per recovery job and UTC month: messages, recovered and unrecovered sums, share.

    Input: ``parse_and_flag`` output.
    """
    both = flagged.filter(
        F.col("job").isin("date_repair", "type_recovery") & F.col("original_offset").isNull()
    )
    out = both.groupBy("job", F.trunc(utc_day(F.col("timestamp")), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum("passed").alias("recovered"),
        F.sum("failed").alias("unrecovered"),
    )
    denom = F.col("recovered") + F.col("unrecovered")
    return out.withColumn("recovery_share", F.when(denom != 0, F.col("recovered") / denom))


def _linked(starts: DataFrame, followers: DataFrame, lookback_hours: int) -> DataFrame:
    """Pairs ``start_id``, ``follower_id`` of messages that report the same number of rows.

    ``starts`` has ``id``, ``at`` (milliseconds) and ``totals``, the numbers of rows it may
    have handed on; ``followers`` has ``id``, ``at`` and ``total``.  A follower belongs to the
    latest start with its total in the hours before it, and each start has one follower, the
    earliest.  Totals are matched day by day, so a common total such as 0 fills no task.
    """
    day = F.floor(F.col("at") / _DAY_MS)
    offers = starts.select("id", "at", F.explode(F.array_distinct(F.array_compact("totals"))).alias("total"))
    offers = offers.select("total", F.explode(F.array(day, day + 1)).alias("day"), "at", F.lit(False).alias("follows"), "id")
    both = offers.union(followers.select("total", day, "at", F.lit(True), "id"))
    so_far = Window.partitionBy("total", "day").orderBy("at", "follows", "id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    latest = F.last(F.when(~F.col("follows"), F.struct("at", "id")), ignorenulls=True).over(so_far)
    near = both.withColumn("start", latest).filter(F.col("follows") & (F.col("at") - F.col("start.at") <= lookback_hours * 3_600_000))
    return near.groupBy(F.col("start.id").alias("start_id")).agg(F.min(F.struct("at", "id"))["id"].alias("follower_id"))


def reconstruct_runs(flagged: DataFrame, lookback_hours: int = RUN_LOOKBACK_HOURS) -> DataFrame:
    """Link the messages of each chain run by their counts.

    A repair reports as many rows as its date gate rejected, and a recovery as many as its
    type gate rejected.  A type gate reports the rows that the date gate accepted, with the
    repaired ones unless the repair came later.  Time settles ties: see ``_linked``.  A type
    gate's message leaves out rows without a type, so type gates that fit no date gate
    exactly go to the latest one before them that is still free.

    One row per run, named by its first job's message.  Every parsed message that is no
    redelivery appears in one row; one that fits no other message has a row of its own.
    ``complete`` tells whether all four messages were found, ``counts_agree`` whether the
    type gate of a complete run reports no more rows than the date jobs let through.  Input: ``parse_and_flag`` output.

    Every step uses the one before it several times, so each is written and read back.
    """
    work = Scratch(flagged.sparkSession, "reconstruct_runs")
    messages_of_runs = work.keep(flagged.filter(F.col("job").isNotNull() & F.col("original_offset").isNull()), "messages")
    message = F.struct(
        F.struct("topic", "partition", "offset").alias("id"), F.unix_millis("timestamp").alias("at"), "timestamp", "passed", "failed")

    def of(job: str) -> DataFrame:
        return messages_of_runs.filter(F.col("job") == job).select(message.alias(job))

    def joined(first: DataFrame, start: str, second: DataFrame, follower: str, totals: list, rest_by_time: bool = False) -> DataFrame:
        """``first`` and ``second`` side by side where linked, and the rest of both."""
        starts = first.filter(F.col(start).isNotNull()).select(f"{start}.id", f"{start}.at", F.array(*totals).alias("totals"))
        followers = second.filter(F.col(follower).isNotNull()).select(
            f"{follower}.id", f"{follower}.at", (F.col(f"{follower}.passed") + F.col(f"{follower}.failed")).alias("total"))
        links = _linked(starts, followers, lookback_hours)
        if rest_by_time:
            links = work.keep(links, "links")
            free_starts = starts.join(links, F.col("id") == F.col("start_id"), "left_anti").withColumn("totals", F.array(F.lit(0).cast("long")))
            free_followers = followers.join(links, F.col("id") == F.col("follower_id"), "left_anti").withColumn("total", F.lit(0).cast("long"))
            links = links.union(_linked(free_starts, free_followers, lookback_hours))
        led = first.join(links, F.col(f"{start}.id") == F.col("start_id"), "left")
        return led.join(second, F.col("follower_id") == F.col(f"{follower}.id"), "full").drop("start_id", "follower_id")

    dates = work.keep(joined(of("date_gate"), "date_gate", of("date_repair"), "date_repair", [F.col("date_gate.failed")]), "dates")
    types = work.keep(joined(of("type_gate"), "type_gate", of("type_recovery"), "type_recovery", [F.col("type_gate.failed")]), "types")
    accepted = F.col("date_gate.passed")
    runs = joined(dates, "date_gate", types, "type_gate", [accepted + F.col("date_repair.passed"), accepted], rest_by_time=True)

    jobs = ("date_gate", "date_repair", "type_gate", "type_recovery")
    complete = F.lit(True)
    for job in jobs:
        complete = complete & F.col(job).isNotNull()
    fits = F.col("type_gate.passed") + F.col("type_gate.failed") <= accepted + F.col("date_repair.passed")
    first = F.coalesce(*jobs)
    return runs.select(
        first["id"]["topic"].alias("topic"), first["id"]["partition"].alias("partition"), first["id"]["offset"].alias("offset"),
        first["timestamp"].alias("run_start"),
        accepted.alias("date_accepted"), F.col("date_gate.failed").alias("date_rejected"),
        F.col("date_repair.passed").alias("date_repaired"), F.col("date_repair.failed").alias("date_unrepaired"),
        F.col("type_gate.passed").alias("type_accepted"), F.col("type_gate.failed").alias("type_rejected"),
        F.col("type_recovery.passed").alias("type_recovered"), F.col("type_recovery.failed").alias("type_unrecovered"),
        complete.alias("complete"), F.coalesce(complete & fits, F.lit(False)).alias("counts_agree"))
