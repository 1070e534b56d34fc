"""Reporter-level reports: name conflicts, rejects, chain fate, availability and gaps.

Every report first reduces rows to one per reporter (or reporter and period)
with a partially aggregated ``groupBy``, so a reporter holding a large share of
the rows costs no more than a small one.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tollgate.functions import rules


def name_conflicts(records: DataFrame) -> DataFrame:
    """Reporter codes with two or more distinct non-NULL names, names sorted by code point."""
    names = records.filter(F.col("r").isNotNull() & F.col("rDesc").isNotNull()).select("r", "rDesc").distinct()
    return (
        names.groupBy("r")
        .agg(F.count(F.lit(1)).alias("name_count"), F.array_sort(F.collect_list("rDesc")).alias("names"))
        .filter(F.col("name_count") > 1)
    )


def top_rejecting_reporters(records: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` reporters with the most date-rejected rows, ties to the smaller code."""
    pd = F.col("publicationDate")
    per_reporter = (
        records.filter(F.col("r").isNotNull())
        .groupBy("r")
        .agg(
            F.count_if(pd.isNotNull() & ~rules.date_ok(pd)).alias("rejected"),
            F.count(F.lit(1)).alias("rows"),
        )
    )
    top = per_reporter.orderBy(F.desc("rejected"), F.asc("r")).limit(k)
    # The window sees at most k rows.
    rank = F.row_number().over(Window.orderBy(F.desc("rejected"), F.asc("r")))
    return top.select(
        rank.cast("int").alias("rank"), "r", "rejected", "rows", (F.col("rejected") / F.col("rows")).alias("share")
    )


def heavy_reporters(records: DataFrame, min_share: float = 0.05) -> DataFrame:
    """Reporters holding at least ``min_share`` of all rows (NULL r counted in the total)."""
    total = records.agg(F.count(F.lit(1))).scalar()
    per_reporter = records.filter(F.col("r").isNotNull()).groupBy("r").agg(F.count(F.lit(1)).cast("double").alias("rows_estimate"))
    return per_reporter.withColumn("share", F.col("rows_estimate") / total).filter(F.col("share") >= min_share)


def chain_fate(classified: DataFrame) -> DataFrame:
    """Per reporter: rows, and where they end after the chain (input: ``classify_chain``)."""
    z = F.col("final_zone")
    return classified.groupBy("r").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(z == "master").alias("master_rows"),
        F.count_if(z == "date_dead_letter").alias("date_dead"),
        F.count_if(z == "type_dead_letter").alias("type_dead"),
        F.count_if(z.isin("date_unknown", "type_unknown")).alias("unknown"),
    )


def availability(master: DataFrame) -> DataFrame:
    """Per reporter, frequency and period: data sets, classifications, last publication day."""
    day = F.substring(rules.first_ok_date(F.col("publicationDate")), 1, 10)
    return (
        master.filter(F.col("r").isNotNull() & F.col("freq").isNotNull() & F.col("ps").isNotNull())
        .groupBy("r", "freq", "ps")
        .agg(
            F.count(F.lit(1)).alias("datasets"),
            F.count_distinct("px").alias("classifications"),
            F.max(day).alias("latest_day"),
        )
    )


def late_publications(master: DataFrame, min_lag: int = 5) -> DataFrame:
    """Master rows published ``min_lag`` or more years after their period."""
    pub_year = F.substring(rules.first_ok_date(F.col("publicationDate")), 1, 4).cast("int")
    return (
        master.filter(F.col("ps").isNotNull())
        .select("r", "rDesc", "ps", rules.period_year(F.col("ps")).alias("_py"), pub_year.alias("publication_year"))
        .withColumn("lag_years", (F.col("publication_year") - F.col("_py")).cast("int"))
        .filter(F.col("lag_years") >= min_lag)
        .drop("_py")
    )


def annual_gaps(master: DataFrame) -> DataFrame:
    """Per reporter, annual periods missing strictly between its first and last year."""
    years = (
        master.filter(F.col("r").isNotNull() & (F.col("freq") == "A") & F.col("ps").between(1000, 9999))
        .select("r", F.col("ps").alias("year"))
        .distinct()
    )
    spans = years.groupBy("r").agg(F.min("year").alias("first"), F.max("year").alias("last"))
    candidates = spans.filter(F.col("last") - F.col("first") > 1).select(
        "r", F.explode(F.sequence(F.col("first") + 1, F.col("last") - 1)).alias("year")
    )
    return candidates.join(years, ["r", "year"], "left_anti").select("r", F.col("year").cast("int").alias("missing_year"))


def quantiles(values: DataFrame, column: str, qs=(0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of one column; rank error at most ``1/accuracy`` of the rows."""
    agg = values.filter(F.col(column).isNotNull()).agg(F.percentile_approx(column, list(qs), accuracy).alias("v"))
    return agg.select(
        F.inline(F.array(*[F.struct(F.lit(float(q)).alias("q"), F.col("v")[i].alias("value")) for i, q in enumerate(qs)]))
    )
