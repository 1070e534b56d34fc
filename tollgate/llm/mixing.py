"""Mixing sources to target shares by Poisson replication.

A document of a source whose target is r times its present share is repeated r times
on average: its number of copies is drawn from the Poisson distribution with mean r by
inverting a uniform number made from its identifier and a seed.  Every document is
drawn on its own, so no source is ever gathered in one place and any lost task repeats
the same draw.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgate.llm.text import filled
from tollgate.session import new_workspace, ship_package

COPIES_AT_ONCE = 1 << 16  # of one document, so that a short one in a tiny source fits in memory


def uniform(seed: int, *keys: Column) -> Column:
    """A number in [0, 1) that depends on the keys and the seed alone."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) / F.lit(float(1 << 53))


def poisson_steps(rate: float) -> tuple[int, list[float]]:
    """``first`` and P(X <= k) for k = first, first + 1, ... until no double lies above, for a mean ``rate``.

    X is smaller than ``first`` with a chance that no double shows.
    """
    first = max(0, math.ceil(rate - 9 * math.sqrt(rate)))
    steps, total, k = [], 0.0, first
    while k <= rate or math.exp(-rate + k * math.log(rate) - math.lgamma(k + 1)) > 1e-18:
        total += math.exp(-rate + k * math.log(rate) - math.lgamma(k + 1))
        steps.append(min(total, 1.0))
        k += 1
    return first, steps


def mix_sources(
    docs: DataFrame, weights: dict[str, float] | None = None, size: int | None = None, seed: int = 17,
    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
) -> DataFrame:
    """The documents repeated so that each source has its target share of the characters.

    By default all sources that ``docs`` holds get equal shares; the documents without a
    source count as one source.  ``weights`` gives other shares (scaled to sum 1); sources
    without one, or with weight 0, are then left out, as are documents whose source is NULL
    unless ``weights`` has the key None.  ``size`` is the expected number of characters of
    the result; by default as many as the chosen sources have now.  The rows keep all columns
    of ``docs`` and come in an order that is random over the whole result: files and their
    rows can be read in sequence.

    A document that is drawn k times comes k times, not at all for k = 0.  NULL texts
    count as empty.  A source without any characters cannot reach a share: its documents are
    drawn once on average.  Rows that share an identifier get the same number of copies.  An
    empty input or one without chosen sources gives no rows.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = new_workspace(spark, "mix")
    docs.groupBy(F.col(source_col).alias("source")).agg(
        F.sum(F.char_length(filled(F.col(text_col)))).alias("chars")).write.parquet(f"{folder}/lengths")
    present = spark.read.parquet(f"{folder}/lengths").withColumn("weight", F.lit(1.0))
    if weights is not None:
        kind = present.schema["source"].dataType.simpleString()
        given = spark.createDataFrame([(s, float(w)) for s, w in weights.items()], f"named {kind}, given double")
        present = present.join(given, F.col("source").eqNullSafe(F.col("named"))).select("source", "chars", F.col("given").alias("weight")).filter("weight > 0")
    total, share, sources = present.agg(F.sum("chars"), F.sum(F.when(F.col("chars") > 0, F.col("weight"))), F.count("*")).first()
    if not sources:
        return docs.limit(0)

    # One row for each source, stored so that the planner knows how small the table is.
    rate = F.when(F.col("chars") > 0, F.lit(float(size or total)) * F.col("weight") / F.lit(share) / F.col("chars")).otherwise(1.0)
    steps = F.udf(poisson_steps, "first int, steps array<double>", useArrow=False)
    present.select(F.col("source").alias("_mix_source"), steps(rate).alias("_mix_steps")).write.parquet(f"{folder}/steps")
    drawn = docs.join(spark.read.parquet(f"{folder}/steps"), F.col(source_col).eqNullSafe(F.col("_mix_source")))

    draw, place, count = uniform(seed, F.col(id_col)), "_mix_place", "_mix_count"
    copies = F.col("_mix_steps.first") + F.size(F.filter("_mix_steps.steps", lambda step: step <= draw))
    repeated = drawn.withColumn(count, copies).drop("_mix_source", "_mix_steps").filter(F.col(count) > 0)
    before = F.explode(F.sequence(F.lit(0), F.col(count) - 1, F.lit(COPIES_AT_ONCE)))
    numbers = F.sequence(F.col(place) + 1, F.least(F.col(count), F.col(place) + COPIES_AT_ONCE))
    repeated = repeated.withColumn(place, before).withColumn(
        place, F.explode(F.transform(numbers, lambda k: F.xxhash64(F.lit(seed + 1), F.col(id_col), k))))
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return repeated.repartition(partitions, place).sortWithinPartitions(place).drop(place, count)
