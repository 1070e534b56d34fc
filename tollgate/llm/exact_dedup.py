"""Exact duplicates by sorting the content.

Sampled splitters deal the normalised texts into ranges, an external sort inside
each range brings equal texts together, and neighbours are compared in full.  Texts
are ordered by their first characters, then by digest: the splitters stay small
however long the texts are, and texts with a common beginning can still be split.

A text that fills more than a range's fair share of the rows would put all its
copies into one range.  Such texts get an equality bucket, as in sample sort: their
copies need no sorting, so they leave the text behind, are dealt by identifier,
and take their group's figures from a table that has at most as many rows as
there are ranges.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tollgate.llm.text import ascii_lower, filled

HEAD_CHARS = 32


def unique_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns included, that ``duplicate_groups`` keeps."""
    return duplicate_groups(docs, id_col, text_col, with_row=True).filter("kept").select("row.*")


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", with_row: bool = False) -> DataFrame:
    """One row per input row with its group of equal texts and whether it stays.

    Texts are equal when identical after lower-casing A to Z.  The row with the
    largest identifier of a group stays.

    Returns ``id_col``, ``keep_id`` (identifier that stays), ``group_size``, ``kept``
    and ``text_sha256`` (hex digest of the normalised text in UTF-8); ``with_row`` adds the
    input row as the struct ``row``.

    A NULL text counts as empty.  Rows without an identifier count in their group
    and stay only if no row of it has one.  Of rows that repeat an identifier and
    its text, one stays.  Other columns are ignored.  An empty input gives no rows.
    """
    spark = docs.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    row = [F.struct(*(docs[name] for name in docs.columns)).alias("row")] if with_row else []
    texts = docs.select(F.col(id_col).alias("id"), ascii_lower(filled(F.col(text_col))).alias("norm"), *row)
    texts = texts.withColumn("digest", F.sha2("norm", 256))

    totals = texts.groupBy("digest").agg(F.max("id").alias("top_id"), F.count("*").alias("copies"))
    fair_share = max(1, docs.count() // ranges)
    # Fewer than ``ranges`` texts can each hold more than one range's share of the rows.
    frequent = totals.filter(F.col("copies") > fair_share)

    kept_row = ["row"] if with_row else []
    keyed = texts.join(F.broadcast(frequent), "digest", "left").select(
        "id", "digest", "top_id", "copies",
        F.when(F.col("copies").isNull(), F.left("norm", F.lit(HEAD_CHARS))).alias("head"),
        F.when(F.col("copies").isNull(), F.col("norm")).alias("norm"),
        F.when(F.col("copies").isNotNull(), F.xxhash64("id")).alias("deal"), *kept_row,
    )
    same = Window.partitionBy("head", "digest", "norm", "deal")
    newest_first = same.orderBy(F.col("id").desc_nulls_last())
    whole = newest_first.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # The windows reuse the ranges: equal keys never straddle one, so nothing is dealt again.
    ranged = keyed.repartitionByRange(ranges, "head", "digest", "deal")
    found = ranged.select(
        "id", "digest",
        F.when(F.col("copies").isNull(), F.first("id").over(whole)).otherwise(F.col("top_id")).alias("keep_id"),
        F.coalesce("copies", F.count("*").over(whole)).alias("group_size"),
        F.row_number().over(newest_first).alias("place"), *kept_row,
    )
    return found.select(
        F.col("id").alias(id_col), "keep_id", "group_size",
        ((F.col("place") == 1) & F.col("id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        F.col("digest").alias("text_sha256"), *kept_row,
    )
