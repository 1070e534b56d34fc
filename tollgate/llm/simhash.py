"""Fingerprints of documents that differ in few bits when the texts differ little.

Every pair of neighbouring words votes on 64 bits with the bits of its hash, weighted by
the length of the words; the majority decides.  Fingerprints within a Hamming radius r are found with permuted
tables: cut into blocks, two of them agree in all but r blocks at least, so each choice
of that many blocks is a table in which they share a key.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgate.llm.licenses import SEPARATORS
from tollgate.llm.text import ascii_lower, filled

BITS = 64
HALVES = 0x0000000100000001  # the lowest bit of either half of a 64-bit number
BLOCKS = 6


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", also: tuple[str, ...] = ()) -> DataFrame:
    """``id_col`` and ``fingerprint`` (64-bit integer), one row per distinct identifier.

    ``also`` names further columns to return; rows that differ in them are told apart.

    Equal texts have equal fingerprints.  A text without words, NULL included, has the
    fingerprint 0.  Rows that share an identifier, or have none, vote together.
    """
    words = F.filter(F.split(ascii_lower(filled(F.col(text_col))), SEPARATORS), lambda w: w != "")
    split = docs.select(F.col(id_col).alias("id"), words.alias("words"), *also)
    terms = split.select("id", *also, F.explode_outer(F.transform("words", lambda w, i: F.struct(
        F.xxhash64(w, F.get("words", i + 1)).alias("hash"), F.char_length(w).cast("long").alias("weight")))).alias("term"))
    # Two bits are counted in one sum, one in either half of the number.
    terms = terms.select("id", *also, F.col("term.hash").alias("hash"), F.coalesce("term.weight", F.lit(0)).alias("weight"))
    votes = [F.sum(F.shiftright("hash", i).bitwiseAND(F.lit(HALVES)) * F.col("weight")).alias(f"v{i}") for i in range(BITS // 2)]
    counted = terms.groupBy("id", *also).agg(F.sum("weight").alias("total"), *votes)

    def majority(i: int) -> Column:
        low = F.col(f"v{i}").bitwiseAND(F.lit(0xFFFFFFFF)) * 2 > F.col("total")
        high = F.shiftrightunsigned(f"v{i}", 32) * 2 > F.col("total")
        return F.when(low, F.lit(1 << i)).otherwise(F.lit(0)).bitwiseOR(
            F.when(high, F.shiftleft(F.lit(1).cast("long"), i + 32)).otherwise(F.lit(0)))

    bits = majority(0)
    for i in range(1, BITS // 2):
        bits = bits.bitwiseOR(majority(i))
    return counted.select(F.col("id").alias(id_col), F.coalesce(bits, F.lit(0)).cast("long").alias("fingerprint"), *also)


def likeness(a: Column, b: Column) -> Column:
    """The share of equal bits, scaled so that unrelated texts get about 0 and equal ones 1."""
    return F.greatest(F.lit(0.0), 1 - F.bit_count(a.bitwiseXOR(b)) / F.lit(BITS / 2))


def within_radius(prints: DataFrame, radius: int = 3, blocks: int = BLOCKS) -> DataFrame:
    """All pairs of distinct fingerprints that differ in at most ``radius`` bits.

    Returns ``a``, ``b`` (a < b) and ``distance``.  Rows with equal fingerprints count as one,
    so a group of copies adds no pairs.  NULL fingerprints are ignored.
    """
    if not 0 <= radius < blocks:
        raise ValueError("the radius must be smaller than the number of blocks")
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    masks = [sum(1 << bit for bit in range(lo, hi)) for lo, hi in zip(edges, edges[1:], strict=False)]
    signed = [m - (1 << 64) if m >= 1 << 63 else m for m in (sum(c) for c in combinations(masks, blocks - radius))]
    distinct = prints.select("fingerprint").filter("fingerprint is not null").distinct()
    tables = distinct.select("fingerprint", F.posexplode(F.array(*(F.col("fingerprint").bitwiseAND(F.lit(m)) for m in signed))).alias("table", "key"))
    left, right = tables.withColumnRenamed("fingerprint", "a"), tables.withColumnRenamed("fingerprint", "b")
    near = left.join(right, ["table", "key"]).filter("a < b").withColumn("distance", F.bit_count(F.col("a").bitwiseXOR(F.col("b"))))
    return near.filter(F.col("distance") <= radius).select("a", "b", "distance").distinct()
