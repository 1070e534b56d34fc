"""Near duplicates through a forest of sorted signatures.

A document is the set of its five-word shingles; 64 minimum hashes stand for the set.
Each of several trees orders these hashes differently and sorts all documents by them.
Neighbours in a sorted tree share the longest prefixes, so they are the candidates.
Where many documents share a prefix, the nearest neighbours are those that agree further
down: the depth follows from how crowded a region is.  Every document has the same small
number of candidates per tree, however large its group.

Candidates whose signatures agree are confirmed on the full sets of shingles.  Documents
with equal sets are one node throughout, and confirmed links are joined to components.  This
is done twice.  The nearest row in a few trees joins most of every group; then all
trees are searched, but only for links between different components.  So a member of a large group
does not bring a link to every other one it meets.

In a crowded region the nearest neighbours of a document may all be a little too different,
while some member further away is not.  Such a document has candidates that agree but for
the full sets.  Documents joined by such likely pairs are a region, and those outside its
largest component are compared with the whole region, in blocks.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgate.llm.components import connected_components
from tollgate.llm.skew import join_by_frequency
from tollgate.llm.text import each, filled, slices
from tollgate.session import Scratch, ship_package

SHINGLE_WORDS = 5
HASHES = 64
TREES = 16
FIRST_TREES = 4  # in which only the nearest row is taken at first
DEPTH = 10  # hashes in a tree's sort key
SHARED = 3  # of which candidates share at least so many
NEIGHBOURS = 4  # rows before each row of a sorted tree
DOUBT = 0.22  # signatures may underestimate the similarity by this much
BLOCK_SHINGLES = 1 << 18  # shingles, about, of the documents that are compared as one block
LEAST_SHINGLES = 128  # that a document counts for there, so that a block has few documents
FREQUENT = 1024  # pairs of documents with a common shingle, from which a matrix counts them

_random = np.random.default_rng(20)
MULTIPLIERS = _random.integers(0, 1 << 63, HASHES, np.uint64) * np.uint64(2) + np.uint64(1)
ORDERS = np.array([_random.permutation(HASHES)[:DEPTH] for _ in range(TREES)])
STEP = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def shingles(text: str) -> np.ndarray:
    """The sorted hashes of the distinct shingles: five words each, or all words if fewer."""
    words = text.encode().lower().split()  # bytes: lowers A to Z and splits at ASCII white space only
    if not words:
        return np.array([], np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(len(words), SHINGLE_WORDS)
    joined = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        joined = _mixed(joined * STEP + hashes[i:len(hashes) - size + 1 + i])
    return np.unique(joined)


def signature(found: np.ndarray) -> bytes:
    """The smallest value of each hash function over the shingles."""
    lowest = np.full(HASHES, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(found), 1024):
        lowest = np.minimum(lowest, (found[start:start + 1024, None] * MULTIPLIERS).min(0))
    return (lowest >> np.uint64(32)).astype(np.uint32).tobytes()


def _summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in (part for batch in batches for part in slices(batch, "text")):
        sizes, digests, signatures = [], [], []
        for text in each(part.column("text")):
            found = shingles(text)
            sizes.append(len(found))
            digests.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None)
            signatures.append(signature(found) if len(found) else None)
        yield pa.RecordBatch.from_arrays(
            [part.column("id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(signatures, pa.binary())],
            names=["id", "size", "digest", "signature"])


def _candidates(nodes: DataFrame, trees: int, back: int, percent: int) -> DataFrame:
    """Pairs of nodes of different components that are neighbours in one of the first ``trees``.

    ``nodes`` has ``id``, ``component`` and ``signature``.  A neighbour is one of ``back`` rows before a row
    that share the start of its key.  Behind the key lie four bits of every hash of the signature.  Where too few of them
    agree, the signatures can't either, so documents that only have a passage in common are not paired.
    """
    depth, prefix = 1 + 2 * DEPTH, 1 + 2 * SHARED
    width, needed = depth + HASHES // 2, HASHES * (percent / 100 - DOUBT)

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each node a row per tree: the tree's number and its first hashes as one sortable key."""
        for batch in batches:
            if not batch.num_rows:
                continue
            table = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint32).reshape(-1, HASHES)
            bits = (table & 0xF).astype(np.uint8)
            bits = bits[:, ::2] << 4 | bits[:, 1::2]
            for tree, order in enumerate(ORDERS[:trees]):
                keys = np.ascontiguousarray((table[:, order] & 0xFFFF).astype(">u2")).view(np.uint8)
                keys = np.hstack([np.full((len(keys), 1), tree, np.uint8), keys, bits])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), batch.column("component"), pa.array([k.tobytes() for k in keys], pa.binary())], names=["id", "component", "key"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, keys = np.empty((0, 2), np.int64), np.empty((0, width), np.uint8)
        for batch in batches:
            before = min(len(ids), back)
            fresh = np.stack([batch.column(n).to_numpy(zero_copy_only=False) for n in ("id", "component")], axis=1)
            ids = np.concatenate([ids[len(ids) - before:], fresh])
            fresh = np.frombuffer(b"".join(batch.column("key").to_pylist()), np.uint8).reshape(-1, width)
            keys = np.concatenate([keys[len(keys) - before:], fresh])
            for far in range(1, min(back, len(ids) - 1) + 1):
                first = max(before, far)  # pairs within the rows carried over are known
                own, other = ids[first:], ids[first - far:len(ids) - far]
                near = (keys[first:, :prefix] == keys[first - far:len(keys) - far, :prefix]).all(1) & (own[:, 1] != other[:, 1])
                near = np.flatnonzero(near)
                differ = keys[first + near, depth:] ^ keys[first - far + near, depth:]
                near = near[(differ & 0x0F == 0).sum(1) + (differ & 0xF0 == 0).sum(1) >= needed]
                a, b = own[near, 0], other[near, 0]
                yield pa.RecordBatch.from_pydict({"a": np.minimum(a, b), "b": np.maximum(a, b)})

    partitions = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    forest = nodes.select("id", "component", "signature").mapInArrow(plant, "id long, component long, key binary")
    return forest.repartitionByRange(partitions, "key", "id").sortWithinPartitions("key", "id").mapInArrow(meet, "a long, b long").filter("a != b").distinct()


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in (part for batch in batches for part in slices(batch, "text")):
        found = [shingles(text).tobytes() for text in each(part.column("text"))]
        yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(found, pa.binary())], names=["id", "found"])


def _common(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many shingles each set on the left has in common with each on the right."""
    sides = []
    for found in (left, right):
        flat, row = np.concatenate(found), np.repeat(np.arange(len(found)), [len(f) for f in found])
        order = np.argsort(flat, kind="stable")
        sides.append((flat[order], row[order]))
    both = np.intersect1d(np.unique(sides[0][0]), np.unique(sides[1][0]), assume_unique=True)
    (first, n), (first_right, n_right) = (
        (np.searchsorted(flat, both), np.searchsorted(flat, both, "right") - np.searchsorted(flat, both)) for flat, _ in sides)

    def entries(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """All places of the runs that start there."""
        return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())

    # Shingles of few pairs are counted pair by pair, the others as a product of matrices.
    rare = n * n_right < FREQUENT
    mine = entries(first[rare], n[rare])
    partners = np.repeat(n_right[rare], n[rare])
    theirs = entries(np.repeat(first_right[rare], n[rare]), partners)
    cells = np.repeat(sides[0][1][mine], partners) * len(right) + sides[1][1][theirs]
    common = np.bincount(cells, minlength=len(left) * len(right)).reshape(len(left), len(right))
    often = np.flatnonzero(~rare)
    for start in range(0, len(often), 1024):
        columns, factors = often[start:start + 1024], []
        for (_, row), starts, lengths, height in ((sides[0], first, n, len(left)), (sides[1], first_right, n_right, len(right))):
            factor = np.zeros((height, len(columns)), np.float32)
            factor[row[entries(starts[columns], lengths[columns])], np.repeat(np.arange(len(columns)), lengths[columns])] = 1
            factors.append(factor)
        common += (factors[0] @ factors[1].T).astype(np.int64)
    return common


def _missing_links(docs: DataFrame, likely: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between different components of a region.

    ``docs`` has ``id``, ``size``, ``component`` and ``region``.  The documents outside the largest
    component of a region are compared with the whole region, so no two components of it
    stay uncompared.  Both sides are dealt into blocks, and every pair of blocks is a group
    of its own, so no group grows with the region.  Returns one link (``a``, ``b``) at least
    for each document and component that it is linked with.
    """
    weight = F.sum(F.greatest("size", F.lit(LEAST_SHINGLES)))
    parts = docs.groupBy("region", "component").agg(F.count("*").alias("n"), weight.alias("weight"))
    regions = parts.groupBy("region").agg(
        F.max(F.struct("n", "component", "weight")).alias("main"), F.count("*").alias("parts"), F.sum("weight").alias("weight"),
        (F.pow(F.sum("n"), F.lit(2)) - F.sum(F.pow("n", F.lit(2)))).alias("apart"))  # twice the pairs of different components
    compared = likely.join(docs.select(F.col("id").alias("a"), "region"), "a").groupBy("region").agg(F.count("*").alias("pairs"))
    # Where every pair was a likely one, all have been compared already.
    blocks = regions.join(compared, "region").filter("parts > 1 and 2 * pairs < apart").select(
        "region", F.col("main.component").alias("main"),
        F.ceil((F.col("weight") - F.col("main.weight")) / BLOCK_SHINGLES).alias("guest_blocks"), F.ceil(F.col("weight") / BLOCK_SHINGLES).alias("all_blocks"))
    everyone = docs.join(blocks, "region")

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        """The side's documents with their sets, once for each block of the other side."""
        placed = side.withColumn(own, F.pmod(F.xxhash64("id"), f"{own}s"))
        return placed.join(sets, "id").withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{other}s") - 1))).select(
            "region", "guest_block", "all_block", "id", "component", "found")

    def compare(guests: pa.Table, everyone: pa.Table) -> pa.Table:
        a, b = np.array([], np.int64), np.array([], np.int64)
        if guests.num_rows and everyone.num_rows:
            (a, home, own), (b, component, found) = (
                (side.column("id").to_numpy(), side.column("component").to_numpy(), [np.frombuffer(f, np.uint64) for f in side.column("found").to_pylist()])
                for side in (guests, everyone))
            common = _common(own, found)
            sizes = np.array([len(f) for f in own])[:, None] + np.array([len(f) for f in found])
            guest, host = np.nonzero((100 * common >= percent * (sizes - common)) & (home[:, None] != component))
            one_each = np.unique(np.stack([guest, component[host]]), axis=1, return_index=True)[1]
            a, b = a[guest[one_each]], b[host[one_each]]
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    cell = ["region", "guest_block", "all_block"]
    visiting = dealt(everyone.filter("component != main"), "guest_block", "all_block")
    left = visiting.toDF(*visiting.columns).groupBy(*cell)  # columns of its own, as both sides come from ``docs``
    right = dealt(everyone, "all_block", "guest_block").groupBy(*cell)
    return left.cogroup(right).applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80) -> DataFrame:
    """One row per input row with the group of near duplicates that it belongs to.

    Two documents are linked if their sets of shingles have at least ``percent`` percent in
    common: 100 * intersection >= percent * union.  Words are split at ASCII white space, A
    to Z lower-cased; a text of fewer than five words is one shingle.

    Returns ``id_col``, ``n_shingles``, ``component_id`` (smallest identifier that links lead
    to) and ``kept`` (whether the row has that identifier).  Identifiers are integers.

    A text without words, NULL included, is linked with nothing.  Rows without an
    identifier are compared with nothing: they stay, with a NULL ``component_id``.  Rows that
    share an identifier count as one document with several texts.

    For a ``percent`` of 80 or more, a link at the threshold is missed with a chance below 1 in
    10,000, by the trees and the signatures together, and less above it.  Among thousands of similar documents, most are connected through their nearest
    neighbours, and those that are not are compared with all of them.
    """
    ship_package(docs.sparkSession)
    work = Scratch(docs.sparkSession, "near")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), filled(F.col(text_col)).alias("text"))
    summary = work.keep(texts.mapInArrow(_summarise, "id long, size long, digest binary, signature binary"), "summary")

    with_words = summary.filter("id is not null and digest is not null")
    groups = work.keep(with_words.groupBy("digest").agg(F.min("id").alias("node"), F.count("*").alias("copies")), "groups")
    nodes = with_words.join(groups.select(F.col("node").alias("id"), "digest"), ["id", "digest"], "left_semi").select("id", "size", "signature")
    nodes = work.keep(nodes, "nodes")

    @F.arrow_udf("double")
    def agreement(left: pa.Array, right: pa.Array) -> pa.Array:
        a, b = (np.frombuffer(b"".join(each(s)), np.uint32).reshape(-1, HASHES) for s in (left, right))
        return pa.array((a == b).mean(1), pa.float64())

    @F.arrow_udf("boolean")
    def linked(left: pa.Array, right: pa.Array) -> pa.Array:
        result = []
        for a, b in zip(each(left), each(right), strict=True):
            a, b = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
            both = len(np.intersect1d(a, b, assume_unique=True))
            result.append(100 * both >= percent * (len(a) + len(b) - both))
        return pa.array(result, pa.bool_())

    def likely_pairs(pairs: DataFrame, name: str) -> DataFrame:
        """The pairs whose signatures do not rule a link out."""
        a, b = (nodes.select(F.col("id").alias(s), F.col("size").alias(f"size_{s}"), F.col("signature").alias(f"signature_{s}")) for s in "ab")
        sized = pairs.join(a, "a").join(b, "b").filter(100 * F.least("size_a", "size_b") >= percent * F.greatest("size_a", "size_b"))
        return work.keep(sized.filter(agreement("signature_a", "signature_b") >= percent / 100 - DOUBT).select("a", "b"), name)

    def full_sets(pairs: DataFrame, known: DataFrame | None, name: str) -> DataFrame:
        """The shingles of all documents in ``pairs``, in addition to those already ``known``."""
        involved = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
        if known is not None:
            involved = involved.join(known.select("id"), "id", "left_anti")
        involved = work.keep(involved, f"{name}-ids")
        found = work.keep(texts.join(involved, "id", "left_semi").mapInArrow(_full_sets, "id long, found binary"), name)
        return found if known is None else known.union(found)

    def confirmed(pairs: DataFrame, sets: DataFrame, name: str) -> DataFrame:
        full = pairs.join(sets.toDF("a", "found_a"), "a").join(sets.toDF("b", "found_b"), "b")
        return work.keep(full.filter(linked("found_a", "found_b")).select("a", "b"), name)

    likely = likely_pairs(_candidates(nodes.withColumn("component", F.col("id")), FIRST_TREES, 1, percent), "first-likely")
    sets = full_sets(likely, None, "first-sets")
    first = work.keep(connected_components(confirmed(likely, sets, "first-links"), f"{work.folder}/first-rounds"), "first-components")

    joined = nodes.join(first.toDF("id", "component"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    likely = likely_pairs(_candidates(joined, TREES, NEIGHBOURS, percent), "likely")
    sets = full_sets(likely, sets, "sets")
    nearest = confirmed(likely, sets, "links").union(first)
    nearest = work.keep(connected_components(nearest, f"{work.folder}/rounds"), "components")

    regions = connected_components(likely.union(first), f"{work.folder}/region-rounds").toDF("id", "region")
    placed = nodes.join(regions, "id").join(nearest.toDF("id", "component"), "id", "left")
    placed = work.keep(placed.select("id", "size", "region", F.coalesce("component", "id").alias("component")), "placed")
    more = work.keep(_missing_links(placed, likely, sets, percent), "more")
    component = connected_components(more.union(nearest), f"{work.folder}/last-rounds")

    labelled = groups.join(component, "node", "left").select("digest", "copies", F.coalesce("component", "node").alias("component"))
    members = join_by_frequency(with_words.select("id", "digest"), work.keep(labelled, "labelled"), "digest")
    grouped = members.groupBy("id").agg(F.min("component").alias("component"))
    return summary.select("id", "size").join(grouped, "id", "left").select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"),
        F.col("id").eqNullSafe(F.coalesce("component", "id")).alias("kept"))


def distinct_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80) -> DataFrame:
    """The rows of ``docs``, all columns included, that ``near_duplicates`` keeps."""
    dropped = near_duplicates(docs, id_col, text_col, percent).filter("not kept").select(id_col).distinct()
    return docs.join(dropped, id_col, "left_anti").select(*(f"`{name}`" for name in docs.columns))
