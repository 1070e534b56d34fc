"""Merkle manifest of a dataset: one digest that stands for all rows, and a proof for each.

Every row is a leaf.  The leaves of a group, in order of their identifiers, are the lowest
level of a tree; every ``fanout`` consecutive nodes are hashed into one node of the next
level.  The roots of the groups are in turn the leaves of a last tree, whose root is the
digest of the dataset.  A group can so be checked, or replaced, without the others.

A level is made by an equijoin of its nodes with themselves: the first node of every run
computes the places of its siblings, meets them there and emits the parent.  Nodes carry
their place in the tree as the key, so a group that holds most rows is dealt like any other.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgate.operators.places import numbered
from tollgate.session import Scratch

FANOUT = 8
DIGEST = 64  # characters of a digest in hexadecimal


def row_digest(*values: Column) -> Column:
    """The digest of a row: SHA-256 of its values, each with its length in bytes before it.

    NULL is a lone hyphen, so no two different rows give the same input.
    """
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _levels(leaves: DataFrame, fanout: int, work: Scratch, name: str) -> list[DataFrame]:
    """All levels of the trees, ``leaves`` first.

    Nodes have ``tree``, ``place``, ``size`` (nodes of the tree on this level) and ``digest``;
    above the leaves also ``children``, the digests below them one after the other.
    """
    levels, size = [leaves], leaves.agg(F.max("size")).first()[0] or 0
    while size > 1:
        nodes = levels[-1].filter("size > 1").select("tree", "place", "size", "digest")
        first = nodes.filter(F.col("place") % fanout == 0).select("tree", "size", F.col("place").alias("start"), F.explode(F.sequence(F.lit(0), F.lit(fanout - 1))).alias("slot"))
        met = first.withColumn("place", F.col("start") + F.col("slot")).join(nodes.select("tree", "place", "digest"), ["tree", "place"])
        runs = met.groupBy("tree", "start", "size").agg(F.array_sort(F.collect_list(F.struct("slot", "digest")))["digest"].alias("digests"))
        parents = runs.select(
            "tree", (F.col("start") / fanout).cast("long").alias("place"), F.ceil(F.col("size") / fanout).alias("size"), F.array_join("digests", "").alias("children"))
        levels.append(work.keep(parents.withColumn("digest", F.sha2("children", 256)), f"{name}-{len(levels)}"))
        size = -(-size // fanout)
    return levels


def _paths(levels: list[DataFrame], tops: DataFrame, fanout: int) -> DataFrame:
    """The nodes of the lowest level with the columns of ``tops``, one row per tree, and their ``path``.

    A path has a step for each level up to the root: the slot of the node in its run, and the
    digests of the whole run.  It ends with the ``path`` in ``tops``.
    """
    carried = [name for name in tops.columns if name not in ("tree", "path")]
    above = None
    for level in reversed(levels):
        done = level.filter("size = 1").join(tops, "tree")
        if above is not None:
            runs = above.select("tree", F.col("place").alias("run"), F.col("children").alias("digests"), F.col("path").alias("upper"), *carried)
            met = level.filter("size > 1").withColumn("run", (F.col("place") / fanout).cast("long")).join(runs, ["tree", "run"])
            step = F.struct((F.col("place") % fanout).cast("int").alias("slot"), F.col("digests").alias("run"))
            done = done.unionByName(met.withColumn("path", F.concat(F.array(step), "upper")).drop("run", "digests", "upper"))
        above = done
    return above


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to along its path."""
    return F.aggregate(path, leaf, lambda digest, step: F.sha2(
        F.concat(F.left(step["run"], step["slot"] * DIGEST), digest, F.substr(step["run"], (step["slot"] + 1) * DIGEST + 1)), 256))


def proof_digest(path: Column) -> Column:
    """SHA-256 of all siblings along a path, from the leaf to the root, left to right."""
    siblings = F.transform(path, lambda step: F.concat(F.left(step["run"], step["slot"] * DIGEST), F.substr(step["run"], (step["slot"] + 1) * DIGEST + 1)))
    return F.sha2(F.array_join(siblings, ""), 256)


def merkle_manifest(
    docs: DataFrame,
    columns: list[str],
    id_col: str = "doc_id",
    group_col: str = "lang",
    fanout: int = FANOUT,
    also: dict[str, Column] | None = None,
) -> DataFrame:
    """Every row's leaf digest, its group's root, the dataset's root and the path between them.

    Returns ``id_col``, ``leaf``, ``subroot``, ``root``, ``path`` (for ``fold`` and
    ``proof_digest``) and the columns ``also``, computed from ``docs``.  The digests cover
    ``columns``; others are ignored, whatever their names.

    Groups are ordered by the bytes of ``group_col``, NULL first, and are a group of their own
    if NULL.  Rows of a group are ordered by ``id_col``, NULL first, and those with equal identifiers by
    digest, so the manifest does not depend on how the rows arrive; repeated rows are
    leaves of their own.  A group of one row has its leaf as its root.  An empty table has
    no rows and no root.
    """
    work = Scratch(docs.sparkSession, "merkle")
    also = also or {}
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit("")).alias("tree")
    leaves = docs.select(
        tree, F.col(id_col).alias("id"), row_digest(*(F.col(c) for c in columns)).alias("digest"), F.struct(F.lit(0).alias("_"), *(c.alias(n) for n, c in also.items())).alias("also"))
    groups = _levels(work.keep(numbered(work.keep(leaves, "leaves"), "tree", ["id", "digest"], work, "rows"), "rows"), fanout, work, "group")

    roots = None
    for level in groups:
        part = level.filter("size = 1").select(F.lit("").alias("tree"), F.col("tree").alias("id"), "digest")
        roots = part if roots is None else roots.unionByName(part)
    top = _levels(work.keep(numbered(work.keep(roots, "roots"), "tree", ["id"], work, "groups"), "groups"), fanout, work, "top")
    nothing = F.array().cast("array<struct<slot:int,run:string>>")
    summit = top[-1].filter("size = 1").select("tree", F.col("digest").alias("root"), nothing.alias("path"))
    tops = _paths(top, summit, fanout).select(F.col("id").alias("tree"), F.col("digest").alias("subroot"), "root", "path")
    found = _paths(groups, work.keep(tops, "tops"), fanout)
    return found.select(F.col("id").alias(id_col), F.col("digest").alias("leaf"), "subroot", "root", "path", *(F.col(f"also.{n}") for n in also))
