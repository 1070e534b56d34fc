"""The manifest against trees built level by level in plain Python."""

import hashlib
import random

import pytest

from tollgate.llm.merkle import fold, merkle_manifest, proof_digest, row_digest
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, place int"  # "place" clashes with a name inside


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(*values):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def grow(nodes, fanout):
    """The root of ``(name, digest)`` nodes, and each name's siblings on the way up."""
    proofs = {name: "" for name, _ in nodes}
    level = [([name], digest) for name, digest in nodes]
    while len(level) > 1:
        above = []
        for start in range(0, len(level), fanout):
            run = level[start:start + fanout]
            for at, (names, _) in enumerate(run):
                for name in names:
                    proofs[name] += "".join(d for i, (_, d) in enumerate(run) if i != at)
            above.append(([n for names, _ in run for n in names], sha("".join(d for _, d in run))))
        level = above
    return level[0][1], proofs


def plain_manifest(rows, fanout):
    groups = {}
    for i, text, lang, _ in rows:
        groups.setdefault(lang, []).append((i, leaf(i, text, lang)))
    ordered = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: grow(sorted(groups[g]), fanout) for g in ordered}
    root, tops = grow([(g, trees[g][0]) for g in ordered], fanout)
    return {(i, d, trees[g][0], root, sha(trees[g][1][i] + tops[g])) for g in ordered for i, d in groups[g]}


@pytest.mark.parametrize("fanout", [2, 8])
def test_manifest(spark, fanout):
    dice = random.Random(fanout)
    langs = ["en"] * 130 + [None] * 17 + ["é", "", "z", "one"] + ["de"] * 64 + [f"l{i}" for i in range(20)]
    rows = [(i * 7, dice.choice([None, "", "Text é 😀", "x" * 3000]), lang, 1) for i, lang in enumerate(langs)]
    dice.shuffle(rows)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    copy = row_digest(F.col("doc_id"), F.lower("text"), F.col("lang"))
    found = merkle_manifest(docs, ["doc_id", "text", "lang"], fanout=fanout, also={"copy": copy})
    result = found.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("path")), fold(F.col("leaf"), F.col("path")), fold(F.col("copy"), F.col("path"))).collect()
    assert {tuple(r[:5]) for r in result} == plain_manifest(rows, fanout)
    changed = {i for i, text, *_ in rows if text == "Text é 😀"}
    for r in result:
        assert r[5] == r.root and (r[6] == r.root) == (r.doc_id not in changed)


def test_repeated_rows_missing_identifiers_and_an_empty_table(spark):
    rows = [(None, "a", "en", 1)] * 3 + [(5, "b", "en", 1), (5, "a", "en", 1), (5, "b", "en", 1)]
    digests = sorted(leaf(5, t, "en") for t in "bab")
    want = grow(list(enumerate([leaf(None, "a", "en")] * 3 + digests)), 8)[0]
    found = merkle_manifest(spark.createDataFrame(rows, SCHEMA), ["doc_id", "text", "lang"]).collect()
    assert len(found) == 6 and {r.root for r in found} == {r.subroot for r in found} == {want}
    assert merkle_manifest(spark.createDataFrame([], SCHEMA), ["text"]).count() == 0
