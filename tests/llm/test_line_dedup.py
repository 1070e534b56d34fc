"""Repeated lines against plain Python, also after documents have left the store."""

import hashlib
import random

import numpy as np
import pytest

from tollgate.llm import line_dedup
from tollgate.llm.cuckoo import CuckooFilter
from tollgate.llm.jobs import repeated_lines
from tollgate.llm.line_dedup import LineStore

SCHEMA = "doc_id long, text string, key int, id string"  # "key" and "id" clash with names inside


def plain_lines(rows):
    """Per row: lines, dropped lines, kept text."""
    def key(line):
        return line.strip(" \t\n\v\f\r").encode().lower().decode()

    holders = {}
    for i, text, *_ in rows:
        for line in (text or "").split("\n"):
            if i is not None:
                holders.setdefault(key(line), set()).add(i)
    want = []
    for i, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if i is None or len(key(line)) < 10 or min(holders[key(line)]) == i]
        want.append((i, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(want, key=repr)


def made_rows(ids, dice):
    lines = ["", " ", "short", "nine chr.", "ten chars.", "TEN chars.", "\tten chars.\r", "é" * 9, "é" * 10, "É" * 10, "x" * 50_000, *(f"a line of its own {k}" for k in range(60))]
    return [(i, dice.choice([None, "", *["\n".join(dice.choices(lines, k=dice.randrange(1, 9)))] * 8]), 1, "x") for i in ids]


def result(store, docs):
    return sorted((tuple(r) for r in store.drop_repeats(docs).collect()), key=repr)


def test_lines_come_and_go(spark, workdir, monkeypatch):
    monkeypatch.setattr(line_dedup, "SHARD_KEYS", 16)  # so that the second load needs new filters
    dice = random.Random(1)
    first, second = made_rows([*range(100, 160), None, None, 100, 100], dice), made_rows([*range(60, 99), *range(200, 220)], dice)
    store, loads = LineStore(spark, f"{workdir}/lines"), [spark.createDataFrame(rows, SCHEMA).repartition(3) for rows in (first, second)]
    store.add(loads[0])
    assert result(store, loads[0]) == plain_lines(first)
    store.add(loads[1])
    assert result(store, loads[0].union(loads[1])) == plain_lines(first + second)
    store.remove(spark.createDataFrame([(i,) for i in [*range(60, 99), *range(200, 220), 5000]], "gone long"))
    assert result(store, loads[0]) == plain_lines(first)
    store.add(loads[1])
    assert result(store, loads[0].union(loads[1])) == plain_lines(first + second)


def test_a_line_in_most_documents(spark, workdir):
    rows = [(i, f"the same line everywhere\nline number {i}", 1, "") for i in range(300)]
    docs = spark.createDataFrame(rows, SCHEMA)
    store = LineStore(spark, f"{workdir}/lines")
    store.add(docs)
    assert result(store, docs) == plain_lines(rows)


def test_digests_of_a_table(spark, workdir):
    rows = made_rows(range(50), random.Random(2))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{workdir}/documents.parquet")
    want = [(i, n, dropped, hashlib.sha256(text.encode()).hexdigest()) for i, n, dropped, text in plain_lines(rows)]
    assert sorted((tuple(r) for r in repeated_lines(spark, workdir).collect()), key=repr) == want


def test_an_empty_table(spark, workdir):
    nothing = spark.createDataFrame([], SCHEMA)
    store = LineStore(spark, f"{workdir}/lines")
    store.add(nothing)
    assert result(store, nothing) == []


@pytest.mark.parametrize("n", [0, 1, 3000, 4000])
def test_cuckoo_filter(n):
    keys = np.random.default_rng(n).integers(0, 256, (n + 2000, 16), np.uint8)
    held = CuckooFilter(1024)  # 4096 slots
    held.add(keys[:n])
    assert held.holds(keys[:n]).all() and held.holds(keys[n:]).sum() < 20
    held.remove(keys[:n // 2])
    again = CuckooFilter(1024, held.table.tobytes(), held.stash.tobytes())
    assert again.holds(keys[n // 2:n]).all() and again.holds(keys[:n // 2]).sum() < 20
    again.remove(keys[n // 2:n])
    assert not again.table.any() and not len(again.stash)


def test_keys_that_share_their_buckets():
    twins = np.zeros((20, 16), np.uint8)
    twins[:, 7] = np.arange(20)  # the same mark in the same buckets
    held = CuckooFilter(16)
    held.add(twins)
    assert len(held.stash) == 12
    held.remove(twins[:15])
    assert held.holds(twins[15:]).all()
    held.remove(twins[15:])
    assert not held.table.any() and not len(held.stash)
