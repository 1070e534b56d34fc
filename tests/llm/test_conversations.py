"""Repaired conversations against a plain search over all edits.  All messages are made up for the test."""

import functools
import hashlib
import random

import pytest

from tollgate.llm import conversations
from tollgate.llm.conversations import conversation_digests, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, place int, tree string"  # the last two clash with names inside


def plain_repair(rows):
    """The report on one conversation and its repaired messages."""
    def order(row):
        turn, role, text = row[1], row[2] or "", row[3] or ""
        return turn is not None, turn or 0, role.encode(), hashlib.md5(f"{len(role.encode())}:{role}{text}".encode()).hexdigest()

    rows = [(turn, role or "", text or "") for _, turn, role, text, *_ in sorted(rows, key=order)]
    faults, seen = [], set()
    for _, role, text in rows:
        bare = text.strip(" \t\n\v\f\r")
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else "")
        seen.add((role, text))
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}

    @functools.cache
    def best(i, last, inserted=0):
        """Cheapest edits from message ``i`` on, and the roles that they leave."""
        ways = [(0, "", ())] if i == len(rows) and last in ("", "a") else []
        if inserted < 3:
            ways += [(c + 2, "I" + e, (r, *rest)) for r in follows[last] if r != "s" for c, e, rest in best(i, r, inserted + 1)]
        if i < len(rows):
            ways += [(c + 3, "D" + e, rest) for c, e, rest in best(i + 1, last)]
            if faults[i] not in ("blank", "duplicate"):
                late = faults[i] == "truncated"
                ways += [(c + late, "K" + e, (r, *rest)) for r in follows[last] if r == rows[i][1][:1] for c, e, rest in best(i + 1, r)]
                ways += [(c + late + 2, "R" + e, (r, *rest)) for r in follows[last] if r != "s" for c, e, rest in best(i + 1, r)]
        return [min(ways)] if ways else []

    cost, audit, roles = best(0, "")[0]
    left, source, roles = [], iter(rows), iter(roles)
    for edit in audit:
        message = next(source) if edit != "I" else (None, "", "")
        if edit != "D":
            role = {"u": "user", "a": "assistant", "s": "system"}[next(roles)]
            left.append((message[1] if edit == "K" else role, message[2]))
    turns = {t for t, *_ in rows if t is not None}
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit), left


def made_conversations(dice, n, longest):
    rows = []
    for conv in [None, *range(n)]:
        for turn in range(dice.randrange(1, longest)):
            role = dice.choice(["user", "assistant"] * 4 + ["system", "tool", "", None])
            text = dice.choice([None, "", " \n", "No end", "Wait...", "Yes. ", f"Message {turn}.", f"Message {turn}?", "x" * 3000 + "."])
            rows.append((conv, dice.choice([None, turn, turn, turn + 3]), role, text, 1, "x"))
    return rows


@pytest.mark.parametrize("spans", [2, 64])
def test_repair(spark, monkeypatch, spans):
    monkeypatch.setattr(conversations, "SPANS", spans)
    rows = made_conversations(random.Random(spans), 60, 12)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    report, repaired = repair_conversations(docs)
    messages, digests = {}, {r.conv_id: r.digest for r in conversation_digests(repaired).collect()}
    for r in repaired.orderBy("position").collect():
        messages.setdefault(r.conv_id, []).append((r.role, r.text))
    found = {r.conv_id: tuple(r)[1:] for r in report.collect()}
    assert set(found) == {r[0] for r in rows}
    for conv in found:
        want, left = plain_repair([r for r in rows if r[0] == conv])
        assert found[conv] == want and messages.get(conv, []) == left
        assert digests.get(conv) == (hashlib.sha256("\n".join(f"{r}:{t}" for r, t in left).encode()).hexdigest() if left else None)


def test_one_long_conversation(spark):
    rows = [(7, i, "user" if i % 2 == 0 or i == 501 else "assistant", f"Message {i}.", 1, "") for i in range(1000)]
    report, repaired = repair_conversations(spark.createDataFrame(rows, SCHEMA))
    assert [tuple(r) for r in report.collect()] == [(7, 0, 0, 0, 0, 2, 2, "K" * 501 + "R" + "K" * 498)]
    assert repaired.count() == 1000


def test_an_empty_table(spark):
    report, repaired = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert report.count() == repaired.count() == conversation_digests(repaired).count() == 0
