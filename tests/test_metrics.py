"""Metrics analysis against brute-force statements on invented topic records."""

import datetime as dt
import random

from tests.conftest import normalized
from tollgate.functions import messages
from tollgate.operators import metric_analysis as ma
from tollgate.schema import TOPIC_RECORD_SCHEMA

BASE = dt.datetime(2020, 1, 1, 0, 59, 50)


def _records(seed=7, n=400):
    """Invented records: one message value repeated many times around hour borders."""
    rng = random.Random(seed)
    rows, offset = [], {0: 0, 1: 0}
    for _ in range(n):
        part = rng.choice([0, 1])
        value = rng.choice([b"hot", b"hot", b"hot", b"cold", b""])
        key = rng.choice([b"1", None])
        ts = BASE + dt.timedelta(milliseconds=rng.randrange(0, 3_700_000, 1500))
        rows.append((key, value, "test", part, offset[part], ts, 0))
        offset[part] += 1
    return rows


def _brute_redeliveries(rows):
    out = []
    for k, v, t, p, o, ts, _ in rows:
        earlier = [
            o2 for k2, v2, t2, p2, o2, ts2, _ in rows
            if (t2, p2, k2, v2) == (t, p, k, v) and o2 < o and abs((ts2 - ts).total_seconds()) <= 10
        ]
        if earlier:
            out.append((t, p, o, min(earlier)))
    return out


def _brute_late(rows):
    out = []
    for k, v, t, p, o, ts, _ in rows:
        later = [ts2 for _, _, t2, p2, o2, ts2, _ in rows if (t2, p2) == (t, p) and o2 < o and ts2 > ts]
        if later:
            out.append((t, p, o, ts, int((max(later) - ts).total_seconds() * 1000)))
    return out


def test_redeliveries_split_hot_messages_exactly(spark):
    rows = _records()
    df = spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA)
    assert normalized(ma.redeliveries(df).collect()) == normalized(_brute_redeliveries(rows))


def test_late_records_exact(spark):
    rows = _records(seed=11)
    df = spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA)
    assert normalized(ma.late_records(df).collect()) == normalized(_brute_late(rows))


def test_message_texts_round_trip(spark):
    from pyspark.sql import functions as F

    texts = [(messages.JOB_TOPIC[j], messages.render(j, 12, 345)) for j in messages.JOB_ORDER]
    # Invented damaged texts that must stay unparsed.
    texts += [("test", "Registros sin errores: 12 Registros con errores:"), ("test", ""), ("kafkatopic1", "hola")]
    df = spark.createDataFrame(texts, "topic string, value string")
    job, a, b = messages.parse_columns(F.col("topic"), F.col("value"))
    got = df.select(job.alias("job"), a.alias("a"), b.alias("b")).collect()
    assert [(r.job, r.a, r.b) for r in got[:4]] == [(j, 12, 345) for j in messages.JOB_ORDER]
    assert all(r.job is None and r.a is None for r in got[4:])


def test_overlapping_runs_are_linked_by_their_counts(spark):
    # Invented messages: (run, minute, job, passed, failed).  Run b starts before run a ends.
    sent = [
        ("a", 0, "date_gate", 90, 10), ("b", 1, "date_gate", 70, 30), ("b", 2, "date_repair", 20, 10), ("a", 3, "date_repair", 4, 6),
        ("b", 4, "type_gate", 85, 5), ("a", 5, "type_gate", 87, 7), ("a", 6, "type_recovery", 3, 4), ("b", 7, "type_recovery", 5, 0),
        ("c", 8, "date_gate", 50, 0), ("d", 9, "type_recovery", 500, 1), ("e", 9, "date_repair", 900, 1), ("f", 5000, "date_repair", 29, 1),
    ]
    rows = [("test", 0, i, BASE + dt.timedelta(minutes=m), job, passed, failed, None) for i, (_, m, job, passed, failed) in enumerate(sent)]
    rows.append(("test", 0, 99, BASE, "date_gate", 1, 1, 0))  # a redelivery
    flagged = spark.createDataFrame(
        rows, "topic string, partition int, offset long, timestamp timestamp, job string, passed long, failed long, original_offset long")
    counts = {r.offset: tuple(r)[4:] for r in ma.reconstruct_runs(flagged).collect()}
    none = (None, None)
    assert counts == {
        0: (90, 10, 4, 6, 87, 7, 3, 4, True, True),
        1: (70, 30, 20, 10, 85, 5, 5, 0, True, True),
        8: (50, 0, *none, *none, *none, False, False),
        9: (*none, *none, *none, 500, 1, False, False),
        10: (*none, 900, 1, *none, *none, False, False),
        11: (*none, 29, 1, *none, *none, False, False),
    }
