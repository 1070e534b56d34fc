"""Landing-based reports against a plain-Python run of the chain over the landed lines."""

import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from tests.conftest import normalized, tables_dir
from tests.linecheck import SKIP, parse
from tollgate.plans import flow_queries as fq

DATE_OK = re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2})T([0]{2}):([0]{2}):([0]{2})")
DATE_DMY = re.compile(r"([0-9]{2})-([0-9]{2})-([0-9]{4})T([0-9]{2}):([0-9]{2}):([0-9]{2})")
TYPE_BAD = re.compile(r"[-0-9_a-z]")
TYPE_RECOVER = re.compile(r"-[0-9]{2}")
COLS = ["type", "freq", "px", "r", "rDesc", "ps", "TotalRecords", "isOriginal", "publicationDate", "isPartnerDetail"]


def _fate(values):
    """(final_zone, stored date, date_repaired, type_recovered) of one parsed record."""
    rec = dict(zip(COLS, values))
    pd, ty = rec["publicationDate"], rec["type"]
    if pd is None:
        return "date_unknown", pd, False, False
    repaired = False
    if not DATE_OK.search(pd):
        pd = DATE_DMY.sub(r"\3-\2-\1T\4:\5:\6", pd)
        if not DATE_OK.search(pd):
            return "date_dead_letter", pd, False, False
        repaired = True
    if ty is None:
        return "type_unknown", pd, repaired, False
    if not TYPE_BAD.search(ty):
        return "master", pd, repaired, False
    if TYPE_RECOVER.search(ty):
        return "master", pd, repaired, True
    return "type_dead_letter", pd, repaired, False


@pytest.fixture(scope="module")
def python_chain():
    table = pq.read_table(f"{tables_dir('odd')}/landing_lines.parquet").to_pylist()
    lines = []
    for row in table:
        p = parse(row["line"])
        if p is SKIP:
            lines.append((row, None))
            continue
        malformed, values, raw = p
        if malformed:
            lines.append((row, ("malformed", None, False, False, values)))
        else:
            zone, pd, rep, rec = _fate(values)
            lines.append((row, (zone, pd, rep, rec, values)))
    return lines


def test_row_lineage(spark, python_chain):
    want = [(row["line_id"], f[0], f[2], f[3]) for row, f in python_chain if f]
    assert normalized(fq.row_lineage(spark, tables_dir("odd")).collect()) == normalized(want)


def test_job_chain_master(spark, python_chain):
    want = []
    for row, f in python_chain:
        if f and f[0] == "master":
            values = list(f[4])
            values[8] = f[1]
            want.append((row["line_id"], *values))
    assert normalized(fq.job_chain(spark, tables_dir("odd")).collect()) == normalized(want)


def test_dead_letter_report(spark, python_chain):
    want = []
    for row, f in python_chain:
        if f and f[0] == "date_dead_letter":
            want.append((row["line_id"], "date", f[1]))
        elif f and f[0] == "type_dead_letter":
            want.append((row["line_id"], "type", f[4][0]))
    assert normalized(fq.dead_letter_report(spark, tables_dir("odd")).collect()) == normalized(want)


def test_master_dedup(spark, python_chain):
    copies = Counter()
    for _, f in python_chain:
        if f and f[0] == "master":
            values = list(f[4])
            values[8] = f[1]
            copies[tuple(values)] += 1
    want = [(*k, n) for k, n in copies.items()]
    assert normalized(fq.master_dedup(spark, tables_dir("odd")).collect()) == normalized(want)


def test_landing_file_stats(spark, python_chain):
    stats = defaultdict(Counter)
    for row, f in python_chain:
        s = stats[row["path"]]
        s["lines"] += 1
        if f is None:
            s["skipped"] += 1
        elif f[0] == "malformed":
            s["malformed"] += 1
        else:
            pd = f[4][8]
            s["unknown" if pd is None else "accepted" if DATE_OK.search(pd) else "rejected"] += 1
    want = [
        (p, s["lines"], s["skipped"], s["malformed"], s["accepted"], s["rejected"], s["unknown"])
        for p, s in stats.items()
    ]
    assert normalized(fq.landing_file_stats(spark, tables_dir("odd")).collect()) == normalized(want)


def test_preview(spark, python_chain):
    rejected = sorted(
        (row["line_id"], *f[4])
        for row, f in python_chain
        if f and f[0] != "malformed" and f[4][8] is not None and not DATE_OK.search(f[4][8])
    )
    assert normalized(fq.preview(spark, tables_dir("odd")).collect()) == normalized(rejected[:20])


def test_duplicate_landing_lines(spark, python_chain):
    copies, files = Counter(), defaultdict(set)
    for row, _ in python_chain:
        if row["line"] != "":
            copies[row["line"]] += 1
            files[row["line"]].add(row["path"])
    want = [(line, n, len(files[line])) for line, n in copies.items() if n > 1]
    assert normalized(fq.duplicate_landing_lines(spark, tables_dir("odd")).collect()) == normalized(want)


def test_outcome_tally(spark, python_chain):
    fates = [f for _, f in python_chain if f]
    date_acc = sum(1 for f in fates if f[0] != "malformed" and f[4][8] is not None and DATE_OK.search(f[4][8]))
    malformed = sum(1 for f in fates if f[0] == "malformed")
    unknown = sum(1 for f in fates if f[0] == "date_unknown")
    repaired = sum(1 for f in fates if f[2])
    dead = sum(1 for f in fates if f[0] == "date_dead_letter")
    tally = {r.job: tuple(r)[1:] for r in fq.outcome_tally(spark, tables_dir("odd")).collect()}
    assert tally["date_gate"] == (len(fates), date_acc, repaired + dead, unknown, malformed)
    assert tally["date_repair"] == (repaired + dead, repaired, dead, 0, 0)
    masters = sum(1 for f in fates if f[0] == "master")
    recovered = sum(1 for f in fates if f[3])
    type_dead = sum(1 for f in fates if f[0] == "type_dead_letter")
    type_unknown = sum(1 for f in fates if f[0] == "type_unknown")
    assert tally["type_gate"] == (date_acc + repaired, masters - recovered, recovered + type_dead, type_unknown, 0)
    assert tally["type_recovery"] == (recovered + type_dead, recovered, type_dead, 0, 0)
