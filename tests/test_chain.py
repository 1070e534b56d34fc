"""The four jobs and the chain on hand-written rows, and the stored chain on landed files."""

import pytest
from pyspark.sql import functions as F

from tests.conftest import normalized, tables_dir
from tollgate.functions.linecodec import encode_field
from tollgate.operators.gate import classify_chain
from tollgate.plans import flow_queries as fq
from tollgate.plans.chain import run_chain
from tollgate.plans.jobs import date_gate_job, finished_report
from tollgate.plans.layout import FlowLayout, zone_sql
from tollgate.plans.source_queries import master_of_source
from tollgate.schema import RECORD_SCHEMA
from tollgate.sources import fs
from tollgate.sources.landing import parse_landing, read_landing_folder
from tollgate.sources.messages import MessageLog, decode_records
from tollgate.sources.textfiles import write_delimited
from tollgate.sources.zones import ZoneConflictError

# Invented records, one per edge of the rules; r names the row.
EDGE_CSV = """GOODS,A,HS,1,Mexico,2015,100,1.0,2016-03-04T00:00:00,1
SERVICES,M,HS,2,Peru,201501,200,0.0,2016-03-04T00:00:00.000Z,0
GOODS,A,HS,3,Chile,2015,300,1.0,2016-13-45T00:00:00,1
GOODS,A,HS,4,"Korea, Rep.",2015,,,04-03-2016T00:00:00,1
GOODS,A,HS,5,Spain,2015,500,1.0,04-03-2016T10:30:00,1
GOODS,A,HS,6,Italy,2015,600,1.0,2016-03-04T10:30:00,1
GOODS,A,HS,7,Japan,2015,700,1.0,2016/03/04,1
GOODS,A,HS,8,Kenya,2015,800,1.0,,1
GOODS-2016,A,HS,9,India,2015,900,1.0,2016-03-04T00:00:00,1
goods,A,HS,10,Egypt,2015,1000,1.0,2016-03-04T00:00:00,1
GOODS_X,A,HS,11,Ghana,2015,1100,1.0,2016-03-04T00:00:00,1
SERVICES-7,A,HS,12,Nepal,2015,1200,1.0,2016-03-04T00:00:00,1
-12,A,HS,13,Cuba,2015,1300,1.0,2016-03-04T00:00:00,1
SERVICES-123456,A,HS,14,Fiji,2015,1400,1.0,2016-03-04T00:00:00,1
,A,HS,15,Mali,2015,1500,1.0,2016-03-04T00:00:00,1
GOODS & SERVICES,A,HS,16,Togo,2015,1600,1.0,2016-03-04T00:00:00,1
services-16,A,HS,17,Oman,2015,1700,1.0,25-12-2015T00:00:00,1
SERVICES-A,A,HS,18,Laos,2015,1800,1.0,2016-03-04T00:00:00,1
AñO,A,HS,19,Panamá,2015,1900,1.0,2016-03-04T00:00:00,1
GOODS,A,HS,20,Chad,2015,2000,1.0,12-25-2015T00:00:00,1
GOODS,A,HS,21,Iraq,2015,2100,1.0,04-03-2016T00:00:00 05-03-2016T00:00:00,1
GOODS1,A,HS,22,Benin,2015,2200,1.0,2016-03-04T00:00:00,1"""

EXPECTED = {
    ("date_gate", "accepted"): {1, 2, 3, 9, 10, 11, 12, 13, 14, 15, 16, 18, 19, 22},
    ("date_gate", "rejected"): {4, 5, 6, 7, 17, 20, 21},
    ("date_gate", "unknown"): {8},
    ("date_repair", "repaired"): {4, 17, 20, 21},
    ("date_repair", "dead"): {5, 6, 7},
    ("type_gate", "accepted"): {1, 2, 3, 4, 16, 19, 20, 21},
    ("type_gate", "rejected"): {9, 10, 11, 12, 13, 14, 17, 18, 22},
    ("type_gate", "unknown"): {15},
    ("type_recovery", "recovered"): {9, 13, 14, 17},
    ("type_recovery", "unrecovered"): {10, 11, 12, 18, 22},
}
MASTER = {1, 2, 3, 4, 9, 13, 14, 16, 17, 19, 20, 21}
MESSAGES = {
    "date_gate": ("test", "Registros sin errores: 14 Registros con errores: 7"),
    "date_repair": ("test", " Registros recuperados: 4\nRegistros no recuperados: 3\n"),
    "type_gate": ("kafkatopic1", "Registros sin errores: 8 Registros con errores: 9"),
    "type_recovery": ("kafkatopic1", "Proceso de recuoperacion: Registros recuperadps: 4 Registros con errores: 5"),
}


def _edge_lines(spark, rows=None):
    lines = EDGE_CSV.split("\n")
    data = [(i + 1, line) for i, line in enumerate(lines) if rows is None or (i + 1) in rows]
    return spark.createDataFrame(data, "line_id bigint, line string")


def test_classify_matches_expected(spark):
    c = classify_chain(parse_landing(_edge_lines(spark))).collect()
    for (job, outcome), rs in EXPECTED.items():
        assert {row.r for row in c if row[job] == outcome} == rs, (job, outcome)
    assert {row.r for row in c if row.final_zone == "master"} == MASTER
    dates = {row.r: row.publicationDate for row in c}
    assert dates[4] == "2016-03-04T00:00:00"
    assert dates[5] == "2016-03-04T10:30:00"
    assert dates[17] == "2015-12-25T00:00:00"
    assert dates[20] == "2015-25-12T00:00:00"
    assert dates[21] == "2016-03-04T00:00:00 2016-03-05T00:00:00"


def test_stored_chain_zones_and_messages(spark, workdir):
    layout = FlowLayout(workdir)
    reports = run_chain(spark, layout, parse_landing(_edge_lines(spark)), "r1")
    for job, (topic, text) in MESSAGES.items():
        assert reports[job].message == text and reports[job].topic == topic

    def zone_rows(name):
        return sorted(r.r for r in layout.zone(name).read(spark).collect())

    assert zone_rows("master") == sorted(MASTER)
    assert zone_rows("raw") == sorted(EXPECTED[("date_gate", "accepted")] | EXPECTED[("date_repair", "repaired")])
    assert zone_rows("date_dead_letter") == [5, 6, 7]
    assert zone_rows("type_dead_letter") == [10, 11, 12, 18, 22]
    assert zone_rows("date_unknown") == [8] and zone_rows("type_unknown") == [15]
    korea = [r for r in layout.zone("master").read(spark).collect() if r.r == 4][0]
    assert korea.rDesc == "Korea, Rep." and korea.TotalRecords is None and korea.isOriginal is None
    dead5 = [r for r in layout.zone("date_dead_letter").read(spark).collect() if r.r == 5][0]
    assert dead5.publicationDate == "2016-03-04T10:30:00"
    published = decode_records(MessageLog(path=layout.messages_path).read(spark)).collect()
    assert sorted((m.topic, m.key, m.value) for m in published) == sorted((t, "1", v) for t, v in MESSAGES.values())
    assert sorted((m.topic, m.offset) for m in published) == [("kafkatopic1", 0), ("kafkatopic1", 1), ("test", 0), ("test", 1)]


def test_sql_over_stored_zones(spark, workdir):
    layout = FlowLayout(workdir)
    run_chain(spark, layout, parse_landing(_edge_lines(spark)), "r1")
    got = zone_sql(spark, layout, "SELECT r FROM master WHERE type RLIKE '-[0-9]{2}' ORDER BY r", ("master",))
    assert [row.r for row in got.collect()] == [9, 13, 14, 17]
    assert zone_sql(spark, layout, "SELECT count(*) AS n FROM raw").first().n == 18


def test_replay_and_resume_keep_one_copy(spark, workdir):
    layout = FlowLayout(workdir)
    landed = parse_landing(_edge_lines(spark))
    run_chain(spark, layout, landed, "r1", stop_after="date_gate")
    run_chain(spark, layout, landed, "r1")
    run_chain(spark, layout, landed, "r1")
    assert layout.zone("master").read(spark).count() == 12
    assert layout.zone("raw").read(spark).count() == 18


def test_next_loads_add_to_the_zones(spark, workdir):
    first, second = set(range(1, 12)), set(range(12, 23))
    layout = FlowLayout(f"{workdir}/flow")
    lines = _edge_lines(spark).withColumn("path", F.when(F.col("line_id") < 12, "/exports/b/part-0").otherwise("/exports/a/part-0"))

    def stored():
        return {name: sorted(r.r for r in layout.zone(name).read(spark).collect())
                for name in ("raw", "master", "date_quarantine", "date_dead_letter", "type_quarantine", "type_dead_letter")}

    loads = {r.load: r.run for r in fq.run_loads(spark, layout, lines, f"{workdir}/staged").collect()}
    once = stored()
    assert once["master"] == sorted(MASTER)
    assert once["date_dead_letter"] == [5, 6, 7] and once["type_dead_letter"] == [10, 11, 12, 18, 22]
    for load, rows in (("/exports/b", first), ("/exports/a", second)):
        assert {r.r for r in layout.zone("master").read(spark, loads[load]).collect()} == MASTER & rows
    fq.run_loads(spark, layout, lines, f"{workdir}/staged-again")
    assert stored() == once
    with pytest.raises(ZoneConflictError):
        run_chain(spark, layout, parse_landing(lines), "another")


def test_create_refuses_another_run(spark, workdir):
    layout = FlowLayout(workdir)
    landed = parse_landing(_edge_lines(spark))
    date_gate_job(spark, layout, landed, "r1", None)
    with pytest.raises(ZoneConflictError):
        date_gate_job(spark, layout, landed, "r2", None)
    assert layout.zone("raw").read(spark).count() == 14


def test_no_rejects_gives_empty_readable_zones(spark, workdir):
    layout = FlowLayout(workdir)
    reports = run_chain(spark, layout, parse_landing(_edge_lines(spark, {1})), "r1")
    assert reports["date_repair"].message == " Registros recuperados: 0\nRegistros no recuperados: 0\n"
    assert reports["type_recovery"].total == 0
    assert layout.zone("date_quarantine").read(spark).count() == 0
    assert layout.zone("type_quarantine").read(spark).count() == 0
    assert layout.zone("master").read(spark).count() == 1


def test_many_landing_parts_are_all_read(spark, workdir):
    records = parse_landing(_edge_lines(spark)).select([f.name for f in RECORD_SCHEMA.fields])
    write_delimited(records, f"{workdir}/landing", n_files=4)
    layout = FlowLayout(f"{workdir}/flow")
    reports = run_chain(spark, layout, read_landing_folder(spark, f"{workdir}/landing"), "r1")
    assert reports["date_repair"].total == 7
    assert reports["type_recovery"].accepted == 4
    assert layout.zone("master").read(spark).count() == 12


def test_failed_write_publishes_nothing(spark, workdir):
    layout = FlowLayout(workdir)
    landed = parse_landing(_edge_lines(spark))
    bad = landed.withColumn("r", F.when(F.col("r") == 3, F.raise_error(F.lit("disk full"))).otherwise(F.col("r")))
    with pytest.raises(Exception):
        date_gate_job(spark, layout, bad, "r1", MessageLog(path=layout.messages_path))
    assert not fs.exists(spark, layout.messages_path)
    assert finished_report(spark, layout, "r1", "date_gate") is None


def test_stored_chain_equals_classification(spark):
    sf = tables_dir("sf0.001")
    stored = normalized(fq.job_chain(spark, sf).collect())
    c = fq.classified_landing(spark, sf).filter(F.col("final_zone") == "master")
    assert stored == normalized(c.select(*fq.ZONE_COLUMNS).collect())


def test_chain_laws(spark):
    sf = tables_dir("sf0.001")
    tally = {r.job: r for r in fq.outcome_tally(spark, sf).collect()}
    for r in tally.values():
        assert r.accepted + r.rejected + r.unknown + r.malformed == r.total
    assert tally["date_repair"].total == tally["date_gate"].rejected
    assert tally["type_gate"].total == tally["date_gate"].accepted + tally["date_repair"].accepted
    assert tally["type_recovery"].total == tally["type_gate"].rejected
    zones = {r.zone: r.rows for r in fq.zone_reconciliation(spark, sf).collect()}
    assert zones["landing"] == (
        zones["master"] + zones["date_dead_letter"] + zones["type_dead_letter"]
        + zones["date_unknown"] + zones["type_unknown"] + zones["malformed"]
    )
    lineage = fq.row_lineage(spark, sf).groupBy("final_zone").count().collect()
    assert {r.final_zone: r["count"] for r in lineage}.get("master") == zones["master"]


def test_replay_query_equals_chain(spark):
    sf = tables_dir("sf0.001")
    assert normalized(fq.job_chain_replay(spark, sf).collect()) == normalized(fq.job_chain(spark, sf).collect())


def test_source_to_master_keeps_every_value(spark):
    sf = tables_dir("odd")
    assert normalized(fq.source_to_master(spark, sf).collect()) == normalized(master_of_source(spark, sf).collect())


def test_encode_line_quotes(spark):
    df = spark.createDataFrame([("a,b", None, 'q"', 1)], "type string, freq string, px string, r int")
    line = df.select(
        F.concat_ws(",", *[encode_field(F.col(c), df.schema[c].dataType) for c in df.columns]).alias("l")
    ).first().l
    assert line == '"a,b",,"q""",1'


def test_published_messages_parse_back_to_the_job_counts(spark, workdir):
    from tollgate.operators import metric_analysis as ma

    layout = FlowLayout(workdir)
    reports = run_chain(spark, layout, parse_landing(_edge_lines(spark)), "r1")
    records = MessageLog(path=layout.messages_path).read(spark)
    parsed = {r.job: (r.passed, r.failed) for r in ma.parse_records(decode_records(records)).collect()}
    assert parsed["date_gate"] == (reports["date_gate"].accepted, reports["date_gate"].rejected)
    assert parsed["date_repair"] == (4, 3)
    assert parsed["type_gate"] == (8, 9)
    assert parsed["type_recovery"] == (4, 5)
    assert ma.redeliveries(records).count() == 0
    runs = ma.reconstruct_runs(ma.parse_and_flag(records)).collect()
    assert len(runs) == 1 and runs[0].complete and runs[0].counts_agree
