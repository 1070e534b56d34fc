"""Loads taken back, dead letters redriven, and the versions that make both take effect at once."""

import functools
import os

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tests.conftest import duck, normalized, tables_dir
from tests.test_chain import MASTER, _edge_lines
from tollgate.plans import flow_queries
from tollgate.plans import load_queries as lq
from tollgate.plans.chain import run_chain
from tollgate.plans.flow_queries import read_job_reports
from tollgate.plans.landing_sql import JOB_SCHEMA_CHANGE_SQL
from tollgate.plans.layout import ZONE_FORMATS, FlowLayout
from tollgate.plans.loads import redrive_dead_letters, run_changed_load, withdraw_load
from tollgate.sources.landing import parse_landing
from tollgate.sources.versions import Versions
from tollgate.sources.zones import SchemaConflictError

ZONES = [name for name in ZONE_FORMATS if name not in ("landing", "malformed")]


def stored(spark, layout):
    rows = [layout.zone(name).read(spark).select(F.lit(name).alias("zone"), "r", "publicationDate") for name in ZONES]
    found = {name: [] for name in ZONES}
    for zone, *row in functools.reduce(DataFrame.union, rows).orderBy("r", "publicationDate").collect():
        found[zone].append(tuple(row))
    return found


def run(spark, layout, name, rows):
    return run_chain(spark, layout, parse_landing(_edge_lines(spark, rows)), name, next_load=True)


def test_a_withdrawn_load_leaves_no_trace_and_can_come_again(spark, workdir):
    layout, first, second = FlowLayout(workdir), set(range(1, 12)), set(range(8, 23))
    run(spark, layout, "a", first)
    alone = stored(spark, layout)
    run(spark, layout, "b", second)
    both = stored(spark, layout)
    removed = {r.zone: (r.removed, r.remaining) for r in withdraw_load(spark, layout, "b").collect()}
    assert stored(spark, layout) == alone
    assert removed["master"] == (len(MASTER & second), len(MASTER & first)) and len(removed) == 9
    assert {r.run_id for r in read_job_reports(spark, layout).collect()} == {"a"}
    again = withdraw_load(spark, layout, "b").collect()
    assert {r.removed for r in again} == {0} and {r.zone: r.remaining for r in again} == {z: n for z, (_, n) in removed.items()}
    run(spark, layout, "b", second)
    assert stored(spark, layout) == both


def test_a_withdrawal_that_was_stopped_has_no_effect(spark, workdir):
    layout = FlowLayout(workdir)
    run(spark, layout, "a", {1, 2, 5})
    before = stored(spark, layout)
    spark.createDataFrame([("retired", None, "master/run=a/job=type_gate")], "state string, run string, folder string").write.parquet(f"{workdir}/_versions/00000000-half")
    os.remove(f"{workdir}/_versions/00000000-half/_SUCCESS")  # as if the write had not ended
    assert stored(spark, layout) == before
    withdraw_load(spark, layout, "a").collect()
    assert not any(stored(spark, layout).values())


def test_redriven_dates_reach_master_once(spark, workdir):
    layout = FlowLayout(workdir)
    run(spark, layout, "a", None)
    before = stored(spark, layout)
    reports = redrive_dead_letters(spark, layout, lq.at_midnight, "midnight")
    after = stored(spark, layout)
    assert before["date_dead_letter"] == [(5, "2016-03-04T10:30:00"), (6, "2016-03-04T10:30:00"), (7, "2016/03/04")]
    assert after["date_dead_letter"] == [(7, "2016/03/04")]
    assert after["master"] == sorted([*before["master"], (5, "2016-03-04T00:00:00"), (6, "2016-03-04T00:00:00")])
    assert [(r.total, r.accepted) for jobs in reports.values() for r in jobs] == [(3, 2), (2, 2), (0, 0)]
    redrive_dead_letters(spark, layout, lq.at_midnight, "midnight")
    assert stored(spark, layout) == after
    slashes = redrive_dead_letters(spark, layout, lambda d: F.concat(F.replace(d, F.lit("/"), F.lit("-")), F.lit("T00:00:00")), "slashes")
    assert len(slashes) == 1 and stored(spark, layout)["date_dead_letter"] == []
    withdraw_load(spark, layout, "a").collect()
    assert not any(stored(spark, layout).values())


def test_a_redrive_that_stops_is_unseen_until_it_is_finished(spark, workdir):
    layout = FlowLayout(workdir)
    run(spark, layout, "a", None)
    before = stored(spark, layout)

    class Broken:
        def publish(self, *args):
            raise OSError("no broker")

    with pytest.raises(OSError):
        redrive_dead_letters(spark, layout, lq.at_midnight, "midnight", Broken())
    assert stored(spark, layout) == before
    run(spark, layout, "b", {5, 6})  # letters that arrive meanwhile
    redrive_dead_letters(spark, layout, lq.at_midnight, "midnight")
    assert [r for r, _ in stored(spark, layout)["date_dead_letter"]] == [7]


def test_versions_name_only_complete_changes(spark, workdir):
    versions = Versions(workdir)
    assert versions.current(spark).job_folder("raw", "a", "gate") == "raw/run=a/job=gate"
    versions.retire(spark, ["raw/run=a/job=gate", "raw/run=a/job=gate-2"])
    assert versions.current(spark).job_folder("raw", "a", "gate") == "raw/run=a/job=gate-3"


def test_added_and_widened_columns_appear_and_others_are_refused(spark, workdir):
    old = FlowLayout(workdir)
    wide = T.StructType([T.StructField("TotalRecords", T.LongType()) if f.name == "TotalRecords" else f for f in old.schema] + [T.StructField("note", T.StringType())])
    run(spark, old, "a", {1, 9})
    later = parse_landing(_edge_lines(spark, {2, 4, 13})).withColumn("note", F.lit("new")).withColumn("TotalRecords", F.lit(5_000_000_000))
    run_changed_load(spark, FlowLayout(workdir, wide), later, "b")
    master = old.zone("master").read_merged(spark)
    assert {(r.r, r.TotalRecords, r.note) for r in master.collect()} == {(1, 100, None), (9, 900, None), *((r, 5_000_000_000, "new") for r in (2, 4, 13))}
    text = T.StructType([T.StructField("r", T.StringType()) if f.name == "r" else f for f in old.schema])
    with pytest.raises(SchemaConflictError, match="column r "):
        run_changed_load(spark, FlowLayout(workdir, text), later, "c")
    assert old.versions.folders(spark, "raw", "c") == [] and master.count() == 5


@pytest.mark.parametrize("query,sql", [
    (lq.job_load_withdraw, lq.LOAD_WITHDRAW_SQL), (lq.job_dead_letter_redrive, lq.DEAD_LETTER_REDRIVE_SQL),
    (lq.job_schema_change, JOB_SCHEMA_CHANGE_SQL)])
def test_corrections_equal_sql(spark, query, sql):
    assert normalized(query(spark, tables_dir("odd")).collect()) == normalized(duck("odd", sql))


def test_long_exports_are_kept_in_many_files(spark, workdir, monkeypatch):
    monkeypatch.setattr(flow_queries, "ROWS_PER_FILE", 10)
    lines = spark.range(35).coalesce(1).select("id", F.lit("/landing/export/part-0"), "id", F.lit("a,b")).toDF("line_id", "path", "line_no", "line")
    staged, loads = flow_queries.deal_loads(lines, f"{workdir}/staged")
    assert staged.count() == 35 and len(staged.inputFiles()) == 4 and [load for _, load in loads] == ["/landing/export"]
