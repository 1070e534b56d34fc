"""Jobs over completion rows and stored zones, on small invented rows with expected results."""

import datetime as dt

import pytest

from tests.conftest import duck, normalized, tables_dir
from tollgate.plans import flow_queries as fq
from tollgate.plans import run_queries as rq
from tollgate.plans.layout import FlowLayout, query_zone
from tollgate.schema import RECORD_SCHEMA


def at(hour):
    return dt.datetime(2020, 1, 1, hour)


@pytest.fixture()
def completions(spark, workdir):
    rows = [
        (1, "date_gate", at(1), 10, 6, 4, 0, 0), (1, "date_repair", at(3), 4, 3, 1, 0, 0),
        (1, "type_gate", at(2), 6, 6, 0, 0, 0), (1, "type_recovery", at(4), 0, 0, 0, 0, 0),
        (2, "date_gate", at(5), 8, 5, 3, 0, 0),
        (3, "date_gate", at(6), 2, 2, 0, 0, 0), (3, "date_repair", at(7), 0, 0, 0, 0, 0), (3, "type_gate", at(9), 2, 1, 1, 0, 0),
    ]
    schema = "run_id long, job string, finished_at timestamp, total long, accepted long, rejected long, unknown long, malformed long"
    spark.createDataFrame(rows, schema).write.parquet(f"{workdir}/job_completions.parquet")
    return workdir


def test_quarantine_age(spark, completions):
    hour = 3_600_000
    assert normalized(rq.quarantine_age(spark, completions).collect()) == normalized([
        (1, "date", 4, 3, 1, at(1), at(3), 2 * hour), (2, "date", 3, None, None, at(5), None, 4 * hour), (3, "type", 1, None, None, at(9), None, 0)])


def test_run_audit(spark, completions):
    assert normalized(rq.run_audit(spark, completions).collect()) == normalized([
        (1, None, at(4), 3), (2, "date_repair", at(5), None), (3, "type_recovery", at(9), 0)])


@pytest.mark.parametrize("block", [31, 4096])
def test_share_alerts_equal_sql(spark, monkeypatch, block):
    monkeypatch.setattr(rq, "ALERT_BLOCK", block)
    found = rq.reject_share_alerts(spark, tables_dir("sf0.01")).collect()
    assert found and normalized(found) == normalized(duck("sf0.01", rq.REJECT_SHARE_ALERTS_SQL, ("job_completions",)))


def test_current_release(spark):
    def row(r, day, total):
        return ("GOODS", "A", None, r, "x", 2016, total, 1.0, f"{day}T00:00:00", 0)

    rows = [row(1, "2017-01-01", 1), row(1, "2018-01-01", 2), row(1, "2018-01-01", 2), row(1, "2018-01-01", 3), row(2, "2016-13-01", 4)]
    found = fq.current_release(spark.createDataFrame(rows, RECORD_SCHEMA)).collect()
    assert sorted((r.r, r.publication_day, r.TotalRecords) for r in found) == [(1, "2018-01-01", 2), (1, "2018-01-01", 3), (2, "2016-13-01", 4)]


def test_sql_over_a_stored_zone(spark, workdir):
    found = fq.master_by_sql(spark, tables_dir("sf0.001"))
    assert normalized(found.collect()) == normalized(fq.job_chain(spark, tables_dir("sf0.001")).collect())
    with pytest.raises(FileNotFoundError):
        query_zone(spark, FlowLayout(f"{workdir}/none").zone("master"), "records", "SELECT 1")
