"""Each source and metrics job equals an independent DuckDB statement of its result."""

import pytest

from tests.conftest import duck, normalized, tables_dir
from tollgate.plans import flow_queries as fq
from tollgate.plans import message_gate as mg
from tollgate.plans import metric_queries as mq
from tollgate.plans import metric_sql as msql
from tollgate.plans import source_queries as sq
from tollgate.plans import source_sql as ssql

CASES = [
    (sq.date_accept, ssql.DATE_ACCEPT_SQL),
    (sq.date_reject, ssql.DATE_REJECT_SQL),
    (sq.type_accept, ssql.TYPE_ACCEPT_SQL),
    (sq.type_reject, ssql.TYPE_REJECT_SQL),
    (sq.type_recoverable, ssql.TYPE_RECOVERABLE_SQL),
    (sq.type_unrecoverable, ssql.TYPE_UNRECOVERABLE_SQL),
    (sq.regex_match, ssql.REGEX_MATCH_SQL),
    (sq.date_rewrite, ssql.DATE_REWRITE_SQL),
    (sq.count_total, ssql.COUNT_TOTAL_SQL),
    (sq.count_outcomes, ssql.COUNT_OUTCOMES_SQL),
    (sq.count_remainder, ssql.COUNT_REMAINDER_SQL),
    (sq.null_profile, ssql.NULL_PROFILE_SQL),
    (sq.duplicate_source_rows, ssql.DUPLICATE_SOURCE_ROWS_SQL),
    (sq.date_shape_profile, ssql.DATE_SHAPE_PROFILE_SQL),
    (sq.type_value_profile, ssql.TYPE_VALUE_PROFILE_SQL),
    (sq.date_pass_by_period, ssql.DATE_PASS_BY_PERIOD_SQL),
    (sq.reporter_name_conflicts, ssql.REPORTER_NAME_CONFLICTS_SQL),
    (sq.topk_reporters_by_rejects, ssql.TOPK_REPORTERS_BY_REJECTS_SQL),
    (sq.approx_heavy_reporters, ssql.APPROX_HEAVY_REPORTERS_SQL),
    (sq.reporter_quality, ssql.REPORTER_QUALITY_SQL),
    (sq.period_availability, ssql.PERIOD_AVAILABILITY_SQL),
    (sq.late_publications, ssql.LATE_PUBLICATIONS_SQL),
    (sq.reporter_period_gaps, ssql.REPORTER_PERIOD_GAPS_SQL),
    (fq.metrics_format, ssql.METRICS_FORMAT_SQL),
    (fq.source_to_master, ssql.SOURCE_TO_MASTER_SQL),
    (fq.job_release_history, ssql.RELEASE_HISTORY_SQL),
    (sq.csv_write, ssql.DATE_REJECT_SQL),
    (sq.avro_write, ssql.DATE_ACCEPT_SQL),
    (sq.avro_append, ssql.AVRO_APPEND_SQL),
    (sq.parquet_write, ssql.PARQUET_WRITE_SQL),
    (sq.parquet_append, ssql.PARQUET_APPEND_SQL),
    (sq.count_append_delta, ssql.COUNT_APPEND_DELTA_SQL),
    (fq.landing_write, ssql.SOURCE_TABLE_SQL),
    (fq.job_extract, ssql.JOB_EXTRACT_SQL),
    (mg.job_message_gate, mg.MESSAGE_OUTCOMES_SQL),
    (mq.metrics_replay, msql.METRICS_REPLAY_SQL),
    (mq.metrics_parse, msql.METRICS_PARSE_SQL),
    (mq.metrics_redeliveries, msql.METRICS_REDELIVERIES_SQL),
    (mq.metrics_latest_per_job, msql.METRICS_LATEST_PER_JOB_SQL),
    (mq.metrics_late_records, msql.METRICS_LATE_RECORDS_SQL),
    (mq.metrics_daily, msql.METRICS_DAILY_SQL),
    (mq.metrics_recovery_rates, msql.METRICS_RECOVERY_RATES_SQL),
    (mq.metrics_run_reconstruct, msql.METRICS_RUN_RECONSTRUCT_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_job_matches_sql(spark, job, sql, sf):
    got = normalized(job(spark, tables_dir(sf)).collect())
    want = normalized(duck(sf, sql))
    assert len(got) == len(want)
    assert got == want


def test_quantiles_within_rank_error(spark):
    rows = duck("sf0.01", f"SELECT TotalRecords FROM ({ssql.SOURCE_TO_MASTER_SQL}) WHERE TotalRecords IS NOT NULL")
    values = sorted(r[0] for r in rows)
    n = len(values)
    got = {r.q: r.value for r in sq.approx_total_quantiles(spark, tables_dir("sf0.01")).collect()}
    for q, v in got.items():
        ranks = [i + 1 for i, x in enumerate(values) if x == v]
        assert ranks, f"{v} not an input value"
        assert min(abs(rk - q * n) for rk in ranks) <= 0.01 * n
