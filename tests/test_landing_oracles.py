"""Each landed-file job equals an independent DuckDB statement of its result."""

import pytest

from tests.conftest import duck, normalized, tables_dir
from tollgate.plans import flow_queries as fq
from tollgate.plans import landing_sql as lsql
from tollgate.plans import source_sql as ssql

CASES = [
    (fq.landing_parse, lsql.LANDING_PARSE_SQL),
    (fq.job_date_gate, lsql.JOB_DATE_GATE_SQL),
    (fq.job_date_repair, lsql.JOB_DATE_REPAIR_SQL),
    (fq.job_type_gate, lsql.JOB_TYPE_GATE_SQL),
    (fq.job_type_recovery, lsql.JOB_TYPE_RECOVERY_SQL),
    (fq.job_chain, lsql.JOB_CHAIN_SQL),
    (fq.job_chain_replay, lsql.JOB_CHAIN_SQL),
    (fq.job_next_load, lsql.JOB_NEXT_LOAD_SQL),
    (fq.job_verify_master, lsql.JOB_VERIFY_MASTER_SQL),
    (fq.row_lineage, lsql.ROW_LINEAGE_SQL),
    (fq.dead_letter_report, lsql.DEAD_LETTER_REPORT_SQL),
    (fq.master_dedup, lsql.MASTER_DEDUP_SQL),
    (fq.preview, lsql.PREVIEW_SQL),
    (fq.landing_file_stats, lsql.LANDING_FILE_STATS_SQL),
    (fq.duplicate_landing_lines, lsql.DUPLICATE_LANDING_LINES_SQL),
    (fq.outcome_tally, lsql.OUTCOME_TALLY_SQL),
    (fq.zone_reconciliation, lsql.ZONE_RECONCILIATION_SQL),
    (fq.metrics_publish, lsql.METRICS_PUBLISH_SQL),
    (fq.job_extract, ssql.JOB_EXTRACT_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_landing_job_matches_sql(spark, job, sql, sf):
    got = normalized(job(spark, tables_dir(sf)).collect())
    want = normalized(duck(sf, sql))
    assert len(got) == len(want)
    assert got == want
