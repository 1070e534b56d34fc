"""Results do not depend on the number of shuffle partitions; hot keys pre-aggregate."""

import pytest

from tests.conftest import normalized, tables_dir
from tollgate.plans import flow_queries as fq
from tollgate.plans import metric_queries as mq
from tollgate.plans import source_queries as sq

JOBS = [
    sq.reporter_quality,
    sq.period_availability,
    sq.reporter_period_gaps,
    mq.metrics_redeliveries,
    mq.metrics_late_records,
    mq.metrics_run_reconstruct,
    fq.landing_file_stats,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_partition_count_does_not_change_results(spark, job):
    sf = tables_dir("odd")
    results = []
    for n in ("1", "13"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        try:
            results.append(normalized(job(spark, sf).collect()))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]


def test_reporter_counts_combine_before_the_shuffle(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = sq.reporter_quality(spark, tables_dir("odd"))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    exchange = plan.index("Exchange hashpartitioning(r#")
    assert "partial_count" in plan[exchange:]


def test_filters_do_not_copy_the_line_parser(spark):
    from tollgate.plans import flow_queries as fq
    from tollgate.plans import source_queries as sq

    for job in (fq.dead_letter_report, sq.csv_write):
        plan = job(spark, tables_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("regexp_extract_all") <= 2


def test_text_zone_keeps_line_feeds_and_empty_strings(spark, workdir):
    from tollgate.schema import RECORD_SCHEMA
    from tollgate.sources.textfiles import read_delimited, write_delimited

    # Invented names that a line-based reader would tear apart.
    names = ["two\nlines", "", None, 'a "quoted", name\r\n', " padded ", "\n"]
    rows = [("GOODS", "A", "HS", i, name, 2016, None, 1.0, "2016-01-01T00:00:00", 0) for i, name in enumerate(names)]
    write_delimited(spark.createDataFrame(rows, RECORD_SCHEMA), f"{workdir}/zone")
    back = read_delimited(spark, f"{workdir}/zone").collect()
    assert sorted(map(tuple, back), key=lambda r: r[3]) == rows


def test_append_with_any_run_id_keeps_the_base(spark):
    from tollgate.plans import source_queries as sq

    folder = tables_dir("sf0.001")
    for job in (sq.avro_append, sq.parquet_append):
        assert job(spark, folder, "create").count() == job(spark, folder, "run-1").count()
