"""Streams and incremental batches over files that the tests deliver, stopped and started again."""

import datetime as dt
import random

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from tests.conftest import normalized
from tests.test_chain import EXPECTED, MASTER, _edge_lines
from tollgate.operators import metric_analysis as ma
from tollgate.plans import incremental
from tollgate.plans.incremental import run_incremental_date_gate
from tollgate.plans.layout import FlowLayout
from tollgate.schema import LANDING_LINE_SCHEMA, TOPIC_RECORD_SCHEMA
from tollgate.sources import fs
from tollgate.sources.messages import MessageLog
from tollgate.streaming import landing, metrics

START = dt.datetime(2024, 5, 1)


@pytest.fixture()
def lines(spark):
    """Landed lines of the edge records in three files."""
    path = F.concat(F.lit("/landing/part-"), F.col("line_id") % 3)
    rows = _edge_lines(spark).select("line_id", path.alias("path"), F.col("line_id").alias("line_no"), "line")
    return spark.createDataFrame(rows.collect(), LANDING_LINE_SCHEMA)


def in_two(lines, workdir, start):
    """Deliver the lines up to 9 and run, then the rest and run again."""
    for part in ("line_id < 10", "line_id >= 10"):
        lines.filter(part).repartition(2).write.mode("append").parquet(f"{workdir}/inbox")
        start(f"{workdir}/inbox").awaitTermination()


def zone(spark, layout, name):
    return {r.r for r in layout.zone(name).read(spark).collect()}


def test_arriving_lines_pass_the_date_gate_once(spark, workdir, lines):
    layout = FlowLayout(f"{workdir}/flow")
    in_two(lines, workdir, lambda inbox: landing.start_date_gate(spark, layout, inbox, f"{workdir}/checkpoint", files_per_batch=1))
    for outcome, name in (("accepted", "raw"), ("rejected", "date_quarantine"), ("unknown", "date_unknown")):
        assert zone(spark, layout, name) == EXPECTED[("date_gate", outcome)]
    assert layout.zone("raw").read(spark).count() == len(EXPECTED[("date_gate", "accepted")])


def test_arriving_lines_reach_master_once(spark, workdir, lines):
    layout = FlowLayout(f"{workdir}/flow")
    in_two(lines, workdir, lambda inbox: landing.start_chain(spark, layout, inbox, f"{workdir}/checkpoint"))
    assert zone(spark, layout, "master") == MASTER and layout.zone("master").read(spark).count() == len(MASTER)


def test_incremental_batches_take_new_files_only(spark, workdir, lines):
    layout = FlowLayout(workdir)
    first = run_incremental_date_gate(spark, layout, lines.filter("path != '/landing/part-2'"), max_batches=1)
    rest = run_incremental_date_gate(spark, layout, lines)
    assert [r.total for r in first + rest] == [7, 8, 7] and run_incremental_date_gate(spark, layout, lines) == []
    assert zone(spark, layout, "raw") == EXPECTED[("date_gate", "accepted")]


def test_a_batch_of_long_files_is_read_by_many_tasks(spark, workdir, lines, monkeypatch):
    monkeypatch.setattr(incremental, "ROWS_PER_FILE", 4)
    run_incremental_date_gate(spark, FlowLayout(workdir), lines.coalesce(1), files_per_batch=3)
    staged = spark.read.option("recursiveFileLookup", "true").parquet(f"{workdir}/_batch_lines")
    assert staged.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0] == 4 and staged.count() == lines.count()


class Memory:
    """Stands for the state of one message."""

    def __init__(self):
        self.slices = {}

    def getMapState(self, name, key, value, ttlDurationMs):
        self.kept_ms = ttlDurationMs
        return self

    def getValue(self, key):
        return self.slices.get(key)

    def updateValue(self, key, value):
        self.slices[key] = value


def test_deliveries_are_compared_by_time_and_forgotten_when_none_can_follow():
    dice, state, seen, passed = random.Random(5), Memory(), [], []
    processor = metrics.FirstDeliveries()
    processor.init(state)
    for batch in range(40):
        rows = [Row(topic="t", partition=0, offset=batch * 5 + i, timestamp=None, key=None, value=b"", millis=dice.randrange(0, 900_000, 500)) for i in range(5)]
        passed += [r.offset for r in processor.handleInputRows(None, iter(dice.sample(rows, 5)), None)]
        seen += [(r.offset, r.millis) for r in rows]
    assert passed == [o for o, ms in seen if not any(o2 < o and abs(ms2 - ms) <= 10_000 for o2, ms2 in seen)]
    assert state.kept_ms == metrics.MAX_LATENESS_MS + ma.REDELIVERY_TOLERANCE_MS and len(state.slices) <= 90


def test_many_messages_share_an_access_to_the_state():
    class Counted(Memory):
        accesses = 0

        def getValue(self, key):
            self.accesses += 1
            return super().getValue(key)

    state, processor = Counted(), metrics.FirstDeliveries()
    processor.init(state)
    # Messages made up for the test: 100 at the same time, then all of them again a second later.
    rows = [Row(topic="t", partition=0, offset=i, timestamp=None, key=b"1", value=b"%d" % (i % 100), millis=1_000_000 + i // 100 * 1000) for i in range(200)]
    assert [r.offset for r in processor.handleInputRows(None, iter(rows[:150]), None)] == list(range(100))
    assert list(processor.handleInputRows(None, iter(rows[150:]), None)) == []
    assert state.accesses == 2


def test_running_totals_survive_a_restart(spark, workdir):
    def record(offset, seconds, passed, topic="test"):
        text = f"Registros sin errores: {passed} Registros con errores: 1".encode()
        return (b"1", text, topic, 0, offset, START + dt.timedelta(seconds=seconds), 0)

    deliveries = [[record(0, 0, 5), record(1, 4, 5), record(2, 30, 5)], [record(3, 33, 5), record(4, 60, 7), record(5, 61, 7, "kafkatopic1")]]
    for rows in deliveries:
        spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(f"{workdir}/inbox")
        metrics.start_tally(spark, f"{workdir}/inbox", workdir, f"{workdir}/checkpoint").awaitTermination()
    assert normalized(metrics.read_tally(spark, workdir).collect()) == normalized([("test", "date_gate", 3, 17, 3), ("kafkatopic1", "type_gate", 1, 7, 1)])


def test_the_latest_messages_are_kept_in_no_more_parts_than_cores(spark, workdir):
    # Messages made up for the test, the greatest time first.
    rows = [(b"1", b"Registros sin errores: %d Registros con errores: 1" % i, "test", 0, i, START - dt.timedelta(seconds=i), 0) for i in range(3)]
    spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA).write.parquet(f"{workdir}/inbox")
    metrics.start_latest(spark, f"{workdir}/inbox", workdir, f"{workdir}/checkpoint").awaitTermination()
    assert [(r.job, r.passed) for r in metrics.read_latest(spark, workdir).collect()] == [("date_gate", 0)]
    parts = [name for name in fs.child_dirs(spark, f"{workdir}/checkpoint/state/0") if name.isdigit()]
    assert len(parts) == spark.sparkContext.defaultParallelism < int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_a_repeated_message_is_read_once(spark, workdir):
    log = MessageLog(f"{workdir}/log")
    for value, name in (("a", "run-1"), ("b", "run-2"), ("a again", "run-1"), ("c", None), ("c", None)):
        log.publish(spark, "test", "1", value, name)
    log.publish(spark, "other", "1", "d", "run-1")
    found = log.read(spark, ["test"]).orderBy("offset").collect()
    assert [(r.offset, bytes(r.value).decode()) for r in found] == [(0, "a"), (1, "b"), (2, "c"), (3, "c")]
    assert log.read(spark).count() == 5
