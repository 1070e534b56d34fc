"""The message gate on invented messages, and the gate and repair jobs on a table of another kind."""

from pyspark.sql import functions as F

from tollgate.operators.gate import Gate
from tollgate.plans.jobs import gate_and_repair
from tollgate.plans.layout import FlowLayout
from tollgate.plans.message_gate import unify_messages
from tollgate.sources.messages import MessageLog, decode_records
from tollgate.sources.zones import Zone


def test_messages_get_one_wording(spark, workdir):
    texts = {
        "Registros sin errores: 1 Registros con errores: 2": ("accepted", None),
        " Registros recuperados: 3\nRegistros no recuperados: 4\n": ("repaired", " Registros sin errores: 3 Registros con errores: 4\n"),
        "Proceso de recuoperacion: Registros recuperadps: 5 Registros con errores: 6":
            ("repaired", "Proceso de recuoperacion: Registros sin errores: 5 Registros con errores: 6"),
        "registros sin errores: 1 registros con errores: 2": ("dead", None),
        "": ("dead", None),
        None: ("unknown", None),
    }
    rows = [(i, text) for i, text in enumerate([*texts, *texts])]  # every message delivered twice
    found = unify_messages(spark, spark.createDataFrame(rows, "offset long, value string"), workdir, "r1").collect()
    assert {(r.offset, r.outcome, r.value) for r in found} == {
        (i, texts[text][0], texts[text][1] or text) for i, text in rows}
    published = decode_records(MessageLog(path=f"{workdir}/_messages").read(spark)).collect()
    assert {(m.topic, m.value) for m in published} == {
        ("message_wording", "Registros sin errores: 2 Registros con errores: 8"),
        ("message_wording", "Registros sin errores: 4 Registros con errores: 4")}


def test_gate_and_repair_take_rule_schema_paths_and_topic(spark, workdir):
    readings = spark.createDataFrame([("a", 5), ("b", -7), ("c", None), ("d", -900)], "sensor string, celsius int")
    in_range = Gate("range", "celsius", lambda c: c.between(0, 100))
    unsigned = Gate("sign", "celsius", lambda c: c.between(0, 100), repair=F.abs, null_outcome=None)
    formats = {"accepted": "parquet", "quarantine": "text", "dead_letter": "avro", "unknown": "parquet"}
    zones = {name: Zone(name, f"{workdir}/{name}-readings", fmt, readings.schema) for name, fmt in formats.items()}
    layout = FlowLayout(f"{workdir}/flow")

    for _ in range(2):  # the second time changes nothing
        reports = gate_and_repair(spark, layout, readings, in_range, unsigned, zones, "r1", MessageLog(path=layout.messages_path), "sensors")
        assert [(r.job, r.total, r.accepted, r.rejected, r.unknown) for r in reports] == [("range", 4, 1, 2, 1), ("sign", 2, 1, 1, 0)]
        stored = {name: sorted(tuple(r) for r in zone.read(spark).collect()) for name, zone in zones.items()}
        assert stored == {"accepted": [("a", 5), ("b", 7)], "quarantine": [("b", -7), ("d", -900)], "dead_letter": [("d", 900)], "unknown": [("c", None)]}
        assert [m.topic for m in MessageLog(path=layout.messages_path).read(spark).collect()] == ["sensors"] * 2
