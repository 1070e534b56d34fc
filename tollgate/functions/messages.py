"""Texts of the job metrics messages: rendering from counts and parsing back.

The wording, spacing, line feeds and spelling are exactly those the feed's
consumers expect; they are kept as published.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Message templates of the four jobs; A and B are the two counts.
GATE_TEMPLATE = "Registros sin errores: {a} Registros con errores: {b}"
DATE_REPAIR_TEMPLATE = " Registros recuperados: {a}\nRegistros no recuperados: {b}\n"
TYPE_RECOVERY_TEMPLATE = "Proceso de recuoperacion: Registros recuperadps: {a} Registros con errores: {b}"

# Topics and key of the metrics messages.
DATE_TOPIC = "test"
TYPE_TOPIC = "kafkatopic1"
MESSAGE_KEY = "1"

JOB_ORDER = ["date_gate", "date_repair", "type_gate", "type_recovery"]
JOB_TEMPLATE = {
    "date_gate": GATE_TEMPLATE,
    "date_repair": DATE_REPAIR_TEMPLATE,
    "type_gate": GATE_TEMPLATE,
    "type_recovery": TYPE_RECOVERY_TEMPLATE,
}
JOB_TOPIC = {
    "date_gate": DATE_TOPIC,
    "date_repair": DATE_TOPIC,
    "type_gate": TYPE_TOPIC,
    "type_recovery": TYPE_TOPIC,
}


def render(job: str, a: int, b: int) -> str:
    """Message text of ``job`` with its two counts; other tables' jobs use the gates' wording."""
    return JOB_TEMPLATE.get(job, GATE_TEMPLATE).format(a=int(a), b=int(b))


def render_column(job: Column, a: Column, b: Column) -> Column:
    """Message text per row from a job name and two count columns."""
    out = None
    for name, template in JOB_TEMPLATE.items():
        head, rest = template.split("{a}")
        middle, tail = rest.split("{b}")
        text = F.concat(F.lit(head), a.cast("string"), F.lit(middle), b.cast("string"), F.lit(tail))
        out = F.when(job == name, text) if out is None else out.when(job == name, text)
    return out


def _anchored(template: str) -> str:
    head, rest = template.split("{a}")
    middle, tail = rest.split("{b}")
    return r"\A" + re.escape(head) + "([0-9]+)" + re.escape(middle) + "([0-9]+)" + re.escape(tail) + r"\z"


def parse_columns(topic: Column, value: Column) -> tuple[Column, Column, Column]:
    """``(job, passed, failed)`` of a message text, all NULL when it matches no template.

    A text parses only if it equals a template as a whole, with counts that fit a
    bigint.  The two gates share their wording and are told apart by topic.
    """
    gate_job = F.when(topic == DATE_TOPIC, F.lit("date_gate")).when(topic == TYPE_TOPIC, F.lit("type_gate"))
    cases = [
        (_anchored(GATE_TEMPLATE), gate_job),
        (_anchored(DATE_REPAIR_TEMPLATE), F.lit("date_repair")),
        (_anchored(TYPE_RECOVERY_TEMPLATE), F.lit("type_recovery")),
    ]
    job = passed = failed = None
    for pattern, name in cases:
        a = F.regexp_extract(value, pattern, 1).try_cast("bigint")
        b = F.regexp_extract(value, pattern, 2).try_cast("bigint")
        hit = value.rlike(pattern) & a.isNotNull() & b.isNotNull() & name.isNotNull()
        job = F.when(hit, name) if job is None else job.when(hit, name)
        passed = F.when(hit, a) if passed is None else passed.when(hit, a)
        failed = F.when(hit, b) if failed is None else failed.when(hit, b)
    return job, passed, failed
