"""Repair of conversations whose turns are out of order, empty, repeated or cut off.

A conversation should be an optional system message and then pairs of a user's and an assistant's
message.  Every message can be kept, given to the other role or deleted, and empty ones can be
inserted; the cheapest edits that lead to a right conversation are found by interval parsing (CYK).

The grammar is in Chomsky normal form.  Its symbols say what a span does to the conversation:
``ua`` is a span before which a user's message came last and after which an assistant's does.  Every
such symbol derives two neighbouring ones that meet in a role, ``ua`` -> ``us sa`` | ``uu ua`` |
..., so all ways to cut a span give the same result and one is enough.  A span's cell holds the
cheapest edits for each symbol.  Spans of neighbouring messages are joined bottom-up by length,
a bounded number at a time, hence also a conversation that holds most messages is parsed by many tasks.
"""

import hashlib
import json
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgate.llm.text import filled
from tollgate.operators.places import numbered
from tollgate.session import Scratch, ship_package

SPANS = 64  # neighbouring spans that one step joins
REROLE, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1  # costs; keeping is free, a message that ends early costs while it stays
BLANK = r"[\x20\x09-\x0D]"
# By the initial of the role that came last ("-" for none): those that may come next.
NEXT = {"-": "su", "s": "u", "u": "a", "a": "u"}
COMPLETE = ("--", "-a")

Cell = dict[str, tuple[int, str]]  # symbol: cost and edits


def _cheapest(options: Iterable[tuple[str, int, str]]) -> Cell:
    cell: Cell = {}
    for symbol, cost, edits in options:
        if symbol not in cell or (cost, edits) < tuple(cell[symbol]):
            cell[symbol] = cost, edits
    return cell


def _join(left: Cell, right: Cell) -> Cell:
    """The cell of two neighbouring spans."""
    return _cheapest(
        (a[0] + b[1], cost + more, edits + further)
        for a, (cost, edits) in left.items() for b, (more, further) in right.items() if a[1] == b[0])


def _closure() -> Cell:
    """What any number of insertions can do to an empty span."""
    one = {last + role: (INSERT, "I") for last, roles in NEXT.items() for role in roles if role != "s"}
    cell = {last + last: (0, "") for last in NEXT}
    while (more := _cheapest((s, *c) for part in (cell, _join(cell, one)) for s, c in part.items())) != cell:
        cell = more
    return cell


INSERTED = _closure()


def _message(initial: str, fault: str) -> Cell:
    """The cell of one message, insertions before it included."""
    options = [(last + last, DELETE, "D") for last in NEXT]
    if fault != "delete":
        extra = CUT_OFF if fault == "truncated" else 0
        for last, roles in NEXT.items():
            options += [(last + role, extra, "K") for role in roles if role == initial]
            options += [(last + role, REROLE + extra, "R") for role in roles if role != "s"]
    return _join(INSERTED, _cheapest(options))


MESSAGES = {f"{fault} {initial}": _message(initial, fault) for fault in ("delete", "truncated", "fine") for initial in "sua?"}


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One span for each list of neighbouring ``spans``."""
    for batch in batches:
        joined = []
        for spans in batch.column("spans"):
            spans = spans.as_py()
            cells = [MESSAGES.get(s["cell"]) or json.loads(s["cell"]) for s in spans]
            while len(cells) > 1:
                cells = [_join(*cells[i:i + 2]) if i + 1 < len(cells) else cells[i] for i in range(0, len(cells), 2)]
            seams = sum(a["last"] + b["first"] not in ("su", "ua", "au") for a, b in zip(spans, spans[1:]))
            joined.append({"first": spans[0]["first"], "last": spans[-1]["last"], "illegal": seams + sum(s["illegal"] for s in spans), "cell": json.dumps(cells[0])})
        kind = pa.struct([("first", pa.string()), ("last", pa.string()), ("illegal", pa.int64()), ("cell", pa.string())])
        yield pa.RecordBatch.from_arrays([batch.column(n) for n in ("tree", "place", "size")] + [pa.array(joined, kind)], names=["tree", "place", "size", "span"])


def _finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cost and edits of whole conversations."""
    for batch in batches:
        ways = [_join(json.loads(cell.as_py()), INSERTED) for cell in batch.column("cell")]
        best = [min(way[symbol] for symbol in COMPLETE if symbol in way) for way in ways]
        yield pa.RecordBatch.from_arrays(
            [batch.column("tree"), batch.column("illegal"), pa.array([b[0] for b in best], pa.int64()), pa.array([b[1] for b in best], pa.string())],
            names=["tree", "illegal", "cost", "audit"])


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for every message that is left: its place, that of the message it was, its edit and its role unless kept."""
    for batch in batches:
        for tree, audit in zip(batch.column("tree"), batch.column("audit")):
            edits = np.frombuffer(audit.as_py().encode(), np.uint8)
            stays, source = edits != ord("D"), np.cumsum(edits != ord("I")) - 1
            place = np.cumsum(stays) - 1
            system = int(stays.sum()) % 2  # pairs follow an optional system message
            role = np.where((place - system) % 2 == 0, "user", "assistant")
            yield pa.RecordBatch.from_arrays([
                pa.array([tree.as_py()] * int(stays.sum()), pa.string()), pa.array(place[stays], pa.int64()),
                pa.array(source[stays], pa.int64(), mask=(edits == ord("I"))[stays]), pa.array([chr(e) for e in edits[stays]], pa.string()), pa.array(role[stays].tolist(), pa.string()),
            ], names=["tree", "position", "place", "edit", "new_role"])


def repair_conversations(
    messages: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """A report on every conversation, and the repaired messages.

    Messages are taken by turn, NULL first, those of one turn by role and digest.  Each has one fault at
    most: ``blank`` (nothing but white space), ``duplicate`` (role and text came before), or
    ``truncated`` (the last character that is not white space is none of ``.!?``).  Blank and
    duplicate messages are deleted.  Of equally cheap repairs, that with the first ``audit`` in
    alphabetical order is taken.

    The report has ``conv_col``; ``gaps`` (turns missing between the first and the last); ``blank``,
    ``duplicate`` and ``truncated`` messages; ``illegal`` (neighbours whose roles may not follow each
    other); ``cost``; and ``audit``, the initials of the edits Keep, Rerole, Delete and Insert in order.
    The messages have ``conv_col``, ``position`` (from 0), ``role``, ``text`` and ``edit``.

    NULL roles and texts count as empty; messages without a conversation are one of their own.  A
    conversation of which nothing can be kept has a report and no messages.  Other columns are ignored.
    """
    ship_package(messages.sparkSession)
    work = Scratch(messages.sparkSession, "conversations")
    conv, role, text = F.col(conv_col), filled(F.col(role_col)), filled(F.col(text_col))
    rows = messages.select(
        F.coalesce(F.concat(F.lit("="), conv.cast("string")), F.lit("")).alias("tree"), conv.alias("conv"), F.col(turn_col).alias("turn"), role.alias("role"), text.alias("text"),
        F.md5(F.concat(F.octet_length(role), F.lit(":"), role, text)).alias("digest"))
    rows = numbered(rows, "tree", ["turn", "role", "digest"], work, "messages")

    original = rows.groupBy("tree", "digest").agg(F.min("place").alias("place")).select("tree", "place", F.lit(True).alias("original"))
    last = F.right(F.regexp_replace("text", rf"{BLANK}++\z", ""), F.lit(1))
    judged = rows.select("tree", "conv", "turn", "place", "size", F.left("role", F.lit(1)).alias("initial"), last.alias("last")).join(original, ["tree", "place"], "left")
    fault = F.when(F.col("last") == "", "blank").when(F.col("original").isNull(), "duplicate").when(~F.col("last").isin(*".!?"), "truncated")
    judged = work.keep(judged.select("tree", "conv", "turn", "place", "size", "initial", fault.alias("fault")), "judged")

    doom = F.when(F.col("fault").isin("blank", "duplicate"), "delete").otherwise(F.coalesce("fault", F.lit("fine")))
    code = F.concat_ws(" ", doom, F.when(F.col("initial").isin(*"sua"), F.col("initial")).otherwise("?"))
    spans = judged.select("tree", "place", "size", F.struct(F.col("initial").alias("first"), F.col("initial").alias("last"), F.lit(0).cast("long").alias("illegal"), code.alias("cell")).alias("span"))
    size, parsed, turn = judged.agg(F.max("size")).first()[0] or 1, None, 0
    while parsed is None or size > 1:
        runs = spans.groupBy("tree", F.floor(F.col("place") / SPANS).alias("place"), F.ceil(F.col("size") / SPANS).alias("size")).agg(
            F.array_sort(F.collect_list(F.struct("place", "span")))["span"].alias("spans"))
        kinds = "tree string, place long, size long, span struct<first:string,last:string,illegal:long,cell:string>"
        spans = work.keep(runs.mapInArrow(_parse, kinds), f"spans-{turn}")
        whole = spans.filter("size = 1").select("tree", "span.*")
        parsed = whole if parsed is None else parsed.union(whole)
        spans, size, turn = spans.filter("size > 1"), -(-size // SPANS), turn + 1
    audits = work.keep(parsed.select("tree", "illegal", "cell").mapInArrow(_finish, "tree string, illegal long, cost long, audit string"), "audits")

    figures = judged.groupBy("tree").agg(
        F.min("conv").alias("conv"), F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        *(F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")))
    report = figures.join(audits, "tree").select(F.col("conv").alias(conv_col), "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    names = figures.select("tree", "conv")
    edits = audits.mapInArrow(_edits, "tree string, position long, place long, edit string, new_role string")
    repaired = edits.join(rows.select("tree", "place", "role", "text"), ["tree", "place"], "left").join(names, "tree").select(
        F.col("conv").alias(conv_col), "position", F.when(F.col("edit") == "K", F.col("role")).otherwise(F.col("new_role")).alias("role"),
        filled(F.col("text")).alias("text"), "edit")
    return report, repaired


def conversation_digests(messages: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """``conv_col`` and ``digest``: SHA-256 of the conversation's ``role:text`` by ``position``, joined by line feeds.

    Messages are hashed as they stream by, so no conversation has to fit into memory.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def done() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([c for c, _ in ended], kind), pa.array([d for _, d in ended], pa.string())], names=["conv", "digest"])

        current, digest, ended, kind = None, None, [], None
        for batch in batches:
            kind = batch.column("conv").type
            for conv, role, text in zip(*(batch.column(n) for n in ("conv", "role", "text"))):
                conv, line = conv.as_py(), f"{role.as_py()}:{text.as_py()}".encode()
                if digest is None or conv != current:
                    if digest:
                        ended.append((current, digest.hexdigest()))
                    current, digest = conv, hashlib.sha256(line)
                else:
                    digest.update(b"\n" + line)
            yield done()
            ended = []
        if digest:
            ended.append((current, digest.hexdigest()))
            yield done()

    partitions = int(messages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = messages.select(F.col(conv_col).alias("conv"), "position", "role", "text").repartition(partitions, "conv").sortWithinPartitions("conv", "position")
    return dealt.mapInArrow(run, f"conv {messages.schema[conv_col].dataType.simpleString()}, digest string").withColumnRenamed("conv", conv_col)
