"""Lines that repeat across documents, in a store that takes documents in and lets them go again.

The exact state is a table of references: one row for every document and line key that it
holds, and one with the opposite sign once the document is removed.  A line that only one document
holds needs no attention, and nearly all lines are such.  Cuckoo filters, one per shard
of the keys, find out which lines of a new load are not among them: only these are looked up
in the references.  Filters hold exactly the keys with a reference, which is why removing
documents leaves the store as if they had never come.
"""

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.llm.cuckoo import SLOTS, CuckooFilter
from tollgate.llm.skew import join_by_frequency
from tollgate.llm.text import each, filled, slices
from tollgate.session import ship_package
from tollgate.sources import fs

LEAST_CHARS = 10  # shorter lines may repeat
SHARD_KEYS = 1 << 16  # keys per shard when the filters are laid out; they have room for twice as many
WHITE_SPACE = b" \t\n\v\f\r"
FILTER = "shard long, shards long, keys long, marks binary, stash binary"


def line_keys(text: bytes) -> list[bytes | None]:
    """The key of every line: a digest of the line without surrounding white space and with A to Z in lower case.

    None for lines of fewer than ``LEAST_CHARS`` characters, which are never repeats.
    """
    keys = []
    for line in text.split(b"\n"):
        line = line.strip(WHITE_SPACE).lower()
        long = len(line) >= 4 * LEAST_CHARS or len(line.decode()) >= LEAST_CHARS
        keys.append(hashlib.blake2b(line, digest_size=16).digest() if long else None)
    return keys


def _key_array(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, 16)


def _filter(rows: pa.Table) -> CuckooFilter:
    if not rows.num_rows:
        return CuckooFilter(2 * SHARD_KEYS // SLOTS)
    marks = rows.column("marks")[0].as_py()
    return CuckooFilter(len(marks) // (2 * SLOTS), marks, rows.column("stash")[0].as_py())


class LineStore:
    """Line references and filters below ``folder``, which all executors share.

    Every change is a folder of its own, valid once its filters are complete; a change that
    was stopped has no effect and can be made again.  One writer at a time.
    """

    def __init__(self, spark: SparkSession, folder: str):
        ship_package(spark)
        self.spark, self.folder = spark, folder

    def _changes(self) -> list[str]:
        names = sorted(fs.child_dirs(self.spark, self.folder))
        return [f"{self.folder}/{n}" for n in names if fs.exists(self.spark, f"{self.folder}/{n}/filters/_SUCCESS")]

    def _new_change(self) -> str:
        return f"{self.folder}/{len(self._changes()):08d}-{uuid.uuid4().hex}"

    def _keep(self, frame: DataFrame, path: str) -> DataFrame:
        frame.write.parquet(path)
        return self.spark.read.schema(frame.schema).parquet(path)

    def references(self) -> DataFrame:
        """``key``, ``id`` and ``change``: 1 where a document came, -1 where it left."""
        return self.spark.read.parquet(*(f"{c}/references" for c in self._changes()))

    def _filters(self) -> DataFrame:
        changes = self._changes()
        return self.spark.read.schema(FILTER).parquet(f"{changes[-1]}/filters") if changes else self.spark.createDataFrame([], FILTER)

    def _write_filters(self, new: DataFrame, gone: DataFrame | None, change: str) -> None:
        """The filters after adding and removing keys.  Filters that would be too full are laid out anew."""
        old = self._filters()
        shards, held = old.agg(F.max("shards"), F.sum("keys")).first()
        coming = new.count()
        if shards is None:
            shards = max(1, -(-coming // SHARD_KEYS))
        elif held + coming > 1.6 * SHARD_KEYS * shards:
            live = self.references().groupBy("key").agg(F.sum("change").alias("references")).filter("references > 0")
            new, old = live.select("key").union(new), self.spark.createDataFrame([], FILTER)
            shards = -(-2 * (held + coming) // SHARD_KEYS)

        def update(before: pa.Table, keys: pa.Table) -> pa.Table:
            found = _filter(before)
            values, add = _key_array(keys.column("key")), keys.column("add").to_numpy()
            found.remove(values[~add])
            found.add(values[add])
            n = sum(before.column("keys").to_pylist()) + 2 * int(add.sum()) - len(add)
            shard = (keys if keys.num_rows else before).column("shard")[0].as_py()
            return pa.table({
                "shard": pa.array([shard], pa.int64()), "shards": pa.array([shards], pa.int64()), "keys": pa.array([n], pa.int64()),
                "marks": pa.array([found.table.tobytes()], pa.binary()), "stash": pa.array([found.stash.tobytes()], pa.binary())})

        changed = new.select("key", F.lit(True).alias("add"))
        if gone is not None:
            changed = changed.union(gone.select("key", F.lit(False)))
        changed = changed.withColumn("shard", F.pmod(F.xxhash64("key"), F.lit(shards)))
        old.groupBy("shard").cogroup(changed.groupBy("shard")).applyInArrow(update, FILTER).write.parquet(f"{change}/filters")

    def _maybe_known(self, keys: DataFrame) -> DataFrame:
        """Those of the ``keys`` that the filters may hold."""
        filters = self._filters()
        shards = filters.agg(F.max("shards")).first()[0]

        def known(before: pa.Table, keys: pa.Table) -> pa.Table:
            if not keys.num_rows or not before.num_rows:
                return keys.select(["key"]).slice(0, 0)
            return keys.select(["key"]).filter(pa.array(_filter(before).holds(_key_array(keys.column("key")))))

        dealt = keys.select("key", F.pmod(F.xxhash64("key"), F.lit(shards)).alias("shard"))
        return filters.groupBy("shard").cogroup(dealt.groupBy("shard")).applyInArrow(known, "key binary")

    def add(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> None:
        """Take in a load of documents.

        Rows without an identifier are ignored, and rows that share one are one document.
        """
        def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch, "text"):
                    found = [list(set(line_keys(text)) - {None}) for text in each(part.column("text"))]
                    row = np.repeat(np.arange(len(found)), np.array([len(f) for f in found], int))
                    yield pa.RecordBatch.from_arrays([pa.array([k for f in found for k in f], pa.binary()), part.column("id").take(pa.array(row))], names=["key", "id"])

        change, earlier = self._new_change(), bool(self._changes())
        texts = docs.filter(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.encode(filled(F.col(text_col)), "UTF-8").alias("text"))
        held = texts.mapInArrow(keys, f"key binary, id {texts.schema['id'].dataType.simpleString()}")
        added = self._keep(held.withColumn("change", F.lit(1)), f"{change}/references")
        fresh = self._keep(added.groupBy("key").agg(F.count("*").alias("copies")), f"{change}/keys")
        shared, new = fresh.filter("copies > 1"), fresh
        if earlier:
            maybe = self._keep(self._maybe_known(fresh), f"{change}/maybe-known")
            counted = self.references().join(maybe, "key", "left_semi").groupBy("key").agg(F.sum("change").alias("references"))
            known = self._keep(counted.filter("references > 0").select("key"), f"{change}/known")
            shared = shared.union(fresh.join(known, "key", "left_semi")).distinct()
            new = fresh.join(known, "key", "left_anti")
        shared.write.parquet(f"{change}/shared")
        self._write_filters(new.select("key"), None, change)

    def remove(self, ids: DataFrame) -> None:
        """Let documents go, by the identifiers in the only column of ``ids``; unknown ones are ignored."""
        change = self._new_change()
        leaving = ids.toDF("id").distinct()
        gone = self.references().join(leaving, "id", "left_semi").groupBy("key", "id").agg((-F.sum("change")).cast("int").alias("change"))
        gone = self._keep(gone.filter("change < 0"), f"{change}/references")
        keys = gone.groupBy("key").agg(F.sum("change").alias("less"))
        left = self.references().groupBy("key").agg(F.sum("change").alias("references")).join(keys, "key").filter("references + less = 0")
        emptied = self._keep(left.select("key"), f"{change}/emptied")
        self.spark.createDataFrame([], "key binary, copies long").write.parquet(f"{change}/shared")
        self._write_filters(emptied.filter("false"), emptied, change)

    def repeats(self) -> DataFrame:
        """``id`` and ``key`` of every line that a document with a smaller identifier holds too."""
        changes, work = self._changes(), f"{self.folder}/repeats-{uuid.uuid4().hex}"
        shared = self.spark.read.parquet(*(f"{c}/shared" for c in changes)).groupBy("key").agg(F.sum("copies").alias("copies"))
        shared = self._keep(shared, f"{work}/shared")
        held = join_by_frequency(self.references(), shared, "key").groupBy("key", "id").agg(F.sum("change").alias("n"))
        held = self._keep(held.filter("n > 0").select("key", "id"), f"{work}/held")
        holders = held.groupBy("key").agg(F.count("*").alias("copies"), F.min("id").alias("first"))
        holders = self._keep(holders.filter("copies > 1"), f"{work}/holders")
        return join_by_frequency(held, holders, "key").filter("id != first").select("id", "key")

    def drop_repeats(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """Documents of the store without the lines that one with a smaller identifier holds too.

        Lines end at line feeds.  Two are equal if their keys are (see ``line_keys``).  Returns
        ``id_col``, ``n_lines`` (before), ``n_dropped`` and ``text``, one row per input row.  A NULL or
        empty text is one empty line.  Rows without an identifier keep all lines; rows that share one
        count as one document, so lines repeated only among them stay.
        """
        def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch, "text"):
                    before, kept = [], []
                    for text, repeated in zip(each(part.column("text")), each(part.column("repeated"))):
                        lines, repeated = text.split(b"\n"), set(repeated or ())
                        before.append(len(lines))
                        kept.append([line for line, key in zip(lines, line_keys(text), strict=True) if key not in repeated] if repeated else lines)
                    yield pa.RecordBatch.from_arrays([
                        part.column("id"), pa.array(before, pa.int64()), pa.array([n - len(k) for n, k in zip(before, kept)], pa.int64()),
                        pa.array([b"\n".join(k) for k in kept], pa.binary())], names=["id", "n_lines", "n_dropped", "text"])

        repeated = self.repeats().groupBy("id").agg(F.collect_list("key").alias("repeated"))
        texts = docs.select(F.col(id_col).alias("id"), F.encode(filled(F.col(text_col)), "UTF-8").alias("text")).join(repeated, "id", "left")
        found = texts.mapInArrow(drop, f"id {texts.schema['id'].dataType.simpleString()}, n_lines long, n_dropped long, text binary")
        return found.select(F.col("id").alias(id_col), "n_lines", "n_dropped", F.col("text").cast("string").alias("text"))
