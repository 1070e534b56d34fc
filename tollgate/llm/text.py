"""Column helpers shared by the text operators."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

BATCH_BYTES = 1 << 22


def filled(text: Column) -> Column:
    """The text, with NULL read as the empty text."""
    return F.coalesce(text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z and leave every other character, accented ones included.

    ``lower`` changes accented letters too, and ``translate`` looks up every character
    in a map.  Guava, which Spark ships, has the exact function and takes a sixth of
    the time.
    """
    return F.java_method(F.lit("com.google.common.base.Ascii"), F.lit("toLowerCase"), text)


def each(column: pa.Array) -> Iterator:
    """The values of an Arrow column one at a time, so that a batch of texts is not held twice."""
    return (value.as_py() for value in column)


def slices(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with a bounded amount of data, or a single row."""
    data = batch.column(column)
    data = data.cast(pa.large_binary()) if pa.types.is_string(data.type) else data
    sizes = np.diff(np.frombuffer(data.buffers()[1], np.int64 if pa.types.is_large_binary(data.type) else np.int32)[data.offset:data.offset + len(data) + 1])
    start, total = 0, 0
    for at, size in enumerate(sizes.tolist()):
        if total and total + size > BATCH_BYTES:
            yield batch.slice(start, at - start)
            start, total = at, 0
        total += size
    yield batch.slice(start)
