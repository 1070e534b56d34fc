"""Byte-level BPE encoding as a tree reduction, and its inverse.

A long text is encoded in halves.  Where two halves meet, a window around the seam is
encoded again; it grows on either side until it reaches a break that the split pattern
makes in every context.  Tokens outside the window can then not depend on the seam.
Joining is associative, so the halves may be split anywhere and encoded in any order.
"""

import base64
import functools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgate.llm.text import filled, slices
from tollgate.session import ship_package

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
# Each match of this pattern is encoded by itself.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF_CHARS = 1 << 14
FIRST_WINDOW = 64
# No match of the split pattern has white space after another character, or an ASCII
# punctuation mark after an ASCII letter or digit.
CERTAIN_BREAK = re.compile(r"\S(?=[ \n])|[0-9A-Za-z](?=[!-/:-@\[-`{-~])")


def default_ranks() -> str:
    """The rank file in the folder named by the environment variable TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


@functools.cache
def tokenizer(ranks_path: str) -> tiktoken.Encoding:
    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def _tail(text: str) -> int:
    """Where the part after the last certain break begins; 0 if there is none."""
    size = FIRST_WINDOW
    while True:
        start = max(0, len(text) - size)
        if breaks := [m.end() for m in CERTAIN_BREAK.finditer(text, start)]:
            return breaks[-1]
        if start == 0:
            return 0
        size *= 2


def _head(text: str) -> int:
    """Where the part before the first certain break ends; the whole length if there is none."""
    found = CERTAIN_BREAK.search(text)
    return found.end() if found else len(text)


def encode(text: str, codec: tiktoken.Encoding, leaf_chars: int = LEAF_CHARS) -> list[int]:
    """The token ids of a text, as encoding it in one piece would give them."""
    if len(text) <= leaf_chars:
        return codec.encode_ordinary(text)
    left, right = text[:len(text) // 2], text[len(text) // 2:]
    tail, head = left[_tail(left):], right[:_head(right)]
    left_ids, right_ids = encode(left, codec, leaf_chars), encode(right, codec, leaf_chars)
    before, seam, after = map(codec.encode_ordinary, (tail, tail + head, head))
    return left_ids[:len(left_ids) - len(before)] + seam + right_ids[len(after):]


def decode(ids: np.ndarray, codec: tiktoken.Encoding) -> bytes:
    """The bytes of the token ids: those of both halves, one after the other."""
    if len(ids) <= LEAF_CHARS:
        return codec.decode_bytes(ids.tolist())
    return decode(ids[:len(ids) // 2], codec) + decode(ids[len(ids) // 2:], codec)


def encode_documents(docs: DataFrame, ranks_path: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``ids`` (array of int), one row per input row.

    ``ranks_path`` names the rank file, which every worker must be able to open; by default
    the one in TOKENIZER_DIR.  Strings that look like special tokens are ordinary text.
    A NULL or empty text has no ids.  Repeated rows and NULL identifiers are kept as they are.
    """
    ship_package(docs.sparkSession)
    path = ranks_path or default_ranks()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = tokenizer(path)
        for batch in batches:
            for part in slices(batch, "text"):
                ids = [encode(text, codec) for text in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(ids, pa.list_(pa.int32()))], names=["id", "ids"])
        tokenizer.cache_clear()  # workers outlive their tasks

    texts = docs.select(F.col(id_col).alias("id"), filled(F.col(text_col)).alias("text"))
    return texts.mapInArrow(run, f"id {texts.schema['id'].dataType.simpleString()}, ids array<int>").withColumnRenamed("id", id_col)


def decode_documents(encoded: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """The rows of ``encoded`` with the column ``decoded``: the bytes of its ``ids``.

    NULL ids count as none and give no bytes.
    """
    ship_package(encoded.sparkSession)
    path = ranks_path or default_ranks()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = tokenizer(path)
        for batch in batches:
            for part in slices(batch, "ids"):
                lists = part.column("ids")
                decoded = [b"" if ids.values is None else decode(ids.values.to_numpy(zero_copy_only=False), codec) for ids in lists]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(decoded, pa.binary())], names=[*part.schema.names, "decoded"])
        tokenizer.cache_clear()

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(run, f"{fields}, decoded binary")
