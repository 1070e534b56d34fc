"""From raw documents to token ids: quality, duplicates, source mix, encoding.

Every stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame that is written as
Parquet and read again as the next stage's ``docs``, so no stage repeats the work of an
earlier one.  All stages but the last return the columns of ``docs``.

Every stage takes an empty table and returns one.  Rows that are repeated whole are copies like any
other, of which one stays.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.llm.exact_dedup import unique_documents
from tollgate.llm.mixing import mix_sources
from tollgate.llm.near_dedup import distinct_documents
from tollgate.llm.quality import good_documents
from tollgate.llm.tokens import decode_documents, encode_documents
from tollgate.session import Scratch, new_workspace


def quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier keeps; a NULL text, or one without words, is not kept."""
    return good_documents(docs)


def exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of equal texts: the one with the largest identifier; NULL counts as the empty text."""
    return unique_documents(docs)


def near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest identifier; texts without words all stay."""
    return distinct_documents(docs, percent=80)


def source_shares(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated so that all sources have equal shares, in random order; NULL is a source of its own."""
    return mix_sources(docs)


def token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, with the digest of the text that they decode to; a NULL text has none.

    The ids are stored before they are decoded, so no executor runs two Python workers per core.
    """
    decoded = decode_documents(Scratch(spark, "token_ids").keep(encode_documents(docs), "encoded"))
    return decoded.select("doc_id", F.size("ids").alias("n_tokens"), "ids", F.sha2("decoded", 256).alias("text_sha256"))


STAGES = [
    ("quality", quality),
    ("exact_copies", exact_copies),
    ("near_copies", near_copies),
    ("source_shares", source_shares),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the last one's result."""
    folder = new_workspace(spark, "corpus")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
