"""The operators applied to the tables ``documents`` and ``pages`` of a folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.llm.exact_dedup import duplicate_groups
from tollgate.llm.license_texts import TEXTS
from tollgate.llm.licenses import find_texts, license_scan
from tollgate.llm.line_dedup import LineStore
from tollgate.llm.mixing import mix_sources
from tollgate.llm.near_dedup import near_duplicates
from tollgate.llm.pii import find_pii, pii_summary
from tollgate.llm.quality import score_quality
from tollgate.llm.tokens import decode_documents, encode_documents
from tollgate.llm.url_rules import filter_urls
from tollgate.llm.warc import read_archives, write_archives
from tollgate.session import new_workspace

# (host, path, verdict)
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/pages.parquet")


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that each document names or holds a copy of, with the places of the names."""
    docs = _documents(spark, tables_dir)
    texts = spark.createDataFrame([(label, *text) for label, text in TEXTS.items()], "label string, key string, text string")
    copies = find_texts(docs, texts).groupBy("doc_id").agg(F.collect_set("label").alias("copied"), F.max("share").alias("share"))
    found = license_scan(docs).join(copies, "doc_id", "left")
    named = F.filter(F.split("labels", ","), lambda label: label != "")
    return found.withColumns({
        "labels": F.array_join(F.array_sort(F.array_union(named, F.coalesce("copied", F.array().cast("array<string>")))), ","),
        "score": F.greatest("score", F.coalesce("share", F.lit(0.0)))}).drop("copied", "share")


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded and decoded again: token count and digests of both results."""
    decoded = decode_documents(encode_documents(_documents(spark, tables_dir)))
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group of equal texts and the one that stays."""
    return duplicate_groups(_documents(spark, tables_dir))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group of near duplicates."""
    return near_duplicates(_documents(spark, tables_dir), percent=85)


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    return pii_summary(find_pii(_documents(spark, tables_dir)))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents repeated so that all sources have equal shares, in random order."""
    return mix_sources(_documents(spark, tables_dir))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its quality score and whether it is kept."""
    return score_quality(_documents(spark, tables_dir))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page with the url rule that decides it."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return filter_urls(_pages(spark, tables_dir), rules)


def archive_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages into web archives and list the records read back from them."""
    pages = _pages(spark, tables_dir)
    folder = new_workspace(spark, "warc")
    records = read_archives(write_archives(pages, folder), folder, with_payload=False)
    kind = pages.schema["page_id"].dataType
    return records.select(
        F.col("id").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(kind).alias("refers_to"))


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that an earlier one holds too: line counts and the digest of what is left."""
    docs = _documents(spark, tables_dir)
    store = LineStore(spark, new_workspace(spark, "lines"))
    store.add(docs)
    return store.drop_repeats(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
