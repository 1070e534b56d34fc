"""URL filter rules as a sort-merge join of points with nested intervals.

Written with its labels reversed ("net.example."), a host lies in the interval of every
domain above it, which begins at the domain's own key.  Hosts and rules are dealt into
ranges of that key; in each range one pass in sorted order keeps the stack of domains
that are open at the current host, and the host's rules are on it.
"""

import bisect
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgate.llm.text import ascii_lower, each, filled
from tollgate.session import ship_package

LAST = "\U0010ffff"  # sorts after every character of a host
SPLITTER_SAMPLE = 20  # hosts sampled for each range


def url_host(url: Column) -> Column:
    """From after the first ``://`` up to ``/``, ``?``, ``#`` or the end; A to Z lower-cased, else empty."""
    return ascii_lower(filled(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return filled(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1))


def host_key(host: Column) -> Column:
    return F.when(host == "", "").otherwise(F.concat(F.array_join(F.reverse(F.split(host, r"\.", -1)), "."), F.lit(".")))


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Give each url its most specific rule; rows come sorted by range, key and kind."""
    open_domains: list[tuple[str, list]] = []  # nested keys, each with its (path, rule, verdict)
    part = None
    for batch in batches:
        urls, fits = [], []
        columns = [batch.column(name).to_pylist() for name in ("range", "key", "is_url", "path", "rule", "verdict")]
        for at, (range_no, key, is_url, path, rule, verdict) in enumerate(zip(*columns, strict=True)):
            if range_no != part:
                part, open_domains = range_no, []
            while open_domains and not key.startswith(open_domains[-1][0]):
                open_domains.pop()
            if is_url:
                urls.append(at)
                fits.append(_most_specific(open_domains, path))
            else:
                if not open_domains or open_domains[-1][0] != key:
                    open_domains.append((key, []))
                open_domains[-1][1].append((path, rule, verdict))
        own = batch.select(["id", "host", "path"]).take(pa.array(urls, pa.int64()))
        yield pa.RecordBatch.from_arrays(
            [*own.columns, pa.array([f[1] for f in fits], pa.string()), pa.array([f[2] for f in fits], pa.string())],
            names=["id", "host", "path", "rule", "verdict"])


def _most_specific(open_domains: list, path: str) -> tuple:
    for _, rules in reversed(open_domains):
        if fitting := [rule for rule in rules if path.startswith(rule[0])]:
            return max(fitting, key=lambda rule: (len(rule[0]), rule[2]))
    return None, None, None


def filter_urls(urls: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url", default: str = "allow") -> DataFrame:
    """One row per url with the rule that decides it and the verdict.

    ``rules`` has the columns ``host``, ``path`` and ``verdict``.  A rule fits its host and all
    subdomains if the url's path starts with the rule's.  Of several, the longest host
    wins, then the longest path; of rules equal in both, the verdict that sorts last
    (``block`` before ``allow``).  Without a rule the verdict is ``default``.

    Returns ``id_col``, ``host``, ``path``, ``rule`` (host and path as one text, else NULL) and
    ``verdict``.  A NULL url, or one without ``://``, has an empty host and path and fits no
    rule.  Rules without a host or verdict are ignored; a NULL path is empty.  Repeated
    urls each get their row.
    """
    ship_package(urls.sparkSession)
    ranges = int(urls.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    points = urls.select(F.col(id_col).alias("id"), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    points = points.select("id", "host", "path", host_key(F.col("host")).alias("key"))
    # A bounded sample places the splitters; it decides how even the ranges are, not what they give.
    sample = sorted(r["key"] for r in points.select("key").orderBy(F.rand(7)).limit(SPLITTER_SAMPLE * ranges).collect())
    splitters = [sample[len(sample) * i // ranges] for i in range(1, ranges)] if sample else []

    @F.arrow_udf("array<int>")
    def reached(low: pa.Array, high: pa.Array) -> pa.Array:
        """The first and last range that an interval touches."""
        ends = [(bisect.bisect_left(splitters, a), bisect.bisect_right(splitters, b)) for a, b in zip(each(low), each(high), strict=True)]
        return pa.array(ends, pa.list_(pa.int32()))

    # A key that several splitters share may go to any range between them; this splits hot hosts.
    touched = F.col("touched")
    spread = F.pmod(F.xxhash64("id", "path"), touched[1] - touched[0] + 1).cast("int")
    dealt = points.withColumn("touched", reached("key", "key")).select(
        (touched[0] + spread).alias("range"), "key", F.lit(True).alias("is_url"), "path", "id", "host",
        F.lit(None).cast("string").alias("rule"), F.lit(None).cast("string").alias("verdict"))
    usable = rules.filter("host is not null and host != '' and verdict is not null").select(
        ascii_lower(F.col("host")).alias("host"), filled(F.col("path")).alias("path"), F.col("verdict"))
    # Each border lies inside at most as many rules as a host has labels, so few are repeated.
    intervals = usable.withColumn("key", host_key(F.col("host"))).withColumn("touched", reached("key", F.concat("key", F.lit(LAST)))).select(
        F.explode(F.sequence(touched[0], touched[1])).alias("range"), "key", F.lit(False).alias("is_url"), "path",
        F.lit(None).cast(points.schema["id"].dataType).alias("id"), "host", F.concat("host", "path").alias("rule"), "verdict")

    merged = dealt.unionByName(intervals).repartition(ranges, "range").sortWithinPartitions("range", "key", "is_url")
    kind = points.schema["id"].dataType.simpleString()
    swept = merged.mapInArrow(_sweep, f"id {kind}, host string, path string, rule string, verdict string")
    return swept.select(F.col("id").alias(id_col), "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict"))
