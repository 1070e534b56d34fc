"""Connected components of a graph whose links do not fit one machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node with a link.

    ``links`` has the integer columns ``a`` and ``b``.  Two steps alternate until nothing
    changes: every node hands its smallest neighbour to its larger neighbours, then to its
    smaller ones.  Each leaves a graph with the same components that is closer to one star
    per component; the number of rounds grows with the logarithm of the size.  Every
    round is written below ``folder``, a new folder that all executors share, so a lost
    executor does not repeat earlier rounds.
    """
    spark = links.sparkSession

    def towards_smallest(edges: DataFrame, larger: bool) -> DataFrame:
        """``edges`` with a > b; the neighbours handed on are the larger or the smaller ones."""
        around = edges.select("a", "b")
        if larger:
            around = around.union(edges.select("b", "a")).toDF("a", "b")
        smallest = around.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        met = around.join(smallest, "a")
        handed = met.filter("b > a").select("b", "low") if larger else met.select("b", "low").union(smallest)
        return handed.toDF("a", "b").filter("a != b").distinct()

    edges = links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    state, turn = None, 0
    while True:
        path = f"{folder}/round-{turn}"
        towards_smallest(towards_smallest(edges, larger=True), larger=False).write.parquet(path)
        edges = spark.read.parquet(path)
        reached = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if reached == state:
            break
        state, turn = reached, turn + 1
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(edges.select("b", "b")).distinct()
