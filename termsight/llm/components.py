"""Connected components of large graphs, by joins and aggregates alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsight.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the undirected ``edges`` (a, b); component is its smallest node.

    Alternates two steps until nothing changes: each node ties its larger
    neighbours, then its smaller ones, to its smallest neighbour. Only minima
    are aggregated, so a node with very many edges never meets in one task.
    Loops and repeated edges change nothing; no edges give no rows.
    """
    links = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("low"))
        links = both.where("b > a").join(least, F.col("a") == F.col("node")).select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = links.distinct()
        least = links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
        tied = links.join(least, F.col("a") == F.col("node")).select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = materialize(
            tied.where("a != b").unionByName(least.select(F.col("node").alias("a"), F.col("low").alias("b"))).distinct(), "components"
        )
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    members = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members.unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
