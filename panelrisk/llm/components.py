"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelrisk.sources.tables import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node that has an edge with the smallest node of its component.

    ``edges`` has two bigint columns ``a`` and ``b``; repeated edges, loops and either direction are allowed,
    rows with a null are ignored.  Returns ``node``, ``component``; an empty table gives an empty one.

    Alternates the large-star and small-star steps of Kiveris et al. (2014), which hang all neighbours of a
    node on its smallest neighbour.  The number of edges never grows, minima are combined before each
    shuffle, and the step count is logarithmic in practice.  Nothing but a checksum reaches the driver.
    """
    edges = (edges.where("a != b")
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    edges = materialize(edges)
    before = None
    while True:
        # large star: every larger neighbour of u moves to the smallest node around u
        both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        # small star: every smaller neighbour of u, and u itself, moves to the smallest one
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        moved = large.join(low, "a").select(F.explode(F.array(F.struct("b", "low"), F.struct(F.col("a").alias("b"), "low"))).alias("e"))
        edges = materialize(moved.select(F.col("e.b").alias("a"), F.col("e.low").alias("b")).where("a != b").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
