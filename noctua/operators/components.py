"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noctua.session import materialize


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of edges (a, b): the smallest node that it reaches.

    Rounds of star operations: every node hands its neighbours its smallest
    neighbour, which halves the depth of the remaining trees, until only stars
    around the smallest nodes are left. Each round is a fixed number of joins and
    sums over the edges; no node's neighbours are gathered in one place. Edges
    with a null end and edges from a node to itself are ignored.
    """
    edges = edges.select("a", "b").where("a != b").distinct()
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = larger.where("a != b").distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a")
        edges = materialize(
            smaller.select("a", F.col("m").alias("b")).unionByName(
                smaller.where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))).distinct(), "edges")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
        before = state
