"""Connected components of a link table, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelflow.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node is connected to: (node, root).

    ``links`` has the columns a and b (long). Every round hangs each node's
    larger neighbours on its smallest one, then each node's smaller neighbours
    on the smallest of them, until nothing changes; chains shorten
    geometrically. Nodes without a link to another node are left out.
    """
    def hang(edges: DataFrame, larger: bool) -> DataFrame:
        both = edges.union(edges.select("b", "a")).toDF("node", "other")
        if not larger:
            both = both.where("other < node")
        roots = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("root"))
        hung = both.join(roots, "node").where("other > node" if larger else "other <> root")
        found = hung.select(F.col("other").alias("a"), F.col("root").alias("b"))
        if not larger:
            found = found.union(roots.select("node", "root"))
        return found.where("a <> b").distinct()

    digest = lambda edges: tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
    edges = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .where("a <> b").distinct(), "components")
    before = digest(edges)
    while True:
        edges = materialize(hang(hang(edges, True), False), "components")
        now = digest(edges)
        if now == before:
            return edges.toDF("node", "root")
        before = now
