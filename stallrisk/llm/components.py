"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallrisk.session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns a, b): the smallest node it
    can reach, itself included.

    Each round links every node's larger neighbours to its smallest one, then its smaller
    ones too, until all components are stars. That takes about log(longest path) rounds
    and never holds a component in one task. Edges with a null end name no nodes and are
    ignored; a loop only names its node.
    """
    edges = cut_lineage(edges.where("a IS NOT NULL AND b IS NOT NULL").distinct())
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("u"),
                                         F.least("a", "b").alias("v")).distinct()
    before = None
    while True:
        both = links.union(links.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m"))
        larger = (both.where("v > u").join(least, "u")
                  .select(F.col("v").alias("u"), F.least("u", "m").alias("v")))
        larger = cut_lineage(larger.distinct())
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u").where("v > m").select(F.col("v").alias("u"), "m")
        links = cut_lineage(smaller.union(least).distinct().toDF("u", "v"))
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    nodes = edges.select("a").union(edges.select("b")).distinct().toDF("node")
    return nodes.join(links, nodes.node == links.u, "left").select(
        "node", F.coalesce("v", "node").alias("component"))
