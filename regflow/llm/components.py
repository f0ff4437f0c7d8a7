"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regflow.llm.common import staged


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(``node``, ``component``): the smallest node reachable from each node of ``edges``.

    Alternates two steps until nothing changes: every node joins its larger neighbours to its
    smallest one, then its smaller neighbours likewise. The edges end as stars around each
    component's smallest node. The number of rows never grows, a node's neighbours are only ever
    reduced to a minimum (combined before the shuffle), and the steps grow with the logarithm of
    the longest path. Loops and repeated edges are harmless; rows with a null end are left out."""
    links = staged(
        edges.filter(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct(), "links"
    )
    state = None
    while True:
        links = _join_to_smallest(links, larger=True)
        links = staged(_join_to_smallest(links, larger=False), "links")
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first()
        if now == state:
            break
        state = now
    roots = links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(roots)


def _join_to_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """For each node, an edge from each of its larger (or its smaller) neighbours to the smallest
    node among itself and all (or the smaller) neighbours."""
    down = links.select(F.col("high").alias("node"), F.col("low").alias("other"))
    around = down.union(links.select(F.col("low").alias("node"), F.col("high").alias("other"))) if larger else down
    smallest = around.groupBy("node").agg(F.min("other").alias("least")).withColumn("least", F.least("least", "node"))
    joined = around.join(smallest, "node")
    if larger:
        moved = joined.filter("other > node").select(F.col("other").alias("high"), F.col("least").alias("low"))
    else:
        moved = joined.select(F.col("other").alias("high"), F.col("least").alias("low")).union(
            smallest.select(F.col("node").alias("high"), F.col("least").alias("low"))
        )
    return moved.filter("high <> low").distinct()
