"""Connected components of a graph given as links, by stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.llm.stage import stored


def _towards_least(edges: DataFrame, own: bool) -> DataFrame:
    """For each node u with neighbours v, link the neighbours to the least of
    all of them and u. Only one minimum per node is gathered."""
    least = edges.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    linked = edges.join(least, "u")
    out = linked.where("v > u" if not own else "v != m").select(F.col("v").alias("a"), F.col("m").alias("b"))
    return out.unionAll(least.where("u != m").select("u", "m")) if own else out


def components(links: DataFrame) -> DataFrame:
    """Give each node of links (a, b: longs) the least node that it reaches:
    node, component_id. Nodes without a link to another have no row.

    Links are turned, in rounds, towards the least neighbour until every
    component is a star; the rounds grow with the logarithm of its size.
    """
    edges = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    state = None
    while True:
        both = edges.select(F.col("a").alias("u"), F.col("b").alias("v"))
        both = both.unionAll(both.select("v", "u"))
        large = _towards_least(both, own=False).where("a != b").distinct()
        small = _towards_least(large.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")), own=True)
        edges = stored(small.distinct(), "links")
        last, state = state, edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == last:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component_id"))
