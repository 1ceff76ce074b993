"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersight.llm.tables import stored


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("least"))


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component) of every node in ``edges`` (a, b); a component is named by its smallest id.

    Nodes are hooked in turn to the smallest of all their neighbours and of their smaller
    neighbours, which ends in a logarithmic number of steps with one star per component.
    No node's neighbours are gathered: both steps are minima and joins. Each step is written
    to the shared folder. Loops and repeated edges are allowed; edges with a NULL end are not links.
    """
    links = edges.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    ).distinct()
    before = None
    links = stored(links, "links")
    while True:
        state = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or state[0] == 0:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct()
            )
        before = state
        both = links.union(links.select("b", "a"))
        least = _smallest_neighbour(both).withColumn("least", F.least("a", "least"))
        large = both.where(F.col("b") > F.col("a")).join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = _smallest_neighbour(large)
        small = large.join(least, "a").where(F.col("b") != F.col("least")).select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = stored(small.union(least).distinct(), "links")
