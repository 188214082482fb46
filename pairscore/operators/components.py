"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairscore.sources.tables import stored


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node that ``links`` (``a, b``, of one type) ties to another one.

    In each round every node joins its neighbour, or itself, that comes first in an order drawn
    anew for the round, and the graph shrinks to the nodes that were joined. A random order
    removes a fixed share of the nodes of any shape of graph, long chains too, so the rounds
    grow with the logarithm of the links. Neighbours are only compared by partial
    aggregates, never gathered.
    """
    links, rounds = links.where("a <> b"), []
    while True:
        drawn = F.xxhash64(F.lit(len(rounds)), "b")
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = both.groupBy("a").agg(F.min(F.struct(drawn.alias("drawn"), "b")).alias("best"))
        joined = stored(first.select(F.col("a").alias("node"), F.when(
            F.xxhash64(F.lit(len(rounds)), "a") < F.col("best.drawn"), F.col("a")).otherwise(F.col("best.b")).alias("root")),
            "component-round")
        rounds.append(joined)
        of_a, of_b = (joined.select(F.col("node").alias(c), F.col("root").alias(f"root_{c}")) for c in "ab")
        links = stored(links.join(of_a, "a").join(of_b, "b").where("root_a <> root_b")
                       .select(F.col("root_a").alias("a"), F.col("root_b").alias("b")).distinct(), "component-links")
        if links.isEmpty():
            break
    found = rounds.pop()
    while rounds:
        later = found.select(F.col("node").alias("root"), F.col("root").alias("last"))
        found = rounds.pop().join(later, "root", "left").select("node", F.coalesce("last", "root").alias("root"))
    return found
