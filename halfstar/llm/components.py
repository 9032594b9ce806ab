"""Connected components of a link table too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.session import materialize


def _star(links: DataFrame, both_ways: bool) -> DataFrame:
    """Point every node's neighbours, and with ``both_ways`` only the larger ones, at its smallest neighbour.

    ``links`` has (a, b) with a > b.  The smallest neighbour is an aggregate
    and the links are joined back to it, so a node with very many links is
    never gathered in one place.
    """
    if both_ways:
        links = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = links.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    joined = links.join(low, "a")
    if both_ways:
        moved = joined.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(low.withColumnRenamed("m", "b"))
    return moved.where(F.col("a") > F.col("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b), with component its smallest reachable node.

    Links are turned into stars round a smaller node, alternately for all and
    for smaller neighbours, until nothing changes.  The number of rounds grows
    with the logarithm of the longest chain.  Every round starts from a
    written table, so a lost executor repeats one round at most.
    """
    links = (links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .where(F.col("a") > F.col("b")).distinct())
    links, before = materialize(links), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
                    .unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))
        before = state
        links = materialize(_star(_star(links, True), False))
