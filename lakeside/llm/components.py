"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeside.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """`(id, component)` for every id in `links(a, b)`; the component is named by its smallest id.

    Each round hangs the larger neighbours of a node on its smallest neighbour,
    then the smaller ones, until every component is a star around its smallest
    id. The number of rounds grows with the logarithm of a component's
    diameter, and the links never outgrow their first number. All rounds are
    aggregations and joins; nothing is gathered per node. Links to NULL and
    from an id to itself are dropped.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = cut_lineage(links.where("a != b").distinct())
    state = _state(links)
    while True:
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(lowest, "a").select(F.greatest("b", "m").alias("a"), F.col("m").alias("b"))
        links = cut_lineage(smaller.union(lowest).where("a != b").distinct())
        before, state = state, _state(links)
        if state == before:
            break
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    )


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
