"""Many-to-many joins over a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _spread_join(pairs: DataFrame, side: DataFrame, key: str, other: str, part_rows: int) -> DataFrame:
    """`pairs` joined to `side` on `key`, with keys of more than `part_rows` pairs dealt over several parts.

    At most one key for every `part_rows` pairs is that large, so the list of
    them is small enough to broadcast.
    """
    parts = pairs.groupBy(key).agg(F.ceil(F.count("*") / part_rows).cast("int").alias("_parts")).where("_parts > 1")
    last = F.coalesce(F.col("_parts"), F.lit(1))
    dealt = pairs.join(F.broadcast(parts), key, "left").withColumn("_part", F.pmod(F.xxhash64(other), last).cast("int")).drop("_parts")
    copied = side.join(F.broadcast(parts), key, "left").withColumn("_part", F.explode(F.sequence(F.lit(0), last - 1))).drop("_parts")
    return dealt.join(copied, [key, "_part"]).drop("_part")


def join_bridge(
    left: DataFrame, links: DataFrame, right: DataFrame, left_key: str, right_key: str, part_rows: int = 1_000_000
) -> DataFrame:
    """Rows of `left` and `right` that `links(left_key, right_key)` connects.

    `left` holds `left_key` and `right` holds `right_key`; their other columns
    must not share names. A link that repeats gives repeated rows; links to
    missing rows and NULL keys connect nothing. Repeats are counted before the
    joins and written out after them, and a key on a large part of the links is
    dealt over many tasks, so no task meets all links of one row.
    """
    pairs = links.groupBy(left_key, right_key).agg(F.count("*").cast("int").alias("_times"))
    found = _spread_join(pairs, left, left_key, right_key, part_rows)
    found = _spread_join(found, right, right_key, left_key, part_rows)
    columns = [left_key, *[c for c in left.columns if c != left_key], right_key, *[c for c in right.columns if c != right_key]]
    return found.withColumn("_time", F.explode(F.sequence(F.lit(1), F.col("_times")))).select(*columns)
