"""Mixes of document sources by weight, with a limit on how often a source repeats."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeside.llm.joins import small_side
from lakeside.llm.text import words
from lakeside.session import cut_lineage, read_table

def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, epochs: float) -> DataFrame:
    """`source`, `source_size` and `target` from `sizes(source, source_size)`, one row per source.

    Sources in code point order, NULL last, take `weights` in turn and share
    `share` times the total size. No target exceeds `epochs` times its source;
    what a full source leaves goes to the others by weight. The level of this
    water is the highest that any prefix of sources, ordered by how soon they
    fill, leaves for the rest, so running sums find it without rounds.
    """
    turn = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.get(F.array(*(F.lit(float(w)) for w in weights)), turn % len(weights))
    cap = F.col("source_size") * F.lit(float(epochs))
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.asc_nulls_last("source"))
    full = F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    return (
        sizes.select("source", "source_size", weight.alias("weight"), cap.alias("cap"))
        .withColumn("all", F.sum("source_size").over(everything) * F.lit(float(share)))
        .withColumn("level", (F.col("all") - full) / open_weight)
        .withColumn("level", F.max("level").over(everything))
        .select("source", "source_size", F.least("cap", F.col("level") * F.col("weight")).alias("target"))
    )


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, epochs: float = 2.0, seed: int = 0
) -> DataFrame:
    """`docs` with `size`, `source_size`, `target` and `repeats`: how often the mix takes the document.

    A size is the number of words, 0 for a NULL text. Each source repeats all
    its documents as often as its target holds the source, then once more those
    with the smallest seeded hashes, up to the target, and the one that best fills
    what is left. No document exceeds the limit rounded up, and equal
    input and seed give an equal mix. Rows equal in id and text are taken
    alike.

    Hashes are first summed in ranges; only the range in which a source reaches
    its target is sorted, so a source with most of the rows needs no large
    sort. Texts are not shuffled.
    """
    size = F.size(words(F.col("text"))).cast("bigint")
    luck = F.xxhash64(F.lit(seed), "doc_id", "text")
    sized = docs.select("source", size.alias("size"), luck.alias("luck"))
    known = cut_lineage(sized.groupBy("source", "luck").agg(F.sum("size").alias("size")))
    targets = source_targets(known.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, epochs)
    times = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = cut_lineage(
        targets.withColumn("whole", F.floor(times).cast("int")).withColumn(
            "part", F.col("target") - F.col("whole") * F.col("source_size")
        )
    )
    last = _cuts(known, plan)
    same = F.col("source").eqNullSafe(F.col("_source"))
    plan = plan.join(last, same, "left").select(
        F.struct("source", "source_size", "target", "whole", "cut", "fill").alias("_plan"), F.col("source").alias("_source")
    )
    once_more = F.coalesce(luck <= F.col("_plan.cut"), F.lit(False)) | F.coalesce(luck == F.col("_plan.fill"), F.lit(False))
    repeats = F.col("_plan.whole") + once_more.cast("int")
    return docs.join(small_side(plan), same, "left").select(
        *(docs[c] for c in docs.columns if c not in ("size", "source_size", "target", "repeats")),
        size.alias("size"),
        "_plan.source_size",
        "_plan.target",
        repeats.alias("repeats"),
    )


def _cuts(known: DataFrame, plan: DataFrame) -> DataFrame:
    """For each source, `cut`: the largest hash that the partial repetition takes, and `fill`: one more."""
    slot = F.shiftright("luck", 52)
    ranges = known.groupBy("source", slot.alias("slot")).agg(F.sum("size").alias("size"))
    before = Window.partitionBy("source").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    plan = plan.select(F.col("source").alias("_source"), "part")
    same = F.col("source").eqNullSafe(F.col("_source"))
    reached = (
        ranges.withColumn("before", F.coalesce(F.sum("size").over(before), F.lit(0)))
        .join(plan, same)
        .where("before < part AND before + size >= part")
        .select("_source", F.col("slot").alias("_slot"), (F.col("part") - F.col("before")).alias("part"))
    )
    within = Window.partitionBy("source").orderBy("luck")
    fits = F.col("sum") <= F.col("part")
    cuts = cut_lineage(
        known.join(small_side(cut_lineage(reached)), same & (slot == F.col("_slot")))
        .withColumn("sum", F.sum("size").over(within))
        .groupBy("_source", "_slot")
        .agg(
            F.max(F.when(fits, F.col("luck"))).alias("cut"),
            (F.first("part") - F.coalesce(F.max(F.when(fits, F.col("sum"))), F.lit(0))).alias("rest"),
        )
        .select("_source", F.coalesce("cut", F.try_subtract(F.shiftleft("_slot", 52), F.lit(1))).alias("cut"), "rest")
    )
    spare = F.col("cut").isNull() | (F.col("luck") > F.col("cut"))
    fill = (
        known.join(small_side(cuts), same)
        .where(spare & (F.col("size") > 0) & (F.col("size") < 2 * F.col("rest")))
        .groupBy("_source")
        .agg(F.min_by("luck", F.struct(F.abs(F.col("size") - F.col("rest")), "luck")).alias("fill"))
        .withColumnRenamed("_source", "_filled")
    )
    return cuts.join(fill, F.col("_source").eqNullSafe(F.col("_filled")), "left").select("_source", "cut", "fill")


def run_source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of all `documents` takes from each of them."""
    mixed = mix_sources(read_table(spark, root, "documents").select("doc_id", "source", "text"))
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).cast("bigint").alias("taken")
    )
