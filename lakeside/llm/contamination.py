"""Test items of a benchmark inside documents, found by MinHash containment and confirmed on whole shingle sets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeside.llm.joins import small_side
from lakeside.llm.text import shingles, words
from lakeside.session import cut_lineage, read_table


def comparable_shingles(text: Column) -> Column:
    """Distinct hashes of runs of five words in lower case and without punctuation."""
    letters = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}\p{N}\s]+", "")
    return F.array_distinct(shingles(words(letters)))


def contaminated_documents(docs: DataFrame, items: DataFrame, percent: int = 80) -> DataFrame:
    """Pairs of a document and a test item of which it holds at least `percent` of the shingles.

    Takes `docs(doc_id, text)` and `items(item_id, text)`; returns `doc_id`,
    `text_key` (hash of the text), `item_id`, `n_shingles` of the item and
    `n_found` of them.

    Items are partitioned by size, in powers of two. Of each item the smallest
    hashes are looked up in the documents: as many as its size class may miss
    at most, and one more, so a document that holds enough of an item holds at
    least one of them, however long it is. Documents too short for an item are
    left out at once. What matches is confirmed on the whole shingle sets.

    An item of fewer than five words is found only in a text of just these
    words. NULL and empty texts neither hold nor are anything.
    """
    item_sets = cut_lineage(
        items.select("item_id", comparable_shingles(F.col("text")).alias("set"))
        .withColumn("n_shingles", F.size("set"))
        .where("n_shingles > 0")
    )
    class_top = F.pow(2, F.ceil(F.log2(F.col("n_shingles") + 1))) - 1
    looked_up = F.least(F.floor(class_top * (100 - percent) / 100) + 1, F.col("n_shingles")).cast("int")
    sketches = item_sets.select(
        F.explode(F.slice(F.sort_array("set"), F.lit(1), looked_up)).alias("h"), F.col("n_shingles").alias("n_item")
    )
    sketches = cut_lineage(sketches.groupBy("h").agg(F.min("n_item").alias("n_item")))
    candidates = cut_lineage(
        docs.select("doc_id", F.xxhash64("text").alias("text_key"), comparable_shingles(F.col("text")).alias("set"))
        .select("doc_id", "text_key", F.size("set").alias("n_doc"), F.explode("set").alias("h"))
        .join(small_side(sketches), "h")
        .where(100 * F.col("n_doc") >= percent * F.col("n_item"))
        .select("doc_id", "text_key")
        .distinct()
    )
    named = candidates.select(F.col("doc_id").alias("_doc"), F.col("text_key").alias("_key"))
    return (
        docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
        .join(small_side(named), F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("text_key") == F.col("_key")), "left_semi")
        .dropDuplicates(["doc_id", "text_key"])
        .select("doc_id", "text_key", F.explode(comparable_shingles(F.col("text"))).alias("h"))
        .join(small_side(item_sets.select("item_id", "n_shingles", F.explode("set").alias("h"))), "h")
        .groupBy("doc_id", "text_key", "item_id", "n_shingles")
        .agg(F.count("*").alias("n_found"))
        .where(100 * F.col("n_found") >= percent * F.col("n_shingles"))
    )


def run_contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Which of all `documents` hold which items of `benchmark`."""
    docs, items = (read_table(spark, root, x) for x in ("documents", "benchmark"))
    return contaminated_documents(docs, items).drop("text_key")
