"""From raw documents to a training mix: quality rules, repeated lines, near duplicates, test items, source weights."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeside.llm.contamination import contaminated_documents
from lakeside.llm.joins import small_side
from lakeside.llm.mixing import mix_sources
from lakeside.llm.near_duplicates import near_duplicate_components
from lakeside.llm.quality_rules import judge_documents
from lakeside.llm.repeated_lines import drop_repeated_lines
from lakeside.session import cut_lineage, new_output_dir, read_table


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """`docs` without the rows that `rejected` names by `doc_id` and a hash of the text."""
    rejected = cut_lineage(rejected.select(F.col("doc_id").alias("_doc"), F.col("text_key").alias("_key")).distinct())
    same = F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.xxhash64("text") == F.col("_key"))
    return docs.join(small_side(rejected), same, "left_anti")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, unchanged."""
    return _without(docs, judge_documents(docs).where(~F.col("kept")))


def keep_lines_once(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without lines that another one keeps; `n_chars` follows the text.

    A document whose lines all stand elsewhere stays with an empty text, of which the mix takes nothing.
    """
    found = drop_repeated_lines(docs)
    return found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id.

    Rows that share an id are told apart by their texts: they stay unless they
    are near duplicates, too. Of rows equal in id and text one stays, the one
    whose other columns come first as JSON.
    """
    repeated = docs.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1")
    shared = cut_lineage(repeated.select(F.col("doc_id").alias("_id"), F.lit(True).alias("_shared")))
    row = F.when(F.col("_shared"), F.xxhash64("doc_id", "text")).otherwise(F.col("doc_id"))
    rows = docs.join(small_side(shared), F.col("doc_id").eqNullSafe(F.col("_id")), "left").withColumn("_row", row)
    found = near_duplicate_components(rows.select(F.col("_row").alias("doc_id"), "text"))
    copies = cut_lineage(found.where(~F.col("kept")).select(F.col("doc_id").alias("_copy")).distinct())
    kept = rows.join(small_side(copies), F.col("_row") == F.col("_copy"), "left_anti")
    if shared.isEmpty():
        return kept.select(*docs.columns)
    others = F.to_json(F.struct(*(c for c in docs.columns if c not in ("doc_id", "text")), F.lit(0).alias("_")))
    one = kept.where("_shared").groupBy("_row").agg(F.min_by(F.struct(*docs.columns), others).alias("_one"))
    return kept.where("_shared IS NULL").select(*docs.columns).union(one.select("_one.*"))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no test item of `benchmark`."""
    return _without(docs, contaminated_documents(docs, read_table(spark, sf_dir, "benchmark")))


def mix_by_weight(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training mix: a row for each time a document is taken, numbered from 1 in `repetition`.

    Columns of `docs` that are named like one of the mix hold the mix's value.
    """
    mixed = mix_sources(docs).where("size > 0 AND repeats > 0")
    times = F.explode(F.sequence(F.lit(1), F.col("repeats"))).alias("repetition")
    return mixed.select(*(c for c in docs.columns if c != "repetition"), times)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", keep_good_documents),
    ("line deduplication", keep_lines_once),
    ("near deduplication", keep_one_of_each_group),
    ("benchmark decontamination", keep_uncontaminated),
    ("source mix", mix_by_weight),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over `documents`; each writes its result to the work folder, where the next reads it."""
    docs = read_table(spark, sf_dir, "documents")
    folder = new_output_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
