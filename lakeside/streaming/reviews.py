"""Streaming review jobs: text export as reviews land, daily sentiment counts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeside.functions.time import utc_date
from lakeside.plans.reviews import DOCUMENT_LEVEL, sentiment_score
from lakeside.session import is_file, new_output_dir
from lakeside.sources.text_files import export_text_files, review_file_rows


def parquet_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """The Parquet table at `path`, a folder where files land or a single file, read as a stream.

    The schema is taken once from the files already there, since a stream
    never infers it.
    """
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if is_file(spark, path):
        folder, name = os.path.split(path)
        path = os.path.join(folder, f"{{{name}}}")  # a stream refuses the path of a file, but not a pattern that fits it
    return reader.parquet(path)


def export_review_stream(
    spark: SparkSession, source: DataFrame, export_dir: str, manifest_dir: str, checkpoint: str
) -> None:
    """Exports every landed review as a text file, late arrivals included.

    Each micro-batch writes its files (same name, same content for copies,
    so replays are harmless) and records what it wrote in a manifest folder
    keyed by batch id, which makes a replayed batch overwrite its own
    record. One pass over the batch does both, and the record counts only
    once every file is written. Runs until the source is drained.
    """
    def batch(df: DataFrame, batch_id: int) -> None:
        written = export_text_files(review_file_rows(df), export_dir, whole_rows=True)
        written.write.mode("overwrite").parquet(os.path.join(manifest_dir, f"batch={batch_id}"))

    query = (
        source.writeStream.foreachBatch(batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def exported_reviews(spark: SparkSession, manifest_dir: str) -> DataFrame:
    """One row per exported review key from the stream's manifest."""
    return spark.read.parquet(manifest_dir).select("key", "file_name", "text").dropDuplicates(["key"])


def run_review_export_stream(spark: SparkSession, root: str) -> DataFrame:
    base = new_output_dir(spark, "review_stream")
    export_review_stream(
        spark,
        parquet_stream(spark, os.path.join(root, "reviews.parquet")),
        os.path.join(base, "files"),
        os.path.join(base, "manifest"),
        os.path.join(base, "checkpoint"),
    )
    return exported_reviews(spark, os.path.join(base, "manifest"))


def daily_sentiment_counts(scores: DataFrame) -> DataFrame:
    """Document-level labels per UTC scoring day, with the mean signed score."""
    return (
        scores.where(F.col("Classification") == DOCUMENT_LEVEL)
        .groupBy(utc_date("scored_at").alias("day"), "Sentiment")
        .agg(F.count(F.lit(1)).alias("documents"), F.avg(sentiment_score()).alias("avg_score"))
    )


def daily_review_sentiment_stream(source: DataFrame, table_dir: str, checkpoint: str) -> None:
    """Keeps per-day sentiment counts current as score rows stream in.

    No watermark: a late row still updates its own day. The state is one
    small row per (day, label). Each micro-batch rewrites the result table
    with the complete counts; the checkpoint makes a restart continue
    without counting a row twice.
    """
    def batch(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(table_dir)

    query = (
        daily_sentiment_counts(source)
        .writeStream.outputMode("complete")
        .foreachBatch(batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def run_daily_review_sentiment(spark: SparkSession, root: str) -> DataFrame:
    base = new_output_dir(spark, "daily_sentiment")
    table = os.path.join(base, "table")
    daily_review_sentiment_stream(
        parquet_stream(spark, os.path.join(root, "review_scores.parquet")), table, os.path.join(base, "checkpoint")
    )
    return spark.read.parquet(table)
