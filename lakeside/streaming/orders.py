"""The per-category order table kept current as order responses stream in from load runs.

Each micro-batch finds, per category, its newest successful orders
response with a JSON-array body, compares it with the version stored for
that category, and replaces the category's partition only when the batch
holds a newer response. Versions are stored after the data, so a replayed
batch finds its own data older-or-equal and rewrites it identically.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeside.operators.lake import overwrite_partitions, replace_table
from lakeside.plans.ingest import ORDER_ELEMENT, category_key, current_responses, elements, order_rows, quarantine, read_orders_table
from lakeside.session import new_output_dir, read_if_present
from lakeside.streaming.reviews import parquet_stream


def apply_order_batch(batch: DataFrame, target: str, versions: str, quarantine_dir: str, batch_id: int) -> None:
    spark = batch.sparkSession
    quarantine(batch, "orders").write.mode("overwrite").parquet(os.path.join(quarantine_dir, f"batch={batch_id}"))
    cur = current_responses(batch.withColumn("CategoryId", category_key()), "orders", ["CategoryId"]).where(
        F.col("CategoryId").isNotNull()
    )
    known = read_if_present(spark, versions)
    if known is not None:
        cur = cur.join(known.select("CategoryId", F.struct("requested_at", "response_id").alias("__stored")), "CategoryId", "left").where(
            F.col("__stored").isNull() | (F.struct("requested_at", "response_id") > F.col("__stored"))
        ).drop("__stored")
    cur = cur.cache()
    try:
        if cur.isEmpty():
            return
        orders = order_rows(elements(cur, ORDER_ELEMENT, ["CategoryId"]))
        emptied = []
        if read_if_present(spark, target) is not None:
            without = cur.select("CategoryId").join(orders.select("CategoryId").distinct(), "CategoryId", "left_anti")
            emptied = [r.asDict() for r in without.collect()]
        overwrite_partitions(orders, target, ["CategoryId"], empty_partitions=emptied)
        fresh = cur.select("CategoryId", "requested_at", "response_id")
        merged = fresh if known is None else known.join(fresh.select("CategoryId"), "CategoryId", "left_anti").unionByName(fresh)
        replace_table(merged, versions)
    finally:
        cur.unpersist()


def order_snapshot_stream(responses: DataFrame, target: str, versions: str, quarantine_dir: str, checkpoint: str) -> None:
    """Runs until the response stream is drained."""
    query = (
        responses.writeStream.foreachBatch(lambda df, i: apply_order_batch(df, target, versions, quarantine_dir, i))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def run_latest_order_snapshot_stream(spark: SparkSession, root: str) -> DataFrame:
    base = new_output_dir(spark, "order_stream")
    target = os.path.join(base, "table")
    order_snapshot_stream(
        parquet_stream(spark, os.path.join(root, "api_responses.parquet")),
        target,
        os.path.join(base, "versions"),
        os.path.join(base, "quarantine"),
        os.path.join(base, "checkpoint"),
    )
    return read_orders_table(spark, target)
