"""Upkeep of the landing zone of API responses: failed keys fetched again, small files merged."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeside.functions.json import is_array
from lakeside.operators.external import map_calls
from lakeside.operators.sequence import consecutive_ids
from lakeside.plans.ingest import LANDING_COLUMNS, category_key, land_raw, read_landing
from lakeside.session import cut_lineage, new_output_dir, read_if_present, read_table

TARGET_BYTES = 128 * 1024 * 1024


def failed_keys(responses: DataFrame, datasets: tuple[str, ...] = ("orders", "products")) -> DataFrame:
    """Keys whose latest response is not a JSON array with status 200."""
    good = F.coalesce(F.col("http_status") == 200, F.lit(False)) & is_array("body")
    latest = (
        responses.where(F.col("dataset").isin(*datasets))
        .select("dataset", category_key().alias("categoryId"), "requested_at", "response_id", "http_status", good.alias("good"))
        .where("categoryId IS NOT NULL")
        .groupBy("dataset", "categoryId")
        .agg(F.max(F.struct("requested_at", "response_id", "http_status", "good")).alias("last"))
    )
    return latest.where("NOT last.good").select("dataset", "categoryId", F.col("last.http_status").alias("last_status"))


def reload_failed_keys(responses: DataFrame, fetcher: Callable[[str, int], tuple], landing: str, **call_options) -> DataFrame:
    """Fetches each failed key once and lands the replies in `landing` under a new run id.

    `fetcher(dataset, key)` returns a status and a body or raises. Returns a
    row per key with the reply, or the error's text. Landed replies get
    response ids after the largest one so far, in `responses` or in `landing`.
    """
    run_id = uuid.uuid4().hex
    called = map_calls(failed_keys(responses), ["dataset", "categoryId"], fetcher, "status int, body string", **call_options)
    fetched = cut_lineage(called.withColumn("requested_at", F.current_timestamp()))
    landed = read_if_present(responses.sparkSession, landing)
    ids = responses.select("response_id") if landed is None else responses.select("response_id").union(landed.select("response_id"))
    last = ids.agg(F.max("response_id")).first()[0] or 0
    replies = consecutive_ids(fetched.where("body IS NOT NULL"), [F.col("dataset"), F.col("categoryId")], last + 1, "response_id")
    land_raw(
        replies.select(
            "response_id",
            F.lit(run_id).alias("run_id"),
            "dataset",
            F.col("categoryId").cast("string").alias("request_key"),
            "requested_at",
            F.col("status").alias("http_status"),
            F.lit("application/json").alias("content_type"),
            "body",
        ),
        landing,
    )
    return fetched.select(F.lit(run_id).alias("run_id"), "dataset", "categoryId", "last_status", "status", "body", "error")


def _zone_rows(spark: SparkSession, zone: str) -> DataFrame:
    """Every landed response once, with `_file` and `_bytes` of the file it is read from."""
    with_file = lambda df: df.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_size").alias("_bytes"))
    landed = with_file(read_landing(spark, os.path.join(zone, "landed")))
    merges = read_if_present(spark, os.path.join(zone, "merges"))
    if merges is None:
        return landed
    merged = with_file(read_landing(spark, merges.agg(F.max_by("folder", "number")).first()[0]))
    later = landed.join(merged.select("dataset", "response_id"), ["dataset", "response_id"], "left_anti")
    return merged.unionByName(later)


def read_zone(spark: SparkSession, zone: str) -> DataFrame:
    """Every response landed in `<zone>/landed`, read from merged files where there are any."""
    return _zone_rows(spark, zone).drop("_file", "_bytes")


def merge_landed_files(spark: SparkSession, zone: str, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Rewrites a landing zone into few files per dataset and load date, bodies unchanged.

    The files go to a new folder, and a row in `<zone>/merges` makes readers
    use it, so a stop at any point loses and repeats nothing. Runs landed later
    are read beside it. Files are sorted by run, so one run's bodies can be read
    alone. Replaced files stay for their owner to remove. Returns the number of
    files before and after per dataset and load date.
    """
    rows = _zone_rows(spark, zone)
    day = ["dataset", "load_date"]
    before = cut_lineage(
        rows.select(*day, "_file", "_bytes").distinct().groupBy(*day).agg(F.count("*").alias("files_before"), F.sum("_bytes").alias("bytes"))
    )
    # One row per dataset and day, so the large bodies needn't be shuffled for this join.
    slots = F.broadcast(before.select(*day, F.ceil(F.col("bytes") / target_bytes).alias("slots")))
    folder = new_output_dir(spark, "landing-merge")
    laid = rows.drop("_file", "_bytes").join(slots, day).repartition(*day, F.pmod(F.xxhash64("response_id"), F.col("slots")))
    laid.drop("slots").sortWithinPartitions(*day, "run_id", "response_id").write.partitionBy(*day).parquet(folder)
    merges = os.path.join(zone, "merges")
    done = read_if_present(spark, merges)
    last = 0 if done is None else done.agg(F.max("number")).first()[0]
    spark.createDataFrame([(last + 1, folder)], "number long, folder string").coalesce(1).write.mode("append").parquet(merges)
    after = read_landing(spark, folder).select(*day, "_metadata.file_path").distinct().groupBy(*day).agg(F.count("*").alias("files_after"))
    return before.drop("bytes").join(after, day)


def run_landing_merge(spark: SparkSession, root: str) -> DataFrame:
    """Lands all responses run by run, merges the files and reads the zone back."""
    zone = new_output_dir(spark, "zone")
    land_raw(read_table(spark, root, "api_responses"), os.path.join(zone, "landed"))
    merge_landed_files(spark, zone)
    return read_zone(spark, zone).select(*LANDING_COLUMNS)
