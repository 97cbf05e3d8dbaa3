"""Loading statement history exports: validation with quarantine, and an idempotent merge."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeside.functions.time import utc_date
from lakeside.operators.upsert import latest_per_key, upsert_partitions
from lakeside.session import new_output_dir

# Declared schema of a statement history export.
HISTORY_SCHEMA = (
    "distributed_statement_id string, session_id bigint, login_name string, program_name string, command string, "
    "status string, label string, submit_time timestamp, start_time timestamp, end_time timestamp, "
    "total_elapsed_time_ms bigint, allocated_cpu_time_ms bigint, row_count bigint, data_scanned_disk_mb double, "
    "data_scanned_memory_mb double, data_scanned_remote_storage_mb double"
)
STATUSES = ["Succeeded", "Failed", "Canceled", "Running"]


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Reads a history export with the declared schema, never an inferred one."""
    return spark.read.schema(HISTORY_SCHEMA).parquet(path)


def rejection_reason():
    """First failed check, or NULL for a valid row."""
    return (
        F.when(F.col("distributed_statement_id").isNull(), F.lit("missing_id"))
        .when(F.col("submit_time").isNull(), F.lit("missing_submit"))
        .when(~F.coalesce(F.col("status").isin(STATUSES), F.lit(False)), F.lit("bad_status"))
        .when(F.col("end_time") < F.col("start_time"), F.lit("end_before_start"))
        .when(F.col("total_elapsed_time_ms") < 0, F.lit("negative_elapsed"))
    )


def validate_export(export: DataFrame, history: str, quarantine: str) -> DataFrame:
    """Appends valid rows to the history folder and invalid rows, with their reason, to quarantine.

    Returns (distributed_statement_id, submit_time, status, reason) for
    every input row, read back from the two written folders.
    """
    spark = export.sparkSession
    checked = export.withColumn("reason", rejection_reason())
    staging = new_output_dir(spark, "validated")
    checked.write.parquet(staging)
    staged = spark.read.parquet(staging)
    staged.where(F.col("reason").isNull()).drop("reason").write.mode("append").parquet(history)
    staged.where(F.col("reason").isNotNull()).write.mode("append").parquet(quarantine)
    cols = ["distributed_statement_id", "submit_time", "status", "reason"]
    good = spark.read.parquet(history).select(*cols[:3], F.lit(None).cast("string").alias("reason"))
    bad = spark.read.parquet(quarantine).select(*cols)
    return good.unionByName(bad)


def run_history_load_validation(spark: SparkSession, root: str) -> DataFrame:
    base = new_output_dir(spark, "history_load")
    export = read_export(spark, os.path.join(root, "request_history.parquet"))
    return validate_export(export, os.path.join(base, "history"), os.path.join(base, "quarantine"))


def merge_history(batch: DataFrame, target: str) -> None:
    """Upserts an export batch into the history table at `target`, partitioned by UTC submit date.

    One row per statement id; only the dates the batch touches are
    rewritten, so merging a batch twice, or again after a stop, leaves the
    same table.
    """
    rows = batch.select(*[c.split(" ")[0] for c in HISTORY_SCHEMA.split(", ")]).withColumn(
        "submit_date", utc_date("submit_time")
    )
    upsert_partitions(
        rows, target, "distributed_statement_id", "submit_date",
        lambda df: latest_per_key(df, "distributed_statement_id", "submit_time"),
    )


def read_history(spark: SparkSession, target: str) -> DataFrame:
    cols = [c.split(" ")[0] for c in HISTORY_SCHEMA.split(", ")]
    return spark.read.parquet(target).select(*cols, F.col("submit_date").cast("date"))


def run_history_merge(spark: SparkSession, root: str) -> DataFrame:
    target = os.path.join(new_output_dir(spark, "history"), "table")
    export = read_export(spark, os.path.join(root, "request_history.parquet"))
    merge_history(export, target)
    merge_history(export, target)
    return read_history(spark, target)


HISTORY_MERGE_SQL = """
SELECT DISTINCT *, CAST(timezone('UTC', submit_time) AS DATE) AS submit_date FROM request_history
"""

HISTORY_LOAD_VALIDATION_SQL = """
SELECT distributed_statement_id, submit_time, status,
  CASE WHEN distributed_statement_id IS NULL THEN 'missing_id'
       WHEN submit_time IS NULL THEN 'missing_submit'
       WHEN status IS NULL OR status NOT IN ('Succeeded', 'Failed', 'Canceled', 'Running') THEN 'bad_status'
       WHEN end_time < start_time THEN 'end_before_start'
       WHEN total_elapsed_time_ms < 0 THEN 'negative_elapsed' END AS reason
FROM request_history
"""
