"""Hourly statement counts per program, kept current from the statement history read as a stream.

Statement ids are deduplicated in the stream's state, so a copy arriving
in any later micro-batch is not counted again; there is no watermark, so a
late row still counts in its own hour. The state holds one entry per
statement id and one per (hour, program); at very large scale run it with
the RocksDB state store provider. Each micro-batch upserts the changed
hours' absolute values into the result table, so a replayed batch writes
the same values again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeside.functions.time import seconds_between, utc_date, utc_hour
from lakeside.operators.upsert import latest_per_key, upsert_partitions
from lakeside.session import new_output_dir
from lakeside.streaming.reviews import parquet_stream

RESULT_COLUMNS = ["hour", "program_name", "statements", "failed", "elapsed_ms", "max_delay_s"]


def hourly_counts(history: DataFrame) -> DataFrame:
    """Statements, failures, elapsed time and largest queue delay per UTC hour and program."""
    return (
        history.dropDuplicates(["distributed_statement_id"])
        .groupBy(utc_hour("submit_time").alias("hour"), "program_name")
        .agg(
            F.count(F.lit(1)).alias("statements"),
            F.count(F.when(F.col("status") == "Failed", 1)).alias("failed"),
            F.sum(F.coalesce(F.col("total_elapsed_time_ms"), F.lit(0))).cast("long").alias("elapsed_ms"),
            F.max(seconds_between("submit_time", "start_time")).alias("max_delay_s"),
        )
    )


def hourly_statement_stream(history: DataFrame, table: str, checkpoint: str) -> None:
    """Runs until the stream is drained, keeping the table at `table` current."""

    def batch(updates: DataFrame, batch_id: int) -> None:
        rows = updates.withColumn("version", F.lit(batch_id).cast("long")).withColumn("day", utc_date("hour"))
        upsert_partitions(
            rows, table, ["hour", "program_name"], "day", lambda df: latest_per_key(df, ["hour", "program_name"], "version")
        )

    query = (
        hourly_counts(history)
        .writeStream.outputMode("update")
        .foreachBatch(batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def run_hourly_statement_stream(spark: SparkSession, root: str) -> DataFrame:
    base = new_output_dir(spark, "hourly")
    table = os.path.join(base, "table")
    hourly_statement_stream(parquet_stream(spark, os.path.join(root, "request_history.parquet")), table, os.path.join(base, "checkpoint"))
    return spark.read.parquet(table).select(*RESULT_COLUMNS)


HOURLY_STATEMENT_STREAM_SQL = """
WITH h AS (SELECT DISTINCT * FROM request_history)
SELECT time_bucket(INTERVAL 1 HOUR, submit_time) AS hour, program_name, count(*)::BIGINT AS statements,
  count(*) FILTER (WHERE status = 'Failed')::BIGINT AS failed, coalesce(sum(total_elapsed_time_ms), 0)::BIGINT AS elapsed_ms,
  max((epoch_us(start_time) // 1000000) - (epoch_us(submit_time) // 1000000))::BIGINT AS max_delay_s
FROM h GROUP BY ALL
"""
