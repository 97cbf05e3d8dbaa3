"""Per-product sales totals kept current from the order-line change feed as a stream.

Each micro-batch first brings the table of current lines up to date, which is
partitioned by a hash bucket of the line id. It then adds up the lines of the
buckets that it touched, per product. A report sums these subtotals over the
buckets. Both steps give the same tables when a batch is replayed, and late or
repeated versions of a line change nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeside.operators.lake import overwrite_partitions
from lakeside.operators.upsert import key_bucket
from lakeside.plans.sales import LINE_BUCKETS, LINE_KEY, MONEY, apply_line_changes, line_amount
from lakeside.session import new_output_dir
from lakeside.streaming.reviews import parquet_stream


def product_totals_stream(feed: DataFrame, base: str, buckets: int = LINE_BUCKETS) -> None:
    """Runs the stream until the feed is drained, keeping `lines` and `subtotals` under `base` current.

    A later run with the same `base` goes on where this one ended.
    """
    lines, subtotals = os.path.join(base, "lines"), os.path.join(base, "subtotals")

    def batch(changes: DataFrame, batch_id: int) -> None:
        touched = [r[0] for r in changes.select(key_bucket(LINE_KEY, buckets)).distinct().collect()]
        if not touched:
            return
        apply_line_changes(changes, lines, buckets)
        current = changes.sparkSession.read.parquet(lines).where(F.col("bucket").isin(touched))
        added_up = current.groupBy("bucket", "product_id").agg(
            F.count("*").alias("lines"),
            F.sum("order_qty").cast("bigint").alias("units"),
            F.sum(line_amount()).cast(MONEY).alias("total_sales"),
        )
        overwrite_partitions(added_up, subtotals, ["bucket"], stage=False)

    query = (
        feed.writeStream.foreachBatch(batch)
        .option("checkpointLocation", os.path.join(base, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_product_totals(spark: SparkSession, base: str) -> DataFrame:
    """Lines, units and sales of each product that has current lines."""
    stored = spark.read.parquet(os.path.join(base, "subtotals"))
    return stored.groupBy("product_id").agg(
        F.sum("lines").alias("lines"), F.sum("units").alias("units"), F.sum("total_sales").cast(MONEY).alias("total_sales")
    )


def run_product_sales_stream(spark: SparkSession, root: str) -> DataFrame:
    base = new_output_dir(spark, "product_sales")
    product_totals_stream(parquet_stream(spark, os.path.join(root, "sales_order_lines.parquet")), base)
    return read_product_totals(spark, base)


PRODUCT_SALES_STREAM_SQL = """
WITH l AS (SELECT DISTINCT * FROM sales_order_lines QUALIFY modified_date = max(modified_date) OVER (PARTITION BY sales_order_detail_id))
SELECT product_id, count(*)::BIGINT AS lines, sum(order_qty)::BIGINT AS units,
       sum(order_qty * unit_price)::DECIMAL(38,2) AS total_sales
FROM l GROUP BY product_id
"""
