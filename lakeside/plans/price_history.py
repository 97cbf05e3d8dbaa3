"""What products were called and cost over time, rebuilt from all landed API responses."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeside.functions.json import is_array
from lakeside.operators.lake import replace_table
from lakeside.plans.ingest import _ARRAY_OK, PRODUCT_ELEMENT, category_key, elements, quarantine, successful
from lakeside.session import cut_lineage, new_output_dir, read_table


def product_versions(responses: DataFrame) -> DataFrame:
    """One row per version of a product: `valid_from` its first snapshot to `valid_to`, NULL while it lasts.

    Each good products response is a snapshot of its category; of several at
    one instant the one with the largest id counts. A version is a run of
    successive snapshots that list the product with the same name and price. Only
    the responses' times are ranked over a category, the products of a snapshot
    over each product's own rows, so late responses give the same history.
    """
    ok = successful(responses, "products").withColumn("category", category_key()).where(F.col("category").isNotNull() & is_array("body"))
    at = ok.groupBy("category", "requested_at").agg(F.max("response_id").alias("response_id"))
    snapshots = cut_lineage(
        at.selectExpr(
            "response_id",
            "category",
            "requested_at",
            "row_number() OVER (PARTITION BY category ORDER BY requested_at) AS number",
            "lead(requested_at) OVER (PARTITION BY category ORDER BY requested_at) AS next_at",
        )
    )
    items = elements(ok.join(snapshots.select("response_id"), "response_id", "left_semi"), PRODUCT_ELEMENT, ["response_id"])
    last = items.where("productId IS NOT NULL").groupBy("response_id", "productId")
    last = last.agg(F.max_by(F.struct("productName", "listPrice"), "position").alias("p")).select("response_id", "productId", "p.*")
    by_time = "OVER (PARTITION BY category, productId ORDER BY number)"
    starts = last.join(snapshots, "response_id").selectExpr(
        "*",
        f"""NOT coalesce(lag(number) {by_time} = number - 1 AND lag(productName) {by_time} <=> productName
            AND lag(listPrice) {by_time} <=> listPrice, false) AS starts""",
    )
    numbered = starts.selectExpr("*", f"count_if(starts) {by_time} AS version")
    return (
        numbered.groupBy("category", "productId", "version")
        .agg(
            F.first("productName").alias("productName"),
            F.first("listPrice").alias("listPrice"),
            F.min("requested_at").alias("valid_from"),
            F.max_by("next_at", "number").alias("valid_to"),
        )
        .select(F.col("category").alias("categoryId"), "productId", "productName", "listPrice", "valid_from", "valid_to")
    )


def store_product_history(responses: DataFrame, target: str, quarantine_dir: str) -> None:
    """Rebuilds the history table at `target`; successful bodies that are no JSON array are named in `quarantine_dir`."""
    quarantine(responses, "products").write.mode("overwrite").parquet(quarantine_dir)
    replace_table(product_versions(responses), target)


def run_product_history(spark: SparkSession, root: str) -> DataFrame:
    base = new_output_dir(spark, "product_history")
    store_product_history(read_table(spark, root, "api_responses"), os.path.join(base, "table"), os.path.join(base, "quarantine"))
    return spark.read.parquet(os.path.join(base, "table"))


# Reference SQL (DuckDB dialect).

PRODUCT_HISTORY_SQL = f"""
WITH s AS (
  SELECT TRY_CAST(request_key AS BIGINT) AS categoryId, requested_at, body FROM api_responses
  WHERE dataset = 'products' AND http_status = 200 AND {_ARRAY_OK} AND TRY_CAST(request_key AS BIGINT) IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY TRY_CAST(request_key AS BIGINT), requested_at ORDER BY response_id DESC) = 1
),
n AS (SELECT *, row_number() OVER w AS k, lead(requested_at) OVER w AS next_at FROM s WINDOW w AS (PARTITION BY categoryId ORDER BY requested_at)),
e AS (SELECT categoryId, requested_at, next_at, k, unnest(json_extract(body, '$[*]')) AS e, generate_subscripts(json_extract(body, '$[*]'), 1) AS i FROM n),
p AS (
  SELECT categoryId, requested_at, next_at, k, TRY_CAST(e->>'productId' AS BIGINT) AS productId, e->>'productName' AS productName,
         TRY_CAST(e->>'listPrice' AS DOUBLE) AS listPrice
  FROM e WHERE TRY_CAST(e->>'productId' AS BIGINT) IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY categoryId, k, TRY_CAST(e->>'productId' AS BIGINT) ORDER BY i DESC) = 1
),
r AS (SELECT *, k - row_number() OVER (PARTITION BY categoryId, productId, productName, listPrice ORDER BY k) AS run FROM p)
SELECT categoryId, productId, productName, listPrice, min(requested_at) AS valid_from, arg_max(coalesce(next_at, 'infinity'), k) AS valid_to
FROM r GROUP BY categoryId, productId, productName, listPrice, run
"""
PRODUCT_HISTORY_SQL = f"SELECT * REPLACE (nullif(valid_to, 'infinity') AS valid_to) FROM ({PRODUCT_HISTORY_SQL})"
