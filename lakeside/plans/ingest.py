"""Keyed API ingestion: landing raw responses, parsing bodies, loading partitioned tables.

Responses of keyed API calls are landed as rows (one per response) before
anything is parsed. Bodies are parsed with declared schemas; a body that is
not one whole JSON array is quarantined with its response id instead of
being dropped silently. The current response for a key is the latest
successful, parseable one, so successive runs that fetch the same keys
simply supersede each other.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeside.functions.json import is_array, is_object
from lakeside.functions.text import strip_prefix
from lakeside.functions.time import utc_date_text, utc_hhmmss
from lakeside.operators.lake import overwrite_partitions, replace_table
from lakeside.session import cut_lineage, new_output_dir, read_if_present, read_table

# Declared element schemas of the order and product API bodies.
ORDER_ELEMENT = (
    "struct<orderId: bigint, customerName: string, orderDate: string, productName: string, quantity: bigint, "
    "unitPrice: double, shipCity: string>"
)
PRODUCT_ELEMENT = "struct<productId: bigint, productName: string, listPrice: double, categoryId: bigint>"


def tiered_price(price: Column | str, threshold: float = 500) -> Column:
    """Doubles a price below the threshold and halves any other; NULL stays NULL."""
    p = F.col(price) if isinstance(price, str) else price
    return F.when(p < threshold, p * 2).when(p >= threshold, p / 2)


def successful(responses: DataFrame, dataset: str) -> DataFrame:
    return responses.where((F.col("dataset") == dataset) & (F.col("http_status") == 200))


def quarantine(responses: DataFrame, dataset: str) -> DataFrame:
    """Successful responses whose body is not one whole JSON array, with the reason."""
    ok = successful(responses, dataset)
    return ok.where(~is_array("body")).select(
        "response_id",
        "dataset",
        F.when(F.col("body").isNull(), F.lit("empty body")).otherwise(F.lit("not a JSON array")).alias("reason"),
    )


def current_responses(responses: DataFrame, dataset: str, by: list[str]) -> DataFrame:
    """Per key, the latest (requested_at, response_id) successful response whose body is a JSON array.

    Ids are ranked first, so only the bodies that win are moved.
    """
    ok = successful(responses, dataset).where(is_array("body"))
    latest = ok.groupBy(*by).agg(F.max(F.struct("requested_at", "response_id")).alias("r")).select("r.response_id")
    return ok.join(latest, "response_id", "left_semi").select(
        *by, *[c for c in ("requested_at", "response_id", "run_id", "request_key", "body") if c not in by]
    )


def category_key() -> Column:
    return F.col("request_key").try_cast("bigint")


def elements(df: DataFrame, schema: str, keep: list[str]) -> DataFrame:
    """One row per array element of `body`, with its 0-based position and declared fields."""
    parsed = df.select(*keep, F.from_json("body", f"array<{schema}>").alias("__items"))
    return parsed.select(*keep, F.posexplode("__items").alias("position", "__e")).select(
        *keep, F.col("position").cast("int"), "__e.*"
    )


def land_raw(responses: DataFrame, landing: str) -> DataFrame:
    """Lands every non-NULL body verbatim under dataset / load_date / run_id, one row per response.

    Responses landed before are left alone, also those of the same run, and a
    rerun adds no copies.
    """
    rows = landed_rows(responses)
    before = read_if_present(rows.sparkSession, landing)
    fresh = rows if before is None else rows.join(before.select("dataset", "response_id"), ["dataset", "response_id"], "left_anti")
    fresh.select(*rows.columns).write.mode("append").partitionBy("dataset", "load_date", "run_id").parquet(landing)
    return rows


def landed_rows(responses: DataFrame) -> DataFrame:
    """Landing rows: the response, its body verbatim, and where it lands."""
    ts = F.col("requested_at")
    return responses.where(F.col("body").isNotNull()).select(
        "response_id",
        "dataset",
        utc_date_text(ts).alias("load_date"),
        "run_id",
        F.concat(
            F.col("dataset"), F.lit("_"), utc_hhmmss(ts), F.lit("_"), F.col("response_id").cast("string"), F.lit(".json")
        ).alias("file_name"),
        "body",
        "requested_at",
        "http_status",
        "request_key",
        "content_type",
    )


LANDING_COLUMNS = ["response_id", "dataset", "load_date", "run_id", "file_name", "body"]


LANDING_SCHEMA = (
    "response_id bigint, file_name string, body string, requested_at timestamp, http_status int, "
    "request_key string, content_type string, dataset string, load_date string, run_id string"
)


def read_landing(spark: SparkSession, landing: str) -> DataFrame:
    """The landing zone with every landed column; partition values stay text."""
    return spark.read.schema(LANDING_SCHEMA).parquet(landing)


def run_raw_landing(spark: SparkSession, root: str) -> DataFrame:
    landing = os.path.join(new_output_dir(spark, "landing"), "raw")
    land_raw(read_table(spark, root, "api_responses"), landing)
    return read_landing(spark, landing).select(*LANDING_COLUMNS)


def order_records(responses: DataFrame) -> DataFrame:
    """Every successful orders body that is a JSON array, one row per element, every run included."""
    ok = successful(responses, "orders").where(F.col("body").isNotNull() & is_array("body"))
    return elements(ok, ORDER_ELEMENT, ["response_id", "run_id", "request_key"])


def load_order_records(responses: DataFrame, quarantine_dir: str) -> DataFrame:
    """The order records, with bodies that do not parse named in `quarantine_dir`."""
    quarantine(responses, "orders").write.mode("overwrite").parquet(quarantine_dir)
    return order_records(responses)


def run_order_records(spark: SparkSession, root: str) -> DataFrame:
    return load_order_records(read_table(spark, root, "api_responses"), new_output_dir(spark, "order_quarantine"))


def order_rows(elements_df: DataFrame) -> DataFrame:
    """Order elements in table form: orderDate text read as a UTC instant."""
    return elements_df.select(
        "CategoryId",
        "orderId",
        "customerName",
        F.try_to_timestamp(F.concat("orderDate", F.lit("+00:00")), F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")).alias("orderDate"),
        "productName",
        "quantity",
        "unitPrice",
        "shipCity",
    )


def current_orders(responses: DataFrame) -> DataFrame:
    """Elements of the current orders response of each category, tagged with CategoryId."""
    cur = current_responses(responses.withColumn("CategoryId", category_key()), "orders", ["CategoryId"])
    return order_rows(elements(cur.where(F.col("CategoryId").isNotNull()), ORDER_ELEMENT, ["CategoryId"]))


def ingest_orders(responses: DataFrame, landing: str, target: str, quarantine_dir: str) -> DataFrame:
    """Lands the responses, then replaces the order partitions of the categories they hold.

    A category whose current body is an empty array has its partition
    emptied explicitly. Returns rows loaded per category, zero included.
    """
    spark = responses.sparkSession
    land_raw(responses, landing)
    quarantine(responses, "orders").write.mode("overwrite").parquet(quarantine_dir)
    asked = successful(responses, "orders").select(category_key().alias("CategoryId")).distinct()
    raw = read_landing(spark, landing).withColumn("CategoryId", category_key()).join(asked, "CategoryId", "left_semi")
    cur = cut_lineage(current_responses(raw, "orders", ["CategoryId"]))
    counts = cur.select("CategoryId", F.json_array_length("body").cast("long").alias("rows_loaded")).orderBy("CategoryId")
    empty = [{"CategoryId": r["CategoryId"]} for r in counts.where("rows_loaded = 0").collect()]
    loaded = order_rows(elements(cur, ORDER_ELEMENT, ["CategoryId"]))
    if not loaded.isEmpty() or read_if_present(spark, target) is None:
        overwrite_partitions(loaded, target, ["CategoryId"], empty_partitions=empty, stage=False)
    return counts


def read_orders_table(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(target).select(
        F.col("CategoryId").cast("bigint"), "orderId", "customerName", "orderDate", "productName", "quantity",
        "unitPrice", "shipCity",
    )


def run_order_ingest(spark: SparkSession, root: str) -> DataFrame:
    base = new_output_dir(spark, "orders")
    target = os.path.join(base, "table")
    ingest_orders(read_table(spark, root, "api_responses"), os.path.join(base, "landing"), target, os.path.join(base, "quarantine"))
    return read_orders_table(spark, target)


def current_products(responses: DataFrame, prefix: str = "Vel-150") -> DataFrame:
    """Elements of each category's current products response, with tiered price and color text."""
    cur = current_responses(responses.withColumn("__key", category_key()), "products", ["__key"]).where(
        F.col("__key").isNotNull()
    )
    rows = elements(cur, PRODUCT_ELEMENT, [])
    return rows.select(
        "productId",
        "productName",
        "listPrice",
        "categoryId",
        tiered_price("listPrice").alias("listPrice2"),
        strip_prefix("productName", prefix).alias("color"),
    )


def ingest_products(responses: DataFrame, landing: str, target: str, quarantine_dir: str, prefix: str = "Vel-150") -> None:
    """Lands the responses, then overwrites the whole products table from the current bodies."""
    spark = responses.sparkSession
    land_raw(responses, landing)
    quarantine(responses, "products").write.mode("overwrite").parquet(quarantine_dir)
    raw = read_landing(spark, landing)
    replace_table(current_products(raw, prefix), target)


def run_product_ingest(spark: SparkSession, root: str) -> DataFrame:
    base = new_output_dir(spark, "products")
    target = os.path.join(base, "table")
    ingest_products(read_table(spark, root, "api_responses"), os.path.join(base, "landing"), target, os.path.join(base, "quarantine"))
    return spark.read.parquet(target)


def run_category_keys(responses: DataFrame) -> DataFrame:
    """Category keys each run was told to fetch, from its latest categories response."""
    cur = current_responses(responses, "categories", ["run_id"])
    exploded = cur.select("run_id", F.explode(F.from_json("body", "array<variant>")).alias("item"))
    cid = F.variant_get(F.col("item"), "$.categoryId", "variant")
    kind = F.schema_of_variant(cid)
    numeric = kind.startswith("BIGINT") | kind.startswith("INT") | kind.startswith("SMALLINT") | kind.startswith("TINYINT") | kind.startswith("DECIMAL") | kind.startswith("DOUBLE") | kind.startswith("FLOAT")
    return (
        exploded.where(numeric)
        .select("run_id", F.try_variant_get(cid, "$", "bigint").alias("categoryId"))
        .where(F.col("categoryId").isNotNull())
        .distinct()
    )


def run_run_category_keys(spark: SparkSession, root: str) -> DataFrame:
    return run_category_keys(read_table(spark, root, "api_responses"))


def load_counts(responses: DataFrame) -> DataFrame:
    """Order rows loaded per run and requested category; failed or empty loads show 0."""
    keys = run_category_keys(responses)
    cur = current_responses(
        responses.withColumn("categoryId", category_key()), "orders", ["run_id", "categoryId"]
    ).select("run_id", "categoryId", F.json_array_length("body").cast("long").alias("n"))
    return keys.join(cur, ["run_id", "categoryId"], "left").select(
        "run_id",
        "categoryId",
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("rows_loaded"),
        F.col("n").isNotNull().alias("succeeded"),
    )


def run_load_counts(spark: SparkSession, root: str) -> DataFrame:
    return load_counts(read_table(spark, root, "api_responses"))


SYNC_BODY = (
    "struct<operationInformation: array<struct<progressDetail: struct<tablesSyncStatus: array<struct<"
    "tableName: string, tableSyncState: string, sqlSyncState: string, lastSuccessfulUpdate: string, "
    "warningMessages: array<string>>>>>>>"
)


def sync_status_tables(responses: DataFrame) -> DataFrame:
    """Table and SQL endpoint sync states of the first operation in each refresh status response."""
    ok = successful(responses, "sync_status")
    objects = ok.where(is_object("body"))
    parsed = objects.select("response_id", F.from_json("body", SYNC_BODY).alias("b"))
    tables = parsed.select(
        "response_id",
        F.explode(F.get("b.operationInformation", F.lit(0))["progressDetail"]["tablesSyncStatus"]).alias("t"),
    )
    return tables.select(
        "response_id",
        "t.tableName",
        F.coalesce(F.col("t.warningMessages"), F.array().cast("array<string>")).alias("warningMessages"),
        F.coalesce(F.col("t.lastSuccessfulUpdate"), F.lit("N/A")).alias("lastSuccessfulUpdate"),
        "t.tableSyncState",
        "t.sqlSyncState",
        F.rpad(F.col("t.tableName"), 30, " ").alias("name30"),
    )


def run_sync_status_tables(spark: SparkSession, root: str) -> DataFrame:
    return sync_status_tables(read_table(spark, root, "api_responses"))


# Reference SQL (DuckDB dialect) stating what the ingestion jobs return.

_ARRAY_OK = "json_valid(body) AND json_type(body) = 'ARRAY'"

_CURRENT_ORDERS = f"""
WITH cur AS (
  SELECT TRY_CAST(request_key AS BIGINT) AS CategoryId, body FROM api_responses
  WHERE dataset = 'orders' AND http_status = 200 AND {_ARRAY_OK} AND TRY_CAST(request_key AS BIGINT) IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY TRY_CAST(request_key AS BIGINT) ORDER BY requested_at DESC, response_id DESC) = 1
),
e AS (SELECT CategoryId, unnest(json_extract(body, '$[*]')) AS e FROM cur)
"""

ORDER_INGEST_SQL = (
    _CURRENT_ORDERS
    + """
SELECT CategoryId, TRY_CAST(e->>'orderId' AS BIGINT) AS orderId, e->>'customerName' AS customerName,
       TRY_CAST(e->>'orderDate' AS TIMESTAMP)::TIMESTAMPTZ AS orderDate, e->>'productName' AS productName,
       TRY_CAST(e->>'quantity' AS BIGINT) AS quantity, TRY_CAST(e->>'unitPrice' AS DOUBLE) AS unitPrice,
       e->>'shipCity' AS shipCity
FROM e
"""
)

ORDER_RECORDS_SQL = f"""
WITH r AS (SELECT response_id, run_id, request_key, body FROM api_responses
           WHERE dataset = 'orders' AND http_status = 200 AND body IS NOT NULL AND {_ARRAY_OK}),
e AS (SELECT response_id, run_id, request_key, unnest(json_extract(body, '$[*]')) AS e,
             generate_subscripts(json_extract(body, '$[*]'), 1) - 1 AS position FROM r)
SELECT response_id, run_id, request_key, position::INT AS position, TRY_CAST(e->>'orderId' AS BIGINT) AS orderId,
       e->>'customerName' AS customerName, e->>'orderDate' AS orderDate, e->>'productName' AS productName,
       TRY_CAST(e->>'quantity' AS BIGINT) AS quantity, TRY_CAST(e->>'unitPrice' AS DOUBLE) AS unitPrice,
       e->>'shipCity' AS shipCity
FROM e
"""

PRODUCT_INGEST_SQL = f"""
WITH cur AS (
  SELECT body FROM api_responses
  WHERE dataset = 'products' AND http_status = 200 AND {_ARRAY_OK} AND TRY_CAST(request_key AS BIGINT) IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY TRY_CAST(request_key AS BIGINT) ORDER BY requested_at DESC, response_id DESC) = 1
),
e AS (SELECT unnest(json_extract(body, '$[*]')) AS e FROM cur),
f AS (SELECT TRY_CAST(e->>'productId' AS BIGINT) AS productId, e->>'productName' AS productName,
             TRY_CAST(e->>'listPrice' AS DOUBLE) AS listPrice, TRY_CAST(e->>'categoryId' AS BIGINT) AS categoryId FROM e)
SELECT *, CASE WHEN listPrice < 500 THEN listPrice * 2 WHEN listPrice >= 500 THEN listPrice / 2 END AS listPrice2,
       CASE WHEN starts_with(productName, 'Vel-150') THEN substr(productName, 8) ELSE productName END AS color
FROM f
"""

RAW_LANDING_SQL = """
SELECT response_id, dataset, strftime(timezone('UTC', requested_at), '%Y%m%d') AS load_date, run_id,
       dataset || '_' || strftime(timezone('UTC', requested_at), '%H%M%S') || '_' || response_id || '.json' AS file_name,
       body
FROM api_responses WHERE body IS NOT NULL
"""

RUN_CATEGORY_KEYS_SQL = f"""
WITH cur AS (
  SELECT run_id, body FROM api_responses
  WHERE dataset = 'categories' AND http_status = 200 AND {_ARRAY_OK}
  QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY requested_at DESC, response_id DESC) = 1
),
e AS (SELECT run_id, unnest(json_extract(body, '$[*]')) AS e FROM cur)
SELECT DISTINCT run_id, (e->'categoryId')::BIGINT AS categoryId FROM e
WHERE json_type(e, '$.categoryId') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
"""

LOAD_COUNTS_SQL = (
    "WITH k AS ("
    + RUN_CATEGORY_KEYS_SQL
    + f"""),
o AS (
  SELECT run_id, TRY_CAST(request_key AS BIGINT) AS categoryId, json_array_length(body)::BIGINT AS n FROM api_responses
  WHERE dataset = 'orders' AND http_status = 200 AND {_ARRAY_OK}
  QUALIFY row_number() OVER (PARTITION BY run_id, TRY_CAST(request_key AS BIGINT) ORDER BY requested_at DESC, response_id DESC) = 1
)
SELECT k.run_id, k.categoryId, coalesce(o.n, 0)::BIGINT AS rows_loaded, o.n IS NOT NULL AS succeeded
FROM k LEFT JOIN o ON o.run_id = k.run_id AND o.categoryId = k.categoryId
"""
)

SYNC_STATUS_TABLES_SQL = """
WITH r AS (SELECT response_id, body FROM api_responses
           WHERE dataset = 'sync_status' AND http_status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'),
t AS (SELECT response_id, unnest(json_extract(body, '$.operationInformation[0].progressDetail.tablesSyncStatus[*]')) AS t FROM r)
SELECT response_id, t->>'tableName' AS tableName,
       coalesce(CAST(json_extract(t, '$.warningMessages') AS VARCHAR[]), []::VARCHAR[]) AS warningMessages,
       coalesce(t->>'lastSuccessfulUpdate', 'N/A') AS lastSuccessfulUpdate,
       t->>'tableSyncState' AS tableSyncState, t->>'sqlSyncState' AS sqlSyncState,
       rpad(t->>'tableName', 30, ' ') AS name30
FROM t
"""
