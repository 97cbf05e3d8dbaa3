"""Product catalog reports: grounding lists for prompts, price tiers, samples and vector health."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeside.operators.bridge import join_bridge
from lakeside.plans.ingest import tiered_price
from lakeside.session import read_table

DEFAULT_CATEGORIES = ["Cycling", "Audio", "Garden"]
VECTOR = "product_description_vector"
DIM = 1536


def product_catalog(products: DataFrame, categories: list[str] | None = None) -> DataFrame:
    """Products of the chosen categories with name, color, category, model and description."""
    return products.where(F.col("category").isin(DEFAULT_CATEGORIES if categories is None else categories)).select(
        "id", "product_name", "color", "category", "model_name", "description"
    )


def run_product_catalog(spark: SparkSession, root: str) -> DataFrame:
    return product_catalog(read_table(spark, root, "catalog_products"))


def localized_catalog(products: DataFrame, links: DataFrame, texts: DataFrame) -> DataFrame:
    """Each product with all texts linked to it, in every language.

    Many products share a text. A repeated link gives repeated rows; products
    without a text and texts without a product drop out.
    """
    product = products.select(F.col("id").alias("product_id"), "product_name", "color", "category", "model_name")
    found = join_bridge(product, links, texts.select("text_id", "culture", "description"), "product_id", "text_id")
    return found.select(F.col("product_id").alias("id"), *product.columns[1:], "culture", "description")


def run_localized_catalog(spark: SparkSession, root: str) -> DataFrame:
    return localized_catalog(*(read_table(spark, root, t) for t in ("catalog_products", "product_text_links", "product_texts")))


def json_array_agg(df: DataFrame, order: Column, obj: Column, keys: list[str] | None = None, keep_nulls: bool = True) -> DataFrame:
    """Folds rows into one JSON array text per group (or overall), in `order`.

    An empty input gives '[]' for the overall form. Meant for bounded
    groups: every element of a group meets in one task.
    """
    opts = {"ignoreNullFields": "false" if keep_nulls else "true"}
    packed = F.struct(order.alias("o"), obj.alias("v"))
    agg = F.array_sort(F.collect_list(packed))
    text = F.coalesce(F.to_json(F.transform(agg, lambda x: x["v"]), opts), F.lit("[]"))
    if keys:
        return df.groupBy(*keys).agg(text.alias("json"))
    return df.agg(text.alias("json"))


def product_catalog_json(products: DataFrame, categories: list[str] | None = None, with_color: bool = True) -> DataFrame:
    """The chosen-category product list as one JSON array, ordered by id; NULLs kept as JSON null."""
    rows = product_catalog(products, categories)
    fields = [F.col("id").alias("id"), F.col("product_name").alias("productName")]
    if with_color:
        fields.append(F.col("color").alias("color"))
    fields += [F.col("category").alias("category"), F.col("model_name").alias("model"), F.col("description").alias("description")]
    return json_array_agg(rows, F.col("id"), F.struct(*fields)).select(F.col("json").alias("catalog"))


def run_product_catalog_json(spark: SparkSession, root: str) -> DataFrame:
    return product_catalog_json(read_table(spark, root, "catalog_products"))


def tiered_prices(products: DataFrame) -> DataFrame:
    """List prices with the tiered rule applied, in double."""
    return products.select("id", "list_price", tiered_price(F.col("list_price").cast("double")).alias("tiered_price"))


def run_tiered_prices(spark: SparkSession, root: str) -> DataFrame:
    return tiered_prices(read_table(spark, root, "catalog_products"))


def key_hash(key: Column | str) -> Column:
    """First 8 hex digits of the MD5 of the key written in decimal, as an unsigned integer."""
    c = F.col(key) if isinstance(key, str) else key
    return F.conv(F.substring(F.md5(c.cast("string")), 1, 8), 16, 10).cast("long")


def sample_products(products: DataFrame, fraction: float = 0.2, n: int = 30) -> DataFrame:
    """A repeatable hashed sample: keys whose hash falls under fraction * 2^32, the n smallest hashes."""
    h = key_hash("id")
    return (
        products.select("id", h.alias("h"), "product_name")
        .where(F.col("h") < F.lit(fraction * 2**32))
        .orderBy("h", "id")
        .limit(n)
    )


def run_sample_products(spark: SparkSession, root: str) -> DataFrame:
    return sample_products(read_table(spark, root, "catalog_products"))


def vector_state(v: Column | str, dim: int = DIM) -> Column:
    """missing, wrong_length, null_element, zero or ok, checked in that order."""
    c = F.col(v) if isinstance(v, str) else v
    return (
        F.when(c.isNull(), F.lit("missing"))
        .when(F.size(c) != dim, F.lit("wrong_length"))
        .when(F.size(F.array_compact(c)) != F.size(c), F.lit("null_element"))
        .when((F.array_max(c) == 0) & (F.array_min(c) == 0), F.lit("zero"))
        .otherwise(F.lit("ok"))
    )


def vector_health(products: DataFrame, column: str = VECTOR, dim: int = DIM) -> DataFrame:
    """Products and distinct categories per vector state."""
    return (
        products.groupBy(vector_state(column, dim).alias("state"))
        .agg(F.count(F.lit(1)).alias("products"), F.count_distinct("category").alias("categories"))
    )


def run_vector_health(spark: SparkSession, root: str) -> DataFrame:
    return vector_health(read_table(spark, root, "catalog_products"))


# Reference SQL (DuckDB dialect) stating what the catalog reports return.

PRODUCT_CATALOG_SQL = """
SELECT id, product_name, color, category, model_name, description FROM catalog_products
WHERE category IN ('Cycling', 'Audio', 'Garden')
"""

TIERED_PRICES_SQL = """
SELECT id, list_price, CASE WHEN list_price < 500 THEN list_price::DOUBLE * 2 WHEN list_price >= 500 THEN list_price::DOUBLE / 2 END AS tiered_price
FROM catalog_products
"""

SAMPLE_PRODUCTS_SQL = """
WITH h AS (SELECT id, ('0x' || left(md5(id::VARCHAR), 8))::BIGINT AS h, product_name FROM catalog_products)
SELECT id, h, product_name FROM h WHERE h < 0.2 * 4294967296 ORDER BY h, id LIMIT 30
"""

VECTOR_HEALTH_SQL = """
WITH s AS (
  SELECT category, CASE WHEN product_description_vector IS NULL THEN 'missing'
    WHEN len(product_description_vector) <> 1536 THEN 'wrong_length'
    WHEN list_bool_or(list_transform(product_description_vector, lambda x: x IS NULL)) THEN 'null_element'
    WHEN list_bool_and(list_transform(product_description_vector, lambda x: x = 0)) THEN 'zero'
    ELSE 'ok' END AS state
  FROM catalog_products
)
SELECT state, count(*)::BIGINT AS products, count(DISTINCT category)::BIGINT AS categories FROM s GROUP BY state
"""

LOCALIZED_CATALOG_SQL = """
SELECT p.id, p.product_name, p.color, p.category, p.model_name, t.culture, t.description
FROM product_text_links l JOIN catalog_products p ON p.id = l.product_id JOIN product_texts t ON t.text_id = l.text_id
"""
