"""Products that are bought in the same orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeside.plans.sales import _CURRENT, current_lines
from lakeside.session import cut_lineage, read_table


def products_bought_together(lines: DataFrame) -> DataFrame:
    """Each pair of products that one order holds, with how much more often than by chance.

    Takes the current order lines with a quantity above 0. `lift` is 1 where
    two products meet as often as if orders held them independently. Products are
    counted before the join, so a product that most orders hold adds one row.
    """
    bought = cut_lineage(current_lines(lines).where("order_qty > 0").select("sales_order_id", "product_id").distinct())
    all_orders = bought.agg(F.count_distinct("sales_order_id")).first()[0]
    other = bought.select("sales_order_id", F.col("product_id").alias("other_product_id"))
    pairs = bought.join(other, "sales_order_id").where("product_id < other_product_id")
    pairs = pairs.groupBy("product_id", "other_product_id").agg(F.count("*").alias("orders"))
    counts = bought.groupBy("product_id").agg(F.count("*").alias("product_orders"))
    return (
        pairs.join(counts, "product_id")
        .join(counts.toDF("other_product_id", "other_orders"), "other_product_id")
        .select(
            "product_id",
            "other_product_id",
            "orders",
            "product_orders",
            "other_orders",
            (F.col("orders").cast("double") * all_orders / (F.col("product_orders").cast("double") * F.col("other_orders"))).alias("lift"),
        )
    )


def run_products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    return products_bought_together(read_table(spark, root, "sales_order_lines"))


# Reference SQL (DuckDB dialect).

PRODUCTS_BOUGHT_TOGETHER_SQL = (
    _CURRENT
    + """,
b AS (SELECT DISTINCT sales_order_id, product_id FROM l WHERE order_qty > 0),
c AS (SELECT product_id, count(*) AS n FROM b GROUP BY 1),
p AS (SELECT x.product_id, y.product_id AS other_product_id, count(*) AS orders
      FROM b x JOIN b y ON x.sales_order_id = y.sales_order_id AND x.product_id < y.product_id GROUP BY 1, 2)
SELECT p.*, c.n AS product_orders, d.n AS other_orders,
       p.orders::DOUBLE * (SELECT count(DISTINCT sales_order_id) FROM b) / (c.n::DOUBLE * d.n) AS lift
FROM p JOIN c USING (product_id) JOIN c d ON d.product_id = p.other_product_id
"""
)
