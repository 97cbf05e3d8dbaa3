"""Categories of products learnt from the vectors of other products."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeside.plans.catalog import DIM, VECTOR
from lakeside.plans.vectors import nearest, usable
from lakeside.session import cut_lineage, read_table


def _batch_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Unit vectors of each batch summed by category."""
    for rows in batches:
        for category, group in rows.groupby("category"):
            vectors = np.vstack(group["vector"]).astype(np.float64)
            total = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).sum(0)
            yield pd.DataFrame({"category": [category], "id": [group["id"].min()], "n": [len(group)], "total": [total]})


def category_vectors(products: DataFrame) -> DataFrame:
    """For each category of `products(id, category, vector)` its smallest `id`, size `n` and summed unit vectors `vector`."""
    parts = cut_lineage(
        products.where("category IS NOT NULL").mapInPandas(_batch_sums, "category string, id bigint, n bigint, total array<double>")
    )
    element = parts.select("category", F.posexplode("total").alias("at", "x")).groupBy("category", "at").agg(F.sum("x").alias("x"))
    vectors = element.groupBy("category").agg(F.sort_array(F.collect_list(F.struct("at", "x")))["x"].alias("vector"))
    return parts.groupBy("category").agg(F.min("id").alias("id"), F.sum("n").alias("n")).join(vectors, "category")


def learned_categories(products: DataFrame, column: str = VECTOR, dim: int = DIM) -> DataFrame:
    """`id`, stored `category` and `predicted`: the category whose other products point most nearly the same way.

    Products without a usable vector are left out. Each product is compared
    with the two nearest categories. Its own one only matters if it comes
    first, since taking the product out of it moves it away; how far follows
    from the distance and the length of the summed vectors. `predicted` is
    NULL if no other product has a category and a usable vector.
    """
    known = products.where(usable(column, dim)).select("id", "category", F.col(column).alias("vector"))
    learnt = cut_lineage(category_vectors(known))
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    names = learnt.select(F.col("id").alias("label"), F.col("category").alias("name"), "n", F.sqrt(squares).alias("length"))
    ranked = (
        nearest(known.select("id", "vector"), learnt.select("id", "vector"), k=2)
        .withColumnRenamed("id", "label")
        .join(names, "label")
        .groupBy(F.col("query_id").alias("id"))
        .agg(*(F.max(F.when(F.col("rank") == k, F.struct("name", "n", "length", "distance"))).alias(f"r{k}") for k in (1, 2)))
    )
    along = (1 - F.col("r1.distance")) * F.col("r1.length")
    without = F.try_divide(along - 1, F.sqrt(F.greatest(F.col("r1.length") ** 2 - 2 * along + 1, F.lit(0.0))))
    stays = (F.col("r1.n") > 1) & (F.col("r2").isNull() | F.coalesce(without >= 1 - F.col("r2.distance"), F.lit(False)))
    own = F.col("r1.name").eqNullSafe(F.col("category"))
    return (
        known.select("id", "category")
        .join(ranked, "id", "left")
        .select("id", "category", F.when(~own | stays, F.col("r1.name")).otherwise(F.col("r2.name")).alias("predicted"))
    )


def run_learned_categories(spark: SparkSession, root: str) -> DataFrame:
    return learned_categories(read_table(spark, root, "catalog_products"))
