"""Small relational building blocks shared by reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def bucket_case(value: Column, edges: list[float], labels: list[str]) -> Column:
    """Label of the half-open range [edges[i-1], edges[i]) holding `value`.

    `labels` has one more entry than `edges`: the first is for values below
    the first edge, the last for values at or above the last edge. NULL stays
    NULL.
    """
    if len(labels) != len(edges) + 1:
        raise ValueError("need one more label than edges")
    expr = F.when(value < F.lit(edges[0]), F.lit(labels[0]))
    for edge, label in zip(edges[1:], labels[1:-1]):
        expr = expr.when(value < F.lit(edge), F.lit(label))
    return expr.when(value >= F.lit(edges[-1]), F.lit(labels[-1]))


def percent_of_total(df: DataFrame, value: str, name: str = "percentage") -> DataFrame:
    """Adds 100 * value / sum(value) over all rows, in double.

    Meant for already aggregated rows: the window has no partition key, so
    every row meets in one task.
    """
    total = F.sum(F.col(value)).over(Window.partitionBy())
    return df.withColumn(name, F.col(value).cast("double") * 100.0 / total)


def union_by_name(dfs: list[DataFrame], allow_missing: bool = False) -> DataFrame:
    """Stacks DataFrames by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=allow_missing), dfs)


def union_by_position(dfs: list[DataFrame]) -> DataFrame:
    """Stacks DataFrames by column position, keeping duplicates."""
    return reduce(DataFrame.union, dfs)


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first k rows in `order`; add a unique key to `order` to break ties."""
    return df.orderBy(*order).limit(k)
