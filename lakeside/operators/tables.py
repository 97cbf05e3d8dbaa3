"""Stored results: named tables and the views published over them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeside.session import new_output_dir


def materialize_view(df: DataFrame, table: str, view: str | None = None) -> DataFrame:
    """Stores a query result as the table `table` and publishes `view` over it.

    Each refresh writes a new folder first and then repoints the table, so
    a failed refresh leaves the old result, and the plan never reads the
    files it overwrites. Returns the published view.
    """
    spark: SparkSession = df.sparkSession
    path = new_output_dir(spark, table)
    df.write.parquet(path)
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.catalog.createTable(table, path, "parquet")
    name = view or f"{table}_view"
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM {table}")
    return spark.table(name)
