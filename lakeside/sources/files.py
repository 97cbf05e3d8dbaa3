"""Readers for CSV exports and JSON documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# RFC 4180: fields quoted with '"', quotes doubled inside, line breaks allowed.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}


def read_csv(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Reads CSV with a header; an empty unquoted field reads as NULL, a quoted empty one as ''.

    With `schema` the columns are typed as declared; otherwise types are inferred.
    """
    reader = spark.read.options(**CSV_OPTIONS)
    reader = reader.schema(schema) if schema else reader.option("inferSchema", "true")
    return reader.csv(path)


def read_json_document(spark: SparkSession, path: str) -> DataFrame:
    """Reads multi-line JSON documents (one per file)."""
    return spark.read.option("multiLine", "true").json(path)


PRODUCT_CSV_SCHEMA = "id bigint, product_name string, about_product string, technical_details string, shipping_weight string"


def read_product_csv(spark: SparkSession, path: str) -> DataFrame:
    """A product CSV export typed for categorization."""
    return read_csv(spark, path, PRODUCT_CSV_SCHEMA)
