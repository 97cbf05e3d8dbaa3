"""Prompts from stored templates with a settings document beside them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeside.functions.text import render_prompt
from lakeside.sources.files import read_json_document


def prompts_from_template(rows: DataFrame, template: str, settings: str, values: dict[str, Column]) -> DataFrame:
    """Fills the template file for each of `rows(id)`; returns id, prompt, max_tokens and temperature.

    `template` and `settings` are paths. The settings document names the
    template's parameters with their defaults, which stand in for NULL values,
    and the model settings of a completion.
    """
    spark = rows.sparkSession
    text = spark.read.text(template, wholetext=True).first()[0]
    found = read_json_document(spark, settings).select("input.parameters", "completion.*").first()
    defaults = {p["name"]: p["defaultValue"] for p in found["parameters"]}
    slots = {name: F.coalesce(values[name].cast("string"), F.lit(default)) for name, default in defaults.items()}
    return rows.select(
        "id",
        render_prompt(text, slots).alias("prompt"),
        F.lit(found["max_tokens"]).cast("int").alias("max_tokens"),
        F.lit(found["temperature"]).cast("double").alias("temperature"),
    )
