"""Vectors out of saved responses of an embedding service, so that no paid call is repeated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeside.functions.json import is_object, json_query, vector_from_json
from lakeside.session import cut_lineage

EMBEDDING_PATH = "$.result.data[0].embedding"


def embedding_response_vectors(responses: DataFrame, dim: int = 1536) -> DataFrame:
    """The outcome of each of `responses(id, response)`, with its vector if usable.

    `failed`: the response holds no vector, and `failure` gives it whole.
    `bad_vector`: the vector does not consist of `dim` numbers.
    """
    found = responses.select("id", "response", json_query(F.when(is_object("response"), F.col("response")), EMBEDDING_PATH).alias("found"))
    is_array = F.coalesce(F.col("found").startswith("["), F.lit(False))
    read = found.select("id", "response", is_array.alias("there"), vector_from_json(F.col("found"), dim).alias("embedding"))
    return read.select(
        "id",
        F.when(~F.col("there"), "failed").when(F.col("embedding").isNull(), "bad_vector").otherwise("ok").alias("outcome"),
        "embedding",
        F.when(~F.col("there"), F.col("response")).alias("failure"),
    )


def load_response_vectors(responses: DataFrame, failures: str, dim: int = 1536) -> DataFrame:
    """Outcomes and vectors of saved responses; failed ones are written whole to `failures`."""
    read = cut_lineage(embedding_response_vectors(responses, dim))
    read.where("outcome = 'failed'").select("id", "failure").write.parquet(failures)
    return read.drop("failure")
