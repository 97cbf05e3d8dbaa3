"""Data that must survive: second landings, odd partitions, large bodies, refreshes and upkeep."""

import pytest
from lakeside.functions.json import is_array, is_document, is_object
from lakeside.operators.lake import update_where
from lakeside.operators.tables import materialize_view
from lakeside.plans.ingest import land_raw, sync_status_tables
from pyspark.sql import functions as F

RESPONSE = "response_id long, dataset string, run_id string, requested_at timestamp, http_status int, request_key string, content_type string, body string"


def response(spark, *rows):
    found = [(i, dataset, "run", None, 200, None, None, body) for i, dataset, body in rows]
    return spark.createDataFrame(found, RESPONSE).withColumn("requested_at", F.lit("2025-03-01T00:00:00Z").cast("timestamp"))


def test_json_of_any_size_and_with_repeated_keys(spark):
    big = "[" + ",".join(['{"a": "' + "x" * 1000 + '"}'] * 25_000) + "]"
    texts = ["[1],2] junk", big, big[:-1], big + "]", '{"a": 1, "a": 2}', "[1] [2]", "[1], [2]", "12", '"[1]"', "", None, " {} "]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    got = df.select("i", is_array("t"), is_object("t"), is_document("t")).orderBy("i").collect()
    kinds = ["", "a", "", "", "o", "", "", "", "", "", "", "o"]
    assert [tuple(r)[1:] for r in got] == [(k == "a", k == "o", k != "") for k in kinds]


def test_a_second_landing_keeps_the_first(spark, tmp_path):
    landing = str(tmp_path / "landing")
    for rows in ([(1, "orders", "[]")], [(2, "orders", "{}"), (1, "orders", "[]")], [(2, "orders", "{}")]):
        land_raw(response(spark, *rows), landing)
    assert sorted(r[0] for r in spark.read.parquet(landing).select("response_id").collect()) == [1, 2]


def test_a_refresh_status_without_operations_has_no_tables(spark):
    assert sync_status_tables(response(spark, (1, "sync_status", '{"operationInformation": []}'))).count() == 0


def test_rows_in_the_null_partition_are_updated(spark, tmp_path):
    path = str(tmp_path / "table")
    spark.createDataFrame([(1, None), (2, "a:b")], "v int, p string").write.partitionBy("p").parquet(path)
    update_where(spark, path, {"v": F.lit(9)}, F.lit(True), ["p"])
    assert [r["v"] for r in spark.read.parquet(path).collect()] == [9, 9]


def test_a_failed_refresh_leaves_the_old_table(spark):
    assert materialize_view(spark.range(3), "kept_result").count() == 3
    with pytest.raises(Exception):
        materialize_view(spark.range(3).select(F.raise_error(F.lit("no")).alias("id")), "kept_result")
    assert spark.table("kept_result_view").count() == 3
    assert materialize_view(spark.range(5), "kept_result").count() == 5
