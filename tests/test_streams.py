"""Streams over tables stored as a folder of files, as Spark writes them."""

import datetime as dt

from lakeside.streaming.history import run_hourly_statement_stream
from lakeside.streaming.orders import apply_order_batch, run_latest_order_snapshot_stream
from lakeside.streaming.reviews import (
    export_review_stream,
    exported_reviews,
    parquet_stream,
    run_daily_review_sentiment,
    run_review_export_stream,
)
from lakeside.streaming.sales import run_product_sales_stream
from pyspark.sql import functions as F

DAY = dt.datetime(2025, 3, 1, 12, tzinfo=dt.timezone.utc)


def land(spark, root, table, columns, rows):
    """Stores made-up rows as `<root>/<table>.parquet`, a folder of two files."""
    spark.createDataFrame(rows, columns).repartition(2).write.parquet(str(root / f"{table}.parquet"))
    return str(root)


def test_daily_sentiment(spark, tmp_path):
    columns = "Classification string, Sentiment string, PositiveConfidenceScore double, NegativeConfidenceScore double, scored_at timestamp"
    rows = [("Document level", "positive", 0.75, 0.25, DAY), ("Document level", "positive", 1.0, 0.0, DAY), ("Sentence level", "positive", 1.0, 0.0, DAY)]
    got = run_daily_review_sentiment(spark, land(spark, tmp_path, "review_scores", columns, rows)).collect()
    assert [tuple(r) for r in got] == [(DAY.date(), "positive", 2, 0.75)]


def test_hourly_statements(spark, tmp_path):
    columns = (
        "distributed_statement_id string, program_name string, status string, submit_time timestamp, start_time timestamp, "
        "total_elapsed_time_ms long"
    )
    first = ("a", "etl", "Failed", DAY, DAY + dt.timedelta(seconds=4), 10)
    rows = [first, first, ("b", "etl", "Succeeded", DAY, None, None)]
    got = run_hourly_statement_stream(spark, land(spark, tmp_path, "request_history", columns, rows)).drop("hour").collect()
    assert [tuple(r) for r in got] == [("etl", 2, 1, 10, 4)]


RESPONSE = "response_id long, run_id string, dataset string, request_key string, requested_at timestamp, http_status int, body string"


def test_latest_order_snapshot(spark, tmp_path):
    rows = [
        (n, "r", "orders", "7", DAY + dt.timedelta(hours=n), 200, f'[{{"orderId": {n}, "quantity": 3}}]') for n in (1, 2)
    ]
    got = run_latest_order_snapshot_stream(spark, land(spark, tmp_path, "api_responses", RESPONSE, rows)).collect()
    assert [(r["CategoryId"], r["orderId"], r["quantity"]) for r in got] == [(7, 2, 3)]


def apply_orders(spark, base, batch_id, bodies):
    """Applies a batch with one made-up response per category; returns how many Spark jobs that took."""
    rows = [(batch_id, "r", "orders", str(key), DAY + dt.timedelta(hours=batch_id), 200, body) for key, body in bodies.items()]
    group = f"{base}-{batch_id}"
    spark.sparkContext.setJobGroup(group, "orders")
    apply_order_batch(spark.createDataFrame(rows, RESPONSE), *(str(base / x) for x in ("table", "versions", "quarantine")), batch_id)
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))


def test_order_categories_emptied_and_filled(spark, tmp_path):
    order = '[{"orderId": 1}]'
    held = lambda: sorted(r["CategoryId"] for r in spark.read.parquet(str(tmp_path / "table")).collect())
    apply_orders(spark, tmp_path, 1, {1: "[]", 2: "[]"})
    apply_orders(spark, tmp_path, 2, {1: order, 2: order, 3: order})
    assert held() == [1, 2, 3]
    apply_orders(spark, tmp_path, 3, {1: "[]", 3: order})
    assert held() == [2, 3]


def test_order_batches_take_as_many_jobs_for_more_categories(spark, tmp_path):
    few, many = (apply_orders(spark, tmp_path / str(n), 1, dict.fromkeys(range(n), '[{"orderId": 1}]')) for n in (3, 40))
    assert 0 < many < few + 10


def test_product_sales(spark, tmp_path):
    columns = "sales_order_detail_id long, sales_order_id long, product_id long, order_qty int, unit_price double, modified_date timestamp"
    rows = [(1, 1, 10, 2, 2.5, DAY), (1, 1, 10, 4, 2.5, DAY + dt.timedelta(days=1)), (2, 1, 10, 1, 1.0, DAY)]
    got = run_product_sales_stream(spark, land(spark, tmp_path, "sales_order_lines", columns, rows)).collect()
    assert [(r["product_id"], r["lines"], r["units"], float(r["total_sales"])) for r in got] == [(10, 2, 5, 11.0)]


def test_review_export(spark, tmp_path):
    root = land(spark, tmp_path, "reviews", "key long, reviewText string", [(1, "good"), (1, "good"), (12345, None)])
    got = run_review_export_stream(spark, root).collect()
    assert sorted(map(tuple, got)) == [(1, "Review0001.txt", "good"), (12345, "Review12345.txt", "")]


def test_review_export_computes_each_landed_row_once(spark, tmp_path):
    computed = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(text):
        computed.add(1)
        return text

    files, manifest, checkpoint = (str(tmp_path / x) for x in ("files", "manifest", "checkpoint"))
    for rows in ([(7, "good"), (3, None), (7, "good")], [(3, None), (5, "")]):  # a copy and a smaller key land late
        spark.createDataFrame(rows, "key long, reviewText string").coalesce(1).write.mode("append").parquet(str(tmp_path / "reviews"))
        source = parquet_stream(spark, str(tmp_path / "reviews")).withColumn("reviewText", counted("reviewText"))
        export_review_stream(spark, source, files, manifest, checkpoint)
    assert computed.value == 5
    found = {r["file_name"]: (r["key"], r["text"]) for r in exported_reviews(spark, manifest).collect()}
    assert found == {"Review0007.txt": (7, "good"), "Review0003.txt": (3, ""), "Review0005.txt": (5, "")}
    assert {p.name: p.read_text() for p in (tmp_path / "files").iterdir() if p.suffix == ".txt"} == {k: v[1] for k, v in found.items()}
