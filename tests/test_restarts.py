"""Jobs that go on where an earlier run ended: model calls kept, and totals that follow a feed."""

import os

import pytest
from lakeside.operators.external import run_once
from lakeside.plans.enrich import backfill_table
from lakeside.streaming.reviews import parquet_stream
from lakeside.streaming.sales import product_totals_stream, read_product_totals
from pyspark.sql import functions as F

LINE = "sales_order_detail_id long, sales_order_id long, product_id long, order_qty int, unit_price decimal(18,2), modified_date timestamp"


def test_a_stopped_run_keeps_its_finished_parts(spark, tmp_path):
    results, sent = str(tmp_path / "results"), []

    def compute(part):
        ids = [r["id"] for r in part.collect()]
        if sum(map(len, sent)) > 20:
            raise RuntimeError("stopped")
        sent.append(ids)
        return part.withColumn("answer", F.col("id") * 2)

    with pytest.raises(RuntimeError):
        run_once(spark.range(100), ["id"], compute, results, rows_per_commit=10)
    kept = {r["id"] for r in spark.read.parquet(results).collect()}
    assert kept == {i for part in sent for i in part} and 20 < len(kept) < 100
    sent.clear()
    done = run_once(spark.range(100), ["id"], lambda part: part.withColumn("answer", F.col("id") * 2), results)
    assert sorted((r["id"], r["answer"]) for r in done.collect()) == [(i, 2 * i) for i in range(100)]


def test_backfill_sends_only_texts_without_a_vector(spark, tmp_path):
    table, calls = str(tmp_path / "table"), str(tmp_path / "calls")
    os.mkdir(calls)
    columns = "id long, product_name string, description string, product_description_vector array<float>"
    rows = [(1, "a", None, None), (2, "b", "x", [0.0, 0.0]), (3, "c", "y", [1.0, 2.0]), (4, None, None, [1.0]), (5, "long", "", None)]
    spark.createDataFrame(rows, columns).write.parquet(table)

    def client(down):
        def embed(text):
            with open(os.path.join(calls, text.replace(" ", "_")), "a") as f:
                f.write("x")
            if text == down:
                raise RuntimeError("not available")
            return [3.0] * (3 if text.startswith("long") else 2)

        return embed

    def run(down):
        found = backfill_table(spark, table, str(tmp_path / "saved"), client(down), dim=2, rows_per_commit=2).collect()
        return {r["id"]: (r["embedding_text"], r["product_description_vector"], r["embed_error"]) for r in found}

    first = run("b: x")
    assert first[1] == ("a: ", [3.0, 3.0], None) and first[3] == (None, [1.0, 2.0], None) and first[4] == (": ", [3.0, 3.0], None)
    assert first[2][1] is None and "not available" in first[2][2]
    assert first[5] == ("long: ", None, "wrong vector length")
    spark.createDataFrame(rows, columns).write.mode("overwrite").parquet(table)  # as if the first run had stopped before its end
    second = run(None)
    assert second[2] == ("b: x", [3.0, 3.0], None) and second[1] == first[1] and second[5] == first[5]
    assert {name: os.path.getsize(os.path.join(calls, name)) for name in os.listdir(calls)} == {"a:_": 1, "b:_x": 2, ":_": 1, "long:_": 2}
    assert {r["id"]: r["product_description_vector"] for r in spark.read.parquet(table).collect()}[2] == [3.0, 3.0]


def test_product_totals_follow_late_and_repeated_versions(spark, tmp_path):
    feed, base = str(tmp_path / "feed"), str(tmp_path / "totals")

    def land(*lines):
        rows = [(line, 1, product, n, None, None) for line, product, n, _ in lines]
        days = F.create_map(*(F.lit(x) for line in lines for x in (line[0], f"2025-01-{line[3]:02d}")))
        found = spark.createDataFrame(rows, LINE).withColumns(
            {"unit_price": F.lit("2.50").cast("decimal(18,2)"), "modified_date": days[F.col("sales_order_detail_id")].cast("timestamp")}
        )
        found.coalesce(1).write.mode("append").parquet(feed)

    def totals():
        product_totals_stream(parquet_stream(spark, feed, max_files=1), base, buckets=3)
        return {r["product_id"]: (r["lines"], r["units"], float(r["total_sales"])) for r in read_product_totals(spark, base).collect()}

    land((1, 10, 2, 5), (2, 10, 1, 5), (3, 20, 4, 5))
    land((1, 10, 2, 5))
    assert totals() == {10: (2, 3, 7.5), 20: (1, 4, 10.0)}
    land((3, 10, 5, 6), (2, 10, 9, 4))  # a line moves to another product; an old version comes late
    assert totals() == {10: (3, 8, 20.0)}
    assert totals() == {10: (3, 8, 20.0)}
