"""Laws of the table-changing jobs: idempotence, order independence, untouched partitions, id reuse."""

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from conftest import data_dir, rows_of
from lakeside.operators import lake
from lakeside.plans.history import merge_history, read_history
from lakeside.session import read_table, work_dir


def fresh(spark, name):
    return os.path.join(work_dir(spark), f"{name}-{uuid.uuid4().hex[:8]}")


def test_history_merge_is_idempotent(spark):
    export = read_table(spark, data_dir("odd"), "request_history")
    target = fresh(spark, "history")
    half = export.where(F.col("session_id") % 2 == 0)
    merge_history(half, target)
    merge_history(export, target)
    first = rows_of(read_history(spark, target))
    merge_history(export, target)
    assert rows_of(read_history(spark, target)) == first
    assert len(first) == export.select("distributed_statement_id").distinct().count()


def test_partition_overwrite_leaves_other_partitions(spark):
    orders = read_table(spark, data_dir("odd"), "sales_orders").withColumn(
        "m", F.date_format(F.col("order_date"), "yyyy-MM")
    )
    path = fresh(spark, "orders")
    orders.write.partitionBy("m").parquet(path)
    before = {f for f in spark.read.parquet(path).inputFiles() if "m=2025-04" not in f}
    batch = orders.where(F.col("m") == "2025-04").withColumn("status", F.lit(6))
    lake.overwrite_partitions(batch, path, ["m"])
    lake.overwrite_partitions(batch, path, ["m"])
    after = spark.read.parquet(path)
    assert {f for f in after.inputFiles() if "m=2025-04" not in f} == before
    assert after.count() == orders.count()
    assert after.where((F.col("m") == "2025-04") & (F.col("status") != 6)).count() == 0


def test_emptied_partition_is_dropped(spark):
    orders = read_table(spark, data_dir("odd"), "sales_orders").withColumn(
        "m", F.date_format(F.col("order_date"), "yyyy-MM")
    )
    path = fresh(spark, "orders")
    orders.write.partitionBy("m").parquet(path)
    batch = orders.where(F.col("m") == "2025-05")
    lake.overwrite_partitions(batch, path, ["m"], empty_partitions=[{"m": "2025-04"}])
    after = spark.read.parquet(path)
    assert after.where(F.col("m") == "2025-04").count() == 0
    assert after.count() == orders.where(F.col("m") != "2025-04").count()


def test_update_by_key_rejects_repeated_keys(spark):
    path = fresh(spark, "orders")
    read_table(spark, data_dir("odd"), "sales_orders").write.parquet(path)
    before = rows_of(spark.read.parquet(path))
    changes = spark.createDataFrame([(1, 5), (1, 6)], "sales_order_id long, status int")
    with pytest.raises(ValueError):
        lake.update_by_key(spark, path, changes, "sales_order_id")
    assert rows_of(spark.read.parquet(path)) == before


def test_insert_rows_rejects_bad_casts(spark):
    path = fresh(spark, "typed")
    spark.createDataFrame([(1, dt.datetime(2025, 1, 1), True)], "id long, t timestamp, b boolean").write.parquet(path)
    # Made-up text rows: one good, one with an unreadable time, one with a bad flag.
    rows = spark.createDataFrame(
        [("2", "2025-02-03 04:05:06", "false"), ("3", "yesterday", "true"), ("4", None, "maybe")],
        "id string, t string, b string",
    )
    bad = lake.insert_rows(spark, path, rows)
    assert sorted(r["reason"] for r in bad.collect()) == ["cannot cast b", "cannot cast t"]
    stored = {r["id"]: r for r in spark.read.parquet(path).collect()}
    assert set(stored) == {1, 2}
    assert stored[2]["t"].replace(tzinfo=None) == dt.datetime(2025, 2, 3, 4, 5, 6)
