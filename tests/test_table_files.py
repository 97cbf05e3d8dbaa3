"""Files of tables: odd partition values, compaction within its bound, nothing left behind."""

import datetime as dt
import os
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from lakeside.operators.lake import overwrite_partitions, replace_table, update_all, update_by_key, update_where
from lakeside.session import remove_output, work_dir

VALUES = ["a:b", "a%3Ab c", "é/+", "01", "1", None]


@pytest.fixture
def table(spark, tmp_path):
    path = str(tmp_path / "odd table")
    rows = spark.range(600).select("id", F.element_at(F.array(*map(F.lit, VALUES)), (F.col("id") % 6 + 1).cast("int")).alias("p"))
    rows.repartition(8).write.partitionBy("p").parquet(path)
    return path


def folders(path):
    return sorted(x for x in os.listdir(path) if x.startswith("p="))


def test_an_odd_partition_is_emptied(spark, table):
    batch = spark.createDataFrame([(1, "é/+")], "id long, p string")
    overwrite_partitions(batch, table, ["p"], empty_partitions=[{"p": "a:b"}, {"p": None}, {"p": "é/+"}, {"p": "new"}])
    assert {r["p"]: r["count"] for r in spark.read.parquet(table).groupBy("p").count().collect()} == {
        "a%3Ab c": 100, "é/+": 1, "01": 100, "1": 100,
    }


def test_changes_leave_no_staging_behind(spark, table, tmp_path):
    staging = lambda: {x for x in os.listdir(work_dir(spark).removeprefix("file:")) if x.startswith("staging")}
    before = staging()
    replace_table(spark.read.parquet(table).where("id > 5"), table, ["p"])
    assert spark.read.parquet(table).count() == 594 and staging() == before
    with pytest.raises(ValueError):
        remove_output(spark, str(tmp_path))


def test_changes_keep_the_layout_and_untouched_partitions(spark, tmp_path):
    path = str(tmp_path / "table")
    spark.range(40).selectExpr("id", "0 AS v", "cast(id % 4 AS int) AS p").write.partitionBy("p").parquet(path)

    def files(p):
        return sorted(x for x in os.listdir(f"{path}/p={p}") if x.endswith(".parquet"))

    before = [files(p) for p in range(4)]
    changes = spark.createDataFrame([(1, 5), (5, 6), (99, 7)], "id long, v int")
    update_by_key(spark, path, changes, "id", ["p"])
    assert [files(p) == before[p] for p in range(4)] == [True, False, True, True]
    assert {(r["id"], r["v"]) for r in spark.read.parquet(path).where("v != 0").collect()} == {(1, 5), (5, 6)}
    update_where(spark, path, {"p": F.lit(3)}, F.col("id") == 1, ["p"])
    assert sorted(r["id"] for r in spark.read.parquet(path).collect()) == list(range(40))
    assert spark.read.parquet(path).where("p = 3").count() == 11
    update_all(spark, path, {"v": F.lit(1)}, ["p"])
    assert folders(path) == [f"p={p}" for p in range(4)]
    assert spark.read.parquet(path).where("v = 1").count() == 40
