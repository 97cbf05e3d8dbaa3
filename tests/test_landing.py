"""The landing zone: merged files lose nothing, later runs stay beside them, failed keys are fetched again."""

import datetime as dt

from pyspark.sql import functions as F

from conftest import rows_of
from lakeside.plans.ingest import land_raw
from lakeside.plans.landing import merge_landed_files, read_zone, reload_failed_keys

RESPONSE = "response_id long, run_id string, dataset string, request_key string, requested_at timestamp, http_status int, content_type string, body string"


def responses(spark, rows):
    """Made-up responses of (id, run, dataset, key, status, body), a minute apart."""
    start = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
    full = [(i, run, name, key, start + dt.timedelta(minutes=i), status, None, body) for i, run, name, key, status, body in rows]
    return spark.createDataFrame(full, RESPONSE)


def test_merged_landing_zone(spark, tmp_path):
    zone = str(tmp_path / "zone")
    bodies = ["[]", "", '[{"a"', "a\r\nb\n", "[]", "[1]", "x" * 5000]
    rows = [(i, f"run{i}", "orders", "1", 200, body) for i, body in enumerate(bodies)]
    for row in rows[:6]:
        land_raw(responses(spark, [row]), zone + "/landed")
    found = lambda: rows_of(read_zone(spark, zone).select("response_id", "run_id", "body"))
    report = merge_landed_files(spark, zone).collect()
    assert [(r["files_before"], r["files_after"]) for r in report] == [(6, 1)]
    assert found() == rows_of(spark.createDataFrame([(r[0], r[1], r[5]) for r in rows[:6]], "i long, r string, b string"))
    land_raw(responses(spark, rows[6:]), zone + "/landed")
    before = found()
    assert len(before) == 7
    merge_landed_files(spark, zone, target_bytes=3000)
    assert found() == before
    assert [r[0] for r in read_zone(spark, zone).where("run_id = 'run6'").select("response_id").collect()] == [6]


def test_failed_keys_are_fetched_again(spark, tmp_path):
    known = responses(
        spark,
        [
            (1, "a", "orders", "1", 200, "[]"),
            (2, "a", "orders", "2", 200, "[]"),
            (3, "b", "orders", "2", 429, "later"),
            (4, "b", "orders", "3", 200, '[{"cut": '),
            (5, "b", "products", "1", None, None),
            (6, "b", "orders", "all", 500, None),
            (7, "b", "categories", "9", 500, None),
        ],
    )

    def fetch(dataset, key):
        if dataset == "products":
            raise ValueError("no " + "x" * 3000)
        return 200, f"[{key}]"

    landing = str(tmp_path / "landed")
    got = reload_failed_keys(known, fetch, landing)
    rows = {(r["dataset"], r["categoryId"]): r for r in got.collect()}
    assert {k: (r["last_status"], r["status"], r["body"]) for k, r in rows.items()} == {
        ("orders", 2): (429, 200, "[2]"),
        ("orders", 3): (200, 200, "[3]"),
        ("products", 1): (None, None, None),
    }
    assert rows["products", 1]["error"].endswith("x" * 3000)
    run = got.select("run_id").distinct().collect()
    landed = spark.read.parquet(landing)
    assert len(run) == 1 and landed.where(F.col("run_id") == run[0][0]).count() == 2
    assert sorted(r[0] for r in landed.select("response_id").collect()) == [8, 9]
    again = [reload_failed_keys(known, fetch, landing).first()["run_id"] for _ in range(2)]
    landed = spark.read.parquet(landing)
    assert {r["run_id"]: r["count"] for r in landed.groupBy("run_id").count().collect()} == dict.fromkeys([run[0][0], *again], 2)
    assert sorted(r[0] for r in landed.select("response_id").collect()) == list(range(8, 14))
