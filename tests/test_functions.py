"""Scalar functions on hand-made edge cases."""

import datetime as dt

from pyspark.sql import functions as F

from lakeside.functions.json import is_document, label_fields
from lakeside.functions.text import clean_ascii, id_from_path, padded_file_name, strip_prefix
from lakeside.functions.time import seconds_between, utc_date, utc_hhmmss
from lakeside.operators.relational import bucket_case
from lakeside.plans.ingest import tiered_price


def test_whole_text_json_only(spark):
    cases = {
        '{"a":1}': True,
        '[1,2]': True,
        '  {"a":1}  ': True,
        '{"a":1} junk': False,
        '{"a":1}}': False,
        '[1,2]]': False,
        '{"a":1},{"b":2}': False,
        "[1],2] junk": False,
        "[1],[2]": False,
        "[1],": False,
        '{"a":1,"a":2}': True,
        "{'a':1}": False,
        "[NaN]": False,
        "[1] //": False,
        "12": False,
        '"text"': False,
        '{"a":': False,
        "": False,
        None: False,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r["s"]: r["ok"] for r in df.select("s", is_document("s").alias("ok")).collect()}
    assert got == cases


def test_label_fields_scalars_only(spark):
    rows = [
        ('{"DatasetId":"d1","Sources":[{"ReportId":"r","VisualId":"v","Operation":"op"}]}', ("d1", "r", "v", "op")),
        ('{"DatasetId":{"x":1},"Sources":[]}', (None, None, None, None)),
        ('{"DatasetId":null,"Sources":[{"Operation":["a"]}]}', (None, None, None, None)),
        ('{"DatasetId":"d2"} tail', (None, None, None, None)),
        ("plain text", (None, None, None, None)),
        ('{"DatasetId":"d3","DatasetId":"d4","Sources":[{"ReportId":"{}","VisualId":"é\\"\\n","Operation":1.5}]}', ("d3", "{}", 'é"\n', "1.5")),
    ]
    df = spark.createDataFrame([(r[0],) for r in rows], "label string")
    got = [tuple(r["f"]) for r in df.select(label_fields("label").alias("f")).collect()]
    assert got == [r[1] for r in rows]


def test_id_from_path_keeps_all_digits(spark):
    cases = {
        "Files/ProductReviews/Review0042.txt": 42,
        "abfss://c@acct.example/Files/ProductReviews/Review12345.txt": 12345,
        "Files/a1.txt/Review0007.txt": 7,
        "Files/Review.txt": None,
        "Files/Review0042.json": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "p string")
    got = {r["p"]: r["id"] for r in df.select("p", id_from_path("p").alias("id")).collect()}
    assert got == cases


def test_padded_file_name_never_shortens(spark):
    df = spark.createDataFrame([(7,), (12345,), (None,)], "k long")
    got = [r[0] for r in df.select(padded_file_name("Review", "k")).collect()]
    assert got == ["Review0007.txt", "Review12345.txt", None]


def test_seconds_between_counts_boundaries(spark):
    base = dt.datetime(2025, 4, 1, 0, 0, 0, tzinfo=dt.timezone.utc)
    rows = [
        (base.replace(microsecond=900000), base + dt.timedelta(seconds=1, microseconds=100000), 1),
        (base, base.replace(microsecond=999999), 0),
        (base + dt.timedelta(seconds=3), base, -3),
    ]
    df = spark.createDataFrame(rows, "a timestamp, b timestamp, want long")
    assert all(r[0] == r[1] for r in df.select(seconds_between("a", "b"), "want").collect())


def test_utc_parts_ignore_session_zone(spark):
    ts = dt.datetime(2025, 5, 31, 23, 30, 5, tzinfo=dt.timezone.utc)
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        r = spark.createDataFrame([(ts,)], "t timestamp").select(utc_date("t"), utc_hhmmss("t")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert (r[0], r[1]) == (dt.date(2025, 5, 31), "233005")


def test_bucket_case_half_open(spark):
    df = spark.createDataFrame([(-2,), (0,), (1,), (2,), (119,), (120,), (None,)], "d long")
    labels = ["<1", "1-2", "2-120", "120+"]
    got = [r[0] for r in df.select(bucket_case(F.col("d"), [1, 2, 120], labels)).collect()]
    assert got == ["<1", "<1", "1-2", "2-120", "2-120", "120+", None]


def test_clean_ascii_order(spark):
    # Made-up text with a zero-width space, a tab and a non-ASCII letter.
    df = spark.createDataFrame([("​\tAdmin é \x07",)], "s string")
    assert df.select(clean_ascii("s")).first()[0] == "Admin "


def test_strip_prefix_and_tiered_price(spark):
    df = spark.createDataFrame([("Vel-150 Multi", 499.99), (" Vel-150 Red", 500.0), (None, None)], "n string, p double")
    got = df.select(strip_prefix("n", "Vel-150"), tiered_price("p")).collect()
    assert [tuple(r) for r in got] == [(" Multi", 999.98), (" Vel-150 Red", 250.0), (None, None)]
