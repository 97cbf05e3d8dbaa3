"""Flattened columns of any schema, and many-to-many joins with links that pile up on one key."""

import random

import pytest
from conftest import rows_of
from lakeside.operators.bridge import join_bridge
from lakeside.operators.flatten import flatten_structs
from pyspark.sql import functions as F


def test_any_nesting_becomes_plain_columns(spark):
    schema = "id int, a struct<b: struct<`c.d`: int, e: array<struct<f: int>>>, g: map<string, int>>, `x y` struct<z: string>"
    rows = [(1, ((2, [(3,)]), {"k": 4}), ("v",)), (2, (None, None), None), (3, None, (None,))]
    flat = flatten_structs(spark.createDataFrame(rows, schema))
    assert flat.columns == ["id", "a_b_c.d", "a_b_e", "a_g", "x y_z"]
    assert [tuple(r) for r in flat.orderBy("id").collect()] == [
        (1, 2, [(3,)], {"k": 4}, "v"),
        (2, None, None, None, None),
        (3, None, None, None, None),
    ]
    assert flatten_structs(spark.createDataFrame([], schema)).count() == 0


@pytest.mark.parametrize("schema", ["a_b int, a struct<b: int>", "a struct<b_c: int, b: struct<c: int>>", "A_b int, a struct<B: int>"])
def test_clashing_names_are_refused(spark, schema):
    with pytest.raises(ValueError, match="(?i)a_b"):
        flatten_structs(spark.createDataFrame([], schema))


def test_links_on_one_key_spread_over_tasks(spark):
    draw = random.Random(2)
    pairs = [(p, 1) for p in range(400)] + [(draw.randrange(420), draw.randrange(30)) for _ in range(600)]
    links = spark.createDataFrame(pairs + pairs[:50] + [(None, 1), (1, None)], "p int, t int")
    products = spark.createDataFrame([(i, f"p{i}") for i in range(410)] + [(None, "none")], "p int, name string")
    texts = spark.createDataFrame([(i, f"t{i}") for i in range(25)] + [(3, "again")], "t int, text string")
    before = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    try:
        for k, v in zip(before, ("false", "-1")):
            spark.conf.set(k, v)
        got = join_bridge(products, links, texts, "p", "t", part_rows=40)
        want = products.join(links, "p").join(texts, "t").select("p", "name", "t", "text")
        assert rows_of(got) == rows_of(want)
        assert got.where("t = 1").select(F.spark_partition_id()).distinct().count() > 1
        assert join_bridge(products, links.limit(0), texts, "p", "t").count() == 0
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
