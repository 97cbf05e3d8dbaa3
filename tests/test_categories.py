"""Learnt categories against a plain search that leaves each product out in turn."""

import numpy as np
from lakeside.plans.categories import learned_categories, run_learned_categories

from conftest import data_dir

SCHEMA = "id long, category string, v array<double>"


def left_out(rows):
    unit = {i: np.array(v) / np.linalg.norm(v) for i, _, v in rows}
    found = {}
    for i, _, _ in rows:
        sums = {}
        for j, c, _ in rows:
            if j != i and c is not None:
                sums[c] = sums.get(c, 0) + unit[j]
        found[i] = max(sums, key=lambda c: unit[i] @ sums[c] / np.linalg.norm(sums[c])) if sums else None
    return found


def test_predictions_leave_the_product_out(spark):
    pick = np.random.default_rng(4)
    centres = pick.normal(size=(5, 6))
    rows = [(i, None if i % 7 == 0 else f"c{i % 5}", (centres[i % 5] + pick.normal(size=6)).tolist()) for i in range(120)]
    rows.append((500, "alone", pick.normal(size=6).tolist()))
    odd = [(600, "c1", None), (601, "c1", [0.0] * 6), (602, "c1", [1.0]), (603, "c1", [None] * 6)]
    got = learned_categories(spark.createDataFrame(rows + odd, SCHEMA), "v", 6).collect()
    assert {r["id"]: r["predicted"] for r in got} == left_out(rows)
    assert {r["id"]: r["category"] for r in got} == {i: c for i, c, _ in rows}


def test_a_product_never_learns_from_itself(spark):
    one = spark.createDataFrame([(1, "a", [1.0, 0.0]), (2, None, [1.0, 0.1])], SCHEMA)
    assert {r["id"]: r["predicted"] for r in learned_categories(one, "v", 2).collect()} == {1: None, 2: "a"}
    assert learned_categories(one.limit(0), "v", 2).count() == 0


def test_catalog_categories_are_recovered(spark):
    rows = [r for r in run_learned_categories(spark, data_dir("sf0.1")).collect() if r["category"] is not None]
    assert sum(r["category"] == r["predicted"] for r in rows) >= 0.95 * len(rows) > 0
