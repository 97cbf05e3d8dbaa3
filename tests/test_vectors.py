"""Vector search against numpy brute force, and the approximate search's recall."""

import json

import numpy as np
import pytest

from conftest import data_dir
from lakeside.plans.vectors import (
    approximate_related_products,
    nearest,
    nearest_others,
    related_products,
    retrieval_context,
    store_vectors,
    usable_vectors,
    vector_search,
)
from lakeside.session import read_table
from pyspark.sql import functions as F


def _brute(vecs: dict, queries: dict, k: int, exclude_self: bool):
    ids = sorted(vecs)
    m = np.array([vecs[i] for i in ids], dtype=np.float64)
    m /= np.linalg.norm(m, axis=1, keepdims=True)
    out = {}
    for q, v in queries.items():
        v = np.asarray(v, dtype=np.float64)
        d = 1 - m @ (v / np.linalg.norm(v))
        pairs = sorted((d[j], ids[j]) for j in range(len(ids)) if not (exclude_self and ids[j] == q))
        out[q] = [i for _, i in pairs[:k]]
    return out


def test_related_products_brute_force(spark):
    products = read_table(spark, data_dir("odd"), "catalog_products")
    vecs = {r["id"]: r["vector"] for r in usable_vectors(products).collect()}
    expect = _brute(vecs, vecs, 10, True)
    got = {}
    for r in related_products(products).orderBy("id", "rank").collect():
        got.setdefault(r["id"], []).append(r["related_id"])
    assert got == expect


def _clustered(spark, n=1200, dim=1536, centers=12, seed=3):
    """Made-up clustered vectors, stored as Parquet like a real catalog."""
    rng = np.random.default_rng(seed)
    c = rng.normal(size=(centers, dim))
    rows = []
    for i in range(n):
        v = c[i % centers] + 0.35 * rng.normal(size=dim)
        rows.append((i + 1, [float(x) for x in v.astype(np.float32)]))
    import pandas as pd
    import tempfile

    path = tempfile.mkdtemp(prefix="vectors-", dir=spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    pd.DataFrame(rows, columns=["id", "product_description_vector"]).to_parquet(f"{path}/part.parquet")
    return spark.read.parquet(path), dict(rows)


def test_blocked_searches_equal_brute_force(spark):
    df, vecs = _clustered(spark, n=300)
    v = usable_vectors(df)
    expect = _brute(vecs, vecs, 5, True)
    for found in (nearest(v, v, 5, exclude_self=True, block_rows=64), nearest_others(v, 5, block_rows=64)):
        got = {}
        for r in found.orderBy("query_id", "rank").collect():
            got.setdefault(r["query_id"], []).append(r["id"])
        assert got == expect


@pytest.mark.parametrize("n,centers,clusters", [(1200, 12, 12), (700, 700, None), (600, 150, 60), (15, 2, None)])
def test_approximate_recall_and_exact_distances(spark, n, centers, clusters):
    df, vecs = _clustered(spark, n=n, centers=centers)
    approx = approximate_related_products(df, k=10, clusters=clusters).collect()
    exact = {}
    for r in related_products(df).collect():
        exact.setdefault(r["id"], {})[r["related_id"]] = r["distance"]
    found = {}
    for r in approx:
        found.setdefault(r["id"], []).append(r)
        assert abs(exact.get(r["id"], {}).get(r["related_id"], r["distance"]) - r["distance"]) <= 1e-6 * max(1.0, r["distance"])
    recall = np.mean([len({r["related_id"] for r in found.get(i, [])} & set(exact[i])) / 10 for i in exact])
    assert recall >= 0.9
    assert all(len(v) == 10 for v in found.values()) and len(found) == len(exact)
    for rows in found.values():
        d = [r["distance"] for r in sorted(rows, key=lambda r: r["rank"])]
        assert d == sorted(d)


def test_larger_searches_copy_no_vectors(spark, capsys):
    df, vecs = _clustered(spark, n=60)
    products = df.withColumns({"product_name": F.lit("p"), "description": F.lit("d")})
    for found in (
        nearest(usable_vectors(df), usable_vectors(df), 3, block_rows=8),
        vector_search(products, df.select(F.col("id").alias("query_id"), F.col("product_description_vector").alias("vector")), 3),
    ):
        found.explain()
        plan = capsys.readouterr().out
        assert "MapInArrow" in plan and "Generate" not in plan
        got = {}
        for r in found.orderBy("query_id", "rank").collect():
            got.setdefault(r["query_id"], []).append(r["id"])
        assert got == _brute(vecs, vecs, 3, False)


def test_context_from_stored_vectors(spark):
    df, vecs = _clustered(spark, n=40)
    products = df.withColumns({"product_name": F.lit("p"), "description": F.lit("d")})
    queries = df.select(F.col("id").alias("query_id"), F.col("product_description_vector").alias("vector"))
    found = retrieval_context(products, queries, 3, stored=store_vectors(usable_vectors(df)))
    assert {r["query_id"]: [x["id"] for x in json.loads(r["context"])] for r in found.collect()} == _brute(vecs, vecs, 3, False)
