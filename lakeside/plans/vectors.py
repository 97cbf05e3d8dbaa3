"""Exact and approximate nearest-product search by cosine distance.

Spark partitions the work; numpy does the arithmetic inside each task.
The corpus is stored once. Queries are dealt out to tasks, each of which reads
the stored corpus block by block and keeps the best k per query, so a task
holds one block of either side and no vector is copied between tasks per block
of the other side. A per-query window with a rank limit breaks ties by the
smaller id. Where a table is searched for its own rows, each pair of blocks
meets once, in a task of its own, and serves both.

The approximate search clusters the vectors with k-means and compares each
product only with the products of its nearest clusters (an inverted-file
index); large clusters are cut into sub-blocks so no single task holds a
hot cluster whole.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakeside.plans.catalog import DIM, VECTOR, json_array_agg
from lakeside.session import cut_lineage, new_output_dir, read_table
from lakeside.sources.text_files import filesystem

BLOCK_ROWS = 4096
#: Queries that a task compares with a stored corpus at once, and a quarter as many corpus rows.
SEARCH_ROWS = 2048
CANDIDATE_SCHEMA = "query_id long, id long, distance double"


def usable(v: Column | str, dim: int = DIM) -> Column:
    """Non-NULL, exactly `dim` elements, no NULL element and a non-zero norm."""
    c = F.col(v) if isinstance(v, str) else v
    return (
        c.isNotNull()
        & (F.size(c) == dim)
        & (F.size(F.array_compact(c)) == F.size(c))
        & ((F.array_max(c) != 0) | (F.array_min(c) != 0))
    )


def usable_vectors(products: DataFrame, id_col: str = "id", column: str = VECTOR, dim: int = DIM) -> DataFrame:
    """(id, vector) of products whose vector can be ranked."""
    return products.where(usable(column, dim)).select(F.col(id_col).alias("id"), F.col(column).alias("vector"))


def _unit(rows: pd.Series) -> np.ndarray:
    m = np.vstack([np.asarray(v, dtype=np.float64) for v in rows]) if len(rows) else np.zeros((0, 1))
    return m / np.linalg.norm(m, axis=1, keepdims=True)


def _by_id(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Ids in ascending order and their unit vectors."""
    rows = rows.sort_values("id")
    return rows["id"].to_numpy(np.int64), _unit(rows["vector"])


def _ranked(d: np.ndarray, row_ids: np.ndarray, column_ids: np.ndarray, k: int) -> pd.DataFrame:
    """The k smallest finite distances of each row of `d`; columns are in order of their ids, so ties go to the smaller."""
    keep = min(k, d.shape[1])
    idx = np.argsort(d, axis=1, kind="stable")[:, :keep]
    dist = np.take_along_axis(d, idx, axis=1)
    ok = np.isfinite(dist)
    return pd.DataFrame(
        {"query_id": np.repeat(row_ids, keep).reshape(-1, keep)[ok], "id": column_ids[idx][ok], "distance": dist[ok]}
    )


_NONE = pd.DataFrame({"query_id": [], "id": [], "distance": []})


def _top_k(k: int, exclude_self: bool):
    def kernel(queries: pd.DataFrame, corpus: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or corpus.empty:
            return _NONE
        (qids, q), (cids, c) = _by_id(queries), _by_id(corpus)
        found = []
        for s in range(0, len(q), 1024):
            d = 1.0 - q[s : s + 1024] @ c.T
            ids = qids[s : s + 1024]
            if exclude_self:
                d[ids[:, None] == cids[None, :]] = np.inf
            found.append(_ranked(d, ids, cids, k))
        return pd.concat(found)

    return kernel


def _mutual_top_k(k: int):
    """Neighbours among the rows of two blocks, in both directions from one distance matrix."""
    within = _top_k(k, exclude_self=True)

    def kernel(pair: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        low, high = (rows[rows["block"] == block] for block in pair)
        if pair[0] == pair[1]:
            return within(low, low)
        if low.empty or high.empty:
            return _NONE
        (aids, a), (bids, b) = _by_id(low), _by_id(high)
        found = []
        for s in range(0, len(a), 1024):
            d = 1.0 - a[s : s + 1024] @ b.T
            ids = aids[s : s + 1024]
            found += [_ranked(d, ids, bids, k), _ranked(d.T, bids, ids, k)]
        return pd.concat(found)

    return kernel


def _paired_search(queries: DataFrame, corpus: DataFrame, k: int, exclude_self: bool) -> DataFrame:
    """Candidates from cogrouping `queries` and `corpus` on their `__pair` column."""
    kernel = _top_k(k, exclude_self)
    return (
        queries.select("__pair", "id", "vector")
        .groupBy("__pair")
        .cogroup(corpus.select("__pair", "id", "vector").groupBy("__pair"))
        .applyInPandas(lambda a, b: kernel(a, b), CANDIDATE_SCHEMA)
    )


def _best(candidates: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.col("distance"), F.col("id"))
    return (
        candidates.dropDuplicates(["query_id", "id"])
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .withColumn("rank", F.col("rank").cast("int"))
    )


def _keys(block: Column, n: Column, block_first: bool) -> Column:
    """Pair keys of a row's own block with every block 0..n-1 of the other side."""
    return F.transform(
        F.sequence(F.lit(0), n - 1),
        lambda j: F.concat_ws(":", *((block.cast("string"), j.cast("string")) if block_first else (j.cast("string"), block.cast("string")))),
    )


def store_vectors(corpus: DataFrame) -> str:
    """Stores `corpus(id, vector)` for searches and returns its folder. Small row groups let tasks read it in pieces."""
    path = new_output_dir(corpus.sparkSession, "vectors")
    corpus.select("id", "vector").write.option("parquet.block.size", 8 << 20).parquet(path)
    return path


def _unit_matrix(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Ids and unit vectors of Arrow rows."""
    flat = rows.column("vector").flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    m = flat.reshape(len(rows), -1)
    m /= np.linalg.norm(m, axis=1, keepdims=True)
    return rows.column("id").to_numpy(zero_copy_only=False), m


def _stored_blocks(folder: str, rows: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    from pyarrow import fs
    from pyarrow.parquet import ParquetFile

    files, base = filesystem(folder)
    for path in sorted(f.path for f in files.get_file_info(fs.FileSelector(base)) if f.path.endswith(".parquet")):
        with files.open_input_file(path) as file:
            for block in ParquetFile(file).iter_batches(rows, columns=["id", "vector"], use_threads=False):
                if len(block):
                    yield _unit_matrix(block)


def _merge_best(best: tuple[np.ndarray, np.ndarray], d: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distances and ids of the best k per row, from those so far and the distances `d` to `ids`; ties go to the smaller id."""
    distance, found = best
    n, k = distance.shape
    bound = distance[:, -1]
    if d.shape[1] > k:
        bound = np.minimum(bound, np.partition(d, k - 1, axis=1)[:, k - 1])
    row, column = np.nonzero(d <= bound[:, None])
    rows = np.concatenate([np.repeat(np.arange(n), k), row])
    distance, found = np.concatenate([distance.ravel(), d[row, column]]), np.concatenate([found.ravel(), ids[column]])
    order = np.lexsort((found, distance, rows))
    kept = order[np.searchsorted(rows[order], np.arange(n))[:, None] + np.arange(k)]
    return distance[kept], found[kept]


def _search_stored(folder: str, k: int, exclude_self: bool, block_rows: int):
    """The best k rows of the corpus stored at `folder` for each query."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), block_rows):
                qids, q = _unit_matrix(batch.slice(start, block_rows))
                best = np.full((len(q), k), np.inf), np.full((len(q), k), np.iinfo(np.int64).max)
                for cids, c in _stored_blocks(folder, math.ceil(block_rows / 4)):
                    d = q @ c.T
                    np.subtract(1.0, d, out=d)
                    d[np.isnan(d)] = np.inf
                    if exclude_self:
                        d[qids[:, None] == cids[None, :]] = np.inf
                    best = _merge_best(best, d, cids)
                ok = np.isfinite(best[0])
                found = [np.repeat(qids, k).reshape(-1, k)[ok], best[1][ok], best[0][ok]]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["query_id", "id", "distance"])

    return search


def nearest(
    queries: DataFrame, corpus: DataFrame | str, k: int = 10, exclude_self: bool = False, block_rows: int = SEARCH_ROWS
) -> DataFrame:
    """Exact k nearest corpus rows per query: (query_id, rank, id, distance).

    `queries` and `corpus` hold (id, vector) with usable vectors. For several
    searches of one corpus, store it once with `store_vectors` and give its folder.
    """
    folder = corpus if isinstance(corpus, str) else store_vectors(corpus)
    dealt = queries.select("id", "vector").repartition(2 * queries.sparkSession.sparkContext.defaultParallelism, "id")
    return _best(dealt.mapInArrow(_search_stored(folder, k, exclude_self, block_rows), CANDIDATE_SCHEMA), k)


def nearest_others(vectors: DataFrame, k: int = 10, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Exact k nearest other rows for every row of `vectors(id, vector)`: (query_id, rank, id, distance).

    Two blocks meet once and serve each other, which halves the copies and the
    arithmetic of `nearest`.
    """
    blocks = max(1, math.ceil(vectors.count() / block_rows))
    met = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    kernel = _mutual_top_k(k)
    dealt = vectors.select("id", "vector", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"), met.alias("met"))
    pairs = dealt.groupBy(F.least("block", "met").alias("low"), F.greatest("block", "met").alias("high"))
    return _best(pairs.applyInPandas(lambda pair, rows: kernel(pair, rows), CANDIDATE_SCHEMA), k)


def vector_search(corpus: DataFrame, queries: DataFrame, k: int = 10, stored: str | None = None) -> DataFrame:
    """For each (query_id, vector), the k nearest products: rank, id, name, description, distance.

    Products and queries without a usable vector take no part. `stored` is the
    folder of the products' usable vectors, if `store_vectors` has stored them.
    """
    q = queries.where(usable("vector")).select(F.col("query_id").alias("id"), "vector")
    hits = nearest(q, stored or usable_vectors(corpus), k)
    names = corpus.select("id", "product_name", "description")
    return hits.join(names, "id").select("query_id", "rank", "id", "product_name", "description", "distance")


def related_products(products: DataFrame, k: int = 10) -> DataFrame:
    """For every product with a usable vector, the k nearest other products."""
    return nearest_others(usable_vectors(products), k).select(
        F.col("query_id").alias("id"), "rank", F.col("id").alias("related_id"), "distance"
    )


def run_related_products(spark: SparkSession, root: str) -> DataFrame:
    return related_products(read_table(spark, root, "catalog_products"))


def retrieval_context(corpus: DataFrame, queries: DataFrame, k: int = 10, stored: str | None = None) -> DataFrame:
    """Each query's k nearest products as one JSON array (id, productName, description) in rank order.

    A NULL description is left out of its object; a query with no result gets '[]'.
    `stored` is as in `vector_search`.
    """
    hits = vector_search(corpus, queries, k, stored)
    obj = F.struct(F.col("id"), F.col("product_name").alias("productName"), F.col("description"))
    packed = json_array_agg(hits, F.col("rank"), obj, ["query_id"], keep_nulls=False)
    return (
        queries.select("query_id")
        .distinct()
        .join(packed, "query_id", "left")
        .select("query_id", F.coalesce(F.col("json"), F.lit("[]")).alias("context"))
    )


def _unit_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        yield pd.DataFrame({"id": pdf["id"], "u": list(_unit(pdf["vector"])) if len(pdf) else []})


def _assign_clusters(centroids: np.ndarray, sizes: np.ndarray, probes: int, least: int):
    """Home cluster of each vector, and the clusters to search: `probes`, or more until they hold `least` vectors."""

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if pdf.empty:
                yield pdf.assign(home=pd.Series(dtype="int32"), probe=pd.Series(dtype="object"))
                continue
            order = np.argsort(-(_unit(pdf["vector"]) @ centroids.T), axis=1)
            needed = (np.cumsum(sizes[order], axis=1) < least).sum(axis=1) + 1
            searched = [row[: max(probes, m)].tolist() for row, m in zip(order, needed)]
            yield pdf.assign(home=order[:, 0].astype("int32"), probe=searched)

    return assign


def approximate_related_products(
    products: DataFrame,
    k: int = 10,
    clusters: int | None = None,
    recall: float = 0.95,
    sample: int = 200,
    block_rows: int = BLOCK_ROWS,
    seed: int = 7,
) -> DataFrame:
    """Approximate k nearest other products, comparing each product only with its nearest clusters.

    Distances of returned pairs are exact. Centroids come from Spark ML
    k-means over the unit vectors. How many clusters each product searches is
    set by a bounded sample: the exact neighbours of `sample` products show how
    many hold the share `recall` of them. Products whose clusters hold too few
    others search further ones, so every id gets k rows where the catalog has
    them.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    vecs = usable_vectors(products)
    asked = vecs.orderBy(F.xxhash64("id", F.lit(seed)), "id").limit(sample).toPandas()
    if asked.empty:
        return related_products(products, k)
    c = clusters or max(2, round(math.sqrt(vecs.count()) / 2))
    unit = vecs.mapInPandas(_unit_rows, "id long, u array<double>").cache()
    try:
        model = KMeans(k=c, seed=seed, maxIter=10, featuresCol="f").fit(unit.select(array_to_vector("u").alias("f")))
    finally:
        unit.unpersist()
    centroids = np.vstack([np.asarray(x, dtype=np.float64) for x in model.clusterCenters()])
    centroids = centroids / np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1e-12)
    tags = "id long, vector array<float>, home int, probe array<int>"
    homes = cut_lineage(
        vecs.mapInPandas(_assign_clusters(centroids, np.ones(len(centroids)), 1, 1), tags).select("id", "home")
    )
    sizes = np.zeros(len(centroids), dtype=np.int64)
    for r in homes.groupBy("home").count().collect():
        sizes[r["home"]] = r["count"]
    probes = _probes_for(asked, vecs, homes, centroids, k, recall)
    tagged = vecs.mapInPandas(_assign_clusters(centroids, sizes, probes, k + 1), tags)
    subs = F.array(*(F.lit(max(1, math.ceil(int(m) / block_rows))) for m in sizes))
    corpus = tagged.withColumn(
        "__pair", F.concat_ws(":", F.col("home").cast("string"), F.pmod(F.xxhash64("id"), F.get(subs, F.col("home"))).cast("string"))
    )
    queries = tagged.select("id", "vector", F.explode("probe").alias("cluster")).withColumn(
        "__pair", F.explode(_keys(F.col("cluster"), F.get(subs, F.col("cluster")), block_first=True))
    )
    best = _best(_paired_search(queries, corpus, k, exclude_self=True), k)
    return best.select(F.col("query_id").alias("id"), "rank", F.col("id").alias("related_id"), "distance")


def _probes_for(
    asked: pd.DataFrame, vecs: DataFrame, homes: DataFrame, centroids: np.ndarray, k: int, recall: float
) -> int:
    """Clusters that the products in `asked` must search to find the share `recall` of their exact neighbours."""
    queries = vecs.sparkSession.createDataFrame(asked, vecs.schema)
    found = nearest(queries, vecs, k, exclude_self=True).select("query_id", "id").join(homes, "id").toPandas()
    if found.empty:
        return 1
    places = np.argsort(np.argsort(-(_unit(asked["vector"]) @ centroids.T), axis=1), axis=1)
    rows = found["query_id"].map({id_: row for row, id_ in enumerate(asked["id"])})
    reached = np.sort(places[rows, found["home"]])
    return int(reached[math.ceil(recall * len(reached)) - 1]) + 1


def run_approximate_related_products(spark: SparkSession, root: str) -> DataFrame:
    return approximate_related_products(read_table(spark, root, "catalog_products"))


# Reference SQL (DuckDB dialect): exact neighbours in double precision.

_USABLE = """
  SELECT id, product_name, description, product_description_vector::DOUBLE[] AS v FROM catalog_products
  WHERE product_description_vector IS NOT NULL AND len(product_description_vector) = 1536
    AND NOT list_bool_or(list_transform(product_description_vector, lambda x: x IS NULL))
    AND list_bool_or(list_transform(product_description_vector, lambda x: x <> 0))
"""

_DIST = "1 - list_dot_product(a.v, b.v) / (sqrt(list_dot_product(a.v, a.v)) * sqrt(list_dot_product(b.v, b.v)))"

RELATED_PRODUCTS_SQL = f"""
WITH u AS ({_USABLE}),
d AS (SELECT a.id, b.id AS related_id, {_DIST} AS distance FROM u a JOIN u b ON a.id <> b.id)
SELECT id, rank, related_id, distance FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY distance, related_id)::INT AS rank FROM d
) WHERE rank <= 10
"""

VECTOR_SEARCH_SQL = f"""
WITH u AS ({_USABLE}),
q AS (SELECT id AS query_id, v FROM u WHERE id % 7 = 1),
d AS (SELECT q.query_id, b.id, b.product_name, b.description,
             1 - list_dot_product(q.v, b.v) / (sqrt(list_dot_product(q.v, q.v)) * sqrt(list_dot_product(b.v, b.v))) AS distance
      FROM q JOIN u b ON TRUE)
SELECT query_id, rank, id, product_name, description, distance FROM (
  SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY distance, id)::INT AS rank FROM d
) WHERE rank <= 10
"""
