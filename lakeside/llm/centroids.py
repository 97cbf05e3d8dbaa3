"""Lloyd's clustering with the dimensions of vectors and centroids dealt out to different tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD, TaskContext
from pyspark.broadcast import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeside.session import cut_lineage, read_table

_ROWS = 8192
_LARGEST = 1 << 27


def scaled_components(vector: Column, scale: int = 1024) -> Column:
    """Each component times `scale`, rounded down to a whole number."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def _blocks(vectors: DataFrame, dims: int, width: int) -> DataFrame:
    """Blocks of up to 8192 vectors, a row for each slice of `width` dimensions; the first one carries the ids."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for start in range(0, len(batch), _ROWS):
                part = batch.slice(start, _ROWS)
                x = part.column("v").flatten().to_numpy().reshape(-1, dims).astype(np.int32)
                slices = [x[:, at : at + width].tobytes() for at in range(0, dims, width)]
                ids = [part.column("vec_id").to_pylist()] + [None] * (len(slices) - 1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block] * len(slices)), pa.array(range(len(slices))), pa.array(ids, pa.list_(pa.int64())), pa.array(slices)],
                    ["block", "slice", "ids", "x"],
                )
                block += 1

    return cut_lineage(vectors.select("vec_id", "v").mapInArrow(cut, "block bigint, slice bigint, ids array<bigint>, x binary"))


def _nearest(slices: RDD, centroids: list[Broadcast]) -> RDD:
    """The nearest centroid and its squared distance for the vectors of each block."""

    def partial(row: tuple) -> tuple:
        (at, block), x = row
        return block, np.stack([((x - c) ** 2).sum(1) for c in centroids[at].value])

    def least(distances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return distances.argmin(0), distances.min(0)

    return slices.map(partial).reduceByKey(np.add).mapValues(least)


def _moved(slices: RDD, nearest: RDD, centroids: list[Broadcast]) -> list[np.ndarray]:
    """The slices of the centroids, each moved to the mean of its vectors, rounded down; those without vectors stay."""
    n_slices, parts = len(centroids), slices.getNumPartitions()

    def sums(row: tuple) -> tuple:
        (at, _), (x, cluster) = row
        total = np.zeros((len(centroids[at].value), x.shape[1] + 1), np.int64)
        np.add.at(total, cluster, np.column_stack([x, np.ones(len(x), np.int64)]))
        return at, total

    def move(row: tuple) -> tuple:
        at, total = row
        return at, np.where(total[:, -1:] > 0, total[:, :-1] // np.maximum(total[:, -1:], 1), centroids[at].value)

    clusters = nearest.flatMap(lambda row: [((at, row[0]), row[1][0].astype(np.int32)) for at in range(n_slices)])
    moved = slices.join(clusters.partitionBy(parts), parts).map(sums).reduceByKey(np.add, n_slices).map(move).collectAsMap()
    return [moved[at] for at in range(n_slices)]


def cluster_vectors(
    vectors: DataFrame, dims: int = 64, clusters: int = 8, rounds: int = 10, scale: int = 1024, seed: int = 3, width: int = 32
) -> DataFrame:
    """The cluster of each vector of `vectors(vec_id, embedding)` after `rounds` rounds.

    Components are taken as whole numbers, `scale` times their value rounded
    down, so sums don't depend on their order and reruns agree. Vectors with
    another length than `dims` or a component that is NULL, not finite, or of
    2**27 or more after scaling are left out. The first centroids are the vectors
    whose ids have the smallest SHA-256 with `seed`. The nearest centroid is
    that of the smallest squared distance, on ties the first.

    Vectors are cut into slices of `width` dimensions. A task adds up exact
    distances within one slice and needs only that slice of the centroids; the
    parts of a distance are added in a shuffle. So neither long vectors nor
    many clusters have to fit a task as a whole. Only the centroids, `clusters`
    times `dims` numbers, pass through the driver.

    Returns `vec_id`, `cluster`, `distance` (squared), `cluster_inertia` and
    `inertia` (distances summed over the cluster and over all, NULL beyond 64
    bits) and `centroid`. Repeated ids are separate vectors.
    """
    spark = vectors.sparkSession
    sc = spark.sparkContext
    whole = (
        vectors.where(F.size("embedding") == dims)
        .where(F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double") * scale) < _LARGEST, F.lit(False))))
        .select("vec_id", scaled_components(F.col("embedding"), scale).alias("v"))
    )
    rank = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = np.array([r["v"] for r in whole.orderBy(rank, "v").limit(clusters).collect()], np.int64).reshape(-1, dims)
    blocks = _blocks(whole, dims, width)
    if not len(first):
        return spark.createDataFrame(
            [], "vec_id bigint, cluster int, distance bigint, cluster_inertia bigint, inertia bigint, centroid array<bigint>"
        )
    n_slices = -(-dims // width)

    def unpacked(row: tuple) -> tuple:
        (at, block), x = row
        return (at, block), np.frombuffer(x, np.int32).reshape(-1, min(width, dims - at * width)).astype(np.int64)

    stored = blocks.select("block", "slice", "x").rdd.map(lambda r: ((r["slice"], r["block"]), r["x"]))
    slices = stored.partitionBy(max(stored.getNumPartitions(), n_slices)).map(unpacked, preservesPartitioning=True)
    centroids = [first[:, at * width : (at + 1) * width] for at in range(n_slices)]
    for _ in range(rounds):
        sent = [sc.broadcast(c) for c in centroids]
        centroids = _moved(slices, _nearest(slices, sent), sent)
    found = _nearest(slices, [sc.broadcast(c) for c in centroids]).map(lambda x: (x[0], x[1][0].tolist(), x[1][1].tolist()))
    found = cut_lineage(spark.createDataFrame(found, "block bigint, cluster array<int>, distance array<bigint>"))
    assigned = (
        blocks.where("slice = 0")
        .join(found, "block")
        .select(F.inline(F.arrays_zip(F.col("ids").alias("vec_id"), "cluster", "distance")))
        .toDF("vec_id", "cluster", "distance")
    )
    inertia = found.select(F.inline(F.arrays_zip("cluster", "distance"))).groupBy("cluster")
    inertia = inertia.agg(F.sum(F.col("distance").cast("decimal(20,0)")).alias("own"))
    inertia = {r["cluster"]: int(r["own"]) for r in inertia.collect()}
    fits = lambda x: x if x < 2**63 else None
    rows = [
        (k, fits(inertia[k]), fits(sum(inertia.values())), c.tolist()) for k, c in enumerate(np.hstack(centroids)) if k in inertia
    ]
    named = spark.createDataFrame(rows, "cluster int, cluster_inertia bigint, inertia bigint, centroid array<bigint>")
    return assigned.join(F.broadcast(named), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def run_vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Eight clusters of all `embeddings` of 64 components."""
    found = cluster_vectors(read_table(spark, root, "embeddings"))
    return found.withColumn("centroid_sha256", F.sha2(F.array_join("centroid", ","), 256)).drop("centroid")
