"""Near-duplicate documents by MinHash bands, odd sketches and confirmed shingle overlap."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeside.llm.components import connected_components
from lakeside.llm.grouped import groups
from lakeside.llm.hashing import mixed, shingle_set
from lakeside.session import cut_lineage, read_table

#: Bands and samples per band: a pair at a similarity of 0.85 shares no band once in 100,000 pairs.
BANDS, ROWS = 20, 5
#: Bits of a parity bitmap.
PARITY_BITS = 512
#: Documents of one bucket that a task compares with each other; larger buckets are dealt out as pairs of blocks.
BLOCK = 512

_SAMPLES = BANDS * ROWS
_SEEDS = np.random.default_rng(3).integers(0, 2**64, (2, _SAMPLES), dtype=np.uint64)
_SEEDS[0] |= np.uint64(1)


def near_duplicate_components(docs: DataFrame, percent: int = 85, width: int = 5) -> DataFrame:
    """Group documents whose sets of word shingles overlap by at least `percent` of their union.

    Takes `doc_id` and `text`; returns `doc_id`, `n_shingles`, `component_id`
    (smallest id reachable over links) and `kept` (the document is that one),
    a row for each given row. Other columns are not looked at.

    1. One pass makes the shingle set of every text, its MinHash samples, the
       band keys, and an odd sketch: the samples folded into a parity bitmap.
       Equal sets become one class, named by its smallest id, before anything
       is compared.
    2. Classes that share a band key are candidates. Buckets that several
       bands form alike count once. The population count of two XORed bitmaps
       estimates how many samples differ, and drops pairs far below the limit.
    3. What is left is confirmed on full shingle sets. A task returns links
       that connect what it found connected, never all pairs of a bucket.
    4. Links make components.

    Texts without words are linked with nothing. Rows with one id count as one
    document; NULL ids are linked with nothing and kept.
    """
    sketched = cut_lineage(
        docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
            lambda batches: _sketches(batches, width),
            "doc_id bigint, n_shingles bigint, set_id binary, bands array<bigint>, parity binary",
        )
    )
    known = sketched.where("doc_id IS NOT NULL AND n_shingles > 0")
    classes = cut_lineage(
        known.groupBy("set_id").agg(
            F.min("doc_id").alias("head"),
            F.first("n_shingles").alias("n"),
            F.first("bands").alias("bands"),
            F.first("parity").alias("parity"),
        )
    )
    copies = known.join(classes.select("set_id", "head"), "set_id").select(F.col("doc_id").alias("a"), F.col("head").alias("b"))
    links = _near_links(docs, classes, percent, width).union(copies.where("a != b"))
    found = connected_components(links)
    component = F.coalesce("component", "doc_id")
    return sketched.join(found, F.col("doc_id") == F.col("id"), "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"),
    )


def _near_links(docs: DataFrame, classes: DataFrame, percent: int, width: int) -> DataFrame:
    members = classes.select(F.explode("bands").alias("bucket"), "set_id")
    buckets = (
        members.groupBy("bucket")
        .agg(F.count("*").alias("members"), F.bit_xor(F.xxhash64("set_id")).alias("x"), F.sum(F.crc32("set_id")).alias("s"))
        .where("members > 1")
        .groupBy("members", "x", "s")
        .agg(F.min("bucket").alias("bucket"))
    )
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("set_id", F.lit(1)), blocks).cast("int")
    dealt = members.join(buckets.select("bucket", "members"), "bucket").select(
        "set_id",
        F.explode(
            F.transform(
                F.sequence(F.lit(0), blocks - 1), lambda k: F.xxhash64("bucket", F.least(own, k), F.greatest(own, k))
            )
        ).alias("bucket"),
    )
    likely = (
        dealt.join(classes.select("set_id", "head", "n", "parity"), "set_id")
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(lambda batches: _likely(batches, percent), "bucket bigint, head bigint, set_id binary")
    )
    wanted = likely.groupBy("head", "set_id").agg(F.collect_list("bucket").alias("buckets"))
    return (
        docs.select("doc_id", F.col("text").cast("binary").alias("text"))
        .join(wanted, F.col("doc_id") == F.col("head"))
        .select("text", "head", "set_id", "buckets")
        .mapInArrow(lambda batches: _sets(batches, width), "bucket bigint, head bigint, shingles binary")
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(lambda batches: _confirmed(batches, percent), "a bigint, b bigint")
    )


def _set_id(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def _sketches(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    order = np.arange(1, BANDS + 1, dtype=np.uint64)
    salt = mixed(np.arange(_SAMPLES, dtype=np.uint64))
    for batch in batches:
        rows = []
        for text in batch.column("text"):
            shingles = shingle_set(text.as_py() or b"", width)
            if not len(shingles):
                rows.append((0, None, None, None))
                continue
            least = np.full(_SAMPLES, 2**64 - 1, np.uint64)
            for k in range(0, len(shingles), 2048):
                np.minimum(least, (shingles[k : k + 2048, None] * _SEEDS[0] + _SEEDS[1]).min(0), out=least)
            bands = order.copy()
            for column in least.reshape(BANDS, ROWS).T:
                bands = mixed(bands) + column
            bits = np.bincount((mixed(least ^ salt) % np.uint64(PARITY_BITS)).astype(np.int64), minlength=PARITY_BITS) & 1
            rows.append((len(shingles), _set_id(shingles), mixed(bands).view(np.int64), np.packbits(bits.astype(bool)).tobytes()))
        n, ids, bands, parity = zip(*rows) if rows else ((), (), (), ())
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array(n, pa.int64()),
                pa.array(ids, pa.binary()),
                pa.array(bands, pa.list_(pa.int64())),
                pa.array(parity, pa.binary()),
            ],
            ["doc_id", "n_shingles", "set_id", "bands", "parity"],
        )


def parity_limit(percent: int) -> int:
    """Most differing bits that a pair at the limit is let pass with: five deviations above the mean."""
    apart = 1 - percent / 100
    samples = _SAMPLES * apart + 5 * np.sqrt(_SAMPLES * apart * (1 - apart))
    return int(np.ceil(PARITY_BITS / 2 * (1 - (1 - 2 / PARITY_BITS) ** (2 * samples)))) + 4


def _likely(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Members of a bucket that have a partner there by size and parity bitmap."""
    limit = parity_limit(percent)
    for table in groups(batches, "bucket"):
        sizes = table.column("n").to_numpy()
        parity = np.frombuffer(b"".join(table.column("parity").to_pylist()), np.uint64).reshape(len(sizes), -1)
        stays = np.zeros(len(sizes), bool)
        for k in range(len(sizes) - 1):
            near = _close(sizes, parity, k, percent, limit)
            if near.any():
                stays[k] = True
                stays[k + 1 :] |= near
        if stays.any():
            yield from table.select(["bucket", "head", "set_id"]).filter(pa.array(stays)).to_batches()


def _close(sizes: np.ndarray, parity: np.ndarray, k: int, percent: int, limit: int) -> np.ndarray:
    """Which rows after row `k` may be linked with it."""
    rest = sizes[k + 1 :]
    fits = 100 * np.minimum(rest, sizes[k]) >= percent * np.maximum(rest, sizes[k])
    return fits & (np.bitwise_count(parity[k + 1 :] ^ parity[k]).sum(1) <= limit)


def _sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """The shingle set of each text, once for each bucket that asked for it."""
    for batch in batches:
        for text, head, set_id, buckets in zip(*(batch.column(c) for c in ("text", "head", "set_id", "buckets"))):
            shingles = shingle_set(text.as_py() or b"", width)
            if len(shingles) and _set_id(shingles) == set_id.as_py():  # else another text with the same id
                asked = buckets.as_py()
                for k in range(0, len(asked), BANDS):
                    part = asked[k : k + BANDS]
                    yield pa.RecordBatch.from_pydict(
                        {
                            "bucket": pa.array(part, pa.int64()),
                            "head": pa.array([head.as_py()] * len(part), pa.int64()),
                            "shingles": pa.array([shingles.tobytes()] * len(part), pa.binary()),
                        }
                    )


def _confirmed(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for table in groups(batches, "bucket"):
        heads = table.column("head").to_numpy()
        links = spanning_links([np.frombuffer(x.as_buffer(), np.uint64) for x in table.column("shingles")], percent)
        if links:
            a, b = np.array(links).T
            yield pa.RecordBatch.from_arrays([pa.array(heads[a]), pa.array(heads[b])], ["a", "b"])


def spanning_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between `sets` that connect all that their overlaps connect, at most one less than there are sets."""
    sizes = np.array([len(x) for x in sets])
    starts = np.cumsum(sizes) - sizes
    words, places = np.unique(np.concatenate(sets), return_inverse=True)
    part = np.arange(len(sets))
    links = []
    for k in range(len(sets) - 1):
        open_ = np.flatnonzero(part[k + 1 :] != part[k])
        if not len(open_):
            continue
        marked = np.zeros(len(words), np.int64)
        marked[places[starts[k] : starts[k] + sizes[k]]] = 1
        shared = np.add.reduceat(marked[places[starts[k + 1] :]], starts[k + 1 :] - starts[k + 1])
        for other in np.flatnonzero(100 * shared >= percent * (sizes[k] + sizes[k + 1 :] - shared)) + k + 1:
            if part[other] != part[k]:
                part[part == part[other]] = part[k]
                links.append((k, int(other)))
    return links


def run_near_duplicate_components(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups over all of `documents`, at an overlap of 85 percent."""
    return near_duplicate_components(read_table(spark, root, "documents"))
