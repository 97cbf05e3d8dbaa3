"""A classifier of document quality: boosted trees over statistics of the text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeside.llm.hashing import shingle_set, word_hashes
from lakeside.llm.trees import Boosted, boost, probability
from lakeside.session import cut_lineage, read_table

_KINDS = np.zeros(256, np.int64)
for _kind, _chars in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:'\"()-", b"!?", b"|", b"#*$%&<>@=_~^/\\{}[]+`"), 1):
    _KINDS[list(_chars)] = _kind
_KINDS[128:] = 1 + _KINDS.max()

STATISTICS = (
    "log_words", "word_bytes", "lower", "upper", "digits", "stops", "calls", "bars", "symbols", "other_bytes",
    "follows_itself", "distinct_words", "distinct_shingles", "repeated_lines", "words_per_line", "words_per_stop",
)


def text_statistics(text: bytes) -> list[float]:
    """The numbers named in `STATISTICS` for a whole UTF-8 text; shares are 0 for a text without words."""
    raw = np.frombuffer(text, np.uint8)
    kinds = np.bincount(_KINDS[raw], minlength=9)[1:] / max(1, len(raw))
    words = word_hashes(text)
    n = max(1, len(words))
    lines = [x for x in text.split(b"\n") if x.strip()]
    stops = text.count(b".")
    return [
        np.log1p(len(words)),
        len(raw) / n,
        *kinds,
        np.count_nonzero(words[1:] == words[:-1]) / n,
        np.log1p(len(np.unique(words))) / np.log1p(n),
        len(shingle_set(text)) / max(1, len(words) - 4),
        1 - len(set(lines)) / max(1, len(lines)),
        np.log1p(n / max(1, len(lines))),
        np.log1p(n / max(1, stops)),
    ]


def with_statistics(docs: DataFrame) -> DataFrame:
    """`doc_id` and `x`, the statistics of the whole text, for each row; a NULL text counts as empty."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = [text_statistics(text.as_py() or b"") for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(x, pa.list_(pa.float64()))], ["doc_id", "x"])

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(measure, "doc_id bigint, x array<double>")


def fit_quality(measured: DataFrame, labels: DataFrame, most: int = 20_000) -> Boosted:
    """Trees fitted on all labelled documents, or about `most` if there are more, chosen by a hash of their id.

    `labels(doc_id, quality)` may repeat an id; the smallest label counts.
    Without labels of both kinds every text gets the same score.
    """
    labels = labels.where("quality IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    share = min(1.0, most / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(2**40)) < share * 2**40)
    rows = measured.join(chosen, "doc_id").select("x", "quality").toPandas()
    rows = rows.sort_values(["quality", "x"], key=lambda c: c.map(str), ignore_index=True)
    x = np.array(rows["x"].tolist(), float).reshape(-1, len(STATISTICS))
    return boost(x, rows["quality"].to_numpy(float))


def score_quality(measured: DataFrame, model: Boosted) -> DataFrame:
    """`doc_id` and `score` from 0 to 1: how likely the quality label 1 is."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column("x").flatten().to_numpy().reshape(-1, len(STATISTICS))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(probability(model, x))], ["doc_id", "score"])

    return measured.mapInArrow(score, "doc_id bigint, score double")


def _held_out(doc_id: Column) -> Column:
    """A quarter of the ids, never learnt from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def run_quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality scores of all `documents`, learnt from `labels` outside the held-out quarter."""
    measured = cut_lineage(with_statistics(read_table(spark, root, "documents")))
    labels = read_table(spark, root, "labels").where(~_held_out(F.col("doc_id")))
    scored = score_quality(measured, fit_quality(measured, labels))
    return scored.select(
        "doc_id", _held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )
