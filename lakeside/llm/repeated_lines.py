"""Lines that many documents share, kept in one document only."""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType

from lakeside.llm.text import lines
from lakeside.session import cut_lineage, read_table

_NO_ID = -(2**63)
_LINES = "h1 bigint, h2 bigint, doc bigint, text_key bigint, line int"


def repeated_line_bitmaps(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Which lines of which documents repeat elsewhere and are to go, as compressed bitmaps.

    A line's key is the line without white space at its ends, A-Z in lower
    case. Keys of at least `min_chars` code points that at least `min_docs`
    documents hold lose all their lines except in the largest `doc_id`.

    Returns `doc`, `text_key` and `dropped`: for each document that loses a
    line, packed bits (set: the line goes) under zlib. Line hashes are dealt
    out by ranges of (hash, document), so a line that a third of all documents
    hold spreads over many tasks. Each task streams its sorted rows, meets the
    largest document of a hash first, and reports counts of documents; texts
    never move. Rows with one id are one document, and so are those with a NULL
    id, which sorts lowest.
    """
    found = cut_lineage(
        docs.select(*_row_key(), F.col("text").cast("binary").alias("text")).mapInArrow(
            lambda batches: _hashed_lines(batches, min_chars), _LINES
        )
    )
    order = ["h1", "h2", F.desc("doc")]
    counted = (
        found.repartitionByRange(*order)
        .sortWithinPartitions(*order, "text_key", "line")
        .mapInArrow(lambda batches: _document_counts(batches, min_docs), "h1 bigint, h2 bigint, docs bigint, first_doc bigint")
        .groupBy("h1", "h2")
        .agg(F.sum("docs").alias("docs"), F.max("first_doc").alias("first_doc"))
        .where(F.col("docs") >= min_docs)
    )
    return (
        found.join(counted, ["h1", "h2"])
        .where("doc != first_doc")
        .groupBy("doc", "text_key")
        .agg(F.collect_set("line").alias("lines"))
        .select("doc", "text_key", _packed("lines").alias("dropped"))
    )


def drop_repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """`docs` without the lines that `repeated_line_bitmaps` names; all columns stay, none is added.

    Every row stays, with an empty text if all its lines go. A text that loses
    nothing is returned as it is, a NULL text as NULL.
    """
    marks = repeated_line_bitmaps(docs, min_chars, min_docs)
    return _with_marks(docs, marks, "_dropped").withColumn("text", _kept_text("text", "_dropped")).select(*docs.columns)


def _row_key() -> tuple[Column, Column]:
    return F.coalesce("doc_id", F.lit(_NO_ID)).alias("doc"), F.xxhash64("text").alias("text_key")


def _with_marks(docs: DataFrame, marks: DataFrame, name: str) -> DataFrame:
    marks = marks.select(F.col("doc").alias("_doc"), F.col("text_key").alias("_text_key"), F.col("dropped").alias(name))
    doc, text_key = _row_key()
    return docs.join(marks, (doc == F.col("_doc")) & (text_key == F.col("_text_key")), "left").drop("_doc", "_text_key")


def _hashed_lines(batches: Iterator[pa.RecordBatch], min_chars: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digests, rows, places = [], [], []
        for row, text in enumerate(batch.column("text")):
            for place, line in enumerate((text.as_py() or b"").split(b"\n")):
                line = line.strip(b" \t\n\r\x0b\x0c")
                if len(line) >= min_chars and len(line.decode("utf-8", "replace")) >= min_chars:
                    digests.append(hashlib.blake2b(line.lower(), digest_size=16).digest())
                    rows.append(row)
                    places.append(place)
        if rows:
            h1, h2 = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T.copy()
            owners = batch.select(["doc", "text_key"]).take(pa.array(rows))
            yield pa.RecordBatch.from_arrays(
                [pa.array(h1), pa.array(h2), *owners.columns, pa.array(places, pa.int32())],
                ["h1", "h2", "doc", "text_key", "line"],
            )


def _document_counts(batches: Iterator[pa.RecordBatch], min_docs: int) -> Iterator[pa.RecordBatch]:
    """Documents per hash from rows sorted by hash and falling document.

    A hash that reaches over the end of a batch is reported in parts, whose
    counts add up; others only where they reach `min_docs`.
    """
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        h1, h2, doc = (batch.column(c).to_numpy() for c in ("h1", "h2", "doc"))
        new_key = np.ones(len(doc), bool)
        new_key[1:] = (h1[1:] != h1[:-1]) | (h2[1:] != h2[:-1])
        new_doc = new_key.copy()
        new_doc[1:] |= doc[1:] != doc[:-1]
        new_doc[0] = last != (h1[0], h2[0], doc[0])
        last = (h1[-1], h2[-1], doc[-1])
        starts = np.flatnonzero(new_key)
        docs = np.add.reduceat(new_doc.astype(np.int64), starts)
        told = docs >= min_docs
        told[[0, -1]] = True
        at = starts[told]
        yield pa.RecordBatch.from_arrays(
            [pa.array(h1[at]), pa.array(h2[at]), pa.array(docs[told]), pa.array(doc[at])], ["h1", "h2", "docs", "first_doc"]
        )


@F.pandas_udf(BinaryType())
def _packed(places: pd.Series) -> pd.Series:
    def pack(lines: np.ndarray) -> bytes:
        bits = np.zeros(max(lines) + 1, bool)
        bits[lines] = True
        return zlib.compress(np.packbits(bits).tobytes())

    return places.map(pack)


def _gone(dropped: bytes) -> set[int]:
    return set(np.flatnonzero(np.unpackbits(np.frombuffer(zlib.decompress(dropped), np.uint8))).tolist())


@F.pandas_udf(StringType())
def _kept_text(texts: pd.Series, dropped: pd.Series) -> pd.Series:
    def keep(text: str | None, bits: bytes | None) -> str | None:
        if not text or not bits:
            return text
        gone = _gone(bits)
        return "\n".join(x for k, x in enumerate(text.split("\n")) if k not in gone)

    return pd.Series([keep(*x) for x in zip(texts, dropped)], dtype=object)


@F.pandas_udf(LongType())
def _n_dropped(dropped: pd.Series) -> pd.Series:
    return dropped.map(lambda bits: len(_gone(bits)) if bits else 0).astype("int64")


def run_repeated_line_digests(spark: SparkSession, root: str) -> DataFrame:
    """How many lines each of `documents` has and loses, and the digest of what is left."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return _with_marks(docs, repeated_line_bitmaps(docs), "dropped").select(
        "doc_id",
        F.size(lines(F.col("text"))).cast("bigint").alias("n_lines"),
        _n_dropped("dropped").alias("n_dropped"),
        F.sha2(F.coalesce(_kept_text("text", "dropped"), F.lit("")), 256).alias("kept_sha256"),
    )
