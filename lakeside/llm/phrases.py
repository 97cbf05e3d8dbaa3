"""Phrases of two to four words that occur more often than their parts would suggest, for each language."""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeside.llm.hashing import mixed
from lakeside.session import cut_lineage, read_table

#: A-Z count as a-z, a tab as a space, and all characters that end a piece of text as a full stop.
_LETTERS = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz .........")
_SLICE = 8 << 20
_CHUNK = 1 << 16

#: How often each phrase of one to four words occurs: sums of the counted windows over ever shorter beginnings.
PHRASE_COUNTS_SQL = """
SELECT lang, concat_ws(' ', w1, w2, w3, w4) AS phrase, size(words) AS size, f, words
FROM (
    SELECT lang, w1, w2, w3, w4, sum(n) AS f, grouping_id() AS rolled,
        filter(array(w1, w2, w3, w4), x -> x IS NOT NULL) AS words
    FROM {windows}
    GROUP BY lang, ROLLUP (w1, w2, w3, w4)
    HAVING sum(n) >= {least} OR grouping_id() = 15
)
WHERE size(words) = 4 - bit_count(rolled)
"""

#: Each phrase of two words or more with its weakest cut, unless a longer one holds it nearly as often.
PHRASE_SCORES_SQL = """
WITH cuts AS (
    SELECT lang, phrase, words, f AS a, k,
        array_join(slice(words, 1, k), ' ') AS head, array_join(slice(words, k + 1, 4), ' ') AS rest
    FROM {counts} LATERAL VIEW explode(sequence(1, size - 1)) AS k
    WHERE size > 1
),
scored AS (
    SELECT c.lang, c.phrase, c.a,
        min(struct(CAST(CAST(2000000 AS DECIMAL(18, 0)) * c.a div (l.f + r.f) AS BIGINT) AS score, c.k, l.f AS l, r.f AS r)) AS cut
    FROM cuts c
    JOIN {counts} l ON l.lang = c.lang AND l.phrase = c.head
    JOIN {counts} r ON r.lang = c.lang AND r.phrase = c.rest
    GROUP BY c.lang, c.phrase, c.a
),
longer AS (
    SELECT lang, array_join(slice(words, at, width), ' ') AS phrase, max(f) AS f
    FROM {counts}
        LATERAL VIEW explode(sequence(2, size - 1)) AS width
        LATERAL VIEW explode(sequence(1, size - width + 1)) AS at
    WHERE size > 2
    GROUP BY 1, 2
)
SELECT s.lang, s.phrase, s.a, s.cut.l, s.cut.r, s.cut.score
FROM scored s LEFT JOIN longer USING (lang, phrase)
WHERE longer.f IS NULL OR CAST(100 AS DECIMAL(18, 0)) * longer.f < CAST({percent} AS DECIMAL(18, 0)) * s.a
"""


def _tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, np.ndarray, pa.Array]]:
    """Per language and slice of text: its words as numbers, -1 where a piece ends, and the numbered words."""
    for batch in batches:
        for lang in batch.column("lang").unique().to_pylist():
            texts = batch.column("text").filter(pc.equal(batch.column("lang"), lang))
            part = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False)) // _SLICE
            for start, end in zip(*(np.searchsorted(part, np.unique(part), side) for side in ("left", "right"))):
                joined = b".".join(texts[start:end].to_pylist()).translate(_LETTERS).replace(b".", b" . ") + b" ."
                words = pc.ascii_split_whitespace(pa.array([joined.decode("utf-8", "replace")])).flatten()
                words = words.filter(pc.not_equal(words, "")).dictionary_encode()
                numbers = words.indices.to_numpy().astype(np.int32)
                numbers[numbers == pc.index(words.dictionary, ".").as_py()] = -1
                yield lang, numbers, words.dictionary


def _run_slots(lang: str, numbers: np.ndarray, dictionary: pa.Array, width: int, slots: int) -> np.ndarray:
    """For each word, the slot of the run of `width` words that it starts; -1 where the piece ends before."""
    seed = zlib.crc32(lang.encode())
    codes = np.array([zlib.crc32(w.encode(), seed) for w in dictionary.to_pylist()], np.uint64)[numbers]
    hashes, whole = codes, numbers >= 0
    for k in range(1, width):
        hashes = mixed(hashes + np.uint64(k)) + np.append(codes[k:], codes[:k])
        whole = whole & np.append(numbers[k:] >= 0, [False] * k)[: len(numbers)]
    return np.where(whole, (mixed(hashes) % np.uint64(slots)).astype(np.int64), -1)


def _frequent_runs(tokens: tuple, filters: list[np.ndarray], slots: int) -> list[np.ndarray]:
    """For runs of two words, three and so on: where one starts that may be frequent, by its slot and its parts."""
    found = []
    for width, bits in enumerate(filters, 2):
        slot = _run_slots(*tokens, width, slots)
        may_be = (slot >= 0) & (bits[slot >> 3] >> (7 - (slot & 7)) & 1).astype(bool)
        found.append(may_be & _both_parts(found[-1]) if found else may_be)
    return found


def _both_parts(starts: np.ndarray) -> np.ndarray:
    return starts & np.append(starts[1:], False)


def frequent_run_slots(texts: DataFrame, least: int, slots: int, shorter: list[Broadcast]) -> np.ndarray:
    """Packed bits of the slots that at least `least` runs of words of `texts(lang, text)` fall into.

    Runs are two words long, or one more than those of the last of the
    `shorter` filters, which leave out runs with a rare part. They are dealt to
    `slots` counters by a hash. A counter is never below the count of any of its
    runs, so a run whose bit is not set occurs less than `least` times. Counters
    stop at `least`, so tasks send a byte each, and the result has the same size
    for every corpus.
    """
    small = np.uint8 if least < 128 else np.int64

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(slots, small)
        for tokens in _tokens(batches):
            slot = _run_slots(*tokens, len(shorter) + 2, slots)
            known = _frequent_runs(tokens, [x.value for x in shorter], slots)
            slot = slot[(slot >= 0) & _both_parts(known[-1])] if known else slot[slot >= 0]
            slot, n = np.unique(slot, return_counts=True)
            counts[slot] = np.minimum(counts[slot] + n, least)
        for chunk, part in enumerate(counts.reshape(-1, _CHUNK)):
            if part.any():
                yield pa.RecordBatch.from_arrays([pa.array([chunk]), pa.array([zlib.compress(part.tobytes(), 1)])], ["chunk", "counts"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_CHUNK, np.int64)
        for batch in batches:
            chunk = batch.column("chunk")[:1]
            for part in batch.column("counts").to_pylist():
                counts += np.frombuffer(zlib.decompress(part), small)
        yield pa.RecordBatch.from_arrays([chunk, pa.array([np.packbits(counts >= least).tobytes()])], ["chunk", "bits"])

    counted = texts.mapInArrow(count, "chunk bigint, counts binary").groupBy("chunk")
    bits = np.zeros((slots // _CHUNK, _CHUNK // 8), np.uint8)
    for chunk, packed in counted.applyInArrow(merge, "chunk bigint, bits binary").collect():
        bits[chunk] = np.frombuffer(packed, np.uint8)
    return bits.ravel()


def count_windows(texts: DataFrame, least: int, slots: int = 1 << 26) -> DataFrame:
    """How often each window of four words occurs in `texts(lang, text)`: `lang`, `w1` to `w4`, `n`.

    Every word starts one window. It is padded with NULL after the end of the
    piece of text, and before a word that ends two or three words which occur
    less than `least` times, since no longer phrase can reach `least` there. Rows
    with equal windows may repeat: their counts add up.
    """
    spark = texts.sparkSession
    filters: list[Broadcast] = []
    for _ in range(2):
        filters.append(spark.sparkContext.broadcast(frequent_run_slots(texts, least, slots, filters)))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens in _tokens(batches):
            lang, numbers, dictionary = tokens
            pairs, triples = _frequent_runs(tokens, [x.value for x in filters], slots)
            columns = [numbers]
            for k, inside in enumerate((pairs, triples, _both_parts(triples)), 1):
                columns.append(np.where(inside, np.append(numbers[k:], numbers[:k]), -1))
            table = pa.table([c[numbers >= 0] for c in columns], ["w1", "w2", "w3", "w4"])
            counted = table.group_by(table.column_names, use_threads=False).aggregate([([], "count_all")]).combine_chunks()
            for part in counted.to_batches():
                words = [dictionary.take(pc.if_else(pc.less(c, 0), None, c)) for c in part.columns[:4]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(part)), *words, part.column("count_all")], ["lang", "w1", "w2", "w3", "w4", "n"]
                )

    return texts.mapInArrow(windows, "lang string, w1 string, w2 string, w3 string, w4 string, n bigint")


def collocations(docs: DataFrame, least: int = 30, percent: int = 80, top: int = 2000) -> DataFrame:
    """The `top` phrases of each language in `docs(text, lang)`, best first.

    Texts are taken in lower case (A-Z) and split into pieces at `.,;:!?` and
    line ends; words are what spaces and tabs separate. Phrases of two to four
    words that occur `least` times within pieces count. A phrase `a` cut into
    two parts `l` and `r` scores floor(2000000 * a / (l + r)); its lowest cut
    counts, the earliest on ties. Phrases with at least `percent` percent of
    their occurrences inside one longer phrase are left out.

    Returns `lang`, `rank`, `phrase`, the counts `a`, `l` and `r`, `n` (all
    words of the language) and `score`. Only windows of the longest phrases are
    counted; sums over their beginnings give all shorter ones. NULL texts have
    no words; a NULL language is `und`.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text")).where("text IS NOT NULL")
    windows = count_windows(texts, least)
    counted = cut_lineage(spark.sql(PHRASE_COUNTS_SQL, windows=windows, least=least))
    phrases = counted.where("size > 0")
    scored = spark.sql(PHRASE_SCORES_SQL, counts=phrases, percent=percent)
    order = "ORDER BY score DESC, a DESC, phrase"
    best = scored.withColumn("part", F.expr("pmod(hash(phrase), 64)"))
    best = best.withColumn("rank", F.expr(f"row_number() OVER (PARTITION BY lang, part {order})")).where(F.col("rank") <= top)
    best = best.withColumn("rank", F.expr(f"CAST(row_number() OVER (PARTITION BY lang {order}) AS BIGINT)"))
    totals = counted.where("size = 0").select("lang", F.col("f").alias("n"))
    return best.where(F.col("rank") <= top).join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def run_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 best phrases of each language of `documents`."""
    return collocations(read_table(spark, root, "documents"))
