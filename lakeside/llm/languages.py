"""The language of a text: the one whose words help most to compress it."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeside.llm.joins import small_side
from lakeside.session import cut_lineage, read_table

_OTHERS = re.compile(r"[\W\d_]+")


def letters(text: str) -> str:
    """The words of a text in lower case, without digits and signs, between single spaces."""
    return _OTHERS.sub(" ", text.lower()).strip()


def language_dictionaries(docs: DataFrame, texts: int = 4000, size: int = 32 << 10) -> dict[str, bytes]:
    """A dictionary of `size` bytes for each `lang` of `docs(text, lang)`: its most common words, the commonest last.

    Words count once per text, so passages that a text repeats don't fill a
    dictionary. About `texts` texts per language are read, chosen by a hash of
    the text, or all if there are fewer. Rows without a text or language teach
    nothing.
    """

    def distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
                words = sorted(set(letters(text.as_py()).split()))
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(words), pa.string()), pa.array(words, pa.string())], ["lang", "word"])

    known = docs.where("text IS NOT NULL AND lang IS NOT NULL").select("lang", "text")
    sizes = cut_lineage(known.groupBy("lang").count())
    share = F.lit(texts) / F.col("count") * 2**32
    chosen = known.join(small_side(sizes), "lang").where(F.pmod(F.xxhash64("text"), F.lit(2**32)) < share).select("lang", "text")
    ranked = (
        chosen.mapInArrow(distinct_words, "lang string, word string")
        .groupBy("lang", "word")
        .count()
        .selectExpr(
            "lang",
            "word",
            "sum(octet_length(word) + 1) OVER (PARTITION BY lang ORDER BY count DESC, word ROWS UNBOUNDED PRECEDING) AS used",
        )
        .where(F.col("used") <= size)
    )
    words: dict[str, list[str]] = {r["lang"]: [] for r in sizes.select("lang").collect()}
    for row in ranked.orderBy("lang", F.desc("used")).collect():
        words[row["lang"]].append(row["word"])
    return {lang: f" {' '.join(found)} ".encode() for lang, found in sorted(words.items()) if found}


def identify_languages(
    docs: DataFrame, dictionaries: dict[str, bytes], level: int = 7, piece: int = 4096, least: float = 0.01
) -> DataFrame:
    """The language of each whole text of `docs(doc_id, text)`.

    A text is compressed with each dictionary as raw content, in pieces of
    `piece` bytes, so that a long text can't help itself instead; the smallest
    total names `lang_pred`, on ties the first language. `score` from 0 to 1
    weighs it against the others, a byte more halving a language's part. `sure`
    is false where the second best is less than `least` of the size behind, so
    callers can reject such rows. A text that is NULL or has no letter is `und`
    with score 0, and so are all if there are no dictionaries.
    """

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        langs = list(dictionaries)
        encoders = []
        for lang in langs:
            content = zstandard.ZstdCompressionDict(dictionaries[lang], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            content.precompute_compress(level)
            encoders.append(zstandard.ZstdCompressor(level=level, dict_data=content, write_content_size=False, write_dict_id=False))

        def judge(text: str | None) -> tuple[str, float, bool]:
            said = letters(text or "")
            if not encoders or not any(map(str.isalpha, said)):
                return "und", 0.0, False
            raw = said.encode()
            pieces = [raw[at : at + piece] for at in range(0, len(raw), piece)]
            sizes = np.array([sum(len(x.compress(part)) for part in pieces) for x in encoders])
            best, *others = np.sort(sizes)
            return langs[sizes.argmin()], float(1 / np.exp2(best - sizes).sum()), not others or bool(others[0] - best >= least * best)

        for batch in batches:
            found = list(zip(*(judge(text.as_py()) for text in batch.column("text")))) or [(), (), ()]
            columns = [pa.array(x, t) for x, t in zip(found, (pa.string(), pa.float64(), pa.bool_()))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "lang_pred", "score", "sure"])

    return docs.select("doc_id", "text").mapInArrow(identify, "doc_id bigint, lang_pred string, score double, sure boolean")


def run_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of all `documents`, learnt outside a held-out quarter of the ids."""
    docs = read_table(spark, root, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    found = identify_languages(docs, language_dictionaries(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "sure")
