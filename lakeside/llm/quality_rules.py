"""Rules that reject poor documents, among them those that consist of lines all of a host repeats."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeside.llm.text import let, lines, shingles, words
from lakeside.session import cut_lineage, read_table


def repeated_words(text_words: Column, width: int = 5) -> Column:
    """Number of words that lie in a run of `width` words which the text holds twice or more."""

    def covered(runs: Column) -> Column:
        ordered = F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeated(s: Column) -> Column:
            again = lambda x, k: x["h"].eqNullSafe(F.get(s, k - 1)["h"]) | x["h"].eqNullSafe(F.get(s, k + 1)["h"])
            return F.sort_array(F.transform(F.filter(s, again), lambda x: x["i"]))

        def total(places: Column) -> Column:
            steps = F.transform(places, lambda p, k: F.least(F.lit(width), F.coalesce(F.get(places, k + 1) - p, F.lit(width))))
            return F.aggregate(steps, F.lit(0).cast("bigint"), lambda a, x: a + x)

        return F.when(F.size(F.array_distinct(runs)) == F.size(runs), F.lit(0).cast("bigint")).otherwise(
            let(let(ordered, repeated), total)
        )

    return let(shingles(text_words, width), covered)


def text_measures(text: Column) -> Column:
    """Counts over a whole text as a struct; all 0 for NULL."""
    text = F.coalesce(text, F.lit(""))
    with_words = F.filter(lines(text), lambda x: F.length(F.btrim(x, F.lit(" \t\n\r\x0b\x0c"))) > 0)
    return let(
        words(text),
        lambda w: F.struct(
            F.size(w).cast("bigint").alias("n_words"),
            F.length(F.array_join(w, "")).cast("bigint").alias("word_chars"),
            F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
            let(with_words, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines"),
            repeated_words(w).alias("n_repeat_words"),
        ),
    )


def held_lines(text: Column, ends: int = 5) -> Column:
    """The lines of a text that hold a word: where they stand, their length, and hashes of the line and its ends.

    Lines are compared without white space at the ends and in lower case.
    `head` and `tail` stand for the first and last `ends` words, so a line that
    differs from another in one word still shares one of them.
    """
    trimmed = F.transform(lines(text), lambda x, at: F.struct(at.alias("at"), F.btrim(x, F.lit(" \t\n\r\x0b\x0c")).alias("said")))

    def measured(line: Column) -> Column:
        return let(
            words(F.lower(line["said"])),
            lambda w: F.struct(
                line["at"].alias("at"),
                F.length(line["said"]).alias("chars"),
                F.size(w).alias("words"),
                F.array(
                    F.xxhash64(F.lower(line["said"])),
                    F.xxhash64(F.lit("head"), F.slice(w, 1, ends)),
                    F.xxhash64(F.lit("tail"), F.slice(w, F.greatest(F.size(w) - ends + 1, F.lit(1)), ends)),
                ).alias("keys"),
            ),
        )

    return F.transform(F.filter(trimmed, lambda x: x["said"] != ""), measured)


def judge_documents(
    docs: DataFrame,
    host: str = "source",
    min_words: int = 10,
    max_repeated: int = 20,
    max_docs: int = 20,
    max_shared: float = 0.8,
) -> DataFrame:
    """Measures and a verdict for each row of `docs(doc_id, text, <host>)`.

    Returns `doc_id`, `text_key` (hash of the text), the counts of
    `text_measures`, `base_failed`, `kept` and `boilerplate`, the numbers of the
    lines that are boilerplate of the host, from 0. A document fails with fewer
    than `min_words` words, or with more than `max_repeated` percent of its words
    in repeated runs of five. It is also rejected as depleted if more than
    `max_shared` of its characters are boilerplate.

    Boilerplate is a line that more than `max_docs` different pages of a host
    hold. A page is known by its own lines: those that neither as a whole nor in
    their first or last words are common on the host. It needs `min_words` words in
    them, and documents with the same first own line, by hash, are one page. So
    copies of one text don't make its lines boilerplate, edited ones included:
    choosing among them is left to deduplication.

    Hosts with most of the rows are no hot key, since counts are per host and
    line and are added up before the shuffle. NULL texts fail, NULL hosts are
    one host.
    """
    measured = cut_lineage(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            F.xxhash64("text").alias("text_key"),
            F.coalesce(F.xxhash64(host), F.lit(0)).alias("host"),
            text_measures(F.col("text")).alias("m"),
            held_lines(F.col("text")).alias("held"),
        )
    )
    common = (
        measured.select("host", F.explode(F.array_distinct(F.flatten("held.keys"))).alias("key"))
        .groupBy("host", "key")
        .count()
        .where(F.col("count") > max_docs)
        .select("host", "key")
    )
    each = measured.select("row", "host", F.inline("held")).select("*", F.col("keys")[0].alias("line"))
    known = cut_lineage(
        each.select("row", "host", "at", "chars", "words", "line", F.posexplode("keys").alias("part", "key"))
        .join(common, ["host", "key"])
        .groupBy("row", "host", "at", "chars", "words", "line")
        .agg((F.min("part") == 0).alias("whole"))
    )
    own = (
        each.select("row", "words", "line", F.lit(1).alias("own"))
        .union(known.select("row", -F.col("words"), "line", F.lit(-1)))
        .groupBy("row", "line")
        .agg(F.sum("words").alias("words"), F.sum("own").alias("own"))
        .where("own > 0")
        .groupBy("row")
        .agg(F.sum("words").alias("words"), F.min("line").alias("page"))
        .where(F.col("words") >= min_words)
    )
    shared = known.where("whole")
    boilerplate = (
        shared.select("row", "host", "line")
        .join(own.select("row", "page"), "row")
        .select("host", "line", "page")
        .distinct()
        .groupBy("host", "line")
        .count()
        .where(F.col("count") > max_docs)
        .select("host", "line")
    )
    removed = (
        shared.join(boilerplate, ["host", "line"])
        .groupBy("row")
        .agg(F.sum("chars").alias("removed"), F.sort_array(F.collect_list("at")).alias("boilerplate"))
    )
    chars = F.aggregate("held.chars", F.lit(0).cast("bigint"), lambda a, x: a + x)
    failed = (F.col("m.n_words") < min_words) | (100 * F.col("m.n_repeat_words") > max_repeated * F.col("m.n_words"))
    depleted = F.coalesce(F.col("removed") > chars * F.lit(max_shared), F.lit(False))
    return measured.join(removed, "row", "left").select(
        "doc_id",
        "text_key",
        "m.*",
        failed.alias("base_failed"),
        (~failed & ~depleted).alias("kept"),
        F.coalesce("boilerplate", F.array().cast("array<int>")).alias("boilerplate"),
    )


def remove_boilerplate(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The documents that `judge_documents` keeps, without the boilerplate lines it names; all columns stay."""
    judged = verdicts.where("kept").groupBy(F.col("doc_id").alias("_doc"), F.col("text_key").alias("_key"))
    judged = judged.agg(F.first("boilerplate").alias("_gone"))
    same = F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.xxhash64("text") == F.col("_key"))
    left = F.array_except(F.sequence(F.lit(0), F.size(lines(F.col("text"))) - 1), F.col("_gone"))
    kept = let(lines(F.col("text")), lambda x: F.array_join(F.transform(left, lambda at: F.get(x, at)), "\n"))
    text = F.when(F.size("_gone") == 0, F.col("text")).otherwise(kept)
    return docs.join(judged, same).withColumn("text", text).select(*docs.columns)


def run_quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdicts for all `documents`."""
    return judge_documents(read_table(spark, root, "documents")).drop("text_key", "boilerplate")
