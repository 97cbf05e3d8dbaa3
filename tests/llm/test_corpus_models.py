"""Collocations, clusters and languages against plain Python on small made-up rows and sample tables."""

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import pytest
from lakeside.llm.centroids import cluster_vectors, run_vector_clusters
from lakeside.llm.languages import identify_languages, language_dictionaries, run_languages
from lakeside.llm.phrases import collocations, run_collocations

ROOT = os.environ["TEST_DATA_DIR"]
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_collocations(rows, least=30, percent=80, top=2000):
    counts, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(LOWER)):
            words = [x for x in re.split("[ \t]+", piece) if x]
            total[lang] += len(words)
            for size in range(1, 5):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        within = {p[i:j] for p, a in candidates.items() for i in range(4) for j in range(i + 2, len(p) + 1) if 100 * a >= percent * f[p[i:j]] and j - i < len(p)}
        ranked = []
        for p, a in candidates.items():
            if p not in within:
                score, k = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            yield lang, rank, phrase.decode(), -a, left, right, total[lang], -score


def test_collocations_match_plain_python(spark):
    draw = random.Random(5)
    said = ["New", "york", "is", "a", "big", "CITY", "É", "été", "x\ty", "to  be", "a.", "b,", "c\r\nd", "\x0b", "!", "\x00", "\x1f", "1;2"]
    rows = [(" ".join(draw.choices(said, k=draw.randrange(60))), draw.choice(["en", "fr", None, "und", ""])) for _ in range(300)]
    rows += [("one two three four five " * 50, "en"), ("a " * 200, "fr"), ("", "en"), (None, "en"), (" . ", None)] * 2
    docs = spark.createDataFrame([(*r, 1, "n") for r in rows], "text string, lang string, n int, w1 string").repartition(5)
    for least, top in ((30, 2000), (3, 20), (200, 5)):
        assert sorted(map(tuple, collocations(docs, least=least, top=top).collect())) == sorted(plain_collocations(rows, least, top=top))
    assert collocations(docs.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_collocations_of_sample_tables(spark, folder):
    path = os.path.join(ROOT, folder)
    rows = [tuple(r) for r in spark.read.parquet(f"{path}/documents.parquet").select("text", "lang").collect()]
    assert sorted(map(tuple, run_collocations(spark, path).collect())) == sorted(plain_collocations(rows))


def plain_clusters(rows, dims, clusters, rounds=10):
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows if v and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)]
    centres = [v for _, v in sorted(kept, key=lambda r: (hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))[:clusters]]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda v: min((distance(v, c), k) for k, c in enumerate(centres))
    for _ in range(rounds):
        members = defaultdict(list)
        for _, v in kept:
            members[nearest(v)[1]].append(v)
        centres = [[sum(x) // len(members[k]) for x in zip(*members[k])] if k in members else c for k, c in enumerate(centres)]
    found = [(i, *nearest(v)) for i, v in kept]
    inertia = Counter()
    for _, d, k in found:
        inertia[k] += d
    return sorted((i, k, d, inertia[k], inertia.total(), tuple(centres[k])) for i, d, k in found)


def test_clusters_match_plain_python(spark):
    draw = random.Random(7)
    rows = [(i, [float(round(draw.gauss(i % 3, 0.4), 3)) for _ in range(5)]) for i in range(400)]
    rows += [(1000, None), (1001, []), (1002, [1.0] * 4), (1003, [1.0] * 6), (1004, [None] * 5), (1005, [math.nan] * 5), (1006, [math.inf] * 5)]
    rows += [(7, rows[7][1])] * 3 + [(2000 + i, [0.5] * 5) for i in range(20)]
    vectors = spark.createDataFrame([(*r, 1) for r in rows], "vec_id bigint, embedding array<double>, block int").repartition(3)
    for width, clusters in ((2, 8), (5, 3), (64, 500)):
        got = cluster_vectors(vectors, dims=5, clusters=clusters, width=width).collect()
        assert sorted((*r[:5], tuple(r[5])) for r in got) == plain_clusters(rows, 5, clusters)
    assert cluster_vectors(vectors.limit(0), dims=5).count() == 0
    large = spark.createDataFrame([(1, [1e30]), (2, [3.0])], "vec_id bigint, embedding array<double>")
    assert [r["vec_id"] for r in cluster_vectors(large, dims=1).collect()] == [2]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_clusters_of_sample_tables(spark, folder):
    path = os.path.join(ROOT, folder)
    rows = [tuple(r) for r in spark.read.parquet(f"{path}/embeddings.parquet").select("vec_id", "embedding").collect()]
    want = [(*r[:5], hashlib.sha256(",".join(map(str, r[5])).encode()).hexdigest()) for r in plain_clusters(rows, 64, 8)]
    assert sorted(map(tuple, run_vector_clusters(spark, path).collect())) == want


def test_languages_of_small_texts(spark):
    known = {"en": "the house of the old man and his dog is by the river", "de": "das haus des alten mannes und sein hund am fluss"}
    docs = [(None, x, lang) for lang, x in known.items()] + [(None, None, "en"), (None, "no language", None), (None, "123", "xx")]
    docs = spark.createDataFrame(docs, "doc_id bigint, text string, lang string")
    found = language_dictionaries(docs)
    assert sorted(found) == ["de", "en"]
    asked = [(1, "The man and the river"), (1, "Das Haus und der FLUSS"), (2, None), (3, ""), (4, "12 ² _ !"), (None, "his dog is by the river")]
    asked.append((5, " ".join(random.Random(3).choices(known["en"].split(), k=100_000))))
    asked = spark.createDataFrame([(*r, "de") for r in asked], "doc_id bigint, text string, lang string").coalesce(1)
    got = identify_languages(asked, found).collect()
    assert [r["lang_pred"] for r in got] == ["en", "de", "und", "und", "und", "en", "en"], got
    assert all(0 <= r["score"] <= 1 and (r["score"] > 0) == (r["lang_pred"] != "und") for r in got)
    assert not identify_languages(asked, {"aa": b" same ", "bb": b" same "}).where("sure").count()
    assert {r["lang_pred"] for r in identify_languages(asked, language_dictionaries(docs.limit(0))).collect()} == {"und"}
    assert identify_languages(asked.limit(0), found).count() == 0


def test_languages_of_held_out_documents(spark):
    path = os.path.join(ROOT, "sf0.01")
    langs = spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "lang")
    got = run_languages(spark, path).join(langs, "doc_id").collect()
    held_out = [r for r in got if r["held_out"]]
    assert len(got) == langs.count() and len(held_out) > 200
    assert sum(r["lang"] == r["lang_pred"] for r in held_out) >= 0.97 * len(held_out)
