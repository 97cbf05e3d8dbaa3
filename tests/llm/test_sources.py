"""Archives, main text, source mixes and the quality model on small made-up rows."""

import gzip
import hashlib
import os
import random

import numpy as np
import pytest
from conftest import data_dir
from lakeside.llm.main_text import extract_main_text, fit_block_tree, main_text
from lakeside.llm.mixing import mix_sources
from lakeside.llm.quality_model import run_quality_scores, score_quality, fit_quality, with_statistics
from lakeside.llm.trees import boost, probability
from lakeside.llm.warc import parse_records, read_archive, write_archive
from pyspark.sql import functions as F

PAGES = "page_id bigint, url string, html string"


def test_archive_round_trip_is_exact_and_repeatable(spark, tmp_path):
    big = "<p>é</p>\r\n\r\n" * 200
    rows = [(1, "u1", big), (2, "u 2", big), (3, None, big), (3, None, big), (4, "u4", "small"), (5, "u5", "small"), (6, "u6", None), (None, "u7", big), (8, "", "")]
    rows += [(100 + k, f"http://h/{k}", f"page {k} " * 300) for k in range(60)]
    files = []
    for name, order in (("a", rows), ("b", rows[::-1])):
        root = str(tmp_path / name)
        manifest = write_archive(spark.createDataFrame(order, PAGES), root, file_bytes=2000).collect()
        files.append({r["file"]: hashlib.sha256((tmp_path / name / r["file"]).read_bytes()).hexdigest() for r in manifest})
        assert sum(r["records"] for r in manifest) == len(rows)
        assert not [x for x in os.listdir(root) if x.startswith(".") and x.endswith("gz")]
    assert files[0] == files[1]
    got = read_archive(spark, root).collect()
    key = lambda x: tuple((v is not None, v) for v in x)
    want = []
    for i, _, html in rows:
        data = (html or "").encode()
        copy = len(data) >= 1000 and i not in (3,) and html == big
        want.append((i, len(data), hashlib.sha1(data).hexdigest(), "revisit" if copy else "response", 3 if copy else None))
    want[3] = (3, *want[3][1:3], "revisit", 3)  # of two equal rows one is the response
    fields = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    assert sorted((tuple(r[k] for k in fields) for r in got), key=key) == sorted(want, key=key)
    with gzip.open(tmp_path / "a" / next(iter(files[0]))) as stream:
        head, _ = next(parse_records(stream))
    assert head["WARC-Type"] == "warcinfo"


def test_copies_that_would_fill_a_shard_become_revisits(spark, tmp_path):
    rows = [(k, f"u{k}", "x" * 5000) for k in range(300)] + [(1000 + k, "v", f"{k}" * 900) for k in range(20)]
    write_archive(spark.createDataFrame(rows, PAGES), str(tmp_path / "a"))
    got = read_archive(spark, str(tmp_path / "a"))
    assert got.where("refers_to = 299 AND record_type = 'revisit' AND payload_bytes = 5000").count() == 299
    assert got.count() == 320 and got.select("file").distinct().count() > 20
    write_archive(spark.createDataFrame([], PAGES), str(tmp_path / "empty"))
    assert read_archive(spark, str(tmp_path / "empty")).count() == 0


PAGE = """<!doctype html><html><head><title>T</title><style>p{}</style></head><body class="has-sidebar">
<header><a href="/">Home</a></header><nav><ul><li><a>One</a></li></ul></nav><div class="cookie-notice">We use cookies</div>
<main><article><header><h1>A &amp; B</h1></header><p>First  <b>bold</b>
line.<br>More<p>Yes.</p><script>var a = "</p>";</script><aside>Beside</aside><form><input value="x"><label>Mail</label></form>
<div class="ad">Buy</div><ul><li>item <a href="#">link</a></li></ul></article><section id="comments"><article>A reader</article></section></main>
<footer>&copy; all</footer></body></html>"""


@pytest.mark.parametrize(
    "html,text",
    [
        (PAGE, "A & B\nFirst bold line. More\nYes.\nitem link"),
        ("<div><div class='menu'><a>x</a></div><p>" + "word " * 40 + "</p><p>Short.</p></div>", "word " * 39 + "word\nShort."),
        ("<article><p>cut off <b>here &am", "cut off here &am"),
        ("<script>only", ""),
        ("", ""),
        (None, ""),
        ("<article></div></nav>" + "<div>" * 3000 + "deep", "deep"),
    ],
)
def test_main_text(html, text):
    assert main_text(html, fit_block_tree()) == text


ARTICLE = "<h1>A title</h1><p>" + "word " * 40 + "</p><p>Short.</p><p>" + "more " * 60 + "</p>"
ASIDE = '<div class="sidebar"><p>' + "other " * 15 + "</p></div>"


@pytest.mark.parametrize("names", ["layout has-sidebar", "no-sidebar", "comments-open", "sidebar-layout", "page widget"])
@pytest.mark.parametrize("tag", ["main", "article", "section"])
def test_wrappers_named_after_what_they_hold_keep_the_article(names, tag):
    html = f'<nav><a>Home</a></nav><div class="{names}"><{tag}>{ARTICLE}</{tag}>{ASIDE}</div><footer>All rights</footer>'
    want = "\n".join(["A title", " ".join(["word"] * 40), "Short.", " ".join(["more"] * 60)])
    assert main_text(html, fit_block_tree()) == want
    assert main_text(f"<form id='all'>{html}</form>", fit_block_tree()) == want


@pytest.mark.parametrize(
    "before",
    [
        '<a name="top">',
        "<head><title>T</title><link rel=x>",
        "<head><title>T</title>",
        "<button>Menu",
        "<div><button>Menu</div>",
        '<p>Say <span class="ad">buy <span>now</span> cheap</span></p><p class=x></p><div><i class="ad">more</div>',
    ],
)
def test_unclosed_elements_lose_no_text(before):
    text = main_text(f"<!doctype html><html>{before}<article>{ARTICLE}</article></html>", fit_block_tree())
    assert text.endswith("\n".join(["A title", " ".join(["word"] * 40), "Short.", " ".join(["more"] * 60)]))
    assert not {"T", "Menu", "buy", "now", "cheap"} & set(text.split())


def test_adverts_within_a_paragraph_go():
    html = '<article><h1>A title</h1><p>One <span class="ad">buy <span>this</span> now</span>two <b class="bold">three</b>.</p></article>'
    assert main_text(html, fit_block_tree()) == "A title\nOne two three."


def test_pages_of_a_table(spark):
    pages = [(1, "u", PAGE), (1, None, PAGE), (2, "u", None), (3, "u", ""), (None, "u", "<p>" + "long " * 200_000)]
    pages = spark.createDataFrame([(*r, "x") for r in pages], "page_id bigint, url string, html string, text string")
    got = sorted(map(tuple, extract_main_text(pages).collect()), key=str)
    want = [(r["page_id"], r["url"], main_text(r["html"], fit_block_tree())) for r in pages.collect()]
    assert got == sorted([(*r, len(r[2])) for r in want], key=str)
    assert extract_main_text(pages.limit(0)).count() == 0


def test_long_comments_stay_out():
    comments = "<div id='comments'>" + ("<div class='comment'><p>" + "reply " * 50 + "</p></div>") * 8 + "</div>"
    text = main_text(f"<div class='has-sidebar'>{ARTICLE}{comments}</div>", fit_block_tree())
    assert text.startswith("A title") and "more more" in text and "reply" not in text


def mixed(spark, rows, **options):
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id bigint, source string, text string, size string, target int")
    return mix_sources(docs, **options)


def water_fill(sizes, weights, share, epochs):
    """Targets by repeated sharing."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(order)}
    full, total = set(), share * sum(sizes.values())
    while True:
        left = total - sum(epochs * sizes[s] for s in full)
        free = sum(w for s, w in weight.items() if s not in full)
        target = {s: epochs * sizes[s] if s in full else left * weight[s] / free for s in order}
        over = {s for s in order if target[s] > epochs * sizes[s]} - full
        if not over:
            return target
        full |= over


def test_mix_meets_its_targets(spark):
    rng = random.Random(1)
    rows = [(k, rng.choice(["a", "a", "a", "b", "É", "c", None]), "w " * rng.randrange(60)) for k in range(900)]
    rows += [(1000, "lone", "one two three"), (1001, "void", None), (None, "a", "z"), rows[0]]
    got = mixed(spark, rows).collect()
    sizes = {}
    for _, s, text in rows:
        sizes[s] = sizes.get(s, 0) + len((text or "").split())
    want = water_fill(sizes, (5, 2, 1), 1.5, 2.0)
    for s, target in want.items():
        own = [r for r in got if r["source"] == s]
        assert {(r["source_size"], round(r["target"], 6)) for r in own} == {(sizes[s], round(target, 6))}
        assert abs(sum(r["size"] * r["repeats"] for r in own) - target) <= 3
    assert all(r["repeats"] <= 2 for r in got) and len(got) == len(rows)
    assert sorted(map(str, got)) == sorted(map(str, mixed(spark, rows[::-1]).collect()))
    assert mixed(spark, [(1, None, None)]).first()["repeats"] == 0


def test_boosted_trees_learn_an_interaction():
    x = np.random.default_rng(0).random((3000, 4))
    y = ((x[:, 0] > 0.5) ^ (x[:, 2] > 0.3)).astype(float)
    model = boost(x[:2000], y[:2000])
    assert ((probability(model, x[2000:]) > 0.5) == y[2000:]).mean() > 0.95
    assert np.allclose(probability(boost(x[:0], y[:0]), x[:3]), 0.5)


def test_quality_scores_on_held_out_documents(spark):
    labels = spark.read.parquet(data_dir("sf0.01") + "/labels.parquet")
    rows = run_quality_scores(spark, data_dir("sf0.01")).join(labels, "doc_id").where("held_out AND quality IS NOT NULL")
    right, count = rows.select(F.sum((F.col("predicted") == F.col("quality")).cast("int")), F.count("*")).first()
    assert right >= 0.9 * count > 50


def test_quality_of_empty_texts_and_without_labels(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (None, "a b"), (2, "é\n" * 9000)], "doc_id bigint, text string")
    measured = with_statistics(docs)
    labels = spark.createDataFrame([(2, 1), (2, None)], "doc_id bigint, quality int")
    scores = [r["score"] for r in score_quality(measured, fit_quality(measured, labels)).collect()]
    assert len(scores) == 4 and all(0 <= s <= 1 for s in scores)
    assert score_quality(measured.limit(0), fit_quality(measured, labels.limit(0))).count() == 0
