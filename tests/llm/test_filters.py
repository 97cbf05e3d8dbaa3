"""Quality rules, personal data, test items and url rules against plain Python on small made-up rows."""

import re
from collections import Counter

import pytest
from lakeside.llm.contamination import contaminated_documents
from lakeside.llm.personal_data import PATTERNS, find_personal_data, listed
from lakeside.llm.quality_rules import judge_documents, remove_boilerplate
from lakeside.llm.url_rules import url_verdicts
from pyspark.sql import functions as F

SPACE = "[\x20\x09-\x0d]+"


def measures(text):
    text = text or ""
    words = [x for x in re.split(SPACE, text) if x]
    runs = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
    seen = Counter(runs)
    repeated = {k + j for k, run in enumerate(runs) if seen[run] > 1 for j in range(5)}
    lines = [x for x in text.split("\n") if re.search("[^\x20\x09-\x0d]", x)]
    return len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_measures_match_plain_python(spark):
    texts = [None, "", " ", "a", "a b c d e", "a b c d e a b c d e", "x " * 30, "a b c d e f a b c d e g\na b c d\n\na b c d", "É#|<\x0b* é\n\n \nz\nz\nz "]
    texts.append(" ".join(f"w{k % 97}" for k in range(20_000)))
    docs = spark.createDataFrame([(i, x, None, 1) for i, x in enumerate(texts)], "doc_id bigint, text string, source string, row int")
    got = {r["doc_id"]: r for r in judge_documents(docs).collect()}
    for i, text in enumerate(texts):
        want = measures(text)
        assert tuple(got[i][k] for k in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == want
        assert got[i]["base_failed"] == (want[0] < 10 or 100 * want[4] > 20 * want[0])
    assert judge_documents(docs.limit(0)).count() == 0


def test_only_documents_of_boilerplate_are_depleted(spark):
    own = lambda i: " ".join(f"own{i}x{k}" for k in range(20))
    notice = "all rights to this text are reserved by the owners of this site and nobody else"
    copy = "\n".join(own(f"copy{k}") for k in range(5))
    rows = [(i, f"{own(i)}\n{notice}") for i in range(30)] + [(100, notice), (101, own(101))]
    rows += [(200 + i, copy) for i in range(40)]
    docs = spark.createDataFrame([(*r, "h") for r in rows], "doc_id bigint, text string, source string")
    judged = judge_documents(docs)
    assert [r["doc_id"] for r in judged.where("NOT kept").collect()] == [100]
    left = {r["doc_id"]: r["text"] for r in remove_boilerplate(docs, judged).collect()}
    assert left == {i: text.removesuffix(f"\n{notice}") for i, text in rows if i != 100}


def test_hosts_of_mostly_boilerplate_are_depleted_but_copies_are_not(spark):
    said = lambda name, n: " ".join(f"{name}x{k}" for k in range(n))
    menu = "\n".join(said(f"menu{k}", 12) for k in range(9))
    pages = [(i, f"{menu}\n{said(f'page{i // 2}', 12)}", "menus") for i in range(80)]  # each page twice
    article = [said(f"line{k}", 12).split() for k in range(10)]
    copies = []
    for i in range(150):
        edited = [list(x) for x in article]
        edited[i % 10][i // 10 % 12] = f"edit{i}"
        copies.append((1000 + i, "\n".join(map(" ".join, edited)), "copies"))
    docs = spark.createDataFrame(pages + copies, "doc_id bigint, text string, source string")
    assert sorted(r["doc_id"] for r in judge_documents(docs).where("NOT kept").collect()) == list(range(80))


FORMS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, span):
    digits = [int(x) for x in re.sub("[^0-9]", "", span)]
    if kind == "card":
        doubled = [2 * d - 9 * (d > 4) if k % 2 else d for k, d in enumerate(reversed(digits))]
        return 14 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    if kind == "ip":
        return all(int(x) <= 255 for x in span.split("."))
    return kind == "email" or 10 <= len(digits) <= 15


def exact_spans(text):
    found = [(m.start(), k, m.end(), kind) for k, (kind, form) in enumerate(FORMS.items()) for m in re.finditer(form, text or "") if valid(kind, m[0])]
    return ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found))


def test_exact_personal_data_matches_plain_regular_expressions(spark):
    # All addresses and numbers are made up.
    texts = [
        None, "", "a@b.c_d@e.f x@y", "1.2.3.4.5.6.7.8 999.1.1.1 0001.2.3.4", "😀 +1 (555) 010-0199 é a@b.co\n4111 1111 1111 1111",
        "4111-1111-1111-1111 4111 1111 1111 1111", "+1 555 010 0199 4111111111111111", "5", "@a.b", "9" * 30_000, "a" * 30_000 + "@",
        "a." * 10_000 + "@b", "1.2." * 5_000, "a@" * 3_000 + "b.c",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = find_personal_data(docs).select("doc_id", listed(F.col("base"))).collect()
    assert list(FORMS) == list(PATTERNS)
    assert dict(map(tuple, got)) == {i: exact_spans(x) for i, x in enumerate(texts)}
    assert find_personal_data(docs.limit(0)).count() == 0


def test_loose_personal_data_is_found_by_context(spark):
    # All addresses and numbers are made up.
    texts = ["Please call me on (555) 010-0123 or tel 030 555 01 77", "write to kim (at) example (dot) org", "order 100 2000 300 of 12 @ 4.75", "plain words"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r["doc_id"]: [texts[r["doc_id"]][x["start"] : x["end"]] for x in r["added"]] for r in find_personal_data(docs).collect()}
    assert "(555) 010-0123" in found[0] and found[1] == ["kim (at) example (dot) org"] and found[2] == found[3] == []


@pytest.mark.parametrize("before", ["Please call me on ", "tel ", "My phone: "])
def test_local_phone_numbers_of_any_grouping_are_found(spark, before):
    # All numbers are made up.
    numbers = ["06 12 34 56 78", "0170 5550102", "(030) 5550104", "555-0123", "5550123", "01705550102", "555 010 0123", "01.23.45.67.89"]
    texts = [f"{before}{x}{end}" for x in numbers for end in (" today", ".", " 2nd floor")]
    others = ["on 2024-11-05 it rained", "order 5550123 was sent", "call on 05.11.2024", "pi is 3.14159265 or so", "we counted 1234567 of them", "1" * 40]
    docs = spark.createDataFrame(list(enumerate(texts + others)), "doc_id bigint, text string")
    found = {r["doc_id"]: [(x["start"], x["end"]) for x in r["added"]] for r in find_personal_data(docs).collect()}
    for i, text in enumerate(texts):
        start, end = len(before), len(before) + len(numbers[i // 3])
        assert any(a <= start and b >= end for a, b in found[i]), text
    assert [others[i - len(texts)] for i, x in found.items() if i >= len(texts) and x] == []


def test_addresses_that_reach_beyond_an_exact_part_are_found_whole(spark):
    # All addresses are made up.
    texts = ["write to jörg@example.de please", "mail info@shop.müller.example. Thanks", "write to kim@example.org. Thanks. Bye"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    rows = {r["doc_id"]: r for r in find_personal_data(docs).collect()}
    spans = lambda i, kind: [texts[i][x["start"] : x["end"]] for x in rows[i][kind]]
    assert [spans(i, "added") for i in range(3)] == [["jörg@example.de"], ["info@shop.müller.example"], []]
    assert [spans(i, "base") for i in range(3)] == [["rg@example.de"], ["info@shop.m"], ["kim@example.org"]]


def test_items_are_found_in_long_documents(spark):
    item = [" ".join(f"i{n}w{k}" for k in range(n)) for n in (6, 12, 30, 100)]
    noise = " ".join(f"n{k}" for k in range(4000))
    half = " ".join(item[2].split()[:15])
    texts = [
        f"{noise} {item[0]} {noise}", f"{noise}\n{item[1].upper()}, {item[3]}.", f"{noise} {half}", item[3].replace("i100w50", "other"),
        noise, None, "", "two words", "and two words",
    ]
    items = spark.createDataFrame([*enumerate(item), (8, "Two words!"), (9, None)], "item_id bigint, text string")
    docs = spark.createDataFrame([(i, x, 1) for i, x in enumerate(texts)], "doc_id bigint, text string, item_id int")
    got = contaminated_documents(docs, items)
    assert sorted((r["doc_id"], r["item_id"]) for r in got.collect()) == [(0, 0), (1, 1), (1, 3), (3, 3), (7, 8)]
    assert contaminated_documents(docs, items.limit(0)).count() == contaminated_documents(docs.limit(0), items).count() == 0


@pytest.mark.parametrize(
    "url,host,path,rule,verdict",
    [
        ("https://a.Example.NET/en/1?x=/de/", "a.example.net", "/en/1", "example.net/en/", "allow"),
        ("https://example.net/enough", "example.net", "/enough", "net/", "block"),
        ("https://badexample.net", "badexample.net", "", None, "allow"),
        ("http://net/", "net", "/", "net/", "block"),
        ("x://a.org:80/b#c", "a.org:80", "/b", None, "allow"),
        ("http://a.org/b://c", "a.org", "/b://c", "org/b", "block"),
        ("//a.net/", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ],
)
def test_url_rules(spark, url, host, path, rule, verdict):
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("org", "/b", "block"), ("org", None, "block")]
    rules = spark.createDataFrame(rules, "host string, path string, verdict string")
    pages = spark.createDataFrame([(1, url, "old"), (1, url, "old")], "page_id int, url string, rule string")
    rows = url_verdicts(pages, rules).collect()
    assert [tuple(r) for r in rows] == [(1, url, host, path, rule, verdict)] * 2
    assert url_verdicts(pages, rules.limit(0)).where("rule IS NULL").count() == 2
