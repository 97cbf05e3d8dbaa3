"""Near duplicates, repeated lines and components against brute force on small made-up texts."""

import itertools
import random
import re
from collections import defaultdict

import pytest
from lakeside.llm.components import connected_components
from lakeside.llm.hashing import shingle_set
from lakeside.llm.near_duplicates import near_duplicate_components
from lakeside.llm.repeated_lines import drop_repeated_lines

SPACE = "[\x20\x09-\x0d]+"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
DOCS = "doc_id bigint, text string"


def shingles(text):
    words = [x.translate(LOWER) for x in re.split(SPACE, text or "") if x]
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def smallest_linked(ids, links):
    part = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            part[a] = part[b] = min(part[a], part[b])
    return part


def edited(rng, text, times):
    words = text.split(" ")
    for _ in range(times):
        words[rng.randrange(len(words))] = f"w{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    base = [" ".join(f"x{rng.randrange(500)}" for _ in range(n)) for n in (60, 150, 300)]
    found = [edited(rng, b, k) for b in base for k in (0, 0, 1, 1, 2, 3, 5, 9, 20)]
    found += [base[0].upper().replace(" ", "\n\t"), "", None, " \n", "one two", "One  two", "one two three", "É a b c d", "é a b c d"]
    rng.shuffle(found)
    return list(enumerate(found, 10))


def test_shingle_hashes_count_like_word_runs():
    for text in ("", "a", "a b c d", "a b c d e", "a b c d e a b c d e", "A b\x0bc\rd e\x0c", "é " * 9, "x" * 5000 + " y"):
        assert len(shingle_set(text.encode())) == len(shingles(text))


def test_near_duplicates_match_all_pairs(spark, texts):
    sets = {i: shingles(x) for i, x in texts}
    links = [
        (a, b)
        for a, b in itertools.combinations(sets, 2)
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])
    ]
    part = smallest_linked(sets, links)
    docs = spark.createDataFrame([(i, x, "b", 1) for i, x in texts], DOCS + ", bucket string, head int")
    got = {r["doc_id"]: r for r in near_duplicate_components(docs).collect()}
    assert {i: r["component_id"] for i, r in got.items()} == part
    assert {i: r["n_shingles"] for i, r in got.items()} == {i: len(s) for i, s in sets.items()}
    assert all(r["kept"] == (r["component_id"] == i) for i, r in got.items())


def test_near_duplicates_with_repeated_and_missing_ids(spark):
    long = " ".join(map(str, range(40)))
    rows = [(3, long), (3, long), (3, "another text here"), (2, "another text here"), (None, long), (None, None)]
    got = sorted((r["doc_id"] or 0, r["component_id"] or 0, r["kept"]) for r in near_duplicate_components(spark.createDataFrame(rows, DOCS)).collect())
    assert got == [(0, 0, True), (0, 0, True), (2, 2, True), (3, 2, False), (3, 2, False), (3, 2, False)]
    assert near_duplicate_components(spark.createDataFrame([], DOCS)).count() == 0


def test_components_of_chains_cycles_and_stars(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, 103), (103, 101), (101, 100)] + [(200 + k, 200) for k in range(9)]
    links += [(5, None), (300, 300)]
    got = connected_components(spark.createDataFrame(links, "a bigint, b bigint"))
    want = {k: 0 for k in range(41)} | {k: 100 for k in (100, 101, 103)} | {200 + k: 200 for k in range(9)}
    assert sorted(map(tuple, got.collect())) == sorted(want.items())


def without_repeated(rows):
    key = lambda line: line.strip("\t\n\r\x0b\x0c ").translate(LOWER)
    own = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            own[key(line)].add(-1 if i is None else i)
    goes = lambda i, k: len(k) >= 40 and len(own[k]) >= 5 and max(own[k]) != (-1 if i is None else i)
    return [(i, x and "\n".join(y for y in x.split("\n") if not goes(i, key(y)))) for i, x in rows]


def test_repeated_lines_match_brute_force(spark):
    common = ["This Line stands in many documents, in five at least", "É" * 40, "\tshort", "four documents hold this one, which is too few"]
    rows = [(i, f"own {i}\n{common[0]}\n\n {common[0].lower()} \n{common[1]}\n{common[2]}") for i in range(7)]
    rows += [(20 + i, f"{common[3]}\n{common[3]}") for i in range(4)] + [(30, None), (31, ""), (32, "\n\n"), (None, common[0]), (6, common[0])]
    rows += [rows[0], (50, common[0])]
    docs = spark.createDataFrame([(*r, "line", 3) for r in rows], DOCS + ", doc string, text_key int")
    got = drop_repeated_lines(docs)
    assert got.columns == docs.columns
    order = lambda x: (x[0] is None, x[0] or 0, x[1] is None, x[1] or "")
    assert sorted(((r["doc_id"], r["text"]) for r in got.collect()), key=order) == sorted(without_repeated(rows), key=order)
    assert drop_repeated_lines(docs.limit(0)).count() == 0


def test_a_line_that_reaches_over_many_partitions(spark):
    line = "one line that every single document of this table holds"
    docs = spark.range(3000).selectExpr("id AS doc_id", f"concat('{line}', '\n', id) AS text").repartition(9)
    got = {r["doc_id"]: r["text"] for r in drop_repeated_lines(docs).collect()}
    assert got == {i: str(i) if i < 2999 else f"{line}\n{i}" for i in range(3000)}
