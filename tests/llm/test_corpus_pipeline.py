"""Each stage of the corpus pipeline, and all of them in turn, on small made-up documents."""

import random

import corpus_pipeline as pipeline
import pytest

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
#: Names that the stages use for columns of their own.
CLASHES = ["kept", "size", "repeats", "component_id", "count", "row", "host", "set_id", "text_key", "repetition"]


def prose(seed, n=60):
    """Made-up words without repeated runs."""
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefghij", k=pick.randint(2, 9))) for _ in range(n))


def table(spark, rows, source="web"):
    return spark.createDataFrame([(i, text, "en", source, len(text or "")) for i, text in rows], COLUMNS)


def ids(df):
    return sorted((r["doc_id"] for r in df.collect()), key=lambda x: (x is None, x))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A folder with a benchmark of one item."""
    path = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame([(1, prose("item", 30)), (2, None), (3, "")], "item_id bigint, text string").write.parquet(
        f"{path}/benchmark.parquet"
    )
    return str(path)


def test_quality_stage_drops_rejected_rows_only(spark, folder):
    docs = table(spark, [(1, prose(1)), (1, "too short"), (2, None), (3, "a b c d e " * 20), (None, prose(4)), (5, "")])
    got = pipeline.keep_good_documents(spark, docs, folder)
    assert got.columns == docs.columns
    assert sorted(r["text"] for r in got.collect()) == sorted([prose(1), prose(4)])


def test_line_stage_keeps_a_shared_line_in_the_last_document(spark, folder):
    line = "this made-up line stands in every one of these documents"
    docs = table(spark, [(i, f"{prose(i)}\n{line}") for i in range(6)] + [(7, None), (None, "")])
    got = {r["doc_id"]: r for r in pipeline.keep_lines_once(spark, docs, folder).collect()}
    assert len(got) == 8
    assert [i for i in range(6) if line in got[i]["text"]] == [5]
    assert all(got[i]["text"].startswith(prose(i)) and got[i]["n_chars"] == len(got[i]["text"]) for i in range(6))


def test_near_duplicate_stage_tells_rows_of_one_id_apart(spark, folder):
    near = prose(1, 200).rsplit(" ", 1)[0]
    docs = table(
        spark,
        [(1, prose(1, 200)), (2, near), (3, prose(3)), (3, prose("3b")), (3, prose(3)), (4, prose("3b")), (None, prose(5)), (None, prose(6))]
        + [(7, None), (8, "")],
    )
    got = pipeline.keep_one_of_each_group(spark, docs, folder)
    assert got.columns == docs.columns
    texts = [r["text"] for r in got.collect()]
    assert sorted(texts, key=str) == sorted([prose(1, 200), prose(3), prose("3b"), prose(5), prose(6), None, ""], key=str)


def test_near_duplicate_stage_keeps_the_smallest_id(spark, folder):
    docs = table(spark, [(i, prose(i // 3)) for i in range(30)])
    assert ids(pipeline.keep_one_of_each_group(spark, docs, folder)) == list(range(0, 30, 3))


def test_decontamination_stage_drops_documents_with_test_items(spark, folder):
    item = prose("item", 30)
    docs = table(spark, [(1, f"{prose(1)} {item} {prose(2)}"), (1, prose(3)), (2, prose(4)), (3, None), (None, item)])
    got = pipeline.keep_uncontaminated(spark, docs, folder)
    assert sorted((r["text"] for r in got.collect()), key=str) == sorted([prose(3), prose(4), None], key=str)


def test_mix_stage_repeats_documents_up_to_the_limit(spark, folder):
    docs = table(spark, [(i, prose(i)) for i in range(20)], "a").union(table(spark, [(i, prose(i)) for i in range(20, 40)], None))
    rows = pipeline.mix_by_weight(spark, docs.union(table(spark, [(50, None), (51, "")])), folder).collect()
    assert {r["doc_id"] for r in rows} <= set(range(40))
    assert len({(r["doc_id"], r["repetition"]) for r in rows}) == len(rows)
    assert max(r["repetition"] for r in rows) == 2
    assert len(rows) == 60


@pytest.mark.parametrize("stage", [x for _, x in pipeline.STAGES])
def test_stages_take_empty_tables_and_clashing_columns(spark, folder, stage):
    docs = table(spark, [(i, prose(i)) for i in range(4)] + [(3, prose(9))])
    assert stage(spark, docs.limit(0), folder).count() == 0
    wide = docs.selectExpr("*", *(f"'mine' AS {c}" for c in CLASHES))
    got = stage(spark, wide, folder)
    assert set(ids(got)) == {0, 1, 2, 3}
    if stage is not pipeline.mix_by_weight:
        assert got.columns == wide.columns
        assert all(r[c] == "mine" for r in got.collect() for c in CLASHES)


def test_all_stages_in_turn(spark, folder):
    """Clean documents come through; copies, short texts and test items don't."""
    clean = [(i, prose(i, 100)) for i in range(20)]
    docs = table(spark, [*clean, (100, clean[0][1]), (101, "short"), (102, f"{prose(102)} {prose('item', 30)}"), (103, None)])
    docs.write.parquet(f"{folder}/documents.parquet")
    rows = pipeline.run(spark, folder).collect()
    assert {r["doc_id"] for r in rows} == set(range(20))
    assert {(r["doc_id"], r["text"]) for r in rows} == set(clean)
