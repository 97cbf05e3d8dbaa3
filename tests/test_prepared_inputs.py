"""Prompt templates, saved embedding responses, export folders, access lists and sales facts on rows built here."""

import json

from pyspark.sql import functions as F
from lakeside.plans.embeddings import load_response_vectors
from lakeside.plans.review_upkeep import export_differences, mend_export
from lakeside.plans.templates import prompts_from_template


def test_template_values_go_in_unchanged(spark, tmp_path):
    (tmp_path / "t.txt").write_text("{{$a}}-{{$b}}-{{$c}}")
    parameters = [{"name": "a", "defaultValue": "none"}, {"name": "b", "defaultValue": ""}]
    settings = {"completion": {"max_tokens": 5, "temperature": 1}, "input": {"parameters": parameters}}
    (tmp_path / "s.json").write_text(json.dumps(settings, indent=1))
    rows = spark.createDataFrame([(1, "{{$b}}\\1 $1\n", "x"), (2, None, None), (3, "", " ")], "id int, a string, b string")
    got = prompts_from_template(rows, str(tmp_path / "t.txt"), str(tmp_path / "s.json"), {"a": F.col("a"), "b": F.col("b")})
    assert sorted(tuple(r) for r in got.collect()) == [
        (1, "{{$b}}\\1 $1\n-x-{{$c}}", 5, 1.0),
        (2, "none--{{$c}}", 5, 1.0),
        (3, "- -{{$c}}", 5, 1.0),
    ]


def test_saved_responses_by_outcome(spark, tmp_path):
    # Made-up service replies: usable, wrong in length or type, and failed.
    vectors = ["[1, 2.5, -1e-7]", "[0,0,0]", "[1,2]", "[1,null,3]", '[1,"2",3]', "[true,1,2]", "[]", '"[1,2,3]"', "null"]
    texts = [f'{{"result":{{"data":[{{"embedding":{v}}}]}}}}' for v in vectors] + ['{"error":{}}', "cut {", "", None]
    got = load_response_vectors(spark.createDataFrame(list(enumerate(texts)), "id int, response string"), str(tmp_path / "f"), 3)
    assert [r["outcome"] for r in got.orderBy("id").collect()] == ["ok"] * 2 + ["bad_vector"] * 5 + ["failed"] * 6
    failed = spark.read.parquet(str(tmp_path / "f")).orderBy("id").collect()
    assert [r["failure"] for r in failed] == texts[7:]


def test_mended_export_folder(spark, tmp_path):
    reviews = spark.createDataFrame([(1, "a"), (2, "b "), (3, None), (12345, "é"), (1, "a")], "key long, reviewText string")
    there = {"Review0001.txt": "a", "Review0002.txt": "b", "Review0009.txt": "gone", "Review9.txt": "x", "Review0001 (copy).txt": "a"}
    for name, text in there.items():
        (tmp_path / name).write_text(text)
    listing = lambda: spark.createDataFrame([(p.name, p.read_text()) for p in tmp_path.glob("*.txt")], "file_name string, content string")
    changes = mend_export(reviews, listing(), str(tmp_path))
    assert sorted((r["Id"], r["action"], r["text"]) for r in changes.collect()) == [
        (2, "rewrite", "b "),
        (3, "write", ""),
        (9, "delete", None),
        (12345, "write", "é"),
    ]
    assert [(r["file_name"], r["action"]) for r in export_differences(reviews, listing()).collect()] == [("Review0009.txt", "delete")]
