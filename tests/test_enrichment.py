"""Model-assisted jobs with made-up models that count their calls in files."""

import json
import os

import pytest
from lakeside.plans.catalog import product_catalog_json
from lakeside.plans.enrich import answer_with_retrieval, categorize_batches, improve_descriptions, marketing_material
from lakeside.plans.vectors import store_vectors, usable_vectors
from lakeside.sources.http import fetch_by_key

PRODUCT = (
    "id long, product_name string, color string, category string, model_name string, description string, brand string,"
    " about_product string, product_description_vector array<float>"
)


@pytest.fixture
def products(spark):
    vector = lambda k: [1.0, float(k)] + [0.0] * 1534
    rows = [
        (2, "lamp", None, "Home", "m2", 'a "lamp"', None, "x", vector(2)),
        (1, "cup", "red", "Home", "m1", None, "b", "x", vector(1)),
        (3, "bike", "blue", "Sport", "m3", "fast", "b", "x", None),
        (4, "loose", None, None, "m4", None, None, "x", vector(40)),
    ]
    return spark.createDataFrame(rows, PRODUCT)


@pytest.fixture
def counted(tmp_path):
    """Wraps a model so that each call adds a line to a file, and the function that counts these lines."""
    path = str(tmp_path / "calls")

    def wrap(model):
        def call(text):
            with open(path, "a") as f:
                f.write("call\n")
            return model(text)

        return call

    return wrap, lambda: len(open(path).readlines()) if os.path.exists(path) else 0


@pytest.fixture
def reply():
    """A chat service's answer with the given content."""
    return lambda content: (200, json.dumps({"result": {"choices": [{"message": {"content": content}}]}}))


def test_catalog_as_json(products):
    read = lambda *args: json.loads(product_catalog_json(products, *args).first()["catalog"])
    cup = {"id": 1, "productName": "cup", "color": "red", "category": "Home", "model": "m1", "description": None}
    assert [x["id"] for x in read(["Home"])] == [1, 2] and read(["Home"])[0] == cup
    assert "color" not in read(["Home"], False)[0]
    assert read([]) == read(["None such"]) == []


def test_descriptions_call_the_model_once_a_product(products, counted, reply):
    wrap, calls = counted
    found = improve_descriptions(products, wrap(lambda request: reply("better") if "lamp" in request else (500, None)))
    rows = {r["id"]: r for r in found.collect()}
    assert found.count() == calls() == 4
    assert {i: r["new_description"] for i, r in rows.items()} == {1: None, 2: "better", 3: None, 4: None}
    assert json.loads(rows[1]["request_json"]) == {"product_name": "cup", "brand": "b", "category": "Home"}


def test_marketing_material_as_names_and_values(spark, products, counted, reply):
    wrap, calls = counted
    requests = [(1, ["Home", "Sport"], "sell"), (2, ["None such"], "sell"), (3, ["Home"], "fail")]

    def model(request):
        system, user = (m["content"] for m in json.loads(request)["messages"])
        ids = [x["id"] for x in json.loads(user)]
        return reply("no JSON" if system == "fail" else json.dumps({"title": "t", "ids": ids}))

    rows = marketing_material(spark.createDataFrame(requests, "request_id long, categories array<string>, instruction string"), products, wrap(model))
    got = {(r["request_id"], r["name"]): r["value"] for r in rows.collect()}
    assert got == {(1, "title"): "t", (1, "ids"): "[1,2,3]", (2, "title"): "t", (2, "ids"): "[]", (3, None): "reply is not a JSON object"}
    assert calls() == 3


def test_answers_rest_on_the_nearest_products(spark, products, counted, reply):
    wrap, calls = counted
    questions = spark.createDataFrame([(1, 0, "cups?"), (1, 2, "down"), (2, 0, None)], "conv_id long, turn int, text string")

    def chat(request):
        user = json.loads(request)["messages"][-1]["content"]
        if "down" in user:
            raise RuntimeError("not available")
        ids = [x["id"] for x in json.loads(user.split("Products: ")[1])]
        return reply(json.dumps({"answer": "yes", "products": f" {ids[0]}, none,{ids[1]} ", "thoughts": "-"}))

    found = answer_with_retrieval(questions, products, lambda text: [1.0, 1.0] + [0.0] * 1534, wrap(chat), k=2)
    rows = {(r["conv_id"], r["turn"]): r for r in found.collect()}
    assert len(rows) == calls() == 3
    assert (rows[1, 0]["answer"], rows[1, 0]["products"], rows[1, 0]["error"]) == ("yes", [1, 2], None)
    assert rows[1, 2]["answer"] is None and "not available" in rows[1, 2]["error"]


def test_answers_from_vectors_stored_once(spark, products, reply):
    stored = store_vectors(usable_vectors(products))
    chat = lambda request: reply(json.dumps({"answer": str(request.count("productName")), "products": "1", "thoughts": "-"}))
    for n in (1, 1200):  # more questions than a task holds replies for
        questions = spark.range(n).selectExpr("id AS conv_id", "0 AS turn", "'cups?' AS text")
        embed = lambda text: [1.0, 1.0] + [0.0] * 1534
        found = answer_with_retrieval(questions, products, embed, chat, k=2, stored=stored, partitions=1).collect()
        assert sorted((r["conv_id"], r["answer"], r["error"]) for r in found) == [(i, "2", None) for i in range(n)]


def test_unusable_batch_replies_are_kept(products):
    row = categorize_batches(products, lambda payload: "not JSON [").first()
    assert (row["id"], row["category"], row["bad_reply"]) == (4, None, "not JSON [") and row["error"]


def test_keys_are_fetched_once(spark, tmp_path, counted):
    wrap, calls = counted
    fetch = wrap(lambda key: (404, None) if key == 2 else (200, f"body {key}"))
    keys = spark.createDataFrame([(1,), (2,), (2,)], "key long")
    for _ in range(2):
        got = {r["key"]: (r["status"], r["body"], r["error"]) for r in fetch_by_key(keys, fetch, str(tmp_path / "kept")).collect()}
        assert got == {1: (200, "body 1", None), 2: (404, None, None)}
    assert calls() == 2
    with pytest.raises(RuntimeError):
        fetch_by_key(keys, fetch, str(tmp_path / "kept"), strict=True)
