"""Model-assisted enrichment: chat requests, completions, categorization, rewriting and answers.

Models are callables the caller supplies; nothing here talks to a network
by itself. Requests are built as JSON with Spark's own functions, calls run
on executors through `map_calls` (timeout, rate budget, per-row errors),
and replies are unpacked with `from_json` and generators. Replies are data:
they are parsed, never executed.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeside.functions.json import is_object, open_json
from lakeside.functions.text import embedding_text
from lakeside.operators.external import map_calls, run_once
from lakeside.plans.vectors import retrieval_context, usable
from lakeside.session import cut_lineage, new_output_dir

# Default sampling settings of a chat request.
CHAT_DEFAULTS = {
    "max_tokens": 3000,
    "temperature": 0.7,
    "frequency_penalty": 0,
    "presence_penalty": 0,
    "top_p": 0.95,
    "stop": None,
}

RESPONSE_SCHEMA = "struct<result: struct<choices: array<struct<message: struct<content: string>>>>>"


def _lit_or_col(v) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


def chat_request(system: Column | str, user: Column, settings: dict | None = None) -> Column:
    """JSON text of a chat request: system and user messages plus sampling settings; NULLs kept."""
    s = dict(CHAT_DEFAULTS, **(settings or {}))
    messages = F.array(
        F.struct(F.lit("system").alias("role"), _lit_or_col(system).cast("string").alias("content")),
        F.struct(F.lit("user").alias("role"), user.cast("string").alias("content")),
    )
    fields = [messages.alias("messages")]
    for k, v in s.items():
        fields.append((F.lit(v).cast("string") if v is None else F.lit(v)).alias(k))
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def chat_requests(conversations: DataFrame, system: str) -> DataFrame:
    """One request per user turn."""
    users = conversations.where(F.col("role") == "user")
    return users.select("conv_id", "turn", chat_request(system, F.col("text")).alias("request"))


def chat_completions(requests: DataFrame, client: Callable[[str], tuple], **call_options) -> DataFrame:
    """Sends each request; keeps status, raw response and error per request."""
    out = map_calls(requests, ["request"], client, "status int, response string", **call_options)
    return out.drop("request")


def choice_contents(responses: DataFrame, keys: list[str], response: str = "response") -> DataFrame:
    """One row per choice of each response, with its message content."""
    parsed = responses.select(*keys, F.from_json(F.col(response), RESPONSE_SCHEMA).alias("r"))
    return parsed.select(*keys, F.posexplode(F.col("r.result.choices")).alias("choice", "c")).select(
        *keys, F.col("choice").cast("int"), F.col("c.message.content").alias("content")
    )


def expand_object(df: DataFrame, text: str, key: str, value: str) -> DataFrame:
    """One row per member when `text` is a JSON object (order kept, nested values as JSON text),
    else one row with key and value NULL."""
    return df.select("*", F.explode_outer(open_json(text)).alias(key, value))


def chat_response_content(responses: DataFrame, keys: list[str]) -> DataFrame:
    """Choice contents, expanded into key and value rows when a content is a JSON object."""
    return expand_object(choice_contents(responses, keys), "content", "content_key", "content_value")


# Few-shot examples for product categorization: names with their categories.
CATEGORY_EXAMPLES = [
    ("Trail-200 Blue, 42", "Cycling"),
    ("Bass-330 Black, 10", "Audio"),
    ("Rake-120 Green, 5", "Garden"),
]


def categorization_prompt(name: Column) -> Column:
    shots = "".join(f"Product: {n}\nCategories: {c}\n\n" for n, c in CATEGORY_EXAMPLES)
    head = "Give the categories of the product, separated by commas.\n\n" + shots + "Product: "
    return F.concat(F.lit(head), F.coalesce(name, F.lit("")), F.lit("\nCategories:"))


def split_labels(reply: Column) -> Column:
    """Reply split on commas, parts trimmed, empty parts dropped; ['Unknown'] when nothing is left."""
    parts = F.filter(F.transform(F.split(F.coalesce(reply, F.lit("")), ","), lambda p: F.trim(p)), lambda p: p != "")
    return F.when(F.size(parts) > 0, parts).otherwise(F.array(F.lit("Unknown")))


def categorize_products(products: DataFrame, client: Callable[[str, float], str], temperature: float = 0.1, **call_options) -> DataFrame:
    """One model call per uncategorized product; labels from the reply."""
    todo = products.where(F.col("category").isNull()).select(
        "id", "product_name", categorization_prompt(F.col("product_name")).alias("prompt"), F.lit(temperature).alias("temperature")
    )
    replies = map_calls(todo, ["prompt", "temperature"], client, "raw_reply string", **call_options)
    return replies.select("id", "product_name", "raw_reply", split_labels(F.col("raw_reply")).alias("labels"))


def _ask_batch(client: Callable[[str], str], chunk: pd.DataFrame) -> list[tuple]:
    ids = [int(i) for i in chunk["id"]]
    payload = json.dumps(
        [{"id": int(r.id), "product_name": r.product_name, "about_product": r.about_product} for r in chunk.itertuples(index=False)]
    )
    answer: dict[int, str | None] = {}
    problem = raw = None
    try:
        raw = client(payload)
        reply = json.loads(raw)
        if not isinstance(reply, list):
            raise ValueError("reply is not a JSON array")
        for item in reply:
            if isinstance(item, dict) and isinstance(item.get("id"), int) and item["id"] in ids and item["id"] not in answer:
                cat = item.get("category")
                answer[item["id"]] = None if cat is None else str(cat)
    except Exception as e:  # the batch is quarantined with its ids and the reply
        problem = f"{type(e).__name__}: {e}"
    return [(i, answer.get(i), problem, json.dumps(ids), raw if problem else None) for i in ids]


def _batch_caller(client: Callable[[str], str], batch_size: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            out: list[tuple] = []
            for start in range(0, len(rows), batch_size):
                out.extend(_ask_batch(client, rows.iloc[start : start + batch_size]))
            yield pd.DataFrame(out, columns=["id", "category", "error", "batch_ids", "bad_reply"])

    return run


def categorize_batches(products: DataFrame, client: Callable[[str], str], batch_size: int = 7, partitions: int | None = None) -> DataFrame:
    """Sends uncategorized products in JSON batches of at most `batch_size`; joins categories back by id.

    Batches are cut inside each task, so no global numbering is needed.
    Returns (id, category, error, batch_ids, bad_reply); rows with an error
    belong to batches whose call failed or whose reply, kept whole, can't be used.
    """
    n = partitions or products.sparkSession.sparkContext.defaultParallelism
    todo = products.where(F.col("category").isNull()).select("id", "product_name", "about_product")
    return todo.repartition(n).mapInPandas(
        _batch_caller(client, batch_size), "id long, category string, error string, batch_ids string, bad_reply string"
    )


DESCRIBE_INSTRUCTION = "Write an improved product description from this product record. Reply with the description only."


def description_requests(products: DataFrame) -> DataFrame:
    """Per product, the product record as JSON (NULL fields left out) and a user-only chat request."""
    record = F.to_json(F.struct("product_name", "description", "brand", "category"))
    msg = F.concat(F.lit(DESCRIBE_INSTRUCTION + "\n"), record)
    request = F.to_json(F.struct(F.array(F.struct(F.lit("user").alias("role"), msg.alias("content"))).alias("messages")))
    return products.select("id", record.alias("request_json"), request.alias("request"))


def improve_descriptions(products: DataFrame, client: Callable[[str], tuple], **call_options) -> DataFrame:
    """An improved description per product from the first choice of the reply; nothing is written back.

    Replies are stored before they are returned, so reading them again calls no model.
    """
    replies = cut_lineage(chat_completions(description_requests(products), client, **call_options))
    first = F.from_json("response", RESPONSE_SCHEMA)["result"]["choices"]
    return replies.select(
        "id",
        "request_json",
        F.when(F.col("error").isNull(), F.try_element_at(first, F.lit(1))["message"]["content"]).alias("new_description"),
        "error",
    )


def marketing_material(requests: DataFrame, products: DataFrame, client: Callable[[str], tuple], **call_options) -> DataFrame:
    """Generated material per request as (request_id, name, value) rows.

    `requests` holds (request_id, categories array, instruction); each gets
    the JSON product list of its categories as context.
    """
    wanted = requests.select("request_id", F.explode("categories").alias("category")).distinct()
    chosen = products.join(wanted, "category").select("request_id", "id", "product_name", "color", "category", "model_name", "description")
    fields = F.struct(
        F.col("id"), F.col("product_name").alias("productName"), F.col("color"), F.col("category"),
        F.col("model_name").alias("model"), F.col("description"),
    )
    packed = F.struct(F.col("id").alias("o"), fields.alias("v"))
    context = chosen.groupBy("request_id").agg(
        F.to_json(F.transform(F.array_sort(F.collect_list(packed)), lambda x: x["v"]), {"ignoreNullFields": "false"}).alias("context")
    )
    with_ctx = requests.join(context, "request_id", "left").select(
        "request_id", chat_request(F.col("instruction"), F.coalesce("context", F.lit("[]"))).alias("request")
    )
    # Both branches below read the replies; storing them keeps it at one call a request.
    replies = cut_lineage(chat_completions(with_ctx, client, **call_options))
    content = F.try_element_at(F.from_json("response", RESPONSE_SCHEMA)["result"]["choices"], F.lit(1))["message"]["content"]
    with_content = replies.select("request_id", "error", content.alias("content"))
    ok = is_object("content")
    good = with_content.where(ok & F.col("error").isNull()).select(
        "request_id", F.explode(open_json("content")).alias("name", "value")
    )
    bad = with_content.where(~ok | F.col("error").isNotNull()).select(
        "request_id", F.lit(None).cast("string").alias("name"),
        F.coalesce(F.col("error"), F.lit("reply is not a JSON object")).alias("value"),
    )
    return good.unionByName(bad)


ANSWER_SYSTEM = (
    "You answer questions about products using only the products given. Reply with a JSON object with "
    "fields answer, products (comma-separated product ids) and thoughts."
)
ANSWER_SCHEMA = "struct<answer: string, products: string, thoughts: string>"


def answer_with_retrieval(
    questions: DataFrame,
    corpus: DataFrame,
    embed: Callable[[str], list],
    chat: Callable[[str], tuple],
    k: int = 10,
    stored: str | None = None,
    **call_options,
) -> DataFrame:
    """Answers (conv_id, turn, text) questions from the k nearest products; a reply row is always returned.

    `stored` is the folder of the products' usable vectors, if `store_vectors` has
    stored them; else each call stores them anew.
    """
    embedded = map_calls(questions.select("conv_id", "turn", "text"), ["text"], embed, "vector array<float>", **call_options)
    embedded = cut_lineage(embedded.withColumn("query_id", F.xxhash64("conv_id", "turn")))
    ctx = retrieval_context(corpus, embedded.where(F.col("error").isNull()).select("query_id", "vector"), k, stored)
    user = F.concat(F.lit("Question: "), F.coalesce("text", F.lit("")), F.lit("\nProducts: "), F.coalesce("context", F.lit("[]")))
    requests = embedded.join(ctx, "query_id", "left").select(
        "conv_id", "turn", F.col("error").alias("embed_error"), chat_request(ANSWER_SYSTEM, user).alias("request")
    )
    replies = cut_lineage(map_calls(requests, ["request"], chat, "status int, response string", **call_options).drop("request"))
    content = F.try_element_at(F.from_json("response", RESPONSE_SCHEMA)["result"]["choices"], F.lit(1))["message"]["content"]
    parsed = replies.select("conv_id", "turn", "embed_error", F.col("error").alias("chat_error"), content.alias("content"))
    is_obj = is_object("content")
    reply = F.when(is_obj, F.from_json("content", ANSWER_SCHEMA))
    error = F.coalesce(F.col("embed_error"), F.col("chat_error"), F.when(~is_obj, F.lit("reply is not a JSON object")))
    ids = F.filter(
        F.transform(F.split(F.col("r.products"), ","), lambda p: F.trim(p).try_cast("bigint")), lambda x: x.isNotNull()
    )
    return parsed.select("conv_id", "turn", reply.alias("r"), error.alias("error")).select(
        "conv_id",
        "turn",
        F.when(F.col("error").isNull(), F.col("r.answer")).alias("answer"),
        F.when(F.col("error").isNull(), ids).alias("products"),
        F.when(F.col("error").isNull(), F.col("r.thoughts")).alias("thoughts"),
        "error",
    )


def embed_products(need: DataFrame, embed: Callable[[str], list], dim: int = 1536, **call_options) -> DataFrame:
    """The vector or the error for each row of `need(id, embedding_text)`; a vector of a wrong length is an error."""
    got = map_calls(need, ["embedding_text"], embed, "vector array<float>", **call_options)
    wrong = F.when(F.col("vector").isNotNull() & (F.size("vector") != dim), F.lit("wrong vector length"))
    return got.select(
        "id",
        "embedding_text",
        F.when(F.size("vector") == dim, F.col("vector")).alias("vector"),
        F.coalesce("error", wrong).alias("embed_error"),
        F.current_timestamp().alias("embedded_at"),
    )


def backfill_table(
    spark: SparkSession,
    table: str,
    saved: str,
    embed: Callable[[str], list],
    dim: int = 1536,
    rows_per_commit: int = 100_000,
    **call_options,
) -> DataFrame:
    """Embeds the products of the table at `table` that lack a usable vector and writes the vectors back by id.

    Vectors are kept at `saved` as they come, `rows_per_commit` at a time, so
    a rerun after a stop sends only texts without a vector there. Failed calls
    are sent again. Returns each product's `id`, `embedding_text` (NULL for
    products that had a vector), `product_description_vector` and `embed_error`.
    """
    from lakeside.operators.lake import replace_table

    stored = "product_description_vector"
    current = spark.read.parquet(table)
    need = cut_lineage(
        current.where(~usable(stored, dim)).select("id", embedding_text("product_name", "description").alias("embedding_text"))
    )
    key = ["id", "embedding_text"]
    kept = run_once(
        need, key, lambda df: embed_products(df, embed, dim, **call_options), saved, "embed_error IS NULL", rows_per_commit
    )
    vectors = kept.where("embed_error IS NULL").select(*key, "vector")
    failures = kept.groupBy(*key).agg(F.max_by("embed_error", "embedded_at").alias("embed_error"))
    outcome = need.join(vectors, key, "left").join(failures, key, "left")
    merged = current.join(outcome, "id", "left").withColumns(
        {
            stored: F.when(F.col("embedding_text").isNotNull(), F.col("vector")).otherwise(F.col(stored)),
            "embed_error": F.when(F.col("vector").isNull(), F.col("embed_error")),
        }
    )
    path = new_output_dir(spark, "backfill")
    merged.select(*current.columns, "embedding_text", "embed_error").write.parquet(path)
    result = spark.read.parquet(path)
    replace_table(result.select(*current.columns), table)
    return result.select("id", "embedding_text", stored, "embed_error")
