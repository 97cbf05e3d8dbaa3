"""Questions in plain language answered by model-written Spark SQL over named tables.

The model sees the tables' schemas (from their DataFrames) plus notes on
how they relate, and returns one Spark SQL query. The query is accepted
only if it is a single read-only SELECT (or WITH) over the offered tables,
calling no function that reaches outside Spark; it then runs as an
ordinary distributed query. This is a guard, not a sandbox: run it with
read-only access to the data.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

FORBIDDEN_WORDS = [
    "insert", "update", "delete", "merge", "drop", "create", "alter", "truncate", "grant", "revoke", "call",
    "set", "reset", "use", "load", "refresh", "cache", "uncache", "add", "msck", "analyze", "export", "import",
]
FORBIDDEN_FUNCTIONS = ["reflect", "java_method", "try_reflect", "read_files", "input_file_name", "current_user", "session_user"]


def schema_text(tables: dict[str, DataFrame]) -> str:
    """One line per table: its name and typed columns."""
    return "\n".join(
        f"{name}({', '.join(f'{f.name} {f.dataType.simpleString()}' for f in df.schema.fields)})" for name, df in tables.items()
    )


def sql_prompt(question: str, tables: dict[str, DataFrame], notes: str = "") -> str:
    return (
        "Write one Spark SQL SELECT query that answers the question. Use only these tables:\n"
        + schema_text(tables)
        + (f"\nNotes:\n{notes}" if notes else "")
        + f"\nQuestion: {question}\nReply with the SQL only."
    )


def extract_sql(reply: str) -> str:
    """The SQL inside a reply, without code fences or a trailing semicolon."""
    m = re.search(r"```(?:sql)?\s*(.*?)```", reply, re.S | re.I)
    text = (m.group(1) if m else reply).strip()
    return text[:-1].strip() if text.endswith(";") else text


def check_read_only(sql: str) -> None:
    """Raises ValueError unless `sql` is one SELECT/WITH query without forbidden words and functions."""
    body = re.sub(r"'([^']|'')*'", "''", sql)
    low = body.lower()
    if ";" in low:
        raise ValueError("more than one statement")
    if not re.match(r"^\s*(select|with)\b", low):
        raise ValueError("not a SELECT query")
    words = set(re.findall(r"[a-z_][a-z0-9_]*", low))
    bad = words.intersection(FORBIDDEN_WORDS)
    if bad:
        raise ValueError(f"forbidden statement words: {sorted(bad)}")
    calls = set(re.findall(r"([a-z_][a-z0-9_]*)\s*\(", low))
    if calls.intersection(FORBIDDEN_FUNCTIONS):
        raise ValueError(f"forbidden functions: {sorted(calls.intersection(FORBIDDEN_FUNCTIONS))}")


def check_relations(spark: SparkSession, sql: str, allowed_tables: list[str]) -> None:
    """Raises ValueError if the query reads anything but the allowed tables, going by Spark's parsed plan.

    A query may name its own subqueries, but not after a table of the catalog.
    """
    plan = spark.sql(f"EXPLAIN EXTENDED {sql}").first()[0].partition("== Analyzed Logical Plan ==")
    if not plan[1]:
        raise ValueError(f"not a query that Spark can read: {plan[0]}")
    own = {x.strip().lower() for names in re.findall(r"\bCTE \[([^\]]*)\]", plan[0]) for x in names.split(",")}
    read = {x.lower() for x in re.findall(r"'UnresolvedRelation \[([^\]]*)\]", plan[0])}
    allowed = {t.lower() for t in allowed_tables}
    unknown = (read - allowed - own) | {x for x in own - allowed if spark.catalog.tableExists(x)}
    if unknown:
        raise ValueError(f"unknown tables: {sorted(unknown)}")


def ask_tables(
    spark: SparkSession,
    question: str,
    tables: dict[str, DataFrame],
    client: Callable[[str], str],
    notes: str = "",
) -> DataFrame:
    """Asks the model for SQL answering `question`, checks it and runs it over `tables`.

    The tables are offered as temporary views under their names, which go once the query is resolved. The one
    model call happens on the driver; the query itself is distributed.
    """
    sql = extract_sql(client(sql_prompt(question, tables, notes)))
    check_read_only(sql)
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    try:
        check_relations(spark, sql, list(tables))
        return spark.sql(f"SELECT * FROM ({sql}) AS answer")
    finally:
        for name in tables:
            spark.catalog.dropTempView(name)


# How the sales tables relate, for the model.
SALES_NOTES = (
    "sales_order_lines.sales_order_id = sales_orders.sales_order_id; sales_orders.customer_id = customer_addresses.customer_id; "
    "sales_order_lines.product_id = catalog_products.id; a line's amount is order_qty * unit_price; the latest "
    "modified_date version of a line is current."
)
