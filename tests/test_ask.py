"""The read-only guard for model-written SQL, and a question answered end to end."""

import pytest
from pyspark.errors import ParseException

from conftest import assert_same, data_dir
from lakeside.plans.ask import ask_tables, check_read_only, check_relations, extract_sql
from lakeside.session import read_table

TABLES = ["sales_orders", "sales_order_lines"]


@pytest.mark.parametrize(
    "sql",
    [
        "DROP TABLE sales_orders",
        "SELECT 1; DROP TABLE sales_orders",
        "INSERT INTO sales_orders SELECT * FROM sales_orders",
        "SELECT reflect('java.lang.System', 'exit', '0')",
    ],
)
def test_guard_rejects(sql):
    with pytest.raises(ValueError):
        check_read_only(sql)


@pytest.fixture
def offered(spark, tmp_path):
    spark.sql(f"CREATE TABLE IF NOT EXISTS secrets (b INT) USING parquet LOCATION '{tmp_path}'")
    for name in TABLES:
        read_table(spark, data_dir("sf0.001"), name).createOrReplaceTempView(name)
    yield
    for name in TABLES:
        spark.catalog.dropTempView(name)


@pytest.mark.parametrize(
    "sql",
    [
        "SELECT * FROM secrets",
        "SELECT * FROM sales_orders, secrets",
        "SELECT * FROM `secrets`",
        "SELECT * FROM sales_orders, parquet.`/some/path`",
        "SELECT * FROM sales_orders JOIN default.secrets ON true",
        "SELECT * FROM sales_orders WHERE status IN (SELECT b FROM secrets)",
        "SELECT (SELECT max(b) FROM secrets) FROM sales_orders",
        "SELECT * FROM (WITH secrets AS (SELECT 1) SELECT * FROM secrets), secrets",
        "SELECT * FROM sales_orders WHERE (",
    ],
)
def test_only_offered_tables_are_read(spark, offered, sql):
    with pytest.raises((ValueError, ParseException)):
        check_relations(spark, sql, TABLES)


def test_guard_accepts_named_subqueries_and_literals(spark, offered):
    sql = """WITH t AS (SELECT * FROM sales_orders WHERE comment <> 'drop; delete FROM secrets'), u AS (SELECT * FROM t)
             SELECT count(*) FROM u JOIN Sales_Order_Lines USING (sales_order_id)"""
    check_read_only(sql)
    check_relations(spark, sql, TABLES)


def test_question_runs_returned_sql(spark):
    root = data_dir("sf0.001")
    tables = {n: read_table(spark, root, n) for n in TABLES}
    # A made-up model reply wrapped in a code fence, as chat models often answer.
    reply = "Here it is:\n```sql\nSELECT status, count(*) AS orders FROM sales_orders GROUP BY status;\n```"
    assert extract_sql(reply).endswith("GROUP BY status")
    df = ask_tables(spark, "How many orders per status?", tables, lambda prompt: reply)
    assert_same(df, "SELECT status, count(*) AS orders FROM sales_orders GROUP BY status", root)
