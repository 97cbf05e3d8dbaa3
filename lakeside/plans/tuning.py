"""Where the SQL endpoint spends its time: statements alike but for literals, and statements at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeside.functions.time import MICROS_PER_HOUR, MICROS_PER_SECOND
from lakeside.plans.workload import FAILED, HISTORY, STATEMENT_ID, distinct_statements
from lakeside.session import read_table


def statement_shape(command: Column | str) -> Column:
    """A statement with `?` for its text and number literals, and single spaces."""
    c = F.col(command) if isinstance(command, str) else command
    c = F.regexp_replace(c, "'[^']*'", "?")
    c = F.regexp_replace(c, "(?<![A-Za-z0-9_])[0-9]+", "?")
    c = F.regexp_replace(c, "[ \t\r\n]+", " ")
    return F.regexp_replace(c, r"\A | \z", "")


def frequent_statements(history: DataFrame) -> DataFrame:
    """Runs, users, failures and elapsed time of each statement shape."""
    shaped = history.where(F.col("command").isNotNull()).select(
        STATEMENT_ID,
        statement_shape("command").alias("shape"),
        F.lower("login_name").alias("login"),
        (F.col("status") == FAILED).alias("failed"),
        F.col("total_elapsed_time_ms").alias("elapsed"),
        "submit_time",
    )
    once = distinct_statements(shaped, "shape", "login", "failed", "elapsed", "submit_time")
    return once.groupBy("shape").agg(
        F.count("*").alias("statements"),
        F.count_distinct("login").alias("users"),
        F.count_if("failed").alias("failed"),
        F.sum(F.coalesce("elapsed", F.lit(0))).alias("elapsed_ms"),
        F.max("elapsed").alias("slowest_ms"),
        F.max("submit_time").alias("last_submit"),
    )


def run_frequent_statements(spark: SparkSession, root: str) -> DataFrame:
    return frequent_statements(read_table(spark, root, HISTORY))


def statement_concurrency(history: DataFrame) -> DataFrame:
    """For each UTC hour: statements that run in it, the most at one moment, and their average number.

    Starts and ends are added up per moment. A running sum within each second,
    then one over the seconds of an hour, finds the peak, so that no task has
    to sort a busy hour.
    """
    runs = distinct_statements(
        history.select(STATEMENT_ID, F.unix_micros("start_time").alias("start"), F.unix_micros("end_time").alias("end")), "start", "end"
    ).where("end > start")
    first = F.col("start") - F.pmod("start", F.lit(MICROS_PER_HOUR))
    parts = runs.select("start", "end", F.explode(F.sequence(first, F.col("end") - 1, F.lit(MICROS_PER_HOUR))).alias("hour")).select(
        "hour", F.greatest("start", "hour").alias("start"), F.least("end", F.col("hour") + MICROS_PER_HOUR).alias("end")
    )
    totals = parts.groupBy("hour").agg(
        F.count("*").alias("statements"), (F.sum(F.col("end") - F.col("start")) / MICROS_PER_HOUR).alias("average")
    )
    changes = F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("n")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("n")))
    moments = parts.select("hour", F.explode(changes).alias("c")).groupBy("hour", "c.at").agg(F.sum("c.n").alias("n"))
    second = F.col("at") - F.pmod("at", F.lit(MICROS_PER_SECOND))
    within = Window.partitionBy("hour", "second").orderBy("at")
    before = Window.partitionBy("hour").orderBy("second").rowsBetween(Window.unboundedPreceding, -1)
    peaks = (
        moments.withColumn("second", second)
        .withColumn("running", F.sum("n").over(within))
        .groupBy("hour", "second")
        .agg(F.sum("n").alias("n"), F.max("running").alias("top"))
        .withColumn("running", F.coalesce(F.sum("n").over(before), F.lit(0)) + F.col("top"))
        .groupBy("hour")
        .agg(F.max("running").alias("peak"))
    )
    return totals.join(peaks, "hour").select(F.timestamp_micros("hour").alias("hour"), "statements", "peak", "average")


def run_statement_concurrency(spark: SparkSession, root: str) -> DataFrame:
    return statement_concurrency(read_table(spark, root, HISTORY))


# Reference SQL (DuckDB dialect) stating what the reports return.

FREQUENT_STATEMENTS_SQL = r"""
WITH s AS (
  SELECT DISTINCT ON (distributed_statement_id) *,
         regexp_replace(regexp_replace(command, '''[^'']*''', '?', 'g'), '(^|[^A-Za-z0-9_])[0-9]+', '\1?', 'g') AS c
  FROM request_history WHERE command IS NOT NULL
)
SELECT regexp_replace(regexp_replace(c, '[ \t\r\n]+', ' ', 'g'), '\A | \z', '', 'g') AS shape, count(*)::BIGINT AS statements,
       count(DISTINCT lower(login_name))::BIGINT AS users, count(*) FILTER (WHERE status = 'Failed')::BIGINT AS failed,
       sum(coalesce(total_elapsed_time_ms, 0))::BIGINT AS elapsed_ms, max(total_elapsed_time_ms) AS slowest_ms,
       max(submit_time) AS last_submit
FROM s GROUP BY shape
"""

STATEMENT_CONCURRENCY_SQL = """
WITH s AS (
  SELECT DISTINCT distributed_statement_id, epoch_us(start_time) AS a, epoch_us(end_time) AS b
  FROM request_history WHERE end_time > start_time
),
p AS (
  SELECT h, greatest(a, h) AS a, least(b, h + 3600000000) AS b
  FROM (SELECT a, b, unnest(range(a // 3600000000 * 3600000000, b, 3600000000)) AS h FROM s)
),
m AS (
  SELECT h, sum(sum(n)) OVER (PARTITION BY h ORDER BY t) AS running
  FROM (SELECT h, a AS t, 1 AS n FROM p UNION ALL SELECT h, b, -1 FROM p) GROUP BY h, t
)
SELECT make_timestamptz(h) AS hour, count(*)::BIGINT AS statements,
       (SELECT max(running) FROM m WHERE m.h = p.h)::BIGINT AS peak, sum(b - a) / 3600000000 AS average
FROM p GROUP BY h
"""
