"""Reports over the SQL endpoint's statement history (`request_history`).

Statement exports repeat some rows whole, so every report counts a
statement id once. Deduplication is done on the narrowest projection a
report needs, after its filters, so the shuffle moves only the columns the
report reads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakeside.functions.json import is_document, label_fields
from lakeside.functions.time import seconds_between, utc_date, utc_timestamp
from lakeside.operators.relational import bucket_case, percent_of_total
from lakeside.session import read_table

HISTORY = "request_history"
STATEMENT_ID = "distributed_statement_id"

# Session-setup call that client drivers issue before real work.
SESSION_SETUP = "sys.sp_set_session_context"
SESSION_SETUP_CALL = "EXEC sys.sp_set_session_context"

# Queue-delay buckets: lower edges in seconds (inclusive) and their labels.
DELAY_EDGES = [1, 2, 5, 10, 30, 60, 120]
DELAY_LABELS = ["<1s", "1-2s", "2-5s", "5-10s", "10-30s", "30-60s", "60-120s", "120s+"]

# Client programs whose statements the slow-query report looks at.
CLIENT_PROGRAMS = [
    "Core .Net SqlClient Data Provider",
    ".Net SqlClient Data Provider",
    "Framework Microsoft SqlClient Data Provider",
    "PowerBIPremium-DirectQuery",
]

FAILED = "Failed"
CANCELED = "Canceled"
SUCCEEDED = "Succeeded"


def _history(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, HISTORY)


def distinct_statements(history: DataFrame, *columns: str) -> DataFrame:
    """One row per statement id with the given columns.

    Repeated export rows are whole-row copies, so any copy's values serve.
    """
    cols = [c for c in columns if c != STATEMENT_ID]
    if not cols:
        return history.select(STATEMENT_ID).distinct()
    return history.groupBy(STATEMENT_ID).agg(*[F.first(c, ignorenulls=False).alias(c) for c in cols])


def queue_delay_histogram(
    history: DataFrame,
    lo: str = "2025-04-01 00:00:00",
    hi: str = "2025-05-01 00:00:00",
    labels: list[str] | None = None,
) -> DataFrame:
    """Statements per submit-to-start delay bucket, with each bucket's share.

    Keeps statements started strictly between `lo` and `hi` (UTC) whose
    command is not a session-setup call. Delay counts whole-second
    boundaries crossed. Largest bucket first.
    """
    kept = history.where(
        (F.col("start_time") > utc_timestamp(lo))
        & (F.col("start_time") < utc_timestamp(hi))
        & ~F.col("command").startswith(SESSION_SETUP_CALL)
    )
    bucketed = kept.select(
        STATEMENT_ID,
        bucket_case(seconds_between("submit_time", "start_time"), DELAY_EDGES, labels or DELAY_LABELS).alias(
            "timetaken"
        ),
    )
    counts = bucketed.groupBy("timetaken").agg(F.count_distinct(STATEMENT_ID).alias("totalqueries"))
    return percent_of_total(counts, "totalqueries", "percentage").orderBy(
        F.col("totalqueries").desc(), F.col("timetaken")
    )


def run_queue_delay_histogram(spark: SparkSession, root: str) -> DataFrame:
    return queue_delay_histogram(_history(spark, root))


SLOW_COLUMNS = [
    "distributed_statement_id",
    "program_name",
    "data_scanned_disk_mb",
    "data_scanned_memory_mb",
    "data_scanned_remote_storage_mb",
    "command",
    "total_elapsed_time_ms",
    "start_time",
    "end_time",
    "allocated_cpu_time_ms",
    "status",
    "row_count",
]


def slowest_queries(
    history: DataFrame,
    since: str = "2025-05-11 00:00:00",
    programs: list[str] | None = None,
    k: int = 20,
) -> DataFrame:
    """The k slowest successful client statements started after `since`.

    The ranking runs on (id, elapsed) pairs only; the k winners are then
    joined back to their full rows, so wide command texts never shuffle.
    Labels are parsed for the winners alone.
    """
    kept = history.where(
        F.col("program_name").isin(programs or CLIENT_PROGRAMS)
        & (F.col("start_time") > utc_timestamp(since))
        & (F.col("status") == SUCCEEDED)
        & ~F.col("command").contains(SESSION_SETUP)
    )
    ranked = (
        kept.groupBy(STATEMENT_ID)
        .agg(F.max("total_elapsed_time_ms").alias("_elapsed"))
        .orderBy(F.col("_elapsed").desc_nulls_last(), F.col(STATEMENT_ID))
        .limit(k)
        .withColumn(
            "rank",
            F.row_number().over(Window.orderBy(F.col("_elapsed").desc_nulls_last(), F.col(STATEMENT_ID))).cast(
                "int"
            ),
        )
        .select(STATEMENT_ID, "rank")
    )
    winners = (
        kept.join(F.broadcast(ranked), STATEMENT_ID)
        .dropDuplicates([STATEMENT_ID])
        .withColumn("_fields", label_fields("label"))
    )
    return winners.select(
        "rank",
        *[F.translate("command", "\r\n", "").alias("command") if c == "command" else F.col(c) for c in SLOW_COLUMNS],
        "_fields.DatasetId",
        "_fields.ReportId",
        "_fields.VisualId",
        "_fields.Operation",
        "label",
    ).orderBy("rank")


def run_slowest_queries(spark: SparkSession, root: str) -> DataFrame:
    return slowest_queries(_history(spark, root))


def distinct_programs(history: DataFrame) -> DataFrame:
    """Every client program name seen, compared exactly; NULL is one row."""
    return history.select("program_name").distinct()


def run_distinct_programs(spark: SparkSession, root: str) -> DataFrame:
    return distinct_programs(_history(spark, root))


def distinct_operations(history: DataFrame) -> DataFrame:
    """Operations named by the first source of statement labels; NULL is one row."""
    return history.select(label_fields("label").getField("Operation").alias("Operation")).distinct()


def run_distinct_operations(spark: SparkSession, root: str) -> DataFrame:
    return distinct_operations(_history(spark, root))


def statement_label_fields(history: DataFrame) -> DataFrame:
    """One row per statement with its label parsed once."""
    one = distinct_statements(history.select(STATEMENT_ID, "label"), "label")
    return one.select(
        STATEMENT_ID,
        is_document("label").alias("is_json"),
        label_fields("label").alias("_f"),
    ).select(STATEMENT_ID, "is_json", "_f.*")


def run_statement_label_fields(spark: SparkSession, root: str) -> DataFrame:
    return statement_label_fields(_history(spark, root))


def dataset_cost_totals(history: DataFrame) -> DataFrame:
    """Statements, logins, CPU and elapsed time per semantic dataset in labels."""
    one = distinct_statements(
        history.select(
            STATEMENT_ID, "label", "login_name", "allocated_cpu_time_ms", "total_elapsed_time_ms", "status"
        ),
        "label",
        "login_name",
        "allocated_cpu_time_ms",
        "total_elapsed_time_ms",
        "status",
    )
    return (
        one.withColumn("DatasetId", label_fields("label").getField("DatasetId"))
        .groupBy("DatasetId")
        .agg(
            F.count(F.lit(1)).alias("statements"),
            F.count_distinct("login_name").alias("logins"),
            F.coalesce(F.sum("allocated_cpu_time_ms"), F.lit(0)).cast("long").alias("cpu_ms"),
            F.coalesce(F.sum("total_elapsed_time_ms"), F.lit(0)).cast("long").alias("elapsed_ms"),
            F.count(F.when(F.col("status") == FAILED, 1)).alias("failed"),
        )
    )


def run_dataset_cost_totals(spark: SparkSession, root: str) -> DataFrame:
    return dataset_cost_totals(_history(spark, root))


def program_failure_rates(history: DataFrame) -> DataFrame:
    """Daily failed and canceled statements per client program, with the failure share."""
    one = distinct_statements(
        history.select(STATEMENT_ID, "submit_time", "program_name", "status"), "submit_time", "program_name", "status"
    )
    counts = (
        one.groupBy(utc_date("submit_time").alias("day"), "program_name")
        .agg(
            F.count(F.lit(1)).alias("statements"),
            F.count(F.when(F.col("status") == FAILED, 1)).alias("failed"),
            F.count(F.when(F.col("status") == CANCELED, 1)).alias("canceled"),
        )
    )
    return counts.withColumn("failure_pct", F.col("failed").cast("double") * 100.0 / F.col("statements"))


def run_program_failure_rates(spark: SparkSession, root: str) -> DataFrame:
    return program_failure_rates(_history(spark, root))


def elapsed_percentiles(history: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Daily approximate median, p95 and p99 elapsed time per client program.

    Uses Spark's mergeable quantile sketch, so memory per group is bounded by
    `accuracy` however large a group grows; the rank error is at most
    statements / accuracy.
    """
    one = distinct_statements(
        history.where((F.col("status") == SUCCEEDED) & F.col("total_elapsed_time_ms").isNotNull()).select(
            STATEMENT_ID, "start_time", "program_name", "total_elapsed_time_ms"
        ),
        "start_time",
        "program_name",
        "total_elapsed_time_ms",
    )
    q = F.percentile_approx("total_elapsed_time_ms", [0.5, 0.95, 0.99], accuracy)
    return (
        one.groupBy(utc_date("start_time").alias("day"), "program_name")
        .agg(F.count(F.lit(1)).alias("statements"), q.alias("_q"))
        .select(
            "day",
            "program_name",
            "statements",
            F.col("_q")[0].cast("long").alias("p50"),
            F.col("_q")[1].cast("long").alias("p95"),
            F.col("_q")[2].cast("long").alias("p99"),
        )
    )


def run_elapsed_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return elapsed_percentiles(_history(spark, root))


def normalized_login(login: Column | str) -> Column:
    """Login name compared ignoring case and surrounding spaces."""
    c = F.col(login) if isinstance(login, str) else login
    return F.lower(F.trim(c))


def daily_distinct_logins(history: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Distinct statements and an estimate of distinct logins per UTC submit day.

    Logins are counted with a mergeable HyperLogLog sketch (bounded memory per
    day); it is exact in its list and set modes for small counts.
    """
    one = distinct_statements(history.select(STATEMENT_ID, "submit_time", "login_name"), "submit_time", "login_name")
    return one.groupBy(utc_date("submit_time").alias("day")).agg(
        F.count(F.lit(1)).alias("statements"),
        F.hll_sketch_estimate(F.hll_sketch_agg(normalized_login("login_name"), lg_config_k))
        .cast("double")
        .alias("distinct_logins"),
    )


def run_daily_distinct_logins(spark: SparkSession, root: str) -> DataFrame:
    return daily_distinct_logins(_history(spark, root))


# Reference SQL (DuckDB dialect, tables registered as views under their names)
# stating what each report returns; the tests compare the reports with them.

_DEDUP = "WITH h AS (SELECT DISTINCT * FROM request_history)"

QUEUE_DELAY_HISTOGRAM_SQL = (
    _DEDUP
    + """,
k AS (
  SELECT (epoch_us(start_time) // 1000000) - (epoch_us(submit_time) // 1000000) AS delay
  FROM h
  WHERE start_time > TIMESTAMPTZ '2025-04-01 00:00:00+00'
    AND start_time < TIMESTAMPTZ '2025-05-01 00:00:00+00'
    AND NOT starts_with(command, 'EXEC sys.sp_set_session_context')
),
b AS (
  SELECT CASE WHEN delay < 1 THEN '<1s' WHEN delay < 2 THEN '1-2s' WHEN delay < 5 THEN '2-5s'
              WHEN delay < 10 THEN '5-10s' WHEN delay < 30 THEN '10-30s' WHEN delay < 60 THEN '30-60s'
              WHEN delay < 120 THEN '60-120s' WHEN delay >= 120 THEN '120s+' END AS timetaken
  FROM k
)
SELECT timetaken, count(*)::BIGINT AS totalqueries,
       100.0 * count(*) / sum(count(*)) OVER () AS percentage
FROM b GROUP BY timetaken
"""
)

# Whole-text JSON object or array, then the scalar fields of a label.
_LABEL_JSON = """
  CASE WHEN json_valid(label) AND left(ltrim(label), 1) IN ('{', '[') THEN label::JSON END"""
_SCALAR = """CASE WHEN json_type(j, '{p}') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(j, '{p}') END"""


def _fields_sql() -> str:
    return ",\n  ".join(
        _SCALAR.format(p=p) + f" AS {n}"
        for n, p in [
            ("DatasetId", "$.DatasetId"),
            ("ReportId", "$.Sources[0].ReportId"),
            ("VisualId", "$.Sources[0].VisualId"),
            ("Operation", "$.Sources[0].Operation"),
        ]
    )


SLOWEST_QUERIES_SQL = (
    _DEDUP
    + """,
k AS (
  SELECT * FROM h
  WHERE program_name IN ('Core .Net SqlClient Data Provider', '.Net SqlClient Data Provider',
                         'Framework Microsoft SqlClient Data Provider', 'PowerBIPremium-DirectQuery')
    AND start_time > TIMESTAMPTZ '2025-05-11 00:00:00+00' AND status = 'Succeeded'
    AND NOT contains(command, 'sys.sp_set_session_context')
  ORDER BY total_elapsed_time_ms DESC NULLS LAST, distributed_statement_id LIMIT 20
),
j AS (SELECT *, """
    + _LABEL_JSON
    + """ AS j FROM k)
SELECT CAST(row_number() OVER (ORDER BY total_elapsed_time_ms DESC NULLS LAST, distributed_statement_id) AS INT) AS rank,
  distributed_statement_id, program_name, data_scanned_disk_mb, data_scanned_memory_mb,
  data_scanned_remote_storage_mb, replace(replace(command, chr(13), ''), chr(10), '') AS command,
  total_elapsed_time_ms, start_time, end_time, allocated_cpu_time_ms, status, row_count,
  """
    + _fields_sql()
    + """, label
FROM j
"""
)

DISTINCT_PROGRAMS_SQL = "SELECT DISTINCT program_name FROM request_history"

DISTINCT_OPERATIONS_SQL = (
    "WITH j AS (SELECT " + _LABEL_JSON + " AS j FROM request_history)\nSELECT DISTINCT "
    + _SCALAR.format(p="$.Sources[0].Operation")
    + " AS Operation FROM j"
)

STATEMENT_LABEL_FIELDS_SQL = (
    _DEDUP
    + ", j AS (SELECT distributed_statement_id, "
    + _LABEL_JSON
    + """ AS j FROM h)
SELECT distributed_statement_id, j IS NOT NULL AS is_json, """
    + _fields_sql()
    + " FROM j"
)

DATASET_COST_TOTALS_SQL = (
    _DEDUP
    + ", j AS (SELECT *, "
    + _LABEL_JSON
    + """ AS j FROM h),
f AS (SELECT *, """
    + _SCALAR.format(p="$.DatasetId")
    + """ AS DatasetId FROM j)
SELECT DatasetId, count(*)::BIGINT AS statements, count(DISTINCT login_name)::BIGINT AS logins,
  coalesce(sum(allocated_cpu_time_ms), 0)::BIGINT AS cpu_ms,
  coalesce(sum(total_elapsed_time_ms), 0)::BIGINT AS elapsed_ms,
  count(*) FILTER (WHERE status = 'Failed')::BIGINT AS failed
FROM f GROUP BY DatasetId
"""
)

PROGRAM_FAILURE_RATES_SQL = (
    _DEDUP
    + """
SELECT CAST(timezone('UTC', submit_time) AS DATE) AS day, program_name, count(*)::BIGINT AS statements,
  count(*) FILTER (WHERE status = 'Failed')::BIGINT AS failed,
  count(*) FILTER (WHERE status = 'Canceled')::BIGINT AS canceled,
  100.0 * count(*) FILTER (WHERE status = 'Failed') / count(*) AS failure_pct
FROM h GROUP BY ALL
"""
)
