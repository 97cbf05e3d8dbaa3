"""Physical plans: filters reach the scans, top-k stays bounded, relational reports stay in the JVM."""

from conftest import data_dir
from lakeside.plans import workload
from lakeside.session import read_table


def plan_of(df) -> str:
    """The formatted physical plan, as `explain("formatted")` prints it."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_slowest_queries_pushes_filters_and_limits(spark):
    history = read_table(spark, data_dir("sf0.001"), "request_history")
    plan = plan_of(workload.slowest_queries(history))
    assert "EqualTo(status,Succeeded)" in plan and "In(program_name" in plan
    assert "TakeOrderedAndProject" in plan
    assert "BroadcastHashJoin" in plan


def test_histogram_reads_only_needed_columns(spark):
    history = read_table(spark, data_dir("sf0.001"), "request_history")
    plan = plan_of(workload.queue_delay_histogram(history))
    schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "label" not in schema and "command" in schema and "row_count" not in schema
