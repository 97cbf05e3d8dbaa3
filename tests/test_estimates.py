"""Approximate reports against exact pandas answers within their allowed error."""

import math

from conftest import data_dir
from lakeside.plans.workload import daily_distinct_logins, elapsed_percentiles
from lakeside.session import read_table


def _history(spark, folder):
    df = read_table(spark, data_dir(folder), "request_history")
    pdf = df.toPandas().drop_duplicates("distributed_statement_id")
    return df, pdf


def test_elapsed_percentiles_ranks(spark):
    df, pdf = _history(spark, "sf0.01")
    ok = pdf[(pdf.status == "Succeeded") & pdf.total_elapsed_time_ms.notna()].copy()
    ok["day"] = ok.start_time.dt.date
    ok["program_name"] = ok.program_name.fillna("<none>")
    groups = {k: sorted(g.total_elapsed_time_ms.astype("int64")) for k, g in ok.groupby(["day", "program_name"])}
    got = elapsed_percentiles(df).collect()
    assert len(got) == len(groups)
    for r in got:
        vals = groups[(r["day"], r["program_name"] if r["program_name"] is not None else "<none>")]
        n = len(vals)
        assert r["statements"] == n
        for q, v in ((0.5, r["p50"]), (0.95, r["p95"]), (0.99, r["p99"])):
            want = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, "value not in group"
            slack = 0 if n < 100 else 0.01 * n
            assert min(abs(k - want) for k in ranks) <= slack


def test_distinct_logins_close_to_exact(spark):
    df, pdf = _history(spark, "sf0.01")
    pdf["day"] = pdf.submit_time.dt.date
    pdf["login"] = pdf.login_name.str.strip().str.lower()
    exact = pdf.groupby("day").agg(statements=("distributed_statement_id", "size"), logins=("login", "nunique"))
    got = {r["day"]: r for r in daily_distinct_logins(df).collect()}
    assert set(got) == set(exact.index)
    for day, row in exact.iterrows():
        assert got[day]["statements"] == row.statements
        est = got[day]["distinct_logins"]
        if row.logins < 100:
            assert est == row.logins
        else:
            assert abs(est - row.logins) <= 0.05 * row.logins
