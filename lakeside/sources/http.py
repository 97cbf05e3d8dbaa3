"""Keyed HTTP fetches run on executors."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeside.operators.external import map_calls, run_once


def fetch_by_key(
    keys: DataFrame,
    fetcher: Callable[[int], tuple],
    results: str,
    strict: bool = False,
    **call_options,
) -> DataFrame:
    """Calls `fetcher(key)` once per distinct key on executors: (key, status, body, error).

    Results are stored at `results` keyed by key; a rerun (or a retried
    job) fetches only keys not stored yet. In strict mode any status other
    than 200, or any error, fails the job after the results are stored.
    """
    todo = keys.select("key").distinct()
    out = run_once(
        todo, ["key"], lambda df: map_calls(df, ["key"], fetcher, "status int, body string", **call_options), results
    )
    if strict:
        bad = out.where(F.col("error").isNotNull() | ~F.coalesce(F.col("status") == 200, F.lit(False))).limit(1).count()
        if bad:
            raise RuntimeError(f"fetch failed for some keys; see {os.path.basename(results)}")
    return out.select("key", "status", "body", "error")
