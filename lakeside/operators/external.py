"""Calls to outside services (models, HTTP endpoints) from executors.

A caller-supplied callable is applied once per row inside `mapInPandas`,
with a timeout per call, a per-partition rate budget and the error kept as
a column instead of failing the job. Results are written once, keyed by
request: rows whose key is already stored are not sent again, so a rerun
after a stop only sends what is missing, and readers see the stored copy
rather than a lazy plan that would call the service again on every action.
"""

from __future__ import annotations

import concurrent.futures
import math
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeside.session import cut_lineage, read_if_present

DEFAULT_TIMEOUT = 120.0
#: Replies that a task holds before it hands them on; one vector as Python numbers takes about 50 kB.
HELD_REPLIES = 500


def _limited(call: Callable, timeout: float):
    pool = concurrent.futures.ThreadPoolExecutor(max_workers=1)

    def run(*args):
        nonlocal pool
        future = pool.submit(call, *args)
        try:
            return future.result(timeout=timeout)
        except concurrent.futures.TimeoutError:
            # The stuck worker is abandoned; later calls get a fresh one.
            pool = concurrent.futures.ThreadPoolExecutor(max_workers=1)
            raise TimeoutError(f"call timed out after {timeout:g} s") from None

    return run


def map_calls(
    df: DataFrame,
    inputs: list[str],
    call: Callable[..., tuple],
    outputs: str,
    timeout: float = DEFAULT_TIMEOUT,
    rate_per_second: float | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Applies `call(*inputs)` to every row; returns the rows with the output columns and `error`.

    `call` returns a tuple matching the `outputs` DDL (without `error`). A
    failure or timeout gives NULL outputs and the error text. The rate
    budget is split evenly over the partitions.
    """
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    per_task = (rate_per_second / n) if rate_per_second else None
    keep = df.columns
    out_names = [p.strip().split(" ")[0] for p in outputs.split(",")]
    schema_ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields) + ", " + outputs + ", error string"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        limited = _limited(call, timeout)
        last = 0.0
        for pdf in (rows.iloc[i : i + HELD_REPLIES] for rows in batches for i in range(0, len(rows), HELD_REPLIES)):
            results, errors = [], []
            for row in pdf[inputs].itertuples(index=False, name=None):
                if per_task:
                    wait = last + 1.0 / per_task - time.monotonic()
                    if wait > 0:
                        time.sleep(wait)
                    last = time.monotonic()
                try:
                    value = limited(*row)
                    results.append(tuple(value) if len(out_names) > 1 else (value,))
                    errors.append(None)
                except Exception as e:  # kept per row
                    results.append((None,) * len(out_names))
                    errors.append(f"{type(e).__name__}: {e}")
            out = pdf[keep].copy()
            for i, name in enumerate(out_names):
                out[name] = [r[i] for r in results]
            out["error"] = errors
            yield out

    return df.repartition(n).mapInPandas(run, schema_ddl)


def run_once(
    requests: DataFrame,
    keys: list[str],
    compute: Callable[[DataFrame], DataFrame],
    results: str,
    settled: str = "true",
    rows_per_commit: int = 100_000,
) -> DataFrame:
    """Computes `compute(pending)` only for requests whose keys are not yet stored at `results`.

    Pending requests are computed in parts of about `rows_per_commit`, each
    stored when it is done, so a stopped run loses one part at most. Stored
    rows for which `settled` is false don't count: their requests are sent
    again. Everything is read back from storage.
    """
    spark = requests.sparkSession
    done = read_if_present(spark, results)
    pending = cut_lineage(
        requests if done is None else requests.join(done.where(settled).select(*keys).distinct(), keys, "left_anti")
    )
    parts = max(1, math.ceil(pending.count() / rows_per_commit))
    for part in range(parts):
        chosen = pending.where(F.pmod(F.xxhash64(*keys), F.lit(parts)) == part)
        compute(chosen).write.mode("append").parquet(results)
    return spark.read.parquet(results)
