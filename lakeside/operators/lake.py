"""Changes to Parquet lake tables given by path.

Plain Parquet has no transaction log, so every change is staged: the new
rows are written to a fresh folder first, and the table is then replaced
from that copy with Spark's own overwrite (whole table, or only the touched
partitions with dynamic partition overwrite). The plan that replaces the
table never reads the table itself. These jobs assume a single writer and
are not atomic for concurrent readers.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import reduce
from operator import and_
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, DecimalType, NumericType, StringType, TimestampType

from lakeside.session import cut_lineage, new_output_dir, remove_output


@contextmanager
def staged(df: DataFrame) -> Iterator[DataFrame]:
    """The stored rows of `df`, removed once the block has run; after a failure they stay."""
    path = new_output_dir(df.sparkSession, "staging")
    df.write.parquet(path)
    yield df.sparkSession.read.parquet(path)
    remove_output(df.sparkSession, path)


def _overwrite(df: DataFrame, path: str, partition_by: list[str] | None, mode: str) -> None:
    """Overwrites with few files per partition; rows of large partitions are spread over several tasks."""
    if partition_by:
        df.hint("rebalance", *partition_by).write.mode("overwrite").option("partitionOverwriteMode", mode).partitionBy(
            *partition_by
        ).parquet(path)
    else:
        df.write.mode("overwrite").parquet(path)


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Stages `df`, then overwrites the whole table at `path` from the staged copy."""
    with staged(df) as rows:
        _overwrite(rows, path, partition_by, "static")


def overwrite_partitions(
    df: DataFrame,
    path: str,
    partition_by: list[str],
    empty_partitions: list[dict] | None = None,
    stage: bool = True,
) -> None:
    """Replaces only the partitions present in `df`; every other partition keeps its files.

    With `stage` (the default) the new rows are written to a staging folder
    first, which is required whenever `df` is computed from the table being
    replaced; a caller whose rows come from elsewhere may skip it.

    Dynamic overwrite leaves a partition alone when the batch has no rows for
    it, so partitions a reload empties must be named in `empty_partitions`;
    their data files are replaced by one without rows.
    """
    if stage:
        with staged(df) as rows:
            overwrite_partitions(rows, path, partition_by, empty_partitions, stage=False)
        return
    _overwrite(df, path, partition_by, "dynamic")
    for values in empty_partitions or []:
        here = reduce(and_, (F.col(c).eqNullSafe(F.lit(v)) for c, v in values.items()))
        if not df.where(here).isEmpty():
            continue
        file = df.sparkSession.read.parquet(path).where(here).select("_metadata.file_path").first()
        if file:
            folder = unquote(file[0]).rsplit("/", 1)[0]
            df.drop(*partition_by).limit(0).write.mode("overwrite").parquet(folder)


def update_where(
    spark: SparkSession,
    path: str,
    assignments: dict[str, Column],
    where: Column,
    partition_by: list[str] | None = None,
) -> None:
    """Sets columns on the rows matching `where`; rows where it is NULL are unchanged.

    On a partitioned table only partitions holding a matching row are read
    and rewritten. Without partitions, or if rows move to other ones, the table
    is rewritten whole.
    """
    table = spark.read.parquet(path)
    hit = F.coalesce(where, F.lit(False))
    changed = table.withColumns(
        {c: F.when(hit, v.cast(table.schema[c].dataType)).otherwise(F.col(c)) for c, v in assignments.items()}
    )
    _rewrite(table, changed, table.where(hit), path, partition_by, assignments)


def _rewrite(
    table: DataFrame, changed: DataFrame, hits: DataFrame, path: str, partition_by: list[str] | None, columns: Iterable[str]
) -> None:
    """Replaces `table` by `changed`: only partitions with a row in `hits`, unless `columns` has a partition column."""
    if not partition_by or set(partition_by) & set(columns):
        replace_table(changed, path, partition_by)
        return
    touched = hits.select(*partition_by).distinct().toDF(*(f"__{c}" for c in partition_by))
    same = reduce(and_, (F.col(c).eqNullSafe(F.col(f"__{c}")) for c in partition_by))
    rows = changed.join(touched, same, "left_semi").select(*table.columns)
    if not rows.isEmpty():
        overwrite_partitions(rows, path, partition_by)


def update_all(spark: SparkSession, path: str, assignments: dict[str, Column], partition_by: list[str] | None = None) -> None:
    """Sets columns on every row, with a staged overwrite of the whole table, laid out by `partition_by`."""
    table = spark.read.parquet(path)
    changed = table.withColumns({c: v.cast(table.schema[c].dataType) for c, v in assignments.items()})
    replace_table(changed, path, partition_by)


def update_by_key(
    spark: SparkSession, path: str, changes: DataFrame, key: str, partition_by: list[str] | None = None
) -> None:
    """Sets per-key values from `changes` (key plus the columns to set); unknown keys change nothing.

    A change batch holding a key twice is rejected before anything is written.
    On a partitioned table only partitions holding a changed key are
    rewritten; otherwise the table is rewritten whole.
    """
    repeated = changes.groupBy(key).count().where(F.col("count") > 1).limit(1).count()
    if repeated:
        raise ValueError(f"change batch repeats a value of {key}")
    table = spark.read.parquet(path)
    cols = [c for c in changes.columns if c != key]
    incoming = changes.select(key, *[F.col(c).alias(f"__new_{c}") for c in cols], F.lit(True).alias("__hit"))
    merged = table.join(incoming, key, "left").select(
        *[
            F.when(F.col("__hit"), F.col(f"__new_{c}").cast(table.schema[c].dataType)).otherwise(F.col(c)).alias(c)
            if c in cols
            else F.col(c)
            for c in table.columns
        ]
    )
    _rewrite(table, merged, table.join(changes.select(key), key, "left_semi"), path, partition_by, cols)


def _cast_text(text: Column, dtype) -> Column:
    """Casts text to `dtype` without failing; times are read as UTC."""
    if isinstance(dtype, TimestampType):
        return F.try_to_timestamp(F.concat(text, F.lit("+00:00")), F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSS]XXX"))
    if isinstance(dtype, DateType):
        return F.try_to_date(text, "yyyy-MM-dd")
    if isinstance(dtype, BooleanType):
        low = F.lower(F.trim(text))
        return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))
    if isinstance(dtype, (NumericType, DecimalType)):
        return text.try_cast(dtype)
    if isinstance(dtype, StringType):
        return text
    return text.try_cast(dtype)


def cast_text_rows(rows: DataFrame, schema) -> DataFrame:
    """Casts text columns to `schema`, adding `reason` naming the first column that does not cast."""
    cast = rows.select(*[_cast_text(F.col(f.name), f.dataType).alias(f.name) for f in schema], *[
        F.col(f.name).alias(f"__text_{f.name}") for f in schema
    ])
    failed = [F.when(F.col(f"__text_{f.name}").isNotNull() & F.col(f.name).isNull(), F.lit(f"cannot cast {f.name}")) for f in schema]
    return cast.withColumn("reason", F.coalesce(*failed)).drop(*[f"__text_{f.name}" for f in schema])


def insert_rows(spark: SparkSession, path: str, rows: DataFrame, rejects: str | None = None) -> DataFrame:
    """Appends text-valued rows to the table at `path`, cast to its column types.

    Rows with a value that does not cast are not stored; with `rejects`
    they are appended there with the reason. Existing files are never
    rewritten. Returns the rejected rows.
    """
    schema = spark.read.parquet(path).schema
    cast = cast_text_rows(rows, schema)
    read = cut_lineage(cast)
    read.where(F.col("reason").isNull()).drop("reason").write.mode("append").parquet(path)
    bad = read.where(F.col("reason").isNotNull())
    if rejects:
        bad.write.mode("append").parquet(rejects)
    return bad
