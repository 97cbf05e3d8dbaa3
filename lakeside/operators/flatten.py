"""Nested columns as plain ones, for reports and text exports."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _leaves(schema: StructType, parent: Column | None, names: tuple[str, ...]) -> Iterator[tuple[str, Column]]:
    for field in schema.fields:
        value = F.col(f"`{field.name.replace('`', '``')}`") if parent is None else parent.getField(field.name)
        path = (*names, field.name)
        if isinstance(field.dataType, StructType):
            yield from _leaves(field.dataType, value, path)
        else:
            yield "_".join(path), value


def flatten_structs(df: DataFrame) -> DataFrame:
    """One column for each field at any depth that isn't itself a struct, in schema order.

    A column is named by the names on the way to its field, joined by
    underscores. Below a NULL struct all are NULL; arrays and maps stay whole;
    a struct without fields gives no column. Fields that would get the same name
    raise an error that gives it, with letter case told apart only where the
    session does so.
    """
    leaves = list(_leaves(df.schema, None, ()))
    exact = df.sparkSession.conf.get("spark.sql.caseSensitive") == "true"
    seen: set[str] = set()
    for name, _ in leaves:
        key = name if exact else name.lower()
        if key in seen:
            raise ValueError(f"several fields would become the column {name}")
        seen.add(key)
    return df.select(*[value.alias(name) for name, value in leaves])
