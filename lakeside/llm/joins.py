"""Joins with sides whose size is checked first."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType


def small_side(table: DataFrame, most: int = 32 << 20) -> DataFrame:
    """`table` marked for broadcast if its rows take at most `most` bytes, else as it is.

    A row counts 8 bytes, and 8 for each column besides the length of texts. No
    more rows are read than `most` bytes can hold.
    """
    width = 8 * (1 + len(table.columns))
    texts = [F.coalesce(F.octet_length(f.name), F.lit(0)) for f in table.schema if isinstance(f.dataType, (StringType, BinaryType))]
    size = reduce(add, texts, F.lit(width).cast("bigint"))
    taken = table.limit(most // width + 1).agg(F.sum(size)).first()[0] or 0
    return F.broadcast(table) if taken <= most else table
