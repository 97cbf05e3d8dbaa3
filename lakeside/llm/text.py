"""Column expressions over whole texts that the corpus jobs share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: White space between words: the ASCII space and the control characters from tab to carriage return.
SPACE = r"[\x20\x09-\x0D]"


def words(text: Column) -> Column:
    """The words of a text, in order; none for NULL."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE + "+"), "")


def lines(text: Column) -> Column:
    """The text split at line feeds; NULL and the empty text are one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)` with `value` computed once, however often `use` refers to it."""
    return F.transform(F.array(value), use)[0]


def shingles(of: Column, width: int = 5) -> Column:
    """Hashes of all runs of `width` words, in order; fewer words make one shingle, none make none."""
    return let(
        of,
        lambda w: F.when(F.size(w) == 0, F.array().cast("array<bigint>"))
        .when(F.size(w) < width, F.array(F.xxhash64(w)))
        .otherwise(
            F.transform(
                F.sequence(F.lit(0), F.greatest(F.size(w) - width, F.lit(0))),
                lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(width))),
            )
        ),
    )
