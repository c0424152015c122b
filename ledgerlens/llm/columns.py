"""Column helpers shared by the operators that use built-in expressions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A table of up to so many short rows is sent to every executor; a larger one is joined by shuffle.
SMALL_ROWS = 500_000


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, with ``value`` computed once however often, or however deep in a loop, it is used."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def up_to(last: Column) -> Column:
    """0, 1, ... ``last``; empty if ``last`` is below 0."""
    return F.when(last >= 0, F.sequence(F.lit(0), F.greatest(last, F.lit(0)))).otherwise(F.array().cast("array<int>"))


def run_hashes(words: Column, length: int) -> Column:
    """A hash of every run of ``length`` neighbouring words, in order."""
    return bind(
        F.transform(words, lambda w: F.xxhash64(w)),
        lambda h: F.transform(up_to(F.size(h) - length), lambda i: F.xxhash64(*(F.get(h, i + k) for k in range(length)))),
    )


def small_side(table: DataFrame) -> DataFrame:
    """``table``, which must be written or checkpointed, marked for broadcast if it has few rows."""
    return F.broadcast(table) if table.count() <= SMALL_ROWS else table
