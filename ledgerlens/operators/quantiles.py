"""Exact and approximate quantiles that scale past one task.

Spark's exact ``percentile`` gathers all distinct values of a group in one
task.  Here the values are counted, laid out by value over many tasks, and the
tasks' row counts tell which task holds a wanted rank; only that task ranks its
own share.  A value that covers a third of all rows is one counted row.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.plans.workspace import shared_root

DEFAULT_ACCURACY = 10_000


def _interpolate(low, high, fraction: float) -> float:
    low_d, high_d = Decimal(str(low)), Decimal(str(high))
    return float(low_d + (high_d - low_d) * Decimal(repr(fraction)))


def _positions(n: int, probabilities: list[float]) -> list[tuple[int, int, float]]:
    """For each probability the two neighbouring ranks, from 0, and how far the quantile lies between them."""
    lows = [math.floor((n - 1) * p) for p in probabilities]
    return [(low, min(low + 1, n - 1), (n - 1) * p - low) for low, p in zip(lows, probabilities, strict=True)]


def exact_quantiles(values: DataFrame, column: str, probabilities: list[float], rows: str | None = None) -> tuple[int, list[float | None]]:
    """Exact linearly interpolated quantiles of ``column`` (nulls skipped).

    Returns the non-null count and one double per probability (None when no
    value is present).  The quantile at ``p`` over ``n`` sorted values sits at
    position ``h = (n - 1) p`` counted from 0, interpolated between the values
    at ``floor(h)`` and ``floor(h) + 1``.  For values that are counted already,
    ``rows`` names the column that says how often each occurs.
    """
    shared_root(values.sparkSession)
    each = values.select(F.col(column).alias("v"), (F.lit(1) if rows is None else F.col(rows)).cast("long").alias("rows"))
    counted = each.where("v is not null").groupBy("v").agg(F.sum("rows").alias("rows"))
    laid = counted.repartitionByRange("v").withColumn("part", F.spark_partition_id()).checkpoint()
    parts = laid.groupBy("part").agg(F.sum("rows").alias("rows")).orderBy("part").collect()
    n = sum(p["rows"] for p in parts)
    if n == 0:
        return 0, [None for _ in probabilities]
    wanted = _positions(n, probabilities)
    ranks = sorted({r for low, high, _ in wanted for r in (low, high)})
    before, held = 0, []
    for p in parts:
        held += [(p["part"], r, r - before) for r in ranks if before <= r < before + p["rows"]]
        before += p["rows"]
    within = Window.partitionBy("part").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = laid.where(F.col("part").isin(sorted({part for part, _, _ in held}))).withColumn("upto", F.sum("rows").over(within))
    places = F.broadcast(values.sparkSession.createDataFrame(held, "part int, rank long, place long"))
    found = ranked.join(places, "part").where("upto - rows <= place and place < upto").select("rank", "v")
    at = {r["rank"]: r["v"] for r in found.collect()}
    return n, [_interpolate(at[low], at[high], share) for low, high, share in wanted]


def approx_quantiles(values: DataFrame, column: str, probabilities: list[float], accuracy: int = DEFAULT_ACCURACY):
    """Approximate interpolated quantiles (rank error about ``1/accuracy``) and the exact count.

    The sketch is asked for the two values around each quantile, so small
    inputs are exact.
    """
    n = values.agg(F.count(column)).first()[0]
    if n == 0:
        return 0, [None for _ in probabilities]
    wanted = _positions(n, probabilities)
    shares = [(r + 0.5) / n for low, high, _ in wanted for r in (low, high)]
    found = values.agg(F.percentile_approx(column, shares, accuracy)).first()[0]
    return n, [_interpolate(found[2 * i], found[2 * i + 1], share) for i, (_, _, share) in enumerate(wanted)]


@dataclass(frozen=True)
class Fences:
    """First and third quartiles of order amounts and the outlier fences they give."""

    q1: float | None
    q3: float | None
    count: int
    factor: float = 1.5

    @property
    def iqr(self) -> float | None:
        return None if self.q1 is None else self.q3 - self.q1

    @property
    def lower(self) -> float | None:
        return None if self.q1 is None else self.q1 - self.factor * self.iqr

    @property
    def upper(self) -> float | None:
        return None if self.q1 is None else self.q3 + self.factor * self.iqr

    def as_frame(self, spark) -> DataFrame:
        return spark.createDataFrame(
            [(self.q1, self.q3, self.iqr, self.lower, self.upper, self.count)],
            "q1 double, q3 double, iqr double, lower_fence double, upper_fence double, amount_count bigint",
        )


def amount_fences(orders: DataFrame, factor: float = 1.5, approximate: bool = False, rows: str | None = None) -> Fences:
    """Quartiles of ``order_amount`` over ``orders`` (nulls skipped) and their fences.

    ``rows`` is as in ``exact_quantiles``.
    """
    if approximate:
        n, (q1, q3) = approx_quantiles(orders, "order_amount", [0.25, 0.75])
    else:
        n, (q1, q3) = exact_quantiles(orders, "order_amount", [0.25, 0.75], rows)
    return Fences(q1, q3, n, factor)
