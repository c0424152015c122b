"""Per-order reconciliation: what was successfully paid and what was refunded.

Payments and refunds are aggregated to one row per ``order_id`` *before* they
meet the orders, so an order with many payments and many refunds never fans
out into payment x refund pairs.  The aggregates are partial (map-side), so
an installment order holding a large share of all payment rows is summed in
every task before the shuffle and reaches the reducer as one row per task.

Payments and refunds go through one aggregate, whose result meets the orders in
one join on ``order_id``.  The aggregated side grows with the number of orders,
so no broadcast is forced.  As nothing after the join relies on how its rows
lie, adaptive execution can split an order id that is on very many order rows
over several tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.schemas import MONEY_SUM


def _sum_or_zero(col: str):
    return F.coalesce(F.sum(col), F.lit(0)).cast(MONEY_SUM)


def sorted_gateways(col: str = "gateway", has_null: Column | None = None) -> Column:
    """Aggregate: distinct gateway texts sorted by code point, a null gateway last.

    ``collect_set`` drops nulls, so a null gateway is tracked separately and
    appended as one member.  Built from partial aggregates; the set is bounded
    by the number of distinct gateway spellings.
    """
    named = F.array_sort(F.collect_set(col))
    has_null = F.max(F.col(col).isNull()) if has_null is None else has_null
    return F.when(has_null, F.concat(named, F.array(F.lit(None).cast("string")))).otherwise(named)


def payment_totals(success: DataFrame) -> DataFrame:
    """Per ``order_id`` of successful payments: ``success_sum`` and ``first_success_time``.

    Nulls are skipped; a sum over only null amounts is 0 and the earliest time
    is null when every time is null.  Orphan order ids are included.
    """
    return success.groupBy("order_id").agg(
        _sum_or_zero("paid_amount").alias("success_sum"),
        F.min("payment_datetime").alias("first_success_time"),
    )


def gateway_sets(success: DataFrame) -> DataFrame:
    """Per ``order_id`` of successful payments: the sorted distinct gateways used."""
    return success.groupBy("order_id").agg(sorted_gateways().alias("gateways_used"))


def refund_totals(refunds: DataFrame) -> DataFrame:
    """Per ``order_id`` of cleaned refunds: ``refund_sum`` and ``first_refund_time``.

    Every refund counts, negative and zero ones included; orphans are included.
    """
    return refunds.groupBy("order_id").agg(
        _sum_or_zero("refund_amount").alias("refund_sum"),
        F.min("refund_datetime").alias("first_refund_time"),
    )


def order_totals(success: DataFrame, refunds: DataFrame) -> DataFrame:
    """Payment totals, gateway set and refund totals per ``order_id``, in one aggregate over both tables."""
    paid = success.select("order_id", F.lit(True).alias("is_payment"), "paid_amount", "payment_datetime", "gateway")
    refunded = refunds.select("order_id", F.lit(False).alias("is_payment"), "refund_amount", "refund_datetime")
    gateways = sorted_gateways(has_null=F.max(F.col("is_payment") & F.col("gateway").isNull()))
    return paid.unionByName(refunded, allowMissingColumns=True).groupBy("order_id").agg(
        _sum_or_zero("paid_amount").alias("success_sum"),
        F.min("payment_datetime").alias("first_success_time"),
        F.when(F.max("is_payment"), gateways).alias("gateways_used"),
        _sum_or_zero("refund_amount").alias("refund_sum"),
        F.min("refund_datetime").alias("first_refund_time"),
    )


def summed_totals(parts: DataFrame) -> DataFrame:
    """``order_totals`` of all rows, from those of parts of the rows that have no row in common."""
    # a missing gateway sorts last
    gateways = F.array_sort(F.array_distinct(F.flatten(F.collect_list("gateways_used"))))
    return parts.groupBy("order_id").agg(
        _sum_or_zero("success_sum").alias("success_sum"),
        F.min("first_success_time").alias("first_success_time"),
        F.when(F.size(gateways) > 0, gateways).alias("gateways_used"),
        _sum_or_zero("refund_sum").alias("refund_sum"),
        F.min("first_refund_time").alias("first_refund_time"),
    )


def order_view(orders: DataFrame, success: DataFrame, refunds: DataFrame) -> DataFrame:
    """One row per cleaned order row with its payment and refund totals.

    Matching is on the exact ``order_id`` text.  Orders without a match get
    0 sums and null times and gateways; payments and refunds of ids missing
    from ``orders`` do not appear.  Rows sharing an ``order_id`` each receive
    the full totals of that id, so the row count equals ``orders``'s.
    """
    return with_totals(orders, order_totals(success, refunds))


def with_totals(orders: DataFrame, totals: DataFrame) -> DataFrame:
    """``orders`` with the ``order_totals`` of their ids."""
    joined = orders.join(totals, "order_id", "left")
    order_cols = [F.col(c) for c in orders.columns]
    return joined.select(
        *order_cols,
        F.coalesce(F.col("success_sum"), F.lit(0).cast(MONEY_SUM)).alias("success_sum"),
        F.col("first_success_time"),
        F.col("gateways_used"),
        F.coalesce(F.col("refund_sum"), F.lit(0).cast(MONEY_SUM)).alias("refund_sum"),
        F.col("first_refund_time"),
    )
