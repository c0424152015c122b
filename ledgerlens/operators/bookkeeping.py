"""What is owed, overpaid and settled, and what was known of a customer at a given time.

A single order id can carry a large share of all payments.  Its rows are summed
before they meet another table, or split over tasks by time where each row
needs its own figure.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.parsing import ntz_literal
from ledgerlens.functions.timing import MICROS_PER_DAY, floor_units, micros_between
from ledgerlens.operators import reconcile as rec
from ledgerlens.plans.workspace import shared_root
from ledgerlens.schemas import MONEY_SUM

#: Columns of the receivables report, with the first and last age in days that each holds.
AGES = {"due_0_30": (0, 30), "due_31_60": (31, 60), "due_61_90": (61, 90), "due_over_90": (91, None)}


def _or_zero(amount: Column) -> Column:
    return F.coalesce(amount, F.lit(0)).cast(MONEY_SUM)


def surplus_payments(orders: DataFrame, success: DataFrame, refunds: DataFrame) -> DataFrame:
    """Successful payments taken when earlier ones already covered the order's amount.

    ``paid_before`` needs a running sum for each order.  Payments are dealt out
    by ranges of order id and time, so those of one order may take many tasks;
    each task starts from what the order was paid in the ranges before.
    """
    shared_root(success.sparkSession)
    in_turn = ["undated", "payment_datetime", "payment_id"]
    rows = success.select("order_id", F.isnull("payment_datetime").alias("undated"), *in_turn[1:], "gateway", "paid_amount")
    laid = rows.repartitionByRange("order_id", *in_turn).withColumn("part", F.spark_partition_id()).checkpoint()

    earlier_parts = Window.partitionBy("order_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    due = orders.groupBy("order_id").agg(F.max("order_amount").alias("order_amount")).where("order_amount >= 0")
    parts = (
        laid.groupBy("order_id", "part").agg(F.sum("paid_amount").alias("paid"))
        .select("order_id", "part", _or_zero(F.sum("paid").over(earlier_parts)).alias("paid_in_parts"))
        .join(due, "order_id")
        .join(rec.refund_totals(refunds), "order_id", "left")
    )
    # payments of the same time and id do not come before each other
    up_to_now = F.sum("paid_amount").over(Window.partitionBy("order_id", "part").orderBy(*in_turn))
    at_once = F.sum("paid_amount").over(Window.partitionBy("order_id", "part", *in_turn))
    summed = laid.withColumn("paid_in_part", _or_zero(up_to_now) - _or_zero(at_once)).where("paid_amount > 0")
    return (
        summed.join(parts, ["order_id", "part"])
        .withColumn("paid_before", (F.col("paid_in_parts") + F.col("paid_in_part")).cast(MONEY_SUM))
        .where(F.bround("paid_before", 2) >= F.bround("order_amount", 2))
        .select("order_id", "payment_id", "payment_datetime", "gateway", "paid_amount", "order_amount", "paid_before", _or_zero(F.col("refund_sum")).alias("refund_sum"))
    )


def receivables_aging(orders: DataFrame, success: DataFrame, cutoffs: list[dt.datetime]) -> DataFrame:
    """What each customer owed at each of ``cutoffs``, by age of the order.

    An order's payments become one row with a sum for each cut-off, so orders
    meet them in a single join.
    """
    times = [ntz_literal(c) for c in cutoffs]
    known = F.coalesce("payment_datetime", "ingested_at")
    paid = success.groupBy("order_id").agg(F.array(*(F.sum(F.when(known < t, F.col("paid_amount"))) for t in times)).alias("paid"))
    placed = orders.where("order_datetime is not null").select("order_id", "customer_id", "order_datetime", "order_amount")
    each = placed.join(paid, "order_id", "left").select("*", F.posexplode(F.array(*times)).alias("place", "cutoff")).where("order_datetime < cutoff")
    owed = F.bround("order_amount", 2) - F.bround(_or_zero(F.get("paid", F.col("place"))), 2)
    age = floor_units(micros_between(F.col("order_datetime"), F.col("cutoff")), MICROS_PER_DAY)
    still_open = each.select(F.col("cutoff").cast("date").alias("as_of"), "customer_id", owed.alias("owed"), age.alias("age")).where("owed > 0")

    def due(first: int, last: int | None) -> Column:
        within = F.col("age") >= first if last is None else F.col("age").between(first, last)
        return F.coalesce(F.sum(F.when(within, F.col("owed"))), F.lit(0)).cast("decimal(38,2)")

    return still_open.groupBy("as_of", "customer_id").agg(F.count("*").alias("open_orders"), *(due(*ages).alias(name) for name, ages in AGES.items()))


def gateway_settlements(success: DataFrame, refunds: DataFrame) -> DataFrame:
    """Money taken and given back for each month and gateway.

    Refunds name no gateway: each is shared out over the gateways of its order
    by what they took for it.  Without such a payment it stays unassigned.
    """
    def month(time: str) -> Column:
        return F.trunc(F.col(time).cast("date"), "month").alias("month")

    taken = success.where("paid_amount > 0").groupBy("order_id", "gateway").agg(F.sum("paid_amount").cast("double").alias("taken"))
    # one entry for each gateway name
    takers = taken.groupBy("order_id").agg(F.collect_list(F.struct("gateway", "taken")).alias("takers"), F.sum("taken").alias("total"))
    returned = refunds.groupBy("order_id", month("refund_datetime")).agg(_or_zero(F.sum("refund_amount")).cast("double").alias("refunded"))
    shares = returned.join(takers, "order_id", "left").select("month", "refunded", "total", F.explode_outer("takers").alias("taker")).select(
        "month", "taker.gateway", F.col("total").isNotNull().alias("assigned"), F.lit(None).cast(MONEY_SUM).alias("paid"),
        F.coalesce(F.col("refunded") * F.col("taker.taken") / F.col("total"), "refunded").alias("refunded"),
    )
    paid = success.groupBy(month("payment_datetime"), "gateway").agg(F.sum("paid_amount").alias("paid")).select(
        "month", "gateway", F.lit(True).alias("assigned"), "paid", F.lit(0.0).alias("refunded")
    )
    return paid.unionByName(shares).groupBy("month", "gateway", "assigned").agg(_or_zero(F.sum("paid")).alias("paid_sum"), F.sum("refunded").alias("refunded_sum"))


def customer_history(orders: DataFrame, success: DataFrame, refunds: DataFrame) -> DataFrame:
    """Each order row with what was known of its customer just before it was placed.

    Everything that happened to a customer is summed by time first, so a
    customer has no more rows in the running sums than the span has minutes.
    """
    placed = orders.where("customer_id is not null").select("customer_id", "order_id", "order_datetime")
    firsts = placed.groupBy("customer_id", "order_id").agg(F.min("order_datetime").alias("at"))
    moved = (
        success.select("order_id", F.col("payment_datetime").alias("at"), F.col("paid_amount").alias("paid"))
        .unionByName(refunds.select("order_id", F.col("refund_datetime").alias("at"), F.col("refund_amount").alias("refunded")), allowMissingColumns=True)
        .where("at is not null").groupBy("order_id", "at").agg(F.sum("paid").alias("paid"), F.sum("refunded").alias("refunded"))
    )
    events = (
        firsts.where("at is not null").select("customer_id", "at", F.lit(1).alias("new_orders"))
        .unionByName(placed.where("order_datetime is not null").select("customer_id", F.col("order_datetime").alias("at"), F.col("order_datetime").alias("ordered")), allowMissingColumns=True)
        .unionByName(firsts.select("customer_id", "order_id").join(moved, "order_id").drop("order_id"), allowMissingColumns=True)
    )
    moments = events.groupBy("customer_id", "at").agg(*(F.sum(c).alias(c) for c in ("new_orders", "paid", "refunded")), F.max("ordered").alias("ordered"))
    before = Window.partitionBy("customer_id").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    known = moments.select(
        "customer_id", F.col("at").alias("order_datetime"),
        F.coalesce(F.sum("new_orders").over(before), F.lit(0)).alias("prior_orders"),
        F.max("ordered").over(before).alias("last_order_datetime"),
        _or_zero(F.sum("paid").over(before)).alias("prior_paid"),
        _or_zero(F.sum("refunded").over(before)).alias("prior_refunded"),
    )
    return orders.select("order_id", "customer_id", "order_datetime").join(known, ["customer_id", "order_datetime"], "left").select(
        "order_id", "customer_id", "order_datetime", "prior_orders", "last_order_datetime", "prior_paid", "prior_refunded"
    )
