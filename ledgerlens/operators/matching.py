"""Orders that payments without a usable order id most likely belong to.

An unpaid order fits a payment of the same amount within a day of it.  Common
amounts would make very many such pairs, so none are formed: for each amount
and day, one pass in time order counts the orders that fit at each moment and the
payments so far.  Only a payment that a single order fits is joined to it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.parsing import ntz_literal
from ledgerlens.functions.timing import MICROS_PER_DAY, micros_between
from ledgerlens.plans.workspace import shared_root


def _micros(time: str) -> Column:
    return micros_between(ntz_literal(dt.datetime(1970, 1, 1)), F.col(time))


def _day(at: Column) -> Column:
    """Start of the day of ``at``, both in microseconds."""
    return at - F.pmod(at, F.lit(MICROS_PER_DAY))


def _fitting_spans(unpaid: DataFrame) -> DataFrame:
    """Spans of time, from ``start`` to before ``end``, in which each order id fits an amount; cut at midnights.

    Spans of one id and amount do not overlap, however many rows the id has.
    """
    rows = unpaid.select("order_id", F.bround("order_amount", 2).alias("amount"), _micros("order_datetime").alias("at")).dropna().distinct()
    earlier = F.lag("at").over(Window.partitionBy("order_id", "amount").orderBy("at"))
    first, last = F.greatest(F.col("at") - MICROS_PER_DAY, earlier + MICROS_PER_DAY + 1), F.col("at") + MICROS_PER_DAY
    spans = rows.select("order_id", "amount", first.alias("first"), last.alias("last"))
    days = F.sequence(_day(F.col("first")), _day(F.col("last")), F.lit(MICROS_PER_DAY))
    return spans.select("*", F.explode(days).alias("day")).select(
        "order_id", "amount", "day", F.xxhash64("order_id").alias("mark"),
        F.greatest("first", "day").alias("start"), F.least(F.col("last") + 1, F.col("day") + MICROS_PER_DAY).alias("end"),
    )


def propose_orders(orders: DataFrame, success: DataFrame) -> DataFrame:
    """Payments of ``success`` whose order id is null or unknown, with the number of unpaid orders that fit.

    An order is proposed if it alone fits the payment and fits no other one.
    ``orders`` and ``success`` are cleaned, but payments without ids stay.
    """
    shared_root(orders.sparkSession)
    unassigned = success.join(orders.select("order_id"), "order_id", "left_anti").select(
        "payment_id", "order_id", "payment_datetime", "paid_amount", "gateway",
        F.bround("paid_amount", 2).alias("amount"), _micros("payment_datetime").alias("at"),
    ).withColumn("day", _day(F.col("at"))).checkpoint()
    spans = _fitting_spans(orders.join(success.select("order_id"), "order_id", "left_anti")).checkpoint()

    key = ["amount", "day", "at"]
    changes = (
        spans.select("amount", "day", F.col("start").alias("at"), F.lit(1).alias("fitting"), "mark", F.lit(0).alias("payments"))
        .unionByName(spans.select("amount", "day", F.col("end").alias("at"), F.lit(-1).alias("fitting"), "mark", F.lit(0).alias("payments")))
        .unionByName(unassigned.select(*key, F.lit(0).alias("fitting"), F.lit(0).cast("long").alias("mark"), F.lit(1).alias("payments")).dropna())
    )
    moments = changes.groupBy(*key).agg(F.sum("fitting").alias("fitting"), F.bit_xor("mark").alias("mark"), F.sum("payments").alias("payments"))
    in_turn = Window.partitionBy("amount", "day").orderBy("at")
    # the marks of all fitting orders combined: that of the order where only one fits
    swept = moments.select(
        *key, F.sum("fitting").over(in_turn).alias("fitting"), F.bit_xor("mark").over(in_turn).alias("mark"),
        (F.sum("payments").over(in_turn) - F.col("payments")).alias("payments_before"),
    ).checkpoint()

    ends = F.explode(F.array(F.struct(F.col("start").alias("at"), F.lit(-1).alias("sign")), F.struct(F.col("end").alias("at"), F.lit(1).alias("sign"))))
    payments = spans.select("order_id", "amount", "day", ends.alias("e")).select("order_id", "amount", "day", "e.*").join(swept, key)
    once = payments.groupBy("order_id").agg(F.sum(F.col("sign") * F.col("payments_before")).alias("n")).where("n = 1").select("order_id")
    single = spans.join(once, "order_id", "left_semi").withColumnRenamed("order_id", "proposed_order_id")

    rows = unassigned.join(swept, key, "left").alias("p")
    fits = " and ".join(f"p.{c} = s.{c}" for c in ("amount", "day", "mark")) + " and p.fitting = 1 and p.at >= s.start and p.at < s.end"
    return rows.join(single.alias("s"), F.expr(fits), "left").select(
        "payment_id", "order_id", "payment_datetime", "paid_amount", "gateway",
        F.coalesce("fitting", F.lit(0)).cast("long").alias("fitting_orders"), "proposed_order_id",
    )
