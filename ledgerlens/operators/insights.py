"""Business views over the reconciled orders: customers, channels, gateways, time profiles.

All are groupings with partial aggregation.  Keys that can be hot (one guest
account holding a large share of orders, one gateway carrying half of the
payments) are summed map-side before the shuffle, so a hot key reaches its
reducer as one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.timing import MICROS_PER_DAY, floor_units, micros_between
from ledgerlens.operators.quality import whole_minutes
from ledgerlens.operators.reports import dated
from ledgerlens.operators.rules import any_flag
from ledgerlens.schemas import FLAG_COLUMNS, MONEY_NET, MONEY_SUM


def _net(paid: str, refunded: str):
    return (F.col(paid) - F.col(refunded)).cast(MONEY_NET)


def customer_summary(flagged: DataFrame) -> DataFrame:
    """Per non-null customer: view rows, flagged rows, money paid and refunded, net."""
    out = (
        flagged.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count_if(any_flag()).alias("flagged_orders"),
            F.sum("success_sum").cast(MONEY_SUM).alias("paid_sum"),
            F.sum("refund_sum").cast(MONEY_SUM).alias("refunded_sum"),
        )
    )
    return out.withColumn("net", _net("paid_sum", "refunded_sum"))


def top_customers(view: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` customers with the greatest net revenue, ties by customer id.

    Planned as a per-task top-``n`` followed by a merge of ``n`` rows per task,
    never a global sort of all customers.
    """
    per_customer = (
        view.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(_net_sum().alias("net"))
    )
    top = per_customer.orderBy(F.col("net").desc(), F.col("customer_id").asc()).limit(n)
    w = Window.orderBy(F.col("net").desc(), F.col("customer_id").asc())
    # The window runs over at most n rows.
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "customer_id", "net")


def _net_sum():
    return (F.sum("success_sum") - F.sum("refund_sum")).cast(MONEY_NET)


def gateway_daily_totals(success: DataFrame) -> DataFrame:
    """Per payment day and exact gateway text: successful payments and their sum."""
    return (
        success.where(F.col("payment_datetime").isNotNull())
        .withColumn("payment_date", F.col("payment_datetime").cast("date"))
        .groupBy("payment_date", "gateway")
        .agg(
            F.count(F.lit(1)).alias("payments"),
            F.coalesce(F.sum("paid_amount"), F.lit(0)).cast(MONEY_SUM).alias("paid_sum"),
        )
    )


def payment_status_mix(payments: DataFrame, status: str = "SUCCESS") -> DataFrame:
    """Per exact status text: cleaned payments, their sum, and whether the rules count them."""
    return payments.groupBy("payment_status").agg(
        F.count(F.lit(1)).alias("payments"),
        F.coalesce(F.sum("paid_amount"), F.lit(0)).cast(MONEY_SUM).alias("paid_sum"),
    ).withColumn("counted", F.coalesce(F.col("payment_status") == status, F.lit(False)))


def rule_cooccurrence(flagged: DataFrame) -> DataFrame:
    """For each ordered pair of flags (a at or before b): rows where both are true.

    One aggregate computes all 36 counts; the pairs are then unpivoted.
    """
    pairs = [(a, b) for i, a in enumerate(FLAG_COLUMNS) for b in FLAG_COLUMNS[i:]]
    aggs = [F.count_if(F.col(a) & F.col(b)).alias(f"p{k}") for k, (a, b) in enumerate(pairs)]
    stacked = ", ".join(f"'{a}', '{b}', p{k}" for k, (a, b) in enumerate(pairs))
    return flagged.agg(*aggs).selectExpr(f"stack({len(pairs)}, {stacked}) as (flag_a, flag_b, both_true)")


def weekday_hour_profile(flagged: DataFrame) -> DataFrame:
    """Per weekday (Monday = 0) and hour of dated rows: rows and flagged rows."""
    return (
        flagged.where(F.col("order_datetime").isNotNull())
        .groupBy(F.weekday("order_datetime").alias("weekday"), F.hour("order_datetime").alias("hour"))
        .agg(F.count(F.lit(1)).alias("orders"), F.count_if(any_flag()).alias("flagged_orders"))
    )


def daily_flag_rate(flagged: DataFrame) -> DataFrame:
    """Per order day: rows, flagged rows and their share."""
    return (
        dated(flagged).groupBy("date")
        .agg(F.count(F.lit(1)).alias("orders"), F.count_if(any_flag()).alias("flagged_orders"))
        .withColumn("flag_rate", F.col("flagged_orders").cast("double") / F.col("orders"))
    )


def refund_delay_histogram(view: DataFrame) -> DataFrame:
    """Rows per whole days (floored) from the order to its first refund."""
    delay = floor_units(micros_between(F.col("order_datetime"), F.col("first_refund_time")), MICROS_PER_DAY)
    return (
        view.where(F.col("order_datetime").isNotNull() & F.col("first_refund_time").isNotNull())
        .groupBy(delay.cast("int").alias("delay_days"))
        .agg(F.count(F.lit(1)).alias("orders"))
    )


def payment_attempts_per_order(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """How many distinct order ids have 0, 1, 2, ... cleaned payment rows of any status."""
    attempts = payments.groupBy("order_id").agg(F.count(F.lit(1)).alias("attempts"))
    ids = orders.select("order_id").distinct()
    per_order = ids.join(attempts, "order_id", "left").select(
        F.coalesce(F.col("attempts"), F.lit(0)).cast("bigint").alias("attempts")
    )
    return per_order.groupBy("attempts").agg(F.count(F.lit(1)).alias("orders"))


def channel_summary(flagged: DataFrame) -> DataFrame:
    """Per exact channel text: rows, payment mismatches and net revenue."""
    return flagged.groupBy("channel").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if("anomaly_payment_mismatch").alias("mismatches"),
        _net_sum().alias("net_revenue"),
    )


def approx_distinct_customers_daily(orders: DataFrame) -> DataFrame:
    """Per order day: distinct customers.

    Customers are first reduced to one row per day, so a day's count never
    gathers its customers in one task; this makes the figure exact.
    """
    known = dated(orders).where(F.col("customer_id").isNotNull()).select("date", "customer_id").distinct()
    return known.groupBy("date").agg(F.count(F.lit(1)).alias("customers"))


def approx_payment_delay_quantiles(success: DataFrame, orders: DataFrame) -> DataFrame:
    """Per gateway: order-payment pairs and the median and 95th percentile delay in minutes.

    The percentiles keep one count for each distinct delay; whole minutes
    bound these by the length of the time span.
    """
    o = orders.where(F.col("order_datetime").isNotNull()).select("order_id", "order_datetime")
    p = success.where(F.col("payment_datetime").isNotNull()).select("order_id", "gateway", "payment_datetime")
    delay = whole_minutes(F.col("order_datetime"), F.col("payment_datetime"))
    stats = p.join(o, "order_id").groupBy("gateway").agg(F.count(F.lit(1)).alias("pairs"), F.percentile(delay, [0.5, 0.95]).alias("q"))
    return stats.select("gateway", "pairs", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))


def audit_sample(view: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """All view rows of order ids chosen independently with probability ``fraction``.

    The choice hashes the id with the seed, so it repeats across runs and
    partitionings, and keeps every row of a chosen id together.
    """
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col("order_id")), F.lit(1_000_000))
    return view.where(bucket < F.lit(int(round(fraction * 1_000_000))))


def gateway_success_rate(payments: DataFrame, status: str = "SUCCESS") -> DataFrame:
    """Per payment day and exact gateway text: attempts, successful attempts and their share."""
    return (
        payments.where(F.col("payment_datetime").isNotNull())
        .groupBy(F.col("payment_datetime").cast("date").alias("payment_date"), "gateway")
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.count_if(F.col("payment_status") == status).alias("successful"),
        )
        .withColumn("success_rate", F.col("successful").cast("double") / F.col("attempts"))
    )


def refund_rate_by_channel(view: DataFrame) -> DataFrame:
    """Per sales channel and order month: rows, refunded rows, money paid and refunded, refund share."""
    out = (
        dated(view).withColumn("month", F.trunc("date", "month"))
        .groupBy("channel", "month")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count_if(F.col("refund_sum") > 0).alias("refunded_orders"),
            F.sum("success_sum").cast(MONEY_SUM).alias("paid_sum"),
            F.sum("refund_sum").cast(MONEY_SUM).alias("refunded_sum"),
        )
    )
    share = F.when(F.col("paid_sum") != 0, F.col("refunded_sum").cast("double") / F.col("paid_sum").cast("double"))
    return out.withColumn("refund_share", share)
