"""Audit views: where money and rows went between the exports and the reports.

Order ids can carry a large share of all payments, so payments and refunds are
summed per order (and load day or time) before they meet another table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.parsing import is_missing, parse_event_time, parse_money
from ledgerlens.operators import reconcile as rec
from ledgerlens.operators.rules import payment_mismatch
from ledgerlens.schemas import AMOUNT, EVENT_TIME, FLAG_COLUMNS, MONEY_NET, MONEY_SUM, REQUIRED_KEYS

_BLANKS = " \t\r\n"


def _money_or_zero(c: Column) -> Column:
    return F.coalesce(c, F.lit(0)).cast(MONEY_SUM)


def order_ledger(success: DataFrame, refunds: DataFrame) -> DataFrame:
    """Every payment and refund with the order's balance at that time.

    Entries of the same time share one balance; undated entries have none.
    The running sum goes over one row per order and distinct time, so an order
    with very many entries needs no more rows than the span has minutes.
    """
    paid = success.select(
        "order_id", F.lit("payment").alias("entry_type"), F.col("payment_id").alias("entry_id"),
        F.col("payment_datetime").alias("entry_time"), F.col("paid_amount").alias("amount"),
    )
    returned = refunds.select(
        "order_id", F.lit("refund").alias("entry_type"), F.col("refund_id").alias("entry_id"),
        F.col("refund_datetime").alias("entry_time"), (-F.col("refund_amount")).alias("amount"),
    )
    entries = paid.unionByName(returned)
    moments = entries.where("entry_time is not null").groupBy("order_id", "entry_time").agg(F.sum("amount").alias("moved"))
    so_far = F.sum("moved").over(Window.partitionBy("order_id").orderBy("entry_time"))
    balances = moments.select("order_id", "entry_time", _money_or_zero(so_far).alias("balance"))
    return entries.join(balances, ["order_id", "entry_time"], "left").select(
        "order_id", "entry_type", "entry_id", "entry_time", "amount", "balance"
    )


def faulty_columns(raw: DataFrame, table: str) -> Column:
    """Names of the columns in which a raw row lacks a required id or holds an unreadable time or amount."""
    types = dict(raw.dtypes)
    parsers = {EVENT_TIME[table]: parse_event_time, AMOUNT[table]: parse_money}

    def fault(name: str) -> Column | None:
        if name in REQUIRED_KEYS[table]:
            return is_missing(F.col(name))
        if name in parsers and types[name] == "string":
            return ~is_missing(F.col(name)) & parsers[name](F.col(name)).isNull()
        return None

    faults = [(name, fault(name)) for name in raw.columns]
    return F.array_compact(F.array(*(F.when(bad, F.lit(name)) for name, bad in faults if bad is not None)))


def quarantine(raw: DataFrame, table: str) -> DataFrame:
    """Raw rows that cleaning drops or partly blanks, with ``faulty_columns`` and ``dropped`` added."""
    keys = F.array(*(F.lit(k) for k in REQUIRED_KEYS[table]))
    marked = raw.withColumn("faulty_columns", faulty_columns(raw, table)).where(F.size("faulty_columns") > 0)
    return marked.withColumn("dropped", F.arrays_overlap("faulty_columns", keys))


def mismatch_causes(orders: DataFrame, payments: DataFrame, success: DataFrame) -> DataFrame:
    """Why each order row disagrees with its successful payments.

    Payments are matched once more with blanks around ids and statuses and
    the status's case ignored; what that explains is an untidy export.
    """
    view = orders.join(rec.payment_totals(success), "order_id", "left").select(
        "order_id", "order_amount", _money_or_zero(F.col("success_sum")).alias("success_sum")
    )
    status = F.translate(F.btrim("payment_status", F.lit(_BLANKS)), "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
    settled = F.coalesce(status == "SUCCESS", F.lit(False))
    matched = payments.groupBy(F.btrim("order_id", F.lit(_BLANKS)).alias("tidy_id")).agg(
        F.sum(F.when(settled, F.col("paid_amount"))).alias("matched_sum"), F.max(settled).alias("any_settled")
    )
    joined = view.where(payment_mismatch()).withColumn("tidy_id", F.btrim("order_id", F.lit(_BLANKS))).join(matched, "tidy_id", "left")
    due, came = F.bround("order_amount", 2), F.bround(_money_or_zero(F.col("matched_sum")), 2)
    cause = (
        F.when(due.isNull(), "amount missing")
        .when(came == due, "export text")
        .when(F.col("any_settled").isNull(), "no payment")
        .when(~F.col("any_settled"), "not settled")
        .when(came < due, "underpaid")
        .otherwise("overpaid")
    )
    return joined.select("order_id", "order_amount", "success_sum", _money_or_zero(F.col("matched_sum")).alias("matched_sum"), cause.alias("cause"))


def report_tie_out(orders: DataFrame, success: DataFrame, refunds: DataFrame) -> DataFrame:
    """Order ids whose money the daily report leaves out or counts more than once."""
    totals = rec.payment_totals(success).join(rec.refund_totals(refunds), "order_id", "full").select(
        "order_id", _money_or_zero(F.col("success_sum")).alias("success_sum"), _money_or_zero(F.col("refund_sum")).alias("refund_sum")
    )
    placed = orders.groupBy("order_id").agg(F.count("order_datetime").alias("dated"))
    rows = F.coalesce("dated", F.lit(0))
    net = (F.col("success_sum") - F.col("refund_sum")).cast(MONEY_NET)
    return (
        totals.where("success_sum <> 0 or refund_sum <> 0")
        .join(placed, "order_id", "left")
        .where(rows != 1)
        .select(
            "order_id",
            F.when(F.col("dated").isNull(), "no order").when(F.col("dated") == 0, "undated").otherwise("repeated").alias("cause"),
            rows.alias("dated_rows"), "success_sum", "refund_sum",
            net.alias("recorded_net"), (net * rows).cast("decimal(38,4)").alias("reported_net"),
        )
    )


def flag_changes(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Flags that an order id carries in only one of two flagged views."""

    def carried(flagged: DataFrame, name: str) -> DataFrame:
        return flagged.groupBy("order_id").agg(F.struct(*(F.max(f).alias(f) for f in FLAG_COLUMNS)).alias(name))

    both = carried(later, "now").join(carried(earlier, "before"), "order_id", "full")

    def change(flag: str) -> Column:
        now, before = (F.coalesce(F.col(f"{run}.{flag}"), F.lit(False)) for run in ("now", "before"))
        return F.when(now != before, F.struct(F.lit(flag).alias("flag"), F.when(now, "raised").otherwise("cleared").alias("change")))

    changes = F.explode(F.array_compact(F.array(*map(change, FLAG_COLUMNS)))).alias("c")
    return both.select("order_id", F.col("before").isNotNull().alias("known_before"), changes).select("order_id", "c.flag", "c.change", "known_before")


def revenue_restatements(orders: DataFrame, success: DataFrame, refunds: DataFrame, days: int = 2) -> DataFrame:
    """Each order day's figures from rows loaded up to ``days`` midnights after it began, beside the final ones.

    Money is summed per order and load day first, so an order with very many
    payments meets its order rows with one row for each load day.
    """
    first_cut = F.date_add("date", days)
    loaded = F.col("ingested_at").cast("date")
    placed = (
        orders.where("order_datetime is not null")
        .select("order_id", F.col("order_datetime").cast("date").alias("date"), loaded.alias("loaded"))
        .groupBy("order_id", "date")
        .agg(F.count_if(F.col("loaded") < first_cut).alias("first_rows"), F.count("*").alias("final_rows"))
    )
    none = F.lit(None).cast("decimal(18,4)")
    money = (
        success.select("order_id", loaded.alias("loaded"), F.col("paid_amount").alias("paid"), none.alias("refunded"))
        .unionByName(refunds.select("order_id", loaded.alias("loaded"), none.alias("paid"), F.col("refund_amount").alias("refunded")))
        .groupBy("order_id", "loaded").agg(F.sum("paid").alias("paid"), F.sum("refunded").alias("refunded"))
    )
    in_time = F.col("loaded") < first_cut
    per_order = placed.join(money, "order_id", "left").groupBy("order_id", "date", "first_rows", "final_rows").agg(
        *(_money_or_zero(F.sum(F.when(in_time, F.col(c)))).alias(f"first_{c}") for c in ("paid", "refunded")),
        *(_money_or_zero(F.sum(c)).alias(f"final_{c}") for c in ("paid", "refunded")),
    )
    figures = [
        column
        for when in ("first", "final")
        for column in (
            F.sum(f"{when}_rows").alias(f"{when}_orders"),
            *(F.sum(F.col(f"{when}_{c}") * F.col(f"{when}_rows")).cast(MONEY_SUM).alias(f"{when}_{c}") for c in ("paid", "refunded")),
        )
    ]
    nets = {when: (F.col(f"{when}_paid") - F.col(f"{when}_refunded")).cast(MONEY_NET) for when in ("first", "final")}
    return per_order.groupBy("date").agg(*figures).select(
        "date",
        "first_orders", "first_paid", "first_refunded", nets["first"].alias("first_net"),
        "final_orders", "final_paid", "final_refunded", nets["final"].alias("final_net"),
        (nets["final"] - nets["first"]).cast("decimal(30,4)").alias("net_change"),
    )


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)
