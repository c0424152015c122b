"""Ready-made reports on the order view: totals per order, flags and each rule's hits.

Each function takes a session and the folder holding the three exports and
returns a DataFrame.  Functions that flag orders first compute the amount
quartiles with a distributed pass (a few small Spark jobs); the rest is lazy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.config import RunSettings
from ledgerlens.functions.formatting import day_name
from ledgerlens.operators import reconcile as rec
from ledgerlens.operators.quantiles import Fences, amount_fences
from ledgerlens.operators.reports import flagged_rows
from ledgerlens.operators.rules import flag_anomalies, flag_count
from ledgerlens.schemas import FLAG_COLUMNS
from ledgerlens.plans import reference_sql as rsql
from ledgerlens.plans.pipeline import ALL_RULES, SUMMER_WINDOW, build_view, clean_dir, reconcile_dir
from ledgerlens.plans.cleaning_reports import clean_orders, clean_refunds, successful_payments


def payment_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order id of successful payments: their sum and earliest time."""
    return rec.payment_totals(successful_payments(spark, source_dir))


def gateway_sets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order id of successful payments: the distinct gateways used, sorted, null last."""
    return rec.gateway_sets(successful_payments(spark, source_dir))


def refund_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order id of cleaned refunds: their sum and earliest time."""
    return rec.refund_totals(clean_refunds(spark, source_dir))


def order_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per cleaned order row: what was successfully paid and what was refunded."""
    return build_view(clean_dir(spark, source_dir))


def amount_quartiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact first and third quartiles of cleaned order amounts and their outlier fences."""
    return amount_fences(clean_orders(spark, source_dir)).as_frame(spark)


def approx_amount_quartiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """One-pass approximate quartiles (rank error about 0.01%) and fences; exact count."""
    return amount_fences(clean_orders(spark, source_dir), approximate=True).as_frame(spark)


def flagged_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order view with the eight flags under default settings (off-hours and weekend off)."""
    return reconcile_dir(spark, source_dir, RunSettings()).flagged


def flagged_view_all_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order view with every rule on: off-hours 21:00-09:00 and weekend."""
    return reconcile_dir(spark, source_dir, ALL_RULES).flagged


def flagged_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of the all-rules view that break at least one rule, all columns."""
    return flagged_rows(flagged_view_all_rules(spark, source_dir))


def order_view_date_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """All-rules view over orders placed 2025-06-15 to 2025-07-15; fences from those orders."""
    settings = RunSettings(offhours=ALL_RULES.offhours, weekend=True, **SUMMER_WINDOW)
    return reconcile_dir(spark, source_dir, settings).flagged


def multi_flag_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """All-rules view rows breaking three or more rules, with the names of the rules broken."""
    flagged = flagged_view_all_rules(spark, source_dir)
    names = F.array_compact(F.array(*[F.when(F.col(f), F.lit(f)) for f in FLAG_COLUMNS]))
    return flagged.where(flag_count() >= 3).select(
        "order_id", "customer_id", "order_amount", flag_count().alias("flag_count"), names.alias("flags")
    )


def _rule_hits(settings: RunSettings, flag: str, spark, source_dir, *columns) -> DataFrame:
    """Rows where one rule other than the outlier rule fires; no quartile pass is needed."""
    view = build_view(clean_dir(spark, source_dir, settings), settings)
    flagged = flag_anomalies(view, settings, Fences(None, None, 0))
    return flagged.where(F.col(flag)).select(*columns)


def rule_payment_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose amount differs from their successful payments, or is missing."""
    return _rule_hits(RunSettings(), "anomaly_payment_mismatch", spark, source_dir,
                      "order_id", "order_amount", "success_sum")


def rule_over_refund(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders refunded more than their amount."""
    return _rule_hits(RunSettings(), "anomaly_over_refund", spark, source_dir,
                      "order_id", "order_amount", "refund_sum")


def rule_late_refund(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose first refund came eight or more whole days after the order."""
    return _rule_hits(RunSettings(), "anomaly_late_refund", spark, source_dir,
                      "order_id", "order_datetime", "first_refund_time")


def rule_multigateway(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders successfully paid through more than one distinct gateway."""
    return _rule_hits(RunSettings(), "anomaly_multigateway", spark, source_dir, "order_id", "gateways_used")


def rule_outlier_amount(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders with an amount strictly outside the 1.5 IQR fences, with the fences."""
    r = reconcile_dir(spark, source_dir, RunSettings())
    return r.flagged.where(F.col("anomaly_outlier_amount")).select(
        "order_id", "order_amount",
        F.lit(r.fences.lower).cast("double").alias("lower_fence"),
        F.lit(r.fences.upper).cast("double").alias("upper_fence"),
    )


def approx_outlier_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Outlier orders judged against one-pass approximate fences (opt-in for huge inputs)."""
    cleaned = clean_dir(spark, source_dir)
    fences = amount_fences(cleaned.orders, approximate=True)
    amount = F.col("order_amount").cast("double")
    return cleaned.orders.where((amount < F.lit(fences.lower)) | (amount > F.lit(fences.upper))).select(
        "order_id", "order_amount",
        F.lit(fences.lower).cast("double").alias("lower_fence"),
        F.lit(fences.upper).cast("double").alias("upper_fence"),
    )


def rule_invalid_amount(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders with a non-positive amount or a negative paid or refunded total."""
    return _rule_hits(RunSettings(), "anomaly_invalid_amount", spark, source_dir,
                      "order_id", "order_amount", "success_sum", "refund_sum")


def rule_offhours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders placed in the night window 21:00-09:00."""
    return _rule_hits(RunSettings(offhours="21:00-09:00"), "anomaly_offhours", spark, source_dir,
                      "order_id", "order_datetime", "hour", "minute")


def rule_offhours_daytime(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders placed in the non-wrapping window 09:00-17:00."""
    return _rule_hits(RunSettings(offhours="09:00-17:00"), "anomaly_offhours", spark, source_dir,
                      "order_id", "order_datetime", "hour", "minute")


def rule_weekend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders placed on a Saturday or Sunday, with the day's name."""
    hits = _rule_hits(RunSettings(weekend=True), "anomaly_weekend", spark, source_dir,
                      "order_id", "order_datetime", "weekday")
    return hits.withColumn("day_name", day_name(F.col("order_datetime")))


# Reference SQL (DuckDB) stating what each report above returns.
_DEFAULTS = dict(offhours=None, weekend=False)
PAYMENT_TOTALS_SQL = rsql.with_view("SELECT order_id, success_sum, first_success_time FROM paid")
GATEWAY_SETS_SQL = rsql.with_view("SELECT order_id, gateways_used FROM paid")
REFUND_TOTALS_SQL = rsql.with_view("SELECT * FROM refunded")
ORDER_VIEW_SQL = rsql.with_view("SELECT * FROM order_view")
AMOUNT_QUARTILES_SQL = rsql.with_flags("SELECT q1, q3, iqr, lower_fence, upper_fence, amount_count FROM fences")
FLAGGED_VIEW_SQL = rsql.with_flags("SELECT * FROM flagged", **_DEFAULTS)
FLAGGED_VIEW_ALL_RULES_SQL = rsql.with_flags("SELECT * FROM flagged")
FLAGGED_ORDERS_SQL = rsql.with_flags(f"SELECT * FROM flagged WHERE {rsql.ANY_FLAG}")
ORDER_VIEW_DATE_RANGE_SQL = rsql.with_flags("SELECT * FROM flagged", date_from="2025-06-15", date_to="2025-07-15")
_COUNT = " + ".join(f"CAST({f} AS INTEGER)" for f in rsql.FLAG_NAMES)
_NAMES = "list_filter([" + ", ".join(f"CASE WHEN {f} THEN '{f}' END" for f in rsql.FLAG_NAMES) + "], lambda x: x IS NOT NULL)"
MULTI_FLAG_ORDERS_SQL = rsql.with_flags(
    f"SELECT order_id, customer_id, order_amount, {_COUNT} AS flag_count, {_NAMES} AS flags "
    f"FROM flagged WHERE {_COUNT} >= 3"
)
RULE_PAYMENT_MISMATCH_SQL = rsql.with_flags(
    "SELECT order_id, order_amount, success_sum FROM flagged WHERE anomaly_payment_mismatch", **_DEFAULTS)
RULE_OVER_REFUND_SQL = rsql.with_flags(
    "SELECT order_id, order_amount, refund_sum FROM flagged WHERE anomaly_over_refund", **_DEFAULTS)
RULE_LATE_REFUND_SQL = rsql.with_flags(
    "SELECT order_id, order_datetime, first_refund_time FROM flagged WHERE anomaly_late_refund", **_DEFAULTS)
RULE_MULTIGATEWAY_SQL = rsql.with_flags(
    "SELECT order_id, gateways_used FROM flagged WHERE anomaly_multigateway", **_DEFAULTS)
RULE_OUTLIER_AMOUNT_SQL = rsql.with_flags(
    "SELECT order_id, order_amount, lower_fence, upper_fence FROM flagged CROSS JOIN fences "
    "WHERE anomaly_outlier_amount", **_DEFAULTS)
RULE_INVALID_AMOUNT_SQL = rsql.with_flags(
    "SELECT order_id, order_amount, success_sum, refund_sum FROM flagged WHERE anomaly_invalid_amount", **_DEFAULTS)
RULE_OFFHOURS_SQL = rsql.with_flags(
    "SELECT order_id, order_datetime, hour, minute FROM flagged WHERE anomaly_offhours",
    offhours=(21 * 60, 9 * 60), weekend=False)
RULE_OFFHOURS_DAYTIME_SQL = rsql.with_flags(
    "SELECT order_id, order_datetime, hour, minute FROM flagged WHERE anomaly_offhours",
    offhours=(9 * 60, 17 * 60), weekend=False)
RULE_WEEKEND_SQL = rsql.with_flags(
    "SELECT order_id, order_datetime, weekday, dayname(order_datetime) AS day_name FROM flagged "
    "WHERE anomaly_weekend", offhours=None, weekend=True)
