"""Ready-made summary reports: daily figures, anomaly totals, explanations, previews, statistics.

Each function takes a session and the folder holding the three exports.
Reports that count anomalies use every rule (off-hours 21:00-09:00, weekend
on, no date bounds), as the summary report of a full run does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import explain, record, reports
from ledgerlens.plans import reference_sql as rsql
from ledgerlens.plans.workspace import shared_root
from ledgerlens.plans.pipeline import ALL_RULES, clean_dir, build_view, reconcile_dir

# Columns a flagged-order preview sorts on, after which rows are distinct.
PREVIEW_ORDER = ("order_id", "customer_id", "order_datetime", "order_amount", "channel", "shipping_note", "ingested_at")


def daily_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order day: orders placed, money paid and refunded, net revenue."""
    return reports.daily_summary(build_view(clean_dir(spark, source_dir)))


def daily_anomaly_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order day: rows breaking each of the eight rules."""
    return reports.daily_anomaly_counts(reconcile_dir(spark, source_dir, ALL_RULES).flagged)


def daily_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The summary report: daily revenue beside daily anomaly counts."""
    return reports.daily_report(reconcile_dir(spark, source_dir, ALL_RULES).flagged)


def monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per calendar month of the order: orders, money paid and refunded, net revenue."""
    return reports.monthly_summary(build_view(clean_dir(spark, source_dir)))


def anomaly_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows breaking each rule, undated orders included; one row per rule."""
    return reports.anomaly_totals(reconcile_dir(spark, source_dir, ALL_RULES).flagged)


def row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row totals of the report metadata: orders (after filtering), payments, refunds."""
    cleaned = clean_dir(spark, source_dir, ALL_RULES)
    return reports.row_counts(cleaned.orders, cleaned.payments, cleaned.refunds)


def anomaly_explanations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per flagged order row: the ordered reasons, evidence and suggested actions."""
    r = reconcile_dir(spark, source_dir, ALL_RULES)
    return explain.anomaly_explanations(r.flagged, r.fences)


def explanation_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Explanations flattened to one row per flagged order row and reason."""
    return explain.explanation_rows(anomaly_explanations(spark, source_dir))


def report_record(spark: SparkSession, source_dir: str) -> DataFrame:
    """The run record with every rule on: metadata, daily rows by date and anomaly counts, one row."""
    shared_root(spark)
    r = reconcile_dir(spark, source_dir, ALL_RULES)
    # the figures, a row for each day, are computed once; payments and refunds are counted on the way
    figures = reports.report_figures(r.flagged).checkpoint()
    return record.report_record(figures, F.lit(r.counts.payments), F.lit(r.counts.refunds), r.settings)


def summary_statistics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count, mean, std, min, quartiles and max of every numeric column of the daily report."""
    daily = daily_report(spark, source_dir)
    return reports.describe_columns(daily, [c for c in daily.columns if c != "date"])


def preview_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten earliest days of the daily report."""
    return daily_report(spark, source_dir).orderBy("date").limit(10)


def preview_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten flagged order rows in a stable order (order id first, nulls first)."""
    flagged = reports.flagged_rows(reconcile_dir(spark, source_dir, ALL_RULES).flagged)
    return preview_rows(flagged)


def preview_rows(flagged: DataFrame, n: int = 10) -> DataFrame:
    """First ``n`` rows sorted on the order columns that are present (a top-n, not a full sort)."""
    return flagged.orderBy(*[F.col(c).asc_nulls_first() for c in PREVIEW_ORDER if c in flagged.columns]).limit(n)



# Reference SQL (DuckDB) stating what each report above returns.
_MONEY = """count(*) AS orders_placed,
  CAST(sum(success_sum) AS DECIMAL(28,4)) AS payments_success_sum,
  CAST(sum(refund_sum) AS DECIMAL(28,4)) AS refunds_sum,
  CAST(sum(success_sum) - sum(refund_sum) AS DECIMAL(29,4)) AS net_revenue"""
_COUNTS = ",\n  ".join(f"count(*) FILTER (WHERE {f}) AS {f}" for f in rsql.FLAG_NAMES)
DAILY_SUMMARY_SQL = rsql.with_view(
    f"SELECT CAST(order_datetime AS DATE) AS date, {_MONEY} FROM order_view "
    "WHERE order_datetime IS NOT NULL GROUP BY 1")
DAILY_ANOMALY_COUNTS_SQL = rsql.with_flags(
    f"SELECT CAST(order_datetime AS DATE) AS date, {_COUNTS} FROM flagged "
    "WHERE order_datetime IS NOT NULL GROUP BY 1")
_DAILY_REPORT = (
    f"SELECT CAST(order_datetime AS DATE) AS date, {_MONEY}, {_COUNTS} FROM flagged "
    "WHERE order_datetime IS NOT NULL GROUP BY 1")
DAILY_REPORT_SQL = rsql.with_flags(_DAILY_REPORT)
MONTHLY_REVENUE_SQL = rsql.with_view(
    f"SELECT CAST(date_trunc('month', order_datetime) AS DATE) AS month, {_MONEY} FROM order_view "
    "WHERE order_datetime IS NOT NULL GROUP BY 1")
ANOMALY_TOTALS_SQL = rsql.with_flags("\nUNION ALL\n".join(
    f"SELECT '{f}' AS flag, count(*) FILTER (WHERE {f}) AS true_count FROM flagged" for f in rsql.FLAG_NAMES))
ROW_COUNTS_SQL = rsql.with_view(
    "SELECT (SELECT count(*) FROM order_view) AS total_orders, (SELECT count(*) FROM clean_payments) AS "
    "total_payments, (SELECT count(*) FROM clean_refunds) AS total_refunds, "
    "(SELECT count(*) FROM order_view) AS filtered_orders")
_STAT_COLUMNS = ("orders_placed", "payments_success_sum", "refunds_sum", "net_revenue") + rsql.FLAG_NAMES
SUMMARY_STATISTICS_SQL = rsql.with_flags(
    f"SELECT * FROM (WITH daily AS ({_DAILY_REPORT})\n" + "\nUNION ALL\n".join(
        f"""SELECT '{c}' AS column_name, count({c}) AS count, avg(CAST({c} AS DOUBLE)) AS mean,
  stddev_samp(CAST({c} AS DOUBLE)) AS std, min(CAST({c} AS DOUBLE)) AS min,
  quantile_cont(CAST({c} AS DOUBLE), 0.25) AS q25, quantile_cont(CAST({c} AS DOUBLE), 0.5) AS q50,
  quantile_cont(CAST({c} AS DOUBLE), 0.75) AS q75, max(CAST({c} AS DOUBLE)) AS max FROM daily"""
        for c in _STAT_COLUMNS) + ")")
PREVIEW_DAYS_SQL = rsql.with_flags(f"SELECT * FROM ({_DAILY_REPORT}) ORDER BY date LIMIT 10")
PREVIEW_ANOMALIES_SQL = rsql.with_flags(
    f"SELECT * FROM flagged WHERE {rsql.ANY_FLAG} ORDER BY "
    + ", ".join(f"{c} ASC NULLS FIRST" for c in PREVIEW_ORDER) + " LIMIT 10")
