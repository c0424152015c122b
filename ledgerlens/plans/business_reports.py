"""Ready-made business views: customers, channels, gateways, time profiles, samples.

Each function takes a session and the folder holding the three exports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import insights
from ledgerlens.plans import reference_sql as rsql
from ledgerlens.plans.pipeline import ALL_RULES, build_view, clean_dir, reconcile_dir


def customer_anomaly_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer: orders, flagged orders, money paid and refunded, net."""
    return insights.customer_summary(reconcile_dir(spark, source_dir, ALL_RULES).flagged)


def top_customers_net_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twenty customers with the greatest net revenue, ranked."""
    return insights.top_customers(build_view(clean_dir(spark, source_dir)), 20)


def gateway_daily_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per payment day and gateway: successful payments and their sum."""
    return insights.gateway_daily_totals(clean_dir(spark, source_dir).successful)


def payment_status_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per exact status text: cleaned payments and their money."""
    return insights.payment_status_mix(clean_dir(spark, source_dir).payments)


def rule_cooccurrence(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often each pair of rules fires on the same order row."""
    return insights.rule_cooccurrence(reconcile_dir(spark, source_dir, ALL_RULES).flagged)


def weekday_hour_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and flagged orders by weekday and hour."""
    return insights.weekday_hour_profile(reconcile_dir(spark, source_dir, ALL_RULES).flagged)


def daily_flag_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of order rows flagged by any rule, per order day."""
    return insights.daily_flag_rate(reconcile_dir(spark, source_dir, ALL_RULES).flagged)


def refund_delay_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distribution of whole days from an order to its first refund."""
    return insights.refund_delay_histogram(build_view(clean_dir(spark, source_dir)))


def payment_attempts_per_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distribution of the number of payment rows per order id."""
    cleaned = clean_dir(spark, source_dir)
    return insights.payment_attempts_per_order(cleaned.orders, cleaned.payments)


def channel_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per sales channel: orders, payment mismatches and net revenue."""
    return insights.channel_summary(reconcile_dir(spark, source_dir, ALL_RULES).flagged)


def approx_distinct_customers_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct customers ordering per day."""
    return insights.approx_distinct_customers_daily(clean_dir(spark, source_dir).orders)


def approx_payment_delay_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of order-to-payment delay per gateway."""
    cleaned = clean_dir(spark, source_dir)
    return insights.approx_payment_delay_quantiles(cleaned.successful, cleaned.orders)


def audit_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    """A repeatable sample of about 1% of order ids with all their order-view rows."""
    return insights.audit_sample(build_view(clean_dir(spark, source_dir)), 0.01, seed=7)


def gateway_success_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per payment day and gateway: attempts, successful attempts and the success share."""
    return insights.gateway_success_rate(clean_dir(spark, source_dir).payments)


def refund_rate_by_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per sales channel and order month: refunded rows and the refunded share of money paid."""
    return insights.refund_rate_by_channel(build_view(clean_dir(spark, source_dir)))


# Reference SQL (DuckDB) stating what each report above returns.
_ANY = rsql.ANY_FLAG
CUSTOMER_ANOMALY_SUMMARY_SQL = rsql.with_flags(f"""SELECT customer_id, count(*) AS orders,
  count(*) FILTER (WHERE {_ANY}) AS flagged_orders,
  CAST(sum(success_sum) AS DECIMAL(28,4)) AS paid_sum, CAST(sum(refund_sum) AS DECIMAL(28,4)) AS refunded_sum,
  CAST(sum(success_sum) - sum(refund_sum) AS DECIMAL(29,4)) AS net
FROM flagged WHERE customer_id IS NOT NULL GROUP BY customer_id""")
TOP_CUSTOMERS_NET_REVENUE_SQL = rsql.with_view("""SELECT CAST(row_number() OVER (ORDER BY net DESC, customer_id)
  AS INTEGER) AS rank, customer_id, net FROM (
  SELECT customer_id, CAST(sum(success_sum) - sum(refund_sum) AS DECIMAL(29,4)) AS net
  FROM order_view WHERE customer_id IS NOT NULL GROUP BY customer_id)
ORDER BY net DESC, customer_id LIMIT 20""")
GATEWAY_DAILY_TOTALS_SQL = rsql.with_clean("""SELECT CAST(payment_datetime AS DATE) AS payment_date, gateway,
  count(*) AS payments, CAST(coalesce(sum(paid_amount), 0) AS DECIMAL(28,4)) AS paid_sum
FROM success WHERE payment_datetime IS NOT NULL GROUP BY 1, 2""")
PAYMENT_STATUS_MIX_SQL = rsql.with_clean("""SELECT payment_status, count(*) AS payments,
  CAST(coalesce(sum(paid_amount), 0) AS DECIMAL(28,4)) AS paid_sum,
  coalesce(payment_status = 'SUCCESS', false) AS counted
FROM clean_payments GROUP BY payment_status""")
RULE_COOCCURRENCE_SQL = rsql.with_flags("\nUNION ALL\n".join(
    f"SELECT '{a}' AS flag_a, '{b}' AS flag_b, count(*) FILTER (WHERE {a} AND {b}) AS both_true FROM flagged"
    for i, a in enumerate(rsql.FLAG_NAMES) for b in rsql.FLAG_NAMES[i:]))
WEEKDAY_HOUR_PROFILE_SQL = rsql.with_flags(f"""SELECT weekday, CAST(hour(order_datetime) AS INTEGER) AS hour,
  count(*) AS orders, count(*) FILTER (WHERE {_ANY}) AS flagged_orders
FROM flagged WHERE order_datetime IS NOT NULL GROUP BY 1, 2""")
DAILY_FLAG_RATE_SQL = rsql.with_flags(f"""SELECT CAST(order_datetime AS DATE) AS date, count(*) AS orders,
  count(*) FILTER (WHERE {_ANY}) AS flagged_orders,
  CAST(count(*) FILTER (WHERE {_ANY}) AS DOUBLE) / count(*) AS flag_rate
FROM flagged WHERE order_datetime IS NOT NULL GROUP BY 1""")
REFUND_DELAY_HISTOGRAM_SQL = rsql.with_view("""SELECT CAST(floor((epoch_us(first_refund_time) - epoch_us(order_datetime))
  / 86400000000.0) AS INTEGER) AS delay_days, count(*) AS orders
FROM order_view WHERE order_datetime IS NOT NULL AND first_refund_time IS NOT NULL GROUP BY 1""")
PAYMENT_ATTEMPTS_PER_ORDER_SQL = rsql.with_clean("""SELECT attempts, count(*) AS orders FROM (
  SELECT o.order_id, CAST(coalesce(a.n, 0) AS BIGINT) AS attempts
  FROM (SELECT DISTINCT order_id FROM clean_orders) o
  LEFT JOIN (SELECT order_id, count(*) AS n FROM clean_payments GROUP BY order_id) a USING (order_id))
GROUP BY attempts""")
CHANNEL_SUMMARY_SQL = rsql.with_flags("""SELECT channel, count(*) AS orders,
  count(*) FILTER (WHERE anomaly_payment_mismatch) AS mismatches,
  CAST(sum(success_sum) - sum(refund_sum) AS DECIMAL(29,4)) AS net_revenue
FROM flagged GROUP BY channel""")
GATEWAY_SUCCESS_RATE_SQL = rsql.with_clean("""SELECT CAST(payment_datetime AS DATE) AS payment_date, gateway,
  count(*) AS attempts, count(*) FILTER (WHERE payment_status = 'SUCCESS') AS successful,
  CAST(count(*) FILTER (WHERE payment_status = 'SUCCESS') AS DOUBLE) / count(*) AS success_rate
FROM clean_payments WHERE payment_datetime IS NOT NULL GROUP BY 1, 2""")
REFUND_RATE_BY_CHANNEL_SQL = rsql.with_view("""SELECT channel, CAST(date_trunc('month', order_datetime) AS DATE) AS month,
  count(*) AS orders, count(*) FILTER (WHERE refund_sum > 0) AS refunded_orders,
  CAST(sum(success_sum) AS DECIMAL(28,4)) AS paid_sum, CAST(sum(refund_sum) AS DECIMAL(28,4)) AS refunded_sum,
  CASE WHEN sum(success_sum) <> 0 THEN CAST(sum(refund_sum) AS DOUBLE) / CAST(sum(success_sum) AS DOUBLE) END
    AS refund_share
FROM order_view WHERE order_datetime IS NOT NULL GROUP BY 1, 2""")
