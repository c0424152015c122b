"""Ready-made data-quality reports: records the reconciliation drops, ignores or mismatches.

Each function takes a session and the folder holding the three exports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import quality
from ledgerlens.plans import reference_sql as rsql
from ledgerlens.plans.pipeline import clean_dir
from ledgerlens.schemas import ORDERS, PAYMENTS, REFUNDS


def orphan_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned payments (any status) whose order id matches no cleaned order."""
    cleaned = clean_dir(spark, source_dir)
    return quality.orphans(cleaned.payments, cleaned.orders)


def orphan_refunds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned refunds whose order id matches no cleaned order."""
    cleaned = clean_dir(spark, source_dir)
    return quality.orphans(cleaned.refunds, cleaned.orders)


def conflicting_order_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order ids on more than one differing cleaned row."""
    return quality.conflicting_order_rows(clean_dir(spark, source_dir).orders)


def conflicting_payment_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment ids on more than one differing cleaned row, with their statuses."""
    return quality.conflicting_payment_ids(clean_dir(spark, source_dir).payments)


def near_success_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments meaning success but not written exactly ``SUCCESS``, which the rules ignore."""
    return quality.near_success(clean_dir(spark, source_dir).payments)


def gateway_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gateway names written in more than one way."""
    return quality.gateway_variants(clean_dir(spark, source_dir).payments)


def _cleaned_map(spark, source_dir) -> dict[str, DataFrame]:
    c = clean_dir(spark, source_dir)
    return {ORDERS: c.orders, PAYMENTS: c.payments, REFUNDS: c.refunds}


def late_loaded_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per table and load day: rows loaded more than a day after their event."""
    return quality.late_loaded_rows(_cleaned_map(spark, source_dir), 24)


def payments_before_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Successful payments timed before the order they pay for."""
    c = clean_dir(spark, source_dir)
    return quality.payments_before_order(c.successful, c.orders)


def padded_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ids with leading or trailing blanks, and whether their trimmed form exists."""
    return quality.padded_ids(_cleaned_map(spark, source_dir))


# Reference SQL (DuckDB) stating what each report above returns.
ORPHAN_PAYMENTS_SQL = rsql.with_clean(
    "SELECT * FROM clean_payments p WHERE NOT EXISTS (SELECT 1 FROM clean_orders o WHERE o.order_id = p.order_id)")
ORPHAN_REFUNDS_SQL = rsql.with_clean(
    "SELECT * FROM clean_refunds r WHERE NOT EXISTS (SELECT 1 FROM clean_orders o WHERE o.order_id = r.order_id)")
CONFLICTING_ORDER_ROWS_SQL = rsql.with_clean("""SELECT order_id, count(*) AS row_count,
  count(DISTINCT order_amount) AS distinct_amounts, max(ingested_at) AS latest_ingested_at
FROM clean_orders GROUP BY order_id HAVING count(*) > 1""")
CONFLICTING_PAYMENT_IDS_SQL = rsql.with_clean(f"""SELECT payment_id, count(*) AS row_count,
  {rsql.SORTED_STATUSES} AS statuses, count(*) FILTER (WHERE payment_status = 'SUCCESS') AS success_rows
FROM clean_payments GROUP BY payment_id HAVING count(*) > 1""")
NEAR_SUCCESS_PAYMENTS_SQL = rsql.with_clean(r"""SELECT * FROM clean_payments
WHERE payment_status <> 'SUCCESS' AND upper(regexp_replace(payment_status, '^\s+|\s+$', '', 'g')) = 'SUCCESS'""")
GATEWAY_VARIANTS_SQL = rsql.with_clean(r"""SELECT lower(regexp_replace(gateway, '^\s+|\s+$', '', 'g'))
  AS gateway_normal, list_sort(list(DISTINCT gateway)) AS spellings, count(*) AS rows
FROM clean_payments WHERE gateway IS NOT NULL GROUP BY 1 HAVING count(DISTINCT gateway) > 1""")
LATE_LOADED_ROWS_SQL = rsql.with_clean("\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, CAST(ingested_at AS DATE) AS load_date, count(*) AS late_rows,
  CAST(max(floor((epoch_us(ingested_at) - epoch_us({c})) / 3600000000.0)) AS BIGINT) AS max_delay_hours
FROM {name} WHERE {c} IS NOT NULL AND ingested_at > {c} + INTERVAL 24 HOUR GROUP BY 1, 2"""
    for t, c, name in (("shop_orders", "order_datetime", "clean_orders"),
                       ("payments", "payment_datetime", "clean_payments"),
                       ("refunds", "refund_datetime", "clean_refunds"))))
PAYMENTS_BEFORE_ORDER_SQL = rsql.with_clean("""SELECT o.order_id, p.payment_id, o.order_datetime,
  p.payment_datetime,
  CAST(floor((epoch_us(o.order_datetime) - epoch_us(p.payment_datetime)) / 60000000.0) AS BIGINT) AS minutes_early
FROM clean_orders o JOIN success p ON o.order_id = p.order_id
WHERE p.payment_datetime < o.order_datetime""")
_TRIM = r"regexp_replace({c}, '^[ \t]+|[ \t]+$', '', 'g')"
PADDED_IDS_SQL = rsql.with_clean("\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS raw_id, count(*) AS rows,
  {_TRIM.format(c=c)} IN (SELECT {'order_id FROM clean_orders' if c == 'order_id' else f'{c} FROM {name}'})
    AS matches_trimmed
FROM {name} WHERE {c} <> {_TRIM.format(c=c)} GROUP BY {c}"""
    for t, c, name in (("shop_orders", "order_id", "clean_orders"), ("payments", "payment_id", "clean_payments"),
                       ("payments", "order_id", "clean_payments"), ("refunds", "refund_id", "clean_refunds"),
                       ("refunds", "order_id", "clean_refunds"))))
