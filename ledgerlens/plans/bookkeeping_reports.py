"""Ready-made reports for the books: open and surplus money, settlements, and customers' history.

Each function takes a session and the folder holding the three exports.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import bookkeeping, cleaning, matching
from ledgerlens.plans import reference_sql as rsql
from ledgerlens.plans.pipeline import clean_dir
from ledgerlens.schemas import PAYMENTS
from ledgerlens.sources.tables import read_shop_tables

#: The month ends of 2025, as the midnights that follow them.
MONTH_ENDS = [dt.datetime(2025, month, 1) for month in range(2, 13)] + [dt.datetime(2026, 1, 1)]


def surplus_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments taken after their order was paid in full, such as double charges."""
    c = clean_dir(spark, source_dir)
    return bookkeeping.surplus_payments(c.orders, c.successful, c.refunds)


def receivables_aging(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each customer still owed at every month end of 2025, by age of the order."""
    c = clean_dir(spark, source_dir)
    return bookkeeping.receivables_aging(c.orders, c.successful, MONTH_ENDS)


def gateway_settlements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Money taken and given back through each gateway per month."""
    c = clean_dir(spark, source_dir)
    return bookkeeping.gateway_settlements(c.successful, c.refunds)


def customer_history_at_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """What was known of the customer when each order was placed."""
    c = clean_dir(spark, source_dir)
    return bookkeeping.customer_history(c.orders, c.successful, c.refunds)


def unassigned_payment_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Successful payments without a usable order id, with the order that each most likely belongs to."""
    tables = read_shop_tables(spark, source_dir)
    payments = cleaning.typed_rows(tables.payments, PAYMENTS).dropDuplicates()
    return matching.propose_orders(cleaning.clean_orders(tables.orders), cleaning.successful_payments(payments))


# Reference SQL (DuckDB) stating what each report above returns.
SURPLUS_PAYMENTS_SQL = rsql.with_view("""SELECT order_id, payment_id, payment_datetime, gateway, paid_amount, order_amount,
  CAST(paid_before AS DECIMAL(28,4)) AS paid_before, coalesce(refund_sum, 0) AS refund_sum
FROM (SELECT p.*, coalesce((SELECT sum(e.paid_amount) FROM success e WHERE e.order_id = p.order_id AND (
      coalesce(e.payment_datetime, TIMESTAMP 'infinity') < coalesce(p.payment_datetime, TIMESTAMP 'infinity')
      OR e.payment_datetime IS NOT DISTINCT FROM p.payment_datetime AND e.payment_id < p.payment_id)), 0) AS paid_before FROM success p)
JOIN (SELECT order_id, max(order_amount) AS order_amount FROM clean_orders GROUP BY 1) USING (order_id) LEFT JOIN refunded USING (order_id)
WHERE paid_amount > 0 AND order_amount >= 0 AND round_even(paid_before, 2) >= round_even(order_amount, 2)""")
RECEIVABLES_AGING_SQL = rsql.with_clean("""SELECT CAST(cutoff AS DATE) AS as_of, customer_id, count(*) AS open_orders,
  coalesce(sum(owed) FILTER (WHERE age <= 30), 0) AS due_0_30, coalesce(sum(owed) FILTER (WHERE age BETWEEN 31 AND 60), 0) AS due_31_60,
  coalesce(sum(owed) FILTER (WHERE age BETWEEN 61 AND 90), 0) AS due_61_90, coalesce(sum(owed) FILTER (WHERE age > 90), 0) AS due_over_90
FROM (SELECT cutoff, customer_id, date_sub('day', order_datetime, cutoff) AS age,
    CAST(round_even(order_amount, 2) AS DECIMAL(28,2)) - CAST(round_even(coalesce((SELECT sum(paid_amount) FROM success s
      WHERE s.order_id = o.order_id AND coalesce(payment_datetime, s.ingested_at) < cutoff), 0), 2) AS DECIMAL(28,2)) AS owed
  FROM clean_orders o JOIN (SELECT unnest(generate_series(TIMESTAMP '2025-02-01', TIMESTAMP '2026-01-01', INTERVAL 1 MONTH)) AS cutoff) ON order_datetime < cutoff)
WHERE owed > 0 GROUP BY 1, 2""")
GATEWAY_SETTLEMENTS_SQL = rsql.with_clean("""SELECT month, gateway, assigned, CAST(sum(paid) AS DECIMAL(28,4)) AS paid_sum, sum(refunded) AS refunded_sum
FROM (SELECT CAST(date_trunc('month', payment_datetime) AS DATE) AS month, gateway, true AS assigned, coalesce(paid_amount, 0) AS paid, 0.0::DOUBLE AS refunded FROM success
  UNION ALL SELECT CAST(date_trunc('month', refund_datetime) AS DATE), t.gateway, t.order_id IS NOT NULL, 0,
    coalesce(refund_amount, 0)::DOUBLE * coalesce(t.share, 1)
  FROM clean_refunds r LEFT JOIN (SELECT order_id, gateway, sum(paid_amount)::DOUBLE / sum(sum(paid_amount)) OVER (PARTITION BY order_id)::DOUBLE AS share
    FROM success WHERE paid_amount > 0 GROUP BY 1, 2) t ON t.order_id = r.order_id)
GROUP BY 1, 2, 3""")


def _moved_before(table: str, amount: str, time: str) -> str:
    return f"""CASE WHEN customer_id IS NOT NULL AND order_datetime IS NOT NULL THEN CAST(coalesce((SELECT sum({amount}) FROM {table} m
    WHERE m.{time} < o.order_datetime AND m.order_id IN (SELECT order_id FROM clean_orders c WHERE c.customer_id = o.customer_id)), 0) AS DECIMAL(28,4)) END"""


CUSTOMER_HISTORY_AT_ORDER_SQL = rsql.with_clean(f"""SELECT order_id, customer_id, order_datetime,
  CASE WHEN customer_id IS NOT NULL AND order_datetime IS NOT NULL THEN (SELECT count(DISTINCT order_id) FROM clean_orders c
    WHERE c.customer_id = o.customer_id AND c.order_datetime < o.order_datetime) END AS prior_orders,
  (SELECT max(order_datetime) FROM clean_orders c WHERE c.customer_id = o.customer_id AND c.order_datetime < o.order_datetime) AS last_order_datetime,
  {_moved_before('success', 'paid_amount', 'payment_datetime')} AS prior_paid,
  {_moved_before('clean_refunds', 'refund_amount', 'refund_datetime')} AS prior_refunded
FROM clean_orders o""")
UNASSIGNED_PAYMENT_MATCHES_SQL = rsql.with_clean("""SELECT payment_id, order_id, payment_datetime, paid_amount, gateway, coalesce(n, 0) AS fitting_orders,
  CASE WHEN n = 1 AND only_id IN (SELECT id FROM fits GROUP BY id HAVING count(*) = 1) THEN only_id END AS proposed_order_id
FROM unassigned LEFT JOIN (SELECT row_no, count(*) AS n, min(id) AS only_id FROM fits GROUP BY 1) USING (row_no)""").replace("\nSELECT payment_id", """,
  settled AS (SELECT DISTINCT * FROM typed_payments WHERE payment_status = 'SUCCESS'),
  unassigned AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM settled s WHERE NOT EXISTS (SELECT 1 FROM clean_orders o WHERE o.order_id = s.order_id)),
  fits AS MATERIALIZED (SELECT DISTINCT row_no, o.order_id AS id FROM unassigned u JOIN clean_orders o
    ON round_even(o.order_amount, 2) = round_even(u.paid_amount, 2)
    AND o.order_datetime BETWEEN u.payment_datetime - INTERVAL 24 HOUR AND u.payment_datetime + INTERVAL 24 HOUR
    WHERE NOT EXISTS (SELECT 1 FROM settled s WHERE s.order_id = o.order_id))
SELECT payment_id""", 1)
