"""Ready-made audit reports: set-aside rows, restated figures, ledgers and causes of mismatch.

Each function takes a session and the folder holding the three exports.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.parsing import ntz_literal
from ledgerlens.operators import audit
from ledgerlens.plans import reference_sql as rsql
from ledgerlens.plans.pipeline import ALL_RULES, clean_dir, reconcile
from ledgerlens.plans.workspace import fresh_folder
from ledgerlens.schemas import ID_COLUMNS, TABLES
from ledgerlens.sources.tables import ShopTables, read_shop_tables

#: The earlier of the two compared runs saw what was loaded before this time.
EARLIER_RUN = dt.datetime(2025, 7, 1)


def order_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order's payments and refunds with the running balance."""
    c = clean_dir(spark, source_dir)
    return audit.order_ledger(c.successful, c.refunds)


def quarantine_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the raw rows that cleaning drops or partly blanks, one table per export, and list them."""
    tables, folder, listed = read_shop_tables(spark, source_dir), fresh_folder(spark, "quarantine"), []
    for table in TABLES:
        path = f"{folder}/{table}"
        audit.quarantine(tables.get(table), table).write.parquet(path)
        listed.append(
            spark.read.parquet(path).select(
                F.lit(table).alias("table_name"), F.col(ID_COLUMNS[table][0]).alias("record_id"), "order_id",
                "ingested_at", "faulty_columns", "dropped",
            )
        )
    return audit.union_all(listed)


def mismatch_causes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Why each mismatched order disagrees with its payments."""
    c = clean_dir(spark, source_dir)
    return audit.mismatch_causes(c.orders, c.payments, c.successful)


def report_tie_out(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose money the daily report leaves out or counts more than once."""
    c = clean_dir(spark, source_dir)
    return audit.report_tie_out(c.orders, c.successful, c.refunds)


def anomaly_changes_between_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flags raised or cleared by the rows loaded since ``EARLIER_RUN``, every rule on."""
    tables = read_shop_tables(spark, source_dir)
    earlier = ShopTables(*(tables.get(t).where(F.col("ingested_at") < ntz_literal(EARLIER_RUN)) for t in TABLES))
    return audit.flag_changes(reconcile(earlier, ALL_RULES).flagged, reconcile(tables, ALL_RULES).flagged)


def daily_revenue_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far each day's revenue figures moved after they were first reported."""
    c = clean_dir(spark, source_dir)
    return audit.revenue_restatements(c.orders, c.successful, c.refunds)


# Reference SQL (DuckDB) stating what each report above returns.
ORDER_LEDGER_SQL = rsql.with_clean("""SELECT e.*, CASE WHEN entry_time IS NOT NULL THEN CAST((
    SELECT coalesce(sum(x.amount), 0) FROM entries x WHERE x.order_id = e.order_id AND x.entry_time <= e.entry_time
  ) AS DECIMAL(28,4)) END AS balance FROM entries e""").replace("\nSELECT e.*", """,
  entries AS (
    SELECT order_id, 'payment' AS entry_type, payment_id AS entry_id, payment_datetime AS entry_time, paid_amount AS amount FROM success
    UNION ALL SELECT order_id, 'refund', refund_id, refund_datetime, -refund_amount FROM clean_refunds)
SELECT e.*""")


def _faults_sql(table: str, ids: tuple[str, ...], time: str, amount: str) -> str:
    def unreadable(c: str, parsed: str) -> str:
        return f"CASE WHEN {rsql.nul(c)} IS NOT NULL AND ({parsed}) IS NULL THEN '{c}' END"

    names = [f"CASE WHEN {rsql.nul(c)} IS NULL THEN '{c}' END" for c in ids]
    names += [unreadable(time, rsql.parse_time(time)), unreadable(amount, rsql.parse_amount(amount))]
    dropped = " OR ".join(f"{rsql.nul(c)} IS NULL" for c in ids)
    return f"""SELECT * FROM (SELECT '{table}' AS table_name, {ids[0]} AS record_id, order_id, ingested_at,
  list_filter([{', '.join(names)}], lambda x: x IS NOT NULL) AS faulty_columns, {dropped} AS dropped FROM {table}) WHERE len(faulty_columns) > 0"""


QUARANTINE_ROWS_SQL = "\nUNION ALL\n".join((
    _faults_sql("shop_orders", ("order_id",), "order_datetime", "order_amount"),
    _faults_sql("payments", ("payment_id", "order_id"), "payment_datetime", "paid_amount"),
    _faults_sql("refunds", ("refund_id", "order_id"), "refund_datetime", "refund_amount"),
))
MISMATCH_CAUSES_SQL = rsql.with_flags(r"""SELECT order_id, order_amount, success_sum, CAST(came AS DECIMAL(28,4)) AS matched_sum,
  CASE WHEN order_amount IS NULL THEN 'amount missing' WHEN round_even(came, 2) = round_even(order_amount, 2) THEN 'export text'
    WHEN n = 0 THEN 'no payment' WHEN settled = 0 THEN 'not settled' WHEN came < order_amount THEN 'underpaid' ELSE 'overpaid' END AS cause
FROM (SELECT f.*, coalesce(m.came, 0) AS came, coalesce(m.n, 0) AS n, coalesce(m.settled, 0) AS settled FROM flagged f LEFT JOIN (
    SELECT trim(order_id, E' \t\r\n') AS id, count(*) AS n, count(*) FILTER (WHERE upper(trim(payment_status, E' \t\r\n')) = 'SUCCESS') AS settled,
      sum(paid_amount) FILTER (WHERE upper(trim(payment_status, E' \t\r\n')) = 'SUCCESS') AS came
    FROM clean_payments GROUP BY 1) m ON m.id = trim(f.order_id, E' \t\r\n') WHERE anomaly_payment_mismatch)""")
REPORT_TIE_OUT_SQL = rsql.with_view("""SELECT order_id,
  CASE WHEN n = 0 THEN 'no order' WHEN dated_rows = 0 THEN 'undated' ELSE 'repeated' END AS cause, dated_rows, success_sum, refund_sum,
  success_sum - refund_sum AS recorded_net, (success_sum - refund_sum) * dated_rows AS reported_net
FROM (SELECT order_id, coalesce(success_sum, 0) AS success_sum, coalesce(refund_sum, 0) AS refund_sum,
    (SELECT count(*) FROM clean_orders o WHERE o.order_id = t.order_id) AS n,
    (SELECT count(order_datetime) FROM clean_orders o WHERE o.order_id = t.order_id) AS dated_rows
  FROM (SELECT * FROM paid FULL JOIN refunded USING (order_id)) t)
WHERE dated_rows <> 1 AND (success_sum <> 0 OR refund_sum <> 0)""")
_CARRIED = rsql.with_flags("SELECT DISTINCT order_id, unnest([" + ", ".join(f"CASE WHEN {f} THEN '{f}' END" for f in rsql.FLAG_NAMES) + ", 'row']) AS flag FROM flagged")
_EARLIER = _CARRIED
for _table in TABLES:
    _EARLIER = _EARLIER.replace(f"FROM {_table}", f"FROM (SELECT * FROM {_table} WHERE ingested_at < TIMESTAMP '{EARLIER_RUN}')")
ANOMALY_CHANGES_BETWEEN_RUNS_SQL = f"""WITH later AS ({_CARRIED}), earlier AS ({_EARLIER})
SELECT order_id, flag, change, order_id IN (SELECT order_id FROM earlier) AS known_before FROM (
  SELECT *, 'raised' AS change FROM (SELECT * FROM later EXCEPT SELECT * FROM earlier)
  UNION ALL SELECT *, 'cleared' FROM (SELECT * FROM earlier EXCEPT SELECT * FROM later)) WHERE flag <> 'row'"""
DAILY_REVENUE_RESTATEMENTS_SQL = rsql.with_clean("""SELECT date, first_orders, first_paid, first_refunded, first_paid - first_refunded AS first_net,
  final_orders, final_paid, final_refunded, final_paid - final_refunded AS final_net,
  final_paid - final_refunded - first_paid + first_refunded AS net_change
FROM (SELECT date, count(*) FILTER (WHERE early) AS first_orders, coalesce(sum(p.early_sum) FILTER (WHERE early), 0) AS first_paid,
    coalesce(sum(r.early_sum) FILTER (WHERE early), 0) AS first_refunded, count(*) AS final_orders,
    coalesce(sum(p.total), 0) AS final_paid, coalesce(sum(r.total), 0) AS final_refunded
  FROM (SELECT order_id, CAST(order_datetime AS DATE) AS date,
      ingested_at < CAST(order_datetime AS DATE) + INTERVAL 2 DAY AS early FROM clean_orders WHERE order_datetime IS NOT NULL) o
  LEFT JOIN (SELECT order_id, CAST(order_datetime AS DATE) AS date, sum(paid_amount) AS total,
      sum(paid_amount) FILTER (WHERE s.ingested_at < CAST(order_datetime AS DATE) + INTERVAL 2 DAY) AS early_sum
    FROM (SELECT DISTINCT order_id, CAST(order_datetime AS DATE) AS order_datetime FROM clean_orders) JOIN success s USING (order_id) GROUP BY 1, 2) p USING (order_id, date)
  LEFT JOIN (SELECT order_id, CAST(order_datetime AS DATE) AS date, sum(refund_amount) AS total,
      sum(refund_amount) FILTER (WHERE s.ingested_at < CAST(order_datetime AS DATE) + INTERVAL 2 DAY) AS early_sum
    FROM (SELECT DISTINCT order_id, CAST(order_datetime AS DATE) AS order_datetime FROM clean_orders) JOIN clean_refunds s USING (order_id) GROUP BY 1, 2) r USING (order_id, date)
  GROUP BY date)""")
