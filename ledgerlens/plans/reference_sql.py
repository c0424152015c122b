"""Building blocks of the reference SQL that states, in DuckDB's dialect, what reports return.

The report modules keep one SQL constant per report beside its DataFrame
code; the tests run that SQL on DuckDB over the same exports (registered as
views ``shop_orders``, ``payments`` and ``refunds``) and compare results.  The
SQL is written independently of the DataFrame code, from the same rules.
"""

from __future__ import annotations

# Written out here, so that a wrong pattern in the library shows up as a difference.
_TOKENS = """'', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
  '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'"""
_TIME = r"([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})[ \t]+([0-9]{1,2}):([0-9]{1,2})"
_AMOUNT = r"[ \t]*([+-]?(?:[0-9]+\.[0-9]*|[0-9]+|\.[0-9]+))[ \t]*"


def nul(c: str) -> str:
    return f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END"


def parse_time(c: str) -> str:
    def part(i: int, pad: bool = True) -> str:
        x = f"regexp_extract({c}, '{_TIME}', {i})"
        return f"lpad({x}, 2, '0')" if pad else x

    text = f"{part(1)} || '-' || {part(2)} || '-' || {part(3, False)} || ' ' || {part(4)} || ':' || {part(5)}"
    return f"CASE WHEN regexp_full_match({c}, '{_TIME}') THEN try_strptime({text}, '%d-%m-%Y %H:%M') END"


def parse_amount(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({c}, '{_AMOUNT}') "
        f"THEN try_cast(regexp_extract({c}, '{_AMOUNT}', 1) AS DECIMAL(18,4)) END"
    )


TYPED = {
    "shop_orders": f"""SELECT {nul('order_id')} AS order_id, {nul('customer_id')} AS customer_id,
      {parse_time(nul('order_datetime'))} AS order_datetime, {parse_amount(nul('order_amount'))} AS order_amount,
      {nul('channel')} AS channel, {nul('shipping_note')} AS shipping_note, ingested_at
    FROM shop_orders""",
    "payments": f"""SELECT {nul('payment_id')} AS payment_id, {nul('order_id')} AS order_id,
      {parse_time(nul('payment_datetime'))} AS payment_datetime, {parse_amount(nul('paid_amount'))} AS paid_amount,
      {nul('payment_status')} AS payment_status, {nul('gateway')} AS gateway, ingested_at
    FROM payments""",
    "refunds": f"""SELECT {nul('refund_id')} AS refund_id, {nul('order_id')} AS order_id,
      {parse_time(nul('refund_datetime'))} AS refund_datetime, {parse_amount(nul('refund_amount'))} AS refund_amount,
      ingested_at
    FROM refunds""",
}


def _sorted_set(col: str) -> str:
    named = f"list_sort(coalesce(list(DISTINCT {col}) FILTER (WHERE {col} IS NOT NULL), []::VARCHAR[]))"
    return f"CASE WHEN bool_or({col} IS NULL) THEN list_concat({named}, [NULL::VARCHAR]) ELSE {named} END"


SORTED_GATEWAYS = _sorted_set("gateway")
SORTED_STATUSES = _sorted_set("payment_status")


def cleaned_ctes(date_from: str | None = None, date_to: str | None = None) -> str:
    """CTEs ``clean_orders`` (date-filtered), ``clean_payments``, ``clean_refunds``, ``success``."""
    bounds = ""
    if date_from:
        bounds += f" AND order_datetime >= TIMESTAMP '{date_from}'"
    if date_to:
        bounds += f" AND order_datetime <= TIMESTAMP '{date_to}'"
    return f"""
  typed_orders AS ({TYPED['shop_orders']}),
  typed_payments AS ({TYPED['payments']}),
  typed_refunds AS ({TYPED['refunds']}),
  clean_orders AS (SELECT DISTINCT * FROM typed_orders WHERE order_id IS NOT NULL{bounds}),
  clean_payments AS (SELECT DISTINCT * FROM typed_payments WHERE payment_id IS NOT NULL AND order_id IS NOT NULL),
  clean_refunds AS (SELECT DISTINCT * FROM typed_refunds WHERE refund_id IS NOT NULL AND order_id IS NOT NULL),
  success AS (SELECT * FROM clean_payments WHERE payment_status = 'SUCCESS')"""


VIEW_CTES = f"""
  paid AS (
    SELECT order_id, CAST(coalesce(sum(paid_amount), 0) AS DECIMAL(28,4)) AS success_sum,
           min(payment_datetime) AS first_success_time, {SORTED_GATEWAYS} AS gateways_used
    FROM success GROUP BY order_id),
  refunded AS (
    SELECT order_id, CAST(coalesce(sum(refund_amount), 0) AS DECIMAL(28,4)) AS refund_sum,
           min(refund_datetime) AS first_refund_time
    FROM clean_refunds GROUP BY order_id),
  order_view AS (
    SELECT o.*, CAST(coalesce(p.success_sum, 0) AS DECIMAL(28,4)) AS success_sum, p.first_success_time,
           p.gateways_used, CAST(coalesce(r.refund_sum, 0) AS DECIMAL(28,4)) AS refund_sum, r.first_refund_time
    FROM clean_orders o LEFT JOIN paid p USING (order_id) LEFT JOIN refunded r USING (order_id))"""

FENCES_CTE = """
  quart AS (
    SELECT quantile_cont(CAST(order_amount AS DOUBLE), 0.25) AS q1,
           quantile_cont(CAST(order_amount AS DOUBLE), 0.75) AS q3,
           count(order_amount) AS amount_count
    FROM clean_orders),
  fences AS (
    SELECT q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence,
           amount_count
    FROM quart)"""

FLAG_NAMES = (
    "anomaly_payment_mismatch", "anomaly_over_refund", "anomaly_late_refund", "anomaly_multigateway",
    "anomaly_outlier_amount", "anomaly_invalid_amount", "anomaly_offhours", "anomaly_weekend",
)


def flagged_cte(offhours: tuple[int, int] | None, weekend: bool) -> str:
    """CTE ``flagged``: the order view with the eight flags (needs ``fences``)."""
    minute = "(hour(order_datetime) * 60 + minute(order_datetime))"
    if offhours is None:
        off = "false"
        clock = ""
    else:
        s, e = offhours
        inside = f"({minute} >= {s} AND {minute} < {e})" if s < e else f"({minute} >= {s} OR {minute} < {e})"
        off = f"coalesce({inside}, false)"
        clock = "CAST(hour(order_datetime) AS INTEGER) AS hour, CAST(minute(order_datetime) AS INTEGER) AS minute,"
    wk = "coalesce(isodow(order_datetime) - 1 IN (5, 6), false)" if weekend else "false"
    return f"""
  flagged AS (
    SELECT v.*,
      coalesce(round_even(order_amount, 2) <> round_even(success_sum, 2), true) AS anomaly_payment_mismatch,
      coalesce(refund_sum > order_amount, false) AS anomaly_over_refund,
      coalesce(first_refund_time >= order_datetime + INTERVAL 8 DAY, false) AS anomaly_late_refund,
      coalesce(len(gateways_used) > 1, false) AS anomaly_multigateway,
      coalesce(CAST(order_amount AS DOUBLE) < f.lower_fence OR CAST(order_amount AS DOUBLE) > f.upper_fence, false)
        AS anomaly_outlier_amount,
      coalesce(order_amount <= 0 OR success_sum < 0 OR refund_sum < 0, false) AS anomaly_invalid_amount,
      {clock}
      {off} AS anomaly_offhours,
      CAST(isodow(order_datetime) - 1 AS INTEGER) AS weekday,
      {wk} AS anomaly_weekend
    FROM order_view v CROSS JOIN fences f)"""


ANY_FLAG = "(" + " OR ".join(FLAG_NAMES) + ")"


def with_view(select: str, *, date_from=None, date_to=None) -> str:
    """A query over the cleaned tables and ``order_view``."""
    return f"WITH {cleaned_ctes(date_from, date_to)},{VIEW_CTES}\n{select}"


def with_flags(select: str, *, offhours=(21 * 60, 9 * 60), weekend=True, date_from=None, date_to=None) -> str:
    """A query over the cleaned tables, ``order_view``, ``fences`` and ``flagged``."""
    return (
        f"WITH {cleaned_ctes(date_from, date_to)},{VIEW_CTES},{FENCES_CTE},"
        f"{flagged_cte(offhours, weekend)}\n{select}"
    )


def with_clean(select: str) -> str:
    """A query over the cleaned tables."""
    return f"WITH {cleaned_ctes()}\n{select}"
