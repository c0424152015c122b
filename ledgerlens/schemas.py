"""Schemas of the three shop exports and of the tables derived from them.

Raw exports carry every business column as text exactly as exported; only the
load time ``ingested_at`` is typed.  Cleaning turns the event time into a
zone-less timestamp and the amount into ``MONEY``; every other column keeps its
text unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Money is held as an exact decimal so that distributed sums do not depend on
# how the rows were partitioned.
MONEY = T.DecimalType(18, 4)
# Sums of MONEY (Spark widens a decimal sum by ten digits).
MONEY_SUM = T.DecimalType(28, 4)
# Difference of two MONEY_SUM values.
MONEY_NET = T.DecimalType(29, 4)

ORDERS = "shop_orders"
PAYMENTS = "payments"
REFUNDS = "refunds"
TABLES = (ORDERS, PAYMENTS, REFUNDS)


def _text(*names: str) -> list[T.StructField]:
    return [T.StructField(n, T.StringType(), True) for n in names]


LOADED = T.StructField("ingested_at", T.TimestampNTZType(), True)

RAW_SCHEMAS: dict[str, T.StructType] = {
    ORDERS: T.StructType(
        _text("order_id", "customer_id", "order_datetime", "order_amount", "channel", "shipping_note")
        + [LOADED]
    ),
    PAYMENTS: T.StructType(
        _text("payment_id", "order_id", "payment_datetime", "paid_amount", "payment_status", "gateway")
        + [LOADED]
    ),
    REFUNDS: T.StructType(
        _text("refund_id", "order_id", "refund_datetime", "refund_amount") + [LOADED]
    ),
}

# Per table: the event-time column, the amount column and the ids a row cannot lack.
EVENT_TIME = {ORDERS: "order_datetime", PAYMENTS: "payment_datetime", REFUNDS: "refund_datetime"}
AMOUNT = {ORDERS: "order_amount", PAYMENTS: "paid_amount", REFUNDS: "refund_amount"}
REQUIRED_KEYS = {ORDERS: ("order_id",), PAYMENTS: ("payment_id", "order_id"), REFUNDS: ("refund_id", "order_id")}
ID_COLUMNS = {ORDERS: ("order_id",), PAYMENTS: ("payment_id", "order_id"), REFUNDS: ("refund_id", "order_id")}

# Columns the jobs read; customer_id is optional in the orders export.
REQUIRED_COLUMNS = {
    ORDERS: ("order_id", "order_datetime", "order_amount"),
    PAYMENTS: ("payment_id", "order_id", "payment_datetime", "paid_amount", "payment_status", "gateway"),
    REFUNDS: ("refund_id", "order_id", "refund_datetime", "refund_amount"),
}


def clean_schema(table: str) -> T.StructType:
    """Schema of a cleaned table: the raw one with typed time and amount."""
    fields = []
    for f in RAW_SCHEMAS[table].fields:
        if f.name == EVENT_TIME[table]:
            fields.append(T.StructField(f.name, T.TimestampNTZType(), True))
        elif f.name == AMOUNT[table]:
            fields.append(T.StructField(f.name, MONEY, True))
        else:
            fields.append(f)
    return T.StructType(fields)


# The eight anomaly flags in column order.
FLAG_COLUMNS = (
    "anomaly_payment_mismatch",
    "anomaly_over_refund",
    "anomaly_late_refund",
    "anomaly_multigateway",
    "anomaly_outlier_amount",
    "anomaly_invalid_amount",
    "anomaly_offhours",
    "anomaly_weekend",
)
FLAG_PREFIX = "anomaly_"

# Columns the reconciliation adds to each order row.
VIEW_COLUMNS = ("success_sum", "first_success_time", "gateways_used", "refund_sum", "first_refund_time")
# Columns the rules add besides the flags.
DERIVED_COLUMNS = ("hour", "minute", "weekday")


class SchemaError(ValueError):
    """An input lacks a column the jobs need, or carries one they would overwrite."""


def check_columns(df: DataFrame, table: str) -> DataFrame:
    """Fail before any Spark action when ``df`` lacks a required column of ``table``.

    Extra columns are allowed; they take part in whole-row deduplication and
    reach the flagged-order output.  Columns that would collide with derived
    names (the flag prefix, the view and rule columns) are rejected.
    """
    present = set(df.columns)
    missing = [c for c in REQUIRED_COLUMNS[table] if c not in present]
    if missing:
        raise SchemaError(f"{table}: missing required column(s) {', '.join(missing)}")
    if table == ORDERS:
        clashes = [
            c for c in df.columns
            if c.startswith(FLAG_PREFIX) or c in VIEW_COLUMNS or c in DERIVED_COLUMNS
        ]
        if clashes:
            raise SchemaError(f"{table}: column(s) {', '.join(clashes)} clash with derived columns")
    for f in df.schema.fields:
        if isinstance(f.dataType, T.MapType):
            raise SchemaError(f"{table}: map column {f.name} cannot take part in row deduplication")
    return df
