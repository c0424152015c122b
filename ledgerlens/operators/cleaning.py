"""Cleaning of the raw exports: token nulling, parsing, whole-row dedup, key filter.

The order of steps matters for which rows survive: values are parsed first,
so ``12.5`` and ``12.50`` rows that are otherwise equal collapse into one, and
rows are compared on every column (nulls equal) before rows lacking a
required id are dropped.  Dropping null-key rows first gives the same result
and shuffles fewer rows, so that is what the plan does.

Deduplication hashes the whole row, so a hot order id does not concentrate
rows in one task, and a group of identical copies is collapsed map-side by
the partial aggregate before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.config import RunSettings
from ledgerlens.functions.parsing import null_missing, parse_event_time, parse_money
from ledgerlens.functions.parsing import ntz_literal
from ledgerlens.schemas import AMOUNT, EVENT_TIME, MONEY, ORDERS, PAYMENTS, REFUNDS, REQUIRED_KEYS, check_columns


def typed_columns(schema: T.StructType, table: str) -> dict[str, Column]:
    """Each column of a raw export of ``table`` with missing-value tokens as null, time and amount parsed."""
    cols: dict[str, Column] = {}
    for f in schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            c = null_missing(c)
        if f.name == EVENT_TIME[table]:
            c = parse_event_time(c) if isinstance(f.dataType, T.StringType) else c.cast("timestamp_ntz")
        elif f.name == AMOUNT[table]:
            c = parse_money(c) if isinstance(f.dataType, T.StringType) else c.try_cast(MONEY)
        cols[f.name] = c
    return cols


def typed_rows(raw: DataFrame, table: str) -> DataFrame:
    """Null out missing-value tokens in every text column, then parse time and amount.

    Column order and names are kept; no row is dropped.
    """
    check_columns(raw, table)
    return raw.select(*(c.alias(name) for name, c in typed_columns(raw.schema, table).items()))


def keyed_rows(raw: DataFrame, table: str) -> DataFrame:
    """Typed rows with a value in every required id, repeats included."""
    typed = typed_rows(raw, table)
    keys = REQUIRED_KEYS[table]
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    return typed.where(present)


def clean(raw: DataFrame, table: str) -> DataFrame:
    """Typed rows with a value in every required id, each distinct row kept once."""
    return keyed_rows(raw, table).dropDuplicates()


def clean_orders(raw: DataFrame) -> DataFrame:
    """Cleaned orders: typed, whole-row-deduplicated, with a non-null ``order_id``.

    Rows sharing an ``order_id`` but differing in any column all stay.
    """
    return clean(raw, ORDERS)


def clean_payments(raw: DataFrame) -> DataFrame:
    """Cleaned payments: typed, deduplicated, with ``payment_id`` and ``order_id`` present.

    Differing rows sharing a ``payment_id`` all stay; orphan payments stay.
    """
    return clean(raw, PAYMENTS)


def clean_refunds(raw: DataFrame) -> DataFrame:
    """Cleaned refunds: typed, deduplicated, with ``refund_id`` and ``order_id`` present."""
    return clean(raw, REFUNDS)


def filter_date_range(orders: DataFrame, settings: RunSettings) -> DataFrame:
    """Keep orders with ``date_from <= order_datetime <= date_to`` (zone-less, inclusive).

    A bare ``date_to`` is its midnight, so later times on that day are
    excluded.  Either bound drops undated orders.  With no bound every row,
    undated ones included, is kept.
    """
    out = orders
    if settings.lower is not None:
        out = out.where(F.col("order_datetime") >= ntz_literal(settings.lower))
    if settings.upper is not None:
        out = out.where(F.col("order_datetime") <= ntz_literal(settings.upper))
    return out


def successful_payments(payments: DataFrame, status: str = "SUCCESS") -> DataFrame:
    """Payments whose status is exactly ``status`` (case-sensitive, untrimmed)."""
    return payments.where(F.col("payment_status") == F.lit(status))
