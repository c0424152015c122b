"""Ready-made reports on cleaning: the cleaned tables and what cleaning did to the exports.

Each function takes a session and the folder holding the three exports
(``shop_orders``, ``payments``, ``refunds`` as Parquet) and returns a lazy
DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import cleaning
from ledgerlens.functions.parsing import null_missing, parse_event_time, parse_money
from ledgerlens.operators.quality import unparsable_values as unparsable
from ledgerlens.plans import reference_sql as rsql
from ledgerlens.plans.pipeline import SUMMER_WINDOW
from ledgerlens.config import RunSettings
from ledgerlens.schemas import AMOUNT, EVENT_TIME, ORDERS, PAYMENTS, REFUNDS, REQUIRED_KEYS, TABLES
from ledgerlens.sources.tables import read_shop_tables, read_table, table_path


def clean_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed, whole-row-deduplicated orders with a non-null ``order_id``."""
    return cleaning.clean_orders(read_table(spark, table_path(source_dir, ORDERS), ORDERS))


def clean_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed, deduplicated payments with ``payment_id`` and ``order_id`` present."""
    return cleaning.clean_payments(read_table(spark, table_path(source_dir, PAYMENTS), PAYMENTS))


def clean_refunds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed, deduplicated refunds with ``refund_id`` and ``order_id`` present."""
    return cleaning.clean_refunds(read_table(spark, table_path(source_dir, REFUNDS), REFUNDS))


def filter_date_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned orders placed from 2025-06-15 00:00 to 2025-07-15 00:00, inclusive."""
    return cleaning.filter_date_range(clean_orders(spark, source_dir), RunSettings(**SUMMER_WINDOW))


def successful_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned payments whose status is exactly ``SUCCESS``."""
    return cleaning.successful_payments(clean_payments(spark, source_dir))


def _raw_texts(spark: SparkSession, source_dir: str, columns: dict[str, str]) -> DataFrame:
    tables = read_shop_tables(spark, source_dir)
    parts = [tables.get(t).select(null_missing(F.col(c)).alias("raw_text")) for t, c in columns.items()]
    texts = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return texts.where(F.col("raw_text").isNotNull()).distinct()


def parse_timestamps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct raw time text of the three exports with its parsed zone-less time."""
    texts = _raw_texts(spark, source_dir, EVENT_TIME)
    return texts.select("raw_text", parse_event_time(F.col("raw_text")).alias("parsed"))


def parse_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct raw amount text of the three exports with its parsed decimal value."""
    texts = _raw_texts(spark, source_dir, AMOUNT)
    return texts.select("raw_text", parse_money(F.col("raw_text")).alias("parsed"))


def cleaning_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per table at each cleaning stage: raw, distinct raw, distinct typed, kept, dropped."""
    tables = read_shop_tables(spark, source_dir)
    frames = []
    for table in TABLES:
        raw = tables.get(table)
        keys_present = F.lit(True)
        for k in REQUIRED_KEYS[table]:
            keys_present = keys_present & F.col(k).isNotNull()
        raw_rows = raw.agg(F.count(F.lit(1)).alias("raw_rows"))
        raw_distinct = raw.distinct().agg(F.count(F.lit(1)).alias("raw_distinct_rows"))
        typed = cleaning.typed_rows(raw, table).distinct().agg(
            F.count(F.lit(1)).alias("typed_distinct_rows"), F.count_if(keys_present).alias("kept_rows")
        )
        frames.append(
            raw_rows.crossJoin(raw_distinct).crossJoin(typed).select(
                F.lit(table).alias("table_name"), "raw_rows", "raw_distinct_rows", "typed_distinct_rows",
                "kept_rows", (F.col("typed_distinct_rows") - F.col("kept_rows")).alias("dropped_missing_key"),
            )
        )
    return frames[0].unionByName(frames[1]).unionByName(frames[2])


def unparsable_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per table and parsed column: present-but-unparsable texts and missing cells."""
    tables = read_shop_tables(spark, source_dir)
    return unparsable({t: tables.get(t) for t in TABLES})


# Reference SQL (DuckDB) stating what each report above returns.
CLEAN_ORDERS_SQL = rsql.with_clean("SELECT * FROM clean_orders")
CLEAN_PAYMENTS_SQL = rsql.with_clean("SELECT * FROM clean_payments")
CLEAN_REFUNDS_SQL = rsql.with_clean("SELECT * FROM clean_refunds")
SUCCESSFUL_PAYMENTS_SQL = rsql.with_clean("SELECT * FROM success")
FILTER_DATE_RANGE_SQL = f"WITH {rsql.cleaned_ctes('2025-06-15', '2025-07-15')}\nSELECT * FROM clean_orders"


def _texts_sql(columns: dict[str, str], parse) -> str:
    union = " UNION ALL ".join(f"SELECT {rsql.nul(c)} AS raw_text FROM {t}" for t, c in columns.items())
    return f"SELECT raw_text, {parse('raw_text')} AS parsed FROM (SELECT DISTINCT raw_text FROM ({union}) WHERE raw_text IS NOT NULL)"


PARSE_TIMESTAMPS_SQL = _texts_sql(EVENT_TIME, rsql.parse_time)
PARSE_AMOUNTS_SQL = _texts_sql(AMOUNT, rsql.parse_amount)

_TYPED_NAME = {ORDERS: "typed_orders", PAYMENTS: "typed_payments", REFUNDS: "typed_refunds"}
_CLEAN_NAME = {ORDERS: "clean_orders", PAYMENTS: "clean_payments", REFUNDS: "clean_refunds"}
CLEANING_AUDIT_SQL = rsql.with_clean("\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name,
  (SELECT count(*) FROM {t}) AS raw_rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS raw_distinct_rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM {_TYPED_NAME[t]})) AS typed_distinct_rows,
  (SELECT count(*) FROM {_CLEAN_NAME[t]}) AS kept_rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM {_TYPED_NAME[t]})) - (SELECT count(*) FROM {_CLEAN_NAME[t]})
    AS dropped_missing_key"""
    for t in TABLES
))


def _unparsable_sql() -> str:
    parts = []
    for t in TABLES:
        for c, parse in ((EVENT_TIME[t], rsql.parse_time), (AMOUNT[t], rsql.parse_amount)):
            missing = f"({c} IS NULL OR {rsql.nul(c)} IS NULL)"
            bad = f"(NOT {missing} AND {parse(c)} IS NULL)"
            parts.append(
                f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {bad}) AS bad_rows, "
                f"count(DISTINCT CASE WHEN {bad} THEN {c} END) AS distinct_bad_texts, "
                f"count(*) FILTER (WHERE {missing}) AS missing_rows FROM {t}"
            )
    return "\nUNION ALL\n".join(parts)


UNPARSABLE_VALUES_SQL = _unparsable_sql()
