"""Data-quality checks on the exports: what cleaning removes and what silently fails to match.

These surface the records that reconciliation drops or ignores (orphans,
near-miss statuses, padded ids, conflicting rows) so they can be fixed at the
source.  Each check is a join, anti-join or grouping on Spark; none gathers a
table in one place.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.parsing import is_missing, parse_event_time, parse_money
from ledgerlens.functions.timing import floor_units, micros_between
from ledgerlens.operators.reconcile import sorted_gateways
from ledgerlens.schemas import AMOUNT, EVENT_TIME, ID_COLUMNS, ORDERS, TABLES

# Trims blanks and tabs at both ends.
_EDGE_BLANKS = r"^[ \t]+|[ \t]+$"


def orphans(rows: DataFrame, orders: DataFrame) -> DataFrame:
    """Rows whose ``order_id`` equals no cleaned order id (exact text), all columns kept.

    One anti-join on the rows as they are, so adaptive execution can split the
    partition of an order id that carries very many rows.
    """
    return rows.join(orders.select("order_id"), "order_id", "left_anti").select(*rows.columns)


def conflicting_order_rows(orders: DataFrame) -> DataFrame:
    """Order ids on more than one (necessarily differing) cleaned row."""
    return (
        orders.groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct("order_amount").alias("distinct_amounts"),
            F.max("ingested_at").alias("latest_ingested_at"),
        )
        .where(F.col("row_count") > 1)
    )


def conflicting_payment_ids(payments: DataFrame, status: str = "SUCCESS") -> DataFrame:
    """Payment ids on more than one cleaned row, with their status texts."""
    return (
        payments.groupBy("payment_id")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            sorted_gateways("payment_status").alias("statuses"),
            F.count_if(F.col("payment_status") == status).alias("success_rows"),
        )
        .where(F.col("row_count") > 1)
    )


def near_success(payments: DataFrame, status: str = "SUCCESS") -> DataFrame:
    """Payments whose status equals ``status`` only after trimming and ignoring case."""
    s = F.col("payment_status")
    normal = F.upper(F.regexp_replace(s, r"^\s+|\s+$", ""))
    return payments.where((s != status) & (normal == status.upper()))


def gateway_variants(payments: DataFrame) -> DataFrame:
    """Normalized gateway names (trimmed, lower case) written in more than one way."""
    g = payments.where(F.col("gateway").isNotNull()).withColumn(
        "gateway_normal", F.lower(F.regexp_replace("gateway", r"^\s+|\s+$", ""))
    )
    return (
        g.groupBy("gateway_normal")
        .agg(F.array_sort(F.collect_set("gateway")).alias("spellings"), F.count(F.lit(1)).alias("rows"))
        .where(F.size("spellings") > 1)
    )


def late_loaded_rows(cleaned: dict[str, DataFrame], hours: int = 24) -> DataFrame:
    """Per table and load day: rows loaded more than ``hours`` after their event time."""
    parts = []
    for table in TABLES:
        df = cleaned[table]
        event = F.col(EVENT_TIME[table])
        parts.append(
            df.where(event.isNotNull() & (F.col("ingested_at") > event + F.make_dt_interval(F.lit(0), F.lit(hours))))
            .select(
                F.lit(table).alias("table_name"),
                F.col("ingested_at").cast("date").alias("load_date"),
                floor_units(micros_between(event, F.col("ingested_at")), 3_600_000_000).alias("delay_hours"),
            )
        )
    stacked = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return stacked.groupBy("table_name", "load_date").agg(
        F.count(F.lit(1)).alias("late_rows"), F.max("delay_hours").alias("max_delay_hours")
    )


def payments_before_order(success: DataFrame, orders: DataFrame) -> DataFrame:
    """Pairs of an order row and a successful payment on it timed before the order."""
    o = orders.where(F.col("order_datetime").isNotNull()).select("order_id", "order_datetime")
    p = success.where(F.col("payment_datetime").isNotNull()).select("order_id", "payment_id", "payment_datetime")
    return (
        p.join(o, "order_id")
        .where(F.col("payment_datetime") < F.col("order_datetime"))
        .select(
            "order_id", "payment_id", "order_datetime", "payment_datetime",
            whole_minutes(F.col("payment_datetime"), F.col("order_datetime")).alias("minutes_early"),
        )
    )


def whole_minutes(start, end):
    """Whole minutes from ``start`` to ``end``, floored."""
    return floor_units(micros_between(start, end), 60_000_000)


def padded_ids(cleaned: dict[str, DataFrame]) -> DataFrame:
    """Id values with leading or trailing blanks or tabs, and whether their trimmed form exists.

    For ``order_id`` columns the trimmed form is looked up among cleaned order
    ids; for other id columns among the ids of the same column.  All id columns
    are counted in one pass over each table and then meet by trimmed form.
    """
    def ids(table: str) -> DataFrame:
        columns = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_id")) for c in ID_COLUMNS[table]))
        return cleaned[table].select(F.lit(table).alias("table_name"), F.explode(columns).alias("id")).select("table_name", "id.*")

    counted = reduce(DataFrame.union, map(ids, TABLES)).groupBy("table_name", "column_name", "raw_id").agg(F.count("*").alias("rows"))
    trimmed = F.regexp_replace("raw_id", _EDGE_BLANKS, "").alias("trimmed")
    padded = F.col("raw_id") != F.col("trimmed")
    known = ~padded & ((F.col("column_name") != "order_id") | (F.col("table_name") == ORDERS))
    forms = counted.select("*", trimmed).groupBy("column_name", "trimmed").agg(
        F.max(known).alias("matches_trimmed"), F.collect_list(F.when(padded, F.struct("table_name", "raw_id", "rows"))).alias("padded")
    )
    return forms.select("column_name", "matches_trimmed", F.explode("padded").alias("p")).select(
        "p.table_name", "column_name", "p.raw_id", "p.rows", "matches_trimmed"
    )


def unparsable_values(raw: dict[str, DataFrame]) -> DataFrame:
    """Per table and parsed column: bad texts (present but unparsable), distinct bad texts, missing cells.

    One global aggregate per table covers both of its parsed columns, so every
    (table, column) row exists even when its counts are zero.
    """
    frames = []
    for table in TABLES:
        df = raw[table]
        aggs, rows = [], []
        for i, (column, parser) in enumerate(((EVENT_TIME[table], parse_event_time), (AMOUNT[table], parse_money))):
            t = F.col(column)
            bad = ~is_missing(t) & parser(t).isNull()
            aggs += [
                F.count_if(bad).alias(f"bad{i}"),
                F.count_distinct(F.when(bad, t)).alias(f"distinct{i}"),
                F.count_if(is_missing(t)).alias(f"missing{i}"),
            ]
            rows.append(f"'{column}', bad{i}, distinct{i}, missing{i}")
        frames.append(
            df.agg(*aggs).selectExpr(
                f"'{table}' as table_name",
                f"stack(2, {', '.join(rows)}) as (column_name, bad_rows, distinct_bad_texts, missing_rows)",
            )
        )
    return frames[0].unionByName(frames[1]).unionByName(frames[2])
