"""Inputs that used to lose values: trailing line breaks, year 0, typed columns, spreadsheet numbers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerlens.functions.parsing import parse_event_time, parse_money
from ledgerlens.operators.cleaning import clean
from ledgerlens.operators.quality import orphans
from ledgerlens.operators.reports import describe_columns
from ledgerlens.sources.tables import read_table


def test_text_after_the_value_does_not_parse(spark):
    rows = spark.createDataFrame([("03-06-2025 09:05\n", "12.50\n"), ("03-06-0000 09:05", "1e2"), ("03-06-2025 09:05", " 12.50 ")], "t string, a string")
    found = rows.select(parse_event_time(F.col("t")).alias("t"), parse_money(F.col("a")).cast("double").alias("a")).collect()
    assert [tuple(r) for r in found] == [(None, None), (None, None), (dt.datetime(2025, 6, 3, 9, 5), 12.5)]


def test_typed_columns_keep_their_values(spark, scratch):
    rows = [("O1", "C1", dt.datetime(2025, 6, 3, 9, 5), 12.5, dt.datetime(2025, 6, 3))]
    path = f"{scratch}/orders"
    spark.createDataFrame(rows, "order_id string, customer_id string, order_datetime timestamp_ntz, order_amount double, ingested_at timestamp").write.parquet(path)
    row = clean(read_table(spark, path, "shop_orders"), "shop_orders").first()
    assert (row.order_datetime, float(row.order_amount)) == (dt.datetime(2025, 6, 3, 9, 5), 12.5)


def test_orphans_keep_every_row(spark):
    rows = spark.createDataFrame([("a", 1), ("b", 2), ("b", 2)], "order_id string, n int")
    orders = spark.createDataFrame([("a",), ("a",)], "order_id string")
    assert [tuple(r) for r in orphans(rows, orders).collect()] == [("b", 2), ("b", 2)]


def test_statistics_of_an_empty_report(spark):
    found = describe_columns(spark.createDataFrame([], "x int, y double"), ["y", "x"]).collect()
    assert [(r.column_name, r["count"], r.q50) for r in found] == [("y", 0, None), ("x", 0, None)]
