"""Inputs are checked before any row is processed: required columns, clashing names, map columns."""

from __future__ import annotations

import os

import pytest

from ledgerlens.operators.cleaning import clean_orders
from ledgerlens.schemas import SchemaError
from ledgerlens.sources.tables import read_table


def test_missing_required_column_fails_on_read(spark, scratch):
    # Made-up rows lacking order_amount.
    path = os.path.join(scratch, "orders.parquet")
    spark.createDataFrame([("O1", "01-01-2025 10:00")], "order_id string, order_datetime string").write.parquet(path)
    with pytest.raises(SchemaError, match="order_amount"):
        read_table(spark, path, "shop_orders")


def test_derived_names_and_maps_are_rejected(spark):
    clash = spark.createDataFrame(
        [("O1", "01-01-2025 10:00", "1.00", True)],
        "order_id string, order_datetime string, order_amount string, anomaly_custom boolean",
    )
    with pytest.raises(SchemaError, match="anomaly_custom"):
        clean_orders(clash)
    mapped = spark.createDataFrame(
        [("O1", "01-01-2025 10:00", "1.00", {"a": "b"})],
        "order_id string, order_datetime string, order_amount string, tags map<string,string>",
    )
    with pytest.raises(SchemaError, match="map"):
        clean_orders(mapped)


def test_extra_columns_take_part_in_dedup(spark):
    rows = spark.createDataFrame(
        [("O1", "01-01-2025 10:00", "1.00", "a"), ("O1", "01-01-2025 10:00", "1.0", "a"),
         ("O1", "01-01-2025 10:00", "1.00", "b")],
        "order_id string, order_datetime string, order_amount string, note string",
    )
    assert clean_orders(rows).count() == 2
