"""Properties: repeats and partitioning change nothing; counts add up; plans stay on the JVM."""

from __future__ import annotations

import contextlib
import io
import os

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import reports
from ledgerlens.plans.pipeline import ALL_RULES, reconcile
from ledgerlens.schemas import FLAG_COLUMNS
from ledgerlens.sources.tables import ShopTables, read_shop_tables

from compare import rows_of


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return read_shop_tables(spark, os.path.join(data_root, "odd"))


@pytest.fixture(scope="module")
def base(tables):
    return reconcile(tables, ALL_RULES)


def test_repeating_and_repartitioning_inputs_changes_nothing(tables, base):
    doubled = ShopTables(*[tables.get(t).unionByName(tables.get(t)).repartition(7) for t in
                           ("shop_orders", "payments", "refunds")])
    again = reconcile(doubled, ALL_RULES)
    assert again.fences == base.fences
    assert rows_of(again.flagged.collect()) == rows_of(base.flagged.collect())


def test_view_keeps_cleaned_order_count(base):
    assert base.view.count() == base.cleaned.orders.count()


def test_daily_counts_plus_undated_equal_totals(base):
    daily = reports.daily_report(base.flagged)
    sums = daily.agg(*[F.sum(f).alias(f) for f in FLAG_COLUMNS] + [F.sum("orders_placed").alias("n")]).first()
    undated = base.flagged.where(F.col("order_datetime").isNull())
    und = undated.agg(*[F.count_if(f).alias(f) for f in FLAG_COLUMNS] + [F.count(F.lit(1)).alias("n")]).first()
    totals = {r["flag"]: r["true_count"] for r in reports.anomaly_totals(base.flagged).collect()}
    for f in FLAG_COLUMNS:
        assert (sums[f] or 0) + und[f] == totals[f]
    assert (sums["n"] or 0) + und["n"] == base.view.count()


def test_an_order_id_on_a_third_of_all_rows_is_split(spark):
    """No task of the join reads all order rows of one id."""
    from ledgerlens.operators.reconcile import order_view

    orders = spark.range(60_000).selectExpr("if(id % 3 = 0, 'hot', concat('o', id)) as order_id", "id as place", "repeat(uuid(), 5) as note").repartition(12).persist()
    paid = spark.range(60_000).selectExpr("if(id % 3 = 0, 'hot', concat('o', id)) as order_id", "cast(1 as decimal(18,4)) as paid_amount", "cast(null as timestamp_ntz) as payment_datetime", "'g' as gateway")
    refunds = paid.selectExpr("order_id", "paid_amount as refund_amount", "payment_datetime as refund_datetime")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "200k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2"}
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        view = order_view(orders, paid, refunds)
        tasks = view.select("order_id", F.spark_partition_id().alias("task")).where("order_id = 'hot'").groupBy("task").count().collect()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
        orders.unpersist()
    assert sum(t["count"] for t in tasks) == 20_000
    assert len(tasks) > 1 and max(t["count"] for t in tasks) < 10_000
