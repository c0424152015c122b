"""The stored order view against the batch view over the rows loaded so far."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.quantiles import amount_fences
from ledgerlens.plans import stored_orders
from ledgerlens.plans.stored_orders import StoredOrders
from ledgerlens.schemas import TABLES
from ledgerlens.sources.tables import ShopTables, read_shop_tables


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return read_shop_tables(spark, os.path.join(data_root, "odd"))


def upto(tables, day):
    return ShopTables(*(tables.get(t).where(F.col("ingested_at").cast("date") <= F.lit(day)) for t in TABLES))


def test_a_merge_rewrites_only_touched_buckets(spark, tables, scratch):
    store = StoredOrders(spark, scratch, buckets=64)
    store.merge(tables)
    before = set(store.view().inputFiles())
    one = tables.orders.where("order_id is not null and order_amount is not null").limit(1).withColumn("shipping_note", F.lit("moved"))
    store.merge(ShopTables(one, tables.payments.limit(0), tables.refunds.limit(0)))
    after = set(store.view().inputFiles())
    assert before <= after
    assert 0 < len(after - before) < 4
    written = spark.read.parquet(*(after - before))
    assert {r.order_id for r in written.collect()} == {one.first().order_id}


def test_no_rows_give_an_empty_view(spark, tables, scratch):
    store = StoredOrders(spark, scratch)
    store.merge(ShopTables(*(tables.get(t).limit(0) for t in TABLES)))
    assert store.view().count() == 0


def test_fences_follow_the_merges(spark, tables, scratch):
    store = StoredOrders(spark, scratch, buckets=3, count_amounts=True)
    assert store.fences().count == 0
    for part in (F.col("order_id") < "5", F.col("order_id") >= "5", F.lit(True)):
        store.merge(ShopTables(*(tables.get(t).where(part) for t in TABLES)))
        assert store.fences() == amount_fences(store.view())
    with pytest.raises(ValueError, match="count_amounts"):
        StoredOrders(spark, scratch).fences()


def test_a_merge_writes_no_more_than_it_changes(spark, scratch):
    """A day's few rows, one in every bucket, leave the other orders of these buckets alone."""
    orders = spark.range(4000).selectExpr(
        "string(id) AS order_id", "'c' AS customer_id", "'01-03-2025 10:00' AS order_datetime", "'5' AS order_amount",
        "'web' AS channel", "string(null) AS shipping_note", "timestamp_ntz'2025-03-02 00:00:00' AS ingested_at")
    payments = orders.selectExpr(
        "order_id AS payment_id", "order_id", "order_datetime AS payment_datetime", "'5' AS paid_amount", "'SUCCESS' AS payment_status",
        "'card' AS gateway", "timestamp_ntz'2025-03-03 00:00:00' AS ingested_at").where("order_id < 40")
    refunds = payments.selectExpr("payment_id AS refund_id", "order_id", "payment_datetime AS refund_datetime", "'1' AS refund_amount", "ingested_at").limit(0)
    store = StoredOrders(spark, scratch, buckets=4)
    store.merge(ShopTables(orders, payments.limit(0), refunds))
    before = set(store.view().inputFiles())
    store.merge(ShopTables(orders.limit(0), payments, refunds))
    written = spark.read.parquet(*(set(store.view().inputFiles()) - before))
    assert written.count() == payments.count() < 2000
    assert store.view().count() == 4000
    assert store.view().where("success_sum = 5").count() == payments.count()


def test_stored_rows_of_other_orders_are_not_shuffled(spark, tmp_path):
    """Of many stored rows, a merge of few orders sends only theirs to the tasks that compare ids."""
    spark.range(50_000).selectExpr("string(id) AS order_id", "id AS n").write.parquet(str(tmp_path / "stored"))
    spark.range(0, 50_000, 1000).selectExpr("string(id) AS order_id").write.parquet(str(tmp_path / "ids"))
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for ids too many to broadcast
    try:
        found = stored_orders.rows_of_ids(spark.read.parquet(str(tmp_path / "stored")), spark.read.parquet(str(tmp_path / "ids")).distinct())
        assert sorted(r.n for r in found.collect()) == list(range(0, 50_000, 1000))
        plan = found._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    # the join on the ids comes last, after the one that drops rows by their hash
    joins = [line for line in plan.splitlines() if "Join " in line]
    assert "order_id" in joins[0] and "marks" not in joins[0] and "word" in joins[1]
