"""Approximate and sampled reports stay within their stated error bounds."""

from __future__ import annotations

import math
import os

import numpy as np
from pyspark.sql import functions as F

from ledgerlens.operators.reports import dated
from ledgerlens.plans import business_reports, cleaning_reports, order_reports


def test_distinct_customers_exact_when_small(spark, data_root):
    src = os.path.join(data_root, "sf0.01")
    approx = business_reports.approx_distinct_customers_daily(spark, src)
    exact = dated(cleaning_reports.clean_orders(spark, src)).where("customer_id is not null").groupBy("date").agg(
        F.count_distinct("customer_id").alias("exact"))
    rows = approx.join(exact, "date", "full").collect()
    assert all(r["customers"] is not None and r["exact"] is not None for r in rows)
    for r in rows:
        if r["exact"] < 100:
            assert r["customers"] == r["exact"]
        else:
            assert abs(r["customers"] - r["exact"]) <= 0.05 * r["exact"]


def test_delay_quantiles_within_rank_error(spark, data_root):
    src = os.path.join(data_root, "sf0.01")
    got = {r["gateway"]: r for r in business_reports.approx_payment_delay_quantiles(spark, src).collect()}
    orders = cleaning_reports.clean_orders(spark, src).where("order_datetime is not null")
    pays = cleaning_reports.successful_payments(spark, src).where("payment_datetime is not null")
    pairs = pays.join(orders, "order_id").select(
        "gateway",
        F.floor(F.timestamp_diff("MICROSECOND", "order_datetime", "payment_datetime") / 60_000_000).alias("d"))
    by_gateway = {}
    for r in pairs.collect():
        by_gateway.setdefault(r["gateway"], []).append(r["d"])
    assert set(by_gateway) == set(got)
    for g, values in by_gateway.items():
        values = np.sort(np.array(values, dtype=float))
        assert got[g]["pairs"] == len(values)
        for col, p in (("p50", 0.5), ("p95", 0.95)):
            lo = np.quantile(values, max(0.0, p - 0.01))
            hi = np.quantile(values, min(1.0, p + 0.01))
            assert lo <= got[g][col] <= hi


def test_approx_outliers_differ_only_near_the_fences(spark, data_root):
    src = os.path.join(data_root, "sf0.01")
    approx = {(r["order_id"], r["order_amount"]) for r in order_reports.approx_outlier_orders(spark, src).collect()}
    exact = {(r["order_id"], r["order_amount"]) for r in order_reports.rule_outlier_amount(spark, src).collect()}
    amounts = np.sort(np.array([float(r[0]) for r in cleaning_reports.clean_orders(spark, src)
                                .select("order_amount").where("order_amount is not null").collect()]))

    def fences(pa, pb):
        q1, q3 = np.quantile(amounts, pa), np.quantile(amounts, pb)
        return q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)

    band = [fences(0.24, 0.76), fences(0.26, 0.74), fences(0.24, 0.74), fences(0.26, 0.76)]
    lo_min, lo_max = min(b[0] for b in band), max(b[0] for b in band)
    hi_min, hi_max = min(b[1] for b in band), max(b[1] for b in band)
    for _, amount in approx ^ exact:
        a = float(amount)
        assert lo_min <= a <= lo_max or hi_min <= a <= hi_max


def test_audit_sample_is_repeatable_and_whole(spark, data_root):
    src = os.path.join(data_root, "sf0.01")
    first = business_reports.audit_sample(spark, src)
    second = business_reports.audit_sample(spark, src)
    ids = {r["order_id"] for r in first.select("order_id").distinct().collect()}
    assert ids == {r["order_id"] for r in second.select("order_id").distinct().collect()}
    view = order_reports.order_view(spark, src)
    n = view.select("order_id").distinct().count()
    assert abs(len(ids) - 0.01 * n) <= 4 * math.sqrt(0.01 * n)
    chosen_rows = view.where(F.col("order_id").isin(list(ids))).count()
    assert first.count() == chosen_rows
