"""Exact quantiles agree with a direct computation, and approximate ones on small inputs too."""

from __future__ import annotations

import os

import numpy as np
import pytest

from ledgerlens.operators.quantiles import approx_quantiles, exact_quantiles
from ledgerlens.plans import cleaning_reports


def _numpy_quantiles(values, probs):
    arr = np.sort(np.array([float(v) for v in values]))
    return [float(np.quantile(arr, p, method="linear")) for p in probs]


def test_quantiles_of_order_amounts(spark, data_root):
    orders = cleaning_reports.clean_orders(spark, os.path.join(data_root, "sf0.01"))
    probs = [0.0, 0.25, 0.5, 0.75, 0.99, 1.0]
    n, got = exact_quantiles(orders, "order_amount", probs)
    values = [r[0] for r in orders.select("order_amount").where("order_amount is not null").collect()]
    assert n == len(values)
    assert got == pytest.approx(_numpy_quantiles(values, probs), rel=1e-12)


def test_heavy_repeats_and_tiny_inputs(spark):
    # One value covers a third of the rows.
    rows = [(5.0,)] * 300 + [(float(i),) for i in range(600)]
    df = spark.createDataFrame(rows, "v double")
    n, got = exact_quantiles(df, "v", [0.25, 0.5, 0.75])
    assert n == 900
    assert got == pytest.approx(_numpy_quantiles([r[0] for r in rows], [0.25, 0.5, 0.75]))
    one = spark.createDataFrame([(3.0,)], "v double")
    assert exact_quantiles(one, "v", [0.25, 0.75]) == (1, [3.0, 3.0])
    empty = spark.createDataFrame([], "v double")
    assert exact_quantiles(empty, "v", [0.25]) == (0, [None])
    small = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "v double")
    assert exact_quantiles(small, "v", [0.25, 0.75])[1] == [1.75, 4.75]
    assert approx_quantiles(small, "v", [0.25, 0.75])[1] == [1.75, 4.75]


def test_approximate_quantiles_stay_within_rank_error(spark, data_root):
    orders = cleaning_reports.clean_orders(spark, os.path.join(data_root, "sf0.01"))
    values = sorted(float(r[0]) for r in orders.select("order_amount").where("order_amount is not null").collect())
    n, (q1, q3) = approx_quantiles(orders, "order_amount", [0.25, 0.75])
    assert n == len(values)
    for q, p in ((q1, 0.25), (q3, 0.75)):
        lo = values[int(np.floor((n - 1) * (p - 0.01)))]
        hi = values[int(np.ceil((n - 1) * (p + 0.01)))]
        assert lo <= q <= hi
