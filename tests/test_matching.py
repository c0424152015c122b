"""Payments without a usable order id meet the one unpaid order that fits them."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ledgerlens.operators.matching import propose_orders

NOON = dt.datetime(2025, 3, 1, 12)
HOUR = dt.timedelta(hours=1)


def proposals(spark, orders, payments):
    """Fitting orders and proposal by payment id, for made-up orders (id, amount, time) and payments (id, order id, amount, time)."""
    order_rows = spark.createDataFrame([(i, a and Decimal(a), t) for i, a, t in orders], "order_id string, order_amount decimal(18,4), order_datetime timestamp_ntz")
    payment_rows = spark.createDataFrame(
        [(p, o, a and Decimal(a), t, "card") for p, o, a, t in payments],
        "payment_id string, order_id string, paid_amount decimal(18,4), payment_datetime timestamp_ntz, gateway string",
    )
    return {r.payment_id: (r.fitting_orders, r.proposed_order_id) for r in propose_orders(order_rows, payment_rows).collect()}


def test_a_day_apart_fits_and_a_minute_more_does_not(spark):
    orders = [("a", "10.004", NOON), ("b", "20", NOON), ("c", "30", NOON)]
    payments = [("p", None, "10", NOON + 24 * HOUR), ("q", "gone", "20", NOON - 24 * HOUR), ("r", None, "30", NOON + 24 * HOUR + HOUR / 60)]
    assert proposals(spark, orders, payments) == {"p": (1, "a"), "q": (1, "b"), "r": (0, None)}


def test_nothing_is_proposed_where_several_fit(spark):
    orders = [("a", "10", NOON), ("b", "10", NOON + 30 * HOUR), ("c", "20", NOON), ("paid", "40", NOON)]
    payments = [
        ("both", None, "10", NOON + 15 * HOUR), ("only a", None, "10", NOON - HOUR),
        ("c once", None, "20", NOON), ("c twice", None, "20", NOON + HOUR),
        ("settled", "paid", "40", NOON), ("too late", None, "40", NOON),
    ]
    assert proposals(spark, orders, payments) == {
        "both": (2, None), "only a": (1, None), "c once": (1, None), "c twice": (1, None), "too late": (0, None),
    }


def test_rows_of_one_order_count_as_one(spark):
    orders = [("a", "10", NOON), ("a", "10", NOON + 5 * HOUR), ("a", "10", NOON + 90 * HOUR), ("a", None, NOON), ("b", "10", None)]
    assert proposals(spark, orders, [("p", None, "10", NOON + 6 * HOUR), ("undated", None, "10", None)]) == {"p": (1, "a"), "undated": (0, None)}
    assert proposals(spark, orders, []) == {}


def test_a_common_amount(spark):
    orders = [(f"o{i}", "5", NOON + i * HOUR) for i in range(300)]
    found = proposals(spark, orders, [(f"p{i}", None, "5", NOON + i * HOUR) for i in range(300)])
    assert {p: n for p, (n, _) in found.items()} == {f"p{i}": min(i, 24) + min(299 - i, 24) + 1 for i in range(300)}
    assert all(order is None for _, order in found.values())
