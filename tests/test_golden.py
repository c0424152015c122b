"""Hand-built exports whose flags and daily figures are known row by row.

All rows are made up for the test.  Settings: off-hours 21:00-09:00, weekend on.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from ledgerlens.config import RunSettings
from ledgerlens.operators import reports
from ledgerlens.plans.pipeline import reconcile
from ledgerlens.schemas import FLAG_COLUMNS
from ledgerlens.sources.tables import ShopTables

ORDERS = [
    ("O01", "C1", "02-06-2025 09:00", "100.00"),
    ("O01", "C1", "02-06-2025 09:00", "100"),
    ("O02", "C2", "02-06-2025 21:00", "110.00"),
    ("O03", "C3", "02-06-2025 12:00", "120.00"),
    ("O04", "C4", "03-06-2025 10:00", "130.00"),
    ("O05", "C5", "03-06-2025 10:00", "100.00"),
    ("O06", "C6", "03-06-2025 10:00", "110.00"),
    ("O07", "C7", "07-06-2025 12:00", "120.00"),
    ("O08", "C8", "04-06-2025 12:00", "5000.00"),
    ("O09", "C9", "04-06-2025 12:00", "0"),
    ("O10", "C10", "04-06-2025 12:00", "abc"),
    ("O11", "C11", "2025-06-04 12:00", "130.00"),
    ("O12", "C12", "04-06-2025 12:00", "100.00"),
    ("O13", "C13", "04-06-2025 12:00", "-10.00"),
    (None, "C14", "04-06-2025 12:00", "100.00"),
]
PAYMENTS = [
    ("P01", "O01", "02-06-2025 09:05", "100.00", "SUCCESS", "A"),
    ("P01", "O01", "02-06-2025 09:05", "100.00", "SUCCESS", "A"),
    ("P02", "O02", "02-06-2025 21:05", "110.00", "SUCCESS", "A"),
    ("P03", "O03", "02-06-2025 12:05", "60.00", "SUCCESS", "A"),
    ("P04", "O03", "02-06-2025 12:06", "60.00", "SUCCESS", "B"),
    ("P05", "O04", "03-06-2025 10:05", "130.00", "FAILED", "A"),
    ("P06", "O04", "03-06-2025 10:06", "130.00", "success", "B"),
    ("P07", "O05", "03-06-2025 10:05", "100.00", "SUCCESS", "A"),
    ("P08", "O06", "03-06-2025 10:05", "110.00", "SUCCESS", "A"),
    ("P09", "O07", "07-06-2025 12:05", "120.00", "SUCCESS", "A"),
    ("P10", "O08", "04-06-2025 12:05", "5000.00", "SUCCESS", "A"),
    ("P11", "O12", "04-06-2025 12:05", "50.00", "SUCCESS", "A"),
    ("P12", "O12", "04-06-2025 12:06", "50.00", "SUCCESS", None),
    ("P13", "O99", "04-06-2025 12:05", "75.00", "SUCCESS", "A"),
    (None, "O04", "03-06-2025 10:07", "130.00", "SUCCESS", "A"),
]
REFUNDS = [
    ("R01", "O05", "11-06-2025 09:59", "60.00"),
    ("R02", "O05", "20-06-2025 10:00", "50.00"),
    ("R03", "O06", "11-06-2025 10:00", "110.00"),
    ("R04", None, "11-06-2025 10:00", "20.00"),
]

# Expected true flags per order (short names).
EXPECTED = {
    "O01": set(),
    "O02": {"offhours"},
    "O03": {"multigateway"},
    "O04": {"payment_mismatch"},
    "O05": {"over_refund"},
    "O06": {"late_refund"},
    "O07": {"weekend"},
    "O08": {"outlier_amount"},
    "O09": {"outlier_amount", "invalid_amount"},
    "O10": {"payment_mismatch"},
    "O11": {"payment_mismatch"},
    "O12": {"multigateway"},
    "O13": {"payment_mismatch", "over_refund", "outlier_amount", "invalid_amount"},
}
DAILY = {
    dt.date(2025, 6, 2): (3, "330", "0", "330"),
    dt.date(2025, 6, 3): (3, "210", "220", "-10"),
    dt.date(2025, 6, 4): (5, "5100", "0", "5100"),
    dt.date(2025, 6, 7): (1, "120", "0", "120"),
}
SETTINGS = RunSettings(offhours="21:00-09:00", weekend=True)


def golden_tables(spark) -> ShopTables:
    return ShopTables(
        spark.createDataFrame(ORDERS, "order_id string, customer_id string, order_datetime string, order_amount string"),
        spark.createDataFrame(
            PAYMENTS,
            "payment_id string, order_id string, payment_datetime string, paid_amount string, "
            "payment_status string, gateway string",
        ),
        spark.createDataFrame(REFUNDS, "refund_id string, order_id string, refund_datetime string, refund_amount string"),
    )


@pytest.fixture(scope="module")
def golden(spark):
    return reconcile(golden_tables(spark), SETTINGS)


def test_cleaned_counts_and_fences(golden):
    assert golden.cleaned.orders.count() == 13
    assert golden.cleaned.payments.count() == 13
    assert golden.cleaned.refunds.count() == 3
    assert (golden.fences.q1, golden.fences.q3) == (100.0, 122.5)
    assert (golden.fences.lower, golden.fences.upper) == (66.25, 156.25)


def test_flags_per_order(golden):
    got = {}
    for row in golden.flagged.collect():
        got[row["order_id"]] = {f[len("anomaly_"):] for f in FLAG_COLUMNS if row[f]}
    assert got == EXPECTED
    assert reports.flagged_rows(golden.flagged).count() == 12


def test_flags_are_never_null(golden):
    for f in FLAG_COLUMNS:
        assert golden.flagged.where(f"{f} is null").count() == 0


def test_gateways_and_sums(golden):
    rows = {r["order_id"]: r for r in golden.flagged.collect()}
    assert rows["O03"]["gateways_used"] == ["A", "B"]
    assert rows["O12"]["gateways_used"] == ["A", None]
    assert rows["O04"]["success_sum"] == Decimal("0") and rows["O04"]["gateways_used"] is None
    assert rows["O05"]["refund_sum"] == Decimal("110") and rows["O05"]["first_refund_time"] == dt.datetime(2025, 6, 11, 9, 59)
    assert rows["O11"]["order_datetime"] is None


def test_daily_report(golden):
    daily = {r["date"]: r for r in reports.daily_report(golden.flagged).collect()}
    assert set(daily) == set(DAILY)
    for day, (n, paid, refunded, net) in DAILY.items():
        r = daily[day]
        assert (r["orders_placed"], r["payments_success_sum"], r["refunds_sum"], r["net_revenue"]) == (
            n, Decimal(paid), Decimal(refunded), Decimal(net))


def test_totals_include_undated(golden):
    totals = {r["flag"]: r["true_count"] for r in reports.anomaly_totals(golden.flagged).collect()}
    assert totals["anomaly_payment_mismatch"] == 4
    dated = reports.daily_anomaly_counts(golden.flagged).agg({"anomaly_payment_mismatch": "sum"}).first()[0]
    assert dated == 3


def test_date_bounds_keep_only_middle_orders(spark):
    r = reconcile(golden_tables(spark), RunSettings(date_from="2025-06-03", date_to="2025-06-04", **{
        "offhours": "21:00-09:00", "weekend": True}))
    assert sorted(x["order_id"] for x in r.flagged.collect()) == ["O04", "O05", "O06"]
