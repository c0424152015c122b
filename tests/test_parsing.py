"""Parsing of exported text: times, amounts, tokens, and independence from the session time zone."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens.config import OffHours, RunSettings, SettingsError
from ledgerlens.functions.parsing import MISSING_TOKENS, null_missing, parse_event_time, parse_money
from ledgerlens.plans import daily_reports, order_reports

from compare import rows_of

TIMES = {
    "3-6-2025 9:05": dt.datetime(2025, 6, 3, 9, 5),
    "03-06-2025 09:05": dt.datetime(2025, 6, 3, 9, 5),
    "03-06-2025  09:05": dt.datetime(2025, 6, 3, 9, 5),
    "03-06-2025\t09:05": dt.datetime(2025, 6, 3, 9, 5),
    "3-6-2025\t9:5": dt.datetime(2025, 6, 3, 9, 5),
    "3-12-2025 \t 9:05": dt.datetime(2025, 12, 3, 9, 5),
    "01-01-0000 10:00": None,
    "09-03-2025 02:30": dt.datetime(2025, 3, 9, 2, 30),
    "29-02-2024 23:59": dt.datetime(2024, 2, 29, 23, 59),
    "2025-06-03 09:05": None,
    "03-06-2025 09:05:00": None,
    "31-02-2025 10:00": None,
    "29-02-2025 10:00": None,
    " 03-06-2025 09:05": None,
    "03-06-2025 09:05 ": None,
    "03-06-2025 24:00": None,
    "03-06-2025 09:60": None,
    "15/06/2025 10:30": None,
    "03-06-25 09:05": None,
    "yesterday": None,
}
AMOUNTS = {
    "100": Decimal("100"),
    "100.00": Decimal("100"),
    " 100.0 ": Decimal("100"),
    "\t12.5": Decimal("12.5"),
    "10.015": Decimal("10.015"),
    "-0.00005": Decimal("-0.0001"),
    "1.00004": Decimal("1"),
    "+5": Decimal("5"),
    ".5": Decimal("0.5"),
    "99999999999999.9999": Decimal("99999999999999.9999"),
    "100000000000000": None,
    "1,234.50": None,
    "abc": None,
    "12..5": None,
    "$": None,
    "1e5": None,
    "1O0.00": None,
    "": None,
}


def test_event_times(spark):
    df = spark.createDataFrame([(k,) for k in TIMES], "t string")
    got = {r.t: r.p for r in df.select("t", parse_event_time(F.col("t")).alias("p")).collect()}
    assert got == TIMES


def test_times_are_not_split_by_a_pattern(spark):
    """It would be compiled for each field of each value, and cost more than all the rest of cleaning a row."""
    parsed = spark.range(1).select(parse_event_time(F.col("id").cast("string")).alias("p"))
    plan = parsed._jdf.queryExecution().optimizedPlan().toString()
    assert "make_timestamp" in plan
    assert "split(" not in plan


def test_amounts(spark):
    df = spark.createDataFrame([(k,) for k in AMOUNTS], "a string")
    got = {r.a: r.p for r in df.select("a", parse_money(F.col("a")).alias("p")).collect()}
    assert {k: (None if v is None else v.normalize()) for k, v in got.items()} == {
        k: (None if v is None else v.normalize()) for k, v in AMOUNTS.items()
    }


def test_tokens_are_exact(spark):
    rows = [(t,) for t in MISSING_TOKENS] + [(" NA",), ("na",), ("Null",), ("NA ",)]
    df = spark.createDataFrame(rows, "t string")
    got = {r.t: r.v for r in df.select("t", null_missing(F.col("t")).alias("v")).collect()}
    assert all(got[t] is None for t in MISSING_TOKENS)
    assert got[" NA"] == " NA" and got["na"] == "na" and got["Null"] == "Null" and got["NA "] == "NA "


@pytest.mark.parametrize("text,start,end,wraps", [
    ("21:00-09:00", 1260, 540, True), ("09:00-17:00", 540, 1020, False), ("10:00-10:00", 600, 600, True),
])
def test_offhours_windows(text, start, end, wraps):
    w = OffHours.parse(text)
    assert (w.start, w.end, w.wraps) == (start, end, wraps)


def test_bad_date_bound_rejected():
    with pytest.raises(SettingsError):
        RunSettings(date_from="15/06/2025")


def test_session_time_zone_changes_nothing(spark, data_root):
    source = os.path.join(data_root, "odd")
    before = spark.conf.get("spark.sql.session.timeZone")
    results = []
    try:
        for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append((
                rows_of(daily_reports.daily_report(spark, source).collect()),
                rows_of(order_reports.rule_late_refund(spark, source).collect()),
                rows_of(daily_reports.explanation_rows(spark, source).collect()),
            ))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert results[0] == results[1] == results[2]
