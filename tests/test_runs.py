"""Whole runs: outputs, round trips, report record and failure modes."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from ledgerlens.config import RunSettings, SettingsError
from ledgerlens.plans import daily_reports, order_reports, reference_sql as rsql, runs
from ledgerlens.plans.daily_reports import _DAILY_REPORT

from compare import assert_same, duck, rows_of

SETTINGS = {
    "default": (RunSettings(), dict(offhours=None, weekend=False)),
    "date_range": (RunSettings(date_from="2025-06-15", date_to="2025-07-15"),
                   dict(offhours=None, weekend=False, date_from="2025-06-15", date_to="2025-07-15")),
    "offhours": (RunSettings(offhours="21:00-09:00"), dict(offhours=(1260, 540), weekend=False)),
    "weekend": (RunSettings(weekend=True), dict(offhours=None, weekend=True)),
    "all_options": (RunSettings(offhours="21:00-09:00", weekend=True, date_from="2025-06-15", date_to="2025-07-15"),
                    dict(offhours=(1260, 540), weekend=True, date_from="2025-06-15", date_to="2025-07-15")),
}


def test_rerun_replaces_output(spark, data_root, scratch):
    source = os.path.join(data_root, "sf0.001")
    out = os.path.join(scratch, "run")
    first = rows_of(runs.run_from_folder(spark, source, RunSettings(), out).daily.collect())
    second = rows_of(runs.run_from_folder(spark, source, RunSettings(), out).daily.collect())
    assert first == second


def test_round_trips_are_exact(spark, data_root):
    source = os.path.join(data_root, "odd")
    daily = daily_reports.daily_report(spark, source)
    assert rows_of(runs.summary_roundtrip(spark, source).collect()) == rows_of(daily.collect())
    flagged = order_reports.flagged_orders(spark, source).withColumn("gateways_used", F.to_json("gateways_used"))
    back = runs.anomalies_roundtrip(spark, source)
    assert [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in flagged.schema]
    assert rows_of(back.collect()) == rows_of(flagged.collect())
    expl = daily_reports.anomaly_explanations(spark, source)
    assert rows_of(runs.report_roundtrip(spark, source).collect()) == rows_of(expl.collect())


def test_inspection_equals_totals(spark, data_root):
    source = os.path.join(data_root, "odd")
    got = rows_of(runs.report_inspection(spark, source).collect())
    assert got == rows_of(daily_reports.anomaly_totals(spark, source).collect())


@pytest.mark.parametrize("bad", ["21:00", "25:00-09:00", "21:00-09:60", "ab:cd-ef:gh", "21:00-09:00-10:00"])
def test_malformed_offhours_rejected_before_processing(bad):
    with pytest.raises(SettingsError):
        RunSettings(offhours=bad)


def test_report_record_nests_the_daily_report(spark, data_root):
    source = os.path.join(data_root, "odd")
    record = daily_reports.report_record(spark, source)
    assert record.count() == 1
    days = record.select(F.explode("overall_metrics").alias("d")).select("d.*")
    con = duck(source)
    assert_same(days, con, rsql.with_flags(_DAILY_REPORT), name="record days")
    counts = record.select("anomaly_counts.*").first().asDict()
    totals = dict(con.execute(daily_reports.ANOMALY_TOTALS_SQL).fetchall())
    assert counts == totals
    meta = record.select("metadata.*").first()
    assert meta["anomaly_summary"].asDict() == counts
    assert meta["filters"].asDict() == {"date_from": None, "date_to": None, "offhours": "21:00-09:00", "weekend": True}


def test_readers_see_the_run_before_until_all_reports_are_written(spark, data_root, scratch, monkeypatch):
    source = os.path.join(data_root, "sf0.001")
    runs.run_from_folder(spark, source, RunSettings(), scratch)
    before = rows_of(runs.profile_reports(spark, scratch).totals.collect())
    with monkeypatch.context() as stopped:
        stopped.setattr(runs.explain, "anomaly_explanations", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            runs.run_from_folder(spark, source, RunSettings(weekend=True), scratch)
    assert rows_of(runs.profile_reports(spark, scratch).totals.collect()) == before
    runs.run_from_folder(spark, source, RunSettings(weekend=True), scratch)
    assert rows_of(runs.profile_reports(spark, scratch).totals.collect()) != before
