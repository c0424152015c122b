"""The whole batch job and the reading back of its saved reports.

``run_reconciliation`` validates inputs and settings before any Spark action,
builds the flagged order view once (persisted across the four sinks, then
released), and writes:

- ``summary``: the daily report as a CSV folder, ascending by date;
- ``anomalies``: every flagged order row with all columns, as a gzipped CSV folder;
- ``report``: one JSON record with run metadata, daily rows and anomaly counts;
- ``explanations``: per-order explanations as a JSON-lines dataset.

The four appear together once all are written, so a run that stops midway
leaves the reports of the run before in place.  ``profile_reports`` reads the
latest summary and anomalies back with declared types and returns totals,
previews and statistics.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.config import RunSettings
from ledgerlens.operators import explain, reports
from ledgerlens.operators.record import report_record
from ledgerlens.plans.daily_reports import preview_rows
from ledgerlens.operators.quantiles import Fences
from ledgerlens.plans.pipeline import ALL_RULES, SUMMER_WINDOW, RowCounts, reconcile, reconcile_dir
from ledgerlens.plans.stored_orders import StoredCounts
from ledgerlens.plans.workspace import fresh_folder, shared_root
from ledgerlens.schemas import FLAG_PREFIX
from ledgerlens.sources import reports as io
from ledgerlens.sources.exports import read_exports
from ledgerlens.sources.tables import ShopTables, read_shop_tables


@dataclass(frozen=True)
class RunResult:
    """Where a run wrote its reports, and the daily report read back from disk."""

    outdir: str
    paths: dict
    daily: DataFrame


def publish_reports(
    spark: SparkSession, flagged: DataFrame, fences: Fences, counts: RowCounts | StoredCounts, settings: RunSettings, outdir: str, run_time: str | None = None,
    compression: str = "none",
) -> RunResult:
    """Write the four reports on ``flagged`` as a new edition under ``outdir`` and announce it.

    Until then, readers see the run before.  ``compression`` is that of the explanations.
    """
    shared_root(spark)
    edition = io.new_edition(outdir)
    paths = io.report_paths(edition)
    flagged = flagged.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # a row for each day; payments and refunds are counted on the way
        figures = reports.report_figures(flagged).checkpoint()
        io.write_daily_report(reports.daily_rows(figures), paths[io.SUMMARY])
        record = report_record(figures, F.lit(counts.payments), F.lit(counts.refunds), settings, run_time)
        io.write_json(record.coalesce(1), paths[io.REPORT])
        io.write_flagged(reports.flagged_rows(flagged), paths[io.ANOMALIES])
        io.write_json(explain.anomaly_explanations(flagged, fences), paths[io.EXPLANATIONS], compression)
    finally:
        flagged.unpersist()
    io.announce(spark, edition)
    return RunResult(outdir, paths, io.read_daily_report(spark, paths[io.SUMMARY]))


def run_reconciliation(
    spark: SparkSession,
    tables: ShopTables,
    settings: RunSettings,
    outdir: str,
    *,
    run_time: str | None = None,
    compression: str = "none",
) -> RunResult:
    """Clean, reconcile, flag and publish the four reports under ``outdir``."""
    r = reconcile(tables, settings)
    return publish_reports(spark, r.flagged, r.fences, r.counts, settings, outdir, run_time, compression)


def run_from_folder(spark: SparkSession, source_dir: str, settings: RunSettings, outdir: str, **kw) -> RunResult:
    """``run_reconciliation`` over the three Parquet exports under ``source_dir``."""
    return run_reconciliation(spark, read_shop_tables(spark, source_dir), settings, outdir, **kw)


def run_from_files(
    spark: SparkSession, orders: str, payments: str, refunds: str, settings: RunSettings, outdir: str, **kw
) -> RunResult:
    """``run_reconciliation`` over three exports, each Parquet, CSV or workbooks by the ending of its path."""
    return run_reconciliation(spark, read_exports(spark, orders, payments, refunds), settings, outdir, **kw)


def _job(spark: SparkSession, source_dir: str, settings: RunSettings, name: str) -> DataFrame:
    return run_from_folder(spark, source_dir, settings, fresh_folder(spark, "runs", name)).daily


def reconcile_run_default(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whole job with default settings; returns the saved daily report."""
    return _job(spark, source_dir, RunSettings(), "default")


def reconcile_run_date_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whole job on orders placed 2025-06-15 to 2025-07-15; returns the saved daily report."""
    return _job(spark, source_dir, RunSettings(**SUMMER_WINDOW), "date_range")


def reconcile_run_offhours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whole job with off-hours 21:00-09:00; returns the saved daily report."""
    return _job(spark, source_dir, RunSettings(offhours="21:00-09:00"), "offhours")


def reconcile_run_weekend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whole job with the weekend rule; returns the saved daily report."""
    return _job(spark, source_dir, RunSettings(weekend=True), "weekend")


def reconcile_run_all_options(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whole job with date range, off-hours 21:00-09:00 and weekend; returns the saved daily report."""
    settings = RunSettings(offhours="21:00-09:00", weekend=True, **SUMMER_WINDOW)
    return _job(spark, source_dir, settings, "all_options")


@dataclass(frozen=True)
class Profile:
    """What inspecting saved reports yields."""

    totals: DataFrame
    preview_days: DataFrame
    preview_anomalies: DataFrame
    statistics: DataFrame


def profile_reports(spark: SparkSession, outdir: str) -> Profile:
    """Read a run's summary and anomalies back and profile them.

    Fails with ``MissingReportError`` when either folder is missing.
    """
    paths = io.report_paths(io.latest_edition(spark, outdir))
    summary = io.read_daily_report(spark, paths[io.SUMMARY])
    anomalies = io.read_flagged(spark, paths[io.ANOMALIES])
    flags = [c for c in anomalies.columns if c.startswith(FLAG_PREFIX)]
    stacked = ", ".join(f"'{f}', {f}" for f in flags)
    totals = anomalies.agg(*[F.count_if(F.col(f)).alias(f) for f in flags]).selectExpr(
        f"stack({len(flags)}, {stacked}) as (flag, true_count)"
    )
    return Profile(
        totals=totals,
        preview_days=summary.orderBy("date").limit(10),
        preview_anomalies=preview_rows(anomalies),
        statistics=reports.describe_columns(summary, [c for c in summary.columns if c != "date"]),
    )


def report_inspection(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run with every rule on, read the saved reports back and total the anomalies by type."""
    result = run_from_folder(spark, source_dir, ALL_RULES, fresh_folder(spark, "runs", "inspection"))
    return profile_reports(spark, result.outdir).totals


def summary_roundtrip(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily report (every rule on) written as CSV and read back with its declared schema."""
    path = fresh_folder(spark, "roundtrip", "summary")
    io.write_daily_report(reports.daily_report(reconcile_dir(spark, source_dir, ALL_RULES).flagged), path)
    return io.read_daily_report(spark, path)


def anomalies_roundtrip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flagged order rows (every rule on) written as CSV and read back; gateways as JSON text."""
    path = fresh_folder(spark, "roundtrip", "anomalies")
    io.write_flagged(reports.flagged_rows(reconcile_dir(spark, source_dir, ALL_RULES).flagged), path)
    return io.read_flagged(spark, path)


def report_roundtrip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report record and explanations written as JSON datasets; explanations read back."""
    r = reconcile_dir(spark, source_dir, ALL_RULES)
    folder = fresh_folder(spark, "roundtrip", "report")
    paths = io.report_paths(folder)
    flagged = r.flagged.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        figures = reports.report_figures(flagged).checkpoint()
        record = report_record(figures, F.lit(r.counts.payments), F.lit(r.counts.refunds), r.settings)
        io.write_json(record.coalesce(1), paths[io.REPORT])
        io.write_json(explain.anomaly_explanations(flagged, r.fences), paths[io.EXPLANATIONS])
    finally:
        flagged.unpersist()
    return io.read_explanations(spark, paths[io.EXPLANATIONS])


# Reference SQL (DuckDB): the daily report each whole run returns.
def _daily_sql(**kw) -> str:
    from ledgerlens.plans import reference_sql as rsql
    from ledgerlens.plans.daily_reports import _DAILY_REPORT

    return rsql.with_flags(_DAILY_REPORT, **kw)


RECONCILE_RUN_DEFAULT_SQL = _daily_sql(offhours=None, weekend=False)
RECONCILE_RUN_DATE_RANGE_SQL = _daily_sql(offhours=None, weekend=False, date_from="2025-06-15", date_to="2025-07-15")
RECONCILE_RUN_OFFHOURS_SQL = _daily_sql(offhours=(21 * 60, 9 * 60), weekend=False)
RECONCILE_RUN_WEEKEND_SQL = _daily_sql(offhours=None, weekend=True)
RECONCILE_RUN_ALL_OPTIONS_SQL = _daily_sql(
    offhours=(21 * 60, 9 * 60), weekend=True, date_from="2025-06-15", date_to="2025-07-15"
)
