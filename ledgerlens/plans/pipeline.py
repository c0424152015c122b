"""The reconciliation pipeline as one lazily composed plan.

``reconcile`` cleans the three exports, applies the optional order date
filter, builds the order view, computes the amount fences with a distributed
pass and adds the eight flags.  Everything except the fences stays lazy:
callers add reports and sinks, and Spark plans them together.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ledgerlens.config import RunSettings
from ledgerlens.operators import cleaning, reconcile as rec
from ledgerlens.operators.quantiles import Fences, amount_fences
from ledgerlens.operators.rules import flag_anomalies
from ledgerlens.sources.tables import ShopTables, read_shop_tables

# Every rule on: off-hours 21:00-09:00 and the weekend rule, no date bounds.
ALL_RULES = RunSettings(offhours="21:00-09:00", weekend=True)
# The order window of the date-filtered runs: 15 June to 15 July 2025, midnights.
SUMMER_WINDOW = dict(date_from="2025-06-15", date_to="2025-07-15")


@dataclass(frozen=True)
class Cleaned:
    """The three cleaned tables; ``orders`` already carries any date filter."""

    orders: DataFrame
    payments: DataFrame
    refunds: DataFrame

    @property
    def successful(self) -> DataFrame:
        return cleaning.successful_payments(self.payments)


class RowCounts:
    """Numbers of cleaned payments and refunds, counted while the order view is built from them.

    They are known once the view, or what is made from it, has been computed.
    """

    def __init__(self):
        self._payments, self._refunds = Observation(), Observation()

    def watch(self, cleaned: Cleaned) -> Cleaned:
        rows = F.count(F.lit(1)).alias("rows")
        return Cleaned(cleaned.orders, cleaned.payments.observe(self._payments, rows), cleaned.refunds.observe(self._refunds, rows))

    @property
    def payments(self) -> int:
        return self._payments.get["rows"]

    @property
    def refunds(self) -> int:
        return self._refunds.get["rows"]


@dataclass(frozen=True)
class Reconciled:
    """Everything a run produces before writing: cleaned tables, view, fences, flags."""

    settings: RunSettings
    cleaned: Cleaned
    view: DataFrame
    fences: Fences
    flagged: DataFrame
    counts: RowCounts


def clean_tables(tables: ShopTables, settings: RunSettings | None = None) -> Cleaned:
    """Clean all three exports and apply the order date filter of ``settings``."""
    settings = settings or RunSettings()
    orders = cleaning.clean_orders(tables.orders)
    if settings.has_date_bounds:
        orders = cleaning.filter_date_range(orders, settings)
    return Cleaned(orders, cleaning.clean_payments(tables.payments), cleaning.clean_refunds(tables.refunds))


def build_view(cleaned: Cleaned, settings: RunSettings | None = None) -> DataFrame:
    """The order view: one row per cleaned (and filtered) order row with its totals."""
    status = (settings or RunSettings()).success_status
    success = cleaning.successful_payments(cleaned.payments, status)
    return rec.order_view(cleaned.orders, success, cleaned.refunds)


def reconcile(tables: ShopTables, settings: RunSettings | None = None, *, approximate_fences: bool = False) -> Reconciled:
    """Clean, filter, reconcile and flag.

    The quartiles come from the orders left after the date filter (the joins
    are N:1, so they equal the view's).  They are exact by default;
    ``approximate_fences`` opts into a one-pass sketch for very large inputs,
    which can move the fences slightly.
    """
    settings = settings or RunSettings()
    cleaned = clean_tables(tables, settings)
    counts = RowCounts()
    view = build_view(counts.watch(cleaned), settings)
    fences = amount_fences(cleaned.orders, settings.iqr_factor, approximate=approximate_fences)
    flagged = flag_anomalies(view, settings, fences)
    return Reconciled(settings, cleaned, view, fences, flagged, counts)


def reconcile_dir(spark, source_dir: str, settings: RunSettings | None = None) -> Reconciled:
    """``reconcile`` over the three exports stored under ``source_dir``."""
    return reconcile(read_shop_tables(spark, source_dir), settings)


def clean_dir(spark, source_dir: str, settings: RunSettings | None = None) -> Cleaned:
    """``clean_tables`` over the three exports stored under ``source_dir``."""
    return clean_tables(read_shop_tables(spark, source_dir), settings)
