"""The eight anomaly rules, defined once and shared by flags, counts and explanations.

Each rule is a non-null boolean column expression over one order-view row;
SQL's three-valued logic is folded with ``coalesce`` so a missing value gives
the rule's documented outcome.  Only the outlier rule needs a global
statistic (the amount quartiles); it is computed beforehand by a distributed
pass and enters the plan as two literals, so flagging itself is a narrow,
code-generated projection with no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.config import RunSettings
from ledgerlens.functions.formatting import clock_text, day_name, double_text, json_list_text, money_text, time_text
from ledgerlens.operators.quantiles import Fences
from ledgerlens.schemas import FLAG_COLUMNS


def _c(name: str) -> Column:
    return F.col(name)


def payment_mismatch() -> Column:
    """Amount and paid sum differ at two decimals (half-even), or the amount is missing."""
    return F.coalesce(F.bround(_c("order_amount"), 2) != F.bround(_c("success_sum"), 2), F.lit(True))


def over_refund() -> Column:
    """Refunds exceed the order amount (unrounded); false when the amount is missing."""
    return F.coalesce(_c("refund_sum") > _c("order_amount"), F.lit(False))


def late_refund(late_days: int = 7) -> Column:
    """The first refund came at least ``late_days + 1`` whole days after the order.

    Elapsed time floored to whole days must exceed ``late_days``: 7 days 23:59
    is not late, exactly 8 days is.  Days are 24 hours of zone-less time.
    """
    limit = _c("order_datetime") + F.make_dt_interval(F.lit(late_days + 1))
    return F.coalesce(_c("first_refund_time") >= limit, F.lit(False))


def multigateway() -> Column:
    """More than one distinct gateway (a null gateway counts as one) succeeded."""
    return F.coalesce(F.size(_c("gateways_used")) > 1, F.lit(False))


def outlier_amount(fences: Fences) -> Column:
    """Amount strictly outside the fences; false when the amount or fences are missing."""
    if fences.lower is None:
        return F.lit(False)
    amount = _c("order_amount").cast("double")
    return F.coalesce((amount < F.lit(fences.lower)) | (amount > F.lit(fences.upper)), F.lit(False))


def invalid_amount() -> Column:
    """Amount <= 0, or a negative paid or refunded total (sums, not single rows)."""
    return F.coalesce(
        (_c("order_amount") <= 0) | (_c("success_sum") < 0) | (_c("refund_sum") < 0), F.lit(False)
    )


def minute_of_day() -> Column:
    return F.hour("order_datetime") * 60 + F.minute("order_datetime")


def offhours(settings: RunSettings) -> Column:
    """Order minute of day inside the off-hours window; all false when the rule is off.

    Start inclusive, end exclusive; a window whose start is not before its end
    wraps midnight (equal ends cover every dated order).
    """
    window = settings.window
    if window is None:
        return F.lit(False)
    m = minute_of_day()
    if window.wraps:
        inside = (m >= window.start) | (m < window.end)
    else:
        inside = (m >= window.start) & (m < window.end)
    return F.coalesce(inside, F.lit(False))


def weekend(settings: RunSettings) -> Column:
    """Order placed on Saturday or Sunday; all false when the rule is off."""
    if not settings.weekend:
        return F.lit(False)
    return F.coalesce(F.weekday("order_datetime").isin(5, 6), F.lit(False))


@dataclass(frozen=True)
class Rule:
    """One anomaly rule: its flag column, condition and explanation."""

    flag: str
    reason: str
    condition: Callable[[RunSettings, Fences], Column]
    evidence: Callable[[Fences], Column]
    action: str


def _sentence(*parts: str | Column) -> Column:
    """Text pieces and values in a row; a missing value reads ``null``."""
    return F.concat(*(F.lit(p) if isinstance(p, str) else F.coalesce(p, F.lit("null")) for p in parts))


def _money(name: str) -> Column:
    return money_text(_c(name))


RULES = {
    "anomaly_payment_mismatch": Rule(
        "anomaly_payment_mismatch", "Payment mismatch",
        lambda s, f: payment_mismatch(),
        lambda f: _sentence("Settled ", _money("success_sum"), " against a total of ", _money("order_amount"), "; open balance ", money_text(_c("order_amount") - _c("success_sum"))),
        "Ask the payment provider for the missing settlement, or return the surplus",
    ),
    "anomaly_over_refund": Rule(
        "anomaly_over_refund", "Over-refund",
        lambda s, f: over_refund(),
        lambda f: _sentence(_money("refund_sum"), " went back on a purchase of ", _money("order_amount"), ", ", money_text(_c("refund_sum") - _c("order_amount")), " too much"),
        "Claim the excess back and see who released it",
    ),
    "anomaly_late_refund": Rule(
        "anomaly_late_refund", "Late refund",
        lambda s, f: late_refund(s.late_refund_days),
        lambda f: _sentence("Bought ", time_text(_c("order_datetime")), ", money first returned ", time_text(_c("first_refund_time"))),
        "Find out what held the return up and tell the customer",
    ),
    "anomaly_multigateway": Rule(
        "anomaly_multigateway", "Multi-gateway success",
        lambda s, f: multigateway(),
        lambda f: _sentence("Charged through ", json_list_text(_c("gateways_used"))),
        "Look for a double charge; a split payment needs no step",
    ),
    "anomaly_outlier_amount": Rule(
        "anomaly_outlier_amount", "Outlier amount",
        lambda s, f: outlier_amount(f),
        lambda f: _sentence(_money("order_amount"), " where ", double_text(F.lit(f.lower)), " to ", double_text(F.lit(f.upper)), " is usual"),
        "Compare with the basket, then release or hold the shipment",
    ),
    "anomaly_invalid_amount": Rule(
        "anomaly_invalid_amount", "Invalid/negative amount",
        lambda s, f: invalid_amount(),
        lambda f: _sentence("Total ", _money("order_amount"), ", settled ", _money("success_sum"), ", returned ", _money("refund_sum")),
        "Have the exporting system correct the figure below zero",
    ),
    "anomaly_offhours": Rule(
        "anomaly_offhours", "Off-hours order",
        lambda s, f: offhours(s),
        lambda f: _sentence("The clock showed ", clock_text(_c("order_datetime"))),
        "Match the buyer's time zone and past habits",
    ),
    "anomaly_weekend": Rule(
        "anomaly_weekend", "Weekend order",
        lambda s, f: weekend(s),
        lambda f: _sentence("It was a ", day_name(_c("order_datetime"))),
        "Plan the shipment for the next working day",
    ),
}

# Order in which explanations list reasons (not the flag column order).
EXPLANATION_ORDER = (
    "anomaly_payment_mismatch",
    "anomaly_over_refund",
    "anomaly_late_refund",
    "anomaly_offhours",
    "anomaly_weekend",
    "anomaly_multigateway",
    "anomaly_outlier_amount",
    "anomaly_invalid_amount",
)


def flag_anomalies(view: DataFrame, settings: RunSettings, fences: Fences) -> DataFrame:
    """Add the eight flags to an order view, in the documented column order.

    ``weekday`` (Monday = 0) is always added; ``hour`` and ``minute`` only when
    the off-hours rule is on.  Disabled rules still give an all-false column.
    """
    cols = [F.col(c) for c in view.columns]
    for flag in FLAG_COLUMNS[:6]:
        cols.append(RULES[flag].condition(settings, fences).alias(flag))
    if settings.window is not None:
        cols.append(F.hour("order_datetime").alias("hour"))
        cols.append(F.minute("order_datetime").alias("minute"))
    cols.append(RULES["anomaly_offhours"].condition(settings, fences).alias("anomaly_offhours"))
    cols.append(F.weekday("order_datetime").alias("weekday"))
    cols.append(RULES["anomaly_weekend"].condition(settings, fences).alias("anomaly_weekend"))
    return view.select(*cols)


def any_flag() -> Column:
    """True when at least one of the eight flags is true."""
    out = F.lit(False)
    for flag in FLAG_COLUMNS:
        out = out | F.col(flag)
    return out


def flag_count() -> Column:
    """Number of true flags on the row."""
    total = F.lit(0)
    for flag in FLAG_COLUMNS:
        total = total + F.col(flag).cast("int")
    return total
