"""Text renderings used in explanations and exports, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English day names, Monday first, indexed by weekday (Monday = 0).
DAY_NAMES = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")


def money_text(c: Column) -> Column:
    """Amount with two decimals, rounded half-even, or ``null``."""
    return F.coalesce(F.bround(c, 2).cast("decimal(38,2)").cast("string"), F.lit("null"))


def double_text(c: Column) -> Column:
    """A double with two decimals (never exponent notation), or ``null``."""
    return F.coalesce(F.format_string("%.2f", c.cast("double")), F.lit("null"))


def time_text(c: Column) -> Column:
    """Zone-less timestamp as ``yyyy-MM-dd HH:mm:ss``, or ``null``.

    Built from a plain cast, which, unlike ``date_format``, never applies a
    daylight-saving shift to zone-less values.
    """
    return F.coalesce(F.substring(c.cast("string"), 1, 19), F.lit("null"))


def clock_text(c: Column) -> Column:
    """Clock time of a zone-less timestamp as ``HH:mm:ss``, or ``null``."""
    return F.coalesce(F.substring(c.cast("string"), 12, 8), F.lit("null"))


def day_name(c: Column) -> Column:
    """Full English day name of a zone-less timestamp."""
    return F.element_at(F.array(*[F.lit(d) for d in DAY_NAMES]), F.weekday(c) + 1)


def json_list_text(c: Column) -> Column:
    """Array as JSON text (``["a","b",null]``), null when the array is null."""
    return F.to_json(c)
