"""Elapsed-time arithmetic on zone-less timestamps.

``timestamp_diff`` on zone-less values counts plain wall-clock time, so no
daylight-saving shift of the session time zone enters a delay.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def micros_between(start: Column, end: Column) -> Column:
    """Microseconds from ``start`` to ``end`` (negative when ``end`` is earlier)."""
    return F.timestamp_diff("MICROSECOND", start, end)


def floor_units(micros: Column, unit_micros: int) -> Column:
    """Whole units in a microsecond span, floored toward minus infinity."""
    return F.floor(micros / F.lit(unit_micros)).cast("bigint")
