"""Settings of a reconciliation run, validated before any Spark work starts."""

from __future__ import annotations

import datetime as dt
import re
from dataclasses import dataclass

_CLOCK = re.compile(r"^\s*(\d{1,2}):(\d{2})\s*$")


class SettingsError(ValueError):
    """A run setting is malformed."""


@dataclass(frozen=True)
class OffHours:
    """A window of the day in minutes since midnight: start inclusive, end exclusive.

    When ``start >= end`` the window wraps midnight; equal ends cover the whole day.
    """

    start: int
    end: int
    text: str

    @classmethod
    def parse(cls, text: str) -> "OffHours":
        """Parse ``HH:MM-HH:MM``; hours 0-23, minutes 0-59."""
        if not isinstance(text, str) or text.count("-") != 1:
            raise SettingsError(f"off-hours must look like HH:MM-HH:MM, got {text!r}")
        bounds = []
        for part in text.split("-"):
            m = _CLOCK.match(part)
            if not m:
                raise SettingsError(f"off-hours must look like HH:MM-HH:MM, got {text!r}")
            hour, minute = int(m.group(1)), int(m.group(2))
            if hour > 23 or minute > 59:
                raise SettingsError(f"off-hours clock value out of range in {text!r}")
            bounds.append(hour * 60 + minute)
        return cls(bounds[0], bounds[1], text)

    @property
    def wraps(self) -> bool:
        return not self.start < self.end


def _bound(value) -> dt.datetime | None:
    """A date bound: a bare date means its midnight; a full timestamp is kept."""
    if value is None or value == "":
        return None
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    text = str(value).strip()
    for fmt in ("%Y-%m-%d", "%Y-%m-%d %H:%M", "%Y-%m-%d %H:%M:%S", "%Y-%m-%dT%H:%M:%S", "%Y-%m-%dT%H:%M"):
        try:
            return dt.datetime.strptime(text, fmt)
        except ValueError:
            pass
    raise SettingsError(f"date bound must be YYYY-MM-DD or YYYY-MM-DD HH:MM[:SS], got {value!r}")


@dataclass(frozen=True)
class RunSettings:
    """Options of one reconciliation run.

    ``date_from`` and ``date_to`` bound the order time inclusively.  A bare date
    means its midnight, so ``date_to='2025-07-15'`` excludes orders placed later
    on 15 July.  Either bound drops undated orders; payments and refunds are
    never date-filtered.  ``offhours`` is ``HH:MM-HH:MM`` or None (rule off);
    ``weekend`` turns the Saturday/Sunday rule on.
    """

    date_from: object = None
    date_to: object = None
    offhours: str | None = None
    weekend: bool = False
    late_refund_days: int = 7
    iqr_factor: float = 1.5
    success_status: str = "SUCCESS"

    def __post_init__(self):
        # Validate eagerly so malformed settings fail before any Spark action.
        _bound(self.date_from)
        _bound(self.date_to)
        if self.offhours is not None:
            OffHours.parse(self.offhours)
        if self.late_refund_days < 0:
            raise SettingsError("late_refund_days must be non-negative")

    @property
    def lower(self) -> dt.datetime | None:
        return _bound(self.date_from)

    @property
    def upper(self) -> dt.datetime | None:
        return _bound(self.date_to)

    @property
    def window(self) -> OffHours | None:
        return OffHours.parse(self.offhours) if self.offhours is not None else None

    @property
    def has_date_bounds(self) -> bool:
        return self.lower is not None or self.upper is not None

    def bound_text(self, which: str) -> str | None:
        """The bound as the user gave it, for the report's filter record."""
        value = self.date_from if which == "from" else self.date_to
        if value is None or value == "":
            return None
        return str(value)

