"""Column expressions that turn exported text into typed values.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.schemas import MONEY

# Cell texts that exports use for "no value"; a cell whose whole text is one of
# these (case-sensitive, untrimmed) is treated as null.
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# Day-month-year with one- or two-digit day, month, hour and minute, a
# four-digit year, and blanks between date and time.
EVENT_TIME_PATTERN = r"^(\d{1,2})-(\d{1,2})-(\d{4})[ \t]+(\d{1,2}):(\d{1,2})\z"
# A plain signed decimal number, optionally surrounded by blanks.
AMOUNT_PATTERN = r"^[ \t]*([+-]?(?:\d+(?:\.\d*)?|\.\d+))[ \t]*\z"
# The same number once the blanks are trimmed.
PLAIN_DECIMAL = r"^[+-]?(?:\d+(?:\.\d*)?|\.\d+)\z"


def is_missing(c: Column) -> Column:
    """True when the cell is null or one of the missing-value tokens."""
    return c.isNull() | c.isin(*MISSING_TOKENS)


def null_missing(c: Column) -> Column:
    """The text, or null when it is a missing-value token."""
    return F.when(~c.isin(*MISSING_TOKENS), c)


def parse_event_time(c: Column) -> Column:
    """Parse ``D-M-YYYY H:M`` text into a zone-less timestamp; anything else is null.

    The fields are validated by ``try_make_timestamp_ntz``, so impossible
    dates (31 February) and clock values (24:00) give null rather than an
    error, and no daylight-saving shift can apply.
    """
    # Once the shape is validated, the separators tell the five fields apart.
    # Splitting by a pattern would cost several times as much, as it is compiled for every value.
    def number(text: Column) -> Column:
        return text.try_cast("int")

    day_month = F.substring_index(c, "-", 2)
    year = number(F.substring_index(c, "-", -1).substr(1, 4))
    hour = F.substring_index(c, ":", 1).substr(-2, 2)
    return F.when(
        c.rlike(EVENT_TIME_PATTERN) & (year > 0),
        F.try_make_timestamp_ntz(
            year, number(F.substring_index(day_month, "-", -1)), number(F.substring_index(c, "-", 1)),
            number(hour), number(F.substring_index(c, ":", -1)), F.lit(0),
        ),
    )


def ntz_literal(value) -> Column:
    """A zone-less timestamp literal built from text, so no session time zone applies."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def parse_money(c: Column) -> Column:
    """Parse a plain signed decimal (blanks trimmed) into ``MONEY``; anything else is null.

    Digits past the fourth decimal round half-up; values too large for
    ``MONEY`` become null.  Thousands separators, exponents and currency signs
    do not parse.
    """
    trimmed = F.btrim(c, F.lit(" \t"))
    return F.when(trimmed.rlike(PLAIN_DECIMAL), trimmed.try_cast(MONEY))
