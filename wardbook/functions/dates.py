"""Date parsing for the mixed date spellings senders use.

A value parses when, stripped, it has one of the accepted shapes and the
first shape's reading (in list order) is a real calendar date. Day-first
wins over month-first: ``03/04/2024`` is 3 April, while ``12/25/2024`` is
25 December because day 25 of month 12 is the first reading that works.

Each spelling is rewritten to ISO order with one regular-expression
replacement and read with Spark's string-to-date cast, which checks the
calendar (month 1-12, day within the month, leap years) without a date
formatter per value.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardbook.functions.text import strip_or_null


class DateFormat(NamedTuple):
    name: str       # the spelling, in Java date-pattern notation
    shape: str      # full-match regex of the spelling, capturing its parts
    iso: str        # replacement that rewrites a match as year-month-day


# The accepted spellings, tried in this order. Day and month may have one or
# two digits; the year has exactly four.
DATE_FORMATS: tuple[DateFormat, ...] = (
    DateFormat("yyyy-M-d", r"^(\d{4})-(\d{1,2})-(\d{1,2})$", "$1-$2-$3"),
    DateFormat("d/M/yyyy", r"^(\d{1,2})/(\d{1,2})/(\d{4})$", "$3-$2-$1"),
    DateFormat("M/d/yyyy", r"^(\d{1,2})/(\d{1,2})/(\d{4})$", "$3-$1-$2"),
    DateFormat("d-M-yyyy", r"^(\d{1,2})-(\d{1,2})-(\d{4})$", "$3-$2-$1"),
)

# Extra spellings tried after the standard ones when re-processing rejects:
# a slash-separated ISO date, and an ISO date followed by a time of day
# (the time is checked, then dropped).
EXTENDED_DATE_FORMATS: tuple[DateFormat, ...] = (
    DateFormat("yyyy/M/d", r"^(\d{4})/(\d{1,2})/(\d{1,2})$", "$1-$2-$3"),
    DateFormat("yyyy-M-d HH:mm", r"^(\d{4})-(\d{1,2})-(\d{1,2}) (?:[01]\d|2[0-3]):[0-5]\d$", "$1-$2-$3"),
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _written_in_full(v: Column) -> Column:
    """Whether a value looks like ``2024-03-09``; if it also casts to a date, all else in it are digits."""
    last = F.substring(v, -1, 1)
    return ((F.length(v) == 10) & (F.substring(v, 5, 1) == "-") & (F.substring(v, 8, 1) == "-")
            & (v >= "0") & (v < ":") & (last >= "0") & (last < ":"))


def _reading(v: Column, fmt: DateFormat) -> Column:
    """The date one spelling reads from a stripped value, or NULL.

    In every accepted shape only the four-digit year can hold ``0000``, so a
    substring test rules out year zero. Most dates are ISO dates in full,
    which are read without regular expressions.
    """
    ok = v.rlike(fmt.shape) & ~v.contains("0000")
    rewritten = F.when(ok, F.regexp_replace(v, fmt.shape, fmt.iso).try_cast("date"))
    if fmt.name != "yyyy-M-d":
        return rewritten
    return F.when(_written_in_full(v), F.when(~v.startswith("0000"), v.try_cast("date"))).otherwise(rewritten)


def _readings(v: Column, formats: Sequence[DateFormat]) -> list[Column]:
    return [_reading(v, f) for f in formats]


def parse_stripped_date(v: Column, formats: Sequence[DateFormat] = DATE_FORMATS) -> Column:
    """Like ``parse_date`` for a value that is already stripped."""
    return F.coalesce(*_readings(v, formats))


def parse_date(c: Column | str, formats: Sequence[DateFormat] = DATE_FORMATS) -> Column:
    """Parse a date string by the first accepted spelling that yields a real date."""
    return parse_stripped_date(strip_or_null(_col(c)), formats)


def date_outcome(c: Column | str, formats: Sequence[DateFormat] = DATE_FORMATS) -> Column:
    """Name of the spelling that parses a value, ``null`` or ``unparseable``."""
    col = _col(c)
    expr = F.when(col.isNull(), F.lit("null"))
    for fmt, reading in zip(formats, _readings(strip_or_null(col), formats)):
        expr = expr.when(reading.isNotNull(), F.lit(fmt.name))
    return expr.otherwise(F.lit("unparseable"))


def is_ambiguous(c: Column | str, formats: Sequence[DateFormat] = DATE_FORMATS) -> Column:
    """True when a spelling later than the winning one also reads the value, as a different date."""
    readings = _readings(strip_or_null(_col(c)), formats)
    expr = None
    for i, first in enumerate(readings):
        differs = F.lit(False)
        for later in readings[i + 1:]:
            differs = differs | F.coalesce(later.isNotNull() & (later != first), F.lit(False))
        expr = F.when(first.isNotNull(), differs) if expr is None else expr.when(first.isNotNull(), differs)
    return expr.otherwise(F.lit(False))
