"""Lenient number parsing with defaults, as native Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardbook.functions.text import strip_or_null

# Digit runs may be split by single underscores, as in 1_000.
_DIGITS = r"[0-9]+(?:_[0-9]+)*"
# A whole number with an optional sign.
INTEGER_SHAPE = rf"^[+-]?{_DIGITS}$"
# A decimal number: digits with an optional point and digits, or a point and
# digits, then an optional exponent. No hex, no words such as nan or inf.
DECIMAL_SHAPE = rf"^[+-]?(?:{_DIGITS}(?:\.(?:{_DIGITS})?)?|\.{_DIGITS})(?:[eE][+-]?{_DIGITS})?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def coerce_integer(c: Column | str, default: int = 0) -> Column:
    """Read a whole number that fits 64 bits, else ``default``.

    ``+7`` is 7 and ``1_000`` is 1000; ``45.0``, ``1e2`` and ``1__0`` are not
    whole numbers and take the default, as do numbers beyond 64 bits.
    """
    v = strip_or_null(_col(c))
    parsed = F.when(v.rlike(INTEGER_SHAPE), F.regexp_replace(v, "_", "").try_cast("bigint"))
    return F.coalesce(parsed, F.lit(default).cast("bigint"))


def coerce_double(c: Column | str, default: float = 0.0) -> Column:
    """Read a decimal number as a double, else ``default``.

    ``1e4``, ``.5`` and ``12_000`` parse; ``1,250.00``, ``0x1p3``, ``nan`` and
    ``inf`` do not, and neither does a value too large to be finite.
    """
    v = strip_or_null(_col(c))
    parsed = F.when(v.rlike(DECIMAL_SHAPE), F.regexp_replace(v, "_", "").try_cast("double"))
    finite = F.when(~F.isnan(parsed) & (F.abs(parsed) < F.lit(float("inf"))), parsed)
    return F.coalesce(finite, F.lit(float(default)))
