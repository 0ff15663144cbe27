"""Column-level functions: cleansing, parsing and banding."""

from wardbook.functions.bands import age_band, band, cost_band, parse_flag
from wardbook.functions.dates import (
    DATE_FORMATS,
    EXTENDED_DATE_FORMATS,
    date_outcome,
    is_ambiguous,
    parse_date,
)
from wardbook.functions.numbers import coerce_double, coerce_integer
from wardbook.functions.text import capitalize_first, clean_name, strip_or_null, strip_text, title_case

__all__ = [
    "DATE_FORMATS",
    "EXTENDED_DATE_FORMATS",
    "age_band",
    "band",
    "capitalize_first",
    "clean_name",
    "coerce_double",
    "coerce_integer",
    "cost_band",
    "date_outcome",
    "is_ambiguous",
    "parse_date",
    "parse_flag",
    "strip_or_null",
    "strip_text",
    "title_case",
]
