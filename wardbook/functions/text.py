"""String cleansing as native Column expressions.

Every function here returns a ``Column`` built from Spark's built-in
functions, so it runs inside whole-stage code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed at both ends of a value: the Unicode white-space
# characters (tab, line feed, vertical tab, form feed, carriage return, space,
# next line, no-break space, ogham space mark, en quad to hair space, line
# separator, paragraph separator, narrow no-break space, medium mathematical
# space, ideographic space) and the ASCII file, group, record and unit
# separators, which senders' tools also treat as white space.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# Runs of cased letters (upper, lower, title case) or of anything else.
# Title-casing capitalises each letter run and lower-cases the rest of it.
CASED_RUNS = r"([\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_or_null(c: Column | str) -> Column:
    """Remove white space at both ends, keeping NULL as NULL.

    Comparing both ends with every white-space character costs more than all
    other cleaning, so values that start and end with a visible ASCII
    character, as nearly all do, are taken as they are.
    """
    c = _col(c)
    last = F.substring(c, -1, 1)
    bare = (c >= "!") & (c < "\x7f") & (last >= "!") & (last < "\x7f")
    return F.when(bare, c).otherwise(F.btrim(c, F.lit(WHITE_SPACE)))


def strip_text(c: Column | str) -> Column:
    """Remove white space at both ends; NULL becomes the empty string."""
    return F.coalesce(strip_or_null(c), F.lit(""))


def capitalize_first(c: Column | str) -> Column:
    """Upper-case the first character and lower-case all the others."""
    c = _col(c)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substr(c, F.lit(2))))


def title_case(c: Column | str) -> Column:
    """Upper-case a letter at the start or after any non-letter, lower-case the rest.

    ``o'neil`` becomes ``O'Neil`` and ``3rd wing`` becomes ``3Rd Wing``, unlike
    ``initcap``, which only restarts after spaces.
    """
    runs = F.regexp_extract_all(_col(c), F.lit(CASED_RUNS), 1)
    return F.array_join(F.transform(runs, capitalize_first), "")


def clean_name(c: Column | str) -> Column:
    """Strip, then title-case; NULL becomes the empty string."""
    return title_case(strip_text(c))
