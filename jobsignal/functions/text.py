"""Text normalising expressions.

Spark's ``trim`` removes only the space character and ``\\s`` misses the no-break space. White
space here is Unicode White_Space (``WHITE_SPACE``, the set Java's ``(?U)\\s`` matches): edges
are cut with ``btrim`` over that set, inner runs are collapsed with one ``(?U)\\s+`` regex.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts that the raw feeds use for a missing value; compared exactly, before trimming.
NA_TEXTS = ["", "NA", "N/A", "n/a", "NULL", "null", "None", "nan", "NaN", "<NA>", "#N/A"]

_UNICODE_SPACE_RUN = r"(?U)\s+"

# Unicode White_Space characters: tab..carriage return, space, next line, no-break space, ogham
# space, en quad..hair space, line and paragraph separators, narrow no-break space, medium
# mathematical space, ideographic space.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def is_na_text(c: Column) -> Column:
    """True when the value is null or one of the missing-value texts."""
    return c.isNull() | c.isin(NA_TEXTS)


def utrim(c: Column) -> Column:
    """Remove leading and trailing Unicode white space (no-break space included)."""
    return F.btrim(c, F.lit(WHITE_SPACE))


def collapse_spaces(c: Column) -> Column:
    """Trim and turn every inner white-space run into one space; case is kept."""
    return F.trim(F.regexp_replace(c, _UNICODE_SPACE_RUN, " "))


def normalise(c: Column) -> Column:
    """Trim, lower-case and collapse white-space runs: the canonical form of a phrase."""
    return F.lower(collapse_spaces(c))


def split_commas(c: Column) -> Column:
    """Split a comma-separated list, keeping empty pieces (a trailing comma gives one)."""
    return F.split(c, ",", -1)
