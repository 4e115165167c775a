"""Text clean-up expressions for ids, lists, places and sequences."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prefix that sequence databases put before strain names.
STRAIN_PREFIX = "hCoV-19/"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def blank_as_empty(col: str | Column) -> Column:
    """NULL read as the empty string, so that blank cells take part in comparisons."""
    return F.coalesce(_c(col), F.lit(""))


def is_blank(col: str | Column) -> Column:
    """NULL, or nothing but white space."""
    c = _c(col)
    return c.isNull() | (F.trim(c) == "")


def strip_ws(col: str | Column) -> Column:
    """Remove leading and trailing white space, tabs and carriage returns included."""
    return F.regexp_replace(_c(col), r"^\s+|\s+$", "")


def strip_prefix(col: str | Column, prefix: str = STRAIN_PREFIX) -> Column:
    """Remove every occurrence of the database prefix."""
    return F.replace(_c(col), F.lit(prefix), F.lit(""))


def strip_leading_prefix(col: str | Column, prefix: str = STRAIN_PREFIX) -> Column:
    """Remove the prefix only where the text starts with it."""
    c = _c(col)
    return F.when(c.startswith(prefix), F.substring(c, len(prefix) + 1, 1 << 30)).otherwise(c)


def normalize_id(col: str | Column, prefix: bool = True, cut: bool = True,
                 squeeze: bool = True) -> Column:
    """Sequence header to strain id: drop the prefix, cut at the first '|', drop spaces."""
    c = _c(col)
    if prefix:
        c = strip_prefix(c)
    if cut:
        c = F.substring_index(c, "|", 1)
    if squeeze:
        c = F.replace(c, F.lit(" "), F.lit(""))
    return c


def called_bases(col: str | Column) -> Column:
    """Bases other than upper-case 'N' and the gap '-'; lower-case 'n' counts as called."""
    return F.length(F.translate(_c(col), "N-", "")).cast("long")


def min_called(ref_len: int, max_missing: float) -> int:
    """Fewest called bases a sequence of a reference length may have at a missing limit."""
    return ref_len - int(ref_len * max_missing / 100)
