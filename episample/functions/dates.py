"""Date parsing and calendar periods as built-in column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A full collection date: numeric year, month and day separated by '-'.
FULL_DATE_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"

# Period units understood by ``period_label``.
UNITS = ("week", "month", "year", "total")


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def full_date(col: str | Column) -> Column:
    """Parse ``yyyy-m-d`` text into a DATE; partial, impossible or blank dates give NULL.

    A plain cast would accept ``2021-03`` as the first of the month, so the shape is
    checked first and the calendar check is left to ``try_to_date``.
    """
    c = _c(col)
    return F.when(c.rlike(FULL_DATE_PATTERN), F.try_to_date(c, "yyyy-M-d"))


def feed_date(col: str | Column) -> Column:
    """Parse a case-feed report date ``M/d/yy`` (two-digit years are 20yy) into a DATE."""
    c = _c(col)
    parts = F.split(F.trim(c), "/")
    year = F.get(parts, 2)
    year = F.when(F.length(year) == 2, F.concat(F.lit("20"), year)).otherwise(year)
    text = F.concat_ws("-", year, F.get(parts, 0), F.get(parts, 1))
    return F.when(F.size(parts) == 3, F.try_to_date(text, "yyyy-M-d"))


def epiweek_wednesday(day: str | Column) -> Column:
    """The Wednesday of the Sunday-to-Saturday week holding ``day``."""
    d = _c(day)
    return F.date_add(d, F.lit(4) - F.dayofweek(d))


def epiweek_label(day: str | Column) -> Column:
    """Epidemiological week as ``YYYY_EWww``: Sunday-Saturday weeks, week 1 holds 4 January.

    The week belongs to the year of its Wednesday and is numbered by that Wednesday's
    day of the year, which is equivalent to the usual definition.
    """
    wed = epiweek_wednesday(day)
    week = (F.floor((F.dayofyear(wed) - 1) / 7) + 1).cast("int")
    return F.concat(F.year(wed).cast("string"), F.lit("_EW"), F.lpad(week.cast("string"), 2, "0"))


def week_start(day: str | Column) -> Column:
    """Sunday that opens the epidemiological week of ``day``."""
    return F.date_sub(epiweek_wednesday(day), 3)


def week_end(day: str | Column) -> Column:
    """Saturday that closes the epidemiological week of ``day``."""
    return F.date_add(epiweek_wednesday(day), 3)


def period_label(day: str | Column, unit: str = "week", week_as: str = "label") -> Column:
    """Period text of ``day`` for a unit; labels sort chronologically as text.

    ``week_as`` chooses the week label, its start date or its end date (``yyyy-MM-dd``).
    """
    d = _c(day)
    if unit == "week":
        if week_as == "label":
            return epiweek_label(d)
        if week_as == "start":
            return F.date_format(week_start(d), "yyyy-MM-dd")
        if week_as == "end":
            return F.date_format(week_end(d), "yyyy-MM-dd")
        raise ValueError(f"unknown week_as {week_as!r}")
    if unit == "month":
        return F.date_format(d, "yyyy-MM")
    if unit == "year":
        return F.date_format(d, "yyyy")
    if unit == "total":
        return F.when(d.isNotNull(), F.lit("total"))
    raise ValueError(f"unknown unit {unit!r}; expected one of {UNITS}")


def as_date(value) -> Column:
    """A literal date from text, a ``datetime.date`` or NULL."""
    if value is None:
        return F.lit(None).cast("date")
    return F.lit(str(value)).cast("date")
