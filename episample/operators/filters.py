"""Row filters: rule tables, ignore categories, dates, required fields and sequence quality."""

from __future__ import annotations

from collections import OrderedDict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from episample.functions.dates import as_date, full_date
from episample.functions.text import blank_as_empty, called_bases, is_blank, min_called


def rules_predicate(rules: list[dict], columns: list[str]) -> Column | None:
    """One predicate from ``(action, field, value)`` rules.

    Includes on one field are ORed and fields are ANDed; any exclude match drops the
    row. NULL cells compare as ``''``. Values are literal text.
    """
    includes: OrderedDict[str, list[str]] = OrderedDict()
    excludes: OrderedDict[str, list[str]] = OrderedDict()
    for r in rules:
        field, value = r["field"], "" if r["value"] is None else r["value"]
        if field not in columns:
            raise ValueError(f"filter rule names unknown column {field!r}")
        target = excludes if (r["action"] or "").strip() == "exclude" else includes
        target.setdefault(field, []).append(value)
    terms = [blank_as_empty(f).isin(v) for f, v in includes.items()]
    terms += [~blank_as_empty(f).isin(v) for f, v in excludes.items()]
    if not terms:
        return None
    pred = terms[0]
    for t in terms[1:]:
        pred = pred & t
    return pred


def filter_by_rules(df: DataFrame, rules: list[dict]) -> DataFrame:
    """Rows passing an include/exclude rule table; no rules means no filter."""
    pred = rules_predicate(rules, df.columns)
    return df if pred is None else df.filter(pred)


def drop_categories(df: DataFrame, values_by_col: dict[str, list[str]]) -> DataFrame:
    """Drop rows whose column equals one of the listed values exactly (NULL as '')."""
    for col, values in values_by_col.items():
        df = df.filter(~blank_as_empty(col).isin(list(values)))
    return df


def with_collection_day(df: DataFrame, date_col: str = "date", out: str = "collection_day") -> DataFrame:
    """Add the parsed full collection date; partial or impossible dates give NULL."""
    return df.withColumn(out, full_date(date_col))


def complete_dates(df: DataFrame, date_col: str = "date", out: str = "collection_day") -> DataFrame:
    """Rows whose collection date is a valid full calendar date, with the parsed value."""
    return with_collection_day(df, date_col, out).filter(F.col(out).isNotNull())


def date_window(df: DataFrame, day_col: str, start=None, end=None, include_start: bool = True,
                as_of=None) -> DataFrame:
    """Rows with ``start <= day <= end`` (or ``start < day`` when the start is exclusive).

    The start defaults to the earliest day in ``df`` and the end to ``as_of``, the run
    date, which itself defaults to the current date.
    """
    day = F.col(day_col)
    lo = as_date(start) if start is not None else df.select(F.min(day)).scalar()
    hi = as_date(end) if end is not None else (as_date(as_of) if as_of is not None else F.current_date())
    low_ok = (day >= lo) if include_start else (day > lo)
    return df.filter(low_ok & (day <= hi))


def required_fields(df: DataFrame, cols=("date", "country", "division")) -> DataFrame:
    """Flag rows whose required fields are all non-blank; name the first that is not."""
    failed = F.coalesce(*[F.when(is_blank(c), F.lit(c)) for c in cols], F.lit(None).cast("string"))
    return df.withColumn("failed_column", failed).withColumn("accepted", F.col("failed_column").isNull())


def sequence_quality(df: DataFrame, seq_col: str = "sequence", ref_len: int = 2940,
                     max_missing: float = 30, strict: bool = False) -> DataFrame:
    """Add ``length``, ``called`` and ``passes`` against the minimum of called bases."""
    floor = min_called(ref_len, max_missing)
    called = called_bases(seq_col)
    out = df.withColumns({"length": F.length(seq_col).cast("long"), "called": called})
    passes = (F.col("called") > floor) if strict else (F.col("called") >= floor)
    return out.withColumn("passes", passes)
