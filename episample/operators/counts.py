"""Counting samples and cases per place and period, and case-feed differencing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from episample.functions.dates import full_date, period_label
from episample.operators.geo import assign_geo_code, impute_exposure


def coded_samples(meta: DataFrame, places: DataFrame, level: str = "country",
                  date_col: str = "date", unit: str = "week", week_as: str = "label",
                  impute_levels=None, tokens=("unknown",), keep_undated: bool = False) -> DataFrame:
    """Sample rows with a valid full date and a non-blank place code, plus their period.

    The place is the exposure at ``level`` (the sampling place where that is missing);
    only ``impute_levels`` (default: the chosen level) are imputed. With
    ``keep_undated`` rows without a valid full date are kept too (``day`` NULL).
    """
    levels = impute_levels if impute_levels is not None else (level,)
    df = impute_exposure(meta, levels=levels, tokens=tokens)
    df = assign_geo_code(df, places, level=level)
    df = df.withColumn("day", full_date(date_col))
    keep = F.col("day").isNotNull() & (F.col("code") != "")
    if keep_undated:
        keep = keep | F.col("day").isNull()
    df = df.filter(keep)
    return df.withColumn("period", period_label(F.col("day"), unit, week_as))


def daily_counts(samples: DataFrame, code: str = "code", day: str = "day") -> DataFrame:
    """Rows (not distinct ids) per place and day."""
    return samples.groupBy(code, day).agg(F.count(F.lit(1)).alias("genomes"))


def period_counts(samples: DataFrame) -> DataFrame:
    """Rows per ``(code, period)``."""
    return samples.groupBy("code", "period").agg(F.count(F.lit(1)).alias("genomes"))


def case_periods(daily_cases: DataFrame, level: str = "country", unit: str = "week",
                 week_as: str = "label", start=None, end=None, day_col: str = "day",
                 value_col: str = "new_cases") -> DataFrame:
    """New cases of one level summed per ``(code, period)``, NULLs as 0, repeats summed."""
    df = daily_cases
    if "level" in df.columns and level is not None:
        df = df.filter(F.col("level") == level)
    d = F.col(day_col)
    if start is not None:
        df = df.filter(d >= F.lit(str(start)).cast("date"))
    if end is not None:
        df = df.filter(d <= F.lit(str(end)).cast("date"))
    return (df.withColumn("period", period_label(d, unit, week_as))
            .groupBy("code", "period")
            .agg(F.sum(F.coalesce(F.col(value_col), F.lit(0))).cast("long").alias("cases")))


def rollup_period(daily: DataFrame, keys=("level", "code"), unit: str = "week", week_as: str = "label",
                  start=None, end=None, integer: bool = True, day_col: str = "day",
                  value_col: str = "new_cases") -> DataFrame:
    """Sum daily values into epiweeks, months, years or one total period per key."""
    df = daily
    d = F.col(day_col)
    if start is not None:
        df = df.filter(d >= F.lit(str(start)).cast("date"))
    if end is not None:
        df = df.filter(d <= F.lit(str(end)).cast("date"))
    v = F.coalesce(F.col(value_col).cast("double"), F.lit(0.0))
    # Integer matrices truncate each daily value before summing, as integer files do.
    value = F.sum(v.cast("long")).cast("long") if integer else F.sum(v)
    return (df.withColumn("period", period_label(d, unit, week_as))
            .groupBy(*keys, "period").agg(value.alias("value")))


def densify_counts(counts: DataFrame, key: str = "code", day: str = "day", value: str = "genomes") -> DataFrame:
    """Zero-fill observed keys x observed days (not the whole calendar).

    Both sides are distinct lists bounded by the geography and the calendar; the days
    travel as one array (a scalar subquery), exploded per key.
    """
    days = counts.agg(F.array_sort(F.collect_set(day))).scalar()
    grid = counts.select(key).distinct().select(key, F.explode(days).alias(day))
    return (grid.join(counts, [key, day], "left")
            .withColumn(value, F.coalesce(F.col(value), F.lit(0)).cast("long")))


def first_attributes(df: DataFrame, key: str, cols, order: str = "line_no") -> DataFrame:
    """Each key labelled from its first row by ``order``; absent columns are skipped."""
    cols = [c for c in cols if c in df.columns]
    first = F.min(F.struct(F.col(order), *[F.col(c) for c in cols])).alias("_f")
    return df.groupBy(key).agg(first).select(key, *[F.col(f"_f.{c}").alias(c) for c in cols])


def date_extent(df: DataFrame, day: str = "day") -> DataFrame:
    """Earliest and latest day and the number of dated rows."""
    return df.agg(F.min(day).alias("first_day"), F.max(day).alias("last_day"),
                  F.count(day).alias("dated_rows"))


def cumulative_to_daily(totals: DataFrame, keys, date: str = "date", value: str = "confirmed",
                        out: str = "new_cases") -> DataFrame:
    """Daily values from running totals: today's total minus the previous one, never negative.

    The first date of each series keeps its total, so a window cut before differencing
    puts all earlier cases on its first day. The window is partitioned by the series
    key, so each task holds only whole series of its own keys.
    """
    w = Window.partitionBy(*keys).orderBy(date)
    prev = F.lag(F.col(value)).over(w)
    new = F.when(prev.isNull(), F.col(value)).otherwise(F.greatest(F.col(value) - prev, F.lit(0)))
    return totals.withColumn(out, new.cast("long"))
