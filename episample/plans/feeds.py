"""Case feeds: cumulative reports to daily new cases per country or state, and roll-ups.

Each feed row is a place and a report day with a running total. Exact repeats count
once, totals are summed per place and day, and the day-to-day difference (never
negative) gives new cases. Differencing is a window partitioned by place code, so a
task holds only whole series of its own places.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from episample.functions.dates import feed_date
from episample.operators import counts
from episample.operators.dims import child_names, place_names
from episample.session import checkpoint_dir
from episample.sources import sinks
from episample.sources.tables import read_table


def _window(df: DataFrame, start, end, col: str = "date") -> DataFrame:
    if start is not None:
        df = df.filter(F.col(col) >= F.lit(str(start)).cast("date"))
    if end is not None:
        df = df.filter(F.col(col) <= F.lit(str(end)).cast("date"))
    return df


# Ships that report cases like places do.
SHIPS = ("Ocean Lark", "Silver Heron")


def _without_ships(feed: DataFrame, ships) -> DataFrame:
    """Rows whose state or country is none of the listed ships."""
    named = [F.coalesce(F.trim(c), F.lit("")).isin(list(ships)) for c in ("province_state", "country_region")]
    return feed.filter(~(named[0] | named[1]))


def country_attributes(places: DataFrame) -> DataFrame:
    """Per country code: its official name and its territory flags."""
    return (places.filter((F.col("kind") == "country") & (F.col("name_type") == "official"))
            .groupBy("code").agg(F.min("name").alias("official"),
                                 F.max(F.coalesce("autonomous", F.lit(False))).alias("autonomous"),
                                 F.max(F.coalesce("splits_territories", F.lit(False))).alias("splits")))


def territory_codes(feed: DataFrame, places: DataFrame) -> DataFrame:
    """For each (country_region, province_state): whether the province counts as a country.

    A province is promoted when it names an autonomous country, or when its parent
    splits its territories and the province's code differs from the parent's, even if
    the province's own code is unresolved (blank).
    """
    names = place_names(places, "country")
    attrs = country_attributes(places)
    pairs = feed.select("country_region", "province_state").distinct()
    parent = names.select(F.col("name").alias("_pn"), F.col("code").alias("parent_code"))
    prov = names.select(F.col("name").alias("_vn"), F.col("code").alias("province_code"))
    pa = attrs.select(F.col("code").alias("_pc"), F.col("splits").alias("parent_splits"))
    va = attrs.select(F.col("code").alias("_vc"), F.col("autonomous").alias("province_autonomous"))
    j = (pairs.join(parent, F.trim("country_region") == F.col("_pn"), "left")
         .join(prov, F.trim("province_state") == F.col("_vn"), "left")
         .join(pa, F.col("parent_code") == F.col("_pc"), "left")
         .join(va, F.col("province_code") == F.col("_vc"), "left"))
    pcode = F.coalesce(F.col("parent_code"), F.lit(""))
    vcode = F.coalesce(F.col("province_code"), F.lit(""))
    promoted = (F.col("province_state").isNotNull()
                & (F.coalesce(F.col("province_autonomous"), F.lit(False))
                   | (F.coalesce(F.col("parent_splits"), F.lit(False)) & (vcode != pcode))))
    return j.select("country_region", "province_state", promoted.alias("promoted"),
                    F.when(promoted, vcode).otherwise(pcode).alias("country_code"))


def daily_country_frame(feed: DataFrame, places: DataFrame, start=None, end=None, ships=SHIPS) -> DataFrame:
    """Daily new cases per code, country and date from the cumulative global feed.

    A row counts for its province where that is a country of its own (see ``territory_codes``),
    else for its country. Names without a code keep their own series under the blank code.
    """
    df = _without_ships(feed.dropDuplicates(), ships).withColumn("date", feed_date("report_date"))
    df = _window(df.filter(F.col("date").isNotNull()), start, end)
    blank = F.coalesce(F.trim("province_state"), F.lit("")) == ""
    df = df.withColumn("province_state", F.when(~blank, F.col("province_state")))
    t = territory_codes(df, places).select(F.col("country_region").alias("_cr"), F.col("province_state").alias("_ps"),
                                           "promoted", F.col("country_code").alias("code"))
    df = df.join(t, (F.col("country_region") == F.col("_cr")) & F.col("province_state").eqNullSafe(F.col("_ps")))
    names = (places.filter(F.col("kind") == "country").groupBy(F.col("code").alias("_nc"))
             .agg(F.min(F.struct(F.col("name_type") != "official", "name")).alias("_first")))
    name = F.when(F.col("promoted"), F.trim("province_state")).otherwise(F.trim("country_region"))
    totals = (df.join(names, F.col("code") == F.col("_nc"), "left")
              .groupBy("code", F.coalesce("_first.name", name).alias("country"), "date")
              .agg(F.sum(F.coalesce(F.col("confirmed"), F.lit(0))).cast("long").alias("confirmed")))
    return counts.cumulative_to_daily(totals, ["code", "country"], "date", "confirmed").select(
        "code", "country", "date", "new_cases")


def county_states(feed: DataFrame, places: DataFrame, country_code: str = "VST", unknown: str = "XX", ships=SHIPS) -> DataFrame:
    """Dated rows of the county feed with their state code; ships are left out, unknown states share one code."""
    df = _without_ships(feed, ships).withColumn("date", feed_date("report_date")).filter(F.col("date").isNotNull())
    states = (child_names(places).filter(F.col("parent_code") == country_code)
              .select(F.col("name").alias("_sn"), F.col("code").alias("_sc")))
    return (df.join(states, F.trim("province_state") == F.col("_sn"), "left")
            .withColumns({"code": F.coalesce(F.col("_sc"), F.lit(unknown)), "state": F.trim("province_state")})
            .drop("_sn", "_sc"))


def daily_state_frame(feed: DataFrame, places: DataFrame, country_code: str = "VST",
                      start=None, end=None, unknown: str = "XX", ships=SHIPS) -> DataFrame:
    """Daily new cases per state code and date from the cumulative county feed.

    ``state`` is the code's name in the feed, the first in text order if it has several.
    """
    df = _window(county_states(feed.dropDuplicates(), places, country_code, unknown, ships), start, end)
    return state_series(state_totals(df))


def state_totals(rows: DataFrame) -> DataFrame:
    """Cumulative cases of all counties per state code and date, with the first name of the state."""
    return rows.groupBy("code", "date").agg(
        F.min("state").alias("state"), F.sum(F.coalesce(F.col("confirmed"), F.lit(0))).cast("long").alias("confirmed"))


def state_series(totals: DataFrame) -> DataFrame:
    """Daily new cases from ``state_totals``."""
    named = totals.groupBy("code").agg(F.min("state").alias("state"))
    return counts.cumulative_to_daily(totals.drop("state"), ["code"], "date", "confirmed").join(named, "code").select(
        "code", "state", "date", "new_cases")


def _scratch(spark: SparkSession, name: str) -> str:
    return os.path.join(checkpoint_dir(spark), f"{name}-{uuid.uuid4().hex}")


def daily_cases_by_country(spark: SparkSession, tables_dir: str, start=None, end=None,
                           out_dir: str | None = None) -> DataFrame:
    """Daily new cases per country code from the global feed; optionally the wide matrix."""
    out = daily_country_frame(read_table(spark, tables_dir, "case_feed_global"),
                              read_table(spark, tables_dir, "places"), start, end)
    if out_dir:
        sinks.write_count_matrix(out.withColumn("date", F.date_format("date", "yyyy-MM-dd")),
                                 ["code", "country"], "date", "new_cases",
                                 os.path.join(out_dir, "daily_cases_by_country"))
    return out


def daily_cases_by_state(spark: SparkSession, tables_dir: str, start=None, end=None,
                         out_dir: str | None = None) -> DataFrame:
    """Daily new cases per state code from the county feed; optionally the wide matrix."""
    out = daily_state_frame(read_table(spark, tables_dir, "case_feed_states"),
                            read_table(spark, tables_dir, "places"), start=start, end=end)
    if out_dir:
        sinks.write_count_matrix(out.withColumn("date", F.date_format("date", "yyyy-MM-dd")),
                                 ["code", "state"], "date", "new_cases",
                                 os.path.join(out_dir, "daily_cases_by_state"))
    return out


def cumulative_to_daily(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """Daily new counts per county (uid) from its cumulative series."""
    feed = read_table(spark, tables_dir, "case_feed_states")
    df = feed.dropDuplicates().withColumn("date", feed_date("report_date"))
    df = _window(df.filter(F.col("date").isNotNull() & F.col("confirmed").isNotNull()), start, end)
    # Copies share (uid, date); keep one total per county and day.
    df = df.groupBy("uid", "date").agg(F.max("confirmed").alias("confirmed"))
    return counts.cumulative_to_daily(df, ["uid"], "date", "confirmed").select("uid", "date", "new_cases")


def rollup_geo(spark: SparkSession, tables_dir: str) -> DataFrame:
    """County rows of the state feed summed to states per date."""
    feed = read_table(spark, tables_dir, "case_feed_states").dropDuplicates()
    return (feed.withColumn("date", feed_date("report_date"))
            .groupBy(F.col("province_state").alias("state"), "date")
            .agg(F.sum(F.coalesce(F.col("confirmed"), F.lit(0))).cast("long").alias("confirmed")))


def canonical_country_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Global feed place columns renamed, alias names replaced by official ones."""
    feed = read_table(spark, tables_dir, "case_feed_global")
    places = read_table(spark, tables_dir, "places")
    country = places.filter(F.col("kind") == "country")
    aliases = (country.filter(F.col("name_type") == "alias").select(F.col("name").alias("_alias"), "code")
               .join(country.filter(F.col("name_type") == "official")
                     .groupBy("code").agg(F.min("name").alias("_official")), "code")
               .groupBy("_alias").agg(F.min("_official").alias("_official")))
    a1 = aliases.select(F.col("_alias").alias("_a1"), F.col("_official").alias("_o1"))
    a2 = aliases.select(F.col("_alias").alias("_a2"), F.col("_official").alias("_o2"))
    return (feed.join(a1, F.col("country_region") == F.col("_a1"), "left")
            .join(a2, F.col("province_state") == F.col("_a2"), "left")
            .select(F.coalesce("_o1", "country_region").alias("country"),
                    F.coalesce("_o2", "province_state").alias("province"), "report_date", "confirmed"))


def promote_territories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which feed provinces count as countries of their own, with the code they take."""
    feed = read_table(spark, tables_dir, "case_feed_global").filter(F.col("province_state").isNotNull())
    return territory_codes(feed, read_table(spark, tables_dir, "places"))


def rollup_period(spark: SparkSession, tables_dir: str, unit: str = "week", week_as: str = "label",
                  start=None, end=None, integer: bool = True, out_dir: str | None = None) -> DataFrame:
    """Daily cases summed per (level, code, period); optionally written as a wide matrix."""
    out = counts.rollup_period(read_table(spark, tables_dir, "daily_cases"), ("level", "code"), unit,
                               week_as, start, end, integer)
    if out_dir:
        sinks.write_count_matrix(out, ["level", "code"], "period", "value",
                                 os.path.join(out_dir, f"matrix_cases_{unit}"))
    return out


def write_count_matrix(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                       missing: str = "0") -> DataFrame:
    """Weekly cases per code written as a wide matrix, read back as written.

    The folder defaults to a fresh one under the shared checkpoint folder.
    """
    weekly = counts.rollup_period(read_table(spark, tables_dir, "daily_cases"), ("level", "code"))
    path = os.path.join(out_dir, "matrix_cases_week") if out_dir else _scratch(spark, "matrix_cases_week")
    sinks.write_count_matrix(weekly, ["level", "code"], "period", "value", path, missing=missing)
    wide = spark.read.option("header", True).option("sep", "\t").csv(path)
    return wide.select(*[F.col(f"`{c}`").cast("long").alias(c) if c[:1].isdigit() else F.col(c)
                         for c in wide.columns])
