"""Lineages over place and time: when they arrived, how they grow, and how many cases they caused."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from episample.functions.dates import full_date
from episample.operators.geo import exposure_place, resolve_code
from episample.operators.growth import share_growth
from episample.plans import share
from episample.sources.tables import read_table


def assigned_lineage(col: str = "pango_lineage") -> Column:
    """The trimmed lineage; null where it is blank or 'none' in any case."""
    c = F.trim(F.col(col))
    return F.when((c != "") & (F.lower(c) != "none"), c)


def lineage_introductions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each lineage was first found in each country, and where its first traveller came from.

    A row is travel-linked if its place of exposure has another country code than the place of
    sampling. ``days_behind`` counts from the lineage's first find anywhere. All dates are minima,
    so rows are combined before they are shuffled and repeated ones change nothing.
    """
    meta, places = read_table(spark, tables_dir, "genome_meta"), read_table(spark, tables_dir, "places")
    rows = resolve_code(meta.withColumns({"day": full_date("date"), "lineage": assigned_lineage()}), "country", places)
    rows = rows.filter(F.col("day").isNotNull() & F.col("lineage").isNotNull() & (F.col("code") != ""))
    rows = resolve_code(rows.withColumn("exposed", exposure_place(rows, "country")), "exposed", places, out="source_code")
    travel = (F.col("source_code") != "") & (F.col("source_code") != F.col("code"))
    first = rows.groupBy("code", "lineage").agg(
        F.min("day").alias("first_day"), F.min(F.when(travel, F.struct("day", "source_code"))).alias("travel"),
        F.min(F.when(~travel, F.col("day"))).alias("first_local_day"))
    anywhere = F.min("first_day").over(Window.partitionBy("lineage"))
    return first.select("code", "lineage", "first_day", F.datediff("first_day", anywhere).cast("long").alias("days_behind"),
                        F.col("travel.day").alias("first_travel_day"), "first_local_day", F.col("travel.source_code").alias("source_code"))


def lineage_case_estimates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reported cases per code, week and lineage, by its share of the genomes with a lineage.

    A cell without such genomes keeps its cases in one row without a lineage, so the cases of a
    cell always add up to the reported ones.
    """
    cell = ["code", "period"]
    cases = share.counts.case_periods(read_table(spark, tables_dir, "daily_cases")).filter("cases > 0").withColumnRenamed("cases", "reported")
    found = (share.coded_rows(spark, tables_dir).withColumn("lineage", assigned_lineage()).filter(F.col("lineage").isNotNull())
             .groupBy(*cell, "lineage").agg(F.count("*").alias("genomes")))
    part = F.col("genomes") / F.sum("genomes").over(Window.partitionBy(*cell))
    joined = cases.join(found.withColumn("share", part), cell, "left")
    return joined.select(*cell, "lineage", F.coalesce("genomes", F.lit(0)).cast("long").alias("genomes"), "share",
                         (F.coalesce("share", F.lit(1.0)) * F.col("reported")).alias("cases"))


def lineage_growth_rates(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """How fast each lineage gains or loses ground in each country, the first sign of a more transmissible one.

    ``growth`` is the daily change in the log-odds that a genome belongs to the lineage, fitted to all
    genomes of the country with a lineage from ``start`` to ``end``. It is null where the lineage and
    the others don't overlap in time.
    """
    rows = share.coded_rows(spark, tables_dir, start=start, end=end).withColumn("lineage", assigned_lineage())
    return share_growth(rows.filter(F.col("lineage").isNotNull()), "code", "lineage")
