"""Per-row metadata steps: rules, dates, required fields, exposure, codes and id lists."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from episample.functions.dates import epiweek_label, full_date, week_end, week_start
from episample.operators import counts, filters, geo
from episample.operators.dims import collect_rules
from episample.sources import sinks
from episample.sources.tables import id_list, read_table, scan_id_lists


def filter_by_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metadata rows passing the include/exclude rule table, unchanged."""
    rules = collect_rules(read_table(spark, tables_dir, "row_filters"))
    kept = filters.filter_by_rules(read_table(spark, tables_dir, "genome_meta"), rules)
    return kept.select("line_no", "strain", "country", "division")


def complete_dates(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rows with a valid full collection date and its parsed value.

    With ``out_dir`` the number of rejected rows is written.
    """
    meta = filters.with_collection_day(read_table(spark, tables_dir, "genome_meta"))
    if out_dir:
        sinks.write_table(meta.agg(F.count_if(F.col("collection_day").isNull()).alias("rejected_rows")),
                          os.path.join(out_dir, "rejected_dates"))
    return meta.filter(F.col("collection_day").isNotNull()).select("line_no", "strain", "date", "collection_day")


def date_window(spark: SparkSession, tables_dir: str, start=None, end=None, include_start: bool = True,
                as_of=None) -> DataFrame:
    """Rows whose full date lies in the window (start defaults to the earliest date)."""
    meta = filters.complete_dates(read_table(spark, tables_dir, "genome_meta"))
    return filters.date_window(meta, "collection_day", start, end, include_start, as_of).select(
        "line_no", "collection_day")


def required_fields(spark: SparkSession, tables_dir: str, cols=("date", "country", "division"),
                    out_dir: str | None = None) -> DataFrame:
    """Accepted flag and first failing field per row; optionally the rejected rows apart."""
    flagged = filters.required_fields(read_table(spark, tables_dir, "genome_meta"), cols)
    if out_dir:
        sinks.write_table(flagged.filter(~F.col("accepted")), os.path.join(out_dir, "rejected_rows"))
    return flagged.select("line_no", "accepted", "failed_column")


def impute_exposure(spark: SparkSession, tables_dir: str, levels=geo.GEO_LEVELS,
                    tokens=geo.MISSING_TOKENS) -> DataFrame:
    """Exposure places filled from sampling places where missing."""
    out = geo.impute_exposure(read_table(spark, tables_dir, "genome_meta"), levels, tokens)
    return out.select("line_no", "region_exposure", "country_exposure", "division_exposure")


def resolve_country_code(spark: SparkSession, tables_dir: str, col: str = "country_exposure",
                         overrides: dict[str, str] | None = None) -> DataFrame:
    """Country of exposure (imputed) to its place code, '' when unknown."""
    meta = geo.impute_exposure(read_table(spark, tables_dir, "genome_meta"), levels=("country",))
    out = geo.resolve_code(meta, col, read_table(spark, tables_dir, "places"), overrides=overrides)
    return out.select("line_no", F.col(col).alias("place"), "code")


def resolve_country_fuzzy(spark: SparkSession, tables_dir: str, col: str = "country_exposure") -> DataFrame:
    """Best approximate code for country names without an exact match."""
    meta = geo.impute_exposure(read_table(spark, tables_dir, "genome_meta"), levels=("country",))
    return geo.resolve_code_fuzzy(meta, col, read_table(spark, tables_dir, "places"))


def resolve_state_code(spark: SparkSession, tables_dir: str, country: str = "Vastoria",
                       country_code: str = "VST") -> DataFrame:
    """Division of the hot country to its code ('' if unknown); other countries NULL."""
    out = geo.resolve_state_code(read_table(spark, tables_dir, "genome_meta"),
                                 read_table(spark, tables_dir, "places"), country, country_code)
    return out.select("line_no", "division", "code")


def remove_listed(spark: SparkSession, tables_dir: str, id_col: str = "gisaid_epi_isl") -> DataFrame:
    """Metadata rows whose id is not on the remove list (NULL ids stay)."""
    remove = id_list(read_table(spark, tables_dir, "id_lists"), "remove").withColumnRenamed("id", "_rid")
    meta = read_table(spark, tables_dir, "genome_meta")
    return meta.join(remove, F.col(id_col) == F.col("_rid"), "left_anti").select("line_no", id_col)


def scan_id_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct ids per list."""
    return scan_id_lists(read_table(spark, tables_dir, "id_lists"))


def date_extent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest and latest valid collection date and the number of dated rows."""
    meta = read_table(spark, tables_dir, "genome_meta").withColumn("day", full_date("date"))
    return counts.date_extent(meta)


def add_epiweek(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Epidemiological week label, start and end of each dated row."""
    meta = filters.complete_dates(read_table(spark, tables_dir, "genome_meta"))
    d = F.col("collection_day")
    return meta.select("line_no", epiweek_label(d).alias("epiweek"), week_start(d).alias("week_start"),
                       week_end(d).alias("week_end"))


def add_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month, year and total period of each dated row."""
    meta = filters.complete_dates(read_table(spark, tables_dir, "genome_meta"))
    d = F.col("collection_day")
    return meta.select("line_no", F.date_format(d, "yyyy-MM").alias("month"), F.date_format(d, "yyyy").alias("year"),
                       F.lit("total").alias("total"))


def approx_submission_lag(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Row count and approximate median and 90th percentile of submission lag per country.

    Quantile sketches merge map-side, so a country holding much of the data is summarised
    by many tasks; the rank error is about ``1 / accuracy`` of the country's rows.
    """
    meta = read_table(spark, tables_dir, "genome_meta")
    lag = F.datediff(full_date("date_submitted"), full_date("date"))
    rows = meta.select("country", lag.alias("lag")).filter(F.col("lag").isNotNull())
    q = F.percentile_approx("lag", [0.5, 0.9], accuracy)
    return (rows.groupBy("country").agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
            .select("country", "rows", F.col("q")[0].cast("long").alias("p50_days"),
                    F.col("q")[1].cast("long").alias("p90_days")))
