"""Share of cases sequenced, sampling bias and corrected quotas per place and period.

Genome rows are coded by place and counted per period; reported cases are summed per
the same cells; the two are aligned over the periods both carry. One lazy plan: the two
aggregations are the only shuffles over row data, everything after works on cells.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from episample.operators import bias, counts
from episample.session import cut_lineage
from episample.sources.tables import read_table
from episample.sources import sinks

SHARE_COLUMNS = ["code", "period", "genomes", "cases", "status", "proportion", "bias", "quota"]


def coded_rows(spark, tables_dir, level="country", unit="week", start=None, end=None, meta=None):
    """Coded, dated metadata rows; nothing runs yet."""
    meta = read_table(spark, tables_dir, "genome_meta") if meta is None else meta
    samples = counts.coded_samples(meta, read_table(spark, tables_dir, "places"),
                                   level=level, unit=unit)
    if start is not None:
        samples = samples.filter(F.col("day") >= F.lit(str(start)).cast("date"))
    if end is not None:
        samples = samples.filter(F.col("day") <= F.lit(str(end)).cast("date"))
    return samples


def cell_counts(spark, tables_dir, level="country", unit="week", cases=None, start=None, end=None, meta=None):
    """Genome and case counts per code and period.

    They are small (codes x periods) and used several times: each is written once per job, so the
    input tables are scanned once and a later job sees their new content.
    """
    if cases is None:
        cases = counts.case_periods(read_table(spark, tables_dir, "daily_cases"), level=level, unit=unit,
                                    start=start, end=end)
    genomes = counts.period_counts(coded_rows(spark, tables_dir, level, unit, start, end, meta))
    return cut_lineage(genomes), cut_lineage(cases)


def share_from_counts(g: DataFrame, c: DataFrame, baseline=None) -> DataFrame:
    """Coverage measures from period counts of genomes and cases."""
    totals = bias.period_totals(g, c)
    aligned = bias.align_counts(g, c, bias.shared_period_list(g, c, totals))
    b = bias.pooled_baseline(g, c, totals) if baseline is None else baseline
    return bias.coverage_measures(aligned, b).select(*SHARE_COLUMNS)


def sequenced_share(spark: SparkSession, tables_dir: str, level: str = "country", unit: str = "week",
                    baseline: float | None = None, cases: DataFrame | None = None,
                    out_dir: str | None = None, start=None, end=None) -> DataFrame:
    """Proportion, bias and quota per place code and period.

    ``start`` and ``end`` (inclusive) limit the days counted, of samples and of cases; ``cases``
    given as period counts are taken as they are.
    With ``out_dir`` it also writes the daily genome matrix, the period matrices of
    genomes and cases, the proportion, bias and quota matrices (text sentinels for
    missing values; the first with each code's cumulative proportion) and the list of sampled
    codes without cases.
    """
    g, c = cell_counts(spark, tables_dir, level, unit, cases, start, end)
    share = share_from_counts(g, c, baseline)
    if out_dir:
        daily = counts.densify_counts(counts.daily_counts(coded_rows(spark, tables_dir, level, unit, start, end)))
        sinks.write_count_matrix(daily.withColumn("day", F.date_format("day", "yyyy-MM-dd")),
                                 ["code"], "day", "genomes", os.path.join(out_dir, "genome_matrix_days"))
        sinks.write_count_matrix(g, ["code"], "period", "genomes", os.path.join(out_dir, "matrix_genomes_unit"))
        sinks.write_count_matrix(c, ["code"], "period", "cases", os.path.join(out_dir, "matrix_cases_unit"))
        with_sentinels = share.withColumns({
            "proportion_text": F.when(F.col("status") == "no_cases", "X").otherwise(F.col("proportion").cast("string")),
            "bias_text": F.when(F.col("status") == "no_cases", "X").when(F.col("status") == "no_samples", "-")
                          .otherwise(F.col("bias").cast("string")),
        })
        # Each code's share over all periods stands beside its name.
        overall = bias.cumulative_proportion(share).select(
            "code", F.coalesce(F.col("proportion").cast("string"), F.lit("NA")).alias("cumulative_proportion"))
        sinks.write_count_matrix(with_sentinels.join(overall, "code"), ["code", "cumulative_proportion"], "period", "proportion_text",
                                 os.path.join(out_dir, "matrix_genomes_unit_proportions"))
        sinks.write_count_matrix(with_sentinels, ["code"], "period", "bias_text",
                                 os.path.join(out_dir, "matrix_genomes_unit_bias"))
        sinks.write_count_matrix(share, ["code"], "period", "quota",
                                 os.path.join(out_dir, "matrix_genomes_unit_corrected"))
        sinks.write_table(bias.locations_without_cases(g, c), os.path.join(out_dir, "codes_without_cases"))
    return share


def default_baseline(spark: SparkSession, tables_dir: str, level: str = "country", unit: str = "week") -> float | None:
    """The pooled baseline as a number."""
    g, c = cell_counts(spark, tables_dir, level, unit)
    return bias.pooled_baseline(g, c)


def monthly_share_by_division(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sequenced share per division code and month."""
    return sequenced_share(spark, tables_dir, level="division", unit="month")


def baseline_sweep_quotas(spark: SparkSession, tables_dir: str,
                          baselines=(0.001, 0.01, 0.05)) -> DataFrame:
    """Quotas per code and week at several baselines, from one pass over the counts.

    The aligned cells are computed once and exploded over the baseline list, so the
    genome table is scanned and shuffled once whatever the number of baselines.
    """
    g, c = cell_counts(spark, tables_dir)
    aligned = bias.align_counts(g, c)
    swept = aligned.withColumn("baseline", F.explode(F.array(*[F.lit(float(b)) for b in baselines])))
    return bias.coverage_measures(swept, F.col("baseline")).select("baseline", "code", "period", "quota")


def shared_periods(spark: SparkSession, tables_dir: str, level: str = "country") -> DataFrame:
    """Weeks with at least one counted genome row and one case row of the level."""
    g, c = cell_counts(spark, tables_dir, level)
    return bias.shared_periods(g, c)


def pooled_baseline(spark: SparkSession, tables_dir: str, level: str = "country") -> DataFrame:
    """Default baseline: genomes over cases summed over shared weeks, all codes."""
    g, c = cell_counts(spark, tables_dir, level)
    return bias.pooled_baseline_frame(g, c)


def cumulative_proportion(spark: SparkSession, tables_dir: str, level: str = "country") -> DataFrame:
    """Overall share of cases sequenced per code across all shared weeks."""
    g, c = cell_counts(spark, tables_dir, level)
    return bias.cumulative_proportion(bias.align_counts(g, c))


def locations_without_cases(spark: SparkSession, tables_dir: str, level: str = "country") -> DataFrame:
    """Sampled codes that have no case rows at the level, with their genome row counts."""
    g, c = cell_counts(spark, tables_dir, level)
    return bias.locations_without_cases(g, c)


def daily_genome_counts(spark: SparkSession, tables_dir: str, level: str = "country") -> DataFrame:
    """Genome rows per code and collection day; repeats count."""
    samples = coded_rows(spark, tables_dir, level)
    return counts.daily_counts(samples)


def densify_genome_counts(spark: SparkSession, tables_dir: str, level: str = "country",
                          out_dir: str | None = None) -> DataFrame:
    """Daily genome counts zero-filled over observed codes x observed days.

    With ``out_dir`` the wide daily matrix is written with the region and country of
    each code's first row.
    """
    samples = coded_rows(spark, tables_dir, level)
    dense = counts.densify_counts(counts.daily_counts(samples))
    if out_dir:
        labels = counts.first_attributes(samples, "code", ["region", "country"])
        wide_in = dense.join(labels, "code", "left").withColumn("day", F.date_format("day", "yyyy-MM-dd"))
        sinks.write_count_matrix(wide_in, ["code", "region", "country"], "day", "genomes",
                                 os.path.join(out_dir, "genome_matrix_days"))
    return dense


def first_attributes(spark: SparkSession, tables_dir: str, level: str = "country",
                     cols=("region", "country")) -> DataFrame:
    """Each code labelled from its lowest-``line_no`` dated row."""
    samples = coded_rows(spark, tables_dir, level)
    return counts.first_attributes(samples, "code", list(cols))


def quotas(spark: SparkSession, tables_dir: str, level: str = "country", baseline: float | None = None,
           unit: str = "week") -> DataFrame:
    """Quota per (code, period) cell of the sequenced share."""
    return sequenced_share(spark, tables_dir, level, unit, baseline).select("code", "period", "quota")


def attach_quota(spark: SparkSession, tables_dir: str, level: str = "country",
                 baseline: float | None = None) -> DataFrame:
    """Quota of every pool cell: 1 for weeks missing from a known code, 0 for unknown codes."""
    from episample.operators.sampling import attach_quota as attach
    g, c = cell_counts(spark, tables_dir, level)
    quota = share_from_counts(g, c, baseline).select("code", "period", "quota")
    return attach(g.select("code", "period"), quota).select("code", "period", "quota", "known")


def state_share_from_feed(spark: SparkSession, tables_dir: str, baseline: float | None = None) -> DataFrame:
    """Sequenced share per state and week with cases from the county feed."""
    from episample.plans.feeds import daily_cases_by_state
    daily = daily_cases_by_state(spark, tables_dir).withColumnRenamed("date", "day")
    c = counts.case_periods(daily, level=None)
    meta = read_table(spark, tables_dir, "genome_meta")
    places = read_table(spark, tables_dir, "places")
    samples = counts.coded_samples(meta.filter(F.col("country") == "Vastoria"), places, level="division")
    return share_from_counts(cut_lineage(counts.period_counts(samples)), cut_lineage(c), baseline)


def country_share_from_feed(spark: SparkSession, tables_dir: str, baseline: float | None = None) -> DataFrame:
    """Sequenced share per country and week with cases from the global feed."""
    from episample.plans.feeds import daily_cases_by_country
    daily = daily_cases_by_country(spark, tables_dir).withColumnRenamed("date", "day")
    return sequenced_share(spark, tables_dir, level="country", baseline=baseline,
                           cases=counts.case_periods(daily, level=None))


def approx_distinct_strains(spark: SparkSession, tables_dir: str, level: str = "country",
                            rsd: float = 0.02) -> DataFrame:
    """Rows and approximate distinct strains (prefix removed) per code and week.

    HyperLogLog++ sketches merge map-side, so a hot cell never gathers its strains in
    one task.
    """
    from episample.functions.text import strip_prefix
    samples = coded_rows(spark, tables_dir, level)
    return (samples.groupBy("code", "period")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.approx_count_distinct(strip_prefix("strain"), rsd).alias("strains")))
