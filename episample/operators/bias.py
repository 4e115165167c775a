"""Sampling coverage: shared periods, aligned counts, baseline, proportion, bias and quota."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def shared_periods(genomes: DataFrame, cases: DataFrame) -> DataFrame:
    """Periods present in both the genome counts and the case counts."""
    return genomes.select("period").distinct().intersect(cases.select("period").distinct())


def period_totals(genomes: DataFrame, cases: DataFrame) -> list:
    """Per period (sorted): total genomes and total cases, NULL where an input has no row.

    One small job; the rows are bounded by the calendar (one per week at most), so
    they come to the driver, where the shared periods and the pooled baseline are read
    off them.
    """
    g = genomes.groupBy("period").agg(F.sum("genomes").alias("g"))
    c = cases.groupBy("period").agg(F.sum("cases").alias("c"))
    return g.join(c, "period", "full").orderBy("period").collect()


def shared_period_list(genomes: DataFrame, cases: DataFrame, totals: list | None = None) -> list[str]:
    """Shared periods, sorted."""
    totals = period_totals(genomes, cases) if totals is None else totals
    return [r["period"] for r in totals if r["g"] is not None and r["c"] is not None]


def align_counts(genomes: DataFrame, cases: DataFrame, periods: list[str] | None = None) -> DataFrame:
    """Cells for every sampled code x every shared period; absent counts are 0.

    Codes with cases but no samples do not appear. The shared periods are few (one per
    calendar week at most), so they are passed as a literal array and exploded per code.
    """
    if periods is None:
        periods = shared_period_list(genomes, cases)
    arr = F.array(*[F.lit(p) for p in periods]) if periods else F.array().cast("array<string>")
    grid = genomes.select("code").distinct().select("code", F.explode(arr).alias("period"))
    return (grid.join(genomes, ["code", "period"], "left")
            .join(cases, ["code", "period"], "left")
            .select("code", "period",
                    F.coalesce(F.col("genomes"), F.lit(0)).cast("long").alias("genomes"),
                    F.coalesce(F.col("cases"), F.lit(0)).cast("long").alias("cases")))


def pooled_sums(genomes: DataFrame, cases: DataFrame, totals: list | None = None) -> tuple:
    """Genomes and cases summed over the shared periods (all codes of each), and their ratio."""
    totals = period_totals(genomes, cases) if totals is None else totals
    shared = [r for r in totals if r["g"] is not None and r["c"] is not None]
    gs, cs = sum(int(r["g"]) for r in shared), sum(int(r["c"]) for r in shared)
    return (gs / cs if cs > 0 else None), gs, cs


def pooled_baseline_frame(genomes: DataFrame, cases: DataFrame, totals: list | None = None) -> DataFrame:
    """One row: genomes and cases summed over shared periods (all codes of each) and their ratio."""
    return genomes.sparkSession.createDataFrame(
        [pooled_sums(genomes, cases, totals)], "baseline double, genomes bigint, cases bigint")


def pooled_baseline(genomes: DataFrame, cases: DataFrame, totals: list | None = None) -> float | None:
    """The default baseline as a number (None when no cases fall in shared periods)."""
    return pooled_sums(genomes, cases, totals)[0]


def coverage_measures(aligned: DataFrame, baseline: float | Column) -> DataFrame:
    """Status, proportion, bias and corrected quota per cell.

    ``c2 = max(cases, genomes)``. The quota is ``ceil(c2 * b)`` where cases > 0 and
    ``c2 * b >= 0.9``, else 0, computed in doubles like the published figures.
    """
    if baseline is None:
        b = F.lit(None).cast("double")
    else:
        b = baseline if isinstance(baseline, Column) else F.lit(float(baseline))
    g, c = F.col("genomes"), F.col("cases")
    c2 = F.greatest(c, g).cast("double")
    status = F.when(c <= 0, "no_cases").when(g == 0, "no_samples").otherwise("observed")
    proportion = F.when(c > 0, g.cast("double") / c2)
    x = c2 * b.cast("double")
    quota = F.when((c > 0) & (x >= 0.9), F.ceil(x)).otherwise(F.lit(0)).cast("long")
    return (aligned.withColumn("status", status)
            .withColumn("proportion", proportion)
            .withColumn("bias", F.when(F.col("status") == "observed", F.col("proportion") - b.cast("double")))
            .withColumn("quota", quota))


def cumulative_proportion(aligned: DataFrame) -> DataFrame:
    """Per code: total genomes over total ``c2`` (``max(c, g)`` where c > 0, else c)."""
    c2 = F.when(F.col("cases") > 0, F.greatest("cases", "genomes")).otherwise(F.col("cases"))
    out = aligned.groupBy("code").agg(F.sum("genomes").cast("long").alias("genomes"),
                                      F.sum(c2).cast("long").alias("cases2"))
    return out.withColumn("proportion", F.when(F.col("cases2") > 0,
                                               F.col("genomes").cast("double") / F.col("cases2")))


def locations_without_cases(genomes: DataFrame, cases: DataFrame) -> DataFrame:
    """Sampled codes with no case row at all, with their genome row counts."""
    per_code = genomes.groupBy("code").agg(F.sum("genomes").cast("long").alias("genomes"))
    return per_code.join(cases.select("code").distinct(), "code", "left_anti")
