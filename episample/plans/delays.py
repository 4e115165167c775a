"""Late submissions: how many genomes of recent weeks are still to come."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from episample.functions.dates import as_date, epiweek_wednesday, full_date
from episample.plans.share import coded_rows
from episample.session import cut_lineage


def completion_factors(cells: DataFrame) -> DataFrame:
    """``delay`` and ``factor``: by what factor the rows known after a week's delay grow in that week.

    ``cells`` counts rows ``n`` by the ``age`` of their collection week and their ``delay``, both in
    weeks. Only weeks old enough to show a delay count for it. Delays without rows have factor 1 and
    are left out.
    """
    known = cells.filter(F.col("delay") <= F.col("age"))
    # A row counts as known before d for every d from its delay + 1 up to its age.
    steps = F.array(F.struct((F.col("delay") + 1).alias("at"), F.col("n").alias("change"), F.lit(0).alias("fresh")),
                    F.struct((F.col("age") + 1).alias("at"), (-F.col("n")).alias("change"), F.lit(0).alias("fresh")),
                    F.struct(F.col("delay").alias("at"), F.lit(0).alias("change"), F.col("n").alias("fresh")))
    by_delay = known.select(F.inline(steps)).groupBy("at").agg(F.sum("change").alias("change"), F.sum("fresh").alias("fresh"))
    # One row per week of delay, so the running sum is small.
    before = by_delay.withColumn("before", F.sum("change").over(Window.orderBy("at")))
    return (before.filter("at > 0 AND fresh > 0 AND before > 0")
            .select(F.col("at").alias("delay"), ((F.col("before") + F.col("fresh")) / F.col("before")).alias("factor")))


def expected_late_genomes(spark: SparkSession, tables_dir: str, as_of: str = "2021-12-31") -> DataFrame:
    """Genomes submitted by ``as_of`` per code and week, and how many are to be expected in the end.

    Late submissions make the latest sequenced shares look too low. Each week's count is multiplied
    by the factors by which older weeks grew at the delays that it has yet to reach. ``late`` counts
    the rows that did come later; it never influences ``expected`` and serves to test it.
    """
    week = epiweek_wednesday("day")
    # The last week that ended by then is that of the day a week after its Sunday, less one week.
    last = F.date_sub(epiweek_wednesday(F.date_add(as_date(as_of), 1)), 7)
    rows = coded_rows(spark, tables_dir).withColumn("sent", full_date("date_submitted")).filter(F.col("sent").isNotNull())
    cells = cut_lineage(
        rows.select("code", "period", F.floor(F.datediff(last, week) / 7).alias("age"),
                    F.greatest(F.lit(0), F.floor(F.datediff(epiweek_wednesday("sent"), week) / 7)).alias("delay"))
        .filter("age >= 0").groupBy("code", "period", "age", "delay").agg(F.count("*").alias("n")))
    factors = completion_factors(cells.groupBy("age", "delay").agg(F.sum("n").alias("n")))
    listed = factors.agg(F.array_sort(F.collect_list(F.struct("delay", "factor")))).scalar()
    grown = F.aggregate(F.filter("factors", lambda f: f["delay"] > F.col("age")), F.lit(1.0), lambda all_, f: all_ * f["factor"])
    on_time = F.col("delay") <= F.col("age")
    return (cells.groupBy("code", "period", "age")
            .agg(F.sum(F.when(on_time, F.col("n")).otherwise(0)).alias("submitted"), F.sum(F.when(on_time, 0).otherwise(F.col("n"))).alias("late"))
            .withColumn("factors", listed).select("code", "period", "submitted", (F.col("submitted") * grown).alias("expected"), "late"))
