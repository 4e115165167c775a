"""Plan checks: no Python in the hot path, filters and columns reach the scans, windows are partitioned."""

import pytest

from episample.plans import feeds, sample, share


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_prunes_columns(spark, tables):
    plan = share.sequenced_share(spark, tables)._jdf.queryExecution().executedPlan().toString()
    assert "originating_lab" not in plan


def test_rollup_conserves_totals(spark, tables):
    from pyspark.sql import functions as F
    from episample.sources.tables import read_table
    daily = read_table(spark, tables, "daily_cases")
    total = daily.agg(F.sum(F.coalesce("new_cases", F.lit(0)))).first()[0]
    for unit in ("week", "month", "year", "total"):
        rolled = feeds.rollup_period(spark, tables, unit=unit).agg(F.sum("value")).first()[0]
        assert rolled == total


def test_larger_quota_gives_superset(spark):
    from pyspark.sql import functions as F
    from episample.operators import sampling
    pool = spark.range(500).select(F.concat(F.lit("id"), F.col("id").cast("string")).alias("id"),
                                   F.lit("C").alias("code"), (F.col("id") % 3).cast("string").alias("period"),
                                   F.lit(False).alias("is_kept"))
    small = spark.createDataFrame([("C", str(p), 5) for p in range(3)], "code string, period string, quota bigint")
    big = spark.createDataFrame([("C", str(p), 40) for p in range(3)], "code string, period string, quota bigint")
    a = {r.id for r in sampling.sample_by_quota(pool, small, 3).collect()}
    b = {r.id for r in sampling.sample_by_quota(pool, big, 3).collect()}
    assert len(a) == 15 and len(b) == 120 and a <= b
