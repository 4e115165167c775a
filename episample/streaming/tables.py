"""Versioned target tables for micro-batch upserts.

Each micro-batch writes a complete new version of the target as partition
``v=<batch id>``. A version is built from the latest version before it, so replaying a
batch after a failure rewrites the same version with the same rows: upserts are
idempotent and a restart never counts a batch twice. The committer publishes a version
only when its write succeeds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def read_latest(spark: SparkSession, path: str, before: int | None = None,
                schema: str | None = None) -> DataFrame | None:
    """The newest version (optionally older than ``before``), or None when there is none."""
    try:
        versions = spark.read.parquet(path)
    except AnalysisException:
        return None
    if before is not None:
        versions = versions.filter(F.col("v") < before)
    latest = versions.agg(F.max("v")).first()[0]
    if latest is None:
        return None
    return versions.filter(F.col("v") == latest).drop("v")


def write_version(df: DataFrame, path: str, version: int) -> None:
    """Write ``df`` as version ``version`` (replacing a half-done attempt of it)."""
    df.write.mode("overwrite").parquet(f"{path}/v={version}")
