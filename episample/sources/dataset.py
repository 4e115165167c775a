"""A dataset of several tables that change together.

A table is a list of Parquet folders. Which folders count is said by the newest entry of the
dataset's manifest, and one entry covers all tables. An update first writes what it adds to new
folders, which nobody reads yet, and then adds one manifest entry, a single small file. If it
breaks off before that, the dataset is as it was and the update can simply be repeated.
One update runs at a time.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from episample.sources import sinks

MANIFEST = "version long, tables map<string, array<string>>"


def current_tables(spark: SparkSession, folder: str) -> tuple[int, dict[str, list[str]]]:
    """The newest version and the folders of each table; version 0 has none."""
    held = sinks.held(lambda: spark.read.schema(MANIFEST).parquet(os.path.join(folder, "manifest")))
    newest = held.agg(F.max_by("tables", "version").alias("tables"), F.max("version").alias("version")).first() if held is not None else None
    return (newest["version"], newest["tables"]) if newest and newest["version"] else (0, {})


def read_dataset(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """A table as of the newest version."""
    paths = current_tables(spark, folder)[1][table]
    return spark.read.schema(spark.read.parquet(paths[0]).schema).parquet(*paths)


def stage(df: DataFrame, folder: str) -> str:
    """Writes rows to a new folder of the dataset and returns it; they count once it is committed."""
    path = os.path.join(folder, "parts", uuid.uuid4().hex)
    df.write.parquet(path)
    return path


def commit(spark: SparkSession, folder: str, added: dict[str, list[str]]) -> int:
    """Adds folders to the tables, all at once, and returns the new version."""
    version, tables = current_tables(spark, folder)
    tables = {name: tables.get(name, []) + added.get(name, []) for name in {*tables, *added}}
    entry = spark.createDataFrame([(version + 1, tables)], MANIFEST).coalesce(1)
    entry.write.mode("append").parquet(os.path.join(folder, "manifest"))
    return version + 1
