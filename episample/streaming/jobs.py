"""Streaming versions of the counting, merging and case-feed jobs.

Each job reads Parquet files of new rows as they land (``readStream``), processes them
in micro-batches and keeps its results in versioned tables. Source offsets and state
live in the checkpoint folder, so a stopped job resumes where it committed. Run with
``available_now=True`` to drain what has landed and stop, or with a processing-time
trigger to keep running.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from episample.functions.dates import full_date
from episample.operators import counts, merge
from episample.plans.feeds import county_states, state_series, state_totals
from episample.streaming.tables import read_latest, write_version


def _source(spark: SparkSession, source_dir: str, schema, files_per_trigger: int) -> DataFrame:
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
            .parquet(source_dir))


def _run(writer, available_now: bool, interval: str) -> StreamingQuery:
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    q = writer.start()
    if available_now:
        q.awaitTermination()
    return q


def genome_counts(spark: SparkSession, source_dir: str, places: DataFrame, out_dir: str, checkpoint: str,
                  schema, level: str = "country", files_per_trigger: int = 1, available_now: bool = True,
                  interval: str = "1 minute") -> StreamingQuery:
    """Genome rows per (code, week) kept up to date as metadata files land.

    The running counts are a stateful streaming aggregation: Spark's state store holds
    one total per cell and commits it with the source offsets, so a restart resumes
    without counting a file twice. No watermark is set on purpose: a row collected long
    ago still updates its week whenever it arrives, and the state is bounded by
    codes x weeks, not by the rows read. Because the totals are that small, each batch
    writes all of them (``complete`` mode) as its version of ``out_dir/counts``; a
    replayed batch rewrites the same version. Rows without a valid full date form one
    more state key, whose running total is the side table ``out_dir/invalid_dates``.
    """
    counts_path = os.path.join(out_dir, "counts")
    invalid_path = os.path.join(out_dir, "invalid_dates")
    stream = _source(spark, source_dir, schema, files_per_trigger)
    coded = counts.coded_samples(stream, places, level=level, keep_undated=True)
    invalid = F.col("day").isNull()
    totals = (coded.groupBy(invalid.alias("invalid_date"),
                            F.when(~invalid, F.col("code")).alias("code"),
                            F.when(~invalid, F.col("period")).alias("period"))
              .agg(F.count(F.lit(1)).alias("genomes")))

    def per_batch(current: DataFrame, batch_id: int) -> None:
        # One small file per version: the totals are bounded by codes x weeks. They are gathered by a
        # shuffle, as coalesce() would run the aggregation of all state partitions in one task.
        current = current.repartition(1).persist()
        write_version(current.filter(~F.col("invalid_date")).select("code", "period", "genomes"),
                      counts_path, batch_id)
        write_version(current.filter(F.col("invalid_date")).select(F.col("genomes").alias("rows")),
                      invalid_path, batch_id)
        current.unpersist()

    return _run(totals.writeStream.outputMode("complete").foreachBatch(per_batch)
                .option("checkpointLocation", checkpoint), available_now, interval)


def read_genome_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current counts of a genome-count stream."""
    return read_latest(spark, os.path.join(out_dir, "counts"))


def read_invalid_dates(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rows without a valid full date read so far."""
    latest = read_latest(spark, os.path.join(out_dir, "invalid_dates"))
    return latest.agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("rows"))


def metadata_upsert(spark: SparkSession, source_dir: str, base: DataFrame, out_dir: str, checkpoint: str,
                    schema, key: str = "strain", files_per_trigger: int = 1, available_now: bool = True,
                    interval: str = "1 minute") -> StreamingQuery:
    """Incoming metadata appended to a table that starts as ``base``; existing keys win.

    The target's first part is ``base`` itself (written once); each batch appends the
    rows whose key is absent from ``base`` through the exactly-once file sink, so a
    restart adds no row twice. Repeated new keys all enter, as in the batch merge. The
    distinct base keys are also written once, so a micro-batch is checked against that
    narrow table instead of scanning and de-duplicating the base again.
    """
    base_path = os.path.join(out_dir, "base")
    keys_path = os.path.join(out_dir, "base_keys")
    if read_latest(spark, base_path) is None:
        write_version(base.withColumn("origin", F.lit("old")), base_path, 0)
    if read_latest(spark, keys_path) is None:
        write_version(base.select(F.col(key).alias("_k")).distinct(), keys_path, 0)
    known = read_latest(spark, keys_path)
    stream = _source(spark, source_dir, schema, files_per_trigger)
    added = (stream.join(known, F.col(key).eqNullSafe(F.col("_k")), "left_anti")
             .select(*base.columns).withColumn("origin", F.lit("new")))
    return _run(added.writeStream.format("parquet").option("path", os.path.join(out_dir, "added"))
                .option("checkpointLocation", checkpoint).outputMode("append"), available_now, interval)


def read_metadata_upsert(spark: SparkSession, out_dir: str) -> DataFrame:
    """The merged table: base rows followed by every appended row."""
    base = read_latest(spark, os.path.join(out_dir, "base"))
    added = spark.read.schema(base.schema).parquet(os.path.join(out_dir, "added"))
    return base.unionByName(added)


def state_daily_cases(spark: SparkSession, source_dir: str, places: DataFrame, out_dir: str, checkpoint: str,
                      schema, files_per_trigger: int = 1, available_now: bool = True,
                      interval: str = "1 minute") -> StreamingQuery:
    """Daily new cases per state from county rows arriving in any order.

    The state store remembers which county days were counted, so copies count once, and holds
    one total per state and day. A batch reads and changes only the entries of its own rows. The
    totals are few (states x days) and written as that batch's version, with the differences
    between days worked out anew, so revisions and late days change later days' values.
    """
    daily_path = os.path.join(out_dir, "daily")
    stream = _source(spark, source_dir, schema, files_per_trigger).dropDuplicates(["uid", "report_date"])

    def per_batch(totals: DataFrame, batch_id: int) -> None:
        # A shuffle gathers the totals; coalesce() would run the aggregation of all state partitions in one task.
        write_version(state_series(totals.repartition(1)), daily_path, batch_id)

    return _run(state_totals(county_states(stream, places)).writeStream.outputMode("complete").foreachBatch(per_batch)
                .option("checkpointLocation", checkpoint), available_now, interval)


def read_state_daily_cases(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current daily series of a state-cases stream."""
    return read_latest(spark, os.path.join(out_dir, "daily"))


def _first_of_id(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Statuses of one id's passing rows; its state says whether the dataset or an earlier row had it."""
    rows = pd.concat(frames).sort_values(["is_dataset", "line_no"], ascending=[False, True])
    held = state.get[0] if state.exists else None
    if rows["is_dataset"].any():
        held = "known"
    new = rows[~rows["is_dataset"]]
    if held != "known":
        first = held is None
        new = new.assign(status=["new" if first and i == 0 else "duplicate" for i in range(len(new))])
        held = "seen"
    else:
        new = new.assign(status="known")
    state.update((held,))
    yield new[["line_no", "header", "sequence", "id", "called", "status"]]


def sequence_merge(spark: SparkSession, source_dir: str, dataset: DataFrame, out_dir: str, checkpoint: str,
                   schema, ref_len: int = 2940, max_missing: float = 30, files_per_trigger: int = 1,
                   available_now: bool = True, interval: str = "1 minute") -> StreamingQuery:
    """Classify incoming sequences against the dataset and everything merged before.

    Files must land in line order. The state store holds one entry per id seen so far. The
    dataset's ids enter it with the first batch, from a narrow table written once, so no batch
    reads the dataset or earlier statuses. Statuses go through the exactly-once file sink:
    a restart appends nothing twice.
    """
    known_path = os.path.join(out_dir, "known_ids")
    if read_latest(spark, known_path) is None:
        write_version(merge.with_sequence_ids(dataset, ref_len, max_missing).filter("passes").select("id").distinct(), known_path, 0)
    known = spark.readStream.schema("id string").parquet(os.path.join(known_path, "v=0"))
    columns = ["line_no", "header", "sequence", "id", "called"]
    incoming = merge.with_sequence_ids(_source(spark, source_dir, schema, files_per_trigger), ref_len, max_missing)
    nothing = [F.lit(None).cast(t).alias(c) for c, t in (("line_no", "long"), ("header", "string"), ("sequence", "string"))]
    passing = (incoming.filter("passes").select(*columns, F.lit(False).alias("is_dataset"))
               .union(known.select(*nothing, "id", F.lit(None).cast("long").alias("called"), F.lit(True).alias("is_dataset"))))
    judged = passing.groupBy("id").applyInPandasWithState(
        _first_of_id, "line_no long, header string, sequence string, id string, called long, status string", "held string",
        "append", GroupStateTimeout.NoTimeout)
    partial = incoming.filter("not passes").select(*columns, F.lit("partial").alias("status"))
    return _run(judged.union(partial).writeStream.format("parquet").option("path", os.path.join(out_dir, "status"))
                .option("checkpointLocation", checkpoint).outputMode("append"), available_now, interval)


def read_sequence_merge(spark: SparkSession, out_dir: str) -> DataFrame:
    """Statuses of every incoming sequence over all batches."""
    return spark.read.parquet(os.path.join(out_dir, "status"))
