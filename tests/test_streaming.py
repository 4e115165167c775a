"""Streaming jobs equal their batch jobs, and a restart after a stop counts nothing twice."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from episample.functions.dates import epiweek_label
from episample.plans import feeds, merges, share
from episample.sources.tables import read_table
from episample.streaming import jobs


def _land(df, folder, parts, order="line_no"):
    lo, hi = df.agg(F.min(order), F.max(order)).first()
    step = (hi - lo) // parts + 1
    for i in range(parts):
        chunk = df.filter((F.col(order) >= lo + i * step) & (F.col(order) < lo + (i + 1) * step))
        chunk.coalesce(1).write.parquet(os.path.join(folder, f"chunk={i:04d}"))


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_metadata_upsert_restart(spark, odd_tables):
    work = tempfile.mkdtemp(prefix="episample-stream-")
    incoming = read_table(spark, odd_tables, "meta_incoming")
    base = read_table(spark, odd_tables, "genome_meta")
    first, second = os.path.join(work, "a"), os.path.join(work, "b")
    mid = incoming.agg(F.percentile_approx("line_no", 0.5)).first()[0]
    _land(incoming.filter(F.col("line_no") <= mid), first, 2)
    _land(incoming.filter(F.col("line_no") > mid), second, 2)
    src, out, ckpt = os.path.join(work, "src"), os.path.join(work, "out"), os.path.join(work, "ckpt")
    os.symlink(first, src + "1")
    glob = os.path.join(work, "src*", "*")
    jobs.metadata_upsert(spark, glob, base, out, ckpt, incoming.schema)
    os.symlink(second, src + "2")
    jobs.metadata_upsert(spark, glob, base, out, ckpt, incoming.schema)
    jobs.metadata_upsert(spark, glob, base, out, ckpt, incoming.schema)
    got = jobs.read_metadata_upsert(spark, out).select("line_no", "origin", "strain")
    _same(got, merges.merge_metadata(spark, odd_tables).select("line_no", "origin", "strain"))


def test_genome_counts_restart(spark, odd_tables):
    work = tempfile.mkdtemp(prefix="episample-stream-")
    meta = read_table(spark, odd_tables, "genome_meta")
    places = read_table(spark, odd_tables, "places")
    mid = meta.agg(F.percentile_approx("line_no", 0.5)).first()[0]
    _land(meta.filter(F.col("line_no") <= mid), os.path.join(work, "src1"), 2)
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    glob = os.path.join(work, "src*", "*")
    jobs.genome_counts(spark, glob, places, out, ckpt, meta.schema)
    _land(meta.filter(F.col("line_no") > mid), os.path.join(work, "src2"), 3)
    jobs.genome_counts(spark, glob, places, out, ckpt, meta.schema)
    jobs.genome_counts(spark, glob, places, out, ckpt, meta.schema)
    want = (share.daily_genome_counts(spark, odd_tables)
            .groupBy("code", epiweek_label("day").alias("period")).agg(F.sum("genomes").alias("genomes")))
    _same(jobs.read_genome_counts(spark, out).select("code", "period", "genomes"), want)
    invalid = meta.filter(F.col("date").isNull() | ~F.col("date").rlike(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$")
                          | F.try_to_date("date", "yyyy-M-d").isNull()).count()
    assert jobs.read_invalid_dates(spark, out).first()[0] == invalid


def test_state_cases_out_of_order(spark, odd_tables):
    work = tempfile.mkdtemp(prefix="episample-stream-")
    feed = read_table(spark, odd_tables, "case_feed_states")
    places = read_table(spark, odd_tables, "places")
    h = F.pmod(F.xxhash64(*feed.columns), F.lit(3))
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    for i in (2, 0, 1):                            # a run for each part, and one that finds nothing new
        feed.filter(h == i).coalesce(1).write.parquet(os.path.join(work, "src", f"chunk={i}"))
        jobs.state_daily_cases(spark, os.path.join(work, "src", "*"), places, out, ckpt, feed.schema)
    jobs.state_daily_cases(spark, os.path.join(work, "src", "*"), places, out, ckpt, feed.schema)
    _same(jobs.read_state_daily_cases(spark, out).select("code", "state", "date", "new_cases"),
          feeds.daily_cases_by_state(spark, odd_tables))


def test_sequence_merge_stream(spark, odd_tables):
    work = tempfile.mkdtemp(prefix="episample-stream-")
    seqs = read_table(spark, odd_tables, "seq_records")
    incoming, dataset = seqs.filter(F.col("batch") == "incoming"), seqs.filter(F.col("batch") == "dataset")
    mid = incoming.agg(F.percentile_approx("line_no", 0.5)).first()[0]
    out, ckpt, glob = os.path.join(work, "out"), os.path.join(work, "ckpt"), os.path.join(work, "src*", "*")
    _land(incoming.filter(F.col("line_no") <= mid), os.path.join(work, "src1"), 2)
    jobs.sequence_merge(spark, glob, dataset, out, ckpt, incoming.schema)
    _land(incoming.filter(F.col("line_no") > mid), os.path.join(work, "src2"), 2)
    # Later batches know the dataset from their state and read nothing of it.
    jobs.sequence_merge(spark, glob, dataset.limit(0), out, ckpt, incoming.schema)
    jobs.sequence_merge(spark, glob, dataset.limit(0), out, ckpt, incoming.schema)
    found = jobs.read_sequence_merge(spark, out)
    _same(found.select("line_no", "id", "status"), merges.merge_sequences(spark, odd_tables).select("line_no", "id", "status"))
    assert found.count() == incoming.count()


@pytest.mark.parametrize("job, table", [(jobs.genome_counts, "genome_meta"), (jobs.state_daily_cases, "case_feed_states")])
def test_totals_are_gathered_by_a_shuffle(spark, odd_tables, monkeypatch, job, table):
    """Coalescing the totals would run the aggregation of all state partitions in one task."""
    plans, write = [], jobs.write_version

    def watched(df, *where):
        plans.append(df._jdf.queryExecution().toString())
        write(df, *where)

    monkeypatch.setattr(jobs, "write_version", watched)
    work = tempfile.mkdtemp(prefix="episample-stream-")
    rows = read_table(spark, odd_tables, table)
    rows.limit(50).coalesce(1).write.parquet(os.path.join(work, "src", "chunk=0"))
    job(spark, os.path.join(work, "src", "*"), read_table(spark, odd_tables, "places"), os.path.join(work, "out"), os.path.join(work, "ckpt"), rows.schema)
    assert plans and not any("Coalesce 1" in plan for plan in plans)
