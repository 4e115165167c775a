"""Merging new metadata and sequences into existing datasets, with sequence screens."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from episample.functions.text import normalize_id
from episample.operators import genomes, merge
from episample.operators.filters import sequence_quality as quality
from episample.plans.sample import passing_sequence_ids
from episample.session import cut_lineage
from episample.sources import sinks
from episample.sources.tables import read_table, scan_fasta


def merge_metadata(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Existing metadata plus incoming rows with new strains; existing rows win.

    With ``out_dir`` the merged table is written and the existing and added row
    counts are written beside it.
    """
    out = merge.merge_metadata(read_table(spark, tables_dir, "genome_meta"),
                               read_table(spark, tables_dir, "meta_incoming"))
    if out_dir:
        sinks.write_table(out.drop("origin"), os.path.join(out_dir, "metadata"))
        sinks.write_table(out.groupBy("origin").agg(F.count(F.lit(1)).alias("rows")),
                          os.path.join(out_dir, "merge_counts"))
    return out.select("line_no", "origin", "strain", "date", "country")


def merge_sequences(spark: SparkSession, tables_dir: str, ref_len: int = 2940, max_missing: float = 30,
                    out_dir: str | None = None) -> DataFrame:
    """Status of each incoming sequence against the dataset batch.

    With ``out_dir`` the new sequences are appended to the dataset FASTA folder and the
    per-status counts written. Headers that the folder holds already are not written again.
    """
    seqs = read_table(spark, tables_dir, "seq_records")
    dataset = seqs.filter(F.col("batch") == "dataset")
    classified = merge.classify_sequences(dataset, seqs.filter(F.col("batch") == "incoming"),
                                          ref_len, max_missing)
    if out_dir:
        path = os.path.join(out_dir, "dataset_fasta")
        new = classified.filter(F.col("status") == "new")
        held = sinks.held(lambda: scan_fasta(spark, path))
        if held is not None:
            new = new.join(cut_lineage(held.select("header").distinct()), "header", "left_anti")
        sinks.write_fasta(new, path, mode="append")
        sinks.write_table(merge.status_counts(classified, dataset), os.path.join(out_dir, "merge_summary"))
    return classified.select("line_no", "id", "status", "called")


def merge_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts per merge status (zeros included) and the existing dataset size."""
    seqs = read_table(spark, tables_dir, "seq_records")
    dataset = seqs.filter(F.col("batch") == "dataset")
    classified = merge.classify_sequences(dataset, seqs.filter(F.col("batch") == "incoming"))
    return merge.status_counts(classified, dataset)


def duplicate_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated passing sequences (both batches) after the first of their id."""
    return merge.duplicate_sequences(read_table(spark, tables_dir, "seq_records"))


def sequence_quality(spark: SparkSession, tables_dir: str, ref_len: int = 2940, max_missing: float = 30,
                     strict: bool = False) -> DataFrame:
    """Length, called bases and pass flag of every sequence."""
    return quality(read_table(spark, tables_dir, "seq_records"), ref_len=ref_len, max_missing=max_missing,
                   strict=strict).select("line_no", "length", "called", "passes")


def sequence_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length, called bases and percentage missing of every sequence."""
    q = quality(read_table(spark, tables_dir, "seq_records"))
    pct = F.when(F.col("length") > 0, F.lit(100.0) * (F.col("length") - F.col("called")) / F.col("length"))
    return q.select("line_no", "length", "called", pct.alias("missing_pct"))


def normalize_ids(spark: SparkSession, tables_dir: str, prefix: bool = True, cut: bool = True,
                  squeeze: bool = True) -> DataFrame:
    """Sequence headers as strain ids."""
    return read_table(spark, tables_dir, "seq_records").select(
        "line_no", normalize_id("header", prefix, cut, squeeze).alias("id"))


def require_sequence(spark: SparkSession, tables_dir: str, ref_len: int = 2940,
                     max_missing: float = 30) -> DataFrame:
    """Metadata rows whose strain has a passing dataset sequence (strict screen)."""
    ok = passing_sequence_ids(read_table(spark, tables_dir, "seq_records"), ref_len, max_missing, strict=True)
    meta = read_table(spark, tables_dir, "genome_meta")
    return meta.join(ok, F.col("strain") == F.col("seq_id"), "left_semi").select("line_no", "strain")


def first_sequences(seqs: DataFrame, ref_len: int = 2940, max_missing: float = 30) -> DataFrame:
    """The first passing sequence of every id."""
    seqs = merge.with_sequence_ids(seqs, ref_len, max_missing).filter("passes")
    return (seqs.groupBy("id").agg(F.min(F.struct("line_no", "batch", "sequence")).alias("first"))
            .select("id", "first.batch", "first.sequence"))


def near_identical_genomes(spark: SparkSession, tables_dir: str, max_differences: int = 1) -> DataFrame:
    """Groups of sequences that differ at almost no site, so that a sample can avoid copies of one outbreak."""
    return genomes.near_identical(first_sequences(read_table(spark, tables_dir, "seq_records")), max_differences)


def closest_context_genomes(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` existing genomes closest to each newly arrived one, as context for a study of an outbreak.

    New are the incoming sequences that ``merge_sequences`` would add. See ``genomes.closest``.
    """
    seqs = read_table(spark, tables_dir, "seq_records")
    dataset = seqs.filter(F.col("batch") == "dataset")
    new = merge.classify_sequences(dataset, seqs.filter(F.col("batch") == "incoming")).filter("status = 'new'")
    return genomes.closest(new, first_sequences(dataset), k)


def metadata_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What re-sent metadata would change in existing records, one row per strain and differing field.

    The merge keeps existing rows, so corrections in a new delivery are lost unless someone looks
    at them. See ``merge.field_changes``.
    """
    return merge.field_changes(read_table(spark, tables_dir, "genome_meta"), read_table(spark, tables_dir, "meta_incoming"))
