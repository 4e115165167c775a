"""Case-weighted sample: draw genomes per place and week in proportion to reported cases.

Quotas come from the sequenced share over all of ``genome_meta``; the pool is what
passes the row rules, the date window, the remove list and (optionally) the sequence
screen. Kept ids are always selected and use up their cell's quota.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from episample.functions.dates import full_date, period_label
from episample.functions.text import called_bases, min_called
from episample.operators import sampling
from episample.operators.dims import collect_rules
from episample.operators.filters import date_window, filter_by_rules
from episample.operators.geo import assign_geo_code, impute_exposure
from episample.plans import share
from episample.session import cut_lineage
from episample.sources import sinks
from episample.sources.tables import id_list, read_table

# The default workload: weekly cells by country of exposure, baseline 0.001, seed 2007,
# samples collected after 2020-03-01 and up to 2021-12-31.
DEFAULTS = dict(level="country", baseline=0.001, seed=2007, start="2020-03-01", end="2021-12-31",
                id_col="gisaid_epi_isl", date_col="date")


@dataclass
class CaseWeightedSample:
    """The selection and the tables its reports are made from."""

    selected: DataFrame   # id, code, period, is_kept (one row per id)
    pool: DataFrame       # one row per id: id, line_no, strain, code, period, is_kept, lineage
    quotas: DataFrame     # code, period, quota
    baseline: float
    seed: int
    id_col: str = "gisaid_epi_isl"
    ref_len: int = 2940
    max_missing: float = 30


def passing_sequence_ids(seqs: DataFrame, ref_len: int = 2940, max_missing: float = 30,
                         strict: bool = True, batch: str | None = "dataset") -> DataFrame:
    """Distinct ids (header cut at the first '|') of sequences with enough called bases."""
    floor = min_called(ref_len, max_missing)
    if batch is not None and "batch" in seqs.columns:
        seqs = seqs.filter(F.col("batch") == batch)
    called = called_bases("sequence")
    ok = (called > floor) if strict else (called >= floor)
    return seqs.filter(ok).select(F.substring_index("header", "|", 1).alias("seq_id")).distinct()


def has_id(id_col: str) -> Column:
    """Whether a row has an id: neither null, blank nor '?'."""
    return F.col(id_col).isNotNull() & (F.trim(F.col(id_col)) != "") & (F.col(id_col) != "?")


def check_columns(meta: DataFrame, cols) -> None:
    """Fail if the metadata lacks a column."""
    missing = [c for c in cols if c not in meta.columns]
    if missing:
        raise ValueError(f"metadata lacks required column(s): {', '.join(missing)}")


def eligible_pool(spark: SparkSession, tables_dir: str, meta: DataFrame | None = None, level: str = DEFAULTS["level"],
                  start=DEFAULTS["start"], end=DEFAULTS["end"], id_col: str = DEFAULTS["id_col"],
                  date_col: str = DEFAULTS["date_col"], use_sequences: bool = False, ref_len: int = 2940,
                  max_missing: float = 30, unit: str = "week") -> DataFrame:
    """What may be drawn, one row per id: id, line_no, strain, code, period, is_kept and lineage.

    ``meta`` stands for the table ``genome_meta``. The pool is written once to the checkpoint
    folder, as draws read it several times.
    """
    meta = read_table(spark, tables_dir, "genome_meta") if meta is None else meta
    check_columns(meta, [id_col, date_col, level, f"{level}_exposure"])
    lists = read_table(spark, tables_dir, "id_lists")
    pool = filter_by_rules(meta, collect_rules(read_table(spark, tables_dir, "row_filters")))
    pool = pool.withColumn("_day", full_date(date_col)).filter(F.col("_day").isNotNull())
    pool = date_window(pool, "_day", start, end, include_start=False)
    pool = pool.join(id_list(lists, "remove").withColumnRenamed("id", id_col), id_col, "left_anti")
    if use_sequences:
        ok = passing_sequence_ids(read_table(spark, tables_dir, "seq_records"), ref_len, max_missing)
        pool = pool.join(ok, F.col("strain") == F.col("seq_id"), "left_semi")
    pool = pool.filter(has_id(id_col))
    # One row per id, its lowest line_no; min over a struct aggregates map-side, so a
    # heavily repeated id is never gathered in one task.
    geo_cols = [c for c in ("region", "country", "division", "region_exposure", "country_exposure",
                            "division_exposure") if c in pool.columns]
    # Only the lineage report needs a lineage.
    lineage = F.col("pango_lineage") if "pango_lineage" in pool.columns else F.lit(None).cast("string").alias("pango_lineage")
    first = F.min(F.struct("line_no", F.col("strain").alias("strain"), "_day", lineage, *geo_cols)).alias("_f")
    pool = (pool.groupBy(id_col).agg(first)
            .select(F.col(id_col).alias("id"), "_f.*"))
    pool = impute_exposure(pool)
    pool = assign_geo_code(pool, read_table(spark, tables_dir, "places"), level=level)
    pool = pool.withColumn("period", period_label(F.col("_day"), unit))
    keep = id_list(lists, "keep").select(F.col("id").alias("_keep"), F.lit(True).alias("_k"))
    return cut_lineage(pool.join(keep, F.col("id") == F.col("_keep"), "left")
                       .withColumn("is_kept", F.coalesce(F.col("_k"), F.lit(False)))
                       .select("id", "line_no", "strain", "code", "period", "is_kept", lineage_label("pango_lineage")))


def build_sample(spark: SparkSession, tables_dir: str, level: str = DEFAULTS["level"],
                 baseline: float | None = DEFAULTS["baseline"], seed: int = DEFAULTS["seed"],
                 start=DEFAULTS["start"], end=DEFAULTS["end"], id_col: str = DEFAULTS["id_col"],
                 date_col: str = DEFAULTS["date_col"], use_sequences: bool = False,
                 ref_len: int = 2940, max_missing: float = 30, unit: str = "week",
                 input_partitions: int | None = None) -> CaseWeightedSample:
    """Draw the case-weighted sample.

    ``input_partitions`` deals the metadata rows round-robin into that many partitions
    before anything else, to show that the draw does not depend on the partitioning.
    """
    meta = read_table(spark, tables_dir, "genome_meta")
    if input_partitions:
        meta = meta.repartition(input_partitions)
    check_columns(meta, [id_col, date_col, level, f"{level}_exposure"])
    shared = share.sequenced_share(spark, tables_dir, level=level, unit=unit, baseline=baseline)
    quotas = shared.select("code", "period", "quota")
    if baseline is None:
        baseline = share.default_baseline(spark, tables_dir, level=level, unit=unit)
    pool = eligible_pool(spark, tables_dir, meta, level, start, end, id_col, date_col, use_sequences, ref_len, max_missing, unit)
    selected = sampling.sample_by_quota(pool, quotas, seed, id_col="id")
    return CaseWeightedSample(selected.select("id", "code", "period", "is_kept"), pool, quotas,
                              baseline, seed, id_col, ref_len, max_missing)


def case_weighted_sample(spark: SparkSession, tables_dir: str, use_sequences: bool = True,
                         out_dir: str | None = None, **params) -> DataFrame:
    """Selected ids with their code, week and kept flag.

    With ``out_dir`` the run writes the selected metadata (TSV with header), the id
    list, the per-cell report, the exclusion audit and the per-code report with the
    seed and baseline.
    """
    s = build_sample(spark, tables_dir, use_sequences=use_sequences, **params)
    if out_dir:
        write_reports(spark, tables_dir, s, out_dir, use_sequences=use_sequences)
    return s.selected


def write_reports(spark: SparkSession, tables_dir: str, s: CaseWeightedSample, out_dir: str,
                  use_sequences: bool = False) -> None:
    """Write the outputs of a case-weighted sample into ``out_dir``."""
    sinks.write_table(sinks.order_selection(selected_metadata(spark, tables_dir, s), ["code"], s.id_col),
                      os.path.join(out_dir, "selected_metadata"))
    sinks.write_id_list(s.selected.select("id").distinct(), "id", os.path.join(out_dir, "selected_ids"))
    sinks.write_table(cell_report_of(s), os.path.join(out_dir, "cell_report"))
    sinks.write_table(exclusion_audit_of(spark, tables_dir, use_sequences, s.id_col, s.ref_len, s.max_missing),
                      os.path.join(out_dir, "exclusion_audit"))
    sinks.write_table(location_report_of(s), os.path.join(out_dir, "location_report"))


def selected_metadata(spark: SparkSession, tables_dir: str, s: CaseWeightedSample) -> DataFrame:
    """Every metadata row of a selected id (repeats included), with code and period."""
    meta = read_table(spark, tables_dir, "genome_meta")
    sel = s.selected.select(F.col("id").alias(s.id_col), "code", "period")
    return meta.join(sel, s.id_col, "inner")


def cell_report_of(s: CaseWeightedSample) -> DataFrame:
    """Requested and sampled counts over every pool code x every pool week.

    Requested is the cell's quota, or the sampled count where the cell has no quota.
    """
    weeks = [r[0] for r in s.pool.select("period").distinct().orderBy("period").collect()]
    arr = F.array(*[F.lit(w) for w in weeks]) if weeks else F.array().cast("array<string>")
    grid = s.pool.select("code").distinct().select("code", F.explode(arr).alias("period"))
    sampled = s.selected.groupBy("code", "period").agg(F.count(F.lit(1)).alias("sampled"))
    out = (grid.join(sampled, ["code", "period"], "left")
           .join(s.quotas, ["code", "period"], "left")
           .withColumn("sampled", F.coalesce(F.col("sampled"), F.lit(0)).cast("long")))
    return out.select("code", "period", F.coalesce(F.col("quota"), F.col("sampled")).cast("long").alias("requested"),
                      "sampled")


def location_report_of(s: CaseWeightedSample) -> DataFrame:
    """Selected count per code, and a total row (code NULL) with the number of codes."""
    out = (s.selected.rollup("code")
           .agg(F.count(F.lit(1)).alias("selected"), F.count_distinct("code").alias("places_count"),
                F.grouping("code").alias("_total")))
    # rollup marks its total row with grouping(); a real blank code stays a code row.
    return out.select("code", F.col("selected").cast("long"), F.col("places_count").cast("long"),
                      F.lit(int(s.seed)).cast("long").alias("seed"),
                      F.lit(s.baseline).cast("double").alias("baseline"))


def exclusion_audit_of(spark: SparkSession, tables_dir: str, use_sequences: bool = True,
                       id_col: str = "gisaid_epi_isl", ref_len: int = 2940, max_missing: float = 30) -> DataFrame:
    """Ids removed from or forced into the sample, with the reason."""
    meta = read_table(spark, tables_dir, "genome_meta")
    lists = read_table(spark, tables_dir, "id_lists")
    rows = meta.filter(has_id(id_col)).select(F.col(id_col).alias("id"), "strain")
    sequenced = F.lit(True)
    if use_sequences:
        ok = passing_sequence_ids(read_table(spark, tables_dir, "seq_records"), ref_len, max_missing)
        rows, sequenced = rows.join(ok, F.col("strain") == F.col("seq_id"), "left"), F.col("seq_id").isNotNull()
    # All that is known of an id meets in one aggregation, which holds a few flags per id.
    yes, no = F.lit(True), F.lit(False)
    marks = (rows.select("id", yes.alias("present"), sequenced.alias("sequenced"), no.alias("removed"), no.alias("kept"))
             .union(id_list(lists, "remove").select("id", no, no, yes, no))
             .union(id_list(lists, "keep").select("id", no, no, no, yes)))
    flags = marks.groupBy("id").agg(*[F.bool_or(c).alias(c) for c in ("present", "sequenced", "removed", "kept")])
    present, kept = F.col("present"), F.col("kept")
    reasons = F.array(F.when(present & F.col("removed"), "remove_list"), F.when(kept & ~present, "keep_not_found"),
                      F.when(kept & present, "forced_in"), F.when(present & ~F.col("sequenced"), "no_sequence"))
    return flags.select("id", F.explode(F.array_compact(reasons)).alias("reason"))


# Lineage values that mean the sample was not assigned one.
UNASSIGNED_LINEAGES = ("", "None")


def lineage_label(col: str) -> Column:
    """The lineage, or 'unassigned' where it is missing, blank or 'None'."""
    c = F.trim(F.col(col))
    return F.when(c.isNull() | c.isin(*UNASSIGNED_LINEAGES), F.lit("unassigned")).otherwise(c).alias("lineage")


def lineage_share_of(s: CaseWeightedSample) -> DataFrame:
    """Per code and lineage: rows and share in the eligible pool and in the selection.

    Both sides are counted per (code, lineage) before they meet, and the shares divide
    by per-code totals over those small count tables, so no row data is joined.
    """
    pool = s.pool.groupBy("code", "lineage").agg(F.count(F.lit(1)).alias("pool_rows"))
    chosen = (s.selected.select("id").join(s.pool.select("id", "code", "lineage"), "id")
              .groupBy("code", "lineage").agg(F.count(F.lit(1)).alias("sample_rows")))
    per_code = Window.partitionBy("code")
    out = pool.join(chosen, ["code", "lineage"], "left").withColumn(
        "sample_rows", F.coalesce(F.col("sample_rows"), F.lit(0)).cast("long"))
    pool_total = F.sum("pool_rows").over(per_code)
    sample_total = F.sum("sample_rows").over(per_code)
    return out.select("code", "lineage", F.col("pool_rows").cast("long"),
                      (F.col("pool_rows") / pool_total).alias("pool_share"), "sample_rows",
                      F.when(sample_total > 0, F.col("sample_rows") / sample_total).alias("sample_share"))


def sample_lineage_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the default case-weighted sample keeps each code's lineage mix.

    One row per code and lineage of the eligible pool: its rows and share of the code's
    pool, and its rows and share of the code's selection (NULL share where a code had
    nothing selected).
    """
    return lineage_share_of(build_sample(spark, tables_dir))


def cell_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested and sampled counts per code and week of a default case-weighted sample."""
    return cell_report_of(build_sample(spark, tables_dir))


def location_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Selected genomes per code with a grand total, seed and baseline."""
    return location_report_of(build_sample(spark, tables_dir))


def distinct_ids(spark: SparkSession, tables_dir: str, id_col: str = "gisaid_epi_isl") -> DataFrame:
    """Exported ids without repeats, each with the strain of its lowest-line_no metadata row."""
    s = build_sample(spark, tables_dir)
    ids = s.selected.select("id").filter(F.col("id").isNotNull()).distinct()
    meta = read_table(spark, tables_dir, "genome_meta").select(F.col(id_col).alias("id"), "line_no", "strain")
    first = (meta.join(ids, "id", "left_semi").groupBy("id")
             .agg(F.min(F.struct("line_no", "strain")).alias("_f")))
    return ids.join(first, "id", "left").select("id", F.col("_f.strain").alias("strain"))


def exclusion_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Removed and forced-in ids of a case-weighted sample that screens sequences."""
    return exclusion_audit_of(spark, tables_dir, use_sequences=True)


def select_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metadata rows of the selected genomes (repeats included) with code and period."""
    rows = selected_metadata(spark, tables_dir, build_sample(spark, tables_dir))
    return rows.select("line_no", "gisaid_epi_isl", "code", "period")


def flag_kept(spark: SparkSession, tables_dir: str, id_col: str = "gisaid_epi_isl") -> DataFrame:
    """Every metadata row with ``is_kept`` telling whether its id is on the keep list."""
    meta = read_table(spark, tables_dir, "genome_meta")
    keep = id_list(read_table(spark, tables_dir, "id_lists"), "keep").select(
        F.col("id").alias("_keep"), F.lit(True).alias("_k"))
    return (meta.join(keep, F.col(id_col) == F.col("_keep"), "left")
            .select("line_no", F.coalesce(F.col("_k"), F.lit(False)).alias("is_kept")))


def sample_by_quota(spark: SparkSession, tables_dir: str, seed: int = DEFAULTS["seed"],
                    level: str = "country", baseline: float | None = None) -> DataFrame:
    """Seeded draw of ``min(rows, quota)`` strains per code and week, without rules or lists.

    The pool is every dated, coded row, one per strain (lowest ``line_no``).
    """
    from episample.operators.counts import coded_samples
    meta = read_table(spark, tables_dir, "genome_meta")
    places = read_table(spark, tables_dir, "places")
    quotas = share.quotas(spark, tables_dir, level=level, baseline=baseline)
    samples = coded_samples(meta, places, level=level)
    pool = cut_lineage(samples.groupBy("strain").agg(F.min(F.struct("line_no", "code", "period")).alias("_f"))
                       .select("strain", "_f.code", "_f.period"))
    return sampling.sample_by_quota(pool, quotas, seed, id_col="strain", kept_col=None).select(
        "strain", "code", "period")


def export_selected_fasta(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                          mode: str = "overwrite") -> DataFrame:
    """FASTA lines of the dataset sequences of the selected strains.

    Each dataset sequence whose header, cut at '|', equals a selected strain gives a
    ``>header`` line and its unwrapped sequence. With ``out_dir`` the FASTA text is
    written (``mode='append'`` adds to an existing folder).
    """
    s = build_sample(spark, tables_dir, use_sequences=True)
    strains = s.selected.join(s.pool.select("id", "strain"), "id").select("strain").distinct()
    seqs = read_table(spark, tables_dir, "seq_records").filter(F.col("batch") == "dataset")
    chosen = seqs.join(strains, F.substring_index(F.col("header"), "|", 1) == F.col("strain"), "left_semi")
    if out_dir:
        sinks.write_fasta(chosen, os.path.join(out_dir, "selected_sequences"), mode=mode)
    return sinks.fasta_lines(chosen)


def sample_repeatability_audit(spark: SparkSession, tables_dir: str, seed: int = DEFAULTS["seed"],
                               other_seed: int | None = None) -> DataFrame:
    """Compare case-weighted samples across a rerun, a repartitioned input and another seed.

    One row per check with the sizes of both samples, the ids they share, and whether
    they are identical. A rerun and a repartitioned run must be identical; another
    seed should differ wherever a cell draws fewer rows than it has.
    """
    other_seed = other_seed if other_seed is not None else seed + 1
    base = build_sample(spark, tables_dir, seed=seed).selected.select("id")
    rerun = build_sample(spark, tables_dir, seed=seed).selected.select("id")
    shuffled = build_sample(spark, tables_dir, seed=seed, input_partitions=7).selected.select("id")
    other = build_sample(spark, tables_dir, seed=other_seed).selected.select("id")

    def compare(name, right, right_seed):
        a = base.withColumn("_a", F.lit(1))
        b = right.withColumn("_b", F.lit(1))
        j = a.join(b, "id", "full")
        return j.agg(F.count("_a").alias("left_rows"), F.count("_b").alias("right_rows"),
                     F.count_if(F.col("_a").isNotNull() & F.col("_b").isNotNull()).alias("shared")).select(
            F.lit(name).alias("check"), F.lit(seed).cast("long").alias("seed"),
            F.lit(right_seed).cast("long").alias("other_seed"), "left_rows", "right_rows", "shared",
            ((F.col("left_rows") == F.col("shared")) & (F.col("right_rows") == F.col("shared"))).alias("identical"))

    return (compare("rerun", rerun, seed).unionByName(compare("repartitioned", shuffled, seed))
            .unionByName(compare("other_seed", other, other_seed)))
