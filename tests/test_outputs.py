"""Jobs that write their side outputs: reports reconcile with the sample, ledgers and merges repeat safely."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from episample.plans import merges, sample, share
from episample.sources.tables import read_table


def _read_tsv(spark, path):
    return spark.read.option("header", True).option("sep", "\t").csv(path)


def _part_lines(folder):
    """Lines of a written text folder, part files taken in name order."""
    lines = []
    for name in sorted(f for f in os.listdir(folder) if f.startswith("part-")):
        with open(os.path.join(folder, name)) as fh:
            lines.extend(fh.read().splitlines())
    return lines


def test_sample_reports_reconcile(spark, tables):
    out = tempfile.mkdtemp(prefix="episample-out-")
    sel = sample.case_weighted_sample(spark, tables, use_sequences=False, out_dir=out)
    n = sel.count()
    cells = _read_tsv(spark, os.path.join(out, "cell_report"))
    assert cells.agg(F.sum(F.col("sampled").cast("long"))).first()[0] == n
    loc = _read_tsv(spark, os.path.join(out, "location_report"))
    total = loc.filter(F.col("code").isNull()).first()
    assert int(total.selected) == n and float(total.baseline) == 0.001 and int(total.seed) == 2007
    ids = _part_lines(os.path.join(out, "selected_ids"))
    assert len(ids) == n and ids == sorted(ids)
    meta = _read_tsv(spark, os.path.join(out, "selected_metadata"))
    assert meta.select("gisaid_epi_isl").distinct().count() == n
    assert {"remove_list", "keep_not_found", "forced_in"} >= {
        r.reason for r in _read_tsv(spark, os.path.join(out, "exclusion_audit")).select("reason").distinct().collect()}


def test_missing_required_column_fails(spark, tables):
    with pytest.raises(ValueError):
        sample.build_sample(spark, tables, id_col="no_such_id")


def test_quota_cells_respect_quota(spark, tables):
    s = sample.build_sample(spark, tables)
    drawn = s.selected.filter(~F.col("is_kept")).groupBy("code", "period").agg(F.count(F.lit(1)).alias("d"))
    kept = s.selected.filter("is_kept").groupBy("code", "period").agg(F.count(F.lit(1)).alias("e"))
    j = drawn.join(s.quotas, ["code", "period"], "left").join(kept, ["code", "period"], "left").fillna(0, ["e"])
    bad = j.filter(F.col("quota").isNotNull() & (F.col("quota") > 1) & (F.col("d") > F.col("quota") - F.col("e")))
    assert bad.count() == 0
    assert s.selected.groupBy("id").count().filter("count > 1").count() == 0


def test_sequence_merge_appends_new_once(spark, tables):
    out = tempfile.mkdtemp(prefix="episample-out-")
    status = merges.merge_sequences(spark, tables, out_dir=out)
    new = status.filter(F.col("status") == "new").count()
    assert spark.read.text(os.path.join(out, "dataset_fasta")).count() == 2 * new
    counts = {r.status: int(r.records) for r in _read_tsv(spark, os.path.join(out, "merge_summary")).collect()}
    assert counts["new"] == new and counts["existing"] > 0


def test_share_writes_matrices(spark, tables):
    out = tempfile.mkdtemp(prefix="episample-out-")
    df = share.sequenced_share(spark, tables, out_dir=out)
    quota = _read_tsv(spark, os.path.join(out, "matrix_genomes_unit_corrected"))
    assert quota.count() == df.select("code").distinct().count()
    bias = _read_tsv(spark, os.path.join(out, "matrix_genomes_unit_bias"))
    values = {r[0] for c in bias.columns[1:4] for r in bias.select(c).collect()}
    assert values & {"X", "-"}
    overall = {r.code: r.proportion for r in share.cumulative_proportion(spark, tables).collect()}
    written = {r.code: r.cumulative_proportion for r in _read_tsv(spark, os.path.join(out, "matrix_genomes_unit_proportions")).collect()}
    assert {code: None if p == "NA" else float(p) for code, p in written.items()} == overall
    assert read_table(spark, tables, "genome_meta") is not None


def test_lineage_share_reconciles_with_the_sample(spark, odd_tables):
    s = sample.build_sample(spark, odd_tables)
    rows = sample.lineage_share_of(s).collect()
    assert sum(r.sample_rows for r in rows) == s.selected.count()
    assert sum(r.pool_rows for r in rows) == s.pool.count()
    assert len({(r.code, r.lineage) for r in rows}) == len(rows)
    for code in {r.code for r in rows}:
        mine = [r for r in rows if r.code == code]
        assert abs(sum(r.pool_share for r in mine) - 1) < 1e-9
        if any(r.sample_rows for r in mine):
            assert abs(sum(r.sample_share for r in mine) - 1) < 1e-9
    meta = read_table(spark, odd_tables, "genome_meta")
    if meta.filter(F.col("pango_lineage").isNull() | (F.col("pango_lineage") == "None")).count():
        assert "unassigned" in {r.lineage for r in rows}
    assert "None" not in {r.lineage for r in rows}


def test_audit_aggregates_ids_once(spark, tables):
    """Every further join of all ids is sorted in the same task and adds to its memory."""
    plan = sample.exclusion_audit(spark, tables)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") == 1
