"""Jobs on small made-up tables: changed inputs, repeated runs, approximate names and odd records."""

import datetime
import os
import shutil

import pytest
from pyspark.sql import functions as F
from episample.operators.geo import assign_geo_code, resolve_code_fuzzy
from episample.plans import feeds, sample, share
from episample.sources import sinks
from episample.sources.tables import read_table, scan_flat_file

PLACES = "name string, code string, kind string, parent_code string, name_type string, autonomous boolean, splits_territories boolean"


def places(spark, rows):
    return spark.createDataFrame(rows, PLACES)


@pytest.fixture
def copied(tables, tmp_path):
    """A copy of the tables that a test may change."""
    return shutil.copytree(tables, tmp_path / "tables", copy_function=shutil.copyfile)


def test_share_follows_a_changed_table(spark, copied, tmp_path):
    def total():
        return share.sequenced_share(spark, str(copied)).agg(F.sum("genomes")).first()[0]

    before = total()
    half = read_table(spark, str(copied), "genome_meta").filter("line_no % 2 = 0")
    half.coalesce(1).write.parquet(str(tmp_path / "half"))
    part = next(p for p in os.listdir(tmp_path / "half") if p.startswith("part-"))
    shutil.copyfile(tmp_path / "half" / part, copied / "genome_meta.parquet")
    spark.catalog.refreshByPath(str(copied / "genome_meta.parquet"))
    assert 0 < total() < 0.7 * before


def test_share_within_dates(spark, tables):
    found = share.sequenced_share(spark, tables, start="2021-01-10", end="2021-02-20")
    assert {r[0][:4] for r in found.select("period").distinct().collect()} == {"2021"}
    assert found.select("period").distinct().count() <= 7


def test_approximate_names(spark):
    known = places(spark, [(n, c, "country", None, "official", False, False)
                           for n, c in (("Vastoria", "VST"), ("Norvik", "NRV"), ("Norvia", "NRA"), ("Ember Isles", "EMB"))])
    names = ["Greater Vastoria Union", "Republic of Vastoria (the)", "Vastorria", "Emberisles", "Norvi", "Qqq", "Vastoria", " ", None]
    found = {r["place"]: r for r in resolve_code_fuzzy(spark.createDataFrame([(n,) for n in names], "country string"), "country", known).collect()}
    assert {k: v["code"] for k, v in found.items()} == {
        "Greater Vastoria Union": "VST", "Republic of Vastoria (the)": "VST", "Vastorria": "VST", "Emberisles": "EMB", "Norvi": "NRA", "Qqq": None}
    assert found["Vastorria"]["distance"] == 1 and found["Emberisles"]["tier"] == 0


def test_short_misspelt_names_find_their_place(spark):
    known = places(spark, [(n, c, "country", None, "official", False, False) for n, c in (("Ithra", "ITH"), ("Norvik", "NRV"), ("Vastoria", "VST"))])
    found = resolve_code_fuzzy(spark.createDataFrame([("Itrha",), ("Nrovk",), ("Qqq",)], "country string"), "country", known).collect()
    assert {r["place"]: r["code"] for r in found} == {"Itrha": "ITH", "Nrovk": "NRV", "Qqq": None}


def test_country_cases_drop_ships_only(spark, tables):
    known = places(spark, [("Vastoria", "VST", "country", None, "official", False, True), ("Isle", "ISL", "country", None, "official", True, False)])
    rows = [("Vastoria", None, 5), ("Vastoria", "Ocean Lark ", 7), ("Vastoria", "Isle", 11), ("Vastoria", " ", 4), ("Vastoria", "Province", 3),
            ("Nowhere", None, 1), ("Elsewhere", None, 2), ("Silver Heron", None, 9)]
    feed = spark.createDataFrame([(p, c, "3/1/20", n) for c, p, n in rows], "province_state string, country_region string, report_date string, confirmed long")
    found = {(r["code"], r["country"]): r["new_cases"] for r in feeds.daily_country_frame(feed, known).collect()}
    assert found == {("VST", "Vastoria"): 9, ("ISL", "Isle"): 11, ("", "Province"): 3, ("", "Nowhere"): 1, ("", "Elsewhere"): 2}
    cases = feeds.daily_cases_by_country(spark, tables)
    assert cases.count() == cases.select("code", "country", "date").distinct().count()


def test_state_cases_keep_unknown_states(spark):
    known = places(spark, [("Vastoria", "VST", "country", None, "official", False, False), ("Ashford", "AS", "division", "VST", "official", False, False),
                           ("Ashforde", "AS", "division", "VST", "alias", False, False)])
    rows = [(1, "Ashforde", "Vastoria", "3/1/20", 5), (2, "Ashford", "Vastoria", "3/1/20", 1), (2, "Ashford", "Vastoria", "3/2/20", 9),
            (3, "Newland", "Vastoria", "3/1/20", 2), (4, "Elsewhere", "Vastoria", "3/2/20", 6), (5, "Ashford", "Silver Heron", "3/1/20", 100),
            (6, "Ocean Lark", "Vastoria", "3/1/20", 100)]
    feed = spark.createDataFrame(rows, "uid long, province_state string, country_region string, report_date string, confirmed long")
    found = [(r["code"], r["state"], str(r["date"]), r["new_cases"]) for r in feeds.daily_state_frame(feed, known).orderBy("code", "date").collect()]
    assert found == [("AS", "Ashford", "2020-03-01", 6), ("AS", "Ashford", "2020-03-02", 3), ("XX", "Elsewhere", "2020-03-01", 2), ("XX", "Elsewhere", "2020-03-02", 4)]


def test_divisions_resolve_whatever_the_country(spark):
    known = places(spark, [("Vastoria", "VST", "country", None, "official", False, False), ("Ember", "EMB", "country", None, "official", False, False),
                           ("Ashford", "AS", "division", "VST", "official", False, False), ("Varen", "V1", "division", "VST", "official", False, False),
                           ("Varen", "E1", "division", "EMB", "official", False, False)])
    rows = [("Ember", "Ashford"), ("Vastoria", " Varen"), ("Ember", "Varen"), (None, "Ashford"), ("Vastoria", "Nowhere"), ("Other", "Varen")]
    found = assign_geo_code(spark.createDataFrame(rows, "country string, division_exposure string"), known, "division").collect()
    assert [r["code"] for r in found] == ["AS", "V1", "E1", "AS", "", "E1"]


def test_flat_files_show_cut_records(spark, tmp_path):
    whole = "LOCUS       A1\nORIGIN\n        1 acgt\n//"
    (tmp_path / "batch.gb").write_text(f"{whole}\n{whole.replace('A1', 'A2')}\n\nLOCUS       A3\nORIGIN\n        1 ac")
    texts = [r["record_text"] for r in scan_flat_file(spark, str(tmp_path)).orderBy("record_no").collect()]
    assert texts == [whole, whole.replace("A1", "A2"), "LOCUS       A3\nORIGIN\n        1 ac"]


def test_sample_by_another_id_writes_its_metadata(spark, tables, tmp_path):
    picked = sample.case_weighted_sample(spark, tables, use_sequences=False, out_dir=str(tmp_path), id_col="strain")
    rows = spark.read.option("header", True).option("sep", "\t").csv(str(tmp_path / "selected_metadata"))
    assert rows.select("strain").distinct().count() == picked.count() > 0


def test_matrix_holds_its_sentinel_on_disk(spark, tmp_path):
    cells = spark.createDataFrame([("A", "w1", 3), ("B", "w2", 4)], "code string, period string, value long")
    sinks.write_count_matrix(cells, ["code"], "period", "value", str(tmp_path / "m"), missing="X")
    lines = sorted(r[0] for r in spark.read.text(str(tmp_path / "m")).distinct().collect())
    assert lines == ["A\t3\tX", "B\tX\t4", "code\tw1\tw2"]
