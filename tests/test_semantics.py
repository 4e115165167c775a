"""Hand-derived cases: epiweeks, coverage measures, quotas, draws, screens and text rules."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from episample.functions import dates, text
from episample.operators import bias, counts, filters, sampling


def d(s):
    return dt.date.fromisoformat(s)


def test_epiweek_labels(spark):
    days = ["2019-12-28", "2019-12-29", "2020-03-01", "2021-01-02", "2021-01-03", "2022-01-01"]
    df = spark.createDataFrame([(x,) for x in days], "d string").select(
        dates.epiweek_label(F.col("d").cast("date")).alias("w"),
        dates.week_start(F.col("d").cast("date")).alias("s"),
        dates.week_end(F.col("d").cast("date")).alias("e"))
    rows = df.collect()
    assert [r.w for r in rows] == ["2019_EW52", "2020_EW01", "2020_EW10", "2020_EW53", "2021_EW01", "2021_EW52"]
    assert rows[3].s == d("2020-12-27") and rows[3].e == d("2021-01-02")


def test_full_date_rejects_partial_and_impossible(spark):
    vals = ["2021-02-31", "2021-03", "2021-03-XX", "2021", "", None, " 2021-03-04", "2021-3-4", "2020-02-29"]
    got = [r[0] for r in spark.createDataFrame([(v,) for v in vals], "d string")
           .select(dates.full_date("d")).collect()]
    assert got == [None, None, None, None, None, None, None, d("2021-03-04"), d("2020-02-29")]


def test_feed_dates(spark):
    got = [r[0] for r in spark.createDataFrame([("1/22/20",), ("12/31/21",), ("2/30/21",)], "d string")
           .select(dates.feed_date("d")).collect()]
    assert got == [d("2020-01-22"), d("2021-12-31"), None]


GOLDEN = {
    # (cases, genomes) per week and quotas at 0.001, 0.01, 0.05, from the published example.
    "USA": ([378, 2575, 23047, 101392, 192359], [358, 1695, 4135, 3162, 771],
            {0.001: [0, 3, 24, 102, 193], 0.01: [4, 26, 231, 1014, 1924], 0.05: [19, 129, 1153, 5070, 9618]}),
    "ARE": ([24, 40, 68, 315, 1037], [0, 8, 5, 5, 7],
            {0.001: [0, 0, 0, 0, 2], 0.01: [0, 0, 0, 4, 11], 0.05: [2, 2, 4, 16, 52]}),
}


@pytest.mark.parametrize("baseline", [0.001, 0.01, 0.05])
def test_published_quotas(spark, baseline):
    rows = []
    for code, (cases, genomes, _) in GOLDEN.items():
        for i, (c, g) in enumerate(zip(cases, genomes)):
            rows.append((code, f"2020_EW{10 + i}", g, c))
    cells = spark.createDataFrame(rows, "code string, period string, genomes bigint, cases bigint")
    out = {(r.code, r.period): r.quota for r in bias.coverage_measures(cells, baseline).collect()}
    for code, (_, _, quotas) in GOLDEN.items():
        assert [out[(code, f"2020_EW{10 + i}")] for i in range(5)] == quotas[baseline]


def test_measure_edges(spark):
    rows = [(0, 899, 0.001), (0, 900, 0.001), (300, 10, 0.01), (5, 0, 0.01), (7, 100, 0.07)]
    got = []
    for g, c, b in rows:
        cells = spark.createDataFrame([("X", "p", g, c)], "code string, period string, genomes bigint, cases bigint")
        got.append(bias.coverage_measures(cells, b).first())
    assert [r.status for r in got] == ["no_samples", "no_samples", "observed", "no_cases", "observed"]
    assert [r.quota for r in got] == [0, 1, 3, 0, 8]
    assert got[0].bias is None and got[3].proportion is None and got[3].bias is None
    assert got[2].proportion == 1.0 and abs(got[2].bias - 0.99) < 1e-12


def test_cumulative_proportion_counts_caseless_weeks(spark):
    cells = spark.createDataFrame([("A", "w1", 5, 0), ("A", "w2", 3, 2)],
                                  "code string, period string, genomes bigint, cases bigint")
    r = bias.cumulative_proportion(cells).first()
    assert (r.genomes, r.cases2) == (8, 3) and abs(r.proportion - 8 / 3) < 1e-12


def test_rollup_weeks_and_months(spark):
    vals = [20, 23, 32, 42, 110]
    daily = spark.createDataFrame([("country", "ABW", d(f"2021-01-0{i + 1}"), v) for i, v in enumerate(vals)],
                                  "level string, code string, day date, new_cases bigint")
    weeks = {r.period: r.value for r in counts.rollup_period(daily).collect()}
    assert weeks == {"2020_EW53": 43, "2021_EW01": 184}
    assert counts.rollup_period(daily, unit="month").first().value == 227
    frac = spark.createDataFrame([("c", "X", d("2021-01-05"), 1.9), ("c", "X", d("2021-01-06"), 1.9)],
                                 "level string, code string, day date, new_cases double")
    assert counts.rollup_period(frac).first().value == 2
    assert abs(counts.rollup_period(frac, integer=False).first().value - 3.8) < 1e-12


def test_cumulative_to_daily_clamps_and_windows(spark):
    tot = spark.createDataFrame([("A", d(f"2020-01-0{i + 1}"), v) for i, v in enumerate([10, 15, 12, 20])],
                                "k string, date date, confirmed bigint")
    got = [r.new_cases for r in counts.cumulative_to_daily(tot, ["k"]).orderBy("date").collect()]
    assert got == [10, 5, 0, 8]
    cut = tot.filter(F.col("date") >= d("2020-01-02"))
    assert [r.new_cases for r in counts.cumulative_to_daily(cut, ["k"]).orderBy("date").collect()] == [15, 0, 8]


QUOTA_CASES = [
    # rows, kept, quota (None: period missing, "nocode": code missing), expected selected
    (3, 1, 5, 3), (10, 2, 5, 5), (10, 4, 2, 4), (10, 2, 1, 3), (10, 2, 0, 2),
    (10, 0, None, 1), (10, 2, "nocode", 2), (2, 2, 1, 2),
]


@pytest.mark.parametrize("rows,kept,quota,expected", QUOTA_CASES)
def test_quota_draw(spark, rows, kept, quota, expected):
    pool = spark.createDataFrame([(f"id{i}", "C", "w1", i < kept) for i in range(rows)],
                                 "id string, code string, period string, is_kept boolean")
    if quota == "nocode":
        quotas = spark.createDataFrame([("OTHER", "w1", 5)], "code string, period string, quota bigint")
    elif quota is None:
        quotas = spark.createDataFrame([("C", "w9", 5)], "code string, period string, quota bigint")
    else:
        quotas = spark.createDataFrame([("C", "w1", quota)], "code string, period string, quota bigint")
    sel = sampling.sample_by_quota(pool, quotas, seed=7).collect()
    assert len(sel) == expected
    assert sum(r.is_kept for r in sel) == kept
    assert len({r.id for r in sel}) == len(sel)


def test_draw_is_repeatable_and_partition_independent(spark):
    pool = spark.createDataFrame([(f"id{i}", "C" if i % 3 else "D", f"w{i % 4}", False) for i in range(400)],
                                 "id string, code string, period string, is_kept boolean")
    quotas = spark.createDataFrame([(c, f"w{w}", 7) for c in "CD" for w in range(4)],
                                   "code string, period string, quota bigint")
    a = {r.id for r in sampling.sample_by_quota(pool, quotas, seed=11).collect()}
    b = {r.id for r in sampling.sample_by_quota(pool.repartition(13), quotas, seed=11).collect()}
    c = {r.id for r in sampling.sample_by_quota(pool, quotas, seed=12).collect()}
    assert a == b and len(a) == 56 and a != c


def test_first_k_by_hash_matches_brute_force(spark):
    import hashlib
    rows = []
    for i in range(3000):                      # one big group spread over many buckets
        rows.append(("a", f"k{i:04d}", hashlib.md5(f"a{i}".encode()).hexdigest(), 700))
    for i in range(60):                        # every hash in one bucket
        rows.append(("b", f"k{i:04d}", "000" + hashlib.md5(f"b{i}".encode()).hexdigest()[3:], 10))
    for i in range(40):                        # repeated hashes, broken by id
        rows.append(("c", f"k{i:04d}", hashlib.md5(f"c{i % 7}".encode()).hexdigest(), 5))
    for i in range(30):                        # k at and above the group size
        rows.append(("d", f"k{i:04d}", hashlib.md5(f"d{i}".encode()).hexdigest(), 30))
        rows.append(("e", f"k{i:04d}", hashlib.md5(f"e{i}".encode()).hexdigest(), 31))
        rows.append(("f", f"k{i:04d}", hashlib.md5(f"f{i}".encode()).hexdigest(), 0))
    df = spark.createDataFrame(rows, "g string, id string, h string, k int").repartition(5)
    want = []
    for g in "abcdef":
        grp = sorted((h, i, k) for gg, i, h, k in rows if gg == g)
        want += [(g, i) for h, i, k in grp[:max(grp[0][2], 0)]]
    assert len(want) == 700 + 10 + 5 + 30 + 30
    for digits in (3, 1):
        got = sorted((r.g, r.id) for r in
                     sampling.first_k_by_hash(df, ["g"], "h", "id", "k", prefix_digits=digits).collect())
        assert got == sorted(want)


def test_proportional_allocation_rounds_up(spark):
    weekly = spark.createDataFrame([(1, "w1", 1), (1, "w2", 1), (1, "w3", 8)], "r int, period string, available bigint")
    got = [r.allocated for r in sampling.allocate_proportional(weekly, "r", F.lit(5)).orderBy("period").collect()]
    assert got == [1, 1, 4]


def test_rules_or_within_and_across_fields(spark):
    df = spark.createDataFrame([(1, "A", "x"), (2, "B", "C"), (3, "Z", "x"), (4, "A", None), (5, None, "x")],
                               "n int, country string, division string")
    rules = [{"action": "include", "field": "country", "value": "A"},
             {"action": "include", "field": "country", "value": "B"},
             {"action": "exclude", "field": "division", "value": "C"}]
    assert sorted(r.n for r in filters.filter_by_rules(df, rules).collect()) == [1, 4]
    blank = [{"action": "include", "field": "country", "value": ""}]
    assert [r.n for r in filters.filter_by_rules(df, blank).collect()] == [5]
    assert filters.filter_by_rules(df, []).count() == 5


def test_quality_screen_edges(spark):
    seq = "A" * 20594 + "N" * (29420 - 20594)
    df = spark.createDataFrame([(seq,)], "sequence string")
    lenient = filters.sequence_quality(df, ref_len=29420, max_missing=30).first()
    strict = filters.sequence_quality(df, ref_len=29420, max_missing=30, strict=True).first()
    assert lenient.called == 20594 and lenient.passes and not strict.passes
    assert spark.range(1).select(text.called_bases(F.lit("ACGTN-nnAC"))).first()[0] == 8


def test_id_normalisation(spark):
    got = spark.range(1).select(text.normalize_id(F.lit("hCoV-19/South Korea/K1/2020|EPI_1"))).first()[0]
    assert got == "SouthKorea/K1/2020"


# A made-up flat-format record, with a wrapped qualifier, for the parser.
RECORD = """LOCUS       QZ0001     12 bp    RNA     linear   VRL 01-JAN-2021
DEFINITION  Test virus isolate X.
ACCESSION   QZ0001
VERSION     QZ0001.3
SOURCE      Test virus
  ORGANISM  Test virus
REFERENCE   1  (bases 1 to 12)
  AUTHORS   Ann One, Bob Two
  TITLE     A long title that
            wraps
  JOURNAL   Unpublished
REFERENCE   2  (bases 1 to 12)
  AUTHORS   Cat Three, Dan Four
  TITLE     Direct Submission
  JOURNAL   Submitted (05-FEB-2021) Some Lab, Somewhere
FEATURES             Location/Qualifiers
     source          1..12
                     /organism="Test virus"
                     /isolate="TV/human/XX/LONG-ISOLATE-NA
                     ME/2020"
                     /country="Myrren: Ashvel, Town"
                     /collection_date="Mar-2020"
ORIGIN
        1 acgtnnacgt ac
//"""


def test_draw_order_is_uniform_over_positions(spark):
    # 400 cells of 20 rows each, 5 drawn per cell: each position should be drawn about 100 times.
    pool = (spark.range(400 * 20)
            .select(F.concat_ws("-", (F.col("id") / 20).cast("long").cast("string"), (F.col("id") % 20).cast("string"))
                    .alias("id"), F.lit("C").alias("code"), (F.col("id") / 20).cast("long").cast("string").alias("period"),
                    (F.col("id") % 20).alias("pos"), F.lit(False).alias("is_kept")))
    quotas = spark.range(400).select(F.lit("C").alias("code"), F.col("id").cast("string").alias("period"),
                                     F.lit(5).cast("long").alias("quota"))
    drawn = sampling.sample_by_quota(pool, quotas, seed=2007)
    freq = [r["count"] for r in drawn.groupBy("pos").count().collect()]
    assert len(freq) == 20 and sum(freq) == 2000
    assert min(freq) > 60 and max(freq) < 140
