"""Growth of lineages against the equations of the fit, written out row by row."""

import math

import pytest

from episample.operators.growth import share_growth

SCHEMA = "code string, lineage string, day string"


def rows_of(code, counts):
    """Made-up rows: counts of (lineage, day of March 2021)."""
    return [(code, lineage, f"2021-03-{day:02d}") for (lineage, day), n in counts.items() for _ in range(n)]


def test_growth_solves_the_likelihood_equations(spark):
    counts = {("a", d): 1 + d // 3 for d in range(1, 29)} | {("b", d): 12 - d // 3 for d in range(1, 29)} | {("c", 5): 1, ("c", 20): 2}
    rows = rows_of("X", counts)
    got = {r.lineage: r for r in share_growth(spark.createDataFrame(rows, SCHEMA).selectExpr("code", "lineage", "cast(day as date) day"), "code", "lineage").collect()}
    for lineage, r in got.items():
        data = [(int(day[-2:]), lin == lineage) for _, lin, day in rows]
        assert (r.genomes, r.total) == (sum(y for _, y in data), len(rows))

        def miss(level):
            return sum(y - 1 / (1 + math.exp(-level - r.growth * x)) for x, y in data)

        low, high = -60.0, 60.0                     # the level that fits this growth, by bisection
        for _ in range(200):
            middle = (low + high) / 2
            low, high = (middle, high) if miss(middle) > 0 else (low, middle)
        p = [1 / (1 + math.exp(-low - r.growth * x)) for x, _ in data]
        assert abs(sum(x * (y - q) for (x, y), q in zip(data, p))) < 1e-6
        w = [q * (1 - q) for q in p]
        s0, s1, s2 = (sum(v * x ** i for v, (x, _) in zip(w, data)) for i in range(3))
        assert r.std_error == pytest.approx(math.sqrt(s0 / (s0 * s2 - s1 * s1)), abs=1e-8)
    assert got["a"].growth > 0 > got["b"].growth


def test_no_growth_without_overlap(spark):
    rows = (rows_of("alone", {("a", 1): 2, ("a", 9): 1}) + rows_of("after", {("a", 1): 1, ("a", 5): 1, ("b", 5): 3, ("b", 6): 1})
            + rows_of("day", {("a", 4): 1, ("b", 4): 5}) + rows_of("steep", {("a", 1): 900, ("a", 3): 1, ("b", 2): 1, ("b", 28): 900}))
    df = spark.createDataFrame(rows, SCHEMA).selectExpr("code", "lineage", "cast(day as date) day")
    got = {(r.code, r.lineage): r.growth for r in share_growth(df, "code", "lineage").collect()}
    assert {k for k, v in got.items() if v is None} == {k for k in got if k[0] != "steep"}
    assert got["steep", "a"] == pytest.approx(-got["steep", "b"], abs=1e-9) and got["steep", "a"] < 0
    assert share_growth(df.limit(0), "code", "lineage").count() == 0
