"""Near-identical sequences against comparing all pairs."""

import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from episample.operators import genomes
from episample.plans import merges
from episample.sources.tables import read_table


def grouped(sequences, limit):
    """Groups by comparing every pair."""
    group = {i: i for i in sequences}
    known = {i: s.upper() for i, s in sequences.items()}
    ids = sorted(sequences)
    for n, x in enumerate(ids):
        for y in ids[:n]:
            differ = sum(a != b and a in "ACGT" and b in "ACGT" for a, b in zip(known[x], known[y]))
            if differ <= limit and group[x] != group[y]:
                low, high = sorted((group[x], group[y]))
                group = {i: low if g == high else g for i, g in group.items()}
    return sorted((i, g, sum(o == g for o in group.values())) for i, g in group.items())


def relatives(seed, n, length=120):
    """Made-up sequences: changes on changes of one another, with gaps, short ends and odd letters."""
    rng = random.Random(seed)
    held = ["".join(rng.choices("ACGT", k=length))]
    for _ in range(n):
        own = list(rng.choice(held[-20:]))
        for _ in range(rng.choice([0, 1, 1, 2, 3])):
            own[rng.randrange(len(own))] = rng.choice("ACGT")
        held.append("".join(own))
    out = {}
    for i, own in enumerate(held):
        own = list(own)
        if rng.random() < 0.5:
            start = rng.randrange(length)
            own[start:start + 15] = rng.choice("Nn-R") * len(own[start:start + 15])
        text = "".join(own)[:rng.choice([length, length, length - 30])] + rng.choice(["", "", "ACCA"])
        out[f"s{i:03d}"] = text.lower() if rng.random() < 0.1 else text
    return out


@pytest.mark.parametrize("limit, block", [(0, 2000), (1, 2000), (1, 7), (3, 2000)])
def test_groups_equal_all_pairs(spark, monkeypatch, limit, block):
    monkeypatch.setattr(genomes, "BLOCK", block)
    sequences = relatives(limit, 90)
    sequences |= {"none": "", "unknown": "NNNN", "one": "A"} if limit == 3 else {}
    table = spark.createDataFrame(list(sequences.items()), "id string, sequence string").repartition(3)
    found = genomes.near_identical(table, limit)
    assert sorted(map(tuple, found.collect())) == grouped(sequences, limit)


def test_genome_groups_of_the_tables(spark, data_root):
    folder = f"{data_root}/sf0.001"
    rows = merges.first_sequences(read_table(spark, folder, "seq_records")).collect()
    found = merges.near_identical_genomes(spark, folder)
    assert sorted(map(tuple, found.collect())) == grouped({r.id: r.sequence for r in rows}, 1)
    assert genomes.near_identical(spark.createDataFrame([], "id string, sequence string")).collect() == []


def test_groups_are_not_broadcast(spark):
    """Tightly stored sequences look small to the planner; tables that grow with them must not pass the driver."""
    table = spark.createDataFrame(list(relatives(5, 20).items()), "id string, sequence string")
    assert "Broadcast" not in genomes.near_identical(table)._jdf.queryExecution().executedPlan().toString()


def test_few_changes_against_common_bases(spark):
    """One change per sequence is kept as one, even where every sequence was compared with a changed one before."""
    texts = ["A" * n + "C" + "A" * (29 - n) for n in range(10)]
    table = spark.createDataFrame([(str(n), text) for n, text in enumerate(texts)], "id string, sequence string")
    kept = genomes.with_changes(table, genomes.common_bases(table)).collect()
    assert sorted((int(r.id), r.changes, r.gaps) for r in kept) == [(n, [4 * n + 1], [30]) for n in range(10)]


def test_differences_from_changes(spark, monkeypatch):
    """Counting in the lists of changed and unknown sites gives what comparing whole sequences gives."""
    monkeypatch.setattr(genomes, "SITES", 50)
    texts = [t.upper() for t in relatives(3, 40).values()]
    table = spark.createDataFrame([(f"{n:02d}", t) for n, t in enumerate(texts)], "id string, sequence string")
    table = table.select("id", genomes.comparable(F.col("sequence")).alias("sequence"))
    kept = genomes.with_changes(table, genomes.common_bases(table)).toArrow().sort_by("id")
    want = [[sum(a != b and a in "ACGT" and b in "ACGT" for a, b in zip(s, t)) for t in texts] for s in texts[:9]]
    assert [row.tolist() for row in genomes.differences(kept.slice(0, 9), kept)] == want


def nearest(new, context, k):
    """The k closest by comparing every pair, with exact fractions."""
    out = []
    for i, s in new.items():
        found = []
        for c, t in context.items():
            both = [(a, b) for a, b in zip(s.upper(), t.upper()) if a in "ACGT" and b in "ACGT"]
            if both:
                differ = sum(a != b for a, b in both)
                found.append((Fraction(differ, len(both)), -len(both), c, differ))
        out += [(i, rank, c, differ, -n) for rank, (_, n, c, differ) in enumerate(sorted(found)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("block, sites", [(2000, 4096), (7, 50)])
def test_closest_against_all_pairs(spark, monkeypatch, block, sites):
    monkeypatch.setattr(genomes, "BLOCK", block)
    monkeypatch.setattr(genomes, "SITES", sites)
    new = {f"n{i}": s for i, s in enumerate(relatives(1, 12).values())}
    # Made-up rows: copies under other ids, a sequence without a known base, an empty one.
    context = {f"c{i}": s for i, s in enumerate([*relatives(1, 25).values(), *relatives(2, 6).values()])}
    context |= {"z": context["c3"], "A": context["c3"].lower(), "\u00e9": context["c3"], "none": "NNNN", "empty": ""}
    new |= {"unknown": "--NN", "short": "AC"}
    frames = [spark.createDataFrame(list(t.items()), "id string, sequence string") for t in (new, context)]
    assert sorted(tuple(r) for r in genomes.closest(*frames, 3).collect()) == nearest(new, context, 3)
    assert genomes.closest(frames[0], frames[1].limit(0)).count() == 0


def test_closest_in_slices(spark, monkeypatch):
    """Rows of one byte are added up, and once close sequences are known, only closer ones or as close are handed on."""
    monkeypatch.setattr(genomes, "PAIRS", 50)
    new, context = ({f"{n:04d}": s.upper() for n, s in enumerate(relatives(seed, size).values())} for seed, size in ((1, 6), (1, 400)))
    # Made up: one that has a change at more sites than a byte can count.
    far = {"far": "".join("CGTA"["ACGT".index(c)] for c in "ACGT" * 100)}
    for others, size in ((context, 1), (context | far, 2)):
        table = spark.createDataFrame([*new.items(), *(("c" + i, s) for i, s in others.items())], "id string, sequence string")
        table = table.select("id", genomes.comparable(F.col("sequence")).alias("sequence"))
        kept = genomes.with_changes(table, genomes.CODES[[ord("A")] * 400] if size == 2 else genomes.common_bases(table)).toArrow().sort_by("id")
        some, known = kept.slice(0, len(new)), kept.slice(len(new))
        assert {row.itemsize for row in genomes.differences(some, known)} == {size}
        found = genomes.nearest(some, known, 3).to_pylist()
        want = nearest(new, {"c" + i: s for i, s in others.items()}, 3)
        shares = {i: Fraction(differ, n) for i, rank, _, differ, n in want if rank == 3}
        assert {(i, c, differ, n) for i, _, c, differ, n in want} <= {tuple(row.values()) for row in found}
        assert all(Fraction(row["differences"], row["compared"]) <= shares[row["id"]] for row in found)
