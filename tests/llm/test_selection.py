"""Filter interactions, hard negatives and URL lists against plain versions of the same rules."""

from itertools import permutations
from math import floor, isfinite

import numpy as np
import pytest
from pyspark.sql import functions as F

from episample.llm import filter_audit, negatives, urls


def test_positional_counts_equal_unpacked_bits():
    words = np.random.default_rng(3).integers(0, 1 << 32, 10_001, dtype=np.uint32)
    for n in (0, 1, 2, 3, 7, len(words)):
        want = [int(((words[:n] >> np.uint32(b)) & 1).sum()) for b in range(32)]
        assert filter_audit.positional_counts(words[:n]).tolist() == want


def audited(rows, names="ABCDE"):
    """The report by applying every order to every row."""
    out = []
    for part in {p or "" for p, *_ in rows}:
        own = [(f or "", good) for p, f, good in rows if (p or "") == part]
        removed_by = dict.fromkeys(names, 0)
        table = []
        for order in permutations(names):
            left = own
            for step, name in enumerate(order, 1):
                gone = [r for r in left if name in r[0]]
                left = [r for r in left if name not in r[0]]
                removed_by[name] += len(gone)
                table.append([part, "".join(order), step, len(left), len(gone), sum(name in f for f, _ in own) - len(gone),
                              sum(f == name for f, _ in own), sum(bool(good) for _, good in gone), name])
        out += [(*row[:-1], removed_by[row[-1]]) for row in table]
    return sorted(out)


ROWS = [("en", "", True), ("en", "A", True), ("en", "ABE", False), ("en", "E", None), ("en", "BCD", True), (None, "D", None),
        ("", "CD", True), ("de", None, True), ("de", "ABCDE", True), ("de", "ABCDE", True)]


def test_audit_equals_applying_every_order(spark):
    docs = spark.createDataFrame(ROWS * 7, "part string, fails string, good boolean").withColumn("counts", F.lit("unrelated"))
    found = filter_audit.audit(docs, {n: F.contains("fails", F.lit(n)) for n in "ABCDE"}, F.col("part"), {"good": F.col("good")})
    assert sorted(map(tuple, found.collect())) == audited(ROWS * 7)
    assert found.count() == 3 * 120 * 5
    assert filter_audit.audit(docs.limit(0), {"A": F.lit(True)}, F.col("part"), {}).collect() == []
    with pytest.raises(ValueError):
        filter_audit.audit(docs, {n: F.lit(True) for n in "ABCDEF"}, F.col("part"), {})


def test_audit_of_two_filters_has_two_orders(spark):
    docs = spark.createDataFrame(ROWS, "part string, fails string, good boolean")
    found = filter_audit.audit(docs, {n: F.contains("fails", F.lit(n)) for n in "AB"}, F.col("part"), {"good": F.col("good")})
    kept = [(p, "".join(c for c in f or "" if c in "AB"), g) for p, f, g in ROWS]
    assert sorted(map(tuple, found.collect())) == audited(kept, "AB")


def test_later_copies(spark):
    rows = [(1, "x"), (2, "x"), (2, "y"), (3, "y"), (3, "y"), (None, "x"), (4, "z"), (None, "q")]
    found = filter_audit.later_copies(spark.createDataFrame(rows, "id long, digest string"), "id", "digest")
    assert sorted(((r.id or 0), r.digest, r.later_copy) for r in found.collect()) == [
        (0, "q", False), (0, "x", False), (1, "x", False), (2, "x", True), (2, "y", False), (3, "y", True), (3, "y", True), (4, "z", False)]


def mined(rows, every):
    """Hard negatives by scoring all pairs."""
    rows = {i: (label, [floor(256 * x) for x in v]) for i, label, v in rows
            if label is not None and v is not None and all(x is not None and isfinite(x) for x in v)}
    out = []
    for anchor, (label, own) in rows.items():
        if anchor % every:
            continue
        scores = sorted((-sum(a * b for a, b in zip(own, v)), i, other) for i, (other, v) in rows.items() if i != anchor)
        for s, positive, _ in [r for r in scores if r[2] == label][:5]:
            fitting = [(n, i) for n, i, other in scores if other != label and 50 * -s <= 100 * -n <= 95 * -s]
            out += [(anchor, positive, rank, i, -s, -n) for rank, (n, i) in enumerate(fitting[:3], 1)]
    return sorted(out)


@pytest.mark.parametrize("side", [8192, 150])
def test_hard_negatives_equal_all_pairs(spark, monkeypatch, side):
    monkeypatch.setattr(negatives, "SIDE", side)
    random = np.random.default_rng(5)
    centres = random.normal(size=(6, 12))
    rows = []
    for i in range(700):
        if i % 3 == 0:
            v = centres[0]                         # a third of all vectors are equal
        elif i % 3 == 1:
            v = np.round(random.normal(size=12), 1)
        else:
            v = centres[i % 6] + 0.1 * random.normal(size=12)
        rows.append((i, int(random.integers(4)), [float(x) for x in v]))
    rows += [(700, None, [1.0] * 12), (705, 1, None), (710, 1, [float("nan")] * 12), (715, 1, [None] + [1.0] * 11),
             (720, 2, [float("inf")] + [1.0] * 11), (725, 3, [1.0, 2.0]), (730, 3, []), (735, 9, [0.5] * 12)]
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>").withColumn("kind", F.lit("unrelated"))
    found = negatives.hard_negatives(table.union(table.limit(50)).repartition(5), F.col("vec_id") % 5 == 0)
    assert sorted(map(tuple, found.collect())) == mined(rows, 5)
    assert negatives.hard_negatives(table.limit(0), F.col("vec_id") % 5 == 0).collect() == []


def test_bounds_spare_scores():
    """Anchors near each other leave far rows unscored."""
    random = np.random.default_rng(1)
    vectors = np.round(1000 + random.normal(size=(50, 8)))
    order, parent, edge = negatives.spanning_tree(vectors)
    vectors = vectors[order]
    assert sorted(order) == list(range(50)) and all(parent[i] < i for i in range(1, 50))
    assert np.allclose(edge[1:], np.linalg.norm(vectors[1:] - vectors[parent[1:]], axis=1))
    rows = np.round(random.normal(size=(400, 8)) * 50)
    exact = vectors @ rows.T
    floor_ = np.full(50, np.quantile(exact, 0.95))
    depth = np.zeros(50, int)
    for i in range(1, 50):
        depth[i] = depth[parent[i]] + 1
    levels = [np.flatnonzero(depth == d) for d in range(depth.max() + 1)]
    scores = negatives.tree_scores(vectors, parent, edge, levels, rows, floor_, np.full(50, np.inf))
    scored = np.isfinite(scores)
    assert (scores[scored] == exact[scored]).all() and scored[exact >= floor_[:, None]].all()
    assert scored.mean() < 0.5


ENTRIES = [("com/", "allow", 0), ("example.com/en/", "block", 0), ("www.example.com/en/", "allow", 0), ("net/es/", "block", 0),
           ("shop.org/a/b.html", "block", 1), ("x.com/", "block", 1), ("shop.org/", "odd", 2), ("shop.org/", "even", 2), (None, "block", 0), ("", "block", 0)]
URLS = [None, "", "no scheme", "http://", "http://EXAMPLE.com/en/1?q=/fr/", "https://www.example.com/en/", "https://www.example.com/en#x",
        "ftp://a.b.c.net/es/x://y", "net/es/", "http://net/es/", "http://notexample.com/en/x", "http://com", "http://com/", "http://shop.org/a/b.html",
        "http://shop.org/a/b.html2", "http://deep.shop.org//", "http://x.com/", "http://.com/", "http://a.com:80/", "http://é.com/é\n/?",
        "http://" + "a." * 3000 + "net/es/" + "b/" * 3000, "http://example.org/en/"]


def judged(url):
    rest = (url or "").partition("://")[2] if "://" in (url or "") else ""
    cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host, path = "".join(c.lower() if c.isascii() else c for c in rest[:cut]), rest[cut:].split("?")[0].split("#")[0]
    fits = []
    for entry, verdict, rank in ENTRIES:
        site, slash, below = (entry or "").partition("/")
        if host and site and (host == site or host.endswith("." + site)) and (path == slash + below or entry.endswith("/") and path.startswith(slash + below)):
            fits.append((rank, -len(entry), -len(site), entry, verdict))
    return (url, host, path, *((min(fits)[3], min(fits)[4]) if fits else (None, "allow")))


@pytest.mark.parametrize("blocks", [urls.BLOCKS, 1])
def test_judged_urls_equal_plain_rules(spark, monkeypatch, blocks):
    monkeypatch.setattr(urls, "BLOCKS", blocks)       # one word for the whole list passes many false hits
    pages = spark.createDataFrame([(u, i) for i, u in enumerate(URLS + URLS)], "url string, rank int")
    listed = spark.createDataFrame(ENTRIES, "url string, verdict string, rank int")
    more = spark.range(3000).select(F.format_string("site%d.org/", "id").alias("url"), F.lit("block").alias("verdict"), F.lit(0).alias("rank"))
    found = urls.judge_urls(pages, listed.union(more)).select("url", "host", "path", "entry", "verdict").collect()
    assert sorted(map(tuple, found), key=repr) == sorted((judged(u) for u in URLS + URLS), key=repr)
    assert {r.verdict for r in urls.judge_urls(pages, listed.limit(0)).collect()} == {"allow"}
    assert urls.judge_urls(pages.limit(0), listed).collect() == []


def test_filter_passes_listed_and_few_others(spark):
    keys = spark.range(20_000).select(F.concat(F.lit("k"), "id").alias("key"))
    words = urls.bloom_filter(keys)
    key = F.col("key")
    passed = F.get(words, urls.block(key)).bitwiseAND(urls.bits(key)) == urls.bits(key)
    assert keys.filter(passed).count() == 20_000
    assert spark.range(20_000).select(F.concat(F.lit("other"), "id").alias("key")).filter(passed).count() < 400
