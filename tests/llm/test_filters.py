"""Language, main text, near copies, exact copies and repeated passages, against plain computations.

All texts, pages and ids here are made up for the tests.
"""

import hashlib
import random
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from episample.llm import blocks, exact, language, near, passages

SCHEMA = "doc_id long, text string, lang string, _row string, component_id int"


def documents(spark, texts, langs=None):
    """Rows with columns whose names clash with those that operators add."""
    return spark.createDataFrame([(i, t, langs and langs[i], "x", 7) for i, t in enumerate(texts)], SCHEMA)


def sentence(rng, words=12):
    return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(words)).capitalize() + "."


def test_near_groups_equal_brute_force(spark):
    rng = random.Random(3)
    texts = [None, "", " \t\n", "one", "ONE", "one two", "word " * 30_000]
    for _ in range(25):
        words = sentence(rng, 120).split()
        texts.append(" ".join(words))
        for changes in (0, 1, 3, 5, 8, 20):
            own = list(words)
            for at in rng.sample(range(120), changes):
                own[at] = "new"
            texts.append(" ".join(own))
    known = near.WordHashes()
    sets = [set(near.shingles(t.encode() if t else None, 5, known).tolist()) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                old, new = sorted((group[i], group[j]), reverse=True)
                group = [new if g == old else g for g in group]
    found = {r["doc_id"]: r for r in near.near_groups(documents(spark, texts).drop("_row")).collect()}
    assert [found[i]["component_id"] for i in range(len(texts))] == group
    assert [found[i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]
    assert all(found[i]["first"] == (g == i) for i, g in enumerate(group))


@pytest.mark.parametrize("shingles", [near.BIN_SHINGLES, 500])
def test_near_groups_follow_long_chains(spark, monkeypatch, shingles):
    """Each text is like the next one only; a break leaves two groups. Small bins make the chain meet list by list."""
    monkeypatch.setattr(near, "BIN_SHINGLES", shingles)
    words = [f"w{i}" for i in range(2600)]
    texts = [" ".join(words[8 * i:8 * i + 100]) for i in range(300) if i != 150]
    found = near.near_groups(documents(spark, texts).drop("_row"), size=4).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == {i: 0 if i < 150 else 150 for i in range(299)}


def test_near_groups_keep_one_of_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "a b c d e f")] * 3 + [(None, "a b c d e f"), (2, None), (2, None)], "doc_id long, text string")
    found = near.near_groups(docs).collect()
    assert len(found) == 6 and sum(r["first"] for r in found if r["n_shingles"]) == 1
    assert near.near_groups(docs.limit(0)).count() == 0


def test_exact_groups(spark):
    texts = [None, "", " ", "a b", "ab ", "A b", "a  b", "x" * 100_000, "x" * 100_000]
    found = {r["doc_id"]: r for r in exact.exact_groups(documents(spark, texts).drop("_row"), bucket_bytes=1000).collect()}
    assert [found[i]["keep_id"] for i in range(9)] == [2, 2, 2, 6, 6, 5, 6, 7, 7]
    assert [found[i]["group_size"] for i in range(9)] == [3, 3, 3, 3, 3, 1, 3, 2, 2]
    assert found[3]["text_sha256"] == hashlib.sha256(b"ab").hexdigest()
    assert exact.exact_groups(documents(spark, texts).limit(0)).count() == 0


@pytest.mark.parametrize("depth", [exact.DEPTH, 2])
def test_exact_groups_equal_brute_force(spark, monkeypatch, depth):
    """Also with repeated ids and rows, and with more texts than a short directory has buckets."""
    monkeypatch.setattr(exact, "DEPTH", depth)
    rng = random.Random(21)
    rows = [(rng.choice([None, *range(200)]), "".join(rng.choices("ab \t", k=rng.randint(0, 6))) or None) for _ in range(600)]
    groups = {}
    for doc_id, text in rows:
        groups.setdefault("".join((text or "").split()), []).append((-len(text or ""), doc_id is None, doc_id or 0, doc_id))
    found = exact.exact_groups(spark.createDataFrame(rows, "doc_id long, text string"), bucket_bytes=20).collect()
    expected = [(doc_id, min(own)[3], len(own), hashlib.sha256(bare.encode()).hexdigest()) for bare, own in groups.items() for *_, doc_id in own]
    assert sorted(map(repr, expected)) == sorted(repr((r["doc_id"], r["keep_id"], r["group_size"], r["text_sha256"])) for r in found)
    assert sum(r["kept"] for r in found) == len(groups)


def test_language_held_out(spark):
    rng = random.Random(1)
    syllables = {"xx": "an er the ing st on".split(), "yy": "ção ões lho qu um da".split()}
    langs = [rng.choice(["xx", "yy"]) for _ in range(300)]
    texts = [" ".join("".join(rng.choices(syllables[x], k=3)) for _ in range(rng.randint(5, 400))) for x in langs]
    texts += [None, "", "12 -- 34"]
    found = {r["doc_id"]: r for r in language.identify(documents(spark, texts, langs + [None] * 3)).collect()}
    right = [found[i]["lang_pred"] == langs[i] for i in range(300) if found[i]["held_out"]]
    assert len(right) > 30 and np.mean(right) > 0.95
    assert [(found[i]["lang_pred"], found[i]["score"]) for i in (300, 301, 302)] == [("und", 0.0)] * 3
    assert all(0 <= r["score"] <= 1 for r in found.values())


def test_language_without_labels(spark):
    assert {r["lang_pred"] for r in language.identify(documents(spark, ["some text", None])).collect()} == {"und"}
    assert language.identify(documents(spark, ["a"]).limit(0)).count() == 0


def test_language_gradient():
    """Backpropagation through time agrees with small differences."""
    rng = np.random.default_rng(0)
    one = language.Direction(rng.normal(0, 1, (3, 257, 4)), rng.normal(0, 1, (3, 4, 4)))
    symbols, outer = rng.integers(0, 5, (6, 3)), rng.normal(0, 1, (6, 3, 4))
    table, back = one.gradient(symbols, outer)
    for part, grad, at in ((one.table, table, (0, 2, 1)), (one.table, table, (2, 3, 0)), (one.back, back, (1, 2, 3))):
        values = []
        for step in (1e-2, -2e-2):
            part[at] += step
            values.append((one.states(symbols) * outer).sum())
        part[at] += 1e-2
        assert grad[at] == pytest.approx((values[0] - values[1]) / 2e-2, rel=0.02, abs=0.02)


def test_main_text_of_held_out_pages():
    rng = np.random.default_rng(2024)
    pages = [p for p in (blocks.read_marked(blocks.compose(rng)) for _ in range(200)) if len(p[1])]
    found = np.concatenate(blocks.trained().roles([p[0] for p in pages]))
    truth = np.concatenate([p[1] for p in pages])
    assert np.mean((found == 0) == (truth == 0)) > 0.97


def test_main_text(spark):
    page = ('<html><head><title>T</title><script>var a="</p>";</script></head><body><nav><ul><li><a href="/">Home</a></li></ul></nav>'
            "<article><h1>A &amp; B</h1><p>First&nbsp;para\n goes <b>on</b> and on here.<p>Second para of the story, unclosed.</article>"
            '<div class="cookie-notice">We use cookies</div><section class="comments"><p>Great post, thanks.</p></section>'
            "<footer>&copy; 2024 all rights</footer></body></html>")
    rows = spark.createDataFrame([(1, page, "x"), (2, None, "x"), (3, "", "x")], "page_id long, html string, text string")
    found = {r["page_id"]: r["text"] for r in blocks.main_text(rows).collect()}
    assert found == {1: "A & B\n\nFirst para goes on and on here.\n\nSecond para of the story, unclosed.", 2: "", 3: ""}


@pytest.mark.parametrize("page, blocks_held", [("<p>one two" * 20_000, 20_000), ("<div>one two" * 8000, 8000), ("<b>one<p>two</i>" * 8000, 8001)])
def test_long_and_unclosed_pages_take_little_memory(page, blocks_held):
    net = blocks.trained()
    tracemalloc.start()
    found = blocks.label_pages([page], net)[0]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(found) == blocks_held and peak < 100e6


def test_icons_and_formulas_in_pages(spark):
    formula = "<math><mi>E</mi><mo>=</mo><mi>m</mi><msup><mi>c</mi><mn>2</mn></msup></math>"
    story = f"<article><h1>Rest energy</h1><p>A body at rest holds {formula} in every frame.</p><p>The second para of the story follows here.</p></article>"
    text = "Rest energy\n\nA body at rest holds E=mc2 in every frame.\n\nThe second para of the story follows here."
    icons = ['<svg class="icon"/>', "<svg />", "<math/>", "<svg><title>Logo</title><text>Logo</text></svg>"]
    pages = [(i, f'<html><body><header class="site-header">{icon}<p>Daily site</p></header>{story}</body></html>') for i, icon in enumerate(icons)]
    found = blocks.main_text(spark.createDataFrame(pages, "page_id long, html string")).collect()
    assert {r["page_id"]: r["text"] for r in found} == dict.fromkeys(range(len(icons)), text)


def test_repeated_passages(spark):
    rng = random.Random(5)
    passage = " ".join(sentence(rng) for _ in range(5))
    own = [" ".join(sentence(rng) for _ in range(6)) for _ in range(4)]
    texts = [own[0], own[1] + "\n" + passage + " " + own[2], passage + "\n" + own[3], None, "", own[0], "Short. Short. Short."]
    found = {r["doc_id"]: r for r in passages.remove_repeats(documents(spark, texts)).collect()}
    assert [found[i]["text"] for i in range(7)] == [texts[0], texts[1], own[3], None, "", "", texts[6]]
    assert [(s["start"], s["end"]) for s in found[2]["removed"]] == [(0, len(passage) + 1)]
    assert passages.remove_repeats(documents(spark, texts).limit(0)).count() == 0


@pytest.mark.parametrize("letters, space, end", [("天地玄黄宇宙洪荒日月盈昃", "", "。"), ("कखगघचछजझ", " ", "। "), ("กขคงจฉชซ", "", " ")])
def test_passages_repeat_in_every_script(spark, letters, space, end):
    rng = random.Random(7)

    def text(n):
        return "".join(space.join("".join(rng.choices(letters, k=6)) for _ in range(30)) + end for _ in range(n))

    passage, texts = text(4), [text(3) for _ in range(4)]
    docs = [texts[0] + passage + texts[1], texts[2] + passage + texts[3], text(5)]
    found = {r["doc_id"]: r["text"] for r in passages.remove_repeats(documents(spark, docs)).collect()}
    assert found == {0: docs[0], 1: texts[2] + texts[3], 2: docs[2]}


def test_sentences_cover_the_text():
    rng = random.Random(8)
    for _ in range(3000):
        text = "".join(rng.choices(["a", " ", ".", "。", "\n", "ก", "ข", "ก ข", "?!", "語", "।"], k=rng.randint(0, 12)))
        ends = [0, *[x for span in passages.sentences(text) for x in span], len(text)]
        assert all(a == b for a, b in zip(ends[::2], ends[1::2])), text


def test_every_sentence_of_a_repeated_passage_goes(spark):
    rng = random.Random(12)
    repeated = [" ".join(sentence(rng, n) for n in sizes) for sizes in ((35, 25), (25, 35), (12, 12, 40, 3), (31, 2, 2))]
    for passage in repeated:
        own = [sentence(rng, 40) for _ in range(4)]
        texts = [f"{own[0]} {passage} {own[1]}", f"{own[2]} {passage} {own[3]}", passage]
        found = {r["doc_id"]: r["text"] for r in passages.remove_repeats(documents(spark, texts)).collect()}
        assert found == {0: texts[0], 1: f"{own[2]} {own[3]}", 2: ""}


def test_runs_are_the_shortest_from_and_up_to_each_sentence():
    rng = random.Random(13)
    for _ in range(200):
        sizes = [rng.choice([1, 3, 9, 12, 19, 25, 31]) for _ in range(rng.randint(1, 9))]
        enough = {(a, b) for b in range(len(sizes) + 1) for a in range(b) if sum(sizes[a:b]) >= 30 or b - a >= 2 and sum(sizes[a:b]) >= 20}
        shortest = {min((r for r in enough if r[side] == at), key=lambda r: r[1] - r[0]) for side in (0, 1) for at in {r[side] for r in enough}}
        found = [(first, first + n) for _, first, n in passages.runs(" ".join(sentence(rng, n) for n in sizes))]
        assert sorted(found) == sorted(shortest)


def test_runs_are_the_same_wherever_they_stand():
    rng = random.Random(8)
    passage = " ".join(sentence(rng) for _ in range(4))
    here = {r[0] for r in passages.runs(passage)}
    assert here and here <= {r[0] for r in passages.runs(sentence(rng) + " " + passage.upper().replace(" ", "  ") + "\nThe end.")}


def test_columns_stay(spark):
    docs = documents(spark, ["a b c", None])
    assert set(docs.columns) <= set(language.identify(docs).columns)
    assert passages.remove_repeats(docs.drop("_row")).drop("removed").columns == docs.drop("_row").columns
    assert docs.filter(F.col("text").isNull()).count() == 1
