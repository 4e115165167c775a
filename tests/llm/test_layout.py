"""Shards, packing, archives, benchmark text and licences, against plain computations.

All texts, pages and ids here are made up for the tests.
"""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from episample.llm import contamination, licences, packing, queries, sharding, warc


def test_hilbert_index_visits_neighbours():
    for dimensions, bits in ((2, 4), (3, 3)):
        axes = np.meshgrid(*[np.arange(1 << bits)] * dimensions)
        cells = np.stack([a.ravel() for a in axes], 1)
        index = sharding.hilbert_index(cells, bits)
        assert sorted(index) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(1) == 1).all()


def test_shards_have_equal_counts(spark):
    rows = [(i, random.Random(i).choice(["a", "b", None]), i * i % 97) for i in range(1003)] + [(5, "a", 25)] * 400
    laid = sharding.hilbert_shards(spark.createDataFrame(rows, "doc_id long, lang string, size long"), ["lang", "size"], ["doc_id"], 24).toPandas()
    counts = laid.groupby("shard").size()
    assert len(laid) == 1403 and len(counts) == 24 and counts.max() - counts.min() <= 1
    assert all(sorted(own) == list(range(len(own))) for _, own in laid.groupby("shard").slot)


def test_written_shards_hold_whole_rows_in_curve_order(spark, tmp_path):
    rows = [(i, random.Random(i).choice(["a", "b", None]), i * i % 97, f"text {i}" if i % 9 else None) for i in range(1003)] + [(5, "a", 25, "same")] * 400
    docs = spark.createDataFrame(rows, "doc_id long, lang string, size long, text string")
    docs.repartition(3).write.parquet(str(tmp_path / "docs"))
    schema = sharding.write_shards(spark.read.parquet(str(tmp_path / "docs")), str(tmp_path / "shards"), ["lang", "size"], ["doc_id"])
    assert sorted(p.name for p in (tmp_path / "shards").glob("shard=*")) == sorted(f"shard={n}" for n in range(24))
    held = sharding.read_shards(spark, str(tmp_path / "shards"), schema).orderBy("shard", "slot").collect()
    assert sorted(map(repr, ((r["doc_id"], r["lang"], r["size"], r["text"]) for r in held))) == sorted(map(repr, rows))
    assert [(r["curve"], r["doc_id"]) for r in held] == sorted((r["curve"], r["doc_id"]) for r in held)
    counts = [sum(r["shard"] == n for r in held) for n in range(24)]
    assert max(counts) - min(counts) <= 1
    assert [r["slot"] for r in held] == [slot for n in counts for slot in range(n)]


def test_no_rows_give_empty_shards(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, lang string, size long")
    schema = sharding.write_shards(docs, str(tmp_path / "shards"), ["lang", "size"], ["doc_id"])
    held = sharding.read_shards(spark, str(tmp_path / "shards"), schema)
    assert held.collect() == [] and {"curve", "shard", "slot"} <= set(held.columns)


def test_chunks_give_the_ids_of_the_tokenizer():
    from tokenizers import Tokenizer

    blob = queries.tokenizer_json()
    whole, encode, rng = Tokenizer.from_str(blob), packing.ChunkEncoder(blob), random.Random(4)
    parts = ["<|endoftext|>", "\n\n", "  ", "The end.", " it's", "Über", "12", "\t", "<|", "語", "\u00a0", "e\u0301"]
    texts = ["The end.\n\n<|endoftext|>", "<|endoftext|>"] + ["".join(rng.choices(parts, k=rng.randint(1, 9))) for _ in range(3000)]
    for text, found in zip(texts, encode(pa.array(texts))):
        assert np.frombuffer(found, "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids, text


def test_tasks_of_a_worker_share_an_encoder(spark):
    """Loading a tokenizer for every task takes time and, as memory is not all given back, more and more of it."""
    docs = spark.createDataFrame([(n, f"text {n}") for n in range(8)], "doc_id long, text string").repartition(8)
    assert packing.token_pieces(docs, queries.tokenizer_json(), "doc_id", "text", 2048, 1).count() == 8

    def loaded(batches):
        for _ in batches:
            pass
        yield pa.RecordBatch.from_pydict({"loaded": [packing.worker_encoder.cache_info().currsize]})

    assert {r.loaded for r in spark.range(1).coalesce(1).mapInArrow(loaded, "loaded long").collect()} == {1}


def test_remembered_chunks_are_few_and_short(monkeypatch):
    monkeypatch.setattr(packing, "CHUNK_CACHE", 50)
    encode = packing.ChunkEncoder(queries.tokenizer_json())
    texts = [f"word{'abcdefghij'[n % 10] * (n % 60)} " * 3 + f"{n}-" * 500 for n in range(200)]  # made up: long runs without spaces
    for text, found in zip(texts, encode(pa.array(texts))):
        assert np.frombuffer(found, "<u4").tolist() == encode.known.encode(text, add_special_tokens=False).ids
        assert len(encode.known) <= 50 and max(map(len, encode.known)) <= packing.CHUNK_CHARS


def test_packing_round_trip(spark):
    from tokenizers import Tokenizer

    rng = random.Random(4)
    texts = [None, "", "a", "Ünï ça 12 \t\n x y", "<|endoftext|>"] + [" ".join("".join(rng.choices("abcdeé ", k=6)) for _ in range(rng.choice([3, 50, 3000]))) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("length", F.lit("x"))
    blob = queries.tokenizer_json()
    found = packing.pack_documents(docs, blob, with_ids=True).toPandas()
    tokenizer = Tokenizer.from_str(blob)
    for i, text in enumerate(texts):
        own = found[found.doc_id == i].sort_values("start")
        ids = np.concatenate(own.ids.tolist())
        assert ids.tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert own.start.tolist() == np.cumsum([0, *own.length])[:-1].tolist() and set(own.doc_tokens) == {len(ids)}
        assert all(zlib.crc32(np.array(p, "<u4").tobytes()) == c for p, c in zip(own.ids, own.ids_crc32))
    for _, own in found.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == np.cumsum([0, *own.length])[:-1].tolist() and own.length.sum() <= 2048


def test_histogram_packing_wastes_little():
    counts = {n: 1 + n % 7 for n in range(1, 2049, 3)}
    packs = packing.pack_histogram(counts, 2048)
    placed: dict[int, int] = {}
    for n, pattern in packs:
        assert sum(pattern) <= 2048
        for length in pattern:
            placed[length] = placed.get(length, 0) + n
    assert placed == counts
    assert sum(n for n, _ in packs) <= 1.05 * sum(k * n for k, n in counts.items()) / 2048 + 1


def brute_hits(text, items, window=13):
    """Word positions inside any occurrence of a window, and the items found."""
    def words(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))

    own, hit, found = words(text), set(), set()
    for item_id, item in items:
        item = words(item)
        size = min(window, len(item))
        for k in range(len(item) - size + 1) if size else ():
            for at in range(len(own) - size + 1):
                if own[at:at + size] == item[k:k + size]:
                    hit |= set(range(at, at + size))
                    found.add(item_id)
    return len(own), len(hit), found


def test_contamination_equals_brute_force(spark):
    rng = random.Random(9)
    vocabulary = ["".join(rng.choices("abcé", k=3)) for _ in range(12)]
    items = [(f"i{n}", " ".join(rng.choices(vocabulary, k=k))) for n, k in enumerate([1, 2, 5, 13, 14, 20, 40, 40])] + [("none", "?!"), ("null", None)]
    texts = [None, "", "!!"]
    for n in range(40):
        words = rng.choices(vocabulary, k=rng.randint(1, 60))
        item = (rng.choice(items[3:8])[1]).split()
        at = rng.randint(0, 10)
        words[5:5] = item[at:at + rng.randint(8, 30)]
        texts.append(", ".join(w.upper() if rng.random() < 0.3 and w.isascii() else w for w in words))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, hits string")
    table = spark.createDataFrame(items, "item_id string, text string")
    found = {r["doc_id"]: r for r in contamination.contamination(contamination.find_items(docs, table)).collect()}
    for i, text in enumerate(texts):
        n_words, n_hit, ids = brute_hits(text, items)
        assert (found[i]["n_words"], found[i]["n_hit"], found[i]["n_items"]) == (n_words, n_hit, len(ids))
        assert found[i]["items_sha256"] == hashlib.sha256(",".join(sorted(ids)).encode()).hexdigest()
        assert found[i]["contaminated"] == (n_hit > 0 and 20 * n_hit >= n_words)


def test_hits_map_to_the_original_text(spark):
    text = "Before it: Über-Alpha, beta! after."
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    hit = contamination.find_items(docs, spark.createDataFrame([("q", "alpha BETA")], "item_id string, text string")).first()["hits"][0]
    assert text[hit["start"]:hit["end"]] == "Alpha, beta"


def test_warc_round_trip(spark, tmp_path):
    long = "<p>Grüße</p>" * 200
    pages = [(1, "http://a/1", long), (2, "http://a/2\r\nX: y", long), (3, None, None), (4, "http://a/4", "short"), (5, "http://a/5", "short"),
             (9, "http://a/9", long + "\r\n\r\nWARC/1.1\r\n")]
    warc.write_warc(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "archive"))
    records = warc.read_records(spark, str(tmp_path / "archive"))
    captures = {int(re.search(rb"page-id: (\d+)", r["metadata"]["payload"])[1]): r for r in warc.assemble(records).collect()}
    assert len(captures) == len(pages) and all(c["request"] for c in captures.values())
    for page_id, _, html in pages:
        body, response = (html or "").encode(), captures[page_id]["response"]
        assert (response["payload_bytes"], response["payload_digest"]) == (len(body), hashlib.sha1(body).hexdigest())
        assert response["record_type"] == ("revisit" if page_id == 1 else "response")
        assert bytes(response["payload"]) == (b"" if page_id == 1 else body)
    assert captures[1]["response"]["refers_to"] == captures[2]["response"]["record_id"]


def test_licence_phrases_equal_brute_force(spark):
    rng = random.Random(6)
    parts = ["cc", "by", "CC-BY", "general public license", "all rights", "reserved", "x", "é", "All, Rights; Reserved.", "nc", "4.0"]
    texts = [None, "", "cc by cc by", "Licensed under CC BY-NC 4.0."] + [" ".join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(80)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, base int")
    found = {r["doc_id"]: r for r in licences.summary(licences.scan_licences(docs)).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        places = [(at, label) for phrase, label in licences.BASE.items() for at in range(len(words))
                  if words[at:at + len(phrase.split())] == phrase.split()]
        starts = [at for at, _ in places]
        row = found[i]
        assert (row["n_words"], row["n_base"]) == (len(words), len(places))
        assert (row["first_word"], row["last_word"]) == (min(starts, default=None), max(starts, default=None))
        assert row["base_labels"] == ",".join(sorted({label for _, label in places}))
        assert set(filter(None, row["base_labels"].split(","))) <= set(row["labels"].split(","))


def test_licence_rules_resolve_overlaps(spark):
    docs = spark.createDataFrame([(1, "Released under the GNU Lesser General Public License, version 2.1."), (2, "SPDX-License-Identifier: MIT")], "doc_id long, text string")
    found = {r["doc_id"]: r["labels"] for r in licences.summary(licences.scan_licences(docs)).collect()}
    assert found == {1: "gpl,lgpl-2.1", 2: "mit"}


def test_versions_of_other_things_are_no_licences(spark):
    texts = ["Our tests run on Python 2.7 and PHP 3, behind the Apache 2 web server", "They won EPL 2-0, an artistic 2 d work",
             "Licensed under Apache 2.0", "the Artistic 2.0 licence", "cc by " * 20_000]
    found = licences.summary(licences.scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))).orderBy("doc_id").collect()
    assert [r["labels"] for r in found] == ["", "", "apache-2.0", "artistic-2.0", "cc-by"]
    assert (found[4]["n_base"], found[4]["last_word"]) == (20_000, 39_998)


def shortest_match(pattern):
    """A text that a rule's pattern matches, without its optional parts."""
    while group := re.search(r"\(\?:([^()|]*)[^()]*\)(\?|\{0,\d\}|\{1,\d\})?", pattern):
        optional = group[2] and group[2] != "{1,8}"
        pattern = pattern[:group.start()] + ("" if optional else group[1]) + pattern[group.end():]
    return re.sub(r".\?", "", pattern.split("|")[0].replace("\\S+", "x").replace("[sc]", "c").replace("[0-9]{2}", "20"))


def test_every_licence_rule_finds_its_own_example(spark):
    patterns = [p for own in licences.rules().values() for _, p, _ in own] + list(licences.BASE)
    texts = [shortest_match(p) for p in patterns]
    assert all(re.fullmatch(p, t) for p, t in zip(patterns, texts))
    texts += ["photo_cc_by.jpg", "_CC BY_", "MPL 2.0", "EUPL-1.2"]
    found = {r["doc_id"]: r for r in licences.summary(licences.scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))).collect()}
    assert [t for i, t in enumerate(texts) if not found[i]["labels"]] == []
    assert [found[i]["n_base"] for i in range(len(texts) - 4, len(texts))] == [1, 1, 0, 0]
    assert [found[i]["labels"] for i in range(len(texts) - 2, len(texts))] == ["mpl-2.0", "eupl-1.2"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_queries_return_a_row_for_each_input_row(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    docs = spark.read.parquet(f"{tables}/documents.parquet").count()
    for query in (queries.document_languages, queries.sharded_documents, queries.contaminated_documents, queries.near_copies,
                  queries.documents_without_repeats, queries.exact_copies, queries.licence_scan):
        assert query(spark, tables).count() == docs, query.__name__
    pages = spark.read.parquet(f"{tables}/pages.parquet").count()
    for query in (queries.archived_pages, queries.page_texts):
        assert query(spark, tables).count() == pages, query.__name__
