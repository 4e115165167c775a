"""The corpus pipeline's stages and its result. All texts here are made up for the tests."""

import zlib

import numpy as np

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string"


def test_unlabelled_documents_stay(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, "12 -- 34", None), (3, None, None), (4, "другой текст", None)], SCHEMA)
    found = corpus_pipeline.drop_unreadable(spark, docs, "").collect()
    assert {(r["doc_id"], r["lang_pred"]) for r in found} == {(1, "und"), (4, "und")}


def test_result_holds_the_packed_tokens(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, "word " * 5000, None)], SCHEMA)
    found = corpus_pipeline.STAGES[-1][1](spark, docs, "").collect()
    assert sum(len(r["ids"]) for r in found if r["doc_id"] == 2) > 2048
    assert all(len(r["ids"]) == r["length"] and zlib.crc32(np.array(r["ids"], "<u4").tobytes()) == r["ids_crc32"] for r in found)


def test_sequences_hold_one_language(spark):
    rows = [(n, "word " * (100 + n), ["en", "de", None][n % 3]) for n in range(60)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumnRenamed("lang", "lang_pred")
    found = corpus_pipeline.pack(spark, docs, "").toPandas()
    assert (found.fillna({"lang_pred": "-"}).groupby("sequence_id")["lang_pred"].nunique() == 1).all()
    assert {r.doc_id: r.lang_pred or None for r in found.itertuples()} == {n: lang for n, _, lang in rows}
    for _, pieces in found.sort_values("offset").groupby("sequence_id"):
        assert [*pieces["offset"]] == [0, *pieces["length"].cumsum()[:-1]] and pieces["length"].sum() <= 2048
    assert sorted(found["sequence_id"].unique()) == list(range(found["sequence_id"].nunique()))
