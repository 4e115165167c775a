"""Removing passages that repeat across documents, by sliding runs of sentences.

Every run of consecutive sentences in every document is hashed, and the hashes meet in one
shuffle. Of a run that occurs again one place stays, and the sentences of all others are
removed. Runs are counted before they are joined, so a passage that fills a large part of the
table is gathered nowhere.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from episample.llm.rows import ROW, with_row
from episample.session import checkpoint_dir

#: Tasks that share the places of one run.
SALTS = 8
SPANS = "array<struct<start:int,end:int>>"
#: Marks that end a sentence, those of Chinese, Japanese, Hindi, Urdu and Arabic among them.
MARKS = ".!?。！？｡।॥۔؟"
#: A sentence ends with its mark and the space after it, or with the line; in Thai, with a space.
THAI = "[\u0e00-\u0e7f]"
SENTENCE = re.compile(rf"(?:[^{MARKS}\n\u0e00-\u0e7f]++|{THAI}++(?! {THAI}))*+(?:{THAI}++ |[{MARKS}]+|\n|$)\s*")
#: Where words have no space between them, so many characters count as one.
WORD_CHARS = 12
#: Sentences in a run and words that it needs, as shorter runs repeat by chance. LONG words are enough alone.
RUN = 2
MIN_WORDS = 20
LONG = 30


def sentences(text: str) -> list[tuple[int, int]]:
    """The spans of the sentences, which together cover the text."""
    return [m.span() for m in SENTENCE.finditer(text) if m.end() > m.start()]


def runs(text: str, size: int = RUN, min_words: int = MIN_WORDS, long: int = LONG) -> Iterator[tuple[int, int, int]]:
    """(hash, first sentence, sentences) of the shortest sufficient runs from each sentence on and up to each.

    So every sentence of a sufficient passage lies in a run that does not leave the passage. A
    run suffices with ``size`` sentences and ``min_words`` words, or with ``long`` words. Case
    and white space don't count.
    """
    words = [" ".join(text[a:b].lower().split()) for a, b in sentences(text)]
    counts = [max(w.count(" ") + 1, len(w) // WORD_CHARS) if w else 0 for w in words]
    ends: list[int] = []  # of the shortest run from each sentence on
    end = held = 0
    for first in range(len(words)):
        while end < len(words) and held < long and (end - first < size or held < min_words):
            held += counts[end]
            end += 1
        if held < long and (end - first < size or held < min_words):
            break
        ends.append(end)
        held -= counts[first]
    for first, (end, later) in enumerate(zip(ends, [*ends[1:], len(words) + 1])):
        for stop in range(end, max(end + 1, later)):  # ends that no run from a later sentence reaches
            digest = hashlib.blake2b(" ".join(words[first:stop]).encode("utf-8", "replace"), digest_size=8).digest()
            yield int.from_bytes(digest, "little", signed=True), first, stop - first


def post_runs(docs: DataFrame, size: int, min_words: int, long: int) -> DataFrame:
    """key, doc_id, row, first and size of every run, written once to the shared folder."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                found = [(i, *r) for i, text in enumerate(part.column(2).to_pylist()) for r in runs(text, size, min_words, long)]
                of, keys, first, held = zip(*found) if found else ((), (), (), ())
                of = pa.array(of, pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys, pa.int64()), part.column(0).take(of), part.column(1).take(of), pa.array(first, pa.int32()), pa.array(held, pa.int32())],
                    names=["key", "doc_id", ROW, "first", "size"])

    kinds = {f.name: f.dataType.simpleString() for f in docs.schema}
    path = f"{checkpoint_dir(docs.sparkSession)}/runs-{uuid.uuid4()}"
    docs.mapInArrow(hashed, f"key long, doc_id {kinds['doc_id']}, {ROW} {kinds[ROW]}, first int, size int").write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def spans(texts: pd.Series, found: pd.Series) -> pd.Series:
    """The parts of each text that its runs cover, as character offsets in order."""
    def of(text: str, own: list | None) -> list[dict]:
        if own is None:
            return []
        at, out = sentences(text), []
        for i in sorted({i for r in own for i in range(r["first"], r["first"] + r["size"])}):
            if out and out[-1]["end"] == at[i][0]:
                out[-1]["end"] = at[i][1]
            else:
                out.append({"start": at[i][0], "end": at[i][1]})
        return out

    return pd.Series([of(t, r) for t, r in zip(texts, found)], dtype=object)


def without(texts: pd.Series, removed: pd.Series) -> pd.Series:
    """Each text without some spans."""
    def cut(text: str, gone: list) -> str:
        ends = [0, *[x for r in gone for x in (r["start"], r["end"])], len(text)]
        return "".join(text[a:b] for a, b in zip(ends[::2], ends[1::2]))

    return pd.Series([cut(t, r) for t, r in zip(texts, removed)], dtype=object)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = RUN,
                   min_words: int = MIN_WORDS, long: int = LONG) -> DataFrame:
    """``docs`` with the text cut, and ``removed``: the spans cut from the original text.

    A passage stays where it stands first in the document with the smallest id (then the first
    row). Documents without a repeated run keep their text as it is, null and empty ones
    included; of whole copies that hold a run all but one lose theirs. Other columns stay; one named
    ``removed`` is replaced. An empty table gives no rows.
    """
    source = with_row(docs.drop("removed"))
    texts = source.select(F.col(id_col).alias("doc_id"), ROW, F.coalesce(text_col, F.lit("")).alias("text"))
    postings = post_runs(texts, size, min_words, long)
    place = F.struct("doc_id", ROW, "first")
    # A run may fill a large part of the table, so the places of each are dealt to several tasks.
    salts = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")
    again = postings.groupBy("key").agg(F.min(place).alias("at"), F.count("*").alias("n")).filter("n > 1").select("key", "at", salts)
    dealt = postings.withColumn("salt", F.pmod(F.xxhash64(ROW), F.lit(SALTS)).cast("int"))
    cut = (dealt.join(again, ["key", "salt"]).filter(place != F.col("at")).groupBy(ROW)
           .agg(F.collect_set(F.struct("first", "size")).alias("_runs")))
    whole = F.coalesce(text_col, F.lit(""))
    removed = F.when(F.col("_runs").isNotNull(), F.pandas_udf(spans, SPANS)(whole, "_runs"))
    told = source.join(cut, ROW, "left").withColumn("removed", F.coalesce(removed, F.array().cast(SPANS)))
    text = F.when(F.size("removed") > 0, F.pandas_udf(without, "string")(whole, "removed")).otherwise(F.col(text_col))
    return told.select(*[text.alias(c) if c == text_col else F.col(c) for c in docs.columns if c != "removed"], "removed")
