"""Exact deduplication through an extendible-hash index.

The 64-bit key of a text is the head of its SHA-256 after white space is deleted. A directory
over the keys' leading bits sends every text to a bucket; a bucket with too many bytes is
split by one more bit, doubling the directory where that bit is new. One task owns each
bucket, that is one range of keys: it reads its texts in key order, keeps a chain of different
texts for keys that collide and compares bytes. Each task that reads documents first merges
the copies it sees, so that even a text which fills a third of the table reaches its owner as
a few entries. The finished index, one row per distinct text, lies in the shared folder.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from episample.llm.rows import ROW, with_row
from episample.session import cut_lineage

SPACES = b" \t\n\v\f\r"
#: Bytes of text that a bucket may hold; the index has one task per bucket.
BUCKET_BYTES = 48 << 20
#: Leading bits that the directory may use. Beyond 2^DEPTH buckets they grow with the table instead of
#: the directory; a task reads its bucket in key order and spills, so a large one needs no more memory.
DEPTH = 16


def text_keys(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """doc_id, n_chars, text_sha256 (of the text without white space), key, n_bytes and the row of each document."""
    source = with_row(docs).select(F.col(id_col).alias("doc_id"), ROW, F.coalesce(text_col, F.lit("")).alias("text"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(2).to_pylist()
            bare = [t.encode().translate(None, SPACES) for t in texts]
            sums = [hashlib.sha256(b).digest() for b in bare]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(map(len, texts), pa.int64()), pa.array(map(len, bare), pa.int64()),
                 pa.array([int.from_bytes(s[:8], "big", signed=True) for s in sums], pa.int64()), pa.array([s.hex() for s in sums])],
                names=["doc_id", ROW, "n_chars", "n_bytes", "key", "text_sha256"])

    kinds = {f.name: f.dataType.simpleString() for f in source.schema}
    return source.mapInArrow(digest, f"doc_id {kinds['doc_id']}, {ROW} {kinds[ROW]}, n_chars long, n_bytes long, key long, text_sha256 string")


def directory(keys: DataFrame, bucket_bytes: int) -> np.ndarray:
    """The smallest key of each bucket, in order.

    Starts with one bucket and splits overfull ones, using the bytes per key prefix. The
    prefixes are a few bits longer than an even spread needs, and at most DEPTH bits, so no
    more than 2^DEPTH sizes reach the driver. A bucket of one such prefix is left as it is.
    """
    total = keys.agg(F.sum("n_bytes")).first()[0] or 0
    depth = min(DEPTH, max(1, (total // bucket_bytes).bit_length() + 2))
    prefix = F.shiftright("key", 64 - depth)
    size = {r[0]: r[1] for r in keys.groupBy(prefix).agg(F.sum("n_bytes")).collect()}
    half = 1 << (depth - 1)
    filled = np.concatenate([[0], np.cumsum([size.get(p, 0) for p in range(-half, half)])])
    starts, open_buckets = [], [(0, 2 * half)]
    while open_buckets:
        low, high = open_buckets.pop()
        if filled[high] - filled[low] > bucket_bytes and high - low > 1:
            middle = (low + high) // 2
            open_buckets += [(middle, high), (low, middle)]
        else:
            starts.append((low - half) << (64 - depth))
    return np.array(starts, np.int64)


def better(a: tuple, b: tuple) -> tuple:
    """The entry whose document stays: the longest text, then the smallest id, then the first row."""
    def rank(e: tuple) -> tuple:
        return -e[0], e[1] is None, e[1] if e[1] is not None else 0, e[2]["file"], e[2]["line"]
    return min(a, b, key=rank)


def build_index(docs: DataFrame, starts: np.ndarray, id_col: str, text_col: str) -> DataFrame:
    """One row per distinct text: text_sha256, group_size, and keep_id and keep_row of the document that stays."""
    source = with_row(docs).select(F.col(id_col).alias("doc_id"), ROW, F.coalesce(text_col, F.lit("")).alias("text"))
    kinds = {f.name: f.dataType.simpleString() for f in source.schema}

    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[bytes, list] = {}
            for doc_id, row, text in zip(*(c.to_pylist() for c in batch.columns)):
                entry = found.setdefault(text.encode().translate(None, SPACES), [0, (len(text), doc_id, row)])
                entry[0] += 1
                entry[1] = better(entry[1], (len(text), doc_id, row))
            keys = np.array([int.from_bytes(hashlib.sha256(b).digest()[:8], "big", signed=True) for b in found], np.int64)
            best = [e[1] for e in found.values()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.searchsorted(starts, keys, "right") - 1, pa.int32()), pa.array(keys), pa.array(found, pa.binary()),
                 pa.array([e[0] for e in found.values()], pa.int64()), pa.array([b[0] for b in best], pa.int64()),
                 pa.array([b[1] for b in best], batch.column(0).type), pa.array([b[2] for b in best], batch.column(1).type)],
                names=["bucket", "key", "bare", "copies", "n_chars", "doc_id", ROW])

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chain: dict[bytes, list] = {}  # of one key: copies and the best document of each text
        at = None
        for batch in batches:
            done = []
            for key, bare, copies, n_chars, doc_id, row in zip(*(c.to_pylist() for c in batch.columns[1:])):
                if key != at:
                    done += chain.items()
                    chain, at = {}, key
                entry = chain.setdefault(bare, [0, (n_chars, doc_id, row)])
                entry[0] += copies
                entry[1] = better(entry[1], (n_chars, doc_id, row))
            yield index_rows(done, batch.column(5).type, batch.column(6).type)
            kinds_of = batch.column(5).type, batch.column(6).type
        if chain:
            yield index_rows(list(chain.items()), *kinds_of)

    def index_rows(done: list, id_kind: pa.DataType, row_kind: pa.DataType) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([hashlib.sha256(bare).hexdigest() for bare, _ in done], pa.string()),
             pa.array([e[0] for _, e in done], pa.int64()), pa.array([e[1][1] for _, e in done], id_kind),
             pa.array([e[1][2] for _, e in done], row_kind)], names=["text_sha256", "group_size", "keep_id", "keep_row"])

    entries = source.mapInArrow(enter, f"bucket int, key long, bare binary, copies long, n_chars long, doc_id {kinds['doc_id']}, {ROW} {kinds[ROW]}")
    owned = entries.repartitionById(len(starts), "bucket").sortWithinPartitions("key")
    return owned.mapInArrow(own, f"text_sha256 string, group_size long, keep_id {kinds['doc_id']}, keep_row {kinds[ROW]}")


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """doc_id, keep_id, group_size, kept, text_sha256 and the row of every document.

    Texts are equal if they are identical without white space; null counts as empty. Of equal
    texts the one with the most characters stays, then the smallest id (null last), then the
    first row, so repeated rows leave one. Other columns are not read; an empty table gives
    no rows.
    """
    keys = cut_lineage(text_keys(docs, id_col, text_col))
    index = cut_lineage(build_index(docs, directory(keys, bucket_bytes), id_col, text_col))
    return keys.join(index, "text_sha256").select(
        "doc_id", "keep_id", "group_size", (F.col(ROW) == F.col("keep_row")).alias("kept"), "text_sha256", ROW)
