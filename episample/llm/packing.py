"""Packing tokenised documents into training sequences of one fixed length.

Documents are tokenised where they lie and cut at the sequence length. Only the histogram
of piece lengths (one count per length) reaches the driver, which packs it shortest pack
first: lengths are placed longest first, each into the pack with the most room, and whole
groups of equal packs are filled at once by changing the count of their pattern. The
patterns are then joined back to the pieces by each piece's rank among those of its length.
"""

from __future__ import annotations

import heapq
import json
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from typing import TYPE_CHECKING

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from episample.session import cut_lineage

if TYPE_CHECKING:
    from tokenizers import Tokenizer

#: Unicode white space; Python's own ``\s`` also holds the separators 1C to 1F.
SPACE = r"\t-\r \x85\xa0  -     　"
#: A Latin word with the space before it; else a run without white space, or of it. Byte-level BPE
#: never merges across their borders.
CHUNK = re.compile(rf" ?[A-Za-zÀ-ÖØ-öø-ÿ]+(?![^\x00-@\[-`{{-\x7f])| ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
WORD = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
#: Byte-level BPE writes each byte as a printable character: itself, or one from U+0100 on.
PRINTED = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_CHARS = {b: 256 + n for n, b in enumerate(sorted(set(range(256)) - set(PRINTED)))}
SPACE_CHAR = chr(BYTE_CHARS[ord(" ")])
#: Documents whose pieces a Python worker holds at once.
TOGETHER = 250
#: Encoded chunks that a Python worker remembers, and the most characters of one: a text without spaces is a single chunk.
CHUNK_CACHE, CHUNK_CHARS = 250_000, 100
PIECE_SCHEMA = "start long, length long, ids_crc32 long, doc_tokens long"


class ChunkIds(dict[str, bytes]):
    """The little-endian 32-bit ids of chunks, which are encoded when they are first looked up."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.encode, self.tokenize = tokenizer.encode, tokenizer.model.tokenize

    def __missing__(self, chunk: str) -> bytes:
        if WORD.fullmatch(chunk):  # one piece of the splitting before the merges
            printed = chunk.replace(" ", SPACE_CHAR) if chunk.isascii() else chunk.encode().decode("latin-1").translate(BYTE_CHARS)
            ids = [t.id for t in self.tokenize(printed)]
        else:
            ids = self.encode(chunk, add_special_tokens=False).ids
        found = array("I", ids).tobytes()
        if len(chunk) <= CHUNK_CHARS:
            if len(self) >= CHUNK_CACHE:
                self.clear()
            self[chunk] = found
        return found


class ChunkEncoder:
    """Encodes texts to little-endian 32-bit ids, encoding each distinct chunk once."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        # Added tokens are cut out of a text before anything else.
        added = [re.escape(t["content"]) for t in json.loads(tokenizer_json).get("added_tokens", [])]
        self.added = re.compile(f"({'|'.join(added)})") if added else None
        self.known = ChunkIds(Tokenizer.from_str(tokenizer_json))

    def __call__(self, texts: pa.Array) -> Iterator[bytes]:
        for text in texts:
            yield b"".join(map(self.known.__getitem__, self.chunks(text.as_py())))

    def chunks(self, text: str) -> list[str]:
        """Parts of a text that are encoded on their own."""
        if not self.added or not self.added.search(text):
            return CHUNK.findall(text)
        parts = self.added.split(text)  # every other one is an added token
        return [chunk for i, part in enumerate(parts) for chunk in ([part] if i % 2 else CHUNK.findall(part))]


@lru_cache(1)
def worker_encoder(tokenizer_json: str) -> ChunkEncoder:
    """The encoder of this Python worker, whose tasks share it: loading one takes longer than encoding a small partition."""
    return ChunkEncoder(tokenizer_json)


def token_pieces(docs: DataFrame, tokenizer_json: str, id_col: str, text_col: str,
                 capacity: int, end_id: int, with_ids: bool = False, by: str | None = None) -> DataFrame:
    """One row per piece of at most ``capacity`` ids; each document ends with ``end_id``.

    A null text counts as empty and gives the one piece that holds ``end_id``. ``with_ids``
    adds the ids themselves, and ``by`` names a text column that pieces keep.
    """
    blob = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    end = np.array([end_id], "<u4").tobytes()
    source = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), *[by] * bool(by))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = worker_encoder(blob.value)
        for batch in (b.slice(first, TOGETHER) for b in batches for first in range(0, len(b), TOGETHER)):
            of, rows, ids = [], [], []
            for i, found in enumerate(encode(batch.column(1))):
                found += end
                total = len(found) // 4
                for start in range(0, total, capacity):
                    piece = found[4 * start:4 * (start + capacity)]
                    of.append(i)
                    rows.append((start, len(piece) // 4, zlib.crc32(piece), total))
                    if with_ids:
                        ids.append(np.frombuffer(piece, "<i4"))
            columns = [pa.array(c, pa.int64()) for c in zip(*rows)] or [pa.array([], pa.int64())] * 4
            out = [batch.column(0).take(pa.array(of, pa.int64())), *columns]
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
            if with_ids:
                out.append(pa.array(ids, pa.list_(pa.int32())))
                names.append("ids")
            if by:
                out.append(batch.column(2).take(pa.array(of, pa.int64())))
                names.append(by)
            yield pa.RecordBatch.from_arrays(out, names=names)

    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(cut, f"doc_id {kind}, {PIECE_SCHEMA}" + ", ids array<int>" * with_ids + f", `{by}` string" * bool(by))


def pack_histogram(counts: dict[int, int], capacity: int) -> list[tuple[int, list[int]]]:
    """Patterns of lengths and how many packs follow each, shortest pack first.

    The pack with the most room is tried for every length; if it has none, no other has, and
    new packs are opened. Each step splits at most one pattern, so there are at most twice as
    many patterns as lengths that are placed.
    """
    packs: list[tuple[int, int, int, list[int]]] = []  # used, a number that breaks ties, count, lengths
    made = 0
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            made += 1
            if packs and packs[0][0] + length <= capacity:
                used, tie, n, pattern = heapq.heappop(packs)
                if n > left:
                    heapq.heappush(packs, (used, tie, n - left, pattern))
                filled = min(n, left)
            else:
                used, filled, pattern = 0, left, []
            heapq.heappush(packs, (used + length, made, filled, [*pattern, length]))
            left -= filled
    return [(n, pattern) for _, _, n, pattern in sorted(packs)]


def slots(patterns: list[tuple[int, list[int]]]) -> pd.DataFrame:
    """For each place in a pattern, the ranks of the pieces that take it in the pattern's packs."""
    taken: dict[int, int] = {}
    rows, sequence = [], 0
    for n, pattern in patterns:
        offset = 0
        for length in pattern:
            first = taken.get(length, 0)
            rows.append((length, first, sequence, offset))
            taken[length] = first + n
            offset += length
        sequence += n
    table = pd.DataFrame(rows, columns=["length", "first", "sequence", "offset"], dtype="int64")
    return table.sort_values(["length", "first"], ignore_index=True)


def rank_in_length(pieces: DataFrame) -> DataFrame:
    """Adds ``rank``, 0 upwards among the pieces of one length (and group, which ``kind`` tells apart).

    ``pieces`` is a checkpoint, whose partitions stay as they are. Pieces are ranked within
    their partition and length and moved up by the counts of the partitions before, so a
    length that many documents share is never gathered in one task.
    """
    placed = pieces.withColumns({"part": F.spark_partition_id(), "line": F.monotonically_increasing_id()})
    before = Window.partitionBy("kind").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ahead = (placed.groupBy("kind", "part").count()
             .select("kind", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("ahead")))
    local = F.row_number().over(Window.partitionBy("kind", "part").orderBy("line")) - 1
    return (placed.withColumn("local", local).join(ahead, ["kind", "part"])
            .withColumn("rank", F.col("ahead") + F.col("local")).drop("part", "line", "ahead", "local"))


def pack_documents(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = 2048, end_id: int = 1, with_ids: bool = False, by: str | None = None) -> DataFrame:
    """Every piece of every document with its sequence and its offset there.

    Returns doc_id, start, length, ids_crc32, doc_tokens, sequence_id and offset (and ids).
    Null texts count as empty; repeated rows and ids are packed like any others; an empty
    table gives no rows. ``by`` names a text column with few values, such as the language: a
    sequence then holds documents of one value only, which is returned too. Other columns of
    ``docs`` are not read.
    """
    pieces = cut_lineage(token_pieces(docs, tokenizer_json, id_col, text_col, capacity, end_id, with_ids, by))
    counts: dict[str | None, dict[int, int]] = {}
    for r in pieces.groupBy((F.col(by) if by else F.lit(None).cast("string")).alias("of"), "length").count().collect():
        counts.setdefault(r["of"], {})[r["length"]] = r["count"]
    values = sorted(v for v in counts if v is not None)
    tables, sequences, step = [], 0, capacity + 1
    for n, value in enumerate([None, *values]):
        patterns = pack_histogram(counts.get(value, {}), capacity)
        tables.append(slots(patterns).assign(length=lambda t: t["length"] + n * step, sequence=lambda t: t["sequence"] + sequences))
        sequences += sum(packs for packs, _ in patterns)
    table = docs.sparkSession.sparkContext.broadcast(pd.concat(tables, ignore_index=True))
    group = F.coalesce(F.array_position(F.array(*map(F.lit, values)), F.col(by)), F.lit(0)) if values else F.lit(0)
    pieces = pieces.withColumn("kind", group * step + F.col("length"))

    @F.pandas_udf("sequence_id long, offset long")
    def place(kind: pd.Series, rank: pd.Series) -> pd.DataFrame:
        slot, wide = table.value, 1 << 44
        at = np.searchsorted(slot["length"].to_numpy() * wide + slot["first"].to_numpy(),
                             kind.to_numpy() * wide + rank.to_numpy(), side="right") - 1
        found = slot.iloc[at]
        return pd.DataFrame({"sequence_id": found["sequence"].to_numpy() + rank.to_numpy() - found["first"].to_numpy(),
                             "offset": found["offset"].to_numpy()})

    at: Column = place("kind", "rank")
    out = rank_in_length(pieces).withColumn("at", at)
    return out.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "at.sequence_id", "at.offset",
                      *["ids"] * with_ids, *[by] * bool(by))
