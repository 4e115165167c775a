"""Finding benchmark text inside documents with an Aho-Corasick automaton.

Words are compared after lower-casing A to Z and dropping ASCII punctuation. A benchmark item
is found where 13 of its consecutive words stand in a document (all of them, if it has fewer).
The automaton does not hold every such window: any 13 consecutive words hold a whole block of
7 words that starts at a multiple of 7, so it holds those blocks, about as many characters as
the items have, and a hit is widened word by word to the whole common run.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from episample.session import cut_lineage

WINDOW = 13
BLOCK = (WINDOW + 1) // 2
#: Characters of benchmark text in one automaton; more text is searched in several passes.
AUTOMATON_CHARS = 4_000_000
#: ASCII bytes that are no part of a word become spaces, capitals small; other bytes stay.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
WORD = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")
HITS = "array<struct<item_id:string,first_word:long,last_word:long,start:long,end:long>>"


def fold(text: str) -> list[str]:
    """The words of a text; each byte stands for one character."""
    return text.encode("utf-8", "surrogatepass").translate(FOLD).decode("latin-1").split(" ")


class ItemFinder:
    """Finds the runs of words that a text shares with benchmark items."""

    def __init__(self, items: list[tuple[str | None, str]]):
        import ahocorasick

        self.items = [(i, [w for w in fold(text) if w]) for i, text in items]
        places: dict[str, list[tuple[int, int, int]]] = {}
        for n, (_, words) in enumerate(self.items):
            size = BLOCK if len(words) >= WINDOW else len(words)
            for k in range(0, len(words) - size + 1, size) if size else ():
                places.setdefault(f" {' '.join(words[k:k + size])} ", []).append((n, k, size))
        self.automaton = ahocorasick.Automaton()
        for block, at in places.items():
            self.automaton.add_word(block, at)
        self.automaton.make_automaton()

    def __call__(self, words: list[str]) -> list[tuple[str | None, int, int]]:
        """(item, first word, last word) of each common run that holds a whole window."""
        if not len(self.automaton):
            return []
        line = f" {' '.join(words)} "
        runs, seen = [], {}
        after = counted = 0
        for end, places in self.automaton.iter(line):
            after += line.count(" ", counted, end)  # words up to the block's end
            counted = end
            for n, k, size in places:
                item_id, item = self.items[n]
                first = after - size
                if seen.get((n, first - k), -1) >= first:
                    continue  # within the run found last on this diagonal
                low, high = 0, size
                while low < min(k, first) and item[k - low - 1] == words[first - low - 1]:
                    low += 1
                while k + high < len(item) and first + high < len(words) and item[k + high] == words[first + high]:
                    high += 1
                seen[n, first - k] = first + high - 1
                if low + high >= min(WINDOW, len(item)):
                    runs.append((item_id, first - low, first + high - 1))
        return runs


def find_items(docs: DataFrame, items: DataFrame, text_col: str = "text",
               item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """``docs`` with n_words and hits: item, first and last word, and the span in the original text.

    Null and empty texts have no words and no hits; items without words are found nowhere.
    Repeated items are each found. Existing columns named n_words or hits are replaced.
    The items reach the executors in passes of at most AUTOMATON_CHARS characters.
    """
    items = items.select(F.col(item_id).cast("string"), F.coalesce(item_text, F.lit("")))
    size = items.agg(F.sum(F.length(items.columns[1]))).first()[0] or 0
    passes = 1 + size // AUTOMATON_CHARS
    docs = docs.drop("n_words", "hits").withColumns({"n_words": F.lit(0).cast("long"), "hits": F.array().cast(HITS)})
    for n in range(passes):
        block = items.filter(F.pmod(F.xxhash64(*items.columns), F.lit(passes)) == n)
        docs = scan(docs, text_col, [tuple(r) for r in block.collect()])
        if n < passes - 1:
            docs = cut_lineage(docs)
    return docs


def scan(docs: DataFrame, text_col: str, items: list[tuple[str | None, str]]) -> DataFrame:
    """One pass over the texts, adding the hits of some items."""
    held = docs.sparkSession.sparkContext.broadcast(items)
    kind = pa.list_(pa.struct([("item_id", pa.string()), *[(c, pa.int64()) for c in ("first_word", "last_word", "start", "end")]]))
    at, words_at, hits_at = (docs.columns.index(c) for c in (text_col, "n_words", "hits"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = ItemFinder(held.value)
        for batch in batches:
            n_words, hits = [], []
            for text, before in zip(batch.column(at), batch.column(hits_at)):
                text = text.as_py() or ""
                words = [w for w in fold(text) if w]
                runs = find(words)
                spans = [m.span() for m in WORD.finditer(text)] if runs else []
                n_words.append(len(words))
                hits.append((before.as_py() if len(before) else [])
                            + [{"item_id": i, "first_word": a, "last_word": b, "start": spans[a][0], "end": spans[b][1]}
                               for i, a, b in runs])
            columns = batch.columns
            columns[words_at], columns[hits_at] = pa.array(n_words, pa.int64()), pa.array(hits, kind)
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names)

    return docs.mapInArrow(search, docs.schema)


def contamination(found: DataFrame) -> DataFrame:
    """Adds n_hit, n_items, items_sha256 and contaminated to what :func:`find_items` returns.

    A document is contaminated if a twentieth of its words or more lie in benchmark text.
    """
    hit = F.size(F.array_distinct(F.flatten(F.transform("hits", lambda h: F.sequence(h.first_word, h.last_word)))))
    ids = F.array_sort(F.array_distinct("hits.item_id"))
    return found.withColumns({
        "n_hit": F.when(F.size("hits") > 0, hit).otherwise(0).cast("long"), "n_items": F.size(ids).cast("long"),
        "items_sha256": F.sha2(F.array_join(ids, ","), 256),
    }).withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * 20 >= F.col("n_words")))
