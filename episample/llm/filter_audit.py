"""What every subset and every order of up to five filters removes, from one pass over the rows.

Each row becomes a word of 32 bits, one for every subset of the filters, set where the row
survives all filters of that subset. Adding such words bit by bit gives the survivors of all
subsets at once. The sums are made in carry-save form: three words are replaced by their sums
and their carries, position by position, so that only a few words are left to unpack. What a
filter removes at any place of any order is a difference of two of these counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SUBSETS = 32
MOST_FILTERS = 5


def survival_words() -> np.ndarray:
    """For every set of failed filters (as a bit mask) the word of the subsets that let the row pass."""
    subsets = np.arange(SUBSETS)
    passes = (subsets[:, None] & subsets[None, :]) == 0
    return (passes << subsets).sum(1).astype(np.uint32)


def positional_counts(words: np.ndarray) -> np.ndarray:
    """How many of the words have each of their 32 bits set."""
    counts, weight = np.zeros(SUBSETS, np.int64), 1
    while len(words):
        carries = []
        while len(words) >= 3:
            n = len(words) // 3
            a, b, c, rest = words[:n], words[n:2 * n], words[2 * n:3 * n], words[3 * n:]
            differ = a ^ b
            carries.append((a & b) | (differ & c))
            words = np.concatenate([differ ^ c, rest])
        counts += weight * ((words[:, None] >> np.arange(SUBSETS, dtype=np.uint32)) & 1).sum(0, dtype=np.int64)
        words, weight = np.concatenate([np.empty(0, np.uint32), *carries]), 2 * weight
    return counts


def survivors(rows: DataFrame, labels: int) -> DataFrame:
    """part and counts: the survivors of all subsets, of all rows and then of those with each label.

    ``rows`` has part, failed (a bit mask) and one boolean column for each label.
    """
    words = survival_words()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = batch.column(0).dictionary_encode()
            own = words[batch.column(1).to_numpy(zero_copy_only=False)]
            marked = [batch.column(2 + i).to_numpy(zero_copy_only=False).astype(bool) for i in range(labels)]
            order = np.argsort(parts.indices.to_numpy(), kind="stable")
            ends = np.cumsum(np.bincount(parts.indices.to_numpy(), minlength=len(parts.dictionary)))
            found = []
            for at in np.split(order, ends[:-1]) if len(ends) else []:
                chosen = [own[at], *(own[at[m[at]]] for m in marked)]
                found.append(np.concatenate([positional_counts(w) for w in chosen]))
            yield pa.RecordBatch.from_arrays([parts.dictionary, pa.array(found, pa.list_(pa.int64()))], names=["part", "counts"])

    counted = rows.mapInArrow(count, "part string, counts array<long>")
    sums = [F.sum(F.get("counts", F.lit(i))) for i in range(SUBSETS * (labels + 1))]
    return counted.groupBy("part").agg(F.array(*sums).alias("counts"))


def audit(docs: DataFrame, filters: dict[str, Column], part: Column, labels: dict[str, Column]) -> DataFrame:
    """One row for each part, order of the filters and step in it: what that filter does there.

    ``filters`` gives each filter's one-letter name and the condition under which a row fails it,
    ``labels`` the kinds of rows whose loss is counted (as ``<name>_lost``); null conditions are
    false. A null part is the empty string. ``kept`` rows are left after the step and
    ``removed`` ones go in it; ``redundant`` ones fail its filter but went before;
    ``unique_fails`` fail no other filter. ``shapley`` is what the filter removes, summed over
    all orders. Repeated rows count each time, other columns are not read, and an empty table gives no rows.
    """
    if len(filters) > MOST_FILTERS:
        raise ValueError(f"a word of {SUBSETS} bits holds the subsets of {MOST_FILTERS} filters")
    names, kinds = list(filters), list(labels)
    mask = F.lit(0)
    for i, failed in enumerate(filters.values()):
        mask = mask + F.when(failed, 1 << i).otherwise(0)
    rows = docs.select(F.coalesce(part, F.lit("")).alias("part"), mask.alias("failed"),
                       *[F.coalesce(has, F.lit(False)).alias(f"label_{i}") for i, has in enumerate(labels.values())])
    every = (1 << len(names)) - 1
    columns = ["kept", "removed", "redundant", "unique_fails", *(f"{kind}_lost" for kind in kinds), "shapley"]

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        orders = list(permutations(range(len(names))))
        for batch in batches:
            for name, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                left, *marked = np.array(counts).reshape(-1, SUBSETS).tolist()
                shapley = [sum(factorial(s.bit_count()) * factorial(len(names) - 1 - s.bit_count()) * (left[s] - left[s | 1 << f])
                               for s in range(every + 1) if not s >> f & 1) for f in range(len(names))]
                out = []
                for order in orders:
                    before = 0
                    for step, f in enumerate(order, 1):
                        after = before | 1 << f
                        removed = left[before] - left[after]
                        out.append(("".join(names[i] for i in order), step, left[after], removed,
                                    left[0] - left[1 << f] - removed, left[every ^ 1 << f] - left[every],
                                    *(m[before] - m[after] for m in marked), shapley[f]))
                        before = after
                order_, steps, *figures = zip(*out)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(out)), pa.array(order_), pa.array(steps, pa.int32()),
                     *(pa.array(column, pa.int64()) for column in figures)], names=["part", "filter_order", "step", *columns])

    return survivors(rows, len(kinds)).mapInArrow(
        report, "part string, filter_order string, step int, " + ", ".join(f"`{c}` long" for c in columns))


def later_copies(docs: DataFrame, id_col: str, digest_col: str) -> DataFrame:
    """``docs`` with ``later_copy``: whether a smaller id has the same digest.

    Rows look their own id up among the first of each digest, so no task gathers the copies of one text.
    """
    first = docs.groupBy(digest_col).agg(F.min(id_col).alias(id_col)).filter(F.col(id_col).isNotNull()).withColumn("_first", F.lit(True))
    return docs.join(first, [id_col, digest_col], "left").withColumn(
        "later_copy", F.col("_first").isNull() & F.col(id_col).isNotNull()).drop("_first")
