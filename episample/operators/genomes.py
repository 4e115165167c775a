"""Finds sequences that differ at almost no site, and the closest known ones of new sequences.

Unknown bases match anything. Sequences of one organism are mostly alike, so each is kept as its
changes against the most frequent bases and its runs of unknown ones. Two sequences differ at
every site that either has changed, less those that the other has changed too or doesn't know. The
changes up to each site and the unknown bases at it are counted once for a block of sequences, so
one sequence is compared with the whole block by adding the few rows of its own gaps and changes.

Where groups are wanted, a task reports only links that join groups it has not joined yet.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from episample.operators.groups import linked_groups
from episample.session import cut_lineage

#: Sequences on each side that one task compares at a time.
BLOCK = 20_000
#: Sites at which a task holds counts of a whole block; it takes a block of longer sequences in parts.
SITES = 2048
#: Pairs whose shares of differing sites are worked out at a time.
PAIRS = 100_000
UNKNOWN = 4
#: The code of each byte: 0 to 3 for A, C, G and T, else unknown.
CODES = np.full(256, UNKNOWN, np.uint8)
CODES[[ord(c) for c in "ACGT"]] = range(4)


def comparable(sequence: Column) -> Column:
    """The sequence in upper case, other characters than A, C, G and T as N, without unknown ends."""
    return F.regexp_replace(F.regexp_replace(F.translate(sequence, "acgt", "ACGT"), "(?s)[^ACGT]", "N"), "N+$", "")


def common_bases(seqs: DataFrame) -> np.ndarray:
    """The most frequent known base at each site, so that sequences have few changes against them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((UNKNOWN + 1, 0), np.int64)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                own = CODES[np.frombuffer(text.encode(), np.uint8)]
                total = np.pad(total, ((0, 0), (0, max(0, len(own) - total.shape[1]))))
                total[own, np.arange(len(own))] += 1
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.shape[1])), *map(pa.array, total[:UNKNOWN])], names=["site", *"ACGT"])

    counts = seqs.select("sequence").mapInArrow(count, "site long, A long, C long, G long, T long")
    sums = counts.groupBy("site").agg(*[F.sum(base).alias(base) for base in "ACGT"]).orderBy("site").collect()
    return np.array([row[1:] for row in sums], np.int64).reshape(-1, UNKNOWN).argmax(1).astype(np.uint8)


def with_changes(seqs: DataFrame, base: np.ndarray) -> DataFrame:
    """id, changes against ``base`` (site * 4 + base) and gaps (first and end of each unknown run, the last one open)."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            changes, gaps = [], []
            for text in batch.column(1).to_pylist():
                own = CODES[np.frombuffer(text.encode(), np.uint8)]
                common = np.zeros(len(own), np.uint8)
                common[:len(base)] = base[:len(own)]
                at = np.flatnonzero((own != common) & (own != UNKNOWN))
                changes.append(4 * at + own[at])
                # The end of a sequence is followed by unknown bases only.
                gaps.append(np.flatnonzero(np.diff(own == UNKNOWN, prepend=False, append=True)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(changes, pa.list_(pa.int32())), pa.array(gaps, pa.list_(pa.int32()))],
                                             names=["id", "changes", "gaps"])

    return seqs.select("id", "sequence").mapInArrow(compare, "id string, changes array<int>, gaps array<int>")


def flat(table: pa.Table, name: str) -> tuple[np.ndarray, np.ndarray]:
    """The values of a list column in one array, and where each row's begin (and the last one's end)."""
    sizes = pc.list_value_length(table[name]).to_numpy()
    return pc.list_flatten(table[name]).to_numpy().astype(np.int64), np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def running_sums(sites: np.ndarray, places: np.ndarray, starts: np.ndarray, kind: np.dtype, values: np.ndarray | int = 1) -> np.ndarray:
    """A row for each of some sites: the sum of ``values`` at each sequence's ``places`` up to it."""
    n = len(starts) - 1
    sums = np.zeros((len(sites) + 1, n), kind)
    np.add.at(sums, (np.searchsorted(sites, places), np.repeat(np.arange(n), np.diff(starts))), values)
    for before, row in zip(sums, sums[1:-1]):
        row += before
    return sums[:-1]


def differences(some: pa.Table, others: pa.Table) -> Iterator[np.ndarray]:
    """For each sequence of ``some`` the number of sites at which each of ``others`` differs from it."""
    (changes, first), (gaps, run) = flat(some, "changes"), flat(some, "gaps")
    (codes, starts), n = flat(others, "changes"), len(others)
    own, owner = np.diff(first), np.repeat(np.arange(n), np.diff(starts))
    # Rows of the smallest type that holds every number of differences are the quickest to add. Sums on the way
    # may wrap around.
    kind = np.min_scalar_type(own.max(initial=0) + np.diff(starts).max(initial=0))
    ends, end = np.unique(gaps, return_inverse=True)
    changed = running_sums(ends, codes // 4 + 1, starts, kind)
    # A change makes no further difference to others that don't know its site (an odd number of runs' firsts
    # and ends lie up to it) or have changed it too.
    sites, site = np.unique(changes // 4, return_inverse=True)
    settled = running_sums(sites, *flat(others, "gaps"), kind)
    settled &= 1
    both = np.isin(codes // 4, sites)
    settled[np.searchsorted(sites, codes[both] // 4), owner[both]] = 1
    order = np.argsort(codes, kind="stable")
    owner, codes = owner[order], codes[order]
    low, high = (np.searchsorted(codes, changes, side).tolist() for side in ("left", "right"))
    end, site = end.tolist(), site.tolist()
    for i in range(len(some)):
        differ = np.full(n, own[i], kind)
        # Changes of the others count up to the first end of this one's gaps, between the second and third, and so on.
        for row in end[run[i]:run[i + 1]:2]:
            differ += changed[row]
        for row in end[run[i] + 1:run[i + 1]:2]:
            differ -= changed[row]
        for at in range(first[i], first[i + 1]):
            differ -= settled[site[at]]
            if low[at] < high[at]:
                differ[owner[low[at]:high[at]]] -= 1
        yield differ


def parts(some: pa.Table, others: pa.Table, size: int) -> Iterator[tuple[int, pa.Table]]:
    """``others`` in growing slices, each with its first row, whose counts at all sites of ``some`` fit into memory."""
    most, start = max(1, BLOCK * SITES // int(flat(some, "gaps")[0].max(initial=1))), 0
    while start < len(others):
        yield start, others.slice(start, min(size, most))
        start, size = start + min(size, most), 16 * size


def signs(starts: np.ndarray) -> np.ndarray:
    """1 and -1 in turn for each row's gaps: known bases lie before the first end, between the second and third, and so on."""
    return 1 - 2 * ((np.arange(starts[-1]) - np.repeat(starts[:-1], np.diff(starts))) % 2)


def known_before(ends: np.ndarray, others: pa.Table) -> np.ndarray:
    """A row for each of some ends: how many bases each of ``others`` knows before it."""
    gaps, starts = flat(others, "gaps")
    kind = np.min_scalar_type(max(ends.max(initial=0), gaps.max(initial=0)))
    known = running_sums(ends, gaps + 1, starts, kind, (gaps * signs(starts)).astype(kind))
    for end, row, passed in zip(ends.astype(kind), known, running_sums(ends, gaps + 1, starts, np.uint8)):
        row += end * (1 - passed % 2)
    return known


def in_blocks(table: DataFrame, mine: str, blocks: int, every: str, others: Column) -> DataFrame:
    """Each sequence in its own block ``mine``, once for every block in ``others``."""
    return table.withColumn(mine, F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).withColumn(every, F.explode(others))


def blocks_of(table: DataFrame, size: int) -> int:
    return max(1, -(-table.count() // size))


def compare_blocks(left: DataFrame, right: DataFrame, compare: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """``compare`` on the sequences of both sides, sorted by id, in every pair of blocks ``i`` and ``j``."""
    columns = ["id", "changes", "gaps", "i", "j"]
    met = left.select(*columns, F.lit(True).alias("left")).union(right.select(*columns, F.lit(False)))

    def both(table: pa.Table) -> pa.Table:
        return compare(*(table.filter(side).sort_by("id") for side in (table["left"], pc.invert(table["left"]))))

    return met.groupBy("i", "j").applyInArrow(both, schema)


def join_groups(parent: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Joins the groups of some nodes; returns the place of one node of each group that they had."""
    roots = parent[nodes]
    while (parent[roots] != roots).any():
        roots = parent[roots]
    roots, first = np.unique(roots, return_index=True)
    parent[nodes] = parent[roots] = roots[:1]
    return first


def near_identical(seqs: DataFrame, limit: int = 1, id_col: str = "id", sequence_col: str = "sequence") -> DataFrame:
    """id, group_id and group_size for sequences with one row per id.

    Two sequences are linked if both have an A, C, G or T and not the same one at no more than
    ``limit`` sites, from the first base to the end of the shorter. Links join groups; ``group_id``
    is the first id of a group.
    """
    seqs = cut_lineage(seqs.select(F.col(id_col).alias("id"), comparable(F.col(sequence_col)).alias("sequence")))
    rows = cut_lineage(with_changes(seqs, common_bases(seqs)))
    # Equal sequences are compared once, under their first id.
    nodes = cut_lineage(rows.groupBy("changes", "gaps").agg(F.min("id").alias("id")))
    blocks = blocks_of(nodes, BLOCK)

    def links(some: pa.Table, others: pa.Table) -> pa.Table:
        ids, known, parent, found = some["id"].to_pylist(), others["id"].to_pylist(), np.arange(len(others)), []
        for start, part in parts(some, others, len(others)):
            for i, differ in zip(ids, differences(some, part)):
                near = start + np.flatnonzero(differ <= limit)
                found += [(i, known[y]) for y in near[join_groups(parent, near)] if known[y] != i]
        return pa.table({"a": pa.array([a for a, _ in found], pa.string()), "b": pa.array([b for _, b in found], pa.string())})

    # Every two blocks meet once.
    left = in_blocks(nodes, "i", blocks, "j", F.sequence("i", F.lit(blocks - 1)))
    right = in_blocks(nodes, "j", blocks, "i", F.sequence(F.lit(0), "j"))
    groups = linked_groups(compare_blocks(left, right, links, "a string, b string"))
    # Sequences are stored so tightly that their size is underrated; these tables are too large to be broadcast.
    grouped = nodes.join(groups.hint("merge"), F.col("id") == F.col("node"), "left").select("changes", "gaps", F.coalesce("group", "id").alias("group_id"))
    named = cut_lineage(rows.join(grouped.hint("merge"), ["changes", "gaps"]).select("id", "group_id"))
    return named.join(named.groupBy("group_id").agg(F.count("*").alias("group_size")).hint("merge"), "group_id").select("id", "group_id", "group_size")


def nearest(some: pa.Table, others: pa.Table, k: int) -> pa.Table:
    """id, context_id, differences and compared: for each of ``some`` the ``k`` closest of ``others``, and any as close."""
    gaps, run = flat(some, "gaps")
    (ends, end), sign = np.unique(gaps, return_inverse=True), signs(run)
    known, found = np.add.reduceat(gaps * sign, run[:-1]), [np.zeros((5, 0))]
    # The k smallest shares that each sequence has met; none is larger than 1.
    best = np.ones((len(some), k))

    def choose(met: list[tuple[np.ndarray, np.ndarray]], first: int, start: int, before: np.ndarray) -> None:
        """Keeps the ``k`` closest of the pairs met by each sequence from ``first`` on."""
        x, (y, differ) = np.repeat(np.arange(len(met)) + first, [len(rows) for rows, _ in met]), map(np.concatenate, zip(*met))
        sizes = run[x + 1] - run[x]
        begin = np.cumsum(sizes) - sizes
        at = np.arange(sizes.sum()) + np.repeat(run[x] - begin, sizes)
        # Sites that both know.
        n = np.add.reduceat(sign[at] * before[end[at], np.repeat(y, sizes)], begin) if len(x) else x
        x, y, differ, n = (values[n > 0] for values in (x, y, differ, n))
        # The sort is stable, so ties stay in the order of the ids.
        order = np.lexsort((-n, differ / n, x))
        rank = np.arange(len(x)) - np.searchsorted(x, x)
        x, y, differ, n, rank = (values[rank < k] for values in (x, y[order], differ[order], n[order], rank))
        shares = np.ones((len(some), k))
        shares[x, rank] = differ / n
        best[:] = np.sort(np.concatenate([best, shares], axis=1))[:, :k]
        found.append(np.array([x, start + y, differ, n, differ / n]))

    for start, part in parts(some, others, 100):
        before, met, first, size = known_before(ends, part), [], 0, 0
        # No pair compares more than all known sites, so more differences than this make a larger share.
        most = (best[:, -1] * known + 1e-6).astype(np.int64).tolist()
        for i, differ in enumerate(differences(some, part), 1):
            rows = np.flatnonzero(differ <= most[i - 1])
            met.append((rows, differ[rows]))
            size += len(rows)
            if i == len(some) or size > PAIRS:
                choose(met, first, start, before)
                met, first, size = [], i, 0
    x, y, differ, n, share = np.concatenate(found, axis=1)
    x, y, differ, n = (values[share <= best[x.astype(int), -1]].astype(np.int64) for values in (x, y, differ, n))
    return pa.table([some["id"].take(x), others["id"].take(y), differ, n], names=["id", "context_id", "differences", "compared"])


def closest(new: DataFrame, context: DataFrame, k: int = 5) -> DataFrame:
    """id, rank, context_id, differences and compared: the ``k`` closest context sequences of each new one.

    Both tables have one row per ``id`` with its ``sequence``. A site is compared if both sequences
    have an A, C, G or T there. The smallest share of differing sites is closest, then the most
    compared sites, then the first id; pairs without a compared site are left out.

    Every new sequence meets every context sequence: both are dealt into blocks, and a task compares
    two blocks and hands on ``k`` rows for each new sequence. Shares are doubles, which keep fractions
    of less than 60 million sites apart.
    """
    new, context = (cut_lineage(t.select("id", comparable(F.col("sequence")).alias("sequence"))) for t in (new, context))
    base = common_bases(context)
    new, context = (cut_lineage(with_changes(t, base)) for t in (new, context))
    # The more context a task has met, the fewer further sequences can be closer.
    across, down = blocks_of(new, BLOCK), blocks_of(context, 5 * BLOCK)

    left = in_blocks(new, "i", across, "j", F.sequence(F.lit(0), F.lit(down - 1)))
    right = in_blocks(context, "j", down, "i", F.sequence(F.lit(0), F.lit(across - 1)))
    found = compare_blocks(left, right, lambda some, others: nearest(some, others, k), "id string, context_id string, differences long, compared long")
    order = Window.partitionBy("id").orderBy(F.col("differences") / F.col("compared"), F.desc("compared"), "context_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("id", "rank", "context_id", "differences", "compared"))
