"""Near-duplicate documents, joined through an inverted index of MinHash coordinates.

A document is its set of word shingles, and its signature the smallest value of that set under
each of 64 hash functions. Two sets with a Jaccard similarity of 0.8 agree in about 51 of the
coordinates; fewer than 38 happen once in some 30,000 such pairs. So documents are posted under
their coordinate-value pairs, and pairs that collide in 38 or more are confirmed on full sets.

* Prefix: two signatures that agree in 38 coordinates also agree in one of the rarest few of
  either's shared values, by one order for all documents. Only these are posted, which leaves
  a value that many unrelated documents have in common out of most lists.
* Skip: what is wanted are groups. A list is first compared with its most typical member; the
  documents that this joins need no comparison with each other, however many there are.
  What is left between different groups is compared in full.

Documents with equal sets are one node throughout, so copies cost nothing.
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

COORDINATES = 64
MATCHES = 38
#: Shingles whose hashes are worked on at once.
BLOCK = 60_000
#: Word hashes that a Python worker remembers.
WORDS_KNOWN = 1_000_000
#: Comparisons left in the lists, per node, below which all are made at once.
LEFT_PER_NODE = 40
#: Postings or links in one task.
ROWS_PER_TASK = 200_000
#: Nodes, and shingles, that are compared in one place at a time.
BIN_NODES = 1000
BIN_SHINGLES = 500_000


class WordHashes(dict):
    """The 64-bit hash of each word, computed when first asked for."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > WORDS_KNOWN:
            self.clear()
        self[word] = found = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
        return found


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of ``x`` over all 64."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: bytes | None, size: int, known: WordHashes) -> np.ndarray:
    """The sorted distinct hashes of all runs of ``size`` words; of a shorter text, of all its words.

    Words lie between ASCII white space and are compared with A to Z in lower case.
    """
    words = (text or b"").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    one = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    size = min(size, len(one))
    run = np.full(len(one) - size + 1, size, np.uint64)
    for i in range(size):
        run = mixed(run * np.uint64(3) + one[i:len(one) - size + 1 + i])
    return np.unique(run)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of COORDINATES values for each set; no set is empty."""
    factors = np.random.default_rng(17).integers(1 << 40, 1 << 63, COORDINATES, dtype=np.uint64) | np.uint64(1)
    out = np.empty((len(sets), COORDINATES), np.uint32)
    first = 0
    while first < len(sets):
        end, held = first, 0
        while end < len(sets) and (end == first or held + len(sets[end]) <= BLOCK):
            held += len(sets[end])
            end += 1
        flat = np.concatenate(sets[first:end])
        starts = np.cumsum([0, *map(len, sets[first:end - 1])])
        for i, factor in enumerate(factors):
            out[first:end, i] = np.minimum.reduceat(flat * factor, starts) >> np.uint64(32)
        first = end
    return out.view(np.int32)


def sign(docs: DataFrame, size: int) -> DataFrame:
    """doc_id, row, n_shingles, and the digest and signature of each document's set."""
    kinds = {f.name: f.dataType.simpleString() for f in docs.schema}

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                sets = [shingles(text, size, known) for text in part.column(2).to_pylist()]
                full = np.flatnonzero([len(s) for s in sets])
                own: list = [None] * len(sets)
                for i, row in zip(full, signatures([sets[i] for i in full])):
                    own[i] = row
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([hashlib.blake2b(s, digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                     pa.array(own, pa.list_(pa.int32()))], names=["doc_id", ROW, "n_shingles", "digest", "signature"])

    return docs.mapInArrow(signed, f"doc_id {kinds['doc_id']}, {ROW} {kinds[ROW]}, n_shingles long, digest binary, signature array<int>")


def post(nodes: DataFrame) -> DataFrame:
    """node, weight and keys: for each node the rarest values that it shares with others.

    A node that shares fewer than MATCHES values has no partner. One that shares more is
    posted under all but MATCHES - 1 of them, rarest first. The weight is high for
    nodes that agree with many others.
    """
    value = (F.col("i").cast("long") * (1 << 32) + F.col("value")).alias("key")
    keyed = nodes.select("node", F.posexplode("signature").alias("i", "value")).select("node", value)
    shared = keyed.groupBy("key").count().filter("count > 1")
    own = (keyed.join(shared, "key").groupBy("node")
           .agg(F.array_sort(F.collect_list(F.struct("count", "key"))).alias("own"), F.sum("count").alias("weight"))
           .filter(F.size("own") >= MATCHES))
    return own.select("node", "weight", F.slice("own.key", 1, F.size("own") - (MATCHES - 1)).alias("keys"))


def full_sets(docs: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """node, its signature and its whole set, for the rows in ``wanted``."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                found = [shingles(text, size, known).tobytes() for text in part.column(2).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(found, pa.binary())],
                                                 names=["node", "signature", "shingles"])

    return docs.join(wanted, ROW).select("node", "signature", "text").mapInArrow(sets, "node long, signature array<int>, shingles binary")


def confirm(bins: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between nodes of different groups that meet in a bin, enough to join all that are similar.

    ``bins`` has bin, node, group, left and right: every left node is compared with every right one.
    """
    def similar(table: pa.Table) -> pa.Table:
        node, group, left, right = (table.column(c).to_numpy() for c in ("node", "group", "left", "right"))
        signature = np.array(table.column("signature").combine_chunks().flatten()).reshape(len(node), -1)
        whole = [np.frombuffer(s.as_buffer(), np.uint64) for s in table.column("shingles")]
        joined: dict[int, int] = {}

        def top(g: int) -> int:
            while g in joined:
                g = joined[g]
            return g

        links, at = [], np.flatnonzero(right)
        for x in np.flatnonzero(left):
            equal = (signature[at] == signature[x]).sum(1)
            for y in at[(equal >= MATCHES) & (group[at] != group[x])]:
                a, b = top(group[x]), top(group[y])
                if a != b:
                    both = len(np.intersect1d(whole[x], whole[y], assume_unique=True))
                    if 100 * both >= percent * (len(whole[x]) + len(whole[y]) - both):
                        joined[a] = b
                        links.append((node[x], node[y]))
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    return bins.join(sets, "node").groupBy("bin").applyInArrow(similar, "a long, b long")


def components(links: DataFrame, tasks: int) -> DataFrame:
    """node and group, the smallest node that it reaches; nodes without links are left out.

    Every node hands the smallest node that it knows to its larger neighbours, then to its
    smaller ones, until all point straight at the smallest (in a logarithmic number of turns).
    ``tasks`` is how many should share the work.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct()
    links, before = cut_lineage(links).coalesce(tasks), None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        large = cut_lineage(large).coalesce(tasks)
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").filter("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = cut_lineage(small.union(least.select("a", "m")).distinct()).coalesce(tasks)
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("group")).union(
                links.select(F.col("b").alias("node"), F.col("b").alias("group")).distinct())
        before = now


def with_typical(open_: DataFrame, turn: int) -> DataFrame:
    """Bins that hold a typical node of a list and nodes from lists where it stands, each node in one bin."""
    order = F.col("weight") if turn == 0 else F.xxhash64("node", F.lit(turn))
    typical = open_.groupBy("key").agg(F.max(F.struct(order.alias("order"), "node", "group")).alias("to"))
    met = (open_.join(typical, "key").filter(F.col("group") != F.col("to.group"))
           .groupBy("node", "group", F.col("to.node").alias("to"), F.col("to.group").alias("of")).count())
    best = cut_lineage(met.groupBy("node", "group").agg(F.max(F.struct("count", "to", "of")).alias("best"))
                       .select("node", "group", "best.to", "best.of", F.pmod(F.xxhash64("node"), F.lit(1 << 20)).alias("spread")))
    many = best.groupBy("to", "of").agg(F.ceil(F.count("*") / BIN_NODES).alias("bins"))
    own = best.join(many.drop("of"), "to").select(F.xxhash64("to", F.expr("spread % bins")).alias("bin"), "node", "group", F.lit(False).alias("left"), F.lit(True).alias("right"))
    there = many.select(F.explode(F.sequence(F.lit(0).cast("long"), F.col("bins") - 1)).alias("n"), "to", "of").select(
        F.xxhash64("to", "n").alias("bin"), F.col("to").alias("node"), F.col("of").alias("group"), F.lit(True).alias("left"), F.lit(False).alias("right"))
    return own.union(there)


def with_all(open_: DataFrame, sets: DataFrame, tasks: int) -> DataFrame:
    """Bins in which all nodes of different groups meet that share a list.

    Lists with common nodes form a family. Its nodes outside its largest group meet all others,
    block by block, so a node travels once for each block and not once for each pair. A family
    that needs more blocks than a node has lists is a chain of many lists: these meet one by one.
    """
    first = open_.groupBy("key").agg(F.min("node").alias("b"))
    family = components(open_.join(first, "key").select(F.col("node").alias("a"), "b"), tasks).toDF("node", "family")
    size = sets.select("node", (F.octet_length("shingles") / 8).alias("size"))
    listed = open_.select("key", "node", "group").join(family, "node").join(size, "node")
    each = listed.groupBy("family", "node").agg(F.count("*").alias("lists"), F.first("size").alias("size"))
    chains = each.groupBy("family").agg((F.sum("size") / BIN_SHINGLES > F.avg("lists")).alias("chain"))
    own = F.when(F.col("chain"), F.xxhash64("key", F.lit("list"))).otherwise(F.col("family"))
    members = cut_lineage(listed.join(chains, "family").select("node", "group", own.alias("family"), "size").distinct())
    parts = members.groupBy("family", "group").agg(F.sum("size").alias("held"))
    blocks = parts.groupBy("family").agg(F.max(F.struct("held", "group")).alias("main"), F.sum("held").alias("held")).select(
        "family", F.col("main.group").alias("main"), F.ceil(F.col("held") / BIN_SHINGLES).alias("rows"),
        F.ceil((F.col("held") - F.col("main.held") + 1) / BIN_SHINGLES).alias("others"))
    placed = members.join(blocks, "family").withColumn("spread", F.pmod(F.xxhash64("node"), F.lit(1 << 20)))
    other = placed.filter(F.col("group") != F.col("main"))

    def block(table: DataFrame, others: str, rows: str, left: bool) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.expr(f"{rows if left else others} - 1"))).alias("every")
        own = F.expr(f"spread % {others if left else rows}")
        i, j = (own, F.col("every")) if left else (F.col("every"), own)
        return table.select("*", every).select(F.xxhash64("family", i, j).alias("bin"), "node", "group", F.lit(left).alias("left"), F.lit(not left).alias("right"))

    return block(other, "others", "rows", True).union(block(placed, "others", "rows", False))


def link(posted: DataFrame, nodes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """node and group of all nodes that have a link."""
    most = LEFT_PER_NODE * nodes.count()
    tasks = 1 + (posted.agg(F.sum(F.size("keys"))).first()[0] or 0) // ROWS_PER_TASK
    posted = posted.coalesce(tasks)
    # A node's longest lists hold the typical nodes of large groups, which are joined first.
    longest = posted.select("node", "weight", F.col("node").alias("group"), F.explode(F.slice("keys", F.greatest(F.size("keys") - 2, F.lit(1)), F.lit(3))).alias("key"))
    links = cut_lineage(confirm(with_typical(longest, 0), sets, percent)).coalesce(tasks)
    before, turn = None, 1
    while True:
        members = (posted.join(components(links, tasks), "node", "left")
                   .select("node", "weight", F.coalesce("group", "node").alias("group"), F.explode("keys").alias("key")))
        # Lists within one group are done. Elsewhere the largest group's members need no comparison among themselves.
        parts = members.groupBy("key", "group").agg(F.count("*").alias("n"))
        lists = cut_lineage(parts.groupBy("key").agg(F.sum("n").alias("all"), F.max("n").alias("main")).filter(F.col("all") > F.col("main")))
        left = lists.coalesce(tasks).agg(F.sum((F.col("all") - F.col("main")) * F.col("all"))).first()[0] or 0
        if not left:
            return components(links, tasks)
        open_ = cut_lineage(members.join(lists.select("key").coalesce(tasks), "key")).coalesce(tasks)
        # Typical nodes are tried for as long as that saves at least half of the comparisons.
        last = left <= most or before is not None and left > before / 2
        found = cut_lineage(confirm(with_all(open_, sets, tasks) if last else with_typical(open_, turn), sets, percent)).coalesce(tasks)
        links = links.union(found)
        if last:
            return components(links, tasks)
        before, turn = left, turn + 1


def near_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id, first and the row of every document.

    Documents are linked if their sets of ``size``-word shingles have a Jaccard similarity of
    ``percent`` or more; a component holds all that links reach. ``component_id`` is its
    smallest id, and ``first`` marks one row of it: that with this id, of repeated ids the first.
    Null texts and texts without words have an empty set and are linked with nothing. Other
    columns are not read; an empty table gives no rows.
    """
    source = with_row(docs).select(F.col(id_col).alias("doc_id"), ROW, F.col(text_col).cast("binary").alias("text"))
    signed = cut_lineage(sign(source, size))
    full = signed.filter("n_shingles > 0")
    nodes = cut_lineage(full.groupBy("digest").agg(F.min(F.struct("doc_id", ROW, "signature")).alias("at"))
                        .select(F.monotonically_increasing_id().alias("node"), "digest", "at.signature", F.struct("at.doc_id", f"at.{ROW}").alias("first")))
    posted = cut_lineage(post(nodes))
    wanted = posted.select("node").join(nodes, "node").select("node", "signature", f"first.{ROW}")
    sets = cut_lineage(full_sets(source, wanted, size))
    groups = nodes.join(link(posted, nodes, sets, percent), "node", "left").select("digest", "first", F.coalesce("group", "node").alias("group"))
    least = groups.groupBy("group").agg(F.min("first").alias("least"))
    named = cut_lineage(groups.join(least, "group").select("digest", "least"))
    found = full.join(named, "digest").select(
        "doc_id", "n_shingles", F.col("least.doc_id").alias("component_id"), (F.col(ROW) == F.col(f"least.{ROW}")).alias("first"), ROW)
    alone = signed.filter("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"), F.lit(True).alias("first"), ROW)
    return found.union(alone)
