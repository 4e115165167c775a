"""Hard negatives: for an anchor and a positive, the best scoring rows of other labels in a window.

All scores are exact inner products, found without scoring every pair. The anchors of one label
are joined in spanning trees with short edges. If an anchor ``p`` scores ``s`` with a row ``c``,
its child ``a`` scores within ``|a - p| * |c|`` of that, so bounds pass down the tree from the
root's scores, and only rows whose bounds reach a window that an anchor of the level still
needs are scored again. Equal anchors have an edge of length zero and cost nothing.

Anchors and rows are dealt into tiles of bounded size that meet once, first to find the
positives and then, with the windows known, the negatives.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from episample.session import cut_lineage

#: Rows, and anchors, on one side of a tile.
SIDE = 8192
#: Anchors in one tree.
TREE = 1024
#: Rows whose bounds are held at once. The first steps are short, so that later ones have scores to beat.
STEPS = (128, 512, 2048)
#: Bounds are widened by this share against rounding.
ROUNDING = 1e-9


def integers(column: pa.ChunkedArray | pa.Array, scale: float, width: int) -> np.ndarray:
    """Vectors times ``scale``, rounded down, one row each; shorter ones end in zeros."""
    out = np.zeros((len(column), width))
    for own, vector in zip(out, column):
        own[:len(vector)] = np.asarray(vector.values, np.float64)
    return np.floor(scale * out)


def spanning_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A minimum spanning tree: the rows from the root on, each row's parent in that order, and the distance to it."""
    n = len(vectors)
    squares = (vectors ** 2).sum(1)
    order, parent, edge = np.zeros(n, int), np.zeros(n, int), np.zeros(n)
    nearest, place, left = np.full(n, np.inf), np.zeros(n, int), np.ones(n, bool)
    at = 0
    for i in range(n):
        order[i], parent[i], edge[i] = at, place[at], 0 if i == 0 else nearest[at] ** 0.5
        left[at] = False
        away = np.maximum(squares + squares[at] - 2 * (vectors @ vectors[at]), 0)
        closer = left & (away < nearest)
        nearest[closer], place[closer] = away[closer], i
        at = int(np.argmin(np.where(left, nearest, np.inf)))
    return order, parent, edge


def plant(anchors: DataFrame, scale: float, width: int) -> DataFrame:
    """``anchors`` with tree, place (parents come first), parent (a place) and edge."""
    kinds = {f.name: f.dataType.simpleString() for f in anchors.schema}

    def planted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kind = batch.column(1).to_numpy()
            ends = [0, *(np.flatnonzero(kind[1:] != kind[:-1]) + 1), len(kind)]
            for first, end in zip(ends, ends[1:]):
                for start in range(first, end, TREE):
                    part = batch.slice(start, min(TREE, end - start))
                    order, parent, edge = spanning_tree(integers(part.column(2), scale, width))
                    part = part.take(pa.array(order))
                    yield pa.RecordBatch.from_arrays(
                        [*part.columns, pa.array([part.column(0)[0].as_py()] * len(order), pa.int64()), pa.array(range(len(order)), pa.int32()),
                         pa.array(parent, pa.int32()), pa.array(edge)], names=[*part.schema.names, "tree", "place", "parent", "edge"])

    # Similar anchors lie next to each other, so that their trees have short edges.
    alike = [F.col("kind"), F.transform(F.slice("vector", 1, 16), lambda x: x > 0), F.col("id")]
    return anchors.repartitionByRange(*alike).sortWithinPartitions(*alike).mapInArrow(
        planted, ", ".join(f"{name} {kind}" for name, kind in kinds.items()) + ", tree long, place int, parent int, edge double")


def tree_scores(vectors: np.ndarray, parent: np.ndarray, edge: np.ndarray, levels: list[np.ndarray], rows: np.ndarray,
                floor: np.ndarray, roof: np.ndarray) -> np.ndarray:
    """Scores of each anchor with ``rows``; -inf where the bounds show that it lies outside floor to roof."""
    low, high = np.empty((len(vectors), len(rows))), np.empty((len(vectors), len(rows)))
    norms = np.sqrt((rows ** 2).sum(1))
    for depth, nodes in enumerate(levels):
        near = np.arange(len(rows))
        if depth:
            reach = edge[nodes, None] * norms * (1 + ROUNDING)
            low[nodes], high[nodes] = low[parent[nodes]] - reach, high[parent[nodes]] + reach
            near = np.flatnonzero(((high[nodes] >= floor[nodes, None]) & (low[nodes] <= roof[nodes, None])).any(0))
        cells = np.ix_(nodes, near)
        low[cells] = high[cells] = vectors[nodes] @ rows[near].T
    return np.where(low == high, low, -np.inf)


def best(node: np.ndarray, score: np.ndarray, row: np.ndarray, most: int) -> np.ndarray:
    """Which entries are among the ``most`` highest scores of their node, the first row winning ties."""
    order = np.lexsort((row, -score, node))
    sorted_ = node[order]
    return order[np.arange(len(order)) - np.searchsorted(sorted_, sorted_) < most]


def search(rows: DataFrame, trees: DataFrame, tiles: tuple[int, int], scale: float, width: int, same: bool, most: int) -> DataFrame:
    """anchor, window, rank, id and score: the ``most`` best rows in each of an anchor's windows.

    ``trees`` carries the windows as arrays floors and roofs. ``same`` takes rows of the
    anchor's own kind other than itself, else only rows of other kinds count.
    """
    def tile(found: pa.Table, anchors: pa.Table) -> pa.Table:
        out = []
        if len(found) and len(anchors):
            found = found.sort_by("id")
            ids, kind, every = found["id"].to_numpy(), found["kind"].to_numpy(), integers(found["vector"].combine_chunks(), scale, width)
            anchors = anchors.sort_by([("tree", "ascending"), ("place", "ascending")])
            starts = np.flatnonzero(np.diff(anchors["tree"].to_numpy(), prepend=np.nan))
            for start, end in zip(starts, [*starts[1:], len(anchors)]):
                out.append(of_tree(anchors.slice(start, end - start), ids, kind, every))
        return pa.concat_tables(out) if out else pa.table({c: pa.array([], pa.int64()) for c in ("anchor", "window", "id", "score")})

    def of_tree(tree: pa.Table, ids: np.ndarray, kind: np.ndarray, every: np.ndarray) -> pa.Table:
        own, parent, edge = tree["id"].to_numpy(), tree["parent"].to_numpy(), tree["edge"].to_numpy()
        vectors = integers(tree["vector"].combine_chunks(), scale, width)
        depth = np.zeros(len(own), int)
        for i in range(1, len(own)):
            depth[i] = depth[parent[i]] + 1
        levels = [np.flatnonzero(depth == d) for d in range(depth.max() + 1)]
        floors, roofs = tree["floors"].to_pylist(), tree["roofs"].to_pylist()
        windows = max(map(len, floors))
        floor = np.array([f + [np.inf] * (windows - len(f)) for f in floors])
        roof = np.array([r + [-np.inf] * (windows - len(r)) for r in roofs])
        to_beat = np.full(floor.shape, -np.inf)
        held = [(np.empty(0, int), np.empty(0), np.empty(0, int)) for _ in range(windows)]
        chosen = np.flatnonzero((kind == tree["kind"][0].as_py()) == same)
        start = step = 0
        while start < len(chosen):
            part = chosen[start:start + STEPS[min(step, len(STEPS) - 1)]]
            start, step = start + len(part), step + 1
            scores = tree_scores(vectors, parent, edge, levels, every[part], np.maximum(floor, to_beat).min(1), roof.max(1))
            if same:
                scores[own[:, None] == ids[part]] = -np.inf
            for w in range(windows):
                # Rows come in the order of their ids, so an equal score comes too late.
                node, at = np.nonzero((scores > to_beat[:, w, None]) & (scores >= floor[:, w, None]) & (scores <= roof[:, w, None]))
                if len(node):
                    entries = [np.concatenate(pair) for pair in zip(held[w], (node, scores[node, at], part[at]))]
                    keep = best(*entries, most)
                    held[w] = node, score, _ = [column[keep] for column in entries]
                    last = np.flatnonzero(np.arange(len(node)) - np.searchsorted(node, node) == most - 1)
                    to_beat[node[last], w] = score[last]
        return pa.table({"anchor": pa.array(np.concatenate([own[n] for n, _, _ in held]), pa.int64()),
                         "window": pa.array(np.repeat(range(windows), [len(n) for n, _, _ in held]), pa.int64()),
                         "id": pa.array(np.concatenate([ids[r] for _, _, r in held]), pa.int64()),
                         "score": pa.array(np.concatenate([s for _, s, _ in held]).astype(np.int64), pa.int64())})

    shelves, packs = tiles
    count = shelves * packs

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    left = rows.withColumns({"shelf": F.pmod(F.xxhash64("id"), F.lit(shelves)).cast("int"), "pack": every(packs)}).repartition(count, "shelf", "pack")
    right = trees.withColumns({"pack": F.pmod(F.xxhash64("tree"), F.lit(packs)).cast("int"), "shelf": every(shelves)}).repartition(count, "shelf", "pack")
    met = left.groupBy("shelf", "pack").cogroup(right.groupBy("shelf", "pack")).applyInArrow(tile, "anchor long, window long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id"))
    return cut_lineage(met.withColumn("rank", rank).filter(F.col("rank") <= most))


def hard_negatives(vectors: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                   positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95, scale: float = 256) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    A score is the inner product of two vectors whose components are multiplied by ``scale`` and
    rounded down; it is exact up to 2**52. Rows are ordered by score, highest first, and then by
    id. An anchor's positives are the first ``positives`` other rows of its label. For each of
    them the first ``negatives`` rows of other labels count whose score is ``low`` to ``high``
    percent of the positive's; there is none if that score is negative.

    Rows with a null id, label or vector, or with a component that is null or not finite, take
    no part. Of rows that share an id only the first by label and vector does. Shorter vectors
    end in zeros. Other columns are not read; an empty table gives no rows.
    """
    finite = ~F.exists(vector_col, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = (vectors.withColumn("_anchor", F.coalesce(is_anchor, F.lit(False)))
            .filter(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull() & finite)
            .groupBy(F.col(id_col).cast("long").alias("id"))
            .agg(F.min(F.struct(F.col(label_col).alias("label"), F.col(vector_col).alias("vector"), "_anchor")).alias("of"))
            .select("id", F.xxhash64("of.label").alias("kind"), "of.vector", F.col("of._anchor").alias("anchor")))
    rows = cut_lineage(rows)
    n, anchors, width = rows.agg(F.count("*"), F.count_if("anchor"), F.max(F.size("vector"))).first()
    tiles = max(1, -(-n // SIDE)), max(1, -(-anchors // SIDE))
    trees = cut_lineage(plant(rows.filter("anchor").drop("anchor"), scale, width or 0))
    rows = rows.drop("anchor")

    def windows(floors: Column, roofs: Column) -> dict[str, Column]:
        return {"floors": floors.cast("array<double>"), "roofs": roofs.cast("array<double>")}

    everything = windows(F.array(F.lit(float("-inf"))), F.array(F.lit(float("inf"))))
    liked = search(rows, trees.withColumns(everything), tiles, scale, width or 0, True, positives)
    scores = liked.groupBy("anchor").agg(F.array_sort(F.collect_list(F.struct("rank", "score"))).alias("liked"))
    known = trees.join(scores, F.col("id") == F.col("anchor")).drop("anchor").withColumns(windows(
        F.transform("liked", lambda p: F.ceil(p["score"] * low / 100)), F.transform("liked", lambda p: F.floor(p["score"] * high / 100)))).drop("liked")
    found = search(rows, known, tiles, scale, width or 0, False, negatives)
    return (found.withColumnsRenamed({"id": "negative_id", "score": "negative_score"})
            .join(liked.select("anchor", (F.col("rank") - 1).alias("window"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")),
                  ["anchor", "window"])
            .select(F.col("anchor").alias("anchor_id"), "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
