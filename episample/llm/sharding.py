"""Sharding along a Hilbert curve through the metadata.

Several columns are quantised into equally filled bins, the bins are the coordinates of a
cell, and rows are sorted by the cell's index on a Hilbert curve. Cutting the order into
runs of equal row count gives shards whose ranges are narrow in every column at once, so a
reader that filters on any of them skips most files.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from episample.llm.rows import ROW, with_row
from episample.session import cut_lineage

#: Bits of each coordinate: 32 bins a column.
BITS = 5


def hilbert_index(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Index on the Hilbert curve of each row of ``cells`` (rows x dimensions, 0 to 2^bits - 1).

    The coordinates are turned into the curve's transposed index by undoing, from the highest
    bit down, the reflections and swaps of each level; the bits are then interleaved.
    """
    x = cells.astype(np.int64).T.copy()
    top = 1 << (bits - 1)
    bit = top
    while bit > 1:
        low = bit - 1
        for i in range(len(x)):
            is_set = (x[i] & bit) != 0
            swap = np.where(is_set, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(is_set, low, swap)
            x[i] ^= swap
        bit >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip, bit = np.zeros(x.shape[1], np.int64), top
    while bit > 1:
        flip ^= np.where((x[-1] & bit) != 0, bit - 1, 0)
        bit >>= 1
    x ^= flip
    index = np.zeros(x.shape[1], np.int64)
    for b in range(bits - 1, -1, -1):
        for row in x:
            index = (index << 1) | ((row >> b) & 1)
    return index


def text_number(column: Column, prefix: str) -> Column:
    """A number that orders strings as their first three bytes after a common prefix do."""
    rest = F.encode(F.substring(column, len(prefix) + 1, 3), "UTF-8")
    return F.conv(F.rpad(F.substring(F.hex(rest), 1, 6), 6, "0"), 16, 10).cast("long")


def common_prefix(low: str | None, high: str | None) -> str:
    """What all strings between the smallest and the largest begin with."""
    n = 0
    for a, b in zip(low or "", high or ""):
        if a != b:
            break
        n += 1
    return (low or "")[:n]


def with_curve(df: DataFrame, dimensions: list[str]) -> DataFrame:
    """``df`` with curve: the index of each row's cell. ``dimensions`` are numeric or string columns; nulls take the first bin."""
    strings = [c for c in dimensions if dict(df.dtypes)[c] == "string"]
    ends = df.agg(*[f(c).alias(f"{n}{i}") for i, c in enumerate(strings) for n, f in (("a", F.min), ("b", F.max))]
                  or [F.count("*")]).first()
    number = {c: F.col(c) for c in dimensions}
    number |= {c: text_number(F.col(c), common_prefix(ends[f"a{i}"], ends[f"b{i}"])) for i, c in enumerate(strings)}
    share = [i / (1 << BITS) for i in range(1, 1 << BITS)]
    bounds = df.agg(*[F.percentile_approx(number[c], share, 1000).alias(f"q{i}") for i, c in enumerate(dimensions)]).first()

    def cell(i: int, c: str) -> Column:
        above = [(number[c] > F.lit(b)).cast("int") for b in sorted(set(bounds[f"q{i}"] or []))]
        return F.coalesce(sum(above[1:], above[0]) if above else F.lit(0), F.lit(0))

    @F.pandas_udf("long")
    def curve(cells: pd.DataFrame) -> pd.Series:
        return pd.Series(hilbert_index(cells.to_numpy()))

    return df.withColumn("curve", curve(F.struct(*[cell(i, c).alias(f"c{i}") for i, c in enumerate(dimensions)])))


def hilbert_shards(df: DataFrame, dimensions: list[str], ties: list[str], shards: int = 24) -> DataFrame:
    """``df`` with curve, shard and slot; shards' row counts differ by one at most.

    Rows of one cell are ordered by ``ties``; rows equal in these too may take each other's place.
    ``df`` is written once and should be narrow.
    """
    return cut_line(with_curve(df, dimensions), ["curve", *ties], shards)


def cut_line(df: DataFrame, order: list[str], shards: int) -> DataFrame:
    """``df`` with shard and slot by its place in an order.

    The rows are range-partitioned, so a cell with many rows spreads over tasks, and are
    numbered from the row counts of the partitions.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    laid = cut_lineage(df.repartitionByRange(parts, *order).sortWithinPartitions(*order))
    line = F.monotonically_increasing_id()
    placed = laid.withColumns({"part": F.shiftright(line, 33), "line": line.bitwiseAND((1 << 33) - 1)})
    ahead, total = {}, 0
    for part, n in sorted(tuple(r) for r in placed.groupBy("part").count().collect()):  # one count per task
        ahead[part] = total
        total += n
    starts = df.sparkSession.createDataFrame(list(ahead.items()), "part long, ahead long")
    rank = F.col("ahead") + F.col("line")
    shard = F.expr(f"(ahead + line) * {shards} div {max(total, 1)}")
    return (placed.join(starts, "part").withColumn("shard", shard.cast("int"))
            .withColumn("slot", rank - F.expr(f"(shard * {max(total, 1)}L + {shards - 1}) div {shards}"))
            .drop("part", "line", "ahead"))


def write_shards(df: DataFrame, path: str, dimensions: list[str], ties: list[str], shards: int = 24) -> StructType:
    """Writes ``df`` and its column curve as Parquet, one folder ``shard=n`` for each shard, and returns their schema.

    The files of a shard, by name, hold its rows in the order of the curve, and each file holds
    one stretch of it. The order is found on narrow rows; the first row of each shard then tells
    every whole row its shard, so whole rows are shuffled once.
    """
    order = ["curve", *ties, "_file", "_line"]
    named = with_row(with_curve(df, dimensions)).withColumns({"_file": F.col(f"{ROW}.file"), "_line": F.col(f"{ROW}.line")}).drop(ROW)
    firsts = cut_line(named.select(*dict.fromkeys(order)), order, shards).filter("slot = 0 and shard > 0").orderBy("shard").collect()
    kinds = {f.name: f.dataType for f in named.schema}
    place = F.struct(*order)
    above = [(place >= F.struct(*[F.lit(r[c]).cast(kinds[c]).alias(c) for c in order]), r["shard"]) for r in firsts]
    shard = F.greatest(F.lit(0), F.lit(0), *[F.when(reached, n).otherwise(0) for reached, n in above])
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    laid = (named.repartitionByRange(parts, *order).withColumn("shard", shard.cast("int")).sortWithinPartitions("shard", *order)
            .drop("_file", "_line"))
    laid.write.partitionBy("shard").parquet(path)
    return laid.schema


def read_shards(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows of written shards with shard and slot, the row's place in its shard's files; none if no row was written."""
    rows = spark.read.schema(schema).parquet(path).withColumns({"_name": F.col("_metadata.file_name"), "_line": F.col("_metadata.row_index")})
    before = Window.partitionBy("shard").orderBy("_name").rowsBetween(Window.unboundedPreceding, -1)
    ahead = rows.groupBy("shard", "_name").count().select("shard", "_name", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_ahead"))
    return (rows.join(ahead, ["shard", "_name"]).withColumn("slot", F.col("_ahead") + F.col("_line"))
            .drop("_name", "_line", "_ahead"))
