"""Seeded, exact stratified draws: per-cell quotas, proportional allocation and top-k."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Leading hex digits of a draw hash used as ordered buckets (16**3 = 4096 per group).
HASH_PREFIX_DIGITS = 3


def with_hash_bucket(df: DataFrame, hash_col: str, prefix_digits: int = HASH_PREFIX_DIGITS) -> DataFrame:
    """Add ``_b``: the leading digits of the hex digest ``hash_col`` as an ordered bucket number."""
    return df.withColumn("_b", F.conv(F.substring(F.col(hash_col), 1, prefix_digits), 16, 10).cast("int"))


def bucket_counts(df: DataFrame, group_cols) -> DataFrame:
    """Rows per group and hash bucket (``_n``); combined map-side, so only counts move.

    Summed over the buckets this is the group's row count, so callers derive their
    per-group quotas from it without another pass over the rows.
    """
    return df.groupBy(*group_cols, "_b").agg(F.count(F.lit(1)).alias("_n"))


def first_k_from_counts(df: DataFrame, counts: DataFrame, quotas: DataFrame, group_cols, hash_col: str,
                        tie_col: str) -> DataFrame:
    """Rows whose rank by ``(hash_col, tie_col)`` within their group is at most the group's quota.

    ``df`` carries the bucket ``_b`` (``with_hash_bucket``) of a uniform hex digest,
    ``counts`` is ``bucket_counts(df)`` and ``quotas`` holds ``group_cols`` and ``_k``,
    the rows to take; groups without a positive quota give nothing. A running sum over
    each group's small histogram finds the bucket that holds the k-th row. Rows in lower
    buckets are taken without ranking; only the rows of that one bucket -- about 1/4096
    of the group -- are ranked. The bulk of the rows is neither sorted nor gathered by
    group, so a group holding a third of the data is spread like any other rows, and the
    result is exactly that of ranking the whole group.

    The boundary table has one row per group; the planner chooses its join by its size.
    """
    groups = list(group_cols)
    wanted = quotas.select(*groups, F.col("_k").cast("long").alias("_k")).filter(F.col("_k") > 0)
    upto = F.sum("_n").over(Window.partitionBy(*groups).orderBy("_b")
                            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    hist = (counts.join(wanted, groups).withColumn("_upto", upto)
            .withColumn("_before", F.col("_upto") - F.col("_n")))
    # The boundary bucket of each group and how many of its rows to take; a group with
    # no more rows than its quota has none and keeps all.
    edge = (hist.filter((F.col("_before") < F.col("_k")) & (F.col("_k") <= F.col("_upto")))
            .select(*groups, F.col("_b").alias("_cut"), (F.col("_k") - F.col("_before")).alias("_rest")))
    cut = wanted.select(*groups).join(edge, groups, "left")
    joined = df.join(cut, groups)
    below = joined.filter(F.col("_cut").isNull() | (F.col("_b") < F.col("_cut")))
    rank = F.row_number().over(Window.partitionBy(*groups).orderBy(hash_col, tie_col))
    at_edge = (joined.filter(F.col("_b") == F.col("_cut")).withColumn("_r", rank)
               .filter(F.col("_r") <= F.col("_rest")).drop("_r"))
    return below.unionByName(at_edge).drop("_b", "_cut", "_rest")


def first_k_by_hash(df: DataFrame, group_cols, hash_col: str, tie_col: str, k: str | Column,
                    prefix_digits: int = HASH_PREFIX_DIGITS) -> DataFrame:
    """``first_k_from_counts`` with ``k`` given as a column, constant within each group."""
    k = F.col(k) if isinstance(k, str) else k
    rows = with_hash_bucket(df.withColumn("_kk", k), hash_col, prefix_digits)
    quotas = rows.groupBy(*group_cols).agg(F.max("_kk").alias("_k"))
    out = first_k_from_counts(rows, bucket_counts(rows, group_cols), quotas, group_cols, hash_col, tie_col)
    return out.drop("_kk")


def attach_quota(cells: DataFrame, quotas: DataFrame, default_quota: int = 1) -> DataFrame:
    """Quota of each ``(code, period)`` cell.

    A cell missing from a code that has quotas gets ``default_quota``; a code without
    any quota row gets 0 and ``known = false``.
    """
    known = quotas.select("code").distinct().withColumn("known", F.lit(True))
    out = (cells.join(quotas.select("code", "period", "quota"), ["code", "period"], "left")
           .join(known, "code", "left"))
    known_col = F.coalesce(F.col("known"), F.lit(False))
    quota = F.when(known_col, F.coalesce(F.col("quota"), F.lit(default_quota))).otherwise(F.lit(0))
    return out.withColumn("quota", quota.cast("long")).withColumn("known", known_col)


def wanted_draws(cells: DataFrame, quotas: DataFrame, default_quota: int = 1) -> DataFrame:
    """``cells`` (code, period and its kept rows ``_kept``) with ``_k``, the rows to draw besides the kept ones.

    With quota ``t`` and ``e`` kept rows that is ``max(t - e, 0)``, or one if ``t = 1``; none for codes
    without quotas.
    """
    need = (F.when(~F.col("known"), F.lit(0))
            .when(F.col("quota") == 1, F.lit(1))
            .otherwise(F.greatest(F.col("quota") - F.col("_kept"), F.lit(0))))
    return attach_quota(cells, quotas, default_quota).withColumn("_k", need).drop("quota", "known")


def sample_by_quota(pool: DataFrame, quotas: DataFrame, seed: int, id_col: str = "id",
                    kept_col: str | None = "is_kept", default_quota: int = 1) -> DataFrame:
    """Kept rows plus a seeded draw of the others in each ``(code, period)`` cell.

    A cell adds the rows that ``wanted_draws`` gives it, as far as rows last. The draw ranks
    rows by ``md5(seed:id)``, so it is uniform, repeatable and independent of the
    partitioning. ``pool`` holds one row per id.
    """
    if kept_col is None:
        pool = pool.withColumn("is_kept", F.lit(False))
        kept_col = "is_kept"
    kept = F.col(kept_col)
    cands = with_hash_bucket(pool.filter(~kept).withColumn(
        "_h", F.md5(F.concat_ws(":", F.lit(str(seed)), F.col(id_col)))), "_h")
    counts = bucket_counts(cands, ["code", "period"])
    # Cells that have rows to draw from, with their kept rows; kept rows are few.
    kept_n = pool.filter(kept).groupBy("code", "period").agg(F.count(F.lit(1)).alias("_kept"))
    cells = (counts.select("code", "period").distinct()
             .join(kept_n, ["code", "period"], "left").select(
                 "code", "period", F.coalesce(F.col("_kept"), F.lit(0)).alias("_kept")))
    drawn = first_k_from_counts(cands, counts, wanted_draws(cells, quotas, default_quota),
                                ["code", "period"], "_h", id_col).drop("_h")
    return pool.filter(kept).unionByName(drawn)


def allocate_proportional(counts: DataFrame, group: str, size: str | Column, n_col: str = "available",
                          out: str = "allocated") -> DataFrame:
    """Spread ``size`` over a group's periods: ``min(n_w, ceil(n_w / n * size))`` in doubles.

    Rounding up can make the total exceed ``size``.
    """
    size = F.col(size) if isinstance(size, str) else size
    total = F.sum(F.col(n_col)).over(Window.partitionBy(group))
    share = F.ceil(F.col(n_col).cast("double") / total.cast("double") * size.cast("double"))
    return counts.withColumn(out, F.least(F.col(n_col), share).cast("long"))
