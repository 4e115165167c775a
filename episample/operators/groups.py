"""Groups of things that links join, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from episample.session import cut_lineage


def linked_groups(links: DataFrame) -> DataFrame:
    """``node`` and ``group``, the smallest node that links ``(a, b)`` reach from it.

    Every node takes the smallest group among its neighbours and then that group's own group, so
    long chains shorten by half in each round. Nodes without links are left out.
    """
    both = cut_lineage(links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    groups = cut_lineage(both.groupBy(F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("group")))
    while True:
        near = (both.join(groups, F.col("b") == F.col("node")).groupBy(F.col("a").alias("node")).agg(F.min("group").alias("near")))
        nearest = groups.join(near, "node").select("node", "group", F.least("group", "near").alias("to"))
        above = groups.select(F.col("node").alias("to"), F.col("group").alias("above"))
        moved = cut_lineage(nearest.join(above, "to").select("node", F.least("to", "above").alias("group"),
                                                             (F.least("to", "above") < F.col("group")).alias("moved")))
        groups = moved.select("node", "group")
        if moved.filter("moved").isEmpty():
            return groups
