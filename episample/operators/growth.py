"""How fast a share grows: the slope of the log-odds over time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_growth(day: np.ndarray, own: np.ndarray, others: np.ndarray) -> tuple[float | None, float | None]:
    """Growth per day and its standard error, by maximum likelihood from the rows of each day.

    Both are None if no finite maximum exists, as one side's days all lie before the other's.
    """
    mine, rest = day[own > 0], day[others > 0]
    if not len(mine) or not len(rest) or mine.min() >= rest.max() or mine.max() <= rest.min():
        return None, None
    total = own + others
    # Days are centred and scaled, so that both parameters are of like size.
    x = day - np.average(day, weights=total)
    scale = np.abs(x).max()
    x = x / scale

    def likelihood(level: float, slope: float) -> float:
        odds = level + slope * x
        return -(own * np.logaddexp(0, -odds) + others * np.logaddexp(0, odds)).sum()

    level, slope = np.log(own.sum() / others.sum()), 0.0
    best = likelihood(level, slope)
    for _ in range(200):
        odds = level + slope * x
        p, q = np.exp(-np.logaddexp(0, -odds)), np.exp(-np.logaddexp(0, odds))
        weight, miss = total * p * q, own * q - others * p
        mean = (weight * x).sum() / weight.sum()
        spread = (weight * (x - mean) ** 2).sum()
        by_slope = (miss * (x - mean)).sum() / spread
        by_level = miss.sum() / weight.sum() - mean * by_slope
        if abs(by_slope) + abs(by_level) < 1e-12 * (1 + abs(slope) + abs(level)):
            break
        # The likelihood has one maximum; a step that overshoots it is halved.
        while (reached := likelihood(level + by_level, slope + by_slope)) < best - 1e-12 * abs(best):
            by_level, by_slope = by_level / 2, by_slope / 2
        level, slope, best = level + by_level, slope + by_slope, reached
    return float(slope / scale), float(1 / (np.sqrt(spread) * scale))


def share_growth(rows: DataFrame, group: str, member: str, day: str = "day") -> DataFrame:
    """group, member, genomes, total, growth and std_error for every member found in a group.

    Rows are counted per day before anything is gathered, so a fit holds a few numbers for each day
    of the calendar, however many rows there are.
    """
    at = F.datediff(day, F.lit("1970-01-01").cast("date"))
    daily = rows.groupBy(group, member, at.alias("day")).agg(F.count("*").alias("n"))
    series = F.array_sort(F.collect_list(F.struct("day", "n")))
    own = daily.groupBy(group, member).agg(F.sum("n").alias("genomes"), series.alias("own"))
    every = daily.groupBy(group, "day").agg(F.sum("n").alias("n")).groupBy(group).agg(F.sum("n").alias("total"), series.alias("every"))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fits = []
            for own, every in zip(batch["own"], batch["every"]):
                (days, n), (all_days, all_n) = ([s.values.field(f).to_numpy() for f in ("day", "n")] for s in (own, every))
                mine = np.zeros(len(all_days))
                mine[np.searchsorted(all_days, days)] = n
                fits.append(fit_growth(all_days, mine, all_n - mine))
            found = [pa.array([f[i] for f in fits], pa.float64()) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], *found], names=[*batch.schema.names[:4], "growth", "std_error"])

    joined = own.join(every, group).select(group, member, "genomes", "total", "own", "every")
    return joined.mapInArrow(fit, f"{group} string, {member} string, genomes long, total long, growth double, std_error double")
