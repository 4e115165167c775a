"""Writers: delimited tables, wide count matrices, id lists and FASTA text."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def held(read: Callable[[], DataFrame]) -> DataFrame | None:
    """What ``read`` finds in an output folder, or None if there is none yet."""
    try:
        return read()
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def write_table(df: DataFrame, path: str, mode: str = "overwrite", sep: str = "\t",
                dry_run: bool = False) -> DataFrame:
    """Delimited text with a header (tab-separated by default): a separate output
    (``overwrite``), an ``append`` to an existing folder, or a dry run that writes
    nothing. Every field is quoted where it must be and keeps its outer spaces, so texts
    are read back whole. Returns ``df``."""
    if not dry_run:
        (df.write.mode(mode).option("header", True).option("sep", sep).option("escape", '"')
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    return df


def order_selection(df: DataFrame, by, id_col: str | None = None) -> DataFrame:
    """Sort rows for a sink by ``by`` and then the id, so written files are in a stable order."""
    keys = list(by) + ([id_col] if id_col else [])
    return df.orderBy(*keys)


def write_count_matrix(df: DataFrame, labels, period: str, value: str, path: str,
                       missing: str | None = None, mode: str = "overwrite") -> list[str]:
    """A wide matrix: one row per label set, one column per sorted period.

    Only the period headers reach the driver; they are bounded by the calendar. Cells
    without a value are written as ``missing`` (empty by default).
    """
    periods = [r[0] for r in df.select(period).distinct().orderBy(period).collect()]
    wide = df.groupBy(*labels).pivot(period, periods).agg(F.first(F.col(value)))
    if missing is not None:
        wide = wide.select(*labels, *[F.coalesce(F.col(f"`{p}`").cast("string"), F.lit(missing)).alias(str(p)) for p in periods])
    write_table(wide.orderBy(*labels), path, mode)
    return periods


def write_id_list(df: DataFrame, col: str, path: str, kept_col: str | None = None,
                  mode: str = "overwrite") -> None:
    """One id per line; with ``kept_col`` the kept ids come last, each part sorted.

    The sort range-partitions the ids, so many tasks write them and the part files,
    taken in name order, hold the whole list in order.
    """
    order = [F.col(kept_col).asc(), F.col(col).asc()] if kept_col else [F.col(col).asc()]
    df.orderBy(*order).select(F.col(col).alias("value")).write.mode(mode).text(path)


def fasta_lines(df: DataFrame, header: str = "header", sequence: str = "sequence") -> DataFrame:
    """Two text rows per record: ``>header`` (position 1) and the unwrapped sequence (2)."""
    return df.select(F.col(header).alias("header"),
                     F.explode(F.array(
                         F.struct(F.lit(1).alias("position"), F.concat(F.lit(">"), F.col(header)).alias("text")),
                         F.struct(F.lit(2).alias("position"), F.col(sequence).alias("text")))).alias("l")
                     ).select("header", "l.position", "l.text")


def write_fasta(df: DataFrame, path: str, header: str = "header", sequence: str = "sequence",
                mode: str = "overwrite", dry_run: bool = False) -> DataFrame:
    """FASTA text, one record per ``>header`` line: separate, appended (``mode='append'``)
    or a dry run that writes nothing. Returns the FASTA lines."""
    text = F.concat(F.lit(">"), F.col(header), F.lit("\n"), F.col(sequence))
    lines = df.select(text.alias("value"))
    if not dry_run:
        lines.write.mode(mode).text(path)
    return lines
