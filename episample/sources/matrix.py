"""Wide count matrices (one column per date or period) to long rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from episample.sources.tables import scan_table


def date_columns(columns: list[str]) -> list[str]:
    """Columns whose name starts with a digit hold dates; the rest are labels."""
    return [c for c in columns if c[:1].isdigit()]


def unpivot_matrix(wide: DataFrame, integer: bool = True, date_name: str = "date",
                   value_name: str = "value") -> DataFrame:
    """Long ``(labels..., date, value)`` rows from a wide matrix DataFrame.

    Headers may be ISO dates or ``M/d/yy``; values are read as doubles and, in integer
    mode, truncated. Empty cells give no row.
    """
    dates = date_columns(wide.columns)
    labels = [c for c in wide.columns if c not in dates]
    cast = wide.select(*labels, *[F.col(f"`{d}`").cast("double").alias(d) for d in dates])
    long = cast.unpivot(labels, dates, "_header", value_name)
    header = F.col("_header")
    parsed = F.coalesce(F.try_to_date(header, "yyyy-M-d"),
                        F.try_to_date(F.regexp_replace(header, r"/(\d{2})$", "/20$1"), "M/d/yyyy"))
    value = F.col(value_name).cast("long") if integer else F.col(value_name)
    # Empty cells carry no observation and give no row.
    return (long.filter(F.col(value_name).isNotNull())
            .select(*labels, parsed.alias(date_name), value.alias(value_name)))


def scan_count_matrix(spark: SparkSession, path: str, integer: bool = True, sep: str | None = None,
                      line_breaks: bool = False) -> DataFrame:
    """Read a wide matrix file (TSV or CSV, header row) into long rows."""
    return unpivot_matrix(scan_table(spark, path, sep=sep, line_breaks=line_breaks), integer=integer)
