"""Row identity, shared by the operators that give a decision back to every row."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROW = "_row"


def with_row(df: DataFrame) -> DataFrame:
    """``df`` with a column ``_row`` that names each row, repeated rows included.

    For a table read from Parquet the name is the file and the position in it, so it is the
    same whenever and however the table is read again. Other inputs are numbered in their
    own order and must give their rows in the same order each time.
    """
    try:
        return df.withColumn(ROW, F.struct(F.xxhash64("_metadata.file_path").alias("file"),
                                           F.col("_metadata.row_index").alias("line")))
    except AnalysisException:
        return df.withColumn(ROW, F.struct(F.lit(0).cast("long").alias("file"),
                                           F.monotonically_increasing_id().alias("line")))
