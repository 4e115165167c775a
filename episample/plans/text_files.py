"""The case-weighted sample from text files, the way collaborators deliver their tables."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from episample.plans.sample import DEFAULTS, case_weighted_sample, check_columns
from episample.session import checkpoint_dir
from episample.sources.matrix import scan_count_matrix
from episample.sources.tables import scan_fasta, scan_table


def sample_from_text_files(spark: SparkSession, places: DataFrame, metadata: str, cases: str, rules: str, keep: str,
                           remove: str, sequences: str, out_dir: str | None = None, **params) -> DataFrame:
    """Selected ids with their code, week and kept flag, from files or folders of files.

    * ``metadata``: tab-separated with a header. A column ``line_no`` orders repeated ids; without one
      they count in the order of the file.
    * ``cases``: tab-separated matrix with code, place and one column per day.
    * ``rules``: tab-separated with action, column and value.
    * ``keep`` and ``remove``: one id per line.
    * ``sequences``: FASTA, wrapped or not.

    The files are read once, into Parquet tables in the shared folder, as a draw reads its tables
    several times and only some of their columns. ``out_dir`` and ``params`` are those of
    ``case_weighted_sample``. Metadata without the id, date or place column is an error.
    """
    meta = scan_table(spark, metadata, sep="\t", line_breaks=True)
    level = params.get("level", DEFAULTS["level"])
    check_columns(meta, [params.get("id_col", DEFAULTS["id_col"]), params.get("date_col", DEFAULTS["date_col"]), level])
    line_no = F.col("line_no").cast("long") if "line_no" in meta.columns else F.monotonically_increasing_id()
    daily = scan_count_matrix(spark, cases, sep="\t", line_breaks=True)
    listed = [spark.read.text(path).select(F.lit(name).alias("list_name"), F.col("value").alias("line"))
              for name, path in (("keep", keep), ("remove", remove))]
    tables = {
        "genome_meta": meta.withColumn("line_no", line_no),
        "daily_cases": daily.select(F.lit(level).alias("level"), "code", "place", F.col("date").alias("day"), F.col("value").alias("new_cases")),
        "row_filters": scan_table(spark, rules, sep="\t", line_breaks=True).select(
            F.monotonically_increasing_id().alias("rule_no"), "action", F.col("column").alias("field"), "value"),
        "id_lists": listed[0].union(listed[1]),
        "seq_records": scan_fasta(spark, sequences).withColumn("batch", F.lit("dataset")),
        "places": places,
    }
    folder = os.path.join(checkpoint_dir(spark), f"delivery-{uuid.uuid4().hex}")
    for name, table in tables.items():
        table.write.parquet(os.path.join(folder, f"{name}.parquet"))
    return case_weighted_sample(spark, folder, out_dir=out_dir, **params)
