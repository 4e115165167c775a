"""Reading the input tables of a workload folder and plain-text inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from episample.functions.text import strip_ws


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One Parquet table of a workload folder, e.g. ``genome_meta``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def scan_table(spark: SparkSession, path: str, sep: str | None = None,
               null_tokens: tuple[str, ...] = (), line_breaks: bool = False) -> DataFrame:
    """Delimited text with a header, every column a string; Parquet is read as is.

    The separator follows the extension (``.tsv`` tab, otherwise comma) unless given.
    ``null_tokens`` lists texts to read as missing, such as ``NA``. With ``line_breaks`` quoted
    fields may hold line breaks; a file is then read by one task, so large tables should come in
    several files.
    """
    if path.endswith(".parquet"):
        return spark.read.parquet(path)
    if sep is None:
        sep = "\t" if path.endswith((".tsv", ".txt")) else ","
    reader = spark.read.option("multiLine", True).option("lineSep", "\n") if line_breaks else spark.read
    df = (reader.option("header", True).option("sep", sep).option("escape", '"')
          .option("inferSchema", False).csv(path))
    if null_tokens:
        df = df.select(*[F.when(F.col(c).isin(list(null_tokens)), None).otherwise(F.col(c)).alias(c)
                         for c in df.columns])
    return df


def id_list_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Raw list lines to ids: stripped, blank and ``#`` lines dropped, repeats kept."""
    ids = lines.withColumn("id", strip_ws(F.col(line_col)))
    return ids.filter((F.col("id") != "") & ~F.col("id").startswith("#"))


def scan_id_lists(id_lists: DataFrame) -> DataFrame:
    """Distinct ids per list from ``(list_name, line)`` rows."""
    return id_list_lines(id_lists).select("list_name", "id").distinct()


def id_list(id_lists: DataFrame, name: str) -> DataFrame:
    """Distinct ids of one named list as a one-column ``id`` table."""
    return id_list_lines(id_lists.filter(F.col("list_name") == name)).select("id").distinct()


def scan_id_file(spark: SparkSession, path: str) -> DataFrame:
    """Distinct ids of a plain-text list file, one id per line, ``#`` comments skipped."""
    return id_list_lines(spark.read.text(path), "value").select("id").distinct()


def scan_fasta(spark: SparkSession, path: str) -> DataFrame:
    """Multi-line FASTA to ``(header, sequence)`` rows, splittable across tasks.

    Records are split at line starts of ``>``; line breaks inside a sequence are removed.
    """
    raw = spark.read.option("lineSep", "\n>").text(path)
    rec = F.regexp_replace(F.regexp_replace(F.col("value"), r"^>", ""), "\r", "")
    split = F.split(F.col("rec"), "\n", 2)
    return (raw.select(rec.alias("rec"))
            .filter(F.trim(F.col("rec")) != "")
            .select(F.get(split, 0).alias("header"),
                    F.regexp_replace(F.coalesce(F.get(split, 1), F.lit("")), r"\s", "").alias("sequence")))


def scan_flat_file(spark: SparkSession, path: str) -> DataFrame:
    """Flat-format record files to one ``record_text`` row per record.

    Records are split where the next ``LOCUS`` line begins and keep their own ending, so one
    that was cut off lacks its ``//`` and is told from a whole one.
    """
    raw = spark.read.option("lineSep", "\nLOCUS").text(path)
    text = F.regexp_replace(F.col("value"), r"^\s+(?=LOCUS)|\s+$", "")
    return (raw.filter(F.trim("value") != "")
            .select(F.input_file_name().alias("file_name"),
                    F.when(text.startswith("LOCUS"), text).otherwise(F.concat(F.lit("LOCUS"), text)).alias("record_text"))
            .withColumn("record_no", F.monotonically_increasing_id()))
