"""From raw documents to packed training sequences, one stage at a time.

Each stage takes (spark, docs, tables folder) and returns what goes on. ``run`` writes every
stage's result as Parquet to the shared folder and hands the next stage the table read back,
so a failure costs one stage and no plan grows long.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from episample.llm import contamination, exact, language, near, packing
from episample.llm.queries import tokenizer_json
from episample.llm.rows import ROW, with_row
from episample.session import checkpoint_dir
from episample.sources.tables import read_table


def drop_unreadable(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with a letter, with their identified language as ``lang_pred``.

    Where no document has a label to learn from, all of them are ``und`` and stay.
    """
    kept = docs.filter(F.rlike("text", F.lit(r"\p{L}")))
    return language.identify(kept).select(*[c for c in docs.columns if c != "lang_pred"], "lang_pred")


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each text."""
    dropped = exact.exact_groups(docs).filter(~F.col("kept")).select(ROW)
    return with_row(docs).join(dropped, ROW, "left_anti").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    dropped = near.near_groups(docs).filter(~F.col("first")).select(ROW)
    return with_row(docs).join(dropped, ROW, "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without a substantial share of benchmark text."""
    found = contamination.find_items(docs, read_table(spark, tables_dir, "benchmark"))
    return contamination.contamination(found).filter(~F.col("contaminated")).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The tokens of all documents in pieces, with their places in sequences of 2048 tokens.

    Each sequence holds one identified language, so that languages can be mixed as training needs.
    """
    return packing.pack_documents(docs, tokenizer_json(), with_ids=True, by="lang_pred" if "lang_pred" in docs.columns else None)


STAGES = [
    ("language ID", drop_unreadable),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the table ``documents``."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4()}"
    docs = read_table(spark, tables_dir, "documents")
    for n, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{n}")
        docs = spark.read.parquet(f"{folder}/{n}")
    return docs
