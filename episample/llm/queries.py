"""Jobs over a folder of tables: each takes (spark, tables folder) and returns a DataFrame."""

from __future__ import annotations

import os
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from episample.llm import blocks, contamination, exact, filter_audit, language, licences, near, packing, passages, sharding, warc
from episample.session import checkpoint_dir, cut_lineage
from episample.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"


def tokenizer_json(folder: str | None = None) -> str:
    """The byte-level BPE tokenizer's file, from the folder that TOKENIZER_DIR names by default."""
    return Path(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE).read_text(encoding="utf-8")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by a network that four fifths of the labelled ids may teach."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    return language.identify(docs).select("doc_id", "held_out", "lang_pred", "score")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return blocks.main_text(pages).withColumn("n_chars", F.length("text").cast("long"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that stand in others or earlier in itself."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return passages.remove_repeats(docs).withColumn("n_removed", F.size("removed"))


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all documents to 24 shards in the shared folder and returns what they hold.

    The shards lie along a Hilbert curve through language, source and size.
    """
    path = f"{checkpoint_dir(spark)}/shards-{uuid.uuid4()}"
    text = F.coalesce("text", F.lit(""))
    measures = {"size": (F.octet_length(text) + 8).cast("long"), "text_crc32": F.crc32(text)}
    docs = read_table(spark, tables_dir, "documents").withColumns(measures)
    schema = sharding.write_shards(docs, path, ["lang", "source", "size"], ["text_crc32", "doc_id"])
    held = sharding.read_shards(spark, path, schema).withColumns(measures)
    return held.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                       F.lit(None).cast("int").alias("grown_shard"), "curve")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents cut and packed into sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_json())


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, how many of its words lie in benchmark text."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = contamination.find_items(docs, read_table(spark, tables_dir, "benchmark"))
    return contamination.contamination(found.drop("text")).select(
        "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated")


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the one that stays of all with its text."""
    groups = exact.exact_groups(read_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the smallest id of its group of near copies, by shingles of four words."""
    groups = near.near_groups(read_table(spark, tables_dir, "documents"), size=4)
    return groups.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes every page to WARC archives in the shared folder and returns what they hold."""
    path = f"{checkpoint_dir(spark)}/warc-{uuid.uuid4()}"
    warc.write_warc(read_table(spark, tables_dir, "pages"), path)
    page_id = F.regexp_extract(F.col("metadata.payload").cast("string"), "page-id: (-?[0-9]+)", 1)
    captures = cut_lineage(warc.assemble(warc.read_records(spark, path, with_payload=False)).select(
        "capture_id", F.nullif(page_id, F.lit("")).cast("long").alias("page_id"),
        "response.payload_bytes", "response.payload_digest", "response.record_type", F.col("response.refers_to").alias("held")))
    held = captures.filter("record_type = 'response'").select(F.col("capture_id").alias("held"), F.col("page_id").alias("refers_to"))
    return captures.join(held, "held", "left").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def licence_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that every document names, and where the base phrases stand."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return licences.summary(licences.scan_licences(docs)).select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five common text filters remove from every language in every order, and what of it was labelled.

    A: under 100 words. B: fewer than 80 % of the words differ. C: over 10 % of the characters are
    A to Z. D: holds a character of markup or code. E: repeats the text of a smaller id.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    docs = cut_lineage(read_table(spark, tables_dir, "documents").select(
        "doc_id", "lang", F.sha2(text, 256).alias("digest"), F.size(words).alias("words"), F.size(F.array_distinct(words)).alias("distinct"),
        F.length(text).alias("chars"), F.length(F.regexp_replace(text, "[^A-Z]+", "")).alias("capitals"), F.rlike(text, F.lit(r"[#$%&*|]")).alias("marked")))
    labels = read_table(spark, tables_dir, "labels").groupBy("doc_id").agg(
        F.coalesce(F.bool_or(F.col("quality") == 1), F.lit(False)).alias("good"), F.coalesce(F.bool_or(F.col("toxic") == 1), F.lit(False)).alias("toxic"))
    filters = {"A": F.col("words") < 100, "B": 100 * F.col("distinct") < 80 * F.col("words"),
               "C": 100 * F.col("capitals").cast("long") > 10 * F.col("chars"), "D": F.col("marked"), "E": F.col("later_copy")}
    rows = filter_audit.later_copies(docs, "doc_id", "digest").join(labels, "doc_id", "left")
    return filter_audit.audit(rows, filters, F.col("lang"), {"good": F.col("good"), "toxic": F.col("toxic")})
