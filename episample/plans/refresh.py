"""Brings metadata, sequences and skip ledger up to date from one delivery, in one step for all three.

A delivery holds fetched flat-format records, metadata rows and sequences. Only what is new is
written, beside the tables that the dataset started from.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from episample.functions.text import strip_prefix
from episample.operators import merge
from episample.plans import records
from episample.session import checkpoint_dir, cut_lineage
from episample.sources import dataset
from episample.sources.tables import read_table


def strain_key(strain: str) -> Column:
    """A strain's name without the database prefix and spaces."""
    return F.replace(strip_prefix(strain), F.lit(" "), F.lit(""))


def start_dataset(spark: SparkSession, tables_dir: str, folder: str) -> None:
    """Version 1 of a dataset: ``genome_meta`` as it lies there, its sequences and its skip ledger."""
    seqs = read_table(spark, tables_dir, "seq_records").filter(F.col("batch") == "dataset").select("line_no", "header", "sequence")
    ledger = records.skip_ledger(read_table(spark, tables_dir, "id_lists"))
    nothing = F.lit(None).cast("string")
    dataset.commit(spark, folder, {
        "metadata": [f"{tables_dir.rstrip('/')}/genome_meta.parquet"],
        "sequences": [dataset.stage(seqs, folder)],
        "ledger": [dataset.stage(ledger.select("accession", nothing.alias("reason"), nothing.cast("date").alias("as_of")), folder)],
        "accepted": [dataset.stage(ledger.limit(0), folder)]})


def metadata_of(new: DataFrame, meta: DataFrame, after: int) -> DataFrame:
    """Accepted records as metadata rows, numbered ``after`` all others."""
    known = {"line_no": F.col("record_no") + after, "genbank_accession": F.col("accession"), "virus": F.lit("ncov"), "segment": F.lit(""),
             **{c: F.col(c) for c in ("strain", "date", "country", "division", "location", "host", "authors", "date_submitted", "length")}}
    return new.select(*[known.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in meta.schema])


def refresh(spark: SparkSession, tables_dir: str, folder: str, as_of=None) -> DataFrame:
    """Adds the delivery in ``tables_dir`` to the dataset and returns what each strain gained.

    Accepted records enter the metadata first, then delivered rows whose strain is still unknown;
    delivered sequences and then those of the records enter if their strain has no passing
    sequence yet. Skipped and rejected accessions go to the ledger with the run date ``as_of``.
    The counts of all that was added are kept in the dataset's table ``reports``. The same
    delivery again adds nothing.
    """
    meta, seqs, ledger, accepted = (dataset.read_dataset(spark, folder, t) for t in ("metadata", "sequences", "ledger", "accepted"))
    batch = read_table(spark, tables_dir, "meta_incoming")
    raw = read_table(spark, tables_dir, "genbank_flat")
    found = records.parse_records(raw).join(accepted, "accession", "left_anti")
    judged = cut_lineage(records.judge_records(found, meta, ledger.select("accession"), read_table(spark, tables_dir, "places")))
    new = judged.filter(F.col("outcome") == "new")
    after = max(df.agg(F.max("line_no")).first()[0] or 0 for df in (meta, batch, seqs))

    fetched = metadata_of(new, meta, after)
    known = meta.select("strain").union(fetched.select("strain"))
    sent = merge.merge_metadata(meta.limit(0), batch.join(known.distinct(), batch["strain"].eqNullSafe(known["strain"]), "left_anti")).drop("origin")

    header = F.concat(F.lit("hCoV-19/"), "strain", F.lit("|"), "accession", F.lit("|"), F.coalesce("date", F.lit("")))
    offered = (read_table(spark, tables_dir, "seq_records").filter(F.col("batch") == "incoming")
               .select(F.lit("incoming").alias("source"), "line_no", "header", "sequence")
               .union(new.select(F.lit("fetched"), F.col("record_no") + after, header, "sequence"))
               .withColumn("turn", F.struct(F.col("source") == "fetched", "line_no")))
    gained = cut_lineage(merge.classify_sequences(seqs, offered, order="turn").filter(F.col("status") == "new"))

    paths = {"metadata": [dataset.stage(fetched, folder), dataset.stage(sent, folder)],
             "sequences": [dataset.stage(gained.select("line_no", "header", "sequence"), folder)],
             "ledger": [dataset.stage(records.rejected(judged, as_of).join(ledger, "accession", "left_anti"), folder)],
             "accepted": [dataset.stage(new.select("accession"), folder)]}
    added = {name: spark.read.parquet(*own) for name, own in paths.items()}
    reports = [added[name].agg(F.lit(name).alias("table"), F.count("*").alias("added")) for name in ("metadata", "sequences", "ledger")]
    report = reports[0].union(reports[1]).union(reports[2]).withColumn("as_of", records.run_date(as_of))

    rows = [spark.read.parquet(path).groupBy(strain_key("strain").alias("strain")).agg(F.count("*").alias(name))
            for path, name in zip(paths["metadata"], ("fetched_rows", "batch_rows"))]
    source = gained.select(F.col("id").alias("strain"), F.col("source").alias("sequence_from"))
    gains = rows[0].join(rows[1], "strain", "full").join(source, "strain", "full")
    gains = with_complete(gains, meta, seqs)
    gains_path = dataset.stage(gains, folder)
    dataset.commit(spark, folder, paths | {"reports": [dataset.stage(report, folder)]})
    return spark.read.schema(gains.schema).parquet(gains_path)


def with_complete(gains: DataFrame, meta: DataFrame, seqs: DataFrame) -> DataFrame:
    """What strains gained, and whether each now has both metadata and a passing sequence."""
    had_rows = meta.select(strain_key("strain").alias("strain")).distinct().withColumn("had_rows", F.lit(True))
    had_sequence = merge.with_sequence_ids(seqs).filter("passes").select(F.col("id").alias("strain")).distinct().withColumn("had_sequence", F.lit(True))
    has_rows = F.col("fetched_rows").isNotNull() | F.col("batch_rows").isNotNull() | F.col("had_rows").isNotNull()
    has_sequence = F.col("sequence_from").isNotNull() | F.col("had_sequence").isNotNull()
    return (gains.join(had_rows, "strain", "left").join(had_sequence, "strain", "left")
            .select("strain", F.coalesce("fetched_rows", F.lit(0)).cast("long").alias("fetched_rows"),
                    F.coalesce("batch_rows", F.lit(0)).cast("long").alias("batch_rows"), "sequence_from", (has_rows & has_sequence).alias("complete")))


def refresh_dataset(spark: SparkSession, tables_dir: str, folder: str | None = None, as_of=None) -> DataFrame:
    """Refreshes the dataset in ``folder`` by the delivery in ``tables_dir``; what each strain gained.

    A folder without a dataset starts with the tables in ``tables_dir``; by default that is a new
    one beside the checkpoints.
    """
    folder = folder or os.path.join(checkpoint_dir(spark), f"dataset-{uuid.uuid4().hex}")
    if not dataset.current_tables(spark, folder)[0]:
        start_dataset(spark, tables_dir, folder)
    return refresh(spark, tables_dir, folder, as_of)
