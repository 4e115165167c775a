"""Round trips through the writers and readers, with files split over several tasks."""

import os
import tempfile

from pyspark.sql import functions as F
from episample.sources import matrix, sinks
from episample.sources.tables import read_table, scan_fasta, scan_id_file, scan_table


def _tmp():
    return tempfile.mkdtemp(prefix="episample-io-")


def test_fasta_round_trip(spark, tables):
    seqs = read_table(spark, tables, "seq_records").select("header", "sequence").repartition(3)
    path = os.path.join(_tmp(), "fasta")
    sinks.write_fasta(seqs, path)
    back = scan_fasta(spark, path)
    assert back.exceptAll(seqs).count() == 0 and seqs.exceptAll(back).count() == 0


def test_wrapped_fasta(spark):
    # Made-up records with wrapped sequence lines and Windows line ends.
    folder = _tmp()
    with open(os.path.join(folder, "a.fasta"), "w") as f:
        f.write(">s1|x\r\nACGT\r\nNN--\r\n>s2\nAC\nGT\n")
    got = sorted(tuple(r) for r in scan_fasta(spark, folder).collect())
    assert got == [("s1|x", "ACGTNN--"), ("s2", "ACGT")]


def test_id_file_round_trip(spark):
    # Made-up list lines: comments, blanks, tabs and repeats.
    folder = _tmp()
    with open(os.path.join(folder, "keep.txt"), "w") as f:
        f.write("# keep list\n  EPI_1\nEPI_2\t\n\nEPI_1\n#EPI_9\nEPI_3")
    assert sorted(r.id for r in scan_id_file(spark, folder).collect()) == ["EPI_1", "EPI_2", "EPI_3"]


def test_table_round_trip(spark, tables):
    df = read_table(spark, tables, "places").select("name", "code", "kind").repartition(3)
    path = os.path.join(_tmp(), "places.tsv")
    sinks.write_table(df, path)
    back = scan_table(spark, path, sep="\t")
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


def test_odd_texts_survive_delimited_files(spark):
    # Made-up fields with everything that delimited text could lose.
    texts = ['a "quoted" word', '"', '""', "tab\there", "two\nlines", "carriage\rreturn", "both\r\nends", "back\\slash", '\\"', "\\", "  outer  ",
             " ", "\n", "NA", "null", "#note", "'", "\u00e9\u4e2d\U0001f9ec", "\u2028", "\x00", "a\x00b", ","]
    df = spark.createDataFrame([(str(i), t, t) for i, t in enumerate(texts)], "id string, a string, b string").repartition(2)
    path = os.path.join(_tmp(), "odd.tsv")
    sinks.write_table(df.select("a", "id", "b"), path)
    back = {r.id: (r.a, r.b) for r in scan_table(spark, path, sep="\t", line_breaks=True).collect()}
    assert back == {str(i): (t, t) for i, t in enumerate(texts)}


def test_count_matrix_round_trip(spark, tables):
    daily = (read_table(spark, tables, "daily_cases").filter(F.col("level") == "division")
             .groupBy("code", F.date_format("day", "yyyy-MM-dd").alias("day"))
             .agg(F.sum(F.coalesce("new_cases", F.lit(0))).alias("value")))
    path = os.path.join(_tmp(), "matrix")
    periods = sinks.write_count_matrix(daily, ["code"], "day", "value", path)
    assert periods == sorted(periods)
    back = matrix.scan_count_matrix(spark, path, sep="\t").select("code", F.date_format("date", "yyyy-MM-dd").alias("day"),
                                                                 "value")
    assert back.exceptAll(daily).count() == 0 and daily.exceptAll(back).count() == 0
