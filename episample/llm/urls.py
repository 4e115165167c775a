"""Judges URLs by lists of sites and pages, however long the lists are.

A URL is covered by up to a few dozen listed forms: its host or a domain above it, with its
path or a folder above it. These forms are tested against a blocked Bloom filter of the lists,
which looks at one 64-bit word each and fits in a literal. The few that pass are joined with
the lists themselves, which removes the false positives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from episample.llm.rows import ROW, with_row

#: Words of the filter; 131,072 of them (1 MB) hold 800,000 listed URLs at ten bits each. More
#: URLs make it pass more, which the join then removes.
BLOCKS = 1 << 17
#: Bits that each URL sets in its word.
BITS = 4
#: Parts into which the pages under one listed URL are dealt.
SALTS = 16
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, A to Z in lower case, and the path; both empty without '://'."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    return (F.translate(F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1), UPPER, LOWER),
            F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1))


def block(key: Column) -> Column:
    """The word of the filter that belongs to a listed form."""
    return F.pmod(F.xxhash64(key), F.lit(BLOCKS)).cast("int")


def bits(key: Column) -> Column:
    """The bits that a listed form sets in its word."""
    spread = F.xxhash64(key, F.lit(1))
    mask = F.lit(0).cast("long")
    for i in range(BITS):
        at = F.pmod(F.shiftrightunsigned(spread, 6 * i), F.lit(64)).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), at))
    return mask


def bloom_filter(keys: DataFrame) -> Column:
    """The filter of all values of ``key``, as one array of BLOCKS words."""
    words = keys.groupBy(block(F.col("key")).alias("id")).agg(F.bit_or(bits(F.col("key"))).alias("word"))
    every = keys.sparkSession.range(BLOCKS).withColumn("id", F.col("id").cast("int")).join(words, "id", "left")
    sorted_ = F.array_sort(F.collect_list(F.struct("id", F.coalesce("word", F.lit(0).cast("long")).alias("word"))))
    return every.agg(F.transform(sorted_, lambda w: w["word"])).scalar()


def covering_forms(host: Column, path: Column, most_labels: Column, most_folders: Column) -> Column:
    """All listed forms that would cover a URL: its host or a domain above it, and its path or a folder above it."""
    labels, folders = F.split(host, r"\."), F.split(path, "/")
    domains = F.transform(F.sequence(F.lit(1), F.least(F.size(labels), F.greatest(most_labels, F.lit(1)))),
                          lambda n: F.array_join(F.slice(labels, F.size(labels) - n + 1, n), "."))
    # Text between slashes is a folder; what follows the last one is a page.
    depth = F.least(F.size(folders) - 1, most_folders)
    above = F.when(depth > 0, F.transform(F.sequence(F.lit(1), depth), lambda n: F.concat(F.array_join(F.slice(folders, 1, n), "/"), F.lit("/"))))
    paths = F.array_distinct(F.concat(F.coalesce(above, F.array().cast("array<string>")), F.array(path)))
    forms = F.flatten(F.transform(domains, lambda d: F.transform(paths, lambda p: F.concat(d, p))))
    return F.when(host != "", forms).otherwise(F.array().cast("array<string>"))


def judge_urls(pages: DataFrame, listed: DataFrame, url_col: str = "url", unlisted: str = "allow") -> DataFrame:
    """``pages`` with host, path, the listed URL that decides (``entry``, with its ``rank``), and verdict.

    ``listed`` has url (host and path, without '://'), verdict and rank. An entry covers its
    host and all subdomains; a path that ends in '/' covers all below it, any other that page
    alone. Of the entries that cover a URL the lowest rank decides, then the longest, then the
    one with the longest host; of repeated entries the first verdict in text order. URLs that no
    entry covers, null ones and those without '://' get ``unlisted`` and a null entry. Repeated
    rows are judged each; an empty list leaves every page unlisted. Columns of ``pages`` named
    host, path, entry, rank or verdict are replaced.
    """
    added = ["host", "path", "entry", "rank", "verdict"]
    source = with_row(pages).withColumns(dict(zip(["host", "path"], host_and_path(F.col(url_col)))))
    entries = (listed.filter("url is not null and verdict is not null and rank is not null")
               .groupBy(F.col("url").alias("key")).agg(F.min(F.struct("rank", "verdict")).alias("of"))
               .select("key", F.col("of.rank").alias("rank"), F.col("of.verdict").alias("verdict"),
                       F.length(F.substring_index("key", "/", 1)).alias("host_length")))
    # The deepest entry limits which forms of a URL can be listed at all.
    folders = F.size(F.split("key", "/")) - 1
    deepest = entries.agg(F.struct(
        F.coalesce(F.max(F.size(F.split(F.substring_index("key", "/", 1), r"\."))), F.lit(0)).alias("labels"),
        F.coalesce(F.max(folders), F.lit(0)).alias("folders"))).scalar()
    words = bloom_filter(entries)

    key = F.col("key")
    forms = covering_forms(F.col("host"), F.col("path"), F.col("deepest.labels"), F.col("deepest.folders"))
    hits = (source.select(ROW, "host", "path", deepest.alias("deepest")).select(ROW, F.explode(forms).alias("key"))
            .filter(F.get(bloom_filter(entries), block(key)).bitwiseAND(bits(key)) == bits(key))
            .withColumn("salt", F.pmod(F.xxhash64(ROW), F.lit(SALTS).cast("long"))))
    dealt = entries.withColumn("salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long"))))
    best = (hits.join(dealt, ["key", "salt"]).groupBy(ROW)
            .agg(F.min(F.struct("rank", (-F.length("key")).alias("l"), (-F.col("host_length")).alias("h"), "key", "verdict")).alias("best")))
    return source.join(best, ROW, "left").select(
        *[c for c in pages.columns if c not in added], "host", "path", F.col("best.key").alias("entry"),
        F.col("best.rank").alias("rank"), F.coalesce("best.verdict", F.lit(unlisted)).alias("verdict"))
