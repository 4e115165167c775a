"""Writing captures of web pages as WARC archives and reading them back.

Each page gives three records: the response (or a revisit, if a page with the same payload
holds it already), the request and the metadata, the last two naming the first in
WARC-Concurrent-To. Records are text in UTF-8 with one fixed ending, so Spark's own text
writer lays them down as gzip files in any store that it can reach. The reader follows
Content-Length and takes archives of other writers too.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from episample.llm.rows import ROW, with_row

END = "\r\n"
#: Payloads below this many bytes are stored again rather than referred to.
REVISIT_BYTES = 1000
RECORDS_PER_FILE = 30_000
RECORD = pa.schema([
    ("record_id", pa.string()), ("record_type", pa.string()), ("concurrent_to", pa.string()), ("refers_to", pa.string()),
    ("target_uri", pa.string()), ("date", pa.string()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()),
    ("payload", pa.binary())])


def header(name: str, value: Column) -> Column:
    """One header line, or nothing for a null value; line ends in the value are percent-encoded."""
    value = F.replace(F.replace(value.cast("string"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(END)), F.lit(""))


def record(kind: Column, record_id: Column, block: Column, content_type: str, **headers: Column) -> Column:
    """A whole record without the two line ends that close it."""
    lines = [header("WARC-" + k.replace("_", "-"), v) for k, v in headers.items()]
    return F.concat(F.lit(f"WARC/1.1{END}"), header("WARC-Type", kind), header("WARC-Record-ID", record_id), *lines,
                    header("Content-Type", F.lit(content_type)), header("Content-Length", F.octet_length(block)), F.lit(END), block)


def uuid_of(row: Column, kind: str) -> Column:
    """A record id that is the same whenever it is computed."""
    digest = F.md5(F.concat_ws(":", row["file"], row["line"], F.lit(kind)))
    return F.regexp_replace(digest, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "<urn:uuid:$1-$2-$3-$4-$5>")


def page_records(pages: DataFrame, date: str, id_col: str, url_col: str, html_col: str) -> DataFrame:
    """Three records for each page, as text in the column ``value``."""
    html = F.coalesce(html_col, F.lit(""))
    source = with_row(pages).select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), html.alias("html"), ROW,
                                    F.sha1(html).alias("digest"), F.octet_length(html).alias("n"))
    # Of equal payloads the last page is the response; only groups with others matter.
    first = (source.filter(F.col("n") >= REVISIT_BYTES).groupBy("digest")
             .agg(F.max(F.struct("page_id", ROW)).alias("best"), F.count("*").alias("copies"))
             .filter("copies > 1").select(F.col("digest").alias("shared"), F.col(f"best.{ROW}").alias("held")))
    spread = F.when(F.col("n") >= REVISIT_BYTES, F.col("digest")).otherwise(F.col(f"{ROW}.line").cast("string"))
    told = source.join(first, spread == F.col("shared"), "left")
    again = F.col("held").isNotNull() & (F.col("held") != F.col(ROW))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}"),
                    header("Content-Length", F.col("n")), F.lit(END), F.when(again, "").otherwise(F.col("html")))
    this, when, uri = uuid_of(F.col(ROW), "response"), F.lit(date), F.col("url")
    request = F.lit(f"GET / HTTP/1.1{END}User-Agent: archive{END}{END}")
    records = F.array(
        record(F.when(again, "revisit").otherwise("response"), this, http, "application/http;msgtype=response", Date=when,
               Target_URI=uri, Payload_Digest=F.concat(F.lit("sha1:"), "digest"),
               Refers_To=F.when(again, uuid_of(F.col("held"), "response")),
               Profile=F.when(again, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        record(F.lit("request"), uuid_of(F.col(ROW), "request"), request, "application/http;msgtype=request",
               Date=when, Target_URI=uri, Concurrent_To=this),
        record(F.lit("metadata"), uuid_of(F.col(ROW), "metadata"), header("page-id", F.col("page_id")), "application/warc-fields",
               Date=when, Target_URI=uri, Concurrent_To=this))
    return told.select(F.explode(records).alias("value"))


def write_warc(pages: DataFrame, path: str, date: str = "2024-01-01T00:00:00Z", id_col: str = "page_id",
               url_col: str = "url", html_col: str = "html") -> None:
    """Writes every page to gzip-compressed WARC files in the new folder ``path``.

    A null html is an empty payload and a null url or id leaves its header out. Of repeated
    rows with a long payload one is the response and the others revisit it.
    """
    (page_records(pages, date, id_col, url_col, html_col).write.option("lineSep", 2 * END).option("compression", "gzip")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def parse_records(content: bytes) -> Iterator[dict]:
    """The records of one archive file, gzip-compressed as a whole or record by record."""
    stream = gzip.open(io.BytesIO(content)) if content[:2] == b"\x1f\x8b" else io.BytesIO(content)
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:40]!r}")
        head = read_headers(stream)
        block = stream.read(int(head["content-length"]))
        kind, payload = head["warc-type"], block
        size = len(block)
        if head.get("content-type", "").startswith("application/http"):
            http = io.BytesIO(block)
            http.readline()
            told = read_headers(http).get("content-length")
            payload = http.read()
            size = int(told) if kind == "revisit" and told else len(payload)
        digest = head.get("warc-payload-digest", "").rpartition(":")[2].lower() or None
        yield {"record_id": head.get("warc-record-id"), "record_type": kind, "concurrent_to": head.get("warc-concurrent-to"),
               "refers_to": head.get("warc-refers-to"), "target_uri": head.get("warc-target-uri"), "date": head.get("warc-date"),
               "payload_digest": digest if kind == "revisit" else hashlib.sha1(payload).hexdigest(),
               "payload_bytes": size, "payload": payload}


def read_headers(stream: io.BufferedIOBase) -> dict[str, str]:
    """Header lines up to the empty one, by lower-case name."""
    head = {}
    while (line := stream.readline()).strip():
        name, _, value = line.decode("utf-8", "replace").partition(":")
        head[name.strip().lower()] = value.strip()
    return head


def read_records(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """Every record of the archives in a folder. Without payloads, only metadata keep theirs."""
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows, held = [], 0
                for r in parse_records(content.as_py()):
                    if not with_payload and r["record_type"] != "metadata":
                        r["payload"] = None
                    rows.append(r)
                    held += len(r["payload"] or b"") + 500
                    if held > 16 << 20:
                        yield pa.RecordBatch.from_pylist(rows, RECORD)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, RECORD)

    kinds = {pa.string(): "string", pa.int64(): "long", pa.binary(): "binary"}
    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(parse, ", ".join(f"{f.name} {kinds[f.type]}" for f in RECORD))


def assemble(records: DataFrame) -> DataFrame:
    """One row per capture: the structs response (or revisit), request and metadata.

    Requests and metadata are joined to the record that they name in WARC-Concurrent-To; a
    capture without one of them has null there. Of several, the first by record id is taken.
    """
    whole = F.struct(*RECORD.names)

    def part(*kinds: str) -> Column:
        return F.min(F.when(F.col("record_type").isin(*kinds), whole))

    return (records.groupBy(F.coalesce("concurrent_to", "record_id").alias("capture_id"))
            .agg(part("response", "revisit").alias("response"), part("request").alias("request"), part("metadata").alias("metadata")))
