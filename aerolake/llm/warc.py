"""Web archives (WARC 1.1): written and read record by record.

Each record is a gzip member of its own, so a reader needs no index: it
inflates one member at a time, splits the record by its content length and
checks its digests.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.session import run_folder
from aerolake.sources.tables import read_table

GZIP = 31
LEVEL = 5
CHUNK = 1 << 16
MIN_REVISIT_BYTES = 100
RECORDS_PER_FILE = 10_000
RECORDS = ("record_id string, record_type string, target_uri string, refers_to string, payload binary, "
           "payload_bytes long, payload_digest string, intact boolean")


def member(data: bytes) -> bytes:
    """``data`` as one gzip member."""
    packer = zlib.compressobj(LEVEL, zlib.DEFLATED, GZIP)
    return packer.compress(data) + packer.flush()


def record(record_id: str, uri: str | None, date: str, payload: bytes, digest: str, refers_to: str | None) -> bytes:
    """One WARC record; with ``refers_to`` a revisit, which has the HTTP header but no payload."""
    block = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
             + (b"" if refers_to else payload))
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}", f"WARC-Record-ID: <{record_id}>",
            f"WARC-Date: {date}"]
    if uri is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\s\x00-\x1f]", lambda m: "".join(f"%{b:02X}" for b in m[0].encode()), uri))
    if refers_to:
        head += [f"WARC-Refers-To: <{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += [f"WARC-Payload-Digest: sha256:{digest}", f"WARC-Block-Digest: sha256:{hashlib.sha256(block).hexdigest()}",
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def members(data: bytes) -> Iterator[bytes]:
    """Inflate a file's gzip members one after another, in small steps."""
    view, at = memoryview(data), 0
    while at < len(view):
        unpacker, parts = zlib.decompressobj(GZIP), []
        while not unpacker.eof:
            if at >= len(view):
                raise ValueError("the archive ends inside a record")
            chunk = view[at:at + CHUNK]
            parts.append(unpacker.decompress(chunk))
            at += len(chunk) - len(unpacker.unused_data)
        if data := b"".join(parts):
            yield data


def parse(data: bytes) -> tuple:
    """The fields of one record, in the order of ``RECORDS``."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    length = int(fields["Content-Length"])
    block = rest[:length]
    http, _, payload = block.partition(b"\r\n\r\n")
    revisit = fields["WARC-Type"] == "revisit"
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    intact = (rest[length:] == b"\r\n\r\n"
              and hashlib.sha256(block).hexdigest() == fields["WARC-Block-Digest"].removeprefix("sha256:")
              and (revisit or hashlib.sha256(payload).hexdigest() == digest))
    size = int(re.search(rb"(?im)^Content-Length: *(\d+)", http)[1])
    return (fields["WARC-Record-ID"].strip("<>"), fields["WARC-Type"], fields.get("WARC-Target-URI"),
            fields["WARC-Refers-To"].strip("<>") if revisit else None, None if revisit else payload, size, digest, intact)


def write_archives(pages: DataFrame, path: str, key: str = "page_id", uri: str = "url", payload: str = "html",
                   date: str = "1970-01-01T00:00:00Z", min_revisit_bytes: int = MIN_REVISIT_BYTES) -> None:
    """Archive every page under ``path`` as gzipped WARC files.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one
    with the smallest key is stored as a response and the others as revisits
    of it; shorter payloads are always stored.  Payloads are UTF-8, null being
    empty.  A null address is left out; white space in one is
    percent-encoded.  A page without a key has an empty record number.

    Spark's text writer puts one byte after each value.  A gzip member of
    less than 16 MiB ends with a zero byte, so that byte is left to the
    writer; a larger record is followed by an empty member, which does too.
    """
    sized = (pages.select(F.col(key).cast("string").alias("id"), F.col(key).alias("key"), F.col(uri).alias("uri"),
                          F.coalesce(F.col(payload), F.lit("")).cast("binary").alias("payload"))
             .withColumn("digest", F.sha2("payload", 256)))
    originals = (sized.where(F.length("payload") >= min_revisit_bytes).groupBy("digest")
                 .agg(F.min("key").alias("original"), F.count("*").alias("n")).where("n > 1")
                 .select(F.col("digest").alias("same"), "original"))
    linked = (sized.join(originals, F.col("digest") == F.col("same"), "left")
              .withColumn("refers_to", F.when(~F.col("key").eqNullSafe(F.col("original")), F.col("original").cast("string"))))

    @F.pandas_udf("binary")
    def packed(ids: pd.Series, uris: pd.Series, payloads: pd.Series, digests: pd.Series, refers: pd.Series) -> pd.Series:
        out = []
        for i, u, p, d, r in zip(ids, uris, payloads, digests, refers):
            data = member(record(f"urn:record:{i or ''}", u, date, p, d, f"urn:record:{r}" if r else None))
            out.append((data + member(b"") if data[-1] else data)[:-1])
        return pd.Series(out)

    (linked.select(packed("id", "uri", "payload", "digest", "refers_to").cast("string"))
     .write.option("lineSep", "\0").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the WARC files under ``path``, one file at a time in each task.

    ``payload`` is null for revisits, whose ``refers_to`` names the record that
    holds it; ``payload_bytes`` and ``payload_digest`` always describe the full
    payload.  ``intact`` tells whether framing and digests hold.
    """
    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [f.split()[0] for f in RECORDS.split(", ")]
        for files in batches:
            for data in files["content"]:
                rows, size = [], 0
                for one in members(data):
                    rows.append(parse(one))
                    size += len(one)
                    if size > 1 << 24:
                        yield pd.DataFrame(rows, columns=names)
                        rows, size = [], 0
                yield pd.DataFrame(rows, columns=names)

    return spark.read.format("binaryFile").load(path).select("content").mapInPandas(records, RECORDS)


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the ``pages`` table and list the records read back, one per page."""
    path = run_folder(spark, "warc")
    write_archives(read_table(spark, folder, "pages"), path)
    def number(column: str) -> Column:
        return F.nullif(F.substring_index(column, ":", -1), F.lit("")).cast("long")

    return read_archives(spark, path).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        number("refers_to").alias("refers_to"), "intact")
