"""Convert ARC archives, the format that web crawlers wrote before WARC, to WARC.

An ARC record is a line of fields, which depend on the version that the archive declares, and as many bytes as the
line says. The converter gives every record what WARC asks for: an identifier, a timestamp, a type and
digests. Of records with equal payloads one keeps it, and the others become revisits that refer to it.
Archives are read as whole files, as crawlers keep them near 100 MB, and written by Spark's text writer.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Callable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Fields of a record's line, by the archive's version.
ARC_FIELDS = {
    b"1": ("url", "ip", "date", "mime", "length"),
    b"2": ("url", "ip", "date", "mime", "status", "checksum", "location", "offset", "filename", "length"),
}
#: Payloads below this many bytes are stored again: a revisit would save nothing.
LEAST_SHARED = 100
BATCH_BYTES = 8 << 20
CRLF = "\r\n"

ARC_SCHEMA = "archive string, offset bigint, url string, ip string, date string, mime string, record_number bigint, http_head binary, payload binary, error string"
WARC_SCHEMA = "archive string, record_id string, type string, url string, date string, refers_to string, payload_digest string, payload_bytes bigint, intact boolean"


def record_id(number: Column) -> Column:
    """A version 8 UUID (its content is free) that holds a 64-bit number."""
    high, low = F.shiftrightunsigned(number, 62), number.bitwiseAND((1 << 62) - 1)
    word = F.lpad(F.hex(low), 16, "0")
    # The variant bits 10 stand above the 62 low bits.
    top = F.hex(F.conv(F.left(word, F.lit(1)), 16, 10).cast("long").bitwiseOR(8))
    return F.lower(F.concat(F.lit("urn:uuid:00000000-0000-800"), high.cast("string"), F.lit("-"), top, F.substring(word, 2, 3), F.lit("-"), F.substring(word, 5, 12)))


def record_number(identifier: str | None) -> int | None:
    """The number in an identifier from :func:`record_id`; None for other identifiers."""
    if not identifier or not identifier.startswith("urn:uuid:00000000-0000-800"):
        return None
    n = uuid.UUID(identifier[9:]).int
    n = (n >> 64 & 3) << 62 | n & (1 << 62) - 1
    return n - (1 << 64) if n >> 63 else n


def opened(content: bytes) -> BinaryIO:
    raw = io.BytesIO(content)
    return io.BufferedReader(gzip.GzipFile(fileobj=raw)) if content[:2] == b"\x1f\x8b" else raw


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Head with its blank line, and payload. A block that isn't an HTTP response is all payload."""
    at = block.find(b"\r\n\r\n") if block.startswith(b"HTTP/") else -1
    return (block[:at + 4], block[at + 4:]) if at >= 0 else (b"", block)


def http_field(head: bytes, name: bytes) -> str | None:
    m = re.search(rb"(?im)^" + re.escape(name) + rb":[ \t]*([^\r\n]*)", head)
    return m[1].decode("utf-8", "replace") if m else None


def arc_records(archive: str, content: bytes, number_field: bytes) -> Iterator[tuple]:
    """The records of an archive. Where it is damaged, the last row says so in ``error``."""
    file, fields, at = opened(content), ARC_FIELDS[b"1"], 0
    try:
        while line := file.readline():
            start, at = at, at + len(line)
            if not line.strip():
                continue
            got = line.rstrip(b"\r\n").rsplit(b" ", len(fields) - 1)
            if line.startswith(b"filedesc:"):
                got = line.rstrip(b"\r\n").split(b" ")
            length = int(got[-1])
            block = file.read(length)
            at += len(block)
            if len(block) < length or len(got) < 5 or length < 0:
                raise ValueError("the record ends early")
            if line.startswith(b"filedesc:"):
                fields = ARC_FIELDS[block.split(b" ", 1)[0]]
                continue
            head, payload = split_http(block)
            values = dict(zip(fields, (g.decode("utf-8", "replace") for g in got)))
            number = http_field(head, number_field)
            yield archive, start, values["url"], values["ip"], values["date"], values["mime"], int(number) if number and re.fullmatch(r"-?\d{1,19}", number) else None, head, payload, None
    except (ValueError, KeyError, EOFError, OSError) as e:
        yield archive, at, None, None, None, None, None, None, None, f"{type(e).__name__}: {e}"


def warc_records(archive: str, content: bytes) -> Iterator[tuple]:
    """The records of an archive but its description. ``intact``: the digest fits the payload (a revisit has none to check)."""
    file = opened(content)
    while line := file.readline():
        if not line.strip():
            continue
        named = {}
        while (line := file.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            named[name.lower()] = value.strip()
        head, payload = split_http(file.read(int(named["content-length"])))
        if named["warc-type"] == "warcinfo":
            continue
        response = named["warc-type"] == "response"
        digest, said = hashlib.sha256(payload).hexdigest(), named["warc-payload-digest"].removeprefix("sha256:")
        size = len(payload) if response else int(named["warc-payload-bytes"])
        yield (archive, named["warc-record-id"].strip("<>"), named["warc-type"], named.get("warc-target-uri"), named["warc-date"],
               named["warc-refers-to"].strip("<>") if "warc-refers-to" in named else None, digest if response else said, size, digest == said or not response)


def _read(spark: SparkSession, path: str, parse: Callable[[str, bytes], Iterator[tuple]], schema: str) -> DataFrame:
    names = [f.split()[0] for f in schema.split(", ")]
    types = [{"string": pa.string(), "bigint": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_()}[f.split()[1]] for f in schema.split(", ")]

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names)

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for name, content in zip(b.column(0), b.column(1)):
                rows, size = [], 0
                for r in parse(name.as_py(), content.as_py()):
                    rows.append(r)
                    size += 200 + sum(len(v) for v in r if isinstance(v, bytes))
                    if size > BATCH_BYTES:
                        yield batch(rows)
                        rows, size = [], 0
                yield batch(rows)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(parsed, schema)


def read_arc(spark: SparkSession, path: str, number_field: str = "X-Record-Number") -> DataFrame:
    """Records of all ARC files in a folder, plain or gzipped. ``record_number`` comes from an HTTP field of that name."""
    return _read(spark, path, lambda name, content: arc_records(name, content, number_field.encode()), ARC_SCHEMA)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, warc_records, WARC_SCHEMA)


def convert_archives(spark: SparkSession, arc_path: str, warc_path: str, number_field: str = "X-Record-Number") -> DataFrame:
    """Write the records of the ARC files in one folder as WARC files in another, new one, and return the damaged archives.

    Of records with equal payloads of ``LEAST_SHARED`` bytes or more, that with the smallest number is the
    response. Records with the same number as it stay responses too, as do those without a number. Records before the damage in a
    damaged archive are converted.
    """
    arc = read_arc(spark, arc_path, number_field)
    records = arc.where("error IS NULL").withColumn("digest", F.sha2("payload", 256)).withColumn("size", F.octet_length("payload").cast("long"))
    shared = (records.where(F.col("size") >= LEAST_SHARED).groupBy("digest").agg(F.min("record_number").alias("first"), F.count(F.lit(1)).alias("n"))
              .where("n > 1").select(F.col("digest").alias("key"), "first"))
    # Small payloads match nothing; equal ones needn't meet in one task.
    key = F.when(F.col("size") >= LEAST_SHARED, F.col("digest")).otherwise(F.concat_ws(" ", "archive", "offset"))
    records = records.withColumn("key", key).join(shared, "key", "left")
    number = F.coalesce("record_number", F.xxhash64("archive", "offset"))
    revisit = F.coalesce(F.col("record_number") != F.col("first"), F.lit(False))
    date = F.date_format(F.coalesce(F.try_to_timestamp("date", F.lit("yyyyMMddHHmmss")), F.lit("1970-01-01").cast("timestamp")), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    block = F.when(revisit, F.col("http_head")).otherwise(F.concat("http_head", "payload"))

    def field(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(CRLF)), F.lit(""))

    head = F.concat(
        F.lit("WARC/1.1" + CRLF), field("WARC-Type", F.when(revisit, "revisit").otherwise("response")), field("WARC-Record-ID", F.concat(F.lit("<"), record_id(number), F.lit(">"))),
        field("WARC-Date", date), field("WARC-Target-URI", F.col("url")), field("WARC-IP-Address", F.col("ip")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")), field("WARC-Payload-Bytes", F.col("size").cast("string")),
        field("WARC-Block-Digest", F.concat(F.lit("sha256:"), F.sha2(block, 256))),
        F.when(revisit, field("WARC-Refers-To", F.concat(F.lit("<"), record_id(F.col("first")), F.lit(">")))
               ).otherwise(""),
        F.when(revisit, field("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))).otherwise(""),
        field("Content-Type", F.lit("application/http; msgtype=response")), field("Content-Length", F.octet_length(block).cast("string")), F.lit(CRLF))
    about = "software: caudal" + CRLF
    info = (f"WARC/1.1{CRLF}WARC-Type: warcinfo{CRLF}WARC-Record-ID: <urn:uuid:%s>{CRLF}WARC-Date: 1970-01-01T00:00:00Z{CRLF}"
            f"Content-Type: application/warc-fields{CRLF}Content-Length: {len(about)}{CRLF}{CRLF}{about}{CRLF}{CRLF}")
    # The first row of each task opens a file, which starts with its description.
    first = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1) == 0
    text = F.concat(F.when(first, F.format_string(info, F.uuid())).otherwise("").cast("binary"), head.cast("binary"), block)
    records.select(text.cast("string").alias("value")).write.option("lineSep", CRLF * 2).option("compression", "gzip").text(warc_path)
    return arc.where("error IS NOT NULL").select("archive", "offset", "error")
