"""WARC archives: write web pages, normalise whole-file gzip archives, and read records back.

An archive compressed as one gzip stream can only be read from its start. The normaliser inflates
such a stream once and writes every record as a gzip member of its own, so a sidecar index of
offsets lets a reader fetch single records.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_CHUNK = 1 << 18
_GZIP = 31                              # zlib's window setting for the gzip format
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_EMPTY_MEMBER = zlib.compress(b"", wbits=_GZIP)

_INDEX = ("file string, offset bigint, length bigint, record_id string, record_type string, "
          "target_uri string, refers_to string, payload_bytes bigint, payload_digest string")


def _base32(digest: Column) -> Column:
    @F.arrow_udf("string")
    def encode(digests: pa.Array) -> pa.Array:
        return pa.array([base64.b32encode(d).decode() for d in digests.to_pylist()], pa.string())
    return encode(digest)


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0,
                   crawled_at: str = "1970-01-01T00:00:00Z") -> None:
    """Write a record per row of ``pages`` (page_id, url, html), each task one gzip stream.

    Of rows with equal payloads of at least ``min_revisit_bytes`` the smallest page_id becomes a
    response that holds the payload; the others are revisits that refer to it. A null html is an
    empty payload; rows without page_id are responses of their own, and a row without url is
    filed under its record id. ``folder`` must not exist.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", payload.alias("payload"),
                        F.octet_length(payload).alias("bytes"),
                        F.unhex(F.sha1(payload)).alias("digest"))
    repeated = (rows.where(f"bytes >= {min_revisit_bytes:d} and page_id is not null")
                .groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
                .where("n > 1").select("digest", "first"))
    is_revisit = F.coalesce(F.col("page_id") != F.col("first"), F.lit(False))
    name = F.concat(F.lit("urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("none")))
    uri = F.regexp_replace(F.coalesce("url", "name"), r"[\x00-\x20\x7f]", "%20")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
                          "Content-Length: "), F.col("bytes"), F.lit("\r\n\r\n"))
    block_bytes = F.length("http") + F.when(is_revisit, 0).otherwise(F.col("bytes"))
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(is_revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <"), F.col("name"), F.lit(">\r\nWARC-Target-URI: "), uri,
        F.lit(f"\r\nWARC-Date: {crawled_at}\r\nWARC-Payload-Digest: sha1:"), F.col("base32"),
        F.when(is_revisit, F.concat(F.lit(f"\r\nWARC-Profile: {_REVISIT}"
                                          "\r\nWARC-Refers-To: <urn:page:"), F.col("first"),
                                    F.lit(">"))).otherwise(""),
        F.lit("\r\nContent-Type: application/http;msgtype=response\r\nContent-Length: "),
        block_bytes, F.lit("\r\n\r\n"), F.col("http"),
        F.when(is_revisit, "").otherwise(F.col("payload")),
        F.lit("\r\n\r"))                # the line separator adds the last \n
    (rows.join(repeated, "digest", "left").withColumn("base32", _base32(F.col("digest")))
     .withColumn("name", name).withColumn("http", http).select(record.alias("value"))
     .write.options(compression="gzip", lineSep="\n", **{"zlib.compress.level": "BEST_SPEED"})
     .text(folder))


def _inflate(data: memoryview) -> Iterator[tuple[bytes, int]]:
    """Inflated pieces of a gzip file of one or more members; with each, where the member ends in
    the file, or 0 while it goes on."""
    at = 0
    while at < len(data):
        stream = zlib.decompressobj(_GZIP)
        while not stream.eof and at < len(data):
            piece = stream.decompress(data[at:at + _CHUNK])
            at = min(at + _CHUNK, len(data)) - len(stream.unused_data)
            yield piece, at if stream.eof else 0


class _Head(NamedTuple):
    fields: dict[str, str]
    begin: int                  # where the block begins and the record ends
    end: int


def _head(data: bytes | bytearray) -> _Head | None:
    """The header of the record at the start of ``data``; None if it isn't all there."""
    begin = data.find(b"\r\n\r\n") + 4
    if begin < 4:
        return None
    lines = data[:begin].decode("utf-8", "replace").split("\r\n")[1:-2]
    fields = {key.lower(): value.strip() for key, _, value in (x.partition(":") for x in lines)}
    return _Head(fields, begin, begin + int(fields["content-length"]) + 4)


def _records(data: memoryview) -> Iterator[bytes]:
    """The records of a gzip archive, however they are spread over its members."""
    buffer, needed = bytearray(), 0
    for piece, _ in _inflate(data):
        buffer += piece
        while len(buffer) >= needed and (head := _head(buffer)):
            needed = head.end
            if len(buffer) < needed:
                break
            yield bytes(buffer[:needed])
            del buffer[:needed]
            needed = 0
    if buffer:
        raise ValueError(f"archive ends inside a record: {bytes(buffer[:60])!r}")


def _archives(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.format("binaryFile").load(folder).where("length > 0").select(
        "path", "content")


def normalise_archives(spark: SparkSession, source: str, target: str) -> None:
    """Rewrite gzip archives so that every record is a member of its own.

    Reads each file of ``source`` once and writes as many files into the new folder ``target``,
    with records in their order. A file is held by one task, so archives should stay well below
    Spark's limit of 2 GB; a truncated one fails the job.
    """
    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                members, size = [], 0
                for record in _records(memoryview(content.as_buffer())):
                    member = zlib.compress(record, wbits=_GZIP)
                    # A member ends with its size, so with a zero below 16 MB. The writer puts
                    # that zero after each row; an empty member lends one to larger records.
                    members.append((member if member[-1] == 0 else member + _EMPTY_MEMBER)[:-1])
                    size += len(member)
                    if size > 1 << 24:
                        yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary())], ["value"])
                        members, size = [], 0
                yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary())], ["value"])

    (_archives(spark, source).mapInArrow(rewrite, "value binary")
     .select(F.col("value").cast("string")).write.option("lineSep", "\0").text(target))


def index_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Where each record lies in archives with a gzip member per record, and what it is.

    Columns: file, offset, length, record_id, record_type, target_uri, refers_to, payload_bytes
    and payload_digest. Size and digest belong to the full payload: computed from the content of
    responses, and as stated by revisits, which hold none.
    """
    def describe(record: bytes) -> tuple:
        head = _head(record)
        fields, http = head.fields, _head(record[head.begin:-4])
        payload = memoryview(record)[head.begin + http.begin:-4]
        size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if fields["warc-type"] == "revisit":
            size = int(http.fields["content-length"])
            digest = fields["warc-payload-digest"].removeprefix("sha1:")
        return (fields["warc-record-id"].strip("<>"), fields["warc-type"],
                fields.get("warc-target-uri"), fields.get("warc-refers-to", "").strip("<>") or None,
                size, digest)

    names = [column.split()[0] for column in _INDEX.split(", ")]

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                rows, start, pieces = [], 0, []
                for piece, end in _inflate(memoryview(content.as_buffer())):
                    pieces.append(piece)
                    if end:
                        if record := b"".join(pieces):
                            rows.append((path, start, end - start, *describe(record)))
                        start, pieces = end, []
                yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in rows],
                                                 schema=schema)

    text, number = pa.string(), pa.int64()
    schema = pa.schema(list(zip(names, (text, number, number, text, text, text, text, number, text))))
    return _archives(spark, folder).mapInArrow(index, _INDEX)
