"""WARC archives of web captures: writing them, and assembling captures on reading.

A capture is written as three records: the request, the response (or a revisit
where another capture holds the same payload) and metadata. Request and
metadata name the response in WARC-Concurrent-To. Reading parses every record
by its declared length and joins the three again into one nested row.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridership.session import broadcast_if_small, materialize

# Records end with two line breaks; the text writer puts them between rows.
RECORD_END = "\r\n\r\n"
# Captures per archive file, which one task reads whole.
FILE_CAPTURES = 2_000
# Records that leave the reader together hold about so much.
BATCH_BYTES = 16 << 20
_CAPTURED_AT = "2024-01-01T00:00:00Z"

_RECORDS = (
    "record_id string, record_type string, concurrent_to string, refers_to string, target_uri string, "
    "payload_digest string, payload_bytes long, payload binary"
)


def payload_digest(payload: bytes) -> str:
    """The base32 SHA-1 that WARC headers carry."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(kind: str, record_id: Column, uri: Column, block: Column, content_type: str, *more: Column) -> Column:
    header = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    return F.concat(
        F.lit(f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Date: {_CAPTURED_AT}\r\n"),
        header("WARC-Record-ID", F.concat(F.lit("<urn:uuid:"), record_id, F.lit(">"))),
        header("WARC-Target-URI", F.regexp_replace(F.coalesce(uri, F.lit("")), r"[\r\n]", "%0A")),
        *more,
        header("Content-Type", F.lit(content_type)),
        header("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"),
        block,
    )


def _uuid(*parts: Column) -> Column:
    """An id that depends on the row alone, so that a repeated task writes the same record."""
    digest = F.md5(F.concat_ws("\x1f", *[F.coalesce(p.cast("string"), F.lit("\x00")) for p in parts]))
    return F.regexp_replace(digest, r"^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5")


def _once(pages: DataFrame) -> DataFrame:
    """Pages without exact repeats. Only the repeated ones are moved, found by a hash of the row."""
    keyed = pages.withColumn("key", F.xxhash64(*pages.columns))
    repeated = materialize(keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key"), "repeated-pages")
    if repeated.isEmpty():
        return pages
    repeated = broadcast_if_small(repeated)
    once = keyed.join(repeated, "key", "left_semi").dropDuplicates(pages.columns)
    return keyed.join(repeated, "key", "left_anti").unionByName(once).drop("key")


def write_warc(pages: DataFrame, path: str, min_revisit_bytes: int = 0) -> None:
    """Write page_id, url and html as gzipped WARC files into a new folder.

    Of pages with equal payloads of at least ``min_revisit_bytes`` the one with
    the largest page_id is the response and the others are revisits of it. A
    null html counts as empty. Exact repeats of a row are one capture; other
    columns are ignored.
    """
    digest = F.pandas_udf(lambda texts: texts.map(lambda t: payload_digest(t.encode("utf-8", "surrogatepass"))), "string")
    rows = _once(pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")))
    rows = rows.withColumn("digest", digest("html")).withColumn("id", _uuid(F.col("page_id"), F.col("url"), F.col("digest")))
    keys = rows.where(F.octet_length("html") >= min_revisit_bytes).select("digest", F.struct("page_id", "id").alias("page"))
    owners = keys.groupBy("digest").agg(F.max("page").alias("first"), F.min("page").alias("last"))
    # Only payloads that several pages have; one key may have very many pages, which adaptive joins split.
    shared = owners.where(F.col("first") != F.col("last")).select("digest", F.col("first.id").alias("original"))
    revisits = keys.select("digest", F.col("page.id").alias("id")).join(shared, "digest").where("id != original").distinct()
    rows = rows.join(revisits.select("id", "original"), "id", "left")
    named = lambda name, value: F.concat(F.lit(f"{name}: <urn:uuid:"), value, F.lit(">\r\n"))
    together = named("WARC-Concurrent-To", F.col("id"))
    payload = F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest"), F.lit("\r\n"))
    status = F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n")
    http = "application/http; msgtype="
    url = F.col("url")
    profile = F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n")
    records = F.array(
        _record("request", _uuid(F.col("id"), F.lit("request")), url,
                F.concat(F.lit("GET "), F.regexp_replace(F.coalesce(url, F.lit("/")), r"\s", "%20"), F.lit(" HTTP/1.1\r\n\r\n")),
                http + "request", together),
        F.when(F.col("original").isNull(), _record("response", F.col("id"), url, F.concat(status, F.col("html")),
                                                   http + "response", payload))
        .otherwise(_record("revisit", F.col("id"), url, status, http + "response", payload, profile,
                           named("WARC-Refers-To", F.col("original")))),
        _record("metadata", _uuid(F.col("id"), F.lit("metadata")), url,
                F.concat(F.lit("page_id: "), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit("\r\n")),
                "application/warc-fields", together),
    )
    rows.select(F.explode_outer(records).alias("value")).write.option("lineSep", RECORD_END).option(
        "maxRecordsPerFile", 3 * FILE_CAPTURES
    ).option("compression", "gzip").text(path)


def parse_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each record of an unpacked archive."""
    at = 0
    while (at := archive.find(b"WARC/", at)) >= 0:
        end = archive.index(b"\r\n\r\n", at)
        lines = archive[at:end].decode("utf-8", "replace").split("\r\n")[1:]
        headers = {name.strip().lower(): value.strip() for name, _, value in (x.partition(":") for x in lines)}
        at = end + 4 + int(headers.get("content-length", 0))
        yield headers, archive[end + 4: at]


def _read_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    import zlib

    bare = lambda value: value[len("<urn:uuid:"):-1] if value else None
    names = [c.split()[0] for c in _RECORDS.split(", ")]
    for batch in batches:
        for content in batch["content"]:
            unpacked = b""
            while content[:2] == b"\x1f\x8b":  # an archive may hold many gzip members
                member = zlib.decompressobj(31)
                unpacked += member.decompress(content) + member.flush()
                content = member.unused_data
            rows, held = [], 0
            for headers, block in parse_records(unpacked or content):
                if held > BATCH_BYTES or len(rows) == 1_000:
                    yield pd.DataFrame(rows, columns=names)
                    rows, held = [], 0
                held += len(block)
                kind = headers.get("warc-type")
                body = block.partition(b"\r\n\r\n")[2] if kind in ("response", "revisit") else block
                digest = (headers.get("warc-payload-digest") or "").removeprefix("sha1:") or None
                rows.append((
                    bare(headers.get("warc-record-id")), kind, bare(headers.get("warc-concurrent-to")),
                    bare(headers.get("warc-refers-to")), headers.get("warc-target-uri"),
                    payload_digest(body) if kind == "response" else digest, len(body), body,
                ))
            yield pd.DataFrame(rows, columns=names)


def read_captures(spark: SparkSession, path: str) -> DataFrame:
    """One nested row per capture of the WARC files in a folder.

    capture_id, record_type (response or revisit), refers_to (the capture that
    a revisit repeats), target_uri, payload_digest (computed for responses, as
    declared for revisits), payload_bytes, payload, request and metadata. The last
    two are null where an archive lacks them.
    """
    files = spark.read.format("binaryFile").load(path).select("content")
    records = materialize(files.mapInPandas(_read_files, _RECORDS), "warc-records")
    beside = lambda kind: records.where(F.col("record_type") == kind).select(
        F.col("concurrent_to").alias("capture_id"), F.decode("payload", "UTF-8").alias(kind)
    )
    captures = records.where(F.col("record_type").isin("response", "revisit")).drop("concurrent_to")
    captures = captures.withColumnRenamed("record_id", "capture_id")
    return captures.join(beside("request"), "capture_id", "left").join(beside("metadata"), "capture_id", "left")


def capture_inventory(captures: DataFrame) -> DataFrame:
    """What each capture is: page_id, payload_bytes, payload_digest, record_type, refers_to (a page_id).

    A revisit has the size of the payload it stands for. Payloads are not moved.
    """
    page_id = F.regexp_extract("metadata", r"page_id: (-?\d+)", 1).try_cast("long")
    rows = captures.select(
        "capture_id", page_id.alias("page_id"), "record_type", "refers_to", "payload_digest",
        F.col("payload_bytes").alias("bytes"),
    )
    originals = rows.where("record_type = 'response'").select(
        F.col("capture_id").alias("refers_to"), F.col("page_id").alias("original"), F.col("bytes").alias("full_bytes")
    )
    return rows.join(originals, "refers_to", "left").select(
        "page_id",
        F.when(F.col("record_type") == "revisit", F.col("full_bytes")).otherwise(F.col("bytes")).alias("payload_bytes"),
        "payload_digest",
        "record_type",
        F.col("original").alias("refers_to"),
    )
