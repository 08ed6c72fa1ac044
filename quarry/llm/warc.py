"""WARC archives: written one gzip member for each record, and read back in sequence.

Every task writes its rows to archives of its own in a shared folder, under names that no
other attempt uses, and returns the names. Readers open only returned archives, so a lost
or repeated task leaves nothing that counts. Pages with equal contents are stored once:
the others are revisit records that name the one with the content.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.text import stored
from quarry.session import work_path
from quarry.sources.tables import broadcast_if_small, load

LEAST_SHARED = 1000  # bytes of a payload from which equal ones are stored once
ARCHIVE_BYTES = 1 << 30
READ_BYTES = 1 << 20
RECORDS = "record_id string, url string, record_type string, refers_to string, payload binary, payload_bytes bigint, payload_digest string, intact boolean"


def location(path: str):
    """File system and path of a folder or file, by its URI or absolute path."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


def record(record_id: str, url: str | None, payload: bytes, refers_to: str | None) -> bytes:
    """One WARC record holding an HTTP response, or its headers alone for a revisit."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"),
        "WARC-Target-URI": None if url is None else re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "WARC-Refers-To": None if refers_to is None else f"<{refers_to}>",
        "WARC-Profile": None if refers_to is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def archived(folder: str):
    """A task function that writes (record_id, url, html, refers_to) rows and returns the archives."""

    def write(batches):
        system, root = location(folder)
        system.create_dir(root, recursive=True)
        archive, names = None, []
        for batch in batches:
            for row in batch.to_pylist():
                if archive is None or archive.tell() >= ARCHIVE_BYTES:
                    if archive:
                        archive.close()
                    names.append(f"{uuid.uuid4().hex}.warc.gz")
                    archive = system.open_output_stream(f"{root}/{names[-1]}", compression=None)
                packer = zlib.compressobj(6, zlib.DEFLATED, 31)
                data = record(row["record_id"], row["url"], (row["html"] or "").encode(), row["refers_to"])
                archive.write(packer.compress(data) + packer.flush())
        if archive:
            archive.close()
        yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{x}" for x in names], pa.string())], ["path"])

    return write


def members(stream):
    """The contents of a gzip stream's members, one after another."""
    data, unpacker, parts = stream.read(READ_BYTES), zlib.decompressobj(31), []
    while data:
        parts.append(unpacker.decompress(data))
        data = unpacker.unused_data
        if unpacker.eof:
            yield b"".join(parts)
            unpacker, parts = zlib.decompressobj(31), []
        data = data or stream.read(READ_BYTES)
    if any(parts):
        raise ValueError("the archive ends within a record")


def headers(head: bytes) -> dict:
    """Header fields by lower-case name, without the first line."""
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def parsed(data: bytes) -> dict:
    """One record's fields and payload, framed by its Content-Length, its digest checked."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = headers(head)
    length = int(fields["content-length"])
    if len(rest) < length:
        raise ValueError(f"record {fields.get('warc-record-id')} is cut short")
    http, _, payload = rest[:length].partition(b"\r\n\r\n")
    digest = base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:")).hex()
    revisit = fields["warc-type"] == "revisit"
    return {
        "record_id": fields["warc-record-id"].strip("<>"),
        "url": fields.get("warc-target-uri"),
        "record_type": fields["warc-type"],
        "refers_to": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
        "payload": None if revisit else payload,
        "payload_bytes": int(headers(http)["content-length"]) if revisit else len(payload),
        "payload_digest": digest,
        "intact": revisit or hashlib.sha1(payload).hexdigest() == digest,
    }


def read_records(batches):
    """A task function: the records of the archives named in ``path``."""
    schema = pa.schema(
        [("record_id", pa.string()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()), ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("intact", pa.bool_())]
    )
    for batch in batches:
        for path in batch.column("path").to_pylist():
            system, name = location(path)
            with system.open_input_stream(name, compression=None) as stream:
                rows, size = [], 0
                for data in members(stream):
                    rows.append(parsed(data))
                    size += len(data)
                    if size >= 4 * READ_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write pages (page_id, url, html) to WARC archives in ``folder``; returns their paths.

    A null page is empty. Of pages with equal contents of ``LEAST_SHARED`` bytes or more,
    the one with the largest page_id holds them. Rows without a page_id hold their own.
    """
    sized = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("digest", F.sha1("html"))
    shared = (
        sized.where((F.octet_length("html") >= LEAST_SHARED) & F.col("page_id").isNotNull())
        .groupBy("digest")
        .agg(F.max("page_id").alias("holder"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .drop("n")
    )
    name = lambda c: F.concat(F.lit("urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")))
    rows = sized.join(broadcast_if_small(shared), "digest", "left").select(
        name("page_id").alias("record_id"), "url", "html", F.when(F.col("holder") != F.col("page_id"), name("holder")).alias("refers_to")
    )
    return stored(rows.mapInArrow(archived(folder), "path string"))


def read_archives(archives: DataFrame) -> DataFrame:
    """The records of the WARC archives whose paths are in ``path``, one task for some archives.

    ``payload`` is null for revisits; their size and digest are those of the full payload.
    ``intact`` tells whether a payload has the digest that its record states.
    """
    return archives.repartition(archives.sparkSession.sparkContext.defaultParallelism).mapInArrow(read_records, RECORDS)


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, then list the archives' records."""
    archives = write_archives(load(spark, data_dir, "pages"), work_path(spark, "warc"))
    number = lambda c: F.substring_index(c, ":", -1).try_cast("bigint")
    return read_archives(archives).select(
        number("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        number("refers_to").alias("refers_to"),
        "intact",
    )
