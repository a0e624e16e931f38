"""Read and write WARC archives as a table of payload chunks, so no task has to hold a whole record in memory.

Each row of the chunk table holds one chunk of a record's payload:

``record_id, chunk_no, is_last, data``
    Chunks are numbered from 0. A record without a payload has a single empty chunk.
``headers, http_head``
    The record's WARC headers, and the HTTP status line and headers that precede the payload, if any.
``bytes_so_far, digest_so_far``
    Added by the reader: the cumulative size and base32 SHA-1 of the payload up to the end of this chunk.

Tasks stream the files through PyArrow filesystems, so archives can be stored on a mounted disk, HDFS, S3 or GCS.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import sys
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain, count
from typing import BinaryIO
from urllib.parse import unquote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from formlake.functions.json_text import let
from formlake.llm.batches import encode_utf8
from formlake.scratch import Scratch, make_new_folder
from formlake.shipping import ship_library

CHUNK_BYTES = 1 << 20
CHUNK_SCHEMA = (
    "archive string, record_no bigint, record_id string, headers map<string,string>, http_head binary, "
    "chunk_no int, is_last boolean, data binary, bytes_so_far bigint, digest_so_far string, intact boolean"
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HEAD_BYTES = 1 << 20
_BATCH_BYTES = 4 << 20


def page_chunks(
    pages: DataFrame,
    date: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 0,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Build a chunk table with one record per ``(page_id, url, html)`` row, using ``date`` as the capture time.

    The payload is the UTF-8 encoded HTML, or empty if that is null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the smallest ``page_id`` gets a response record and the rest get
    revisit records that refer to it. Null ids sort last, and rows tied for the smallest id are all responses.
    Record ids are derived from the row, so duplicate rows produce identical records. A null URL is written as
    ``about:blank``, and spaces and control characters in a URL as ``%20``. Other columns are ignored, and an
    empty input gives an empty result.
    """
    url = F.regexp_replace(
        F.coalesce(F.nullif("url", F.lit("")), F.lit("about:blank")),
        r"[\x00-\x20\x7f]",
        "%20",
    )
    df = pages.select(
        F.col("page_id").cast("bigint"),
        url.alias("url"),
        encode_utf8("html").alias("payload"),
    )
    df = df.withColumns({"sha1": F.sha1("payload"), "size": F.length("payload")})
    originals = (
        df.where(F.col("size") >= min_revisit_bytes)
        .groupBy("sha1")
        .agg(
            F.min(F.struct(F.isnull("page_id"), "page_id", "url")).alias("first"),
            F.count("*").alias("copies"),
        )
        .where("copies > 1")
        .selectExpr("sha1", "first.page_id AS first_id", "first.url AS first_url")
    )
    df = df.join(
        Scratch(pages.sparkSession, "originals").keep(originals), "sha1", "left"
    )

    is_revisit = F.col("first_id").isNotNull() & ~F.col("first_id").eqNullSafe(
        F.col("page_id")
    )
    header_template = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
    stored_bytes = F.when(is_revisit, 0).otherwise(F.col("size"))
    df = df.withColumns(
        {
            "http_head": F.format_string(header_template, "size"),
            "record_id": _record_id("page_id", "url"),
        }
    )
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": F.lit(date),
        "WARC-Target-URI": F.col("url"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), _hex_to_base32("sha1")),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _record_id("first_id", "first_url")),
        "WARC-Refers-To-Target-URI": F.when(is_revisit, F.col("first_url")),
        "WARC-Refers-To-Date": F.when(is_revisit, date),
        "Page-ID": F.col("page_id"),
        "Refers-To-Page-ID": F.when(is_revisit, F.col("first_id")),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length("http_head") + stored_bytes,
    }
    headers = F.create_map(
        *chain.from_iterable(
            (F.lit(name), value.cast("string")) for name, value in fields.items()
        )
    )
    last_chunk_no = F.greatest(F.ceil(stored_bytes / chunk_bytes) - 1, F.lit(0)).cast(
        "int"
    )
    chunk_starts = F.sequence(
        F.lit(1), last_chunk_no * chunk_bytes + 1, F.lit(chunk_bytes)
    )
    # Every reference to a binary column copies it, so bind the payload once for all of its chunks.
    chunks = let(
        F.substring("payload", 1, stored_bytes),
        lambda payload: F.transform(
            chunk_starts, lambda start: F.substring(payload, start, chunk_bytes)
        ),
    )
    return df.select(
        "record_id",
        headers.alias("headers"),
        F.col("http_head").cast("binary"),
        last_chunk_no.alias("last"),
        F.posexplode(chunks).alias("chunk_no", "data"),
    ).selectExpr(
        "record_id",
        "headers",
        "http_head",
        "chunk_no",
        "chunk_no = last AS is_last",
        "data",
    )


def _record_id(page_id_col: str, url_col: str) -> Column:
    """Build a name-based UUID from the page id, URL and payload digest."""
    digest = F.md5(F.concat_ws(" ", page_id_col, url_col, "sha1"))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _hex_to_base32(sha1_col: str) -> Column:
    """Convert a 40-digit hex digest to RFC 4648 base32, mapping each ten digits to eight characters."""
    parts = [
        F.lpad(F.conv(F.substring(sha1_col, start, 10), 16, 32), 8, "0")
        for start in (1, 11, 21, 31)
    ]
    return F.translate(
        F.concat(*parts),
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    )


def write_archives(chunks: DataFrame, path: str, level: int = 1) -> int:
    """Write a chunk table to the new directory ``path``, one gzip member per record, and return the record count.

    Each partition becomes an archive, so a record's chunks must be contiguous and ordered within one partition,
    as they are after :func:`page_chunks`, :func:`read_chunks` and :func:`repartition_chunks`; otherwise the job
    fails. Null-valued headers are omitted, and a null ``http_head`` or ``data`` is treated as empty. Each archive
    is written to a temporary file and renamed on completion, so failed or retried tasks never expose partial or
    duplicate archives to readers.
    """
    ship_library(chunks.sparkSession)
    write_partition = partial(
        _write_archive, make_new_folder(chunks.sparkSession, path), level
    )
    http_head, data = (F.coalesce(name, F.lit(b"")) for name in ("http_head", "data"))
    lines = F.transform(
        F.map_entries("headers"),
        lambda field: F.concat(field.key, F.lit(": "), field.value),
    )
    header = F.concat(
        F.concat_ws("\r\n", F.lit("WARC/1.1"), lines, F.lit("\r\n")).cast("binary"),
        http_head,
    )
    header = F.when(F.col("chunk_no") == 0, header).alias("head")
    output_df = chunks.select(
        "record_id", "chunk_no", "is_last", header, data.alias("data")
    )
    return (
        output_df.mapInArrow(write_partition, "records bigint")
        .agg(F.sum("records"))
        .first()[0]
        or 0
    )


def repartition_chunks(chunks: DataFrame, n_partitions: int) -> DataFrame:
    """Repartition :func:`read_chunks` output by record and restore chunk order after storage or a shuffle."""
    return chunks.repartition(
        n_partitions, "archive", "record_no"
    ).sortWithinPartitions("archive", "record_no", "chunk_no")


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow filesystem and path."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:/*", "/", path)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))


def _write_archive(
    folder: str, level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = chain.from_iterable(zip(*batch.to_pydict().values()) for batch in batches)
    if (first_row := next(rows, None)) is None:
        return
    filesystem, folder = _resolve_filesystem(folder)
    task = TaskContext.get()
    temp_path = f"{folder}/_attempt-{task.taskAttemptId()}"
    n_records, expected_chunk = 0, None
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=CHUNK_BYTES
    ) as archive:
        for record_id, chunk_no, is_last, header, data in chain([first_row], rows):
            if (record_id, chunk_no) != (expected_chunk or (record_id, 0)):
                raise ValueError(f"Chunk {chunk_no} of {record_id} is out of order")
            if chunk_no == 0:
                compressor = zlib.compressobj(level, wbits=16 + zlib.MAX_WBITS)
                archive.write(compressor.compress(header))
            archive.write(compressor.compress(data))
            if is_last:
                archive.write(compressor.compress(b"\r\n\r\n") + compressor.flush())
                n_records += 1
            expected_chunk = None if is_last else (record_id, chunk_no + 1)
    if expected_chunk:
        raise ValueError(f"Chunk {expected_chunk[1]} of {expected_chunk[0]} is missing")
    filesystem.move(temp_path, f"{folder}/part-{task.partitionId():06d}.warc.gz")
    yield pa.record_batch({"records": [n_records]})


def read_chunks(
    spark: SparkSession, path: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read all ``.warc`` and ``.warc.gz`` files under ``path``, from any WARC writer, into a chunk table.

    Header names are lowercased, and the values of a repeated header are joined with commas. ``archive`` and
    ``record_no`` distinguish records with duplicate ids. On a record's last chunk, ``intact`` indicates whether
    the payload matches the declared SHA-1; it is null for revisits and when no SHA-1 is declared. The job fails
    if an archive is truncated, is not valid WARC or has a header block larger than 1 MiB.
    """
    ship_library(spark)
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    read_partition = partial(
        _read_archives, to_arrow_schema(StructType.fromDDL(CHUNK_SCHEMA)), chunk_bytes
    )
    return reader.load(path).select("path").mapInArrow(read_partition, CHUNK_SCHEMA)


def _read_archives(
    schema: pa.Schema, chunk_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for uri in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        filesystem, path = _resolve_filesystem(unquote(uri))
        with filesystem.open_input_file(path) as file:
            stream = (
                gzip.open(file) if path.endswith(".gz") else io.BufferedReader(file)
            )
            for row in _iter_chunks(stream, uri, chunk_bytes):
                rows.append(row)
                buffered_bytes += (
                    len(row["data"])
                    + len(row["http_head"])
                    + sum(map(len, row["headers"].values()))
                )
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _iter_chunks(stream: BinaryIO, archive: str, chunk_bytes: int) -> Iterator[dict]:
    lines = iter(partial(stream.readline, _HEAD_BYTES), b"")
    for record_no, version in enumerate(filter(bytes.strip, lines)):
        headers = _parse_fields(_read_head(stream))
        if (
            not version.startswith(b"WARC/")
            or not headers.get("content-length", "").isdecimal()
        ):
            raise ValueError(f"Record {record_no} of {archive} is no WARC record")
        content_length = int(headers["content-length"])
        is_http = headers.get("content-type", "").lower().startswith("application/http")
        http_head = _read_head(stream, content_length) if is_http else b""
        payload_bytes = content_length - len(http_head)
        bytes_read = 0
        sha1 = hashlib.sha1()
        for chunk_no in count():
            read_size = min(chunk_bytes, payload_bytes - bytes_read)
            if len(data := stream.read(read_size)) < read_size:
                raise ValueError(f"Record {record_no} of {archive} is cut short")
            sha1.update(data)
            bytes_read += read_size
            is_last = bytes_read == payload_bytes
            yield {
                "archive": archive,
                "record_no": record_no,
                "record_id": headers.get("warc-record-id"),
                "headers": headers,
                "http_head": http_head,
                "chunk_no": chunk_no,
                "is_last": is_last,
                "data": data,
                "bytes_so_far": bytes_read,
                "digest_so_far": base64.b32encode(sha1.digest()).decode(),
                "intact": _digest_matches(headers, sha1.digest()) if is_last else None,
            }
            if is_last:
                break


def _read_head(stream: BinaryIO, max_bytes: int = sys.maxsize) -> bytes:
    """Read a header block up to and including the first blank line, consuming at most ``max_bytes``."""
    header = bytearray()
    while line := stream.readline(min(max_bytes, _HEAD_BYTES + 1) - len(header)):
        header += line
        if line in (b"\r\n", b"\n"):
            break
    if len(header) > _HEAD_BYTES:
        raise ValueError(
            f"A record's head is longer than {_HEAD_BYTES} bytes: {bytes(header[:80])!r}"
        )
    return bytes(header)


def _parse_fields(header: bytes) -> dict[str, str]:
    fields = {}
    for line in re.sub(r"\r?\n[ \t]+", " ", header.decode(errors="replace")).split(
        "\n"
    ):
        name, colon, value = line.partition(":")
        if colon:
            name, value = name.lower(), value.strip(" \t\r")
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


def _digest_matches(headers: dict[str, str], sha1: bytes) -> bool | None:
    algorithm, _, declared_digest = (
        headers.get("warc-payload-digest", "").upper().partition(":")
    )
    if algorithm != "SHA1" or headers.get("warc-type") == "revisit":
        return None
    return declared_digest in (base64.b32encode(sha1).decode(), sha1.hex().upper())


def page_records(chunks: DataFrame) -> DataFrame:
    """Return one row per page for archives built with :func:`page_chunks` and read with :func:`read_chunks`.

    Responses report the size and digest of the bytes read; revisits report the values declared for their original.
    """
    headers = F.col("headers")
    is_revisit = headers["warc-type"] == "revisit"
    declared_size = F.regexp_extract(
        F.col("http_head").cast("string"), r"(?i)\ncontent-length: *(\d+)", 1
    )
    declared_digest = F.substring_index(headers["warc-payload-digest"], ":", -1)
    return chunks.where("is_last").select(
        headers["page-id"].cast("bigint").alias("page_id"),
        F.when(is_revisit, declared_size.try_cast("bigint"))
        .otherwise(F.col("bytes_so_far"))
        .alias("payload_bytes"),
        F.when(is_revisit, declared_digest)
        .otherwise(F.col("digest_so_far"))
        .alias("payload_digest"),
        headers["warc-type"].alias("record_type"),
        headers["refers-to-page-id"].cast("bigint").alias("refers_to"),
        "record_id",
        (F.col("chunk_no") + 1).alias("n_chunks"),
        "intact",
    )
