"""Tests for WARC write/read round trips and for reading third-party archives."""

import base64
import gzip
import hashlib
import io
import tracemalloc
from itertools import count
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from formlake.llm import warc
from formlake.session import create_small_dataframe
from tests.llm.corpus import LONG_TEXT

PAGES = [
    (5, "https://a.example/", "<p>é</p>"),
    (2, "https://b.example/a b\r\nWARC-Type: x", "<p>é</p>"),
    (None, "https://c.example/", "<p>é</p>"),
    (3, None, None),
    (4, "", ""),
    (6, "https://d.example/", LONG_TEXT),
    (7, "https://e.example/", "\r\n\r\nWARC/1.1\r\n😑" + "x" * 99_982),
    (8, "https://f.example/", "twice"),
    (8, "https://f.example/", "twice"),
]


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_warc_record(block, *headers):
    return (
        "\r\n".join(
            ["WARC/1.0", *headers, f"Content-Length: {len(block)}", "", ""]
        ).encode()
        + block
        + b"\r\n\r\n"
    )


@pytest.fixture(scope="module")
def archives(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("warc") / "100% new"
    schema = "page_id int, url string, html string, sha1 int, size int"
    pages_df = create_small_dataframe(spark, [(*page, 0, 0) for page in PAGES], schema)
    assert warc.write_archives(
        warc.page_chunks(pages_df.coalesce(2), chunk_bytes=50_000), str(path)
    ) == len(PAGES)
    return path


def test_duplicate_payloads_are_written_as_revisit_records(spark, archives):
    original_ids, expected = {5: 2, None: 2, 4: 3}, []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        original_id = original_ids.get(page_id)
        expected.append(
            (
                page_id,
                len(payload),
                digest(payload),
                "revisit" if original_id else "response",
                original_id,
            )
        )
    records = warc.page_records(warc.read_chunks(spark, str(archives))).collect()
    assert sorted((row[:5] for row in records), key=repr) == sorted(expected, key=repr)
    assert {(row.record_type, row.intact) for row in records} == {
        ("response", True),
        ("revisit", None),
    }
    text = b"".join(
        gzip.decompress(file.read_bytes()) for file in archives.iterdir()
    ).decode()
    assert (
        text.count(
            f"WARC-Refers-To: {next(row.record_id for row in records if row.page_id == 2)}\r\n"
        )
        == 2
    )


def test_chunks_have_cumulative_digests_and_round_trip_after_shuffle(
    spark, archives, tmp_path
):
    chunks_df = warc.read_chunks(spark, str(archives), chunk_bytes=30_000)
    warc.write_archives(
        warc.repartition_chunks(chunks_df.repartition(3), 2), str(tmp_path / "copy")
    )
    copied_df = warc.read_chunks(spark, str(tmp_path / "copy"), 70_000).filter(
        "headers['page-id'] = '6'"
    )
    payload = b""
    for chunk_no, chunk in enumerate(copied_df.collect()):
        payload += chunk.data
        assert len(chunk.data) <= 70_000
        assert (chunk.chunk_no, chunk.bytes_so_far, chunk.digest_so_far) == (
            chunk_no,
            len(payload),
            digest(payload),
        )
    assert payload == LONG_TEXT.encode()


def test_write_rejects_missing_chunks_and_existing_directory(spark, archives, tmp_path):
    chunks_df = warc.read_chunks(spark, str(archives), chunk_bytes=30_000)
    with pytest.raises(PythonException, match="out of order"):
        warc.write_archives(
            chunks_df.filter("chunk_no != 1").coalesce(1), str(tmp_path / "broken")
        )
    assert not list(tmp_path.glob("broken/*.gz"))
    with pytest.raises(FileExistsError):
        warc.write_archives(chunks_df, str(archives))


def test_null_http_head_or_payload_is_written_as_empty(spark, tmp_path):
    rows = [
        (
            "a",
            [("WARC-Type", "resource"), ("Content-Length", "3")],
            None,
            0,
            True,
            b"\xff\0a",
        ),
        (
            "b",
            [("WARC-Type", "metadata"), ("Content-Length", "0")],
            None,
            0,
            True,
            None,
        ),
    ]
    schema = "record_id string, headers map<string,string>, http_head binary, chunk_no int, is_last boolean"
    warc.write_archives(
        create_small_dataframe(spark, rows, f"{schema}, data binary").coalesce(1),
        str(tmp_path / "bare"),
    )
    chunks = warc.read_chunks(spark, str(tmp_path / "bare")).collect()
    assert [(row.headers["warc-type"], row.data) for row in chunks] == [
        ("resource", b"\xff\0a"),
        ("metadata", b""),
    ]


def test_task_failure_and_retries_produce_one_complete_archive(tmp_path, monkeypatch):
    head = make_warc_record(b"abc")[: -len(b"abc\r\n\r\n")]
    batch = pa.record_batch(
        {
            "record_id": ["r"],
            "chunk_no": [0],
            "is_last": [True],
            "head": [head],
            "data": [b"abc"],
        }
    )
    task_context = SimpleNamespace(
        taskAttemptId=count().__next__, partitionId=lambda: 7
    )
    monkeypatch.setattr(warc.TaskContext, "get", lambda: task_context)

    def fail_after_first_batch():
        yield batch
        raise OSError("executor lost")

    with pytest.raises(OSError):
        list(warc._write_archive(tmp_path.as_uri(), 1, fail_after_first_batch()))
    assert not list(tmp_path.glob("*.gz"))
    for _ in range(2):
        list(warc._write_archive(tmp_path.as_uri(), 1, iter([batch])))
    assert [gzip.decompress(file.read_bytes()) for file in tmp_path.glob("*.gz")] == [
        make_warc_record(b"abc")
    ]


def test_reads_uncompressed_third_party_archive(spark, tmp_path):
    # Synthetic data: the second record's declared digest does not match its payload.
    info_record = make_warc_record(
        b"software: x", "WARC-Type: warcinfo", "Note: folded", "\tline", "Note: again"
    )
    digest_header = f"WARC-Payload-Digest: sha1:{digest(b'')}"
    tampered_record = make_warc_record(
        b"HTTP/1.0 200\n\nbody", "content-type: application/http", digest_header
    )
    (tmp_path / "other.warc").write_bytes(info_record + tampered_record)
    first, second = warc.read_chunks(spark, str(tmp_path)).collect()
    assert (first.headers["note"], first.data, first.intact) == (
        "folded line, again",
        b"software: x",
        None,
    )
    assert (second.data, second.intact) == (b"body", False)


@pytest.mark.parametrize(
    "damaged", [make_warc_record(b"0123456789")[:-8], b"<html>\r\n\r\n"]
)
def test_corrupt_archive_raises(damaged):
    with pytest.raises(ValueError):
        list(warc._iter_chunks(io.BytesIO(damaged), "damaged", 4))


def test_oversized_http_head_raises_instead_of_being_read_as_payload():
    # Synthetic data: a response with 2 MiB of cookie headers.
    block = b"HTTP/1.1 200\r\n" + b"Set-Cookie: a=b\r\n" * 125_000 + b"\r\nbody"
    with pytest.raises(ValueError, match="head is longer"):
        list(
            warc._iter_chunks(
                io.BytesIO(make_warc_record(block, "content-type: application/http")),
                "endless",
                1 << 20,
            )
        )


def test_reading_large_record_uses_bounded_memory():
    compressed = gzip.compress(make_warc_record(bytes(50 << 20)), compresslevel=1)
    tracemalloc.start()
    size = sum(
        len(chunk["data"])
        for chunk in warc._iter_chunks(
            gzip.open(io.BytesIO(compressed)), "huge", 1 << 18
        )
    )
    _, peak_memory = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert size == 50 << 20 and peak_memory < 5 << 20
