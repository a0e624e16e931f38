"""Tests that token files match the tokenizer's output for each full text."""

import os
import struct
import zlib
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from formlake.llm import token_files, tokenizing
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, documents, generate_text

EDGE_CASE_TEXTS = [
    "It's ÉTÉ, straße!? ΟΔΟΣ İ",
    "a<|endoftext|>b",
    "e\u0301 \u0301x\xa0y\u2028z\x1c1 23",
    "😑\0'S ...",
]
TRICKY_CHARACTERS = st.sampled_from("aAsStÉéßµªÿ'.,%\"<> \n\x0b1\u0301")
ROWS = [
    *EDGE_CASE_ROWS,
    *enumerate(EDGE_CASE_TEXTS, 500),
    *((n, generate_text(n, 60, "fr")) for n in range(400, 0, -1)),
    (7, "a tie"),
]


def tokenizer_file(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def expected():
    tokenizer = Tokenizer.from_file(tokenizer_file())
    sorted_rows = sorted(
        ROWS,
        key=lambda row: (
            row[0] is not None,
            row[0],
            zlib.crc32((row[1] or "").encode()),
        ),
    )
    return [
        (row[0], [*tokenizer.encode(row[1] or "", add_special_tokens=False).ids, 1])
        for row in sorted_rows
    ]


@pytest.fixture(scope="module", params=["dictionary", "delta"])
def written(request, spark, tmp_path_factory):
    path = tmp_path_factory.mktemp(request.param)
    layout = token_files.TokenFileLayout(
        request.param, row_group_bytes=8_000, page_bytes=60_000, page_rows=8
    )
    token_files.write_tokens(
        documents(spark, ROWS), str(path), tokenizer_file(), 1, layout, shards=3
    )
    return path


def test_documents_round_trip_in_order_with_offsets(spark, written, expected):
    result_df = token_files.read_checksums(spark, str(written), with_ids=True)
    rows = sorted(result_df.collect(), key=lambda row: row.start)
    offset = 0
    for row, (doc_id, ids) in zip(rows, expected, strict=True):
        assert tuple(row) == (
            doc_id,
            offset,
            len(ids),
            zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)),
            ids,
        )
        offset += len(ids)


def test_files_have_expected_encodings_row_groups_and_page_indexes(written, expected):
    files = [pq.ParquetFile(path) for path in sorted(written.glob("tokens/*.parquet"))]
    stored_ids = [
        doc_id
        for file in files
        for doc_id in file.read(["doc_id"])["doc_id"].to_pylist()
    ]
    assert stored_ids == [doc_id for doc_id, _ in expected]
    assert len(files) == 3 and files[1].num_row_groups > 1
    doc_id_chunk, ids_chunk = (
        files[1].metadata.row_group(0).column(index) for index in (0, 4)
    )
    assert "DELTA_BINARY_PACKED" in doc_id_chunk.encodings
    assert (
        "DELTA_BINARY_PACKED" if "delta" in written.name else "RLE_DICTIONARY"
    ) in ids_chunk.encodings
    assert doc_id_chunk.has_column_index and ids_chunk.has_offset_index


def test_reads_token_range_across_documents_and_shards(spark, written, expected):
    stream = [token for _, ids in expected for token in ids]
    for start, stop in (
        (len(stream) - 40_000, len(stream) - 3),
        (len(stream), len(stream) + 9),
    ):
        rows = token_files.read_positions(spark, str(written), start, stop).collect()
        rows.sort(key=lambda row: row.start)
        assert [token for row in rows for token in row.ids] == stream[start:stop]


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_encoder_fast_paths_preserve_token_ids(name, by_word, monkeypatch):
    monkeypatch.setattr(tokenizing, "_CACHE_BYTES", 400)
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    encoder = tokenizing.Encoder(Path(tokenizer_file(name)).read_text())
    assert encoder.by_word == bool(encoder.spelling) == by_word

    @settings(deadline=None, max_examples=200)
    @given(
        st.lists(st.text(TRICKY_CHARACTERS | st.characters(codec="utf-8")), min_size=1)
    )
    def assert_matches_tokenizer(texts):
        packed = encoder.encode_all(
            pa.array([b"left out", *map(str.encode, texts)])[1:]
        )
        for text, ids in zip(texts, packed, strict=True):
            assert (
                list(memoryview(ids).cast("i"))
                == tokenizer.encode(text, add_special_tokens=False).ids
            )

    assert_matches_tokenizer()


def test_long_texts_without_spaces_are_fully_encoded():
    tokenizer = Tokenizer.from_file(tokenizer_file())
    texts = [LONG_TEXT.replace(" ", ""), "漢字，" * 50_000]
    packed = tokenizing.Encoder(Path(tokenizer_file()).read_text()).encode_all(
        pa.array([*map(str.encode, texts)])
    )
    for text, ids in zip(texts, packed, strict=True):
        assert (
            list(memoryview(ids).cast("i"))
            == tokenizer.encode(text, add_special_tokens=False).ids
        )
