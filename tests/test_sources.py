"""Tests for the live service client, TSV exports and scratch storage."""

import json
from datetime import timedelta
from io import BytesIO
from itertools import cycle
from pathlib import Path
from types import SimpleNamespace
from urllib.error import HTTPError

import pytest
from pyspark.errors import AnalysisException

from formlake.functions.times import EPOCH
from formlake.operators import flatten, payload_audits
from formlake.operators.cursors import Cursors
from formlake.schemas import ANSWERS, DATA_TABLES, RESPONSES
from formlake.scratch import get_shared_root
from formlake.sources.service import LiveService, ServiceClient, ServiceError
from formlake.sources.tsv import read_tsv, write_tsv
from tests.fake_service import TOKEN, FakeService
from tests.odd_tables import TEXTS
from tests.replies import response
from tests.support import assert_same_rows, ts, make_df


def make_client(transport, token=TOKEN):
    return ServiceClient(
        "https://api.example", token, transport, attempts=4, first_pause_seconds=0
    )


def make_submission(form, number, minutes):
    timestamp = (ts("2024-01-01") + timedelta(minutes=minutes)).isoformat()
    return response(
        f"{form}-{number}", timestamp, timestamp, score=number % 11, field=f"{form}-nps"
    )


def test_high_volume_form_is_fetched_in_time_ranges_from_cursor(spark, tmp_path):
    evenly_spaced = [make_submission("F", n, n * 40_000) for n in range(40)]
    burst = [make_submission("F", n, 200_000) for n in range(40, 52)]
    service = LiveService(
        spark,
        make_client(FakeService({"F": evenly_spaced + burst})),
        str(tmp_path),
        split_above=10,
    )
    replies = service.replies(
        Cursors(submitted=ts("2024-01-01") + timedelta(minutes=80_000))
    )

    assert {row.id for row in flatten.extract(replies).responses.collect()} == {
        f"F-{n}" for n in range(2, 52)
    }
    requests = payload_audits.check_page_completeness(replies.response_pages).collect()
    assert all(request.complete for request in requests)
    assert [request.announced for request in requests if request.announced > 10] in (
        [13],
        [13, 13],
    )


def test_separate_fetches_use_distinct_ids(spark, tmp_path):
    service = LiveService(
        spark,
        make_client(FakeService({"F": [make_submission("F", 1, 1)]})),
        str(tmp_path),
    )
    for first_df, second_df in zip(
        service.replies(Cursors()), service.replies(Cursors())
    ):
        assert first_df.first()[0] != second_df.first()[0]


def test_token_is_sent_in_unredirected_header(monkeypatch):
    def fake_urlopen(request, timeout):
        assert (request.headers, request.unredirected_hdrs) == (
            {},
            {"Authorization": f"Bearer {TOKEN}"},
        )
        raise HTTPError(
            request.full_url, 404, "Not Found", {}, BytesIO('{"code":"não"}'.encode())
        )

    monkeypatch.setattr("formlake.sources.service.urlopen", fake_urlopen)
    (row,) = ServiceClient("https://api.example", TOKEN).definition("F")
    assert row["payload"] == '{"code":"não"}'


def test_retries_transient_failures():
    replies = iter(
        [
            (429, "{}"),
            (200, '{"workspace": {"hr'),
            (503, "<html>"),
            (200, '{"workspace": {}}'),
        ]
    )
    (row,) = make_client(lambda url, headers: next(replies)).definition("F")
    assert row["payload"] == '{"workspace": {}}'


@pytest.mark.parametrize(("status", "calls"), [(401, 1), (500, 4), (200, 4)])
def test_persistent_failures_raise_without_leaking_token(status, calls):
    urls = []
    client = make_client(
        lambda url, headers: urls.append(url) or (status, '{"code":"NO"}')
    )
    with pytest.raises(ServiceError) as exc_info:
        list(client.form_list_pages())
    assert len(urls) == calls
    assert TOKEN not in f"{exc_info.value} {client} {urls}"


def fetch_all_pages(*replies):
    payloads = (json.dumps(reply) for reply in cycle(replies))
    client = make_client(lambda url, headers: (200, next(payloads)))
    return list(
        client.response_pages(
            request_id=1, form="F", completed=True, since=EPOCH, until=None
        )
    )


@pytest.mark.parametrize(
    "reply",
    [
        {"total_items": 99, "items": [{"token": "same"}]},
        {"total_items": 5000, "items": [{"response_id": "a"}, {"response_id": "b"}]},
        {"total_items": 1, "items": []},
        {"items": [{"token": "same"}]},
    ],
)
def test_looping_or_truncated_pagination_raises(reply):
    with pytest.raises(ServiceError, match="break off"):
        fetch_all_pages(reply)


def test_truncated_pagination_is_retried_from_first_page():
    first, empty, second = (
        {"total_items": 2, "items": items}
        for items in ([{"token": "a"}], [], [{"token": "b"}])
    )
    assert [
        page["before_token"] for page in fetch_all_pages(first, empty, first, second)
    ] == [None, "a", None, "a"]


@pytest.mark.parametrize(
    ("announced", "calls"),
    [({}, 3), ({"total_items": 201}, 2), ({"total_items": 202}, None)],
)
def test_fetches_all_form_list_pages_without_page_count(announced, calls):
    forms = [{"id": f"F{number}"} for number in range(201)]
    payloads = (
        json.dumps(announced | {"items": forms[start : start + 200]})
        for start in (0, 200, 400)
    )
    pages = make_client(lambda url, headers: (200, next(payloads))).form_list_pages()
    if calls is None:
        with pytest.raises(ServiceError, match="after 201 forms"):
            list(pages)
    else:
        assert [len(json.loads(page["payload"])["items"]) for page in pages] == [
            200,
            1,
            0,
        ][:calls]


def test_tsv_round_trip_preserves_special_characters(spark, tmp_path):
    special_chars = ["", '"', "\\", "\t", "\n", "\r", "\x00", " ", "#", "x"]
    texts = (
        TEXTS + [chr(code_point) for code_point in range(0x100)] + ["long\n" * 20_000]
    )
    texts += [
        a + b + c for a in special_chars for b in special_chars for c in special_chars
    ]
    rows = [
        {"id": text, "landed": ts("0001-01-01 00:00:00.000001"), "referer": text}
        for text in texts
    ]
    write_tsv(
        make_df(spark, RESPONSES, rows).coalesce(1),
        str(tmp_path / "out"),
        rows_per_file=500,
    )

    actual_df = read_tsv(spark, str(tmp_path / "out"), RESPONSES)
    assert_same_rows(
        actual_df,
        (
            {column: row.get(column) or None for column in RESPONSES.columns}
            for row in rows
        ),
    )
    headers = [
        file.read_bytes().split(b"\n")[0].decode()
        for file in Path(tmp_path, "out").glob("part-*")
    ]
    assert headers == ["\t".join(RESPONSES.columns)] * 3


def test_export_does_not_overwrite_existing_directory(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_tsv(make_df(spark, RESPONSES, []), str(tmp_path))


def test_scratch_root_resolves_to_shared_storage():
    context = SimpleNamespace(getCheckpointDir=lambda: None)
    settings = {"spark.sql.warehouse.dir": "hdfs:/warehouse/"}
    assert (
        get_shared_root(SimpleNamespace(conf=settings, sparkContext=context))
        == "hdfs:/warehouse/checkpoints"
    )
    settings["spark.checkpoint.dir"] = "hdfs:/x/"
    assert (
        get_shared_root(SimpleNamespace(conf=settings, sparkContext=context))
        == "hdfs:/x"
    )
