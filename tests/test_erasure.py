"""Tests for erasing responses from archived pages. All payloads, including the malformed ones, are synthetic."""

import pytest

from formlake.operators import erasure
from formlake.schemas import KEY_CHANGES, RESPONSE_PAGES
from tests.replies import page
from tests.support import make_df

RETAINED_ITEM = '{ "response_id":"Gone", "n":1.50e+0, "note":"]},\\"items\\":[", "items":[{"response_id":"gone"}] }'
PAYLOADS = {
    '{"a":{"items":[1]}, "it\\u0065ms" : [ {"response_id":"g\\u006fne"} , %s,null ], "z":-0 }'
    % RETAINED_ITEM: (
        "rewritten",
        '{"a":{"items":[1]}, "it\\u0065ms" : [%s,null], "z":-0 }' % RETAINED_ITEM,
    ),
    '{"items":[{"response_id":"gone"},{"response_id":"gone"}]}': (
        "rewritten",
        '{"items":[]}',
    ),
    **{
        text: ("unchanged", text)
        for text in (None, "null", " 7 ", '"gone"', '[{"items":[]}]', '{"items": [ ]}')
    },
    **dict.fromkeys(
        ("", " ", "1,2", '1,"a":2', '1],"a":[2', "NaN", '{"items":[{"response_id":"go'),
        ("blanked", None),
    ),
}


@pytest.fixture
def tables(spark):
    key_changes = [
        ("response", "delete", "gone"),
        ("response", "rekey", "Gone"),
        ("item", "delete", "F1"),
    ]
    return (
        make_df(
            spark,
            RESPONSE_PAGES,
            [page(i) | {"payload": text} for i, text in enumerate(PAYLOADS)] * 2,
        ),
        make_df(
            spark,
            KEY_CHANGES,
            [dict(zip(("entity", "operation", "old_id"), row)) for row in key_changes],
        ),
    )


def test_erasure_preserves_other_content_verbatim_and_is_idempotent(
    spark, tables, tmp_path
):
    cleaned_df = erasure.write_cleaned_archive(*tables, str(tmp_path / "first"))
    assert cleaned_df.sort("page_id").select("action", "payload").collect() == list(
        PAYLOADS.values()
    )
    archive_df = spark.read.parquet(str(tmp_path / "first"))
    assert sorted(archive_df.drop("payload").collect()) == sorted(
        set(tables[0].drop("payload").collect())
    )
    rerun_df = erasure.write_cleaned_archive(
        archive_df, tables[1], str(tmp_path / "second")
    ).sort("page_id")
    assert rerun_df.select("action", "payload").collect() == [
        ("unchanged", text) for _, text in PAYLOADS.values()
    ]


def test_incomplete_erasure_raises(tables, tmp_path, monkeypatch):
    monkeypatch.setattr(erasure, "_cut_out", lambda payloads, _indices: payloads)
    with pytest.raises(erasure.IncompleteErasureError):
        erasure.write_cleaned_archive(*tables, str(tmp_path / "archive"))
