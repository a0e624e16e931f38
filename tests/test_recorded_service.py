"""Tests that the live source ingests exactly the recorded service's data from the cursors onward."""

from tests import brute_force as model
from tests.recorded_service import extract_live_service
from tests.support import read_rows, collect_dicts


def test_ingests_all_records_since_cursors_exactly_once(spark, sample_folder):
    ingested = collect_dicts(extract_live_service(spark, sample_folder))

    def get_page_items(source):
        pages = (row for row in ingested if row["source"] == source)
        return [
            (row, item)
            for row in pages
            for item in model.parse_json(row["payload"])["items"]
        ]

    recorded = {
        name: read_rows(sample_folder, name)
        for name in ("form_list_pages", "form_definitions")
    }
    form_ids = sorted(form["id"] for form in model.forms(*recorded.values()))
    assert (
        sorted(item["id"] for _, item in get_page_items("form_list_pages")) == form_ids
    )
    assert (
        sorted(row["form"] for row in ingested if row["source"] == "form_definitions")
        == form_ids
    )

    recorded_items = model.explode_page_items(
        read_rows(sample_folder, "response_pages")
    )
    latest_by_key = {
        (page["form"], page["completed"], item["token"]): item
        for page, _, item in sorted(
            recorded_items, key=lambda x: (x[0]["fetched_at"], x[0]["page_id"], x[1])
        )
    }
    cursors = model.cursors(read_rows(sample_folder, "responses"))
    expected = []
    for (form, completed, token), item in latest_by_key.items():
        event_time = model.parse_timestamp(
            item.get("submitted_at" if completed else "landed_at")
        )
        if form in form_ids and (
            event_time is None or event_time >= cursors[completed]
        ):
            expected.append((form, completed, token))
    actual = [
        (row["form"], row["completed"], item["token"])
        for row, item in get_page_items("response_pages")
    ]
    assert sorted(actual) == sorted(expected)
