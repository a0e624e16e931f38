"""Builders for small, synthetic API replies used in tests."""

import json

from tests.support import ts


def response(response_id, landed, submitted=None, score=None, field="fNps", **members):
    item = {
        "response_id": response_id,
        "token": response_id,
        "landed_at": f"{landed}Z",
        "metadata": {},
    }
    if submitted:
        item["submitted_at"] = f"{submitted}Z"
    if score is not None:
        item["answers"] = [{"field": {"id": field}, "type": "number", "number": score}]
    return item | members


def page(page_id, *items, form="F1", completed=True, fetched="2024-02-01"):
    return {
        "page_id": page_id,
        "request_id": page_id,
        "form": form,
        "completed": completed,
        "fetched_at": ts(fetched),
        "payload": json.dumps({"total_items": len(items), "items": items}),
    }


def make_account_replies(title="Feedback", forms=("F1", "F2")):
    """Build form list and form definition replies. Each definition has the same 0-10 NPS question, ``fNps``."""
    question = {"id": "fNps", "ref": "nps", "title": "Recommend us?", "type": "nps"}
    form_list = {"items": [{"id": form, "title": title} for form in forms]}
    fetched_at = ts("2024-02-01")
    return {
        "form_list_pages": [
            {"page_id": 1, "fetched_at": fetched_at, "payload": json.dumps(form_list)}
        ],
        "form_definitions": [
            {
                "fetch_id": fetch_id,
                "form": form,
                "fetched_at": fetched_at,
                "payload": json.dumps(
                    {
                        "workspace": {"href": "/w/WKSP01"},
                        "hidden": ["uid"],
                        "fields": [question],
                    }
                ),
            }
            for fetch_id, form in enumerate(forms)
        ],
    }
