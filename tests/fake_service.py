"""A fake forms API that replaces HTTP calls in the fetch tasks."""

import json
import sys
from urllib.parse import parse_qsl, urlsplit

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Dummy token for tests; not a real credential.
TOKEN = "made-up-token"


class FakeService:
    """Serve ``responses``, a mapping of form IDs to item lists, in pages smaller than the requested size.

    A form mapped to None simulates one that was deleted after being listed.
    """

    def __init__(self, responses, max_page_size=7):
        self.responses = responses
        self.longest_page = max_page_size

    def __call__(self, url, headers):
        if headers != {"Authorization": f"Bearer {TOKEN}"}:
            return 401, '{"code":"UNAUTHORIZED"}'
        form_id, *subpath = urlsplit(url).path.split("/")[2:] or [None]
        query = dict(parse_qsl(urlsplit(url).query))
        if form_id is None:
            return 200, json.dumps(
                self._form_list(int(query["page"]), int(query["page_size"]))
            )
        if self.responses[form_id] is None:
            return 404, '{"code":"NOT_FOUND"}'
        if not subpath:
            return 200, json.dumps(
                {
                    "workspace": {"href": "/w/WKSP01"},
                    "fields": [{"id": f"{form_id}-nps"}],
                }
            )
        return 200, json.dumps(self._response_page(form_id, query))

    def _form_list(self, page_number, page_size):
        form_ids = sorted(self.responses)
        items = [
            {"id": form_id}
            for form_id in form_ids[
                (page_number - 1) * page_size : page_number * page_size
            ]
        ]
        return {"page_count": -(-len(form_ids) // page_size), "items": items}

    def _response_page(self, form_id, query):
        completed = query["completed"] == "true"
        ts_key = "submitted_at" if completed else "landed_at"
        items = [
            item
            for item in self.responses[form_id]
            if ("submitted_at" in item) == completed
            and query["since"] <= item[ts_key][:19] <= query.get("until", "9")
        ]
        items.sort(key=lambda item: item[ts_key], reverse=True)
        start = (
            [item["token"] for item in items].index(query["before"]) + 1
            if "before" in query
            else 0
        )
        page_size = min(int(query["page_size"]), self.longest_page)
        return {"total_items": len(items), "items": items[start : start + page_size]}
