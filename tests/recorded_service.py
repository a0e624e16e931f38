"""Replay recorded API replies so that the live source can run offline.

Spark converts the recorded replies into a sorted lookup table. A fake transport replaces HTTP inside
the fetch tasks and serves each URL from that table without opening a port. Pagination, cursors,
request splitting and landing are all handled by ``formlake.sources.service``.
"""

from __future__ import annotations

import json
import sys
from bisect import bisect_left
from datetime import datetime
from functools import cached_property
from itertools import islice, takewhile
from urllib.parse import parse_qsl, unquote, urlsplit

import pyarrow.compute as pc
import pyarrow.dataset as ds
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formlake.functions.times import wall_clock_time
from formlake.operators.cursors import read_cursors
from formlake.operators.ordering import with_row_numbers
from formlake.operators.payloads import parse_reply
from formlake.operators.relational import last_per_key, union_all
from formlake.schemas import Replies
from formlake.scratch import Scratch
from formlake.sources.folder import TableFolder
from formlake.sources.service import FORMS_PER_PAGE, LiveService, ServiceClient

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class RecordedTransport:
    """Serve the service's three endpoints from a ``(resource, time, token, text)`` lookup table."""

    def __init__(self, path: str, list_pages: int):
        self.path = path
        self.list_pages = list_pages

    @cached_property
    def _row_groups(self) -> list[tuple[str, str, pq.ParquetFile, int]]:
        dataset = ds.dataset(self.path)
        groups = []
        for file in (
            pq.ParquetFile(name, filesystem=dataset.filesystem)
            for name in sorted(dataset.files)
        ):
            for index in range(file.num_row_groups):
                stats = file.metadata.row_group(index).column(0).statistics
                groups.append((stats.min, stats.max, file, index))
        return groups

    def _rows(self, resource: str) -> list[dict]:
        start = bisect_left(self._row_groups, resource, key=lambda group: group[1])
        rows = []
        for _, _, file, index in takewhile(
            lambda group: group[0] <= resource, islice(self._row_groups, start, None)
        ):
            table = file.read_row_group(index, use_threads=False)
            rows += table.filter(pc.equal(table["resource"], resource)).to_pylist()
        return rows

    def __call__(self, url: str, _headers: dict) -> tuple[int, str]:
        path = unquote(urlsplit(url).path)
        query = dict(parse_qsl(urlsplit(url).query))
        if path == "/forms":
            return 200, _build_page_json(
                self._rows(f"/forms#{query['page']}"), page_count=self.list_pages
            )
        if "completed" not in query:
            definitions = self._rows(path)
            return (
                (200, definitions[0]["text"])
                if definitions
                else (404, '{"code":"NOT_FOUND"}')
            )

        since = datetime.fromisoformat(query["since"])
        until = (
            datetime.fromisoformat(query["until"]) if "until" in query else datetime.max
        )
        recorded_rows = self._rows(f"{path}#{query['completed']}")
        rows = [
            row
            for row in recorded_rows
            if since <= (row["time"] or datetime.max) <= until
        ]
        start = (
            [row["token"] for row in rows].index(query["before"]) + 1
            if "before" in query
            else 0
        )
        return 200, _build_page_json(
            rows[start : start + int(query["page_size"])], total_items=len(rows)
        )


def _build_page_json(rows: list[dict], **counts: int) -> str:
    return f'{json.dumps(counts)[:-1]}, "items": [{",".join(row["text"] for row in rows)}]}}'


def recorded_transport(scratch: Scratch, replies: Replies) -> RecordedTransport:
    """Build a transport that serves the latest recorded version of each form, definition and response."""

    def get_latest_items(
        pages_df: DataFrame, key_field: str, *group_columns: str
    ) -> DataFrame:
        exploded_df = parse_reply(pages_df, "items: array<string>").select(
            *group_columns,
            "fetched_at",
            "page_id",
            F.posexplode("reply.items").alias("place", "text"),
        )
        keyed_df = exploded_df.withColumn(
            "token", F.get_json_object("text", f"$.{key_field}")
        ).dropna(subset="token")
        return last_per_key(
            keyed_df, [*group_columns, "token"], ["fetched_at", "page_id", "place"]
        )

    forms_df = with_row_numbers(
        get_latest_items(replies.form_list_pages, "id"), ["token"], "number", start=0
    )
    definitions_df = parse_reply(
        replies.form_definitions, "workspace: struct<href: string>", "workspace.href"
    )
    definitions_df = last_per_key(
        definitions_df.filter("problem IS NULL"), ["form"], ["fetched_at", "fetch_id"]
    )
    event_time = wall_clock_time(
        F.expr("get_json_object(text, if(completed, '$.submitted_at', '$.landed_at'))")
    )
    responses_df = get_latest_items(
        replies.response_pages, "token", "form", "completed"
    ).withColumn("time", event_time)
    value_columns = ["time", "token", "text"]
    resources_df = union_all(
        [
            forms_df.selectExpr(
                f"'/forms#' || (number DIV {FORMS_PER_PAGE} + 1) AS resource",
                "token",
                "text",
            ),
            definitions_df.selectExpr(
                "'/forms/' || form AS resource", "payload AS text"
            ),
            responses_df.select(
                F.expr("'/forms/' || form || '/responses#' || completed AS resource"),
                *value_columns,
            ),
        ]
    )
    sort_keys = ["resource", F.desc_nulls_first("time"), "token"]
    writer = (
        resources_df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .write
    )
    writer.option("parquet.block.row.count.limit", 64).parquet(
        f"{scratch.path}/resources"
    )
    return RecordedTransport(
        f"{scratch.path}/resources", -(-forms_df.count() // FORMS_PER_PAGE)
    )


def extract_live_service(spark: SparkSession, folder: str) -> DataFrame:
    """Fetch the form list, definitions and responses since the stored cursors, and return the landed replies."""
    source = TableFolder(spark, folder)
    scratch = Scratch(spark, "recorded-service")
    client = ServiceClient(
        "https://api.forms.example",
        "made-up",
        recorded_transport(scratch, source.replies()),
    )
    replies = LiveService(spark, client, f"{scratch.path}/landing").replies(
        read_cursors(source.read("responses"))
    )
    return union_all(
        df.withColumn("source", F.lit(name))
        for name, df in zip(Replies._fields, replies)
    ).select("source", "form", "completed", "before_token", "payload")
