"""Source that fetches raw replies from the form service's REST API on the executors.

Replies are landed as Parquet before parsing, so that downstream retries and recomputation never
call the API again.
"""

from __future__ import annotations

import json
import sys
import time
import uuid
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime
from http import HTTPStatus
from http.client import HTTPException
from itertools import count
from typing import Any
from urllib.error import HTTPError
from urllib.parse import quote, urlencode
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from formlake.functions.times import seconds_between, time_literal
from formlake.operators import payloads
from formlake.operators.cursors import Cursors, with_cursor
from formlake.operators.relational import union_all
from formlake.schemas import (
    FORM_DEFINITIONS,
    FORM_LIST_PAGES,
    RESPONSE_PAGES,
    Replies,
    Table,
)
from formlake.scratch import Scratch
from formlake.sources.folder import TableFolder

# Maximum page sizes allowed by the API.
FORMS_PER_PAGE = 200
RESPONSES_PER_PAGE = 1000

_PARTS_PER_SPLIT = 16
_REPLY_COLUMNS = "fetched_at timestamp_ntz, payload string"

Transport = Callable[[str, Mapping[str, str]], tuple[int, str]]

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class ServiceError(RuntimeError):
    """The service rejected a request, or the request kept failing."""


def http_get(url: str, headers: Mapping[str, str]) -> tuple[int, str]:
    """Send a GET request and return the status code and body. Headers are not forwarded on redirects."""
    request = Request(url)
    for name, value in headers.items():
        request.add_unredirected_header(name, value)
    try:
        with urlopen(request, timeout=120) as reply:
            return reply.status, reply.read().decode("utf-8", "replace")
    except HTTPError as error:
        return error.code, error.read().decode("utf-8", "replace")


def _utc_now() -> datetime:
    """Return the naive UTC time. Defined here because task code can't import from the rest of the package."""
    return datetime.now(UTC).replace(tzinfo=None)


@dataclass(frozen=True)
class ServiceClient:
    """API client used inside Spark tasks. Each public method yields rows for one unit of work."""

    base_url: str
    token: str = field(repr=False)
    transport: Transport = http_get
    attempts: int = 6
    first_pause_seconds: float = 1.0

    def form_list_pages(self) -> Iterator[dict]:
        """Paginate the form list to the last reported page or, without totals, until a page has no new forms."""
        seen_ids = set()
        for page_number in count(1):
            row, page = self._get(
                "forms", "items", page_size=FORMS_PER_PAGE, page=page_number
            )
            yield row | {"number": page_number}
            # A form without an id can't be fetched, but still counts toward the reported total.
            new_ids = {
                (item or {}).get("id") or (page_number, i)
                for i, item in enumerate(page["items"])
            } - seen_ids
            seen_ids |= new_ids
            total_items = page.get("total_items")
            page_count = page.get("page_count")
            is_incomplete = len(seen_ids) < (total_items or 0) or page_number < (
                page_count or 0
            )
            if not new_ids and (is_incomplete or page["items"]):
                raise ServiceError(
                    f"The form list breaks off on page {page_number}, after {len(seen_ids)} forms"
                )
            if not new_ids or ((total_items or page_count) and not is_incomplete):
                return

    def definition(self, form: str) -> Iterator[dict]:
        yield self._get(f"forms/{quote(form, safe='')}", "workspace")[0]

    def response_count(self, **window: Any) -> Iterator[dict]:
        _, page = self._responses(page_size=1, **window)
        yield {"total": page.get("total_items") or len(page.get("items") or [])}

    def response_pages(self, request_id: int, **window: Any) -> Iterator[dict]:
        """Paginate responses with the ``before`` token. A partial page may not be the last, and pages may overlap.

        If pagination ends or loops before reaching the reported total, it restarts from the first page.
        Raises once retries are exhausted, since the cursors would otherwise advance past the missing responses.
        """
        for attempt in range(self.attempts):
            self._pause(attempt)
            before_token = None
            seen_tokens = set()
            seen_ids = set()
            expected_total = 0
            while before_token not in seen_tokens:
                seen_tokens.add(before_token)
                row, page = self._responses(
                    page_size=RESPONSES_PER_PAGE, before=before_token, **window
                )
                yield row | {
                    "request_id": request_id ^ attempt,
                    "before_token": before_token,
                }
                items = [item or {} for item in page.get("items") or []]
                for i, item in enumerate(items):
                    seen_ids.add(
                        item.get("response_id")
                        or item.get("token")
                        or (before_token, i)
                    )
                expected_total = expected_total or page.get("total_items") or 0
                if (len(seen_ids) >= expected_total) if expected_total else not items:
                    return
                before_token = next(
                    (item["token"] for item in reversed(items) if item.get("token")),
                    None,
                )
        progress = f"{len(seen_ids)} of {expected_total or 'all'}"
        raise ServiceError(
            f"The responses of {window['form']} break off after {progress}"
        )

    def _pause(self, attempt: int) -> None:
        time.sleep(self.first_pause_seconds * (2**attempt // 2))

    def _responses(
        self,
        form: str,
        completed: bool,
        since: datetime,
        until: datetime | None,
        **paging: Any,
    ) -> tuple[dict, dict]:
        return self._get(
            f"forms/{quote(form, safe='')}/responses",
            "items",
            completed=str(completed).lower(),
            since=since.isoformat(timespec="seconds"),
            until=until and until.isoformat(timespec="seconds"),
            **paging,
        )

    def _get(self, path: str, expected_key: str, **query: Any) -> tuple[dict, dict]:
        """GET ``path``, retrying with exponential backoff, and return the raw row and the parsed JSON.

        Raises on failure, since continuing would advance the cursors past the missing responses. The one
        exception is a 404 for a form deleted after it was listed; that reply is landed as is.
        """
        query_string = urlencode(
            {name: value for name, value in query.items() if value is not None}
        )
        url = f"{self.base_url.rstrip('/')}/{path}?{query_string}".rstrip("?")
        for attempt in range(self.attempts):
            self._pause(attempt)
            try:
                status, body = self.transport(
                    url, {"Authorization": f"Bearer {self.token}"}
                )
                row = {"fetched_at": _utc_now(), "payload": body}
                if status == HTTPStatus.NOT_FOUND and path != "forms":
                    return row, {}
                parsed = json.loads(body) if status == HTTPStatus.OK else None
            except (OSError, HTTPException, json.JSONDecodeError) as error:
                last_error = repr(error)
                continue
            if isinstance(parsed, dict) and parsed.get(expected_key) is not None:
                return row, parsed
            last_error = f"status {status} without {expected_key!r}"
            if status // 100 == 4 and status not in (
                HTTPStatus.REQUEST_TIMEOUT,
                HTTPStatus.TOO_MANY_REQUESTS,
            ):
                break
        raise ServiceError(f"GET {url} failed: {last_error}")


class LiveService:
    """A sync source that writes each run's raw replies to a new subfolder of ``landing``.

    At most ``connections`` tasks call the API concurrently. Pagination within a request is
    sequential, so a request for more than ``split_above`` responses is split into time windows,
    which spreads a high-volume form across all tasks.
    """

    def __init__(
        self,
        spark: SparkSession,
        client: ServiceClient,
        landing: str,
        connections: int = 8,
        split_above: int = 20 * RESPONSES_PER_PAGE,
    ):
        self.spark = spark
        self.client = client
        self.landing = landing.rstrip("/")
        self.connections = connections
        self.split_above = split_above

    def replies(self, cursors: Cursors) -> Replies:
        """Fetch all forms, their definitions, and their responses starting from ``cursors``.

        Reply ids are derived from the run id, so replies from multiple runs can be read together.
        """
        run_id = f"{_utc_now():%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        folder = TableFolder(self.spark, f"{self.landing}/{run_id}")

        def write_to_landing(table: Table, df: DataFrame) -> DataFrame:
            df.select(*table.columns).write.mode("append").parquet(
                f"{folder.path}/{table.name}.parquet"
            )
            return folder.read(table.name)

        list_forms = self.client.form_list_pages
        pages_df = self._call(
            self.spark.range(1),
            lambda **_: list_forms(),
            f"number bigint, {_REPLY_COLUMNS}",
        )
        list_df = write_to_landing(
            FORM_LIST_PAGES,
            pages_df.withColumn("page_id", F.xxhash64(F.lit(run_id), "number")),
        )

        new_id = F.xxhash64(F.lit(run_id), F.monotonically_increasing_id())
        forms_df = (
            payloads.filter_usable(payloads.parse_form_listings(list_df))
            .selectExpr("id AS form")
            .distinct()
        )
        definitions_df = self._call(forms_df, self.client.definition, _REPLY_COLUMNS)
        write_to_landing(
            FORM_DEFINITIONS, definitions_df.withColumn("fetch_id", new_id)
        )
        with Scratch(self.spark, "requests") as scratch:
            requests_df = scratch.keep(
                self._requests(scratch, forms_df, cursors).withColumn(
                    "request_id", new_id
                )
            )
            pages_df = self._call(
                requests_df,
                self.client.response_pages,
                f"before_token string, {_REPLY_COLUMNS}",
            )
            write_to_landing(RESPONSE_PAGES, pages_df.withColumn("page_id", new_id))
        return folder.replies()

    def _requests(
        self, scratch: Scratch, forms_df: DataFrame, cursors: Cursors
    ) -> DataFrame:
        """Plan ``(form, completed, since, until)`` windows covering all responses to fetch, splitting oversized ones.

        Adjacent windows share a boundary, so nothing is lost whichever end the API treats as inclusive.
        The last window is open-ended. A window of only a few seconds is never split, whatever its count.
        """
        since = F.col("since")
        until = F.col("until")
        part = F.col("part")
        form_statuses_df = forms_df.withColumn(
            "completed", F.explode(F.lit([True, False]))
        )
        windows_df = with_cursor(form_statuses_df, cursors, "since").withColumn(
            "until", F.lit(None).cast("timestamp_ntz")
        )
        part_seconds = F.floor(
            seconds_between(since, F.coalesce(until, time_literal(_utc_now())))
            / _PARTS_PER_SPLIT
        )
        step = F.make_dt_interval(secs=part_seconds)
        needs_split = (F.col("total") > self.split_above) & (part_seconds > 0)
        planned_dfs = []
        while True:
            counts_df = scratch.keep(
                self._call(windows_df, self.client.response_count, "total bigint")
            )
            planned_dfs.append(counts_df.where((F.col("total") > 0) & ~needs_split))
            if counts_df.where(needs_split).isEmpty():
                return union_all(planned_dfs).drop("total")
            windows_df = (
                counts_df.where(needs_split)
                .withColumn(
                    "part", F.explode(F.sequence(F.lit(1), F.lit(_PARTS_PER_SPLIT)))
                )
                .select(
                    "form",
                    "completed",
                    (since + step * (part - 1)).alias("since"),
                    F.when(part < _PARTS_PER_SPLIT, since + step * part)
                    .otherwise(until)
                    .alias("until"),
                )
            )

    def _call(
        self, df: DataFrame, fetch: Callable[..., Iterator[dict]], reply_ddl: str
    ) -> DataFrame:
        """Run ``fetch(**row)`` for each row of ``df`` and append the columns that it yields."""
        schema = StructType(df.schema.fields + StructType.fromDDL(reply_ddl).fields)
        arrow_schema = to_arrow_schema(schema)

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_pylist():
                    for reply in fetch(**row):
                        yield pa.RecordBatch.from_pylist([row | reply], arrow_schema)

        return df.repartition(self.connections, *df.columns).mapInArrow(
            fetch_partition, schema
        )
