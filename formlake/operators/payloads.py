"""Parse the service's JSON replies into one row per item, using explicit schemas.

Parsing does not shuffle or drop records: an unusable reply or item keeps a row, with the reason in
``problem`` and its text in ``raw``. Rows that represent a whole reply have ``item_index`` -1.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formlake.functions.json_text import is_object, parse_object, protect_numbers
from formlake.functions.times import wall_clock_time
from formlake.operators.relational import with_column_evaluated_once
from formlake.schemas import Replies

WHOLE_REPLY_INDEX = -1

LISTED_FORM_SCHEMA = (
    "id string, title string, last_updated_at string, _links struct<display: string>"
)

_FIELD_SCHEMA = "id: string, ref: string, title: string, type: string"
FORM_DEFINITION_SCHEMA = f"""
    workspace: struct<href: string>,
    hidden: array<string>,
    fields: array<struct<{_FIELD_SCHEMA}, properties: struct<
        description: string,
        fields: array<struct<{_FIELD_SCHEMA}, properties: struct<description: string>>>>>>
"""

# The key that holds an answer's value depends on its type, so a full read keeps the answer as JSON text.
# Jobs that need no values read only the metadata, which is much cheaper.
ANSWER_TEXT_SCHEMA = "string"
ANSWER_METADATA_SCHEMA = "struct<type: string, field: struct<id: string>>"

RESPONSE_PAGE_SCHEMA = """
    items: array<struct<
        response_id: string,
        token: string,
        landed_at: string,
        submitted_at: string,
        metadata: struct<user_agent: string, referer: string, network_id: string>,
        hidden: map<string, string>,
        answers: array<{answer}>>>
"""


class ParsedReplies(NamedTuple):
    listings: DataFrame
    definitions: DataFrame
    response_items: DataFrame


def parse_replies(replies: Replies) -> ParsedReplies:
    return ParsedReplies(
        parse_form_listings(replies.form_list_pages),
        form_definitions(replies.form_definitions),
        response_items(replies.response_pages, ANSWER_TEXT_SCHEMA),
    )


def parse_reply(
    replies: DataFrame,
    schema: str,
    required_field: str = "items",
    text: Column | None = None,
) -> DataFrame:
    """Add the parsed ``reply``, and populate ``problem`` and ``raw`` if its ``required_field`` is null."""
    payload = F.col("payload")
    parsed = with_column_evaluated_once(
        replies, "reply", parse_object(payload if text is None else text, schema)
    )
    is_unusable = F.col(f"reply.{required_field}").isNull()
    reason = F.when(is_object(payload), "error_reply").otherwise("not_json")
    return parsed.withColumns(
        {"problem": F.when(is_unusable, reason), "raw": F.when(is_unusable, payload)}
    )


def _explode_items(pages: DataFrame, array_column: str, item_alias: str) -> DataFrame:
    exploded = pages.select(
        "*", F.posexplode_outer(array_column).alias("item_index", item_alias)
    )
    return exploded.filter(
        F.col("item_index").isNotNull() | F.col("problem").isNotNull()
    ).fillna(WHOLE_REPLY_INDEX, ["item_index"])


def _flag_missing_id(item_id: Column) -> Column:
    return F.coalesce("problem", F.when(item_id.isNull(), "no_id")).alias("problem")


def parse_form_listings(form_list_pages: DataFrame) -> DataFrame:
    """Parse form list pages into one row per occurrence of a form."""
    pages = parse_reply(form_list_pages, "items: array<string>")
    items = _explode_items(pages, "reply.items", "text")
    form = F.col("form")
    return with_column_evaluated_once(
        items, "form", F.from_json("text", LISTED_FORM_SCHEMA)
    ).select(
        "page_id",
        "fetched_at",
        "item_index",
        "form.id",
        wall_clock_time(form["last_updated_at"]).alias("updated"),
        form["_links"]["display"].alias("url"),
        "form.title",
        _flag_missing_id(form["id"]),
        F.coalesce("raw", F.when(form["id"].isNull(), F.col("text"))).alias("raw"),
    )


def form_definitions(definitions: DataFrame) -> DataFrame:
    """Parse form definitions into one row per fetch, with ``workspace_url``, ``hidden`` and ``fields``."""
    return parse_reply(
        definitions, FORM_DEFINITION_SCHEMA, "workspace.href"
    ).selectExpr(
        "fetch_id",
        "form",
        "fetched_at",
        "reply.workspace.href AS workspace_url",
        "reply.hidden",
        "reply.fields",
        "problem",
        "raw",
    )


def parse_response_pages(
    pages: DataFrame,
    answer_schema: str = ANSWER_METADATA_SCHEMA,
    keep_text_of: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Parse each page into one row, replacing ``payload`` with an array of ``entries``.

    An entry holds a parsed ``item`` and, optionally, its JSON ``text``. The text is needed to
    distinguish null answers from missing ones and to quarantine the item. It requires a second
    parse, which runs only on pages with an item that needs it or for which ``keep_text_of`` is true.
    """

    def needs_text(item: Column) -> Column:
        may_be_unsubmitted = item["answers"].isNull() & item["submitted_at"].isNotNull()
        is_required = item["response_id"].isNull() | may_be_unsubmitted
        return is_required | keep_text_of(item) if keep_text_of else is_required

    payload = F.col("payload")
    items = F.col("reply.items")
    text = protect_numbers(payload) if answer_schema == ANSWER_TEXT_SCHEMA else payload
    item_texts = F.when(
        F.exists(items, needs_text),
        F.from_json(payload, "items array<string>")["items"],
    )
    entries = F.arrays_zip(
        items.alias("item"), F.coalesce(item_texts, F.array()).alias("text")
    )
    parsed = parse_reply(
        pages, RESPONSE_PAGE_SCHEMA.format(answer=answer_schema), text=text
    )
    passthrough_columns = [column for column in pages.columns if column != "payload"]
    return parsed.select(
        *passthrough_columns, "problem", "raw", entries.alias("entries")
    )


def explode_page_items(parsed_pages: DataFrame) -> DataFrame:
    """Explode the output of :func:`parse_response_pages` into one row per entry, keeping the page columns.

    The service marks an unsubmitted response with ``"answers": null``, which overrides its
    ``submitted_at``. A missing key or an empty list does not. ``cursor_time`` is the timestamp used
    to request the item: ``submitted_at`` on a completed page, otherwise ``landed_at``.
    """
    entries = _explode_items(parsed_pages, "entries", "entry").select("*", "entry.*")
    item, text = F.col("item"), F.col("text")
    has_explicit_null_answers = item["answers"].isNull() & F.array_contains(
        F.json_object_keys(text), "answers"
    )
    cursor_time = F.when(F.col("completed"), item["submitted_at"]).otherwise(
        item["landed_at"]
    )
    replaced_columns = ("entries", "entry", "item", "text", "problem", "raw")
    return entries.select(
        *(column for column in entries.columns if column not in replaced_columns),
        "item.*",
        wall_clock_time(item["landed_at"]).alias("landed"),
        F.when(has_explicit_null_answers, None)
        .otherwise(wall_clock_time(item["submitted_at"]))
        .alias("submitted"),
        wall_clock_time(cursor_time).alias("cursor_time"),
        _flag_missing_id(item["response_id"]),
        F.coalesce("raw", text).alias("raw"),
    )


def response_items(
    pages: DataFrame, answer_schema: str = ANSWER_METADATA_SCHEMA
) -> DataFrame:
    """Parse response pages into one row per item. ``pages`` may be a streaming DataFrame."""
    return explode_page_items(parse_response_pages(pages, answer_schema))


def filter_usable(parsed: DataFrame) -> DataFrame:
    """Return the parsed rows without a ``problem``. For response pages, each is a fetched copy of a response."""
    return parsed.filter(F.col("problem").isNull()).drop("problem", "raw")
