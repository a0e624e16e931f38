"""Explicit schemas for every table. Schemas are never inferred from data."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Table:
    """A table's ordered columns and row-level constraints."""

    name: str
    types: Mapping[str, str]
    required: tuple[str, ...] = ()
    max_length: Mapping[str, int] = field(default_factory=dict)
    ascii_only: tuple[str, ...] = ()
    non_negative: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{column}` {dtype}" for column, dtype in self.types.items())

    def staged(self) -> Table:
        """Return the staging schema for unvalidated rows, with ``load_seq`` recording the write order."""
        return replace(
            self, name=f"staged_{self.name}", types={"load_seq": "bigint", **self.types}
        )


class Tables(NamedTuple):
    """The four data tables, stored or newly extracted, with parent tables first."""

    forms: DataFrame
    form_items: DataFrame
    responses: DataFrame
    answers: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        return self._asdict()


class Replies(NamedTuple):
    """The three types of raw API reply, each with its JSON body in ``payload``."""

    form_list_pages: DataFrame
    form_definitions: DataFrame
    response_pages: DataFrame


class ForeignKey(NamedTuple):
    """A reference from ``table.column`` to ``parent.parent_column``, with ``within`` as additional join keys."""

    table: str
    column: str
    parent: str
    parent_column: str = "id"
    within: tuple[str, ...] = ()


FORMS = Table(
    "forms",
    {
        "id": "string",
        "workspace": "string",
        "updated": "timestamp_ntz",
        "url": "string",
        "title": "string",
        "description": "string",
    },
    required=("id",),
    max_length={"id": 8, "workspace": 8},
    ascii_only=("id",),
)

FORM_ITEMS = Table(
    "form_items",
    {
        "id": "string",
        "parent_id": "string",
        "form": "string",
        "position": "int",
        "name": "string",
        "parent_name": "string",
        "type": "string",
        "title": "string",
        "description": "string",
    },
    required=("id", "form", "position"),
    max_length={
        "id": 30,
        "parent_id": 30,
        "form": 8,
        "name": 45,
        "parent_name": 45,
        "type": 20,
    },
    ascii_only=("id", "parent_id", "form", "type"),
    non_negative=("position",),
)

RESPONSES = Table(
    "responses",
    {
        "id": "string",
        "form": "string",
        "ip_address": "string",
        "landed": "timestamp_ntz",
        "submitted": "timestamp_ntz",
        "agent": "string",
        "referer": "string",
    },
    required=("id", "form"),
    max_length={"id": 45, "form": 8, "ip_address": 40},
    ascii_only=("id", "form", "ip_address"),
)

ANSWERS = Table(
    "answers",
    {
        "id": "string",
        "form": "string",
        "response": "string",
        "sequence": "int",
        "field": "string",
        "data_type_hint": "string",
        "answer": "string",
    },
    required=("id", "form", "response", "sequence", "field"),
    max_length={"id": 30, "form": 8, "response": 45, "field": 30, "data_type_hint": 20},
    ascii_only=("form", "response", "field"),
    non_negative=("sequence",),
)

OPTIONS = Table(
    "options",
    {"id": "bigint", "name": "string", "value": "string", "comment": "string"},
)

SYNCLOG = Table(
    "synclog",
    {
        "id": "bigint",
        "timestamp": "timestamp_ntz",
        "version": "string",
        "forms": "bigint",
        "form_items": "bigint",
        "responses": "bigint",
        "answers": "bigint",
    },
)

QUARANTINE = Table(
    "quarantine",
    {
        "id": "string",
        "source": "string",
        "source_id": "string",
        "item_index": "int",
        "reason": "string",
        "raw": "string",
    },
)

COMPACTIONS = Table(
    "compactions",
    {
        "timestamp": "timestamp_ntz",
        "table_name": "string",
        "files_before": "bigint",
        "files_after": "bigint",
        "files_merged": "bigint",
        "bytes_merged": "bigint",
    },
)

FORM_LIST_PAGES = Table(
    "form_list_pages",
    {"page_id": "bigint", "fetched_at": "timestamp_ntz", "payload": "string"},
)

FORM_DEFINITIONS = Table(
    "form_definitions",
    {
        "fetch_id": "bigint",
        "form": "string",
        "fetched_at": "timestamp_ntz",
        "payload": "string",
    },
)

RESPONSE_PAGES = Table(
    "response_pages",
    {
        "page_id": "bigint",
        "request_id": "bigint",
        "form": "string",
        "completed": "boolean",
        "before_token": "string",
        "fetched_at": "timestamp_ntz",
        "payload": "string",
    },
)

TRACKED_FIELDS = Table(
    "tracked_fields", {"form_id": "string", "field_name": "string", "comment": "string"}
)

KEY_CHANGES = Table(
    "key_changes",
    {
        "change_id": "bigint",
        "entity": "string",
        "operation": "string",
        "old_id": "string",
        "new_id": "string",
    },
)

DATA_TABLES = (FORMS, FORM_ITEMS, RESPONSES, ANSWERS)

FOREIGN_KEYS = (
    ForeignKey("form_items", "form", "forms"),
    ForeignKey("form_items", "parent_id", "form_items"),
    ForeignKey("form_items", "parent_name", "form_items", "name", within=("form",)),
    ForeignKey("responses", "form", "forms"),
    ForeignKey("answers", "form", "forms"),
    ForeignKey("answers", "response", "responses"),
    ForeignKey("answers", "field", "form_items"),
)


def get_form_column(table_name: str) -> str:
    """Return the name of the column that holds the form id in a data table."""
    return "id" if table_name == "forms" else "form"
