"""Apply deletion requests to the archived response pages, so that a replay cannot restore an erased response.

Deletions are planned using only ids and array indices. Payloads are written only after cleaning, so the job never
persists erased content. Items are removed from the raw JSON text, preserving the remaining content verbatim.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formlake.functions.json_text import is_value, parse_object
from formlake.operators.relational import with_column_evaluated_once
from formlake.scratch import Scratch
from formlake.shipping import ship_library

_WHITESPACE = re.compile(r"[ \t\r\n]*")
_SEPARATOR = re.compile(r"[ \t\r\n]*[,:]?[ \t\r\n]*")
_DECODER = json.JSONDecoder(parse_int=str, parse_float=str)


class IncompleteErasureError(RuntimeError):
    """Raised when the cleaned pages still contain data that should have been erased."""


def write_cleaned_archive(
    pages: DataFrame, key_changes: DataFrame, path: str
) -> DataFrame:
    """Write deduplicated ``pages`` to the new directory ``path``, removing items matched by ``delete`` requests.

    An item is erased if its response or its page's form is deleted. Malformed JSON payloads can't be cleaned and are
    set to null. Returns the archive read back from ``path``, with each page's ``action`` (``blanked``, ``rewritten`` or
    ``unchanged``), ``erased`` item count and ``kept_ids``. Raises :class:`IncompleteErasureError` if a rerun would
    still change a page. Deleting the old archive is its owner's responsibility.
    """
    spark = pages.sparkSession
    ship_library(spark)
    changes = Scratch(spark, "erasure").keep(find_page_changes(pages, key_changes))
    needs_rewrite = F.col("action") == "rewritten"
    redacted_payload = F.arrow_udf(_cut_out, "string")(
        F.when(needs_rewrite, F.col("payload")), "places"
    )
    payload = F.when(F.isnull("action"), F.col("payload")).otherwise(redacted_payload)
    cleaned = (
        pages.join(changes, "page_id", "left")
        .withColumn("payload", payload)
        .select(*pages.columns)
    )
    cleaned.dropDuplicates(["page_id"]).write.parquet(path)

    archive = spark.read.schema(pages.schema).parquet(path)
    failed_pages = find_page_changes(archive, key_changes).select("page_id").take(5)
    if failed_pages:
        raise IncompleteErasureError(
            f"Pages in {path} are not clean, for example {failed_pages}"
        )
    return archive.join(changes, "page_id", "left").select(
        *archive.columns,
        F.coalesce("action", F.lit("unchanged")).alias("action"),
        F.coalesce(F.array_size("places"), F.lit(0)).cast("bigint").alias("erased"),
        F.coalesce(
            F.array_compact(_parse_response_ids()["items"]["response_id"]), F.array()
        ).alias("kept_ids"),
    )


def find_page_changes(pages: DataFrame, key_changes: DataFrame) -> DataFrame:
    """Return ``(page_id, action, places)`` for each affected page; ``places`` holds the indices of items to erase."""

    def with_delete_flag(df: DataFrame, entity: str, join_key: str) -> DataFrame:
        requests = key_changes.filter(
            (F.col("operation") == "delete") & (F.col("entity") == entity)
        )
        delete_flags = requests.selectExpr(
            f"old_id AS {join_key}", f"true AS {entity}_goes"
        ).distinct()
        return df.join(delete_flags, join_key, "left")

    payload = F.col("payload")
    is_malformed = payload.isNotNull() & F.isnull("outline") & ~is_value(payload)
    parsed = with_column_evaluated_once(
        pages, "outline", _parse_response_ids()
    ).withColumn("is_broken", is_malformed)
    exploded_ids = F.posexplode_outer("outline.items.response_id").alias(
        "place", "response_id"
    )
    items = parsed.select("page_id", "form", "is_broken", exploded_ids)
    is_erased = F.col("place").isNotNull() & F.coalesce("form_goes", "response_goes")
    return (
        with_delete_flag(
            with_delete_flag(items, "form", "form"), "response", "response_id"
        )
        .filter(F.col("is_broken") | is_erased)
        .groupBy(
            "page_id",
            F.when(F.col("is_broken"), "blanked")
            .otherwise("rewritten")
            .alias("action"),
        )
        .agg(F.collect_set("place").alias("places"))
    )


def _parse_response_ids() -> Column:
    return parse_object(F.col("payload"), "items: array<struct<response_id: string>>")


def _cut_out(payloads: pa.Array, places: pa.Array) -> pa.Array:
    pages = zip(payloads.to_pylist(), places.to_pylist())
    return pa.array(
        [
            payload and _remove_items(payload, set(indices))
            for payload, indices in pages
        ],
        payloads.type,
    )


def _remove_items(payload: str, indices: set[int]) -> str:
    spans = _iter_json_spans(payload, payload.index("{"))
    start, end = next(
        value
        for key, value in zip(spans, spans)
        if json.loads(payload[slice(*key)]) == "items"
    )
    retained = (
        payload[slice(*span)]
        for i, span in enumerate(_iter_json_spans(payload, start))
        if i not in indices
    )
    return f"{payload[:start]}[{','.join(retained)}]{payload[end:]}"


def _iter_json_spans(text: str, offset: int) -> Iterator[tuple[int, int]]:
    """Yield the span of each element, or each key and value, of the valid JSON array or object at ``offset``."""
    start = _WHITESPACE.match(text, offset + 1).end()
    while text[start] not in "]}":
        _, end = _DECODER.raw_decode(text, start)
        yield start, end
        start = _SEPARATOR.match(text, end).end()
