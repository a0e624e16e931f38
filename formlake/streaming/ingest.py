"""Structured Streaming jobs that ingest raw response pages."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from formlake.functions.json_text import member_is_string, restore_numbers
from formlake.functions.scores import MIN_PASSIVE_SCORE, RECOMMENDATION_TYPES
from formlake.functions.values import as_number
from formlake.operators import flatten, payloads
from formlake.operators.payload_audits import problems_in
from formlake.operators.quality import flag_unknown_references
from formlake.operators.relational import (
    first_per_key,
    union_all,
    with_column_evaluated_once,
)
from formlake.schemas import Table
from formlake.scratch import Scratch
from formlake.streaming.sinks import KeyedTable, for_each_batch
from formlake.warehouse import loading
from formlake.warehouse.catalog import Warehouse

RESPONSE_STATE = Table(
    "response_state",
    {
        "form": "string",
        "response_id": "string",
        "state": "string",
        "landed": "timestamp_ntz",
        "submitted": "timestamp_ntz",
        "first_seen": "timestamp_ntz",
        "last_seen": "timestamp_ntz",
        "pages": "bigint",
    },
)

DETRACTOR_ALERTS = Table(
    "detractor_alerts",
    {
        "form": "string",
        "response_id": "string",
        "field_id": "string",
        "score": "double",
        "submitted": "timestamp_ntz",
    },
)


def sync_forms(
    warehouse: Warehouse, form_list_pages: DataFrame, form_definitions: DataFrame
) -> None:
    """Load new forms and form items, which must exist before :func:`sync_responses` accepts their responses."""
    with Scratch(warehouse.spark, "sync-forms") as scratch:
        listings = scratch.keep(payloads.parse_form_listings(form_list_pages))
        definitions = scratch.keep(payloads.form_definitions(form_definitions))
        batch = {
            "forms": flatten.forms(listings, definitions),
            "form_items": flatten.form_items(definitions),
        }
        validated = loading.check(warehouse, scratch, scratch.keep_all(batch))
        payload_errors = [
            problems_in(listings, "form_list_pages"),
            problems_in(definitions, "form_definitions"),
        ]
        loading.commit(warehouse, validated, union_all(payload_errors))


def sync_responses(
    warehouse: Warehouse, pages: DataFrame, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Insert the new responses and answers from each micro-batch of pages, and log the batch.

    No cursors are used: rows are deduplicated against the ids already stored.
    """

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        with Scratch(warehouse.spark, "stream-sync") as scratch:
            items = scratch.keep(batch_df)
            batch = loading.stage(
                scratch, _deduplicate_response_items(warehouse, scratch, items)
            )
            existing_ids = scratch.keep_together(
                {
                    name: warehouse.with_ids(name, df).select("id")
                    for name, df in batch.rows.items()
                }
            )
            new_rows = {
                name: df.join(existing_ids[name], "id", "left_anti")
                for name, df in batch.rows.items()
            }
            loading.commit(warehouse, new_rows, problems_in(items, "response_pages"))
        _log_once(warehouse, checkpoint, batch_id, batch)

    return for_each_batch(
        payloads.response_items(pages, payloads.ANSWER_TEXT_SCHEMA),
        load_batch,
        checkpoint,
        every,
    )


def _deduplicate_response_items(
    warehouse: Warehouse, scratch: Scratch, items: DataFrame
) -> dict[str, DataFrame]:
    """Deduplicate responses and answers by id, setting ``reason`` on rows with an unknown form or field.

    A valid duplicate takes precedence over one that would be quarantined, so the result is the same
    whether they arrive in one batch or in separate batches.
    """
    candidates = scratch.keep_together(flatten.candidates(items))
    parents = {"form": warehouse.read("forms"), "field": warehouse.read("form_items")}
    unknown = scratch.keep_together(
        {
            column: loading.unknown_ids(candidates.values(), column, parent)
            for column, parent in parents.items()
        }
    )
    order_by = [F.col("reason").isNotNull(), "preference"]
    return {
        name: first_per_key(
            flag_unknown_references(df, unknown), ["id"], order_by
        ).drop(*flatten.CANDIDATE_COLUMNS)
        for name, df in candidates.items()
    }


def _log_once(
    warehouse: Warehouse, checkpoint: str, batch_id: int, batch: loading.Batch
) -> None:
    """Log a batch idempotently, using an option written before the log row to detect an earlier attempt."""
    option_name = "stream_" + hashlib.sha256(checkpoint.encode()).hexdigest()[:16]
    last_batch_id, _, previous_log_count = (
        warehouse.options().get(option_name) or ""
    ).partition(":")
    log_count = warehouse.read("synclog").count()
    if last_batch_id != str(batch_id) or int(previous_log_count) == log_count:
        warehouse.log_run(
            batch.sizes, batch.newest_landed, {option_name: f"{batch_id}:{log_count}"}
        )


def track_response_state(
    warehouse: Warehouse, pages: DataFrame, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Maintain ``response_state``, which records whether each response is landed or submitted.

    Streaming aggregations don't support distinct counts, so items from duplicate pages are dropped and each
    page is counted only at its first occurrence of a response. Pages are parsed first to avoid shuffling payloads.
    """
    table = KeyedTable(warehouse, RESPONSE_STATE, ["form", "response_id"])

    def flag_first_occurrence(entry: Column, index: Column) -> Column:
        first_index = F.array_position("ids", entry["item"]["response_id"]) - 1
        return entry.withField("first_on_page", first_index == index)

    parsed_pages = payloads.parse_response_pages(pages)
    flagged_pages = (
        with_column_evaluated_once(
            parsed_pages, "ids", F.col("entries.item.response_id")
        )
        .withColumn("entries", F.transform("entries", flag_first_occurrence))
        .drop("ids")
    )
    states = (
        payloads.filter_usable(payloads.explode_page_items(flagged_pages))
        .select(
            "page_id",
            "item_index",
            "first_on_page",
            "fetched_at",
            "form",
            "response_id",
            "landed",
            "submitted",
        )
        .dropDuplicates(["page_id", "item_index"])
        .groupBy("form", "response_id")
        .agg(
            F.min("landed").alias("landed"),
            F.max("submitted").alias("submitted"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
            F.count_if("first_on_page").alias("pages"),
        )
        .withColumn(
            "state", F.when(F.isnull("submitted"), "landed").otherwise("submitted")
        )
    )
    return for_each_batch(states, table.upsert, checkpoint, every, "update")


def extract_low_scores(pages: DataFrame) -> DataFrame:
    """Return the submitted ``number`` answers whose value is a JSON number below the NPS passive range."""
    items = payloads.filter_usable(
        payloads.response_items(pages, payloads.ANSWER_TEXT_SCHEMA)
    )
    elements = items.filter(F.col("submitted").isNotNull()).withColumn(
        "element", F.explode("answers")
    )
    parsed = F.from_json(
        "element", "type string, field struct<id: string>, number string"
    )
    return (
        with_column_evaluated_once(
            elements.select("form", "response_id", "submitted", "element"),
            "given",
            parsed,
        )
        .withColumns(
            {
                "field_id": F.col("given.field.id"),
                "score": as_number(restore_numbers(F.col("given.number"))),
            }
        )
        .filter(
            (F.col("given.type") == "number") & (F.col("score") < MIN_PASSIVE_SCORE)
        )
        .filter(~member_is_string(F.col("element"), F.lit("number")))
        .select(*DETRACTOR_ALERTS.columns)
    )


def raise_detractor_alerts(
    warehouse: Warehouse,
    form_items: DataFrame,
    pages: DataFrame,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append a row to ``detractor_alerts`` the first time each low answer to a 0 to 10 question is seen.

    Alerts are deduplicated against the table itself, so none is raised twice even if the checkpoint
    is lost.
    """
    warehouse.create_table(DETRACTOR_ALERTS)
    alert_keys = ["form", "response_id", "field_id"]
    nps_fields = form_items.filter(
        F.col("type").isin(*RECOMMENDATION_TYPES)
    ).selectExpr("form", "id AS field_id")

    def append_alerts(low_scores: DataFrame, _batch_id: int) -> None:
        detractors = low_scores.join(nps_fields, ["form", "field_id"], "left_semi")
        with Scratch(warehouse.spark, "alerts") as scratch:
            alerts = scratch.keep(
                first_per_key(detractors, alert_keys, ["submitted", "score"])
            )
            warehouse.insert_new(DETRACTOR_ALERTS.name, alerts, alert_keys)

    return for_each_batch(extract_low_scores(pages), append_alerts, checkpoint, every)
