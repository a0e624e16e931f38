"""Audits of the raw replies: malformed payloads, missing data and schema drift."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formlake.functions.times import wall_clock_time
from formlake.operators import payloads
from formlake.operators.graphs import walk_chains
from formlake.operators.payloads import WHOLE_REPLY_INDEX, ParsedReplies, parse_reply
from formlake.operators.relational import (
    first_per_key,
    matching_condition_names,
    union_all,
)
from formlake.schemas import Replies
from formlake.scratch import Scratch


def problems_in(parsed: DataFrame, source: str) -> DataFrame:
    """Return the parsed rows that have a ``problem``, in the quarantine table's format."""
    is_definition = source == "form_definitions"
    return parsed.filter(F.col("problem").isNotNull()).select(
        F.lit(source).alias("source"),
        F.col("fetch_id" if is_definition else "page_id")
        .cast("string")
        .alias("source_id"),
        (F.lit(WHOLE_REPLY_INDEX) if is_definition else F.col("item_index")).alias(
            "item_index"
        ),
        F.col("problem").alias("reason"),
        "raw",
    )


def find_unusable_records(parsed: ParsedReplies) -> DataFrame:
    """Return all records that flattening skips: unreadable replies and items without an id."""
    return union_all(map(problems_in, parsed, Replies._fields))


def _response_error_conditions(item: Column) -> dict[str, Column]:
    def is_incomplete(answer: Column) -> Column:
        return answer["type"].isNull() | answer["field"]["id"].isNull()

    submitted = item["submitted_at"]
    return {
        "no_id": item["response_id"].isNull(),
        "bad_landed": wall_clock_time(item["landed_at"]).isNull(),
        "bad_submitted": submitted.isNotNull() & wall_clock_time(submitted).isNull(),
        "no_metadata": item["metadata"].isNull(),
        "bad_answer": F.exists(item["answers"], is_incomplete),
    }


def find_payload_errors(replies: Replies) -> DataFrame:
    """Return the findings of :func:`find_unusable_records`, plus errors in responses that are still loaded."""
    pages = payloads.parse_response_pages(
        replies.response_pages,
        keep_text_of=lambda item: reduce(
            or_, _response_error_conditions(item).values()
        ),
    )
    item = F.struct("response_id", "landed_at", "submitted_at", "metadata", "answers")
    is_whole_reply = F.col("item_index") == WHOLE_REPLY_INDEX
    reasons = F.when(is_whole_reply, F.array("problem")).otherwise(
        matching_condition_names(_response_error_conditions(item))
    )
    return find_unusable_records(
        ParsedReplies(
            payloads.parse_form_listings(replies.form_list_pages),
            payloads.form_definitions(replies.form_definitions),
            payloads.explode_page_items(pages).withColumn(
                "problem", F.explode(reasons)
            ),
        )
    )


def check_page_completeness(response_pages: DataFrame) -> DataFrame:
    """Check whether each paginated request returned as many responses as the service reported."""
    request_keys = ["request_id", "form", "completed"]
    pages = (
        parse_reply(
            response_pages,
            "total_items: bigint, items: array<struct<response_id: string>>",
        )
        .select(
            "page_id",
            *request_keys,
            "reply.total_items",
            F.col("reply.items.response_id").alias("ids"),
        )
        .distinct()
        .withColumn("good", F.col("ids").isNotNull())
    )
    items = pages.select(
        *request_keys,
        "good",
        "total_items",
        F.posexplode_outer("ids").alias("place", "id"),
    )
    is_valid = F.col("good")
    is_first_in_page = F.coalesce("place", F.lit(0)) == 0
    return (
        items.groupBy(*request_keys)
        .agg(
            F.count_if(is_valid & is_first_in_page).alias("good_pages"),
            F.count_if(~is_valid).alias("failed_pages"),
            F.max(F.when(is_valid, F.col("total_items"))).alias("announced"),
            F.count("place").alias("delivered"),
            F.count_distinct("id").alias("distinct_responses"),
        )
        .withColumn(
            "complete", F.expr("coalesce(distinct_responses >= announced, false)")
        )
    )


def follow_page_chains(response_pages: DataFrame) -> DataFrame:
    """Return the pages reachable by passing each page's last token as the next ``before`` cursor.

    If a call has several readable replies, the first is used. A chain stops at an empty page, a
    missing page or a cycle.
    """
    items = F.col("reply.items")
    valid_pages = parse_reply(
        response_pages, "items: array<struct<token: string>>"
    ).filter(items.isNotNull())
    page_cursors = valid_pages.select(
        "request_id",
        "before_token",
        "page_id",
        F.size(items).cast("bigint").alias("item_count"),
        F.try_element_at(items, F.lit(-1))["token"].alias("last_token"),
    )
    with Scratch(response_pages.sparkSession, "page-chains") as scratch:
        pages = scratch.keep(
            first_per_key(page_cursors, ["request_id", "before_token"], ["page_id"])
        )
        next_pages = pages.selectExpr(
            "request_id", "before_token AS last_token", "page_id AS next"
        )
        linked_pages = pages.join(
            next_pages, ["request_id", "last_token"], "left"
        ).selectExpr(
            "request_id AS chain",
            "page_id AS node",
            "next",
            "item_count AS weight",
            "before_token IS NULL AS starts",
        )
        reachable_pages = walk_chains(linked_pages)
    return reachable_pages.selectExpr(
        "chain AS request_id",
        "CAST(step AS int) AS step",
        "node AS page_id",
        "weight AS item_count",
        "weight_before + weight AS items_so_far",
    )


def key_drift(response_pages: DataFrame) -> DataFrame:
    """Count the items in which each JSON key is populated, null or missing, per day and request type.

    Every key is reported for every day, so added and removed keys are easy to spot. The array of
    days that is exploded for each key has at most two entries per calendar day.
    """
    items = F.col("reply.items")
    group_columns = ["fetch_date", "completed"]

    def count_items(key: Column) -> Column:
        # The null key is a sentinel that matches every item, giving the page's total item count.
        items_with_key = F.filter(
            "objects",
            lambda item: key.isNull() | F.array_contains(F.map_keys(item), key),
        )
        items_with_value = F.filter(
            "objects", lambda item: F.try_element_at(item, key).isNotNull()
        )
        return F.struct(
            key.alias("key_name"),
            F.size(items_with_key).alias("having"),
            F.size(items_with_value).alias("filled"),
        )

    keys = F.array_distinct(F.flatten(F.transform("objects", F.map_keys)))
    page_counts = (
        parse_reply(response_pages, "items: array<map<string,string>>")
        .withColumns(
            {
                "objects": F.array_compact(items),
                "fetch_date": F.col("fetched_at").cast("date"),
            }
        )
        .select(
            "page_id",
            *group_columns,
            F.inline(F.transform(F.array_append(keys, F.lit(None)), count_items)),
        )
        .filter(F.col("having") > 0)
        .distinct()
    )
    counts = Scratch(response_pages.sparkSession, "key-drift").keep(
        page_counts.groupBy(*group_columns, "key_name").agg(
            F.sum("having").alias("having"), F.sum("filled").alias("filled")
        )
    )
    totals = counts.filter(F.col("key_name").isNull())
    daily_totals = totals.agg(
        F.collect_list(F.struct(*group_columns, F.col("having").alias("items")))
    ).scalar()
    keys_with_days = (
        counts.select("key_name").dropna().distinct().withColumn("days", daily_totals)
    )
    return (
        keys_with_days.select("key_name", F.inline("days"))
        .join(counts, [*group_columns, "key_name"], "left")
        .fillna(0, ["having", "filled"])
        .selectExpr(
            *group_columns,
            "key_name",
            "filled AS with_value",
            "having - filled AS with_null",
            "items - having AS absent",
        )
    )
