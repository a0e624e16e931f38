"""Jobs that flatten and audit the recorded API payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from formlake.operators import flatten, payload_audits, payloads
from formlake.sources.folder import TableFolder
from formlake.warehouse.catalog import Warehouse


def _read_response_pages(spark: SparkSession, folder: str) -> DataFrame:
    return TableFolder(spark, folder).read("response_pages")


def extract_forms(spark: SparkSession, folder: str) -> DataFrame:
    """Extract one row per listed form, with the workspace from its definition."""
    source = TableFolder(spark, folder)
    return flatten.forms(
        payloads.parse_form_listings(source.read("form_list_pages")),
        payloads.form_definitions(source.read("form_definitions")),
    )


def extract_form_items(spark: SparkSession, folder: str) -> DataFrame:
    """Extract and number the hidden fields, questions and group members of each form's current definition."""
    return flatten.form_items(
        payloads.form_definitions(TableFolder(spark, folder).read("form_definitions"))
    )


def response_copies(spark: SparkSession, folder: str) -> DataFrame:
    """List every fetched copy of each response with its page and timestamps, to trace a stored row's lineage."""
    copies = payloads.filter_usable(
        payloads.response_items(_read_response_pages(spark, folder))
    )
    lineage_columns = ["page_id", "item_index", "fetched_at", "completed"]
    return copies.select(
        *lineage_columns, "form", "response_id", "landed", "submitted"
    ).distinct()


def extract_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Extract one row per response, with its timestamps, metadata and submission state."""
    return flatten.responses(
        payloads.response_items(_read_response_pages(spark, folder))
    )


def extract_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Extract one row per hidden value and answered question, with its key, sequence number and text."""
    return flatten.answers(
        payloads.response_items(
            _read_response_pages(spark, folder), payloads.ANSWER_TEXT_SCHEMA
        )
    )


def encode_choice_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every single- and multiple-choice answer as both compact JSON and flat labels."""
    return flatten.extract_choice_encodings(
        payloads.response_items(
            _read_response_pages(spark, folder), payloads.ANSWER_TEXT_SCHEMA
        )
    )


def follow_page_chains(spark: SparkSession, folder: str) -> DataFrame:
    """List the pages of each request in pagination order."""
    return payload_audits.follow_page_chains(_read_response_pages(spark, folder))


def page_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each paginated request returned as many responses as the API reported."""
    return payload_audits.check_page_completeness(_read_response_pages(spark, folder))


def payload_key_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Report which payload keys were populated, missing or null each day, to detect schema drift."""
    return payload_audits.key_drift(_read_response_pages(spark, folder))


def quarantine_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine invalid payloads and items with their raw text, and list each entry with its reason."""
    warehouse = Warehouse.trial(spark)
    warehouse.quarantine(
        payload_audits.find_payload_errors(TableFolder(spark, folder).replies())
    )
    return warehouse.read("quarantine").selectExpr(
        "source", "CAST(source_id AS bigint) AS source_id", "item_index", "reason"
    )
