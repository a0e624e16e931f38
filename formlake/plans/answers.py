"""Views, reports and exports of the answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from formlake.operators import answers, characters, ordering, sketches
from formlake.scratch import Scratch
from formlake.sources.folder import TableFolder


def _read_answers(spark: SparkSession, folder: str) -> DataFrame:
    return TableFolder(spark, folder).read("answers")


def _read_tracked_series(spark: SparkSession, folder: str) -> DataFrame:
    source = TableFolder(spark, folder)
    return answers.tracked_series(source.tables(), source.read("tracked_fields"))


def super_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Return a denormalized view of every answer with its response, form and question."""
    return answers.super_answers(TableFolder(spark, folder).tables())


def items_with_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Join every question to its answers, keeping unanswered questions."""
    source = TableFolder(spark, folder)
    return answers.items_with_answers(source.read("form_items"), source.read("answers"))


def tracked_answer_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return the answers to tracked questions as a numeric series by submission time."""
    return _read_tracked_series(spark, folder).drop("response_id")


def weekly_answer_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the weekly answer count, response count and mean answer for each tracked question."""
    return answers.weekly_counts(_read_tracked_series(spark, folder))


def item_answer_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each question's answer rate to show which questions respondents skip."""
    tables = TableFolder(spark, folder).tables()
    return answers.item_answer_rates(
        tables.form_items, tables.answers, tables.responses
    )


def choice_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Count how often each option of each choice question is selected."""
    return answers.choice_distribution(_read_answers(spark, folder))


def typed_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Parse text answers as numbers, booleans and dates, flagging those that don't match their type hint."""
    return answers.typed_answers(_read_answers(spark, folder))


def response_records(
    spark: SparkSession, folder: str, output_path: str | None = None
) -> DataFrame:
    """Export one record per response, containing all its answers, and read the export back.

    ``output_path`` is a folder that must not exist yet; if omitted, the export goes to scratch space.
    """
    tables = TableFolder(spark, folder).tables()
    output_path = output_path or f"{Scratch(spark, 'export').path}/response_records"
    records = answers.response_records(
        tables.responses, tables.answers, tables.form_items
    )
    records.write.parquet(output_path)
    return spark.read.schema(records.schema).parquet(output_path)


def answers_by_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each answer a row number, ordered by the landing time of its response."""
    source = TableFolder(spark, folder)
    return answers.number_answers_by_landing(
        source.read("answers"), source.read("responses")
    )


def browse_answers(
    spark: SparkSession,
    folder: str,
    first: int = 50,
    start: int = 26185,
    stop: int = 26189,
) -> DataFrame:
    """Return the ``first`` answers by id, plus those from index ``start`` (inclusive) to ``stop`` (exclusive)."""
    return ordering.slice_rows(
        _read_answers(spark, folder),
        "id",
        [range(first), range(start, stop)],
        "row_index",
    )


def clean_answer_text(
    spark: SparkSession, folder: str, chars_to_remove: str = characters.ZERO_WIDTH_SPACE
) -> DataFrame:
    """Remove ``chars_to_remove`` from all answers and count the characters removed from each."""
    return characters.remove_characters(_read_answers(spark, folder), chars_to_remove)


def codepoint_audit(spark: SparkSession, folder: str) -> DataFrame:
    """List every code point used in answers, to find those that break downstream loads."""
    return characters.codepoint_audit(_read_answers(spark, folder))


def approx_frequent_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the most frequent values per answer type, such as stock phrases, placeholders and dominant sources."""
    return sketches.estimate_frequent_answers(_read_answers(spark, folder))
