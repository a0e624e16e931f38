"""Views and reports over individual answers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formlake.functions.answer_values import CHOICE_TYPES
from formlake.functions.json_text import members_are_strings, parse_members
from formlake.functions.times import closing_monday
from formlake.functions.values import as_boolean, as_date, as_number
from formlake.operators.ordering import fill_date_gaps, with_row_numbers
from formlake.operators.relational import (
    prepare_skew_join_lookup,
    look_up,
    union_all,
    with_column_evaluated_once,
)
from formlake.schemas import Tables

# The hidden field that passes the respondent's user id to a form.
USER_ID_FIELD = "uid"

WIDE_COLUMNS = (
    "id",
    "response_id",
    "ip_address",
    "landed",
    "submitted",
    "form_id",
    "form_title",
    "sequence",
    "field_id",
    "field_name",
    "field_parent_id",
    "field_parent_name",
    "position",
    "type",
    "field_title",
    "field_description",
    "data_type_hint",
    "answer",
)


def responses_with_form(responses: DataFrame, forms: DataFrame) -> DataFrame:
    """Build the response side of the wide view: responses inner-joined to their form's title."""
    response_details = responses.selectExpr(
        "id AS response_id", "form AS form_id", "ip_address", "landed", "submitted"
    )
    return response_details.join(
        forms.selectExpr("id AS form_id", "title AS form_title"), "form_id"
    )


def _item_labels(form_items: DataFrame) -> DataFrame:
    return form_items.selectExpr(
        "id AS field_id",
        "name AS field_name",
        "parent_id AS field_parent_id",
        "parent_name AS field_parent_name",
        "position",
        "type",
        "title AS field_title",
        "description AS field_description",
    )


def answers_with_item(answers: DataFrame, form_items: DataFrame) -> DataFrame:
    """Build the answer side of the wide view: answers inner-joined to their item's labels."""
    answer_details = answers.selectExpr(
        "id",
        "response AS response_id",
        "sequence",
        "field AS field_id",
        "data_type_hint",
        "answer",
    )
    return answer_details.join(_item_labels(form_items), "field_id")


def items_with_answers(form_items: DataFrame, answers: DataFrame) -> DataFrame:
    """Left-join items to their answers; an unanswered item appears once, with null answer columns.

    Spark can't split a skewed key on the nullable side of an outer join, so matched and
    unmatched items are computed separately.
    """
    answered = answers.selectExpr("field AS field_id").distinct()
    unanswered = _item_labels(form_items).join(answered, "field_id", "left_anti")
    return union_all([unanswered, answers_with_item(answers, form_items)])


def super_answers(tables: Tables) -> DataFrame:
    """Build the denormalised wide view: every answer joined to its response, form and question.

    A response without answers has one row with null answer columns. Skipped questions have no row.
    """
    responses = responses_with_form(tables.responses, tables.forms)
    answers = answers_with_item(tables.answers, tables.form_items)
    return responses.join(answers, "response_id", "left").select(*WIDE_COLUMNS)


def tracked_series(tables: Tables, tracked: DataFrame) -> DataFrame:
    """Return the answers to the ``(form_id, field_name)`` pairs in ``tracked`` as a numeric time series.

    As in the wide view, an answer belongs to the form of its response. Both sides are filtered to
    the tracked forms and fields before the join.
    """
    forms = tables.forms.join(tracked.selectExpr("form_id AS id"), "id", "left_semi")
    items = look_up(
        tables.form_items,
        tracked.selectExpr("field_name AS name").distinct(),
        ["name"],
        "left_semi",
    )
    return (
        answers_with_item(tables.answers, items)
        .join(
            responses_with_form(
                tables.responses, prepare_skew_join_lookup(forms, "id")
            ),
            "response_id",
        )
        .join(tracked, ["form_id", "field_name"], "left_semi")
        .select(
            F.col("id").alias("answer_id"),
            "response_id",
            "form_id",
            "field_name",
            "submitted",
            as_number(F.col("answer")).alias("answer"),
        )
    )


def weekly_counts(series: DataFrame) -> DataFrame:
    """Compute the answer count, response count and mean value per question and week, including empty weeks."""
    question_keys = ["form_id", "field_name"]
    weekly_stats = (
        series.filter(F.col("submitted").isNotNull())
        .groupBy(
            *question_keys,
            closing_monday(F.col("submitted").cast("date")).alias("week_end"),
        )
        .agg(
            F.count("*").alias("answer_count"),
            F.count_distinct("response_id").alias("response_count"),
            F.avg("answer").alias("average"),
        )
    )
    return fill_date_gaps(
        weekly_stats, question_keys, "week_end", 7, ["answer_count", "response_count"]
    )


def hidden_values(answers: DataFrame, form_items: DataFrame) -> DataFrame:
    """Return ``(response, hidden_name, hidden_value)`` for each hidden answer with a non-null name and value."""
    hidden = answers.filter(
        (F.col("data_type_hint") == "hidden") & F.col("answer").isNotNull()
    )
    names = form_items.filter(F.col("name").isNotNull()).selectExpr(
        "id AS field", "name"
    )
    return hidden.join(names, "field").selectExpr(
        "response", "name AS hidden_name", "answer AS hidden_value"
    )


def user_ids(answers: DataFrame, form_items: DataFrame) -> DataFrame:
    """Return ``(response, user_id)`` for each non-empty user id in a response's hidden fields."""
    return (
        hidden_values(answers, form_items)
        .filter((F.col("hidden_name") == USER_ID_FIELD) & (F.col("hidden_value") != ""))
        .selectExpr("response", "hidden_value AS user_id")
    )


def explode_selected_options(
    answers: DataFrame, keys: Sequence[str] = ("form", "field", "response")
) -> DataFrame:
    """Explode choice answers into one row per selected option; an empty selection gives a null ``option_id``.

    ``label`` is null unless the value is a JSON string. Choices stored as flat labels have no option ids and are skipped.
    """
    choices = answers.filter(F.col("data_type_hint").isin(*CHOICE_TYPES))
    return (
        with_column_evaluated_once(choices, "options", parse_members(F.col("answer")))
        .filter(F.col("options").isNotNull())
        .withColumn("is_text", members_are_strings(F.col("answer")))
        .select("*", F.posexplode_outer("options").alias("place", "option_id", "value"))
        .selectExpr(*keys, "option_id", "if(get(is_text, place), value, NULL) AS label")
    )


def choice_distribution(answers: DataFrame) -> DataFrame:
    """Count the responses that selected each option, and their share of those that answered the question."""
    question_keys = ["form", "field"]
    # Also count each selection under a null option, whose total is the question's response count.
    selections = explode_selected_options(answers).withColumn(
        "option_id", F.explode(F.array_distinct(F.array("option_id", F.lit(None))))
    )
    totals = (
        selections.groupBy(*question_keys, "option_id", "response")
        .agg(F.min("label").alias("label"))
        .groupBy(*question_keys, "option_id")
        .agg(F.min("label").alias("label"), F.count("*").alias("picks"))
    )
    option = F.col("option_id")
    response_count = F.max(F.when(option.isNull(), F.col("picks"))).over(
        Window.partitionBy(*question_keys)
    )
    return totals.withColumns(
        {
            "label": F.when(option != "other", F.col("label")),
            "share": F.col("picks") / response_count,
        }
    ).filter(option.isNotNull())


def item_answer_rates(
    form_items: DataFrame, answers: DataFrame, responses: DataFrame
) -> DataFrame:
    """Compute each item's answer rate: the share of its form's submissions that answered it."""
    submitted = responses.filter(F.col("submitted").isNotNull()).selectExpr(
        "id AS response", "form"
    )
    item_form_counts = (
        answers.select("field", "response", F.col("answer").isNotNull().alias("given"))
        .join(submitted, "response", "left")
        .groupBy("field", "response", "form")
        .agg(F.count("*").alias("answers"), F.bool_or("given").alias("given"))
        .groupBy(F.col("field").alias("id"), F.col("form").alias("submitted_to"))
        .agg(F.sum("answers").alias("answers"), F.count_if("given").alias("given"))
    )
    items = form_items.select("id", "form", "position", "name")
    is_same_form = F.col("submitted_to") == F.col("form")
    item_counts = (
        items.join(item_form_counts, "id", "left")
        .groupBy(*items.columns)
        .agg(
            F.sum("answers").alias("answer_count"),
            F.sum(F.when(is_same_form, F.col("given"))).alias("answered"),
        )
    )
    submission_counts = submitted.groupBy("form").agg(F.count("*").alias("submissions"))
    count_columns = ["answer_count", "submissions", "answered"]
    return (
        look_up(item_counts, submission_counts, ["form"], "left")
        .fillna(0, count_columns)
        .select(
            *items.columns,
            *count_columns,
            F.try_divide("answered", "submissions").alias("rate"),
        )
    )


def typed_answers(answers: DataFrame) -> DataFrame:
    """Parse answer text into numbers, booleans and dates; ``misfit`` flags text that fails to parse."""
    type_hint = F.col("data_type_hint")
    text = F.col("answer")
    parsers = {"number": as_number, "boolean": as_boolean, "date": as_date}
    values = {
        f"{data_type}_value": F.when(type_hint == data_type, parse(text))
        for data_type, parse in parsers.items()
    }
    is_unparsed = (
        F.isnull("number_value") & F.isnull("boolean_value") & F.isnull("date_value")
    )
    parse_failed = F.coalesce(
        type_hint.isin(*parsers) & text.isNotNull() & is_unparsed, F.lit(False)
    )
    return answers.withColumns(values).select(
        "id", "data_type_hint", *values, parse_failed.alias("misfit")
    )


def response_records(
    responses: DataFrame, answers: DataFrame, form_items: DataFrame
) -> DataFrame:
    """Return one record per response, with question names and answers as parallel arrays in answer order.

    Record size is bounded by one completed form, regardless of how many responses the form has.
    """
    named_answers = answers.join(
        form_items.selectExpr("id AS field", "name"), "field", "left"
    )
    entry = F.struct(
        "sequence", "id", F.coalesce("name", "field").alias("name"), "answer"
    )
    answer_arrays = named_answers.groupBy("response").agg(
        F.sort_array(F.collect_list(entry)).alias("sheet")
    )
    return responses.join(
        answer_arrays.withColumnRenamed("response", "id"), "id", "left"
    ).select(
        "id",
        "form",
        "landed",
        "submitted",
        F.coalesce("sheet.name", F.array()).alias("field_names"),
        F.coalesce("sheet.answer", F.array()).alias("answer_texts"),
    )


def number_answers_by_landing(answers: DataFrame, responses: DataFrame) -> DataFrame:
    """Assign global row numbers to answers, ordered by their response's landing time with nulls last."""
    joined = answers.select("id", "response", "sequence").join(
        responses.selectExpr("id AS response", "landed"), "response", "left"
    )
    sort_keys = [F.asc_nulls_last("landed"), "response", "sequence", "id"]
    return with_row_numbers(
        joined.select("id", "response", "sequence", "landed"), sort_keys, "place"
    )
