"""Net Promoter Score per question: overall, per answer and per calendar period.

An answer is scored if it is tagged ``number``, its response was submitted, its form is stored and
an item matches both its field and its form. Answers are aggregated before the join to questions,
so the only join of two large tables is on the response id, which is not skewed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formlake.functions import scores
from formlake.functions.labels import form_caption
from formlake.functions.scores import (
    NPS_COUNT_COLUMNS,
    count_buckets,
    net_promoter_score,
    sum_buckets,
)
from formlake.functions.values import as_number
from formlake.operators.ordering import assign_range_partitions, fill_date_gaps
from formlake.operators.relational import explode_rollup_scopes
from formlake.schemas import Tables

QUESTION_KEYS = ["form_id", "field_id"]

CUMULATIVE_COLUMNS = {
    "detractors": "detr_cumulative",
    "passives": "pass_cumulative",
    "promoters": "prom_cumulative",
    "total": "totl_cumulative",
}


def get_questions(tables: Tables) -> DataFrame:
    """Return the items of stored forms, with the labels used in reports."""
    forms = tables.forms.selectExpr("id AS form_id", "title AS form_title", "workspace")
    items = tables.form_items.selectExpr(
        "form AS form_id",
        "id AS field_id",
        "name AS field_name",
        "type",
        "title AS field_title",
    )
    return items.join(forms, "form_id")


def get_submitted_numeric_answers(tables: Tables) -> DataFrame:
    """Return the ``number`` answers of submitted responses; those that match a question are scored.

    ``answered`` is true if the answer text is not null, and ``score`` is its numeric value, if any.
    """
    numeric_answers = tables.answers.filter(F.col("data_type_hint") == "number").select(
        F.col("id").alias("answer_id"),
        F.col("form").alias("form_id"),
        F.col("field").alias("field_id"),
        "response",
        "sequence",
        F.col("answer").isNotNull().alias("answered"),
        as_number(F.col("answer")).alias("score"),
    )
    submissions = tables.responses.filter(F.col("submitted").isNotNull())
    return numeric_answers.join(
        submissions.selectExpr("id AS response", "submitted"), "response"
    )


def get_scored_answers(tables: Tables) -> DataFrame:
    """Return every scored answer with its question and bucket. These rows underlie all NPS metrics."""
    return (
        get_submitted_numeric_answers(tables)
        .join(get_questions(tables), QUESTION_KEYS)
        .select(
            "answer_id", "response", *QUESTION_KEYS, "field_name", "submitted", "score"
        )
        .withColumn("bucket", scores.bucket(F.col("score")))
    )


def filter_to_tracked_fields(tables: Tables, tracked_fields: DataFrame) -> Tables:
    """Filter items and answers to the ``(form_id, field_name)`` pairs in ``tracked_fields``."""
    tracked_keys = tracked_fields.selectExpr("form_id AS form", "field_name AS name")
    items = tables.form_items.join(tracked_keys, ["form", "name"], "left_semi")
    fields = items.selectExpr("form", "id AS field")
    answers = tables.answers.join(fields, ["form", "field"], "left_semi")
    return tables._replace(form_items=items, answers=answers)


def filter_to_question(tables: Tables, form_id: str, field_name: str) -> Tables:
    """Filter the tables to one question, using predicates that are pushed down to the scans."""
    in_form = F.col("form") == form_id
    return tables._replace(
        form_items=tables.form_items.filter(in_form & (F.col("name") == field_name)),
        answers=tables.answers.filter(in_form),
    )


def compute_summary(tables: Tables) -> DataFrame:
    """Compute NPS, bucket counts, mean and population standard deviation per form and question name.

    Items of one form that share a name are pooled, using the labels of the item with the lowest id.
    """
    item_stats = (
        get_submitted_numeric_answers(tables)
        .groupBy(*QUESTION_KEYS)
        .agg(
            *count_buckets(),
            F.min("submitted").alias("first"),
            F.max("submitted").alias("last"),
            F.count("score").alias("numbers"),
            F.sum("score").alias("sum"),
            F.var_pop("score").alias("variance"),
        )
        .join(get_questions(tables), QUESTION_KEYS)
    )
    name_window = Window.partitionBy("form_id", "field_name")
    pooled_mean = F.try_divide(
        F.sum("sum").over(name_window), F.sum("numbers").over(name_window)
    )
    mean_squared_deviation = (
        F.col("variance") + (F.try_divide("sum", "numbers") - pooled_mean) ** 2
    )
    pooled_stats = (
        item_stats.withColumn("squares", F.col("numbers") * mean_squared_deviation)
        .groupBy("form_id", "field_name")
        .agg(
            *sum_buckets(),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.min_by(F.struct("type", "form_title", "field_title"), "field_id").alias(
                "labels"
            ),
            F.try_divide(F.sum("sum"), F.sum("numbers")).alias("average"),
            F.sqrt(F.try_divide(F.sum("squares"), F.sum("numbers"))).alias(
                "std_deviation"
            ),
        )
    )
    return pooled_stats.select(
        "form_id",
        "field_name",
        "first",
        "last",
        "labels.*",
        net_promoter_score().alias("nps"),
        *NPS_COUNT_COLUMNS,
        "average",
        "std_deviation",
    )


def compute_daily(tables: Tables, extra_columns: Sequence[str] = ()) -> DataFrame:
    """For each scored answer, compute the daily and cumulative NPS of its question.

    Answers are ordered by submission time, response id and answer id. A single window per question
    would put a popular question in one task. Instead, answers are split into range partitions of
    similar size (``stretch``) and materialized immediately. Running counts are computed within each
    range, and only the range totals are accumulated across the question. ``extra_columns`` lists
    additional columns of :func:`get_submitted_numeric_answers` to include in the result.
    """
    sort_columns = ["submitted", "response", "answer_id"]
    question_ids = get_questions(tables).selectExpr(
        "form_id AS form", "field_id AS field"
    )
    matched_answers = tables.answers.join(question_ids, ["form", "field"], "left_semi")
    answers = get_submitted_numeric_answers(
        tables._replace(answers=matched_answers)
    ).drop("sequence")
    answers = assign_range_partitions(
        answers, [*QUESTION_KEYS, *sort_columns], "stretch"
    )
    answers = answers.withColumn("day", F.col("submitted").cast("date"))
    range_keys = [*QUESTION_KEYS, "day", "stretch"]

    running_window = (
        Window.partitionBy(*range_keys)
        .orderBy(*sort_columns)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_counts = answers.withColumns(
        {
            f"{name}_so_far": count.over(running_window)
            for name, count in scores.nps_count_exprs().items()
        }
    )

    preceding_window = (
        Window.partitionBy(*QUESTION_KEYS)
        .orderBy("day", "stretch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    day_window = Window.partitionBy(*QUESTION_KEYS, "day")
    range_totals = (
        answers.groupBy(*range_keys)
        .agg(*count_buckets())
        .select(
            *range_keys,
            *(
                F.sum(name).over(preceding_window).alias(f"{name}_earlier")
                for name in NPS_COUNT_COLUMNS
            ),
            *(F.sum(name).over(day_window).alias(name) for name in NPS_COUNT_COLUMNS),
        )
        .join(get_questions(tables), QUESTION_KEYS)
    )

    cumulative_counts = running_counts.join(range_totals, range_keys).withColumns(
        {
            cumulative_name: F.coalesce(f"{name}_earlier", F.lit(0))
            + F.col(f"{name}_so_far")
            for name, cumulative_name in CUMULATIVE_COLUMNS.items()
        }
    )
    cumulative_nps = net_promoter_score(
        "prom_cumulative", "detr_cumulative", "totl_cumulative"
    )
    return cumulative_counts.select(
        "answer_id",
        "form_id",
        "field_name",
        F.col("submitted").alias("date"),
        "type",
        "form_title",
        "field_title",
        net_promoter_score().alias("nps_ofdate"),
        *NPS_COUNT_COLUMNS,
        cumulative_nps.alias("nps_cumulative"),
        *CUMULATIVE_COLUMNS.values(),
        *extra_columns,
    )


def compute_evolution(tables: Tables) -> DataFrame:
    """Compute each question's chart series: cumulative answer count and cumulative NPS in percent."""
    return compute_daily(tables).select(
        "answer_id",
        "form_id",
        "field_name",
        "date",
        "totl_cumulative",
        (100 * F.col("nps_cumulative")).alias("nps_cumulative_percent"),
        form_caption(F.col("form_id"), F.col("form_title")).alias("caption"),
    )


def compute_calendar(tables: Tables, trailing_days: int = 28) -> DataFrame:
    """Compute daily, trailing and cumulative NPS for each day from a question's first answer to its last."""
    daily_counts = (
        get_submitted_numeric_answers(tables)
        .groupBy(*QUESTION_KEYS, F.col("submitted").cast("date").alias("date"))
        .agg(*count_buckets())
        .join(get_questions(tables), QUESTION_KEYS, "left_semi")
    )
    date_window = Window.partitionBy(*QUESTION_KEYS).orderBy("date")
    frames = {
        f"_{trailing_days}d": date_window.rowsBetween(
            1 - trailing_days, Window.currentRow
        ),
        "_cumulative": date_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        ),
    }
    measures = [F.col("total"), net_promoter_score().alias("nps")]
    for suffix, frame in frames.items():
        total = F.sum("total").over(frame)
        net_promoters = F.sum(F.col("promoters") - F.col("detractors")).over(frame)
        measures += [
            total.alias(f"total{suffix}"),
            F.try_divide(net_promoters, total).alias(f"nps{suffix}"),
        ]
    return fill_date_gaps(
        daily_counts, QUESTION_KEYS, "date", 1, NPS_COUNT_COLUMNS
    ).select(*QUESTION_KEYS, "date", *measures)


def compute_monthly_rollup(tables: Tables) -> DataFrame:
    """Compute monthly NPS of the 0 to 10 questions, rolled up to form, workspace and account level."""
    month = F.trunc(F.col("submitted").cast("date"), "month").alias("month")
    monthly_counts = (
        get_submitted_numeric_answers(tables)
        .groupBy(*QUESTION_KEYS, month)
        .agg(*count_buckets())
        .join(
            get_questions(tables).filter(
                F.col("type").isin(*scores.RECOMMENDATION_TYPES)
            ),
            QUESTION_KEYS,
        )
    )
    return (
        explode_rollup_scopes(monthly_counts, "form_id")
        .groupBy("scope", "scope_id", "month")
        .agg(*sum_buckets())
        .withColumn("nps", net_promoter_score())
    )
