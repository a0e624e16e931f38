"""Migrate legacy choice answers (``|``-delimited labels) to the current JSON mapping of option id to label.

Legacy option ids were not recorded, so they are inferred from the JSON answers to the same field. Labels may contain
``|`` themselves, so every segmentation of a text into known labels is considered. Segmentations are counted by dynamic
programming rather than enumerated, and an answer is converted only if there is exactly one.

Texts are deduplicated before they are resolved and are matched to labels with a join, so neither a frequent answer nor
a field with millions of labels causes task skew. Each row holds only the label spans of its own text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formlake.functions.answer_values import CHOICE_TYPES, choices_as_json
from formlake.functions.json_text import is_object, let
from formlake.functions.keys import fingerprint
from formlake.operators.answers import explode_selected_options
from formlake.operators.relational import look_up, with_column_evaluated_once
from formlake.scratch import Scratch

# Migration outcomes: a legacy answer has one segmentation, none, several, or one that selects an option twice.
OUTCOMES = CONVERTED, UNKNOWN_LABEL, AMBIGUOUS, REPEATED_OPTION = (
    "converted",
    "unknown_label",
    "ambiguous",
    "repeated_option",
)

_TEXT_KEY_COLUMNS = ["field", "data_type_hint", "answer"]
_LABEL_SPANS_SCHEMA = (
    "array<struct<start int, stop int, option_id string, label string>>"
)


def resolve_legacy_choices(answers: DataFrame) -> DataFrame:
    """Return each choice answer that isn't a JSON object, with its ``old_answer`` and ``outcome`` (:data:`OUTCOMES`).

    ``answer`` holds the new JSON for converted rows, and all other columns are unchanged. Text matching is exact. The
    result is materialised, so it stays the same when it is loaded back into its source table.
    """
    spark = answers.sparkSession
    choices = answers.filter(
        F.col("data_type_hint").isin(*CHOICE_TYPES) & F.col("answer").isNotNull()
    )
    with Scratch(spark, "choices") as scratch:
        texts = scratch.keep(
            choices.select(*_TEXT_KEY_COLUMNS)
            .distinct()
            .withColumn("is_old", ~is_object(F.col("answer")))
        )
        labels = scratch.keep(known_labels(texts.filter("NOT is_old")))
        parse_results = scratch.keep(
            _parse_as_labels(texts.filter("is_old").drop("is_old"), labels)
        )
        column_updates = {
            "old_answer": F.col("answer"),
            "answer": F.coalesce("encoded", "answer"),
        }
        resolved = choices.join(parse_results, _TEXT_KEY_COLUMNS).withColumns(
            column_updates
        )
        return Scratch(spark, "old-choices").keep(
            resolved.select(*answers.columns, "old_answer", "outcome")
        )


def known_labels(answers: DataFrame) -> DataFrame:
    """Return ``(field, label, option_id)`` for labels that map to exactly one id in a field's JSON answers.

    Free text entered under ``other`` is excluded.
    """
    selections = explode_selected_options(answers, ["field"]).filter(
        "label IS NOT NULL AND option_id != 'other'"
    )
    id_ranges = selections.groupBy("field", "label").agg(
        F.min("option_id").alias("option_id"), F.max("option_id").alias("last")
    )
    return id_ranges.filter("option_id = last").drop("last")


def _parts(column: str) -> Column:
    return F.split(column, r"\|")


def _parse_as_labels(texts: DataFrame, labels: DataFrame) -> DataFrame:
    """Add an ``outcome`` to the distinct ``texts``, and the ``encoded`` JSON for those that can be converted."""
    # Key spans by a digest of their text to avoid copying a long text into every span.
    texts = texts.withColumn("digest", fingerprint(*_TEXT_KEY_COLUMNS))
    spans = (
        _find_label_spans(texts, labels)
        .groupBy("digest")
        .agg(F.sort_array(F.collect_list("piece")).alias("pieces"))
    )
    segmentation = _find_unique_segmentation(
        F.coalesce("pieces", F.array().cast(_LABEL_SPANS_SCHEMA)),
        F.size(_parts("answer")),
    )
    path_count = F.col("reading.ways")
    ids = F.col("reading.path.option_id")
    outcome = (
        F.when(path_count == 0, UNKNOWN_LABEL)
        .when(path_count > 1, AMBIGUOUS)
        .when(F.size(F.array_distinct(ids)) < F.size(ids), REPEATED_OPTION)
        .otherwise(CONVERTED)
    )
    null_other = F.lit(None).cast("string").alias("other")
    encoded = choices_as_json(
        F.struct(
            ids.alias("ids"), F.col("reading.path.label").alias("labels"), null_other
        )
    )
    parsed = with_column_evaluated_once(
        texts.join(spans, "digest", "left"), "reading", segmentation
    ).withColumn("outcome", outcome)
    return parsed.select(
        *_TEXT_KEY_COLUMNS,
        "outcome",
        F.when(F.col("outcome") == CONVERTED, encoded).alias("encoded"),
    )


def _find_label_spans(texts: DataFrame, labels: DataFrame) -> DataFrame:
    """Find each span ``[start, stop)`` of a text's ``|``-delimited parts that matches a label of its field.

    Only spans with as many parts as one of the field's labels are tried; for a single choice, only the whole text.
    """
    widths = labels.groupBy("field").agg(
        F.collect_set(F.size(_parts("label"))).alias("widths")
    )
    start = F.col("start")
    width = F.col("width")
    num_parts = F.size("parts")
    candidate_spans = (
        look_up(texts, widths, ["field"])
        .withColumn("parts", _parts("answer"))
        .withColumn("width", F.explode("widths"))
        .filter(
            (width == num_parts)
            | ((width < num_parts) & (F.col("data_type_hint") == "choices"))
        )
        .withColumn("start", F.explode(F.sequence(F.lit(0), num_parts - width)))
        .withColumns(
            {
                "stop": start + width,
                "label": F.array_join(F.slice("parts", start + 1, width), "|"),
            }
        )
    )
    span = F.struct("start", "stop", "option_id", "label").alias("piece")
    return candidate_spans.join(labels, ["field", "label"]).select("digest", span)


def _find_unique_segmentation(spans: Column, num_parts: Column) -> Column:
    """Count the segmentations (``ways``) of ``num_parts`` parts into ``spans``, and return the ``path`` if unique.

    ``spans`` must be sorted by start. The accumulator holds the partial segmentations that reach the current start or
    beyond. A span extends all those that stop where it starts. Any count above one is ambiguous, so counts are capped
    at two to prevent overflow.
    """

    def make_state(stop: Column, path_count: Column, path: Column) -> Column:
        return F.struct(
            stop.alias("stop"), path_count.alias("ways"), path.alias("path")
        )

    def get_state_at(states: Column, position: Column) -> Column:
        def merge_states(matching: Column) -> Column:
            path_count = F.least(
                F.aggregate(matching["ways"], F.lit(0), lambda acc, x: acc + x),
                F.lit(2),
            )
            return make_state(
                position,
                path_count,
                F.when(path_count == 1, F.get(matching, 0)["path"]),
            )

        return let(
            F.filter(states, lambda state: state["stop"] == position), merge_states
        )

    def extend_states(states: Column, span: Column) -> Column:
        def append_span(prefix: Column) -> Column:
            return make_state(
                span["stop"], prefix["ways"], F.concat(prefix["path"], F.array(span))
            )

        extended = F.concat(
            states, F.array(let(get_state_at(states, span["start"]), append_span))
        )
        return F.filter(
            extended,
            lambda state: (state["stop"] >= span["start"]) & (state["ways"] > 0),
        )

    initial_states = F.array(
        make_state(F.lit(0), F.lit(1), F.array().cast(_LABEL_SPANS_SCHEMA))
    )
    return F.aggregate(
        spans,
        initial_states,
        extend_states,
        lambda states: get_state_at(states, num_parts),
    )
