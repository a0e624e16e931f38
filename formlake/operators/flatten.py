"""Flatten parsed API replies into the four data tables.

The source data contains duplicates: forms are listed daily, definitions change and a response can
appear in several polls. Each table is deduplicated by id using a fixed priority order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formlake.functions.answer_values import (
    CHOICE_TYPES,
    ChoiceEncoding,
    choices_as_json,
    choices_as_labels,
    format_plain_value,
    parse_selection,
)
from formlake.functions.json_text import let, restore_numbers
from formlake.functions.keys import (
    KeyScheme,
    answer_hash_input,
    hidden_item_hash_input,
    long_key,
)
from formlake.functions.times import EPOCH, time_literal
from formlake.operators import payloads
from formlake.operators.payloads import ParsedReplies, filter_usable
from formlake.operators.relational import first_per_key, last_per_key
from formlake.schemas import ANSWERS, FORM_ITEMS, FORMS, RESPONSES, Replies, Tables

# Source record metadata retained on candidate rows, so that they can still be filtered by date or cursor.
_PROVENANCE_COLUMNS = ("fetched_at", "completed", "cursor_time")
CANDIDATE_COLUMNS = ("preference", *_PROVENANCE_COLUMNS)


def flatten(parsed: ParsedReplies, latest: bool = False) -> Tables:
    """Build all four tables from parsed replies. If ``latest`` is set, prefer each response's latest record."""
    return Tables(
        forms(parsed.listings, parsed.definitions),
        form_items(parsed.definitions),
        responses(parsed.response_items, latest),
        answers(parsed.response_items, latest=latest),
    )


def extract(
    replies: Replies,
    key_fn: KeyScheme = long_key,
    encode_choices: ChoiceEncoding = choices_as_json,
) -> Tables:
    """Build all four tables from raw ``replies``, parsing only the fields that each table needs."""
    definitions = payloads.form_definitions(replies.form_definitions)
    return Tables(
        forms(payloads.parse_form_listings(replies.form_list_pages), definitions),
        form_items(definitions, key_fn),
        responses(payloads.response_items(replies.response_pages)),
        answers(
            payloads.response_items(
                replies.response_pages, payloads.ANSWER_TEXT_SCHEMA
            ),
            key_fn,
            encode_choices,
        ),
    )


def _get_latest_definitions(definitions: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` from the latest usable definition of each form."""
    versions = filter_usable(definitions).select(
        "form", "fetched_at", "fetch_id", *columns
    )
    return last_per_key(versions, ["form"], ["fetched_at", "fetch_id"])


def forms(listings: DataFrame, definitions: DataFrame) -> DataFrame:
    """Return each form's latest listing. The workspace id is the suffix of the workspace URL in its definition."""
    latest_listings = last_per_key(
        filter_usable(listings), ["id"], ["fetched_at", "page_id", -F.col("item_index")]
    )
    workspaces = _get_latest_definitions(definitions, "workspace_url").selectExpr(
        "form AS id", "right(workspace_url, 6) AS workspace"
    )
    forms_df = latest_listings.withColumn("description", F.lit(None).cast("string"))
    return forms_df.join(workspaces, "id", "left").select(*FORMS.columns)


def form_items(definitions: DataFrame, key_fn: KeyScheme = long_key) -> DataFrame:
    """Return each form's current items. Copied forms share field ids, so keep the row with the smallest form id."""
    items = flatten_definition_items(
        _get_latest_definitions(definitions, "hidden", "fields"), key_fn
    )
    return first_per_key(
        items.select(*FORM_ITEMS.columns), ["id"], ["form", "position"]
    )


def flatten_definition_items(
    definitions: DataFrame, key_fn: KeyScheme = long_key
) -> DataFrame:
    """Explode ``definitions`` into one row per item with a zero-based position, preserving the other columns.

    Hidden fields come first, then each field followed by its children; deeper nesting is ignored.
    """
    item_columns = (
        "hidden_name",
        "id",
        "parent_id",
        "name",
        "parent_name",
        "type",
        "title",
        "description",
    )

    def build_item(**values: Column) -> Column:
        return F.struct(
            *(
                values.get(column, F.lit(None).cast("string")).alias(column)
                for column in item_columns
            )
        )

    def build_hidden_item(name: Column) -> Column:
        return build_item(hidden_name=name, name=name, title=name, type=F.lit("hidden"))

    def build_question(field: Column, **parent_attrs: Column) -> Column:
        attrs = {
            "id": field["id"],
            "name": field["ref"],
            "type": field["type"],
            "title": field["title"],
        }
        return build_item(
            **attrs, description=field["properties"]["description"], **parent_attrs
        )

    def flatten_field(field: Column) -> Column:
        children = F.transform(
            _coalesce_to_empty_array(field["properties"]["fields"]),
            lambda child: build_question(
                child, parent_id=field["id"], parent_name=field["ref"]
            ),
        )
        return F.concat(F.array(build_question(field)), children)

    ordered_items = F.concat(
        F.transform(_coalesce_to_empty_array(F.col("hidden")), build_hidden_item),
        F.flatten(
            F.transform(_coalesce_to_empty_array(F.col("fields")), flatten_field)
        ),
    )
    hidden_id = key_fn(hidden_item_hash_input(F.col("form"), F.col("hidden_name")))
    passthrough_columns = definitions.drop("hidden", "fields").columns
    return (
        definitions.select(
            *passthrough_columns, F.posexplode(ordered_items).alias("position", "item")
        )
        .select(*passthrough_columns, "position", "item.*")
        .filter(F.coalesce("id", "hidden_name").isNotNull())
        .withColumn("id", F.coalesce("id", hidden_id))
        .drop("hidden_name")
    )


def response_dedup_order(latest: bool = False) -> Column:
    """Return the sort key for deduplicating responses: completed pages first, then earliest (or ``latest``) arrival."""
    arrival_order = [F.col(name) for name in ("fetched_at", "page_id", "item_index")]
    if latest:
        arrival_order = [
            time_literal(EPOCH) - arrival_order[0],
            *map(F.bitwise_not, arrival_order[1:]),
        ]
    return F.struct((~F.col("completed")).alias("incomplete"), *arrival_order)


def _build_response_candidates(
    response_items: DataFrame, latest: bool = False
) -> DataFrame:
    """Return one response row per source record, with a ``preference`` sort key; lower values take priority."""
    return filter_usable(response_items).select(
        F.col("response_id").alias("id"),
        "form",
        F.col("metadata.network_id").alias("ip_address"),
        "landed",
        "submitted",
        F.col("metadata.user_agent").alias("agent"),
        "metadata.referer",
        response_dedup_order(latest).alias("preference"),
        *_PROVENANCE_COLUMNS,
    )


def responses(response_items: DataFrame, latest: bool = False) -> DataFrame:
    """Return one row per response, from its highest-priority record."""
    return deduplicate_candidates(
        _build_response_candidates(response_items, latest)
    ).select(*RESPONSES.columns)


def _build_answer_candidates(
    response_items: DataFrame,
    encode_choices: ChoiceEncoding = choices_as_json,
    latest: bool = False,
) -> DataFrame:
    """Explode each record's hidden values, then its answers, with a zero-based sequence. Keys are added later."""
    form = F.col("form")
    response = F.col("response_id")

    def parse_hidden_value(entry: Column) -> Column:
        return _build_answer_struct(
            entry["key"], F.lit("hidden"), restore_numbers(entry["value"]), hidden=True
        )

    def parse_answer(answer_json: Column) -> Column:
        def build_answer(answer_map: Column) -> Column:
            kind = answer_map["type"]
            value = F.try_element_at(answer_map, kind)
            choice = let(parse_selection(kind, value), encode_choices)
            text = F.when(kind.isin(*CHOICE_TYPES), choice).otherwise(
                format_plain_value(answer_json, kind, value)
            )
            return _build_answer_struct(
                F.get_json_object(answer_map["field"], "$.id"), kind, text, hidden=False
            )

        return let(F.from_json(answer_json, "map<string,string>"), build_answer)

    all_answers = F.concat(
        F.transform(
            _coalesce_to_empty_array(F.map_entries("hidden")), parse_hidden_value
        ),
        F.transform(_coalesce_to_empty_array(F.col("answers")), parse_answer),
    )
    return (
        filter_usable(response_items)
        .select(
            "*",
            response_dedup_order(latest).alias("copy"),
            F.posexplode(all_answers).alias("sequence", "value"),
        )
        .filter(
            F.col("value.name").isNotNull() & F.col("value.data_type_hint").isNotNull()
        )
        .select(
            answer_hash_input(form, response, F.col("value.name")).alias("identity"),
            form,
            response.alias("response"),
            "sequence",
            "value.*",
            F.struct("copy", "sequence").alias("preference"),
            *_PROVENANCE_COLUMNS,
        )
    )


def _build_answer_struct(
    name: Column, type_hint: Column, text: Column, hidden: bool
) -> Column:
    return F.struct(
        name.alias("name"),
        F.lit(hidden).alias("hidden"),
        type_hint.alias("data_type_hint"),
        text.alias("answer"),
    )


def _with_answer_keys(df: DataFrame, key_fn: KeyScheme = long_key) -> DataFrame:
    """Add the ``id`` and ``field`` keys to the output of :func:`_build_answer_candidates`."""
    hidden_hash_input = F.when(
        F.col("hidden"), hidden_item_hash_input(F.col("form"), F.col("name"))
    )
    keyed_df = df.withColumns(
        {
            "id": key_fn(F.col("identity")),
            "field": F.coalesce(key_fn(hidden_hash_input), "name"),
        }
    )
    return keyed_df.drop("identity", "name", "hidden")


def answers(
    response_items: DataFrame,
    key_fn: KeyScheme = long_key,
    encode_choices: ChoiceEncoding = choices_as_json,
    latest: bool = False,
) -> DataFrame:
    """Return one row per answer, from the highest-priority record that contains it.

    Deduplication uses the hash input rather than the hash. Each answer is therefore hashed only once,
    and distinct answers whose short keys collide are both retained.
    """
    deduplicated = deduplicate_candidates(
        _build_answer_candidates(response_items, encode_choices, latest), "identity"
    )
    return _with_answer_keys(deduplicated, key_fn).select(*ANSWERS.columns)


def candidates(response_items: DataFrame) -> dict[str, DataFrame]:
    """Return keyed responses and answers for all records, for jobs that filter and deduplicate downstream."""
    return {
        "answers": _with_answer_keys(_build_answer_candidates(response_items)),
        "responses": _build_response_candidates(response_items),
    }


def deduplicate_candidates(df: DataFrame, key: str = "id") -> DataFrame:
    """Keep the candidate with the lowest ``preference`` for each key."""
    return first_per_key(df, [key], ["preference"]).drop("preference")


def extract_choice_encodings(response_items: DataFrame) -> DataFrame:
    """Return every choice answer in both encodings, including those of response items without an id."""
    kind = F.col("members")["type"]
    answer_maps = F.transform(
        "answers", lambda answer_json: F.from_json(answer_json, "map<string,string>")
    )
    position_columns = ["page_id", "item_index", "answer_index"]
    return (
        response_items.select(
            "*", F.posexplode(answer_maps).alias("answer_index", "members")
        )
        .filter(kind.isin(*CHOICE_TYPES))
        .select(
            *position_columns,
            parse_selection(kind, F.try_element_at("members", kind)).alias("picked"),
        )
        .select(
            *position_columns,
            choices_as_json(F.col("picked")).alias("encoded"),
            choices_as_labels(F.col("picked")).alias("flat"),
        )
        .distinct()
    )


def _coalesce_to_empty_array(values: Column) -> Column:
    return F.coalesce(values, F.array())
