"""Reports maintained incrementally from streams of flattened responses and answers."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from formlake.functions.scores import (
    NPS_COUNT_COLUMNS,
    count_buckets,
    net_promoter_score,
    sum_buckets,
)
from formlake.operators import conversion, nps
from formlake.operators.answers import answers_with_item, responses_with_form
from formlake.operators.relational import union_all
from formlake.schemas import ANSWERS, Table, Tables
from formlake.scratch import Scratch
from formlake.session import run_in_parallel
from formlake.streaming.sinks import BatchTable, KeyedTable, for_each_batch
from formlake.warehouse.catalog import Warehouse

CURRENT_NPS = Table(
    "current_nps",
    {
        "form_id": "string",
        "field_name": "string",
        **dict.fromkeys(NPS_COUNT_COLUMNS, "bigint"),
        "nps": "double",
        "last": "timestamp_ntz",
    },
)

DAILY_CONVERSION = Table(
    "daily_conversion",
    {
        "form": "string",
        "date": "date",
        "landings": "bigint",
        "submissions": "bigint",
        "rate": "double",
        "avg_time": "double",
    },
)

WIDE_ANSWERS = Table(
    "wide_answers",
    {
        "id": "string",
        "response_id": "string",
        "landed": "timestamp_ntz",
        "submitted": "timestamp_ntz",
        "form_id": "string",
        "form_title": "string",
        "field_id": "string",
        "field_name": "string",
        "answer": "string",
    },
)

# A row with a null id is a marker indicating that its response has arrived.
_PENDING_ANSWERS = Table("wide_answers_waiting", {**ANSWERS.types, "since": "bigint"})

_VISIT_COLUMNS = ("form", "ip_address", "landed", "submitted")


def keep_daily_conversion(
    warehouse: Warehouse,
    responses: DataFrame,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``daily_conversion``. Each micro-batch upserts only the landing dates it contains."""
    table = KeyedTable(warehouse, DAILY_CONVERSION, ["form", "date"])
    return for_each_batch(
        conversion.daily(responses), table.upsert, checkpoint, every, "update"
    )


def keep_nps(
    warehouse: Warehouse,
    at_rest: Tables,
    answers: DataFrame,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``current_nps`` by joining the ``answers`` stream to the static tables in ``at_rest``.

    Each micro-batch's counts are added to the stored totals. A stateful aggregation would give the same
    result, but it disables adaptive query execution, which the joins with the static tables depend on.
    """
    key_columns = ["form_id", "field_name"]
    table = KeyedTable(warehouse, CURRENT_NPS, key_columns)

    def sum_counts(counts: DataFrame) -> DataFrame:
        return counts.groupBy(*key_columns).agg(
            *sum_buckets(), F.max("last").alias("last")
        )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        item_counts = (
            nps.get_submitted_numeric_answers(at_rest._replace(answers=batch_df))
            .groupBy(*nps.QUESTION_KEYS)
            .agg(*count_buckets(), F.max("submitted").alias("last"))
        )
        with Scratch(warehouse.spark, "stream-nps") as scratch:
            batch_counts = scratch.keep(
                sum_counts(
                    item_counts.join(nps.get_questions(at_rest), nps.QUESTION_KEYS)
                )
            )
            totals = sum_counts(
                union_all([batch_counts, table.before(batch_id, batch_counts)])
            )
            table.upsert(totals.withColumn("nps", net_promoter_score()), batch_id)

    return for_each_batch(
        answers.filter(F.col("data_type_hint") == "number"),
        upsert_batch,
        checkpoint,
        every,
    )


def keep_wide_answers(
    warehouse: Warehouse,
    at_rest: Tables,
    responses: DataFrame,
    answers: DataFrame,
    checkpoint: str,
    every: str | None = None,
    compact_every: int = 100,
) -> StreamingQuery:
    """Append each answer to ``wide_answers`` once both it and its response have arrived.

    Ids must be unique within each stream. A stream-stream join without a watermark would retain every answer
    indefinitely. Instead, the state store holds one small row per response, and each batch reads only its own keys.

    Answers that arrive before their response are buffered in a pending table, so state rows stay a fixed size. The
    state records which batches they arrived in. The pending table is read only when such a response arrives, and only
    for those batches. Every ``compact_every`` batches, files are compacted and resolved pending answers are dropped.
    """
    warehouse.create_table(_PENDING_ANSWERS)
    sink = BatchTable(warehouse, WIDE_ANSWERS)
    pending_table = _PENDING_ANSWERS.name

    def join_batch(batch_df: DataFrame, batch_id: int) -> None:
        with Scratch(warehouse.spark, "wide-answers") as scratch:
            batch_df = scratch.keep(batch_df)
            new_answers = batch_df.filter(F.isnotnull("since")).select(
                *_PENDING_ANSWERS.columns
            )
            known_responses = batch_df.filter(F.isnotnull("visit"))
            late_responses = known_responses.filter(
                "arrived_at = now AND (first_answer != now OR last_answer != now)"
            )
            start_time, end_time = late_responses.agg(
                F.min("first_answer"), F.max("last_answer")
            ).first()
            answers_df = new_answers
            if start_time is not None:
                candidates = warehouse.read(pending_table).filter(
                    F.col("since").between(start_time, end_time)
                )
                # Deduplicate, because a retried batch appends its rows again.
                answers_df = answers_df.unionByName(
                    candidates.join(late_responses, "response", "left_semi").distinct()
                )
            responses_df = responses_with_form(
                known_responses.selectExpr("response AS id", "visit.*"), at_rest.forms
            )
            matched = answers_with_item(answers_df, at_rest.form_items).join(
                responses_df, "response_id"
            )
            pending_updates = union_all(
                [
                    new_answers.join(known_responses, "response", "left_anti"),
                    late_responses.select("response"),
                ]
            )
            writes = partial(sink.write, matched, batch_id), partial(
                warehouse.append, pending_table, pending_updates.hint("rebalance")
            )
            run_in_parallel(warehouse.spark, writes)
        if batch_id and batch_id % compact_every == 0:
            # Safe on retry: this batch's output is already committed, so it doesn't need the rows dropped here.
            pending_df = warehouse.read(pending_table)
            unmatched = pending_df.join(
                pending_df.filter(F.isnull("id")), "response", "left_anti"
            )
            warehouse.replace(pending_table, unmatched.sort("since", "id"))
            sink.compact()

    # The batch timestamp is stored in the checkpoint, so it is stable across retries.
    batch_time = F.unix_micros(F.current_timestamp())
    answer_events = answers.select(*ANSWERS.columns, batch_time.alias("since"))
    visits = responses.select(
        F.col("id").alias("response"),
        F.struct(*_VISIT_COLUMNS).alias("visit"),
        batch_time.alias("arrived_at"),
    )
    states = (
        union_all([visits, answer_events.select("response", "since")])
        .groupBy("response")
        .agg(
            F.max("visit").alias("visit"),
            F.min("arrived_at").alias("arrived_at"),
            F.min("since").alias("first_answer"),
            F.max("since").alias("last_answer"),
        )
    )
    return for_each_batch(
        union_all([states.withColumn("now", batch_time), answer_events]),
        join_batch,
        checkpoint,
        every,
        "update",
    )
