"""Micro-batch tests for the streaming jobs, covering late-arriving data and crash recovery."""

from datetime import date
from functools import partial
from pathlib import Path
from urllib.parse import urlsplit

import pytest
from pyspark.errors import StreamingQueryException

from formlake.schemas import (
    ANSWERS,
    FORM_ITEMS,
    FORMS,
    RESPONSE_PAGES,
    RESPONSES,
    Table,
    Tables,
)
from formlake.streaming import ingest, reports, sinks
from formlake.warehouse.catalog import Warehouse
from tests.replies import page, response
from tests.support import ts, make_df


class StreamInputDir:
    """A Parquet streaming source directory that tests append rows to."""

    def __init__(self, spark, table, root):
        self.spark = spark
        self.table = table
        self.path = root / table.name
        self.path.mkdir()
        self.stream = spark.readStream.schema(table.ddl).parquet(str(self.path))

    def deliver(self, *rows):
        make_df(self.spark, self.table, rows).write.mode("append").parquet(
            str(self.path)
        )


@pytest.fixture
def run_with_crash(tmp_path, monkeypatch):
    """Return a runner that crashes a job between writing and committing a batch, then restarts it."""

    def failing_for_each_batch(stream, write_batch, *args):
        def write_then_fail(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            raise OSError("killed")

        return sinks.for_each_batch(stream, write_then_fail, *args)

    def run(job):
        checkpoint = str(tmp_path / "checkpoint")
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="killed"
        ):
            patch.setattr(ingest, "for_each_batch", failing_for_each_batch)
            patch.setattr(reports, "for_each_batch", failing_for_each_batch)
            job(checkpoint).awaitTermination()
        job(checkpoint).awaitTermination()

    return run


@pytest.fixture
def at_rest(spark):
    return Tables(
        make_df(spark, FORMS, [{"id": "F1"}]),
        make_df(
            spark,
            FORM_ITEMS,
            [{"id": "fNps", "form": "F1", "position": 0, "type": "nps"}],
        ),
        make_df(
            spark,
            RESPONSES,
            [{"id": "old", "form": "F1", "submitted": ts("2024-01-01")}],
        ),
        make_df(spark, ANSWERS, []),
    )


def answer(answer_id, response_id, score):
    row = {
        "id": answer_id,
        "form": "F1",
        "response": response_id,
        "sequence": 0,
        "field": "fNps",
    }
    return row | {"data_type_hint": "number", "answer": score}


def stored(warehouse, table_name, *columns):
    return sorted(map(tuple, warehouse.read(table_name).select(*columns).collect()))


def test_replayed_batch_is_loaded_and_logged_once(
    spark, tmp_path, at_rest, run_with_crash
):
    warehouse = Warehouse.trial(spark, at_rest.by_name())
    pages = StreamInputDir(spark, RESPONSE_PAGES, tmp_path)
    new_response = response("new", "2020-01-01T10:00:00", "2020-01-01T10:01:00", 4)
    pages.deliver(
        page(1, new_response, form="F9"),
        page(2, new_response),
        page(3) | {"payload": None},
    )
    run_with_crash(partial(ingest.sync_responses, warehouse, pages.stream))

    assert stored(warehouse, "responses", "id", "form") == [
        ("new", "F1"),
        ("old", "F1"),
    ]
    assert stored(warehouse, "answers", "form", "answer") == [("F1", "4")]
    assert stored(warehouse, "quarantine", "reason") == [
        ("not_json",),
        ("unknown_form",),
    ]
    assert stored(warehouse, "synclog", "id", "responses", "answers") == [(1, 1, 2)]


def test_response_state_transitions_from_landed_to_submitted(
    spark, tmp_path, run_with_crash
):
    warehouse = Warehouse.trial(spark)
    pages = StreamInputDir(spark, RESPONSE_PAGES, tmp_path)
    job = partial(ingest.track_response_state, warehouse, pages.stream)
    landed_page = page(1, *[response("r", "2024-01-01T10:00:00")] * 2, completed=False)
    pages.deliver(landed_page)
    run_with_crash(job)
    assert stored(warehouse, "response_state", "state", "pages") == [("landed", 1)]
    pages.deliver(
        landed_page,
        page(2, response("r", "2024-01-01T10:00:00", "2024-01-01T10:01:00")),
    )
    run_with_crash(job)
    assert stored(warehouse, "response_state", "state", "pages") == [("submitted", 2)]


def test_detractor_alert_is_emitted_only_for_first_occurrence(
    spark, tmp_path, at_rest, run_with_crash
):
    warehouse = Warehouse.trial(spark)
    pages = StreamInputDir(spark, RESPONSE_PAGES, tmp_path)
    job = partial(
        ingest.raise_detractor_alerts, warehouse, at_rest.form_items, pages.stream
    )
    make_item = partial(
        response, landed="2024-01-01T10:00:00", submitted="2024-01-01T10:01:00"
    )
    pages.deliver(
        page(
            1,
            make_item("a", score=6.5),
            make_item("passive", score=7),
            make_item("text", score="1"),
        )
    )
    run_with_crash(job)
    pages.deliver(page(2, make_item("a", score=0), make_item("b", score=2)))
    run_with_crash(job)
    assert stored(warehouse, "detractor_alerts", "response_id", "score") == [
        ("a", 6.5),
        ("b", 2.0),
    ]


def test_scores_are_aggregated_exactly_once_per_batch(
    spark, tmp_path, at_rest, run_with_crash
):
    warehouse = Warehouse.trial(spark)
    answers = StreamInputDir(spark, ANSWERS, tmp_path)
    for score, expected in (("10", (None, 1, 1.0)), ("0", (None, 2, 0.0))):
        answers.deliver(answer(score, "old", score))
        run_with_crash(partial(reports.keep_nps, warehouse, at_rest, answers.stream))
        assert stored(warehouse, "current_nps", "field_name", "total", "nps") == [
            expected
        ]


def test_daily_conversion_counts_responses_arriving_years_late(
    spark, tmp_path, run_with_crash
):
    warehouse = Warehouse.trial(spark)
    responses = StreamInputDir(spark, RESPONSES, tmp_path)
    for landing_dates in (["2020-01-01", "2024-01-01"], ["2020-01-01"]):
        responses.deliver(*({"form": "F1", "landed": ts(day)} for day in landing_dates))
        run_with_crash(
            partial(reports.keep_daily_conversion, warehouse, responses.stream)
        )
    assert stored(warehouse, "daily_conversion", "date", "landings") == [
        (date(2020, 1, 1), 2),
        (date(2024, 1, 1), 1),
    ]


def test_answers_join_to_response_regardless_of_arrival_order(
    spark, tmp_path, at_rest, run_with_crash
):
    warehouse = Warehouse.trial(spark)
    responses = StreamInputDir(spark, RESPONSES, tmp_path)
    answers = StreamInputDir(spark, ANSWERS, tmp_path)
    steps = [
        (answers, answer("early", "r", "1"), []),
        (responses, {"id": "r", "form": "F1"}, [("early",)]),
        (answers, answer("late", "r", "2"), [("early",), ("late",)]),
    ]
    for input_dir, row, expected in steps:
        input_dir.deliver(row)
        streams = responses.stream, answers.stream
        run_with_crash(
            partial(
                reports.keep_wide_answers, warehouse, at_rest, *streams, compact_every=1
            )
        )
        assert stored(warehouse, "wide_answers", "id") == expected
    assert warehouse.read("wide_answers_waiting").isEmpty()


def test_replayed_batch_is_written_once(spark):
    warehouse = Warehouse.trial(spark)
    table_def = Table("counts", {"n": "int"})
    table = sinks.BatchTable(warehouse, table_def)
    for batch_id, n in ((0, 10), (1, 11), (1, 99)):
        table.write(make_df(spark, table_def, [{"n": n}]), batch_id)
    assert stored(warehouse, "counts", "n") == [(10,), (11,)]


def test_batch_updates_state_only_for_its_keys(spark, tmp_path, at_rest, monkeypatch):
    warehouse = Warehouse.trial(spark)
    responses = StreamInputDir(spark, RESPONSES, tmp_path)
    answers = StreamInputDir(spark, ANSWERS, tmp_path)

    def run_query():
        query = reports.keep_wide_answers(
            warehouse,
            at_rest,
            responses.stream,
            answers.stream,
            str(tmp_path / "state"),
        )
        query.awaitTermination()
        return query.lastProgress.stateOperators[0]

    responses.deliver(*({"id": str(number), "form": "F1"} for number in range(20_000)))
    answers.deliver(answer("waits", "never", "1"))
    run_query()
    answers.deliver(
        *(answer(f"a{number}", str(20 * number), "1") for number in range(1_000))
    )
    with monkeypatch.context() as patch:
        patch.setattr(
            warehouse, "read", lambda name: pytest.fail(f"The batch has read {name}")
        )
        state_metrics = run_query()
    assert (state_metrics.numRowsUpdated, state_metrics.numRowsTotal) == (1_000, 20_001)
    assert stored(warehouse, "wide_answers", "response_id") == sorted(
        (str(20 * number),) for number in range(1_000)
    )


def test_compaction_retains_previous_version_for_batch_replay(spark):
    warehouse = Warehouse.trial(spark)
    table_def = Table("counts", {"key": "string", "n": "int"})
    table = sinks.KeyedTable(warehouse, table_def, ["key"], compact_every=3)
    for batch_id in range(4):
        table.upsert(make_df(spark, table_def, [{"key": "a", "n": batch_id}]), batch_id)
    assert stored(warehouse, "counts", "n") == [(3,)]
    assert stored(warehouse, "counts_versions", "n") == [(2,), (3,)]
    assert table.before(3, make_df(spark, table_def, [{"key": "a"}])).first().n == 2


@pytest.mark.parametrize(
    "dies_at", [None, "ADD PARTITION", "ALTER VIEW", "DROP PARTITION"]
)
def test_compaction_exposes_each_row_once_and_preserves_compacted_files(
    spark, monkeypatch, dies_at
):
    warehouse = Warehouse.trial(spark)
    table_def = Table("numbers", {"id": "bigint"})
    original_sql = spark.sql

    def write_batches(*batch_ids):
        table = sinks.BatchTable(warehouse, table_def)
        for batch_id in batch_ids:
            table.write(
                spark.range(10 * batch_id, 10 * batch_id + 10, numPartitions=2),
                batch_id,
            )
        return table

    def failing_sql(statement):
        if dies_at in statement:
            raise OSError("killed")
        return original_sql(statement)

    table = write_batches(0, 1)
    if dies_at:
        with monkeypatch.context() as patch, pytest.raises(OSError, match="killed"):
            patch.setattr(spark, "sql", failing_sql)
            table.compact()
    assert stored(warehouse, "numbers", "id", "batch_id") == [
        (n, n // 10) for n in range(20)
    ]

    write_batches(1, 2).compact()
    compacted_files = set(warehouse.read("numbers_parts").inputFiles())
    write_batches(2, 3, 4).compact()
    current_files = set(warehouse.read("numbers_parts").inputFiles())
    assert compacted_files < current_files and len(current_files - compacted_files) == 1
    assert not list(
        Path(urlsplit(warehouse.details("numbers_parts")["location"]).path).glob(
            "single-*"
        )
    )
    write_batches(4, 5)
    assert stored(warehouse, "numbers", "id", "batch_id") == [
        (n, n // 10) for n in range(60)
    ]


def test_batch_table_rejects_name_collision_with_existing_table(spark):
    with pytest.raises(ValueError, match="exists already"):
        sinks.BatchTable(Warehouse.trial(spark), FORMS)
