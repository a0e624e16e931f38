"""Tests for each pipeline stage on null, empty, very long and duplicate rows with conflicting column names."""

from collections import Counter
from itertools import accumulate

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from formlake.llm.jobs import EOS_TOKEN_ID
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text

QUESTION = generate_text("question", 20)
COPY, LEAK = 100, 101
ROWS = [
    *EDGE_CASE_ROWS,
    *(
        (n, generate_text(n, 80, lang), lang, "books")
        for n, lang in enumerate(["en", "ru"] * 10)
    ),
    (COPY, generate_text(0), "en", "web"),
    (LEAK, f"{generate_text('before')} {QUESTION}", None, None),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    path = tmp_path_factory.mktemp("odd-corpus")
    pq.write_table(
        pa.table({"item_id": [1, None, 3], "text": [QUESTION, None, ""]}),
        path / "benchmark.parquet",
    )
    return str(path)


@pytest.fixture(scope="module")
def docs(spark, folder):
    # Add struct columns whose names collide with the join aliases used by the stages.
    struct_col = F.struct(
        F.lit(0).alias("doc_id"),
        F.lit("clash").alias("source"),
        F.lit(9).alias("count"),
    )
    df = documents(spark, ROWS).withColumns(
        dict.fromkeys(["docs", "times", "exceptions"], struct_col)
    )
    df.write.parquet(f"{folder}/documents.parquet")
    return spark.read.parquet(f"{folder}/documents.parquet")


@pytest.mark.parametrize(
    ("stage", "dropped"),
    [
        (corpus_pipeline.keep_identified_languages, [-1, -2, -3]),
        (corpus_pipeline.drop_near_duplicates, [-5, COPY]),
        (corpus_pipeline.drop_contaminated, [LEAK]),
    ],
)
def test_filter_stage_drops_expected_rows_and_preserves_the_rest(
    spark, docs, folder, stage, dropped
):
    result_df = stage(spark, docs, folder)
    before = Counter(docs.collect())
    after = Counter(result_df.collect())
    assert result_df.dtypes == docs.dtypes and after <= before
    assert Counter(row.doc_id for row in (before - after).elements()) == Counter(
        dropped
    )


def test_mixing_upsamples_small_sources_without_modifying_rows(spark, docs, folder):
    result_df = corpus_pipeline.mix_sources(spark, docs, folder)
    before = Counter(docs.collect())
    after = Counter(result_df.collect())
    assert result_df.dtypes == docs.dtypes
    assert all(count in (before[row], 2 * before[row]) for row, count in after.items())
    assert {after[row] for row in before if row.source != "web"} == {1, 2}


def test_encodes_every_row_with_contiguous_offsets(spark, docs, folder):
    rows = sorted(
        corpus_pipeline.encode_tokens(spark, docs, folder).collect(),
        key=lambda row: row.start,
    )
    assert [row.doc_id for row in rows] == [
        None,
        *sorted(row[0] for row in ROWS if row[0] is not None),
    ]
    assert [row.start for row in rows] == list(
        accumulate((len(row.ids) for row in rows[:-1]), initial=0)
    )
    assert [row.doc_id for row in rows if row.ids == [EOS_TOKEN_ID]] == [-3, -2, -1]
