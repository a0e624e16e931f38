"""Tests for the built-in jobs and the corpus pipeline on sample and empty tables."""

import hashlib
import os
import zlib
from collections import Counter
from pathlib import Path

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from formlake.llm import jobs, jobs_sql, rule_ensemble, toxicity
from tests.llm.test_near_duplicates import brute_force_duplicate_groups
from tests.llm.test_secret_scan import reference_format_matches
from tests.support import assert_same_rows, read_rows, collect_dicts

TABLES = ("documents", "labels", "benchmark", "pages", "embeddings")
JOBS = [
    jobs.export_tokens,
    jobs.identify_languages,
    jobs.scan_secrets,
    jobs.mix_sources,
    jobs.score_toxicity,
    jobs.archive_pages,
    jobs.score_quality,
    jobs.group_near_duplicates,
    jobs.find_contamination,
    jobs.apply_quality_rules,
    jobs.nearest_neighbours,
    jobs.fill_in_middle,
    jobs.whiten_embeddings,
    corpus_pipeline.run,
]


@pytest.fixture(scope="module")
def no_rows(sample_folder, tmp_path_factory):
    folder = tmp_path_factory.mktemp("no-rows")
    for name in TABLES:
        pq.write_table(
            pq.read_schema(Path(sample_folder, f"{name}.parquet")).empty_table(),
            folder / f"{name}.parquet",
        )
    return str(folder)


@pytest.mark.parametrize("job", JOBS)
def test_empty_tables_return_no_rows(spark, no_rows, job):
    assert job(spark, no_rows).collect() == []


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.group_near_duplicates, jobs_sql.NEAR_DUPLICATE_GROUPS),
        (jobs.apply_quality_rules, jobs_sql.BASE_QUALITY_COUNTS),
        (jobs.nearest_neighbours, jobs_sql.NEAREST_NEIGHBOURS),
        (jobs.fill_in_middle, jobs_sql.FILL_IN_MIDDLE_SPLITS),
    ],
    ids=["near_duplicates", "quality_counts", "nearest_neighbours", "fill_in_middle"],
)
def test_job_matches_reference_sql(spark, sample_folder, job, sql):
    with duckdb.connect() as conn:
        for name in TABLES:
            conn.read_parquet(f"{sample_folder}/{name}.parquet").create_view(name)
        result = conn.sql(sql)
        expected = [dict(zip(result.columns, row)) for row in result.fetchall()]
    assert_same_rows(job(spark, sample_folder).select(*expected[0]), expected)


def test_whitened_embeddings_match_full_eigendecomposition(spark, sample_folder):
    rows = sorted(read_rows(sample_folder, "embeddings"), key=lambda row: row["vec_id"])
    codes = (
        np.floor(1024 * np.array([row["embedding"] for row in rows])).astype(np.int64)
        + 100_000
    )
    deviations = len(codes) * codes - codes.sum(axis=0)
    eigenvalues, eigenvectors = (
        part[..., ::-1] for part in np.linalg.eigh(np.cov(codes.T, bias=True))
    )
    expected = (deviations / len(codes) @ eigenvectors / np.sqrt(eigenvalues))[:, :8]

    result = (
        jobs.whiten_embeddings(spark, sample_folder)
        .sort("vec_id", "component")
        .toArrow()
    )
    actual = {
        name: result[name].to_numpy().reshape(-1, 8) for name in result.column_names
    }
    assert (actual["vec_id"].T == [row["vec_id"] for row in rows]).all() and (
        actual["component"] == range(1, 9)
    ).all()
    assert (actual["n"] == len(codes)).all() and (
        actual["deviation"].T == np.square(deviations).sum(axis=1)
    ).all()
    assert (
        np.abs(
            actual["whitened"] * np.sign(actual["whitened"][0] * expected[0]) - expected
        ).max()
        < 1e-9
    )
    assert np.allclose(
        actual["explained"], eigenvalues[:8] / eigenvalues.sum(), rtol=1e-12
    )
    assert actual["identity_error"].max() < 1e-12


def test_secrets_are_listed_for_every_document(spark, sample_folder):
    texts = {
        row["doc_id"]: row["text"] for row in read_rows(sample_folder, "documents")
    }
    for row in jobs.scan_secrets(spark, sample_folder).collect():
        expected = [
            ":".join(map(str, span))
            for span in reference_format_matches(texts.pop(row.doc_id))
        ]
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("password")
        ] == expected
        assert row.n_assign + row.n_access + row.n_hex == len(expected)
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
    assert not texts


@pytest.mark.parametrize(
    ("job", "table", "label", "prediction", "folds", "remainder", "least_accuracy"),
    [
        (jobs.identify_languages, "documents", "lang", "lang_pred", 4, 2, 0.98),
        (jobs.score_toxicity, "labels", "toxic", "predicted", 3, 1, 0.93),
        (jobs.score_quality, "labels", "quality", "predicted", 5, 0, 0.95),
    ],
)
def test_held_out_accuracy(
    spark,
    sample_folder,
    job,
    table,
    label,
    prediction,
    folds,
    remainder,
    least_accuracy,
):
    labels = {row["doc_id"]: row[label] for row in read_rows(sample_folder, table)}
    rows = job(spark, sample_folder).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % folds == remainder)
        for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    correct = [
        row[prediction] == labels[row.doc_id]
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    assert sum(correct) >= least_accuracy * len(correct)


def test_score_at_threshold_is_predicted_positive(spark, sample_folder, monkeypatch):
    neutral_model = toxicity.ToxicityModel(
        toxicity.CompressionDictionaries(b"", b"", 32), 1, (0.0,) * 4
    )
    monkeypatch.setattr(toxicity, "fit", lambda *_: neutral_model)
    monkeypatch.setattr(
        rule_ensemble, "fit", lambda *_: rule_ensemble.RuleEnsemble(0.0, {})
    )
    for job, threshold_name in (
        (jobs.score_toxicity, "TOXIC_FROM"),
        (jobs.score_quality, "GOOD_FROM"),
    ):
        monkeypatch.setattr(jobs, threshold_name, 0.5)
        assert set(
            job(spark, sample_folder)
            .filter("score > 0")
            .select("score", "predicted")
            .collect()
        ) == {(0.5, 1)}


def test_each_pipeline_stage_processes_previous_stage_output(
    spark, sample_folder, monkeypatch
):
    inputs = []

    def record_input(stage):
        return lambda spark, docs, folder: inputs.append(collect_dicts(docs)) or stage(
            spark, docs, folder
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, record_input(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    tokens = sorted(
        corpus_pipeline.run(spark, sample_folder).collect(), key=lambda row: row.start
    )
    raw, identified, deduplicated, clean, mixed = inputs

    def sorted_ids(rows):
        return sorted(row["doc_id"] for row in rows)

    assert all(rows[0].keys() == raw[0].keys() for rows in inputs) and len(
        identified
    ) >= 0.98 * len(raw)
    groups = brute_force_duplicate_groups(
        [(row["doc_id"], row["text"]) for row in identified], 5
    )
    assert sorted_ids(deduplicated) == sorted(
        doc_id for doc_id, _, _, is_canonical in groups if is_canonical
    )
    benchmark_texts = [item["text"] for item in read_rows(sample_folder, "benchmark")]
    leaked_ids = {
        row["doc_id"]
        for row in deduplicated
        if any(text in row["text"] for text in benchmark_texts)
    }
    assert (
        leaked_ids
        and not leaked_ids & set(sorted_ids(clean))
        and len(clean) >= 0.99 * (len(deduplicated) - len(leaked_ids))
    )
    assert (
        set(sorted_ids(mixed)) <= set(sorted_ids(clean))
        and max(Counter(sorted_ids(mixed)).values()) <= 2
    )
    assert [row.doc_id for row in tokens] == sorted_ids(mixed)
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_FILE)
    )
    first_doc = min(mixed, key=lambda row: row["doc_id"])
    assert tokens[0].ids == [
        *tokenizer.encode(first_doc["text"], add_special_tokens=False).ids,
        jobs.EOS_TOKEN_ID,
    ]
