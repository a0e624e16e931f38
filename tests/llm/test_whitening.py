"""Test spectrum slicing against a full eigendecomposition, and distributed whitening against a NumPy reference."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from formlake.llm import spectrum, whitening
from formlake.llm.vectors import FixedPointQuantiser
from tests.llm.corpus import EDGE_CASE_VECTORS, embeddings

SPECTRA = {
    "even": np.linspace(1, 2, 40),
    "steep": 0.1 ** np.arange(10.0),
    "crowded": 1 + 1e-9 * np.arange(20),
    "within rounding": 1 + 1e-15 * np.arange(20),
    "repeated": np.array([5, 5, 5, 3, 3, 2, 1, 1, 1, 1.0]),
    "all equal": np.ones(12),
    "singular": np.array([4, 2, 1, 0, 0, 0, 0, 0, 0.0]),
    "single": np.array([7.0]),
}


def make_matrix_with_spectrum(eigenvalues, seed):
    """Build a symmetric matrix with these eigenvalues. Seed 0 makes it diagonal, so shifts hit eigenvalues exactly."""
    size = len(eigenvalues)
    rotation = (
        np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size))).Q
        if seed
        else np.eye(size)
    )
    matrix = rotation * eigenvalues @ rotation.T
    return (matrix + matrix.T) / 2


@settings(deadline=None, max_examples=300)
@given(st.integers(1, 9), st.integers(0, 10**6), st.integers(-4, 4))
def test_eigenvalue_counts_match_numpy_even_with_zero_pivots(size, seed, shift):
    entries = (
        np.random.default_rng(seed)
        .choice([0, 0, 0, 1, -1, 3], (size, size))
        .astype(float)
    )
    matrix = np.triu(entries) + np.triu(entries, 1).T
    eigvals = np.linalg.eigvalsh(matrix)
    assert (
        (eigvals > shift + 1e-9).sum()
        <= spectrum.count_eigenvalues_above(matrix, shift)
        <= (eigvals > shift - 1e-9).sum()
    )


@pytest.mark.parametrize("seed", range(4))
@pytest.mark.parametrize("name", SPECTRA)
def test_leading_eigenpairs_reach_double_precision_within_error_bounds(name, seed):
    matrix = make_matrix_with_spectrum(SPECTRA[name], seed)
    expected = sorted(SPECTRA[name][SPECTRA[name] > 0], reverse=True)[:8]
    eigenpairs = spectrum.leading_eigenpairs(matrix, 8)
    eigvecs = np.array([pair.vector for pair in eigenpairs])
    assert np.abs(eigvecs @ eigvecs.T - np.eye(len(expected))).max() < 1e-14
    for pair, expected_value in zip(eigenpairs, expected, strict=True):
        assert abs(pair.value - expected_value) <= pair.margin < 1e-12 * expected[0]
        assert (
            np.linalg.norm(matrix @ pair.vector - pair.value * pair.vector)
            < 1e-12 * expected[0]
        )


def test_rayleigh_iteration_converges_in_few_steps():
    eigenpairs = spectrum.leading_eigenpairs(
        make_matrix_with_spectrum(np.linspace(1, 2, 64), 1), 64
    )
    assert len(eigenpairs) == 64 and np.median([pair.steps for pair in eigenpairs]) <= 5


def test_retries_after_converging_to_wrong_eigenvalue(monkeypatch):
    original_iteration = spectrum._rayleigh_iteration
    shifts = []

    def iterate_with_wrong_first_shift(matrix, shift, *args):
        shifts.append(shift)
        return original_iteration(matrix, shift if len(shifts) > 1 else 0.21, *args)

    monkeypatch.setattr(spectrum, "_rayleigh_iteration", iterate_with_wrong_first_shift)
    (pair,) = spectrum.leading_eigenpairs(
        make_matrix_with_spectrum(np.array([5.0, 3, 2]), 1), 1
    )
    assert len(shifts) == 2 and pair.value == pytest.approx(5)


@pytest.mark.parametrize("offset", [100_000, 10**12])
def test_whitening_matches_full_eigendecomposition_with_edge_case_rows(
    spark, offset, monkeypatch
):
    monkeypatch.setattr(whitening, "_FAN_IN", 3)
    rng = np.random.default_rng(0)
    vectors = (rng.standard_normal((400, 12)) @ rng.standard_normal((12, 12))).tolist()
    rows = [
        *enumerate(vectors),
        (0, vectors[0]),
        (None, vectors[1]),
        *EDGE_CASE_VECTORS[:4],
    ]
    df = embeddings(spark, rows).repartition(9)
    model = whitening.fit(df, 8, coding=FixedPointQuantiser(1024, offset))

    quantised = [
        [math.floor(1024 * entry) + offset for entry in vector]
        for _, vector in rows[:-4]
    ]
    sums = [sum(column) for column in zip(*quantised)]
    scaled_diffs = [
        [len(quantised) * entry - total for entry, total in zip(vector, sums)]
        for vector in quantised
    ]
    centred = np.array(scaled_diffs) / len(quantised)
    eigvals, eigvecs = (
        part[..., ::-1] for part in np.linalg.eigh(centred.T @ centred / len(quantised))
    )
    expected = (centred @ eigvecs / np.sqrt(eigvals))[:, :8]

    columns = model.whiten("embedding").alias("white"), model.deviation("embedding")
    actual = embeddings(spark, rows).select(*columns).collect()
    whitened = np.array([row.white for row in actual[:-4]])
    assert whitened * np.sign(whitened[0] * expected[0]) == pytest.approx(
        expected, abs=1e-6
    )
    assert [row[1] for row in actual[:-4]] == [
        sum(diff * diff for diff in row) for row in scaled_diffs
    ]
    assert set(actual[-4:]) == {(None, None)}
    assert model.size == len(quantised) and model.explained == pytest.approx(
        eigvals[:8] / eigvals.sum()
    )
    assert whitening.identity_error(df.select(*columns), "white") < 1e-7


def test_moments_merge_across_uneven_partitions_and_zero_pad_short_vectors():
    rows = 1e9 + np.random.default_rng(0).standard_normal((50, 3))
    rows[:20, 2] = 0
    partitions = [rows[:0], rows[:20, :2], rows[20:21], rows[21:]]
    merged = whitening.Moments()
    for partition in partitions:
        merged = merged.merge(whitening.Moments.of_rows(partition))
    assert merged.covariance == pytest.approx(np.cov(rows.T, bias=True), rel=1e-5)


@pytest.mark.parametrize(
    ("vectors", "expected"),
    [
        ([], []),
        ([None, []], [None, []]),
        ([[0.1, 0.7]] * 7, [[]] * 7),
        ([[1.0, 2.0], [3.0, 6.0]], [[-1.0], [1.0]]),
        ([[], [0.0, 0.0, 4.0]], [[-1.0], [1.0]]),
    ],
    ids=["no rows", "no entries", "equal rows", "on a line", "uneven lengths"],
)
def test_drops_zero_variance_components(spark, vectors, expected):
    df = embeddings(spark, list(enumerate(vectors)))
    actual = [
        row[0] for row in df.select(whitening.fit(df, 8).whiten("embedding")).collect()
    ]
    assert [row and [round(entry, 9) for entry in row] for row in actual] == expected


def test_deviation_is_exact_within_int64_and_null_on_overflow(spark):
    root = math.isqrt(2**63 - 1)
    model = whitening.WhiteningModel.of_moments(
        whitening.Moments.of_rows(np.zeros((1, 1))), 1
    )
    df = embeddings(
        spark, [(0, [float(value)]) for value in (-root, root + 1, 2**40, 1e100)]
    )
    assert [row[0] for row in df.select(model.deviation("embedding")).collect()] == [
        root * root,
        None,
        None,
        None,
    ]


def test_identity_error_detects_drift(spark):
    isotropic_vectors = [[1.0, 0.0], [-1.0, 0.0], [0.0, 1.0], [0.0, -1.0]]
    model = whitening.fit(embeddings(spark, list(enumerate(isotropic_vectors))), 2)
    for scale, expected in ((1, 0), (2, 3)):
        scaled_df = embeddings(
            spark,
            [(0, [scale * entry for entry in vector]) for vector in isotropic_vectors],
        )
        actual = whitening.identity_error(
            scaled_df.select(model.whiten("embedding").alias("white")), "white"
        )
        assert actual == pytest.approx(expected, abs=1e-12)


@pytest.mark.parametrize(
    ("count", "coding"),
    [(30, FixedPointQuantiser(1024, 100_000)), (30, None), (1, None), (0, None)],
)
def test_saved_model_round_trips_exactly(spark, tmp_path, count, coding):
    rows = np.random.default_rng(0).standard_normal((count, 5 * bool(count)))
    model = whitening.WhiteningModel.of_moments(
        whitening.Moments.of_rows(rows), 3, coding
    )
    model.write(spark, str(tmp_path / "model"))
    np.testing.assert_equal(
        vars(whitening.WhiteningModel.read(spark, str(tmp_path / "model"))), vars(model)
    )


@pytest.mark.parametrize("components", [0, 2, 6])
def test_reconstruction_error_equals_discarded_variance(spark, components):
    vectors = np.random.default_rng(0).integers(-500, 500, (80, 6)) / 1024
    quantiser = FixedPointQuantiser(1024, 100_000)
    model = whitening.WhiteningModel.of_moments(
        whitening.Moments.of_rows(quantiser.encode(vectors)), components, quantiser
    )
    df = embeddings(spark, [*enumerate(vectors.tolist()), *EDGE_CASE_VECTORS[:4]])
    restored = [
        row[0] for row in df.select(model.restore(model.whiten("embedding"))).collect()
    ]
    discarded_variance = np.linalg.eigvalsh(np.cov(vectors.T, bias=True))[
        : 6 - components
    ].sum()
    assert np.square(restored[:-4] - vectors).sum() / len(vectors) == pytest.approx(
        discarded_variance, abs=1e-12
    )
    assert restored[-4:] == [None] * 4
