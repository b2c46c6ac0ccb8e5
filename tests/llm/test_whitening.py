"""Test FEAST contour integration and whitening against NumPy's dense eigensolver. All vectors are synthetic."""

import math

import numpy as np
import pytest

from ratecast.llm import feast, jobs
from ratecast.llm.feast import (
    InertiaCounter,
    eigenpairs_in_interval,
    largest_eigenpairs,
)
from ratecast.llm.whitening import Moments, Whitening
from tests.support import make_df, collect_sorted_tuples

EMBEDDINGS_SCHEMA = (
    "vec_id bigint, embedding array<float>, whitened string, vector string, n string"
)

SPECTRA = {
    "crowded": np.linspace(1, 0.8, 64),
    "steep": 10.0 ** -np.arange(0, 20, 0.5),
    "one far above a crowd": [1e7, *np.linspace(1, 0.9, 50)],
    "tied across the cut": [5, 4, 3, 3, 3, 3, 1, 1],
    "all tied": np.ones(40),
    "nearly tied": 1 + 1e-9 * np.arange(40),
    "low rank": [2, 1, *[0] * 40],
    "one dimension": [3],
}


def make_matrix_with_spectrum(eigenvalues):
    rotation = np.linalg.qr(
        np.random.default_rng(2).standard_normal((len(eigenvalues), len(eigenvalues)))
    ).Q
    matrix = rotation * eigenvalues @ rotation.T
    return (matrix + matrix.T) / 2


@pytest.mark.parametrize("rotated", [True, False])
@pytest.mark.parametrize("name", SPECTRA)
def test_largest_eigenpairs_are_accurate_to_double_precision(name, rotated):
    spectrum = np.sort(SPECTRA[name])[::-1].astype(float)
    matrix = make_matrix_with_spectrum(spectrum) if rotated else np.diag(spectrum)
    eigenvalues, eigenvectors = largest_eigenpairs(matrix, 4)
    assert eigenvalues == pytest.approx(
        spectrum[spectrum > 0][:4], rel=0, abs=1e-13 * spectrum[0]
    )
    assert (
        np.abs(matrix @ eigenvectors - eigenvectors * eigenvalues).max()
        < 1e-13 * spectrum[0]
    )
    assert np.abs(eigenvectors.T @ eigenvectors - np.eye(len(eigenvalues))).max() < 1e-6


def test_finds_all_eigenpairs_across_multiple_intervals():
    matrix = np.cov(np.random.default_rng(3).standard_normal((100, 400)))
    expected_eigenvalues, expected_eigenvectors = np.linalg.eigh(matrix)
    eigenvalues, eigenvectors = largest_eigenpairs(matrix, 100)
    assert eigenvalues == pytest.approx(expected_eigenvalues[::-1], rel=1e-12)
    assert np.abs(eigenvectors.T @ expected_eigenvectors[:, ::-1]) == pytest.approx(
        np.eye(100), abs=1e-10
    )


def test_inertia_counts_eigenvalues_and_detects_missing_eigenpair(monkeypatch):
    matrix = make_matrix_with_spectrum([0.4, 0.25, 0.25, 0.1, 0])
    inertia = InertiaCounter(matrix)
    assert [inertia.above(shift) for shift in (1, 0.3, 0.2, 0.05, -1)] == [
        0,
        1,
        3,
        4,
        5,
    ]
    original_project = feast._project
    monkeypatch.setattr(feast, "_project", lambda *args: original_project(*args)[:, :1])
    with pytest.raises(ArithmeticError, match="Found 1 of the 2"):
        eigenpairs_in_interval(matrix, inertia, 0.25, 0.05)


def test_whitening_is_precise_with_large_mean_and_returns_null_for_invalid_vectors(
    spark,
):
    points = (
        np.random.default_rng(4).standard_normal((500, 6)) * [5, 4, 3, 2, 1, 1] + 1e8
    )
    invalid_rows = [
        (500, None),
        (501, [1.0, None]),
        (502, [math.nan]),
        (503, [-math.inf] * 6),
    ]
    df = make_df(
        spark,
        "id int, embedding array<double>",
        [*enumerate(points.tolist()), *invalid_rows],
    ).repartition(5)
    model = Whitening.fit(df, components=3)
    assert model.moments.covariance == pytest.approx(
        np.cov(points.T, bias=True), rel=1e-9
    )
    whitened = [
        vector
        for _, vector in collect_sorted_tuples(
            model.transform(df).select("id", "whitened")
        )
    ]
    assert np.cov(np.array(whitened[:500]).T, bias=True) == pytest.approx(
        np.eye(3), abs=1e-9
    )
    assert whitened[500:] == [None] * 4
    assert (
        model.identity_error(df)
        < 1e-9
        < 0.01
        < model.identity_error(df.filter("id < 50"))
    )


def test_short_vectors_are_zero_padded_and_deviations_are_exact_or_null(spark):
    df = make_df(
        spark, "v array<bigint>", [([2**61 + 1, 3],), ([2**61],), ([2**61 + 2, 0],)] * 2
    )
    moments = Moments.of(df, "v")
    assert (moments.count, moments.sums) == (6, (6 * 2**61 + 6, 6))
    test_df = df.distinct().union(make_df(spark, "v array<bigint>", [([],)]))
    assert collect_sorted_tuples(test_df.select(moments.deviation("v"))) == [
        (None,),
        (72,),
        (72,),
        (144,),
    ]


def collect_whitened_rows(spark, folder, rows):
    make_df(spark, EMBEDDINGS_SCHEMA, rows).write.parquet(
        f"{folder}/embeddings.parquet"
    )
    return collect_sorted_tuples(jobs.whiten_embeddings(spark, str(folder)))


def test_job_matches_numpy_reference_fitted_on_distinct_quantised_vectors(
    spark, tmp_path
):
    points = (
        np.random.default_rng(5).standard_normal((300, 16)).astype(np.float32).tolist()
    )
    valid_rows = [
        *enumerate(points),
        *[(7, points[7])] * 100,
        (None, points[8]),
        (9, [-0.0] * 16),
        (301, [0.001] * 16),
    ]
    result = collect_whitened_rows(
        spark,
        tmp_path,
        [*valid_rows, (400, None), (401, [None] * 16), (402, [math.inf] * 16)],
    )

    quantised = [
        (vec_id, tuple(math.floor(256 * entry) for entry in vector))
        for vec_id, vector in valid_rows
    ]
    distinct_vectors = np.array(list({x for _, x in quantised}))
    covariance = np.cov(distinct_vectors.T, bias=True)
    n = len(distinct_vectors)
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    expected = []
    for vec_id, x in quantised:
        deviation = int(((n * np.array(x) - distinct_vectors.sum(axis=0)) ** 2).sum())
        for k in range(1, 5):
            axis = eigenvectors[:, -k] * np.sign(max(eigenvectors[:, -k], key=abs))
            whitened = (
                (x - distinct_vectors.mean(axis=0)) @ axis / math.sqrt(eigenvalues[-k])
            )
            expected.append(
                (
                    vec_id,
                    k,
                    n,
                    deviation,
                    whitened,
                    eigenvalues[-k] / np.trace(covariance),
                    0,
                )
            )
    expected.sort(key=lambda row: (row[0] is not None, *row))
    assert [row[:4] for row in result] == [row[:4] for row in expected] and n == 301
    assert np.array([row[4:] for row in result]) == pytest.approx(
        np.array([row[4:] for row in expected]), abs=1e-11
    )


@pytest.mark.parametrize(("n_vectors", "n_rows"), [(0, 0), (1, 0), (2, 2), (3, 6)])
def test_component_count_is_limited_by_vector_count(spark, tmp_path, n_vectors, n_rows):
    assert (
        len(
            collect_whitened_rows(
                spark, tmp_path, list(enumerate(np.eye(8)[:n_vectors].tolist()))
            )
        )
        == n_rows
    )
