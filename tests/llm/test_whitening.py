"""Compare contour integration with a dense eigensolver, and whitened embeddings with NumPy."""

from __future__ import annotations

import numpy as np
import pytest

from catchwork.llm import queries, whitening
from catchwork.llm.feast import (
    InertiaCounter,
    MissingEigenvaluesError,
    eigenpairs,
    find_top_intervals,
)
from catchwork.llm.whitening import fit_whitening, identity_error, whiten
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    counted,
    embeddings,
    invalid_vectors,
)
from tests.support import data_dir, read_rows

SPECTRA = {
    "flat": np.linspace(1, 1.2, 64),
    "steep": 0.5 ** np.arange(24),
    "tied": np.array([5, 3, 3, 3, 3 + 1e-13, 3 - 1e-9, *[1] * 14]),
    "identity": np.ones(12),
    "low_rank": np.array([2, 1, *[0] * 30]),
    "single": np.ones(1),
}


def make_covariance(spectrum: np.ndarray) -> np.ndarray:
    rotation, _ = np.linalg.qr(
        np.random.default_rng(1).standard_normal((len(spectrum),) * 2)
    )
    return rotation * (spectrum / spectrum.sum()) @ rotation.T


@pytest.mark.parametrize("name", SPECTRA)
@pytest.mark.parametrize("wanted", [1, 4, 100])
def test_intervals_contain_all_leading_eigenpairs(name, wanted):
    for matrix in make_covariance(SPECTRA[name]), np.diag(
        SPECTRA[name] / SPECTRA[name].sum()
    ):
        solutions = [
            eigenpairs(matrix, interval)
            for interval in find_top_intervals(matrix, wanted)
        ]
        values, vectors = map(np.concatenate, zip(*solutions))
        assert (
            min(wanted, np.count_nonzero(SPECTRA[name]))
            <= len(values)
            <= np.count_nonzero(SPECTRA[name])
        )
        assert np.sort(values) == pytest.approx(
            np.linalg.eigvalsh(matrix)[-len(values) :], abs=1e-14
        )
        assert np.abs(vectors @ matrix - values[:, None] * vectors).max() < 1e-14
        assert np.abs(vectors @ vectors.T - np.eye(len(values))).max() < 1e-9


def test_inertia_counts_eigenvalues_and_detects_missing_ones():
    matrix = make_covariance(SPECTRA["flat"])
    shifts = np.sort(np.random.default_rng(2).uniform(0.013, 0.018, 30))
    assert (
        InertiaCounter(matrix).between(shifts).tolist()
        == np.histogram(np.linalg.eigvalsh(matrix), shifts)[0].tolist()
    )
    interval = max(find_top_intervals(matrix, 8), key=lambda interval: interval.count)
    assert interval.subspace < len(matrix) / 4
    with pytest.raises(MissingEigenvaluesError):
        eigenpairs(matrix, interval._replace(subspace=interval.count - 1))


def test_whiten_gives_identity_covariance_and_null_for_invalid_vectors(spark):
    rng = np.random.default_rng(3)
    vectors = 1e7 + rng.standard_normal((300, 6)) @ rng.standard_normal((6, 6))
    vectors = np.vstack([vectors, vectors[:1].repeat(100, axis=0)])
    df = embeddings(
        spark,
        [
            (n, vector, 0)
            for n, vector in enumerate([*vectors.tolist(), *invalid_vectors(6)])
        ],
    )
    model = fit_whitening(df)
    assert model.variances == pytest.approx(
        np.linalg.eigvalsh(np.cov(vectors.T, bias=True))[::-1], rel=1e-6
    )
    result = whiten(df.withColumnRenamed("label", "whitened"), model)
    actual = [row.whitened for row in result.orderBy("vec_id").collect()]
    assert actual[len(vectors) :] == [None] * 5
    assert (
        np.abs(np.cov(np.array(actual[: len(vectors)]).T, bias=True) - np.eye(6)).max()
        < 1e-6
    )
    assert result.columns == [
        "vec_id",
        "embedding",
        "whitened",
        *CONFLICTING_COLUMN_NAMES,
    ]
    assert (
        identity_error(df, model)
        < 1e-6
        < 0.01
        < identity_error(df.where("vec_id < 300"), model)
    )


def test_fit_rejects_vectors_exceeding_max_dimensions(spark, monkeypatch):
    monkeypatch.setattr(whitening, "MOST_DIMENSIONS", 2)
    with pytest.raises(ValueError, match="3 dimensions"):
        fit_whitening(embeddings(spark, [(1, [1.0, 2.0, 3.0], 0)]))


def assert_equals_numpy(actual: list, rows: list[tuple[int, list]]) -> None:
    dim = max(len(vector) for _, vector in rows)
    quantised = np.floor(
        256 * np.array([vector + [0] * (dim - len(vector)) for _, vector in rows])
    ).astype(int)
    distinct = np.unique(quantised, axis=0)
    variances, components = (
        part[..., ::-1] for part in np.linalg.eigh(np.cov(distinct.T, bias=True))
    )
    n_components = min(4, np.count_nonzero(variances > 1e-6))
    expected = (
        (quantised - distinct.mean(axis=0))
        @ components[:, :n_components]
        / np.sqrt(variances[:n_components])
    )
    deviations = (
        ((len(distinct) * quantised - distinct.sum(axis=0)) ** 2).sum(axis=1).tolist()
    )
    assert len(actual) == n_components * len(rows)
    for component in range(n_components):
        component_rows = sorted(row for row in actual if row.component == component + 1)
        assert [row[:4] for row in component_rows] == [
            (i, component + 1, len(distinct), d) for (i, _), d in zip(rows, deviations)
        ]
        whitened = np.array([row.whitened for row in component_rows])
        assert whitened * np.sign(whitened @ expected[:, component]) == pytest.approx(
            expected[:, component], abs=1e-9
        )
        assert [row.explained for row in component_rows] == pytest.approx(
            [variances[component] / variances.sum()] * len(component_rows)
        )
    assert (
        len({row.identity_error for row in actual}) == 1
        and actual[0].identity_error < 1e-12
    )


def test_query_matches_dense_eigensolver(spark):
    rows = sorted(
        (row["vec_id"], row["embedding"])
        for row in read_rows(data_dir("sf0.01"), "embeddings")
    )
    assert_equals_numpy(
        queries.whitened_embeddings(spark, data_dir("sf0.01")).collect(), rows
    )


def test_query_fits_on_distinct_vectors_and_drops_zero_variance_components(
    spark, tmp_path
):
    valid_rows = [
        (1, [0.5, -0.25, 0.0]),
        (1, [0.5, -0.25, 0.0]),
        (2, [0.5001, -0.25, -0.0]),
        (3, [1.0]),
        (4, []),
    ]
    rows = [(*row, None) for row in valid_rows] + [
        (9, vector, 0) for vector in invalid_vectors(3)
    ]
    embeddings(spark, rows).write.parquet(str(tmp_path / "embeddings.parquet"))
    assert_equals_numpy(
        queries.whitened_embeddings(spark, str(tmp_path)).collect(), valid_rows
    )


@pytest.mark.parametrize(
    "vectors", [[], [[0.1, 0.7]] * 3], ids=["no_rows", "equal_rows"]
)
def test_query_returns_no_components_for_zero_variance(spark, tmp_path, vectors):
    embeddings(spark, [(1, vector, 0) for vector in vectors]).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    assert counted(queries.whitened_embeddings(spark, str(tmp_path))) == {}
