import math

import numpy as np
import pytest

from shelfcast.errors import DataQualityError, SettingsError
from shelfcast.llm.eigen import refined_eigenpairs
from shelfcast.llm.queries import whitened_components
from shelfcast.llm.whitening import Moments, Whitening
from shelfcast.sources.folders import Folder
from tests.support import collect_by_key, frame

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"
SPECTRA = {
    "apart": np.linspace(1, 50, 40),
    "closer than single precision": np.repeat([1.0, 2.0, 7.0], 12)
    + 1e-9 * np.arange(36),
    "clusters within clusters": 1
    + np.cumsum(np.tile([1e-13, 1e-10, 1e-7, 1e-5, 1e-3], 8)),
    "tied": np.repeat([0.0, 3.0, 5.0], 10),
    "all equal": np.full(12, 4.0),
    "graded": np.logspace(-14, 0, 60),
    "beyond the range of single precision": 1e200 * np.linspace(1, 2, 8),
    "wide": 1 / np.arange(1, 385) ** 2,
    "one": np.array([2.0]),
    "zero": np.zeros(3),
}


def make_matrix_with_spectrum(values):
    basis = np.linalg.qr(
        np.random.default_rng(len(values)).normal(size=(len(values), len(values)))
    )[0]
    matrix = (basis * values) @ basis.T
    return (matrix + matrix.T) / 2, basis


@pytest.mark.parametrize("name", SPECTRA)
def test_single_precision_eigenpairs_are_refined_to_double_precision(name, monkeypatch):
    original_eigh, (matrix, _) = np.linalg.eigh, make_matrix_with_spectrum(
        SPECTRA[name]
    )

    def float32_only_eigh(input_matrix):
        assert input_matrix.dtype == np.float32
        return original_eigh(input_matrix)

    monkeypatch.setattr(np.linalg, "eigh", float32_only_eigh)
    values, vectors = refined_eigenpairs(matrix)

    tolerance = 2e-14 * SPECTRA[name].max()
    assert np.abs(values - np.sort(SPECTRA[name])[::-1]).max() <= tolerance
    assert np.abs(matrix @ vectors - vectors * values).max() <= tolerance
    assert np.abs(vectors.T @ vectors - np.eye(len(matrix))).max() < 2e-14


def test_refinement_resolves_eigenvectors_indistinguishable_in_single_precision():
    matrix, basis = make_matrix_with_spectrum(SPECTRA["closer than single precision"])

    def compute_min_alignment(vectors):
        return np.abs(np.einsum("ij,ij->j", vectors, basis)).min()

    assert compute_min_alignment(np.linalg.eigh(matrix.astype(np.float32))[1]) < 0.5
    assert compute_min_alignment(refined_eigenpairs(matrix)[1][:, ::-1]) > 1 - 1e-9


def assert_report(report_df, vectors, n_components):
    """Assert that the ``whitened_components`` output matches NumPy, given the valid vectors keyed by id."""
    ids = sorted(vectors)
    matrix = np.array([vectors[key] for key in sorted(vectors)])
    distinct = np.unique(matrix, axis=0)
    offsets = len(distinct) * matrix - distinct.sum(axis=0)
    values, basis = (
        part[..., ::-1] for part in np.linalg.eigh(np.cov(distinct.T, bias=True))
    )
    expected = (
        offsets
        / len(distinct)
        @ basis[:, :n_components]
        / np.sqrt(values[:n_components])
    )

    table = report_df.toArrow().sort_by(
        [("vec_id", "ascending"), ("component", "ascending")]
    )
    actual = {
        name: table[name].to_numpy().reshape(len(ids), n_components)
        for name in table.column_names
    }
    assert (actual["vec_id"].T == ids).all() and (
        actual["component"] == np.arange(n_components) + 1
    ).all()
    assert (actual["n"] == len(distinct)).all() and (
        actual["deviation"].T == (offsets**2).sum(axis=1)
    ).all()
    signs = np.sign((actual["whitened"] * expected).sum(axis=0))
    assert np.abs(actual["whitened"] * signs - expected).max() < 1e-9
    assert (
        np.abs(actual["explained"] * values.sum() / values[:n_components] - 1).max()
        < 1e-12
    )
    assert (
        np.ptp(actual["identity_error"]) == 0 and actual["identity_error"].max() < 1e-12
    )


def test_report_matches_numpy_with_large_offset_duplicate_vectors_and_invalid_rows(
    spark,
):
    rng = np.random.default_rng(1)
    matrix = (rng.normal(size=(400, 10)) @ rng.normal(size=(10, 10)) * 20).astype(
        int
    ) + 1_000_000
    vectors = dict(enumerate(matrix.tolist() + [matrix[0].tolist()] * 200))
    invalid = [(-1, None), (-2, []), (-3, [1, None] + [1] * 8), (-4, [1, 2, 3])]
    df = frame(
        spark,
        "vec_id long, embedding array<long>, whitened int, deviation int",
        [*vectors.items(), *invalid],
    )
    assert_report(whitened_components(df.repartition(7), 6), vectors, 6)


def test_moments_are_numerically_stable_with_large_offset(spark):
    matrix = np.random.default_rng(2).integers(-64, 64, (3000, 5)) / 64
    moments = Moments.of(
        frame(
            spark, EMBEDDINGS_SCHEMA, list(enumerate((matrix + 1e9).tolist()))
        ).repartition(6)
    )
    assert (
        moments.count == 3000
        and np.abs(moments.covariance - np.cov(matrix.T, bias=True)).max() < 1e-14
    )


def test_transform_returns_null_for_invalid_vectors_and_drops_zero_variance_components(
    spark,
):
    coplanar = [
        (0, [1.0, 0.0, 0.1]),
        (1, [-1.0, 0.0, 0.1]),
        (2, [0.0, 2.0, 0.1]),
        (3, [0.0, -2.0, 0.1]),
    ]
    invalid = [
        (4, None),
        (5, [math.nan, 0.0, 0.0]),
        (6, [0.0, math.inf, 0.0]),
        (7, [None, 1.0, 1.0]),
        (None, [1.0]),
    ]
    df = frame(
        spark,
        "vec_id long, `my.vector` array<double>, computed int, v int",
        coplanar + invalid,
    )
    whitening = Whitening.fit(df, vector="my.vector")
    sqrt2 = math.sqrt(2)
    whitened_df = whitening.transform(df, "my.vector")

    assert whitened_df.columns == [
        *df.columns,
        "whitened",
    ] and whitening.explained == pytest.approx([0.8, 0.2])
    expected = [[0, sqrt2], [0, -sqrt2], [sqrt2, 0], [-sqrt2, 0]]
    assert collect_by_key(whitened_df, "vec_id", "whitened") == dict(
        enumerate(map(pytest.approx, expected))
    ) | dict.fromkeys([4, 5, 6, 7, None])
    assert whitening.identity_error(
        df.filter("vec_id < 2"), "my.vector"
    ) == pytest.approx(1)


@pytest.mark.parametrize(
    "rows",
    [[], [(0, None)], [(0, [3, 4]), (1, [3, 4])]],
    ids=["empty", "null", "one vector"],
)
def test_zero_variance_input_returns_no_rows(spark, rows):
    embeddings_df = frame(spark, "vec_id long, embedding array<long>", rows)
    assert whitened_components(embeddings_df).collect() == []
    with pytest.raises(SettingsError):
        Whitening.fit(embeddings_df, 0)


def test_incremental_fit_from_saved_moments_matches_full_fit(spark, out):
    vectors = 1e6 + np.random.default_rng(4).normal(size=(300, 5)) * [1, 2, 3, 5, 8]
    vectors[200:] += [4, 0, -3, 0, 1]
    df = frame(spark, EMBEDDINGS_SCHEMA, list(enumerate(vectors.tolist())))
    folder = Folder(spark, str(out))
    empty_moments = Moments.of(df.filter("false"))
    (empty_moments + Moments.of(df.filter("vec_id < 200"))).save(folder / "moments")
    pooled = (
        Moments.load(folder / "moments")
        + Moments.of(df.filter("vec_id >= 200"))
        + empty_moments
    )

    assert pooled.count == 300 and pooled.mean == pytest.approx(
        vectors.mean(axis=0), rel=1e-14
    )
    assert pooled.covariance == pytest.approx(np.cov(vectors.T, bias=True), abs=1e-8)
    fitted = Whitening.from_moments(pooled, 3)
    fitted.save(folder / "model")
    reloaded = Whitening.load(folder / "model")
    assert all(
        np.array_equal(value, getattr(reloaded, name))
        for name, value in vars(fitted).items()
    )
    assert reloaded.identity_error(df) < 1e-8

    with pytest.raises(DataQualityError, match="cannot be pooled"):
        pooled + Moments(1, np.zeros(2), np.zeros((2, 2)))
    with pytest.raises(DataQualityError, match="nothing has been published"):
        Whitening.load(folder / "absent")
