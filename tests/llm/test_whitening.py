import numpy as np
import pytest

from tests.helpers import rows
from tests.llm import embeddings
from tonemill.llm import whitening
from tonemill.llm.lanczos import compute_truncated_svd
from tonemill.llm.whitening import fit_whitening, load_whitening
from tonemill.session import changed_settings

SPECTRA = {
    "flat": np.linspace(1.1, 1, 64),
    "steep": 0.6 ** np.arange(64),
    "all equal": np.ones(64),
    "repeated": np.repeat([5, 4, 3, 2, 1, 0.5, 0.2, 0.1], 8),
    "one twin": np.sort(np.append(0.9 ** np.arange(199), 0.9**12))[::-1],
    "one zero": np.append(np.linspace(1.1, 1, 63), 0),
    "low rank": np.append([3, 2, 1], np.zeros(61)),
}


def decompose_synthetic_matrix(spectrum, k=16):
    """Run truncated SVD on a synthetic matrix with the given singular values.

    Return the squared singular values, right singular vectors, Gram matrix and number of passes.
    """
    rng, passes = np.random.default_rng(0), []
    left, right = (
        np.linalg.qr(rng.normal(size=(n, len(spectrum))))[0]
        for n in (500, len(spectrum))
    )
    matrix = left * spectrum @ right.T

    def compute_products(weights):
        passes.append(u := matrix @ weights)
        return u @ u, u @ matrix

    return (
        *compute_truncated_svd(
            compute_products, len(spectrum), np.square(matrix).sum(), k
        ),
        matrix.T @ matrix,
        len(passes),
    )


@pytest.mark.parametrize("name", SPECTRA)
def test_truncated_svd_is_accurate_to_double_precision(name):
    eigenvalues, eigenvectors, gram, _ = decompose_synthetic_matrix(SPECTRA[name])
    np.testing.assert_allclose(
        eigenvalues, np.trim_zeros(SPECTRA[name][:16]) ** 2, rtol=1e-9
    )
    np.testing.assert_allclose(
        eigenvectors @ eigenvectors.T, np.eye(len(eigenvalues)), atol=1e-13
    )
    np.testing.assert_allclose(
        eigenvectors @ gram,
        eigenvalues[:, None] * eigenvectors,
        atol=1e-13 * eigenvalues[0],
    )


def test_decaying_spectrum_converges_in_far_fewer_passes_than_dimensions():
    assert decompose_synthetic_matrix(1 / np.arange(1, 401), k=8)[-1] < 60


def test_edge_case_whitening_matches_pca_of_distinct_valid_vectors(spark, monkeypatch):
    monkeypatch.setattr(whitening, "MIN_PART_NUMBERS", 300)
    df = embeddings.make_embeddings_df(spark, embeddings.awkward())
    with changed_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        fitted = fit_whitening(df, 4)
    valid = {
        tuple(vector)
        for _, vector, _ in embeddings.awkward()
        if embeddings.is_valid_vector(vector, embeddings.EMBEDDING_DIM)
    }
    distinct = np.array(list(valid))
    variances, eigenvectors = (
        values[..., ::-1] for values in np.linalg.eigh(np.cov(distinct.T, bias=True))
    )
    eigenvectors = eigenvectors * np.sign(
        eigenvectors.max(axis=0) + eigenvectors.min(axis=0)
    )
    assert fitted.centre.n == len(distinct) and fitted.identity_error < 1e-12
    np.testing.assert_allclose(fitted.explained, variances[:4] / variances.sum())

    actual = rows(fitted.apply(df))
    assert len(actual) == len(embeddings.awkward()) and actual[0]["a.b"] == "extra"
    for row in actual:
        if embeddings.is_valid_vector(row["embedding"], embeddings.EMBEDDING_DIM):
            expected = (
                (row["embedding"] - distinct.mean(axis=0))
                @ eigenvectors
                / np.sqrt(variances)
            )
            assert row["whitened"] == pytest.approx(expected[:4], abs=1e-10)
        else:
            assert row["whitened"] is None


def test_collinear_vectors_with_large_offset_yield_one_accurate_component(spark):
    collinear_df = spark.range(3).selectExpr(
        "id", "array(1e15 + 3 * id, 1e15 + 4 * id, 7D) AS embedding"
    )
    fitted = fit_whitening(collinear_df)
    np.testing.assert_allclose(fitted.components, [[0.6, 0.8, 0]], atol=1e-14)
    actual = [row["whitened"] for row in rows(fitted.apply(collinear_df).orderBy("id"))]
    np.testing.assert_allclose(actual, [[-(1.5**0.5)], [0], [1.5**0.5]], atol=1e-14)


@pytest.mark.parametrize("n_copies", [0, 3])
def test_fewer_than_two_distinct_vectors_yield_no_components(spark, n_copies):
    df = embeddings.make_embeddings_df(spark, [(1, [0.1, 0.7], 0)] * n_copies)
    assert [row["whitened"] for row in rows(fit_whitening(df).apply(df))] == [
        []
    ] * n_copies


@pytest.mark.parametrize("n_vectors", [1, 20])
def test_loaded_model_matches_fitted_model_on_unseen_vectors(
    spark, tmp_path, n_vectors
):
    vectors = embeddings.numbered(np.random.default_rng(0).normal(size=(30, 2)))
    fitted = fit_whitening(embeddings.make_embeddings_df(spark, vectors[:n_vectors]))
    fitted.save(spark, tmp_path)
    loaded = load_whitening(spark, tmp_path)
    unseen_df = embeddings.make_embeddings_df(spark, vectors[20:]).coalesce(1)
    assert (loaded.form, loaded.centre.n, loaded.identity_error) == (
        fitted.form,
        n_vectors,
        fitted.identity_error,
    )
    for name in ("components", "deviations", "explained"):
        np.testing.assert_array_equal(getattr(loaded, name), getattr(fitted, name))
    actual, expected = (
        [row["whitened"] for row in rows(model.apply(unseen_df))]
        for model in (loaded, fitted)
    )
    np.testing.assert_allclose(actual, expected, rtol=0, atol=1e-14)
