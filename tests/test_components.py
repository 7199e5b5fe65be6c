import numpy as np
import pytest

from rarescore.errors import InputError
from rarescore.operators.components import PrincipalComponents, Projection
from rarescore.queries import components
from tests.support import load, pooled_z_scores


@pytest.fixture(scope="module")
def z_scores(invented_dir):
    return pooled_z_scores(invented_dir)


@pytest.fixture(scope="module")
def decomposition(z_scores):
    """Compute reference eigenvalues and top loadings independently, using SVD of the full table."""
    _, singular_values, vectors = np.linalg.svd(z_scores, full_matrices=False)
    top_loadings = vectors[:8] * np.sign(vectors[:8].sum(axis=1, keepdims=True))
    return singular_values**2 / (len(z_scores) - 1), top_loadings


def test_explained_variance(spark, invented_dir, decomposition):
    eigenvalues, _ = decomposition
    report = components.pca_explained_variance(spark, invented_dir).toPandas()
    assert list(report.component) == list(range(1, len(eigenvalues) + 1))
    np.testing.assert_allclose(report.eigenvalue, eigenvalues, atol=1e-9)
    np.testing.assert_allclose(
        report.explained, eigenvalues / len(eigenvalues), atol=1e-9
    )
    np.testing.assert_allclose(report.cumulative, report.explained.cumsum())


def test_loadings(spark, invented_dir, z_scores, decomposition):
    report = components.pca_loadings(spark, invented_dir).toPandas()
    loadings = report.pivot(index="component", columns="feature", values="loading")
    assert set(loadings.columns) == set(z_scores.columns)
    np.testing.assert_allclose(loadings[z_scores.columns], decomposition[1], atol=1e-9)


def test_projection(spark, invented_dir, z_scores, decomposition):
    points = (
        components.pca_projection(spark, invented_dir)
        .toPandas()
        .set_index(["is_train", "id"])
    )
    assert len(points) == len(z_scores)
    np.testing.assert_allclose(
        points.loc[z_scores.index], z_scores @ decomposition[1].T, atol=1e-8
    )


def test_kmeans_codebook(spark, invented_dir, output, z_scores, decomposition):
    report = components.kmeans_codebook(spark, invented_dir, output).toPandas()
    report = report.sort_values("centroid_id")
    centers = report.filter(like="pc").to_numpy()
    points = z_scores.to_numpy() @ decomposition[1].T
    squared_distances = np.square(points[:, None] - centers).sum(axis=2)
    nearest = squared_distances.argmin(axis=1)
    assert list(report.centroid_id) == list(range(len(report)))
    assert list(report.n_rows) == list(np.bincount(nearest, minlength=len(centers)))
    squared_errors = np.bincount(nearest, squared_distances.min(axis=1), len(centers))
    np.testing.assert_allclose(report.squared_error, squared_errors, atol=1e-6)
    assert squared_errors.sum() < 0.1 * np.square(points).sum()
    stored = load(output, "codebook").sort_values("centroid_id")
    np.testing.assert_array_equal(stored.filter(like="pc"), centers)


def test_codebook_has_expected_size_and_nearly_converges_on_supplied_data(
    spark, supplied_dir
):
    centers = (
        components.kmeans_codebook(spark, supplied_dir).toPandas().filter(like="pc")
    )
    points = components.pca_projection(spark, supplied_dir).toPandas().filter(like="pc")
    squared_distances = np.square(points.to_numpy()[:, None] - centers.to_numpy()).sum(
        axis=2
    )
    residuals = points - points.groupby(squared_distances.argmin(axis=1)).transform(
        "mean"
    )
    assert 270 <= len(centers) <= 300
    assert (
        np.square(residuals.to_numpy()).sum()
        > 0.95 * squared_distances.min(axis=1).sum()
    )


def test_projection_is_bitwise_identical_across_row_positions_and_batch_sizes():
    rng = np.random.default_rng(3)
    project = Projection(rng.normal(size=(8, 207)))
    row = rng.normal(size=207)
    projected = np.vstack(
        [project(np.tile(row, (n_rows, 1))) for n_rows in (1, 2, 7, 511, 512)]
    )
    assert (projected == projected[0]).all()


def test_rejects_more_components_than_features():
    with pytest.raises(InputError, match="8 principal components of 3"):
        PrincipalComponents(np.ones(3), np.eye(3)).top(8)
