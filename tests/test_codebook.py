from math import nan

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from rarescore.errors import InputError
from rarescore.operators import codebook as codebooks
from rarescore.operators.codebook import (
    Codebook,
    encode,
    fit_codebook,
    load_codebook,
    filter_valid_points,
)
from rarescore.operators.vectors import from_vectors
from rarescore.packing import pack_features
from rarescore.plans.ensemble import draw_round_samples
from rarescore.plans.features import Preparation
from rarescore.plans.settings import CODEBOOK_FOREST
from rarescore.queries.codebook import refine_codebook, triangle_feature_scaling
from rarescore.queries.common import read_pooled_table
from rarescore.queries.streams import stream_triangle_encoding
from rarescore.sources.tables import read_table
from tests.invented_tables import POINT_FEATURES
from tests.support import PROCESSED_TABLES, RAW_TABLES, load, packed


def finite_points(pdf):
    return pdf[np.isfinite(pdf[POINT_FEATURES]).all(axis=1)]


def read_stored_vectors(spark, folder, name):
    return from_vectors(read_table(spark, folder, name)).toPandas()


def test_triangle_activations():
    codebook = Codebook(["x", "y"], np.arange(3), np.array([[0.0, 0], [3, 4], [6, 8]]))
    activations = codebook(np.array([[0.0, 0], [3, 4], [3, 0]]))
    expected = [[5, 0, 0], [0, 10 / 3, 0], [2.181335, 1.181335, 0]]
    np.testing.assert_allclose(activations, expected, atol=1e-6)


@settings(database=None, deadline=None)
@given(
    arrays(float, (24, 2), elements=st.integers(-3, 3)), st.sampled_from([0, 0.1, 1e9])
)
def test_nearest_centroid_is_exact_with_ties_and_large_offsets(grid, offset):
    points, centers = np.split(grid + offset, 2)
    expected = np.sqrt(np.square(points[:, None] - centers).sum(axis=2)).argmin(axis=1)
    assert list(Codebook(["x", "y"], np.arange(12), centers).nearest(points)) == list(
        expected
    )


def test_refinement_matches_reference_kmeans(spark, invented_dir, output):
    points = finite_points(pd.concat(load(invented_dir, name) for name in RAW_TABLES))[
        POINT_FEATURES
    ].to_numpy()
    initial_codebook = finite_points(load(invented_dir, "codebook")).sort_values(
        "centroid_id"
    )
    centers = initial_codebook[POINT_FEATURES].to_numpy()
    iterations = 0
    max_shift = 1
    while iterations < 20 and max_shift > 1e-4:
        nearest = np.square(points[:, None] - centers).sum(axis=2).argmin(axis=1)
        previous_centers = centers
        centers = centers.copy()
        iterations = iterations + 1
        for cluster in set(nearest):
            centers[cluster] = points[nearest == cluster].mean(axis=0)
        max_shift = np.linalg.norm(centers - previous_centers, axis=1).max()

    refined = (
        refine_codebook(spark, invented_dir, output)
        .toPandas()
        .sort_values("centroid_id")
    )
    assert list(refined.centroid_id) == list(initial_codebook.centroid_id)
    assert list(refined.n_rows) == list(np.bincount(nearest, minlength=len(centers)))
    assert set(refined.iterations) == {iterations}
    np.testing.assert_allclose(refined[POINT_FEATURES], centers, atol=1e-9)
    stored = load_codebook(read_table(spark, output, "codebook"))
    np.testing.assert_array_equal(stored.centers, refined[POINT_FEATURES])


def test_written_activations_are_z_scores_in_centroid_order(
    spark, invented_dir, output
):
    report = triangle_feature_scaling(spark, invented_dir, output).toPandas()
    vectors = np.vstack(read_stored_vectors(spark, output, "encoded").features)
    assert len(vectors) == sum(
        len(finite_points(load(invented_dir, name))) for name in RAW_TABLES
    )
    np.testing.assert_allclose(vectors.mean(axis=0), 0, atol=1e-9)
    np.testing.assert_allclose(
        vectors.max(axis=0), report.sort_values("centroid_id").max_z
    )


def test_forest_training_samples_are_z_scored_activations(spark, invented_dir):
    job_settings = CODEBOOK_FOREST.changed(n_centroids=12)
    preprocessor = Preparation(
        read_pooled_table(spark, invented_dir, PROCESSED_TABLES), job_settings
    )
    features = preprocessor.fit()
    points = features.packed.toPandas().set_index(["is_train", "id"]).features
    distances = np.linalg.norm(
        np.vstack(points)[:, None] - features.pending[0].centers, axis=2
    )
    pre_activations = distances.mean(axis=1)[:, None] - distances
    activations = pd.DataFrame(np.maximum(pre_activations, 0), points.index)
    z_scores = (activations - activations.mean()) / activations.std()
    sample = from_vectors(
        draw_round_samples(features, preprocessor.counts, job_settings)[0]
    ).toPandas()
    expected = z_scores.xs(True).loc[sample.id].fillna(0)
    np.testing.assert_allclose(np.vstack(sample.features), expected, atol=1e-6)


def test_streamed_encodings_are_stored_in_centroid_order(spark, invented_dir, output):
    stream_triangle_encoding(spark, invented_dir, output)
    points = finite_points(load(invented_dir, "scoring_rows")).sort_values("id")
    centers = finite_points(load(invented_dir, "codebook")).sort_values("centroid_id")[
        POINT_FEATURES
    ]
    distances = np.linalg.norm(
        points[POINT_FEATURES].to_numpy()[:, None] - centers.to_numpy(), axis=2
    )
    stored = read_table(spark, output, "encodings").orderBy("id").collect()
    assert [row.id for row in stored] == list(points.id)
    expected = np.maximum(distances.mean(axis=1)[:, None] - distances, 0)
    np.testing.assert_allclose(
        [list(row.activations) for row in stored], expected, atol=1e-9
    )


def test_fewer_distinct_points_than_centroids(spark):
    points_df = pack_features(
        spark.range(9).selectExpr("id", "id % 2 + 1 AS x", "5 AS y")
    )
    assert sorted(fit_codebook(points_df, 300, seed=1).centers.tolist()) == [
        [1, 5],
        [2, 5],
    ]


def test_encode_returns_no_rows_without_valid_centroids(spark):
    codebook = load_codebook(
        spark.createDataFrame([(0, nan)], "centroid_id long, x double")
    )
    points_df = filter_valid_points(
        packed(spark, [(1, 0.5)], "id long, x double"), codebook
    )
    assert encode(points_df, codebook).isEmpty()


def test_load_rejects_oversized_codebook(spark, monkeypatch):
    monkeypatch.setattr(codebooks, "MAX_CODEBOOK_VALUES", 10)
    with pytest.raises(InputError, match="at most 10 centroids"):
        load_codebook(spark.range(11).selectExpr("id AS centroid_id", "1D AS x"))
