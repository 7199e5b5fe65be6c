"""Queries for PCA of the preprocessed features and the k-means codebook fitted in PCA space."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarescore.operators.codebook import assign, codebook_table, fit_codebook
from rarescore.operators.vectors import apply_stages
from rarescore.packing import unpack_features
from rarescore.plans.features import Preparation
from rarescore.plans.settings import CODEBOOK_FOREST
from rarescore.queries.common import resolve_output_folder, read_pooled_table
from rarescore.session import checkpoint, create_small_table
from rarescore.sources.tables import write_table

N_COMPONENTS = CODEBOOK_FOREST.features.n_components


def pca_explained_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the explained variance of each component, to help choose how many to keep."""
    components = _build_preprocessor(spark, data_dir).components
    explained = components.explained
    rows = zip(components.eigenvalues, explained, explained.cumsum(), strict=True)
    return create_small_table(
        spark,
        ((component_no, *row) for component_no, row in enumerate(rows, 1)),
        "component int, eigenvalue double, explained double, cumulative double",
    )


def pca_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each selected feature's loadings on the top principal components."""
    preprocessor = _build_preprocessor(spark, data_dir)
    feature_names = preprocessor.z_scores.output_names
    rows = (
        (component_no, name, loading)
        for component_no, loadings in enumerate(
            preprocessor.components.top(N_COMPONENTS).loadings, 1
        )
        for name, loading in zip(feature_names, loadings, strict=True)
    )
    return create_small_table(
        spark, rows, "component int, feature string, loading double"
    )


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project every valid customer row onto the top principal components."""
    return unpack_features(_project_onto_components(spark, data_dir))


def kmeans_codebook(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and write a codebook in PCA space, and return each cluster's size and squared error."""
    output = resolve_output_folder(spark, output)
    points = checkpoint(_project_onto_components(spark, data_dir).select("features"))
    codebook = fit_codebook(
        points, CODEBOOK_FOREST.features.n_centroids, CODEBOOK_FOREST.seed
    )
    centroids = write_table(codebook_table(spark, codebook), output, "codebook")
    cluster_stats = (
        assign(points, codebook)
        .groupBy("centroid_id")
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr("sum(distance * distance) AS squared_error"),
        )
    )
    return centroids.join(cluster_stats, "centroid_id", "left").fillna(0)


def _build_preprocessor(spark: SparkSession, data_dir: str) -> Preparation:
    return Preparation(
        read_pooled_table(spark, data_dir), CODEBOOK_FOREST, staged=False
    )


def _project_onto_components(spark: SparkSession, data_dir: str) -> DataFrame:
    preprocessor = _build_preprocessor(spark, data_dir)
    stages = [preprocessor.z_scores, preprocessor.components.top(N_COMPONENTS)]
    return apply_stages(preprocessor.packed.drop("target"), stages)
