"""K-means codebooks and the triangle encoding of Coates, Lee and Ng (AISTATS 2011).

A codebook is a model of bounded size. It is shipped to the tasks, so rows are not shuffled.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rarescore.errors import InputError
from rarescore.functions.expressions import all_finite, constant_array, has_null
from rarescore.functions.matrices import arrow_arrays, iter_feature_blocks
from rarescore.operators.statistics import sum_over_blocks
from rarescore.packing import (
    as_features_column,
    feature_names,
    filter_without_pushdown,
    non_feature_columns,
    pack_features,
    unpack_features,
)
from rarescore.session import checkpoint, create_small_table

MAX_CODEBOOK_VALUES = 1_000_000

# Points per chunk, small enough for their distances to fit in the fastest CPU caches.
DISTANCE_ROWS = 64

# An activation no larger than this is rounding noise and does not count as active.
ACTIVE_ABOVE = 1e-9


@dataclass(frozen=True, eq=False)
class Codebook:
    """Centroids in ascending id order. As a stage, it returns each row's triangle activations."""

    dimensions: Sequence[str]
    ids: np.ndarray
    centers: np.ndarray

    @property
    def output_names(self) -> list[str]:
        """Return one activation feature name per centroid."""
        return [f"centroid{centroid_id}" for centroid_id in self.ids]

    def id_at(self, index_col: str) -> Column:
        """Return the centroid id for the zero-based index in ``index_col``."""
        return F.get(constant_array(self.ids.tolist(), "bigint"), index_col)

    def __call__(self, points: np.ndarray) -> np.ndarray:
        """Encode a block of points."""
        return triangle_activations(self.distances(points))

    def distances(self, points: np.ndarray) -> np.ndarray:
        """Compute each point's Euclidean distance to each centroid from coordinate differences."""
        sq_distances = np.zeros((len(points), len(self.centers)))
        centers = self.centers.T.copy()
        buffer = np.empty_like(sq_distances[:DISTANCE_ROWS])
        for start in range(0, len(points), DISTANCE_ROWS):
            chunk = slice(start, start + DISTANCE_ROWS)
            sums = sq_distances[chunk]
            diffs = buffer[: len(sums)]
            for coordinates, center_coordinates in zip(
                points[chunk].T, centers, strict=True
            ):
                diffs[:] = coordinates[:, None]
                diffs -= center_coordinates
                sums += np.square(diffs, out=diffs)
        return np.sqrt(sq_distances, out=sq_distances)

    def nearest(self, points: np.ndarray) -> np.ndarray:
        """Return the index of each point's nearest centroid. Ties go to the lowest index.

        A single matrix product ranks the centroids. Points whose best candidates are within its
        rounding error fall back to exact distances.
        """
        sq_norms = np.square(self.centers).sum(axis=1)
        scores = points @ (-2 * self.centers.T)
        scores += sq_norms
        tolerance = 1e-12 * (np.square(points).sum(axis=1) + sq_norms.max())
        is_candidate = scores <= (scores.min(axis=1) + tolerance)[:, None]
        indices = is_candidate.argmax(axis=1)
        is_ambiguous = is_candidate.sum(axis=1) != 1
        indices[is_ambiguous] = self.distances(points[is_ambiguous]).argmin(axis=1)
        return indices

    def cluster_sums(self, points: np.ndarray) -> np.ndarray:
        """Sum the point coordinates per cluster, with the point count in the last column."""
        indices = self.nearest(points)
        weights = [*points.T, None]
        return np.column_stack(
            [np.bincount(indices, w, len(self.centers)) for w in weights]
        )


@dataclass(frozen=True, eq=False)
class Refinement:
    """A refitted codebook, its cluster sizes in the last iteration, and the iteration count."""

    codebook: Codebook
    sizes: np.ndarray
    iterations: int


def triangle_activations(distances: np.ndarray) -> np.ndarray:
    """Return the row's mean distance minus its distance to each centroid, clipped below at 0."""
    activations = distances.mean(axis=1, keepdims=True) - distances
    return np.maximum(activations, 0, out=activations)


def filter_valid_points(points: DataFrame, codebook: Codebook) -> DataFrame:
    """Keep rows whose features are all non-null and finite, or none if the codebook is empty.

    The packed features must match the codebook's dimensions.
    """
    if feature_names(points) != list(codebook.dimensions):
        raise InputError(
            f"points must have the features {', '.join(codebook.dimensions)}"
        )
    return _finite_points(points).filter(F.lit(len(codebook.ids) > 0))


def load_codebook(table: DataFrame) -> Codebook:
    """Load a codebook from a table with ``centroid_id`` and one column per dimension.

    Centroids with a null or non-finite coordinate are ignored.
    """
    dimensions = [name for name in table.columns if name != "centroid_id"]
    max_centroids = MAX_CODEBOOK_VALUES // len(dimensions)
    centroids = _finite_points(
        pack_features(table.withColumnRenamed("centroid_id", "id"), dimensions)
    )
    rows = centroids.orderBy("id").take(max_centroids + 1)
    if len(rows) > max_centroids:
        raise InputError(
            f"a codebook of this width can have at most {max_centroids} centroids"
        )
    centers = np.array([row.features for row in rows]).reshape(-1, len(dimensions))
    return Codebook(dimensions, np.array([row.id for row in rows], np.int64), centers)


def codebook_table(spark: SparkSession, codebook: Codebook) -> DataFrame:
    """Convert a codebook to a DataFrame with the schema that ``load_codebook`` expects."""
    rows = zip(codebook.ids, codebook.centers, strict=True)
    table = create_small_table(spark, rows, "centroid_id bigint, center array<double>")
    return unpack_features(
        table.select(
            "centroid_id", as_features_column(F.col("center"), codebook.dimensions)
        )
    )


def fit_codebook(
    points: DataFrame, n_centroids: int, seed: int, max_iterations: int = 20
) -> Codebook:
    """Fit up to ``n_centroids`` centroids to packed points with k-means||."""
    # The block solver fails when there are fewer distinct points than centroids.
    kmeans = KMeans(k=n_centroids, maxIter=max_iterations, seed=seed, solver="row")
    vectors = points.select(array_to_vector("features").alias("features"))
    centers = np.array(kmeans.fit(vectors).clusterCenters())
    return Codebook(feature_names(points), np.arange(len(centers)), centers)


def refine(
    points: DataFrame,
    codebook: Codebook,
    max_iterations: int = 20,
    tolerance: float = 1e-4,
) -> Refinement:
    """Warm-start k-means from a stored codebook, which ``pyspark.ml`` does not support.

    Centroids keep their ids, so features encoded before and after stay comparable. Centroids of
    empty clusters are unchanged. Iteration stops once no centroid moves by more than ``tolerance``.
    """
    points = checkpoint(points.select("features"))
    sizes = np.zeros(len(codebook.ids))
    iterations = 0
    max_shift = np.inf
    while iterations < max_iterations and max_shift > tolerance:
        shape = (len(codebook.ids), len(codebook.dimensions) + 1)
        totals = sum_over_blocks(points, codebook.cluster_sums, shape)
        sums, sizes = totals[:, :-1], totals[:, -1:]
        centers = np.divide(sums, sizes, out=codebook.centers.copy(), where=sizes > 0)
        max_shift = np.linalg.norm(centers - codebook.centers, axis=1).max(initial=0)
        codebook = replace(codebook, centers=centers)
        iterations += 1
    return Refinement(codebook, sizes.ravel().astype(np.int64), iterations)


def assign(points: DataFrame, codebook: Codebook) -> DataFrame:
    """Replace ``features`` with the nearest ``centroid_id`` and the ``distance`` to it."""

    def compute_assignments(matrix: np.ndarray) -> list:
        indices = codebook.nearest(matrix)
        return [
            codebook.ids[indices],
            np.linalg.norm(matrix - codebook.centers[indices], axis=1),
        ]

    return _measure_points(
        points, compute_assignments, "centroid_id bigint, distance double"
    )


def encode(points: DataFrame, codebook: Codebook) -> DataFrame:
    """Replace ``features`` with the ``activations``, in centroid order, and summary statistics."""

    def compute_encoding(matrix: np.ndarray) -> list:
        distances = codebook.distances(matrix)
        activations = triangle_activations(distances)
        return [
            codebook.ids[distances.argmin(axis=1)],
            distances.mean(axis=1),
            activations.max(axis=1),
            activations.sum(axis=1),
            (activations > ACTIVE_ABOVE).sum(axis=1, dtype=np.int32),
            arrow_arrays(activations),
        ]

    return _measure_points(
        points,
        compute_encoding,
        "centroid_id bigint, mean_distance double, max_activation double,"
        " sum_activation double, n_active int, activations array<double>",
    )


def list_activations(points: DataFrame, codebook: Codebook) -> DataFrame:
    """Return one row per point and centroid, with its ``distance`` and ``activation``."""

    def compute_activations(matrix: np.ndarray) -> list:
        distances = codebook.distances(matrix)
        return [arrow_arrays(distances), arrow_arrays(triangle_activations(distances))]

    passthrough_cols = non_feature_columns(points)
    encoded = _measure_points(
        points,
        compute_activations,
        "distances array<double>, activations array<double>",
    )
    return encoded.select(
        "*", F.posexplode("distances").alias("place", "distance")
    ).select(
        *passthrough_cols,
        codebook.id_at("place").alias("centroid_id"),
        "distance",
        F.get("activations", "place").alias("activation"),
    )


def _finite_points(points: DataFrame) -> DataFrame:
    return filter_without_pushdown(
        points, ~has_null("features") & all_finite("features")
    )


def _measure_points(points: DataFrame, block_fn, columns: str) -> DataFrame:
    """Replace ``features`` with the columns that ``block_fn`` computes for each block."""
    points = points.drop("_exact")
    schema = StructType([*points.drop("features").schema, *StructType.fromDDL(columns)])

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block, matrix in iter_feature_blocks(batches):
            passthrough_cols = block.drop_columns(["features"]).columns
            yield pa.record_batch(
                [*passthrough_cols, *block_fn(matrix)], names=schema.names
            )

    return points.mapInArrow(process_partition, schema)
