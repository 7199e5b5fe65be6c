"""Apply fitted stages to packed features and convert them to ML vectors or long format."""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DoubleType, StructField, StructType

from rarescore.functions.expressions import constant_array
from rarescore.functions.matrices import (
    arrow_arrays,
    arrow_vectors,
    iter_feature_blocks,
)
from rarescore.packing import (
    feature_metadata,
    feature_names,
    non_feature_columns,
    with_features,
)


class Stage(Protocol):
    """A fitted transformer that maps each row of a matrix independently of the others."""

    @property
    def output_names(self) -> Sequence[str]:
        """Return the output column names."""

    def __call__(self, matrix: np.ndarray) -> np.ndarray:
        """Transform a block of rows."""


def output_feature_names(packed: DataFrame, stages: Sequence[Stage]) -> list[str]:
    """Return a packed table's feature names after the stages are applied."""
    return list(stages[-1].output_names) if stages else feature_names(packed)


def run_stages(matrix: np.ndarray, stages: Sequence[Stage]) -> np.ndarray:
    """Apply the stages in order to a block of rows."""
    for stage in stages:
        matrix = stage(matrix)
    return matrix


def apply_stages(packed: DataFrame, stages: Sequence[Stage]) -> DataFrame:
    """Apply fitted stages to ``features`` in a single pass over Arrow batches."""
    return _map_features(packed, stages, arrow_arrays, ArrayType(DoubleType()))


def to_vectors(
    packed: DataFrame, stages: Sequence[Stage] = (), *, sparse: bool | None = None
) -> DataFrame:
    """Apply any stages and convert ``features`` to ``pyspark.ml`` vectors.

    ``sparse`` forces sparse or dense vectors. By default, the smaller representation is used.
    """
    return _map_features(
        packed, stages, partial(arrow_vectors, sparse=sparse), VectorUDT()
    )


def from_vectors(vectors: DataFrame) -> DataFrame:
    """Convert sparse or dense vectors back to a packed table."""
    return with_features(vectors, vector_to_array("features"), feature_names(vectors))


def entries(packed: DataFrame) -> DataFrame:
    """Explode a packed table to long format, with ``feature``, ``pos`` and ``feature_value``."""
    passthrough_columns = non_feature_columns(packed)
    exploded_df = packed.select(
        *passthrough_columns, F.posexplode("features").alias("pos", "feature_value")
    )
    return exploded_df.select(
        *passthrough_columns, _feature_at_pos(packed), "pos", "feature_value"
    )


def aggregate_entries(packed: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate the ``entries`` by feature. Names are looked up per group, not per value."""
    aggregated_df = entries(packed).groupBy("pos").agg(*aggregates)
    return aggregated_df.select(_feature_at_pos(packed), "*")


def nonzero_entries(packed: DataFrame) -> DataFrame:
    """Return the ``entries`` with a non-zero value."""
    return entries(packed).filter("feature_value != 0")


def _feature_at_pos(packed: DataFrame) -> Column:
    return F.get(constant_array(feature_names(packed), "string"), "pos").alias(
        "feature"
    )


def _map_features(
    packed: DataFrame,
    stages: Sequence[Stage],
    to_arrow: Callable[[np.ndarray], pa.Array],
    output_type: DataType,
) -> DataFrame:
    """Apply the stages to each block of ``features`` and convert the result with ``to_arrow``."""
    metadata = feature_metadata(output_feature_names(packed, stages))
    packed = packed.drop("_exact")
    features_index = packed.columns.index("features")
    fields = list(packed.schema.fields)
    fields[features_index] = StructField("features", output_type, metadata=metadata)

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, matrix in iter_feature_blocks(batches):
            yield block.set_column(
                features_index, "features", to_arrow(run_stages(matrix, stages))
            )

    return packed.mapInArrow(transform, StructType(fields))
