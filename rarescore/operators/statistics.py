"""Single-pass summary statistics for all features.

Each partition is reduced to one partial summary per feature, and Spark merges these by feature.
For numerical stability, summaries store sums of deviations from a center near the mean rather than
raw sums. This keeps variances accurate to about 14 digits regardless of offset, row order or
partitioning, which matters because feature selection compares variances to 12 digits.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarescore.functions.expressions import constant_array
from rarescore.functions.matrices import iter_feature_blocks
from rarescore.operators.vectors import Stage, run_stages, output_feature_names

SUMMARY_SCHEMA = """
    pos int, feature string, n_values bigint, n_nonzero bigint, n_bad bigint,
    min_value double, max_value double, center double, deviations double, squares double"""


@dataclass(frozen=True)
class FeatureProfile:
    """Per-feature statistics used for selection and scaling."""

    name: str
    pos: int
    mean: float
    variance: float
    is_constant: bool


def summarize(
    packed: DataFrame, stages: Sequence[Stage] = (), *, zero_tolerance: float = 0.0
) -> DataFrame:
    """Compute a mergeable summary of each feature's finite values after applying ``stages``.

    Values within ``zero_tolerance`` of 0 are excluded from ``n_nonzero``.
    """
    names = output_feature_names(packed, stages)

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summary = _RunningSummary(names, zero_tolerance)
        for _, matrix in iter_feature_blocks(batches):
            summary.add(run_stages(matrix, stages))
        yield summary.to_arrow()

    partial_df = packed.select("features").mapInArrow(
        summarize_partition, SUMMARY_SCHEMA
    )
    # An input with no partitions runs no tasks, so add an empty summary row for every feature.
    exploded_names = F.posexplode(constant_array(names, "string")).alias(
        "pos", "feature"
    )
    defaults_df = packed.sparkSession.range(1, numPartitions=1).select(exploded_names)
    defaults_df = defaults_df.selectExpr(
        "*", "0L AS n_values", "0L AS n_nonzero", "0L AS n_bad"
    )
    return merge_summaries(
        partial_df.unionByName(defaults_df, allowMissingColumns=True)
    )


def merge_summaries(summaries_df: DataFrame) -> DataFrame:
    """Merge summaries of disjoint sets of rows by shifting them to a common center."""
    recentered_df = summaries_df.selectExpr(
        "*",
        """sum(n_values * center) OVER (PARTITION BY pos)
           / greatest(sum(n_values) OVER (PARTITION BY pos), 1) AS common_center""",
    ).withColumn("shift", F.expr("center - common_center"))
    return recentered_df.groupBy("pos", "feature").agg(
        F.expr("sum(n_values) AS n_values"),
        F.expr("sum(n_nonzero) AS n_nonzero"),
        F.expr("sum(n_bad) AS n_bad"),
        F.expr("min(min_value) AS min_value"),
        F.expr("max(max_value) AS max_value"),
        F.expr("max(common_center) AS center"),
        F.expr("sum(deviations + n_values * shift) AS deviations"),
        F.expr("sum(squares + shift * (2 * deviations + n_values * shift)) AS squares"),
    )


def describe_summaries(summaries_df: DataFrame) -> DataFrame:
    """Derive ``is_constant``, ``mean`` and the sample ``variance`` from merged summaries."""
    return (
        summaries_df.withColumn("is_constant", F.expr("min_value <=> max_value"))
        .selectExpr(
            "*",
            "if(is_constant, min_value, center + deviations / n_values) AS mean",
            """CASE WHEN n_values < 2 THEN NULL
                    WHEN is_constant THEN 0
                    ELSE greatest(squares - deviations * deviations / n_values, 0) / (n_values - 1)
               END AS variance""",
        )
        .drop("center", "deviations", "squares")
    )


def collect_profiles(stats_df: DataFrame) -> list[FeatureProfile]:
    """Collect per-feature statistics to the driver, ordered by feature position."""
    return [
        FeatureProfile(
            row.feature, row.pos, row.mean or 0.0, row.variance or 0.0, row.is_constant
        )
        for row in sorted(stats_df.collect(), key=lambda row: row.pos)
    ]


def profile_features(
    packed: DataFrame, stages: Sequence[Stage] = ()
) -> list[FeatureProfile]:
    """Profile every feature of a packed DataFrame after applying ``stages``."""
    return collect_profiles(describe_summaries(summarize(packed, stages)))


def sum_over_blocks(
    packed: DataFrame,
    block_fn: Callable[[np.ndarray], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum the fixed-shape result of ``block_fn``, such as a Gram matrix, over all row blocks.

    Each partition computes a partial sum and Spark combines these element-wise, so the driver
    collects at most one array's worth of values regardless of the partition count.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subtotal = np.zeros(shape)
        for _, matrix in iter_feature_blocks(batches):
            subtotal += block_fn(matrix)
        indices = np.flatnonzero(subtotal)
        yield pa.record_batch({"cell": indices, "value": subtotal.flat[indices]})

    subtotals_df = packed.select("features").mapInArrow(
        sum_partition, "cell bigint, value double"
    )
    sums = subtotals_df.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(shape)
    total.flat[sums["cell"].to_numpy()] = sums["value"].to_numpy()
    return total


class _RunningSummary:
    """Running per-feature statistics over the blocks of one partition."""

    def __init__(self, names: Sequence[str], zero_tolerance: float = 0.0) -> None:
        self.names = names
        self.zero_tolerance = zero_tolerance
        self.n_values, self.n_nonzero, self.n_bad = np.zeros((3, len(names)), np.int64)
        self.min_value, self.max_value = np.full((2, len(names)), np.nan)
        self.center, self.deviations, self.squares = np.zeros((3, len(names)))

    def add(self, matrix: np.ndarray) -> None:
        non_finite = ~np.isfinite(matrix)
        if non_finite.any():
            n_bad = non_finite.sum(axis=0)
            values = np.where(non_finite, np.nan, matrix)
            total = np.nansum(values, axis=0)
        else:
            n_bad = 0
            values = matrix
            total = matrix.sum(axis=0)
        n_values = self.n_values + len(matrix) - n_bad
        center = (self.n_values * self.center + total) / np.maximum(n_values, 1)
        shift = self.center - center
        centered = values - center
        centered[non_finite] = 0
        self.squares += shift * (2 * self.deviations + self.n_values * shift)
        self.squares += np.einsum("ij,ij->j", centered, centered)
        self.deviations += self.n_values * shift + centered.sum(axis=0)
        self.center, self.n_values = center, n_values
        self.n_nonzero += (np.abs(values, out=centered) > self.zero_tolerance).sum(
            0, np.int32
        )
        self.n_bad += n_bad
        self.min_value = np.fmin(self.min_value, np.fmin.reduce(values))
        self.max_value = np.fmax(self.max_value, np.fmax.reduce(values))

    def to_arrow(self) -> pa.RecordBatch:
        is_empty = self.n_values == 0
        return pa.record_batch(
            {
                "pos": np.arange(len(self.names), dtype=np.int32),
                "feature": pa.array(self.names, pa.string()),
                "n_values": self.n_values,
                "n_nonzero": self.n_nonzero,
                "n_bad": self.n_bad,
                "min_value": pa.array(self.min_value + 0.0, mask=is_empty),
                "max_value": pa.array(self.max_value + 0.0, mask=is_empty),
                "center": self.center,
                "deviations": self.deviations,
                "squares": self.squares,
            }
        )
