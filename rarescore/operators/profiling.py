"""Profiling reports for raw features: drift, quantiles, distinct counts and univariate AUC.

Wide extracts are sparse, so these operators aggregate only the non-zero values and derive the zero
counts by subtraction. This avoids most of the aggregation and shuffle cost.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rarescore.functions.expressions import (
    class_count_aggregates,
    constant_array,
    has_label,
    is_finite,
    quoted,
)
from rarescore.layout import feature_columns
from rarescore.operators.evaluation import histogram_auc
from rarescore.operators.statistics import describe_summaries, summarize
from rarescore.packing import feature_names
from rarescore.session import checkpoint, setting, create_small_table

# The quantile sketch has a rank error of 1/4,000 and is queried at 2,000 evenly spaced steps.
# Combined, the rank error of a bin edge is at most 0.05% of the value count.
SKETCH_ACCURACY = 4000
SKETCH_STEPS = 2000

# 2 ** 14 HyperLogLog registers give distinct counts a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14

# Sentinel position of a marker emitted once per row, so the same pass also yields the row count.
ROW_MARKER = -1


def compare_inputs(training: DataFrame, scoring: DataFrame) -> DataFrame:
    """Compare each feature's mean and variance between the packed training and scoring inputs."""

    def describe_input(packed: DataFrame, name: str) -> DataFrame:
        return describe_summaries(summarize(packed)).selectExpr(
            "feature",
            f"mean AS {name}_mean",
            f"variance AS {name}_variance",
            f"is_constant AS constant_in_{name}",
        )

    in_training = F.col("constant_in_training")
    in_scoring = F.col("constant_in_scoring")
    constant_in = (
        F.when(in_training & in_scoring, "both")
        .when(in_training, "training")
        .when(in_scoring, "scoring")
        .otherwise("neither")
    )
    joined_df = describe_input(training, "training").join(
        describe_input(scoring, "scoring"), "feature"
    )
    return joined_df.withColumn("constant_in", constant_in).drop(
        in_training, in_scoring
    )


def approximate_bin_edges(packed: DataFrame, n_bins: int = 32) -> DataFrame:
    """Compute approximate equal-frequency bin edges over each feature's finite values."""
    percentiles = constant_array(
        [step / SKETCH_STEPS for step in range(SKETCH_STEPS + 1)], "double"
    )
    finite_value = F.when(is_finite("value"), F.col("value"))
    sketches_df = _sketch_by_position(
        _nonzero_values(packed),
        len(feature_names(packed)),
        F.count(finite_value).alias("n_finite"),
        F.count_if(finite_value < 0).alias("n_negative"),
        F.percentile_approx(finite_value, percentiles, SKETCH_ACCURACY).alias(
            "quantiles"
        ),
    )
    (n_rows,) = _marker_counts(sketches_df, "n_listed")
    features_df = (
        _feature_list(packed.sparkSession, feature_names(packed))
        .join(sketches_df, "pos", "left")
        .fillna(0)
        .withColumn("n_zero", n_rows - F.col("n_listed"))
        .withColumn("n_values", F.expr("n_finite + n_zero"))
        .filter("n_values > 0")
    )
    rank = F.ceil(F.col("n_values") * F.col("cut_no") / n_bins)
    nonzero_rank = F.when(rank <= F.col("n_negative"), rank).when(
        rank > F.expr("n_negative + n_zero"), rank - F.col("n_zero")
    )
    quantile_idx = F.round(
        (nonzero_rank - 0.5) / F.col("n_finite") * SKETCH_STEPS
    ).cast("int")
    bin_edge = F.when(nonzero_rank.isNull(), 0.0).otherwise(
        F.get("quantiles", quantile_idx)
    )
    edges_df = features_df.withColumn(
        "cut_no", F.explode(F.sequence(F.lit(1), F.lit(n_bins - 1)))
    )
    return edges_df.select("feature", "cut_no", "n_values", bin_edge.alias("cut_value"))


def approximate_distinct_counts(rows: DataFrame) -> DataFrame:
    """Estimate each feature's distinct count, plus the distinct row count as ``all_features``."""
    names = feature_columns(rows)
    hash_exprs = ", ".join(
        f"if({name} = 0, 0L, xxhash64({name}))" for name in map(quoted, names)
    )
    hashed_df = rows.selectExpr(f"array({hash_exprs}) AS features")
    # Nulls hash to a constant, which preserves their position in the row hash.
    non_null_hash = F.nullif("value", F.xxhash64(F.lit(None)))
    sketches_df = _sketch_by_position(
        _nonzero_values(hashed_df, marker="xxhash64(features) | 1"),
        len(names),
        F.count(non_null_hash).alias("n_known"),
        F.hll_sketch_estimate(
            F.hll_sketch_agg(non_null_hash, DISTINCT_SKETCH_BITS)
        ).alias("estimate"),
    )
    (n_rows,) = _marker_counts(sketches_df, "n_listed")
    features_df = _feature_list(
        rows.sparkSession, ["all_features", *names], first=ROW_MARKER
    )
    return (
        features_df.join(sketches_df, "pos", "left")
        .fillna(0)
        .withColumn("n_zero", n_rows - F.col("n_listed"))
        .selectExpr(
            "feature",
            "n_known + n_zero AS n_values",
            "least(estimate, n_known) + least(n_zero, 1) AS n_distinct",
        )
    )


def single_feature_aucs(packed: DataFrame) -> DataFrame:
    """Compute each feature's exact AUC, using its finite values as scores."""
    histogram_df = checkpoint(
        _nonzero_values(packed.filter(has_label()), "target")
        .groupBy("pos", F.when(is_finite("value"), F.col("value")).alias("score"))
        .agg(*class_count_aggregates())
    )
    n_pos, n_neg = _marker_counts(histogram_df, "n_pos", "n_neg")
    features_df = _feature_list(packed.sparkSession, feature_names(packed))
    totals_df = histogram_df.groupBy("pos").agg(
        F.sum("n_pos").alias("n_pos"), F.sum("n_neg").alias("n_neg")
    )
    zeros_df = (
        features_df.join(totals_df, "pos", "left")
        .fillna(0)
        .selectExpr(
            "pos",
            "0D AS score",
            f"{n_pos} - n_pos AS n_pos",
            f"{n_neg} - n_neg AS n_neg",
        )
    )
    nonzero_df = histogram_df.filter(f"pos != {ROW_MARKER} AND score IS NOT NULL")
    return features_df.join(
        histogram_auc(nonzero_df.unionByName(zeros_df), ["pos"]), "pos"
    ).drop("pos")


def _nonzero_values(
    packed: DataFrame, *passthrough_cols: str, marker: str = "1"
) -> DataFrame:
    """Explode features into ``pos`` and ``value``, dropping zeros.

    Each input row first emits ``marker``, which must be non-zero, at position ``ROW_MARKER``.
    """
    explode_expr = f"posexplode(concat(array({marker}), features)) AS (place, value)"
    exploded_df = packed.selectExpr(*passthrough_cols, explode_expr).filter(
        "NOT value <=> 0"
    )
    return exploded_df.selectExpr(
        *passthrough_cols, f"place + {ROW_MARKER} AS pos", "value"
    )


def _sketch_by_position(
    values: DataFrame, n_features: int, *agg_exprs: Column
) -> DataFrame:
    """Aggregate ``n_listed`` and the given sketches for each feature and the row marker.

    Each task holds one bounded-size sketch per feature. By default, Spark falls back to sort-based
    aggregation at 128 keys, so that threshold is raised for this pass.
    """
    threshold_key = "spark.sql.objectHashAggregate.sortBased.fallbackThreshold"
    with setting(values.sparkSession, threshold_key, n_features + 2):
        return checkpoint(
            values.groupBy("pos").agg(F.count("*").alias("n_listed"), *agg_exprs)
        )


def _marker_counts(aggregated_df: DataFrame, *counts: str) -> tuple[int, ...]:
    """Return the input row counts aggregated at the ``ROW_MARKER`` position."""
    marker_df = aggregated_df.filter(F.col("pos") == ROW_MARKER)
    return tuple(
        marker_df.agg(*(F.coalesce(F.sum(name), F.lit(0)) for name in counts)).first()
    )


def _feature_list(
    spark: SparkSession, names: Sequence[str], first: int = 0
) -> DataFrame:
    return create_small_table(spark, enumerate(names, first), "pos int, feature string")
