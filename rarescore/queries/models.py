"""Queries that inspect, cross-validate and tune the models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarescore.functions.expressions import constant_array
from rarescore.operators.trees import (
    TreeSettings,
    importance_table,
    weighted_tree_rules,
)
from rarescore.operators.validation import filter_valid_rows
from rarescore.plans.baselines import cross_validate, score_raw_features
from rarescore.plans.ensemble import fit_rounds, draw_round_samples
from rarescore.plans.features import Preparation
from rarescore.plans.settings import BAGGED_TREES, CODEBOOK_FOREST
from rarescore.plans.tuning import tune
from rarescore.queries.common import (
    PROCESSED_TABLES,
    resolve_output_folder,
    read_packed_table,
    read_pooled_table,
)
from rarescore.sources.tables import read_table

TUNING_BASE_SETTINGS = BAGGED_TREES.changed(rounds=5)


def decision_tree_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rules of a class-weighted decision tree on the raw features to explain scores."""
    valid_rows = filter_valid_rows(read_packed_table(spark, data_dir, "training_rows"))
    return weighted_tree_rules(valid_rows, TreeSettings())


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature importances across the 20 bagged trees, including unused features."""
    preprocessor = Preparation(
        read_pooled_table(spark, data_dir, PROCESSED_TABLES), BAGGED_TREES
    )
    features = preprocessor.fit()
    models = fit_rounds(
        draw_round_samples(features, preprocessor.counts, BAGGED_TREES), BAGGED_TREES
    )
    return importance_table(spark, models, features.pending[-1].output_names)


def random_forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score with a random forest on the raw features as a baseline for the learned features."""
    return score_raw_features(read_pooled_table(spark, data_dir))


def cross_validated_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an out-of-fold random forest score for each labelled customer.

    Duplicate rows are held out together to prevent data leakage.
    """
    return cross_validate(read_packed_table(spark, data_dir, "training_rows"))


def tune_sampling_multiplier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Grid-search the negative-to-positive sampling ratio for the bagged trees job."""
    preprocessor = Preparation(
        read_pooled_table(spark, data_dir, PROCESSED_TABLES), TUNING_BASE_SETTINGS
    )
    return _tune(preprocessor, data_dir, output, multiplier=(0.5, 1.0, 5.0, 6.0, 10.0))


def tune_tree_settings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Grid-search maximum tree depth and minimum leaf size on the same samples."""
    preprocessor = Preparation(
        read_pooled_table(spark, data_dir, PROCESSED_TABLES), TUNING_BASE_SETTINGS
    )
    return _tune(
        preprocessor, data_dir, output, max_depth=(3, 5, 8), min_leaf_rows=(1, 50)
    )


def tune_forest_settings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Grid-search tree count and maximum depth on the same learned features and sample."""
    preprocessor = Preparation(read_pooled_table(spark, data_dir), CODEBOOK_FOREST)
    return _tune(preprocessor, data_dir, output, n_trees=(10, 20, 50), max_depth=(5, 8))


def tune_pca_dimension(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Grid-search PCA dimensions, fitting a codebook for each, and report explained variance."""
    preprocessor = Preparation(read_pooled_table(spark, data_dir), CODEBOOK_FOREST)
    report = _tune(preprocessor, data_dir, output, n_components=(4, 8, 16))
    cumulative_variance = constant_array(
        preprocessor.components.explained.cumsum().tolist(), "double"
    )
    explained_variance = F.element_at(cumulative_variance, F.col("n_components")).alias(
        "explained"
    )
    return report.select("n_components", explained_variance, *report.columns[1:])


def _tune(
    preprocessor: Preparation, data_dir: str, output: str | None, **param_grid: tuple
) -> DataFrame:
    spark = preprocessor.packed.sparkSession
    outcomes = read_table(spark, data_dir, "outcomes")
    return tune(
        preprocessor, outcomes, resolve_output_folder(spark, output), param_grid
    )
