"""Gini decision trees and random forests that score rows by their leaf's positive rate.

Models are fitted with MLlib's regressors. On 0/1 labels the variance p(1 - p) is half the Gini
impurity, so the splits match those of a Gini tree and a leaf's mean is its positive rate. MLlib's
classifiers merge sibling leaves with the same majority class after training. With a rare positive
class, that would merge most leaves and lose the ranking that the scores are meant to provide.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.ml.regression import (
    DecisionTreeRegressionModel,
    DecisionTreeRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rarescore.errors import InputError, SettingsError
from rarescore.operators.sampling import DEFAULT_SEED, count_classes, replicate_rows
from rarescore.operators.vectors import Stage, output_feature_names, to_vectors
from rarescore.packing import (
    feature_names,
    filter_without_pushdown,
    non_feature_columns,
)
from rarescore.session import (
    checkpoint,
    run_concurrently,
    new_scratch_path,
    create_small_table,
    stage_to_parquet,
)

TreeModel = DecisionTreeRegressionModel | RandomForestRegressionModel

MAX_SAMPLE_ROWS_PER_TASK = 250_000

# Maximum tree depth supported by MLlib.
MAX_DEPTH = 30

# Minimum information gain for a split, so that rounding error cannot cause spurious splits.
MIN_GAIN = 1e-12

NODE_SCHEMA = "node_id int, feature string, threshold double, n_rows bigint, n_pos bigint, score double"


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for a decision tree, or a random forest if ``n_trees`` is greater than 1.

    Forests train each tree on a bootstrap sample and consider sqrt(n_features) features per split.
    """

    n_trees: int = 1
    max_depth: int = 5
    max_bins: int = 32
    min_leaf_rows: int = 1

    def __post_init__(self) -> None:
        if min(self.n_trees, self.max_depth, self.max_bins - 1, self.min_leaf_rows) < 1:
            raise SettingsError(
                f"tree settings must be positive, with two bins or more: {self}"
            )
        if self.max_depth > MAX_DEPTH:
            raise SettingsError(
                f"trees can be at most {MAX_DEPTH} deep, got {self.max_depth}"
            )


@dataclass(frozen=True, eq=False)
class Samples(Sequence[DataFrame]):
    """Training samples, each of which holds about ``n_values`` feature values."""

    tables: Sequence[DataFrame]
    n_values: float

    def __getitem__(self, index: int) -> DataFrame:
        return self.tables[index]

    def __len__(self) -> int:
        return len(self.tables)


def fit_trees(
    sample: DataFrame, settings: TreeSettings, seed: int, weight: str | None = None
) -> TreeModel:
    """Fit one tree or forest to rows with a ``features`` vector and a 0/1 ``target``."""
    params = {
        "labelCol": "target",
        "maxDepth": settings.max_depth,
        "maxBins": settings.max_bins,
        "minInstancesPerNode": settings.min_leaf_rows,
        "minInfoGain": MIN_GAIN,
        "seed": seed,
    }
    if weight:
        params["weightCol"] = weight
    if settings.n_trees == 1:
        return DecisionTreeRegressor(**params).fit(sample)
    params |= {"numTrees": settings.n_trees, "featureSubsetStrategy": "sqrt"}
    return RandomForestRegressor(**params).fit(sample)


def draw_samples(
    packed: DataFrame,
    stages: Sequence[Stage],
    draws_col: Column,
    n_samples: int,
    sample_size: float,
) -> Samples:
    """Build ``n_samples`` training samples of about ``sample_size`` rows each in one pass.

    ``draws_col`` is an array of a row's draw counts, one per sample. Sampled rows are staged by
    sample so that each fit reads only its own data. They are then partitioned and sorted by id
    alone, because MLlib picks candidate thresholds per partition. This ensures that the same rows
    produce the same trees on any cluster.
    """
    n_features = len(output_feature_names(packed, stages))
    if not n_features:
        raise InputError("there is nothing to learn from: every feature is constant")

    draws_df = packed.select("id", "target", "features", draws_col.alias("draws"))
    sampled_df = filter_without_pushdown(draws_df, F.array_max("draws") > 0)
    # Store and shuffle the smaller form: encoding widens rows, while sparse vectors shrink them.
    adds_features = n_features > len(feature_names(packed))
    exploded_df = (
        sampled_df if adds_features else to_vectors(sampled_df, stages)
    ).select("id", "target", "features", F.posexplode("draws").alias("sample", "draws"))
    staged_df = stage_to_parquet(exploded_df.filter("draws > 0"), by=["sample"])

    def load_sample(index: int) -> DataFrame:
        df = staged_df.filter(F.col("sample") == index).drop("sample")
        df = df.repartition(_task_count(sample_size), "id").sortWithinPartitions("id")
        return replicate_rows(to_vectors(df, stages) if adds_features else df)

    return Samples(
        [load_sample(index) for index in range(n_samples)], sample_size * n_features
    )


def score_vectors(vectors_df: DataFrame, models: Sequence[TreeModel]) -> DataFrame:
    """Replace ``features`` with ``scores``, each model's probability of target 1, in one scan."""
    passthrough_cols = non_feature_columns(vectors_df)
    score_cols = [f"_score{index}" for index in range(len(models))]
    for model, score_col in zip(models, score_cols, strict=True):
        vectors_df = model.transform(vectors_df).withColumnRenamed(
            "prediction", score_col
        )
    return vectors_df.select(*passthrough_cols, F.array(*score_cols).alias("scores"))


def importance_table(
    spark: SparkSession, models: Sequence[TreeModel], names: Sequence[str]
) -> DataFrame:
    """Return each feature's mean impurity-based importance and the number of models that use it."""
    importances = np.array([model.featureImportances.toArray() for model in models])
    rows = zip(
        names,
        importances.mean(axis=0),
        np.count_nonzero(importances, axis=0),
        strict=True,
    )
    return create_small_table(
        spark, rows, "feature string, importance double, n_models int"
    )


def save_trees(spark: SparkSession, models: Sequence[TreeModel], path: str) -> None:
    """Save models in MLlib's format to numbered subdirectories of ``path``."""
    run_concurrently(
        spark, (partial(model.save, f"{path}/{n}") for n, model in enumerate(models))
    )


def load_trees(
    spark: SparkSession, path: str, n_models: int, settings: TreeSettings
) -> list[TreeModel]:
    """Load the models written by ``save_trees``."""
    model_cls = (
        DecisionTreeRegressionModel
        if settings.n_trees == 1
        else RandomForestRegressionModel
    )
    return run_concurrently(
        spark, (partial(model_cls.load, f"{path}/{n}") for n in range(n_models))
    )


def weighted_tree_rules(
    packed: DataFrame,
    settings: TreeSettings,
    multiplier: float = 5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit one tree to all rows, weighting negatives by expected draw count, and return its nodes.

    The root is node 1. Node n branches to 2n if ``feature <= threshold`` and to 2n + 1 otherwise.
    ``n_rows`` and ``n_pos`` are unweighted counts; ``score`` is the weighted positive rate.
    """
    if settings.n_trees != 1:
        raise SettingsError("rules can be listed for a single tree only")
    spark = packed.sparkSession
    names = feature_names(packed)
    counts = count_classes(packed)
    if not (n_rows := counts.n_pos + counts.n_neg):
        return create_small_table(spark, [], NODE_SCHEMA)
    negative_weight = counts.require_both().fraction(multiplier)
    vectors_df = to_vectors(packed.select("target", "features"))
    # One input split can hold millions of sparse rows, which MLlib would cache as a single block.
    if n_rows > MAX_SAMPLE_ROWS_PER_TASK:
        vectors_df = vectors_df.repartition(_task_count(n_rows))
    vectors_df = checkpoint(vectors_df)
    weight = F.when(F.col("target") == 1, 1.0).otherwise(negative_weight)
    # MLlib exposes per-node counts publicly only through the saved model.
    path = new_scratch_path(spark)
    fit_trees(vectors_df.withColumn("weight", weight), settings, seed, "weight").save(
        path
    )
    nodes = {node.id: node for node in spark.read.parquet(f"{path}/data").collect()}

    def traverse(node, node_id: int):
        n_pos = round(node.impurityStats[1])
        score = n_pos / (n_pos + (node.rawCount - n_pos) * negative_weight)
        if node.leftChild < 0:
            yield node_id, None, None, node.rawCount, n_pos, score
            return
        feature = names[node.split.featureIndex]
        threshold = node.split.leftCategoriesOrThreshold[0]
        yield node_id, feature, threshold, node.rawCount, n_pos, score
        yield from traverse(nodes[node.leftChild], 2 * node_id)
        yield from traverse(nodes[node.rightChild], 2 * node_id + 1)

    return create_small_table(spark, sorted(traverse(nodes[0], 1)), NODE_SCHEMA)


def _task_count(sample_size: float) -> int:
    """Choose the number of training partitions based only on the sample size.

    Every task shuffles a full histogram per tree level, regardless of its row count. To balance
    shuffle and compute costs, the task count scales with the square root of the sample size until
    tasks reach ``MAX_SAMPLE_ROWS_PER_TASK``.
    """
    n_tasks = math.sqrt(sample_size) / 60
    return math.ceil(max(2, n_tasks, sample_size / MAX_SAMPLE_ROWS_PER_TASK))
