import numpy as np
import pytest
from pyspark.sql import functions as F

from rarescore.errors import SettingsError
from rarescore.operators.trees import TreeSettings, fit_trees, score_vectors
from rarescore.operators.vectors import to_vectors
from rarescore.packing import pack_features
from rarescore.plans.baselines import cross_validate
from rarescore.queries import models
from tests.invented_tables import POINT_FEATURES
from tests.support import (
    deduplicate_by_vote,
    load_usable,
    packed,
    pairwise_auc,
    collect_sorted_tuples,
)


def gini(targets):
    return 2 * len(targets) * targets.mean() * (1 - targets.mean())


def test_split_minimizes_gini_and_leaf_scores_equal_positive_rate(spark):
    rng = np.random.default_rng(5)
    features = rng.integers(0, 6, (400, 3))
    # Positives are the minority class on both sides of every split.
    targets = (rng.random(400) < 0.05 + 0.05 * features[:, 1]).astype(int)
    split_masks = [
        column <= threshold for column in features.T for threshold in range(5)
    ]
    left_mask = min(
        split_masks, key=lambda mask: gini(targets[mask]) + gini(targets[~mask])
    )
    rows = np.column_stack([np.arange(400), features, targets]).tolist()
    vectors_df = to_vectors(packed(spark, rows, ["id", "a", "b", "c", "target"]))

    stump = fit_trees(vectors_df, TreeSettings(max_depth=1), seed=0)
    scores = [
        score
        for _, (score,) in collect_sorted_tuples(
            score_vectors(vectors_df, [stump]), "id", "scores"
        )
    ]
    assert scores == pytest.approx(
        np.where(left_mask, targets[left_mask].mean(), targets[~left_mask].mean())
    )


def test_reported_split_rules_reproduce_node_statistics(spark, invented_dir):
    training_pdf = load_usable(invented_dir, "training_rows")
    negative_weight = 5 * training_pdf.target.sum() / (1 - training_pdf.target).sum()
    rows_by_node, impurity = {1: training_pdf}, {}
    for node in (
        models.decision_tree_nodes(spark, invented_dir).orderBy("node_id").collect()
    ):
        node_pdf = rows_by_node.pop(node.node_id)
        total_weight = (
            node_pdf.target.sum() + negative_weight * (1 - node_pdf.target).sum()
        )
        assert (node.n_rows, node.n_pos) == (len(node_pdf), node_pdf.target.sum())
        assert node.score == pytest.approx(node_pdf.target.sum() / total_weight)
        impurity[node.node_id] = total_weight * node.score * (1 - node.score)
        if node.feature:
            left_mask = node_pdf[node.feature] <= node.threshold
            rows_by_node |= {
                2 * node.node_id: node_pdf[left_mask],
                2 * node.node_id + 1: node_pdf[~left_mask],
            }
    assert not rows_by_node
    assert 31 < max(impurity) < 64
    for parent in (node_id for node_id in impurity if 2 * node_id in impurity):
        assert impurity[2 * parent] + impurity[2 * parent + 1] < impurity[parent]


def test_feature_importance_identifies_informative_features(spark, invented_dir):
    report_pdf = (
        models.feature_importance(spark, invented_dir).toPandas().set_index("feature")
    )
    assert report_pdf.importance.sum() == pytest.approx(1)
    assert report_pdf.importance[POINT_FEATURES].sum() > 0.6
    assert ((report_pdf.importance > 0) == report_pdf.n_models.between(1, 20)).all()


def test_cross_validation_scores_each_distinct_row(spark, invented_dir):
    scores_pdf = (
        models.cross_validated_scores(spark, invented_dir).toPandas().sort_values("id")
    )
    deduplicated_pdf = deduplicate_by_vote(
        load_usable(invented_dir, "training_rows")
    ).sort_values("id")
    assert list(scores_pdf.id) == list(deduplicated_pdf.id)
    assert list(scores_pdf.target) == list(deduplicated_pdf.target)
    assert (scores_pdf.fold == scores_pdf.id % 5).all()
    assert pairwise_auc(scores_pdf) > 0.8


def test_cross_validation_does_not_leak_held_out_labels(spark):
    original_df = spark.range(500).selectExpr(
        "id", "id + 1 AS var38", "int(id % 7 = 0) AS target"
    )
    flipped_df = original_df.withColumn(
        "target", F.expr("if(id % 5 = 2, 1 - target, target)")
    )
    before_df, after_df = (
        cross_validate(pack_features(df)).drop("target")
        for df in (original_df, flipped_df)
    )
    assert collect_sorted_tuples(before_df.where("fold = 2")) == collect_sorted_tuples(
        after_df.where("fold = 2")
    )
    assert collect_sorted_tuples(before_df.where("fold = 3")) != collect_sorted_tuples(
        after_df.where("fold = 3")
    )


def test_invalid_tree_settings_are_rejected():
    with pytest.raises(SettingsError):
        TreeSettings(max_bins=1)
