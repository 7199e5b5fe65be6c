"""Check that every reported AUC can be recomputed from the written scores."""

import numpy as np
import pytest

from rarescore.plans.features import Preparation
from rarescore.plans.settings import BAGGED_TREES
from rarescore.plans.tuning import tune
from rarescore.queries import models
from rarescore.queries.common import read_pooled_table
from rarescore.sources.tables import read_table
from tests.support import (
    PROCESSED_TABLES,
    load_known_outcomes,
    pairwise_auc,
    pooled_z_scores,
    read_score_files,
    collect_sorted_tuples,
)


@pytest.mark.parametrize(
    ("query", "names", "n_settings"),
    [
        (models.tune_sampling_multiplier, ["multiplier"], 5),
        (models.tune_tree_settings, ["max_depth", "min_leaf_rows"], 6),
        (models.tune_forest_settings, ["n_trees", "max_depth"], 6),
        (models.tune_pca_dimension, ["n_components"], 3),
    ],
)
def test_tuning_report_matches_recomputed_metrics(
    spark, invented_dir, output, query, names, n_settings
):
    report = query(spark, invented_dir, output).orderBy(*names).collect()
    outcomes_pdf = load_known_outcomes(invented_dir).query(
        "eval_set in ('public', 'private')"
    )
    assert len(report) == n_settings
    for row in report:
        partition_dir = "/".join(
            [output, "scores", *(f"{name}={row[name]}" for name in names)]
        )
        labelled_pdf = read_score_files(partition_dir).merge(outcomes_pdf, on="id")
        assert row.n_labelled == len(labelled_pdf)
        for eval_set, eval_pdf in labelled_pdf.groupby("eval_set"):
            assert row[f"{eval_set}_auc"] == pytest.approx(pairwise_auc(eval_pdf))
            assert row[f"{eval_set}_auc"] > 0.75
    assert len({row.public_auc for row in report}) > 2
    assert [row for row in report if row.is_best] == [
        max(report, key=lambda row: row.public_auc)
    ]
    if "n_components" in names:
        variances = np.linalg.svd(pooled_z_scores(invented_dir), compute_uv=False) ** 2
        explained_variance_ratios = [
            variances[: row.n_components].sum() / variances.sum() for row in report
        ]
        assert [row.explained for row in report] == pytest.approx(
            explained_variance_ratios
        )


def test_tune_selects_lowest_parameter_value_without_outcomes(
    spark, invented_dir, output
):
    pooled_df = read_pooled_table(spark, invented_dir, PROCESSED_TABLES)
    empty_outcomes_df = read_table(spark, invented_dir, "outcomes").limit(0)
    preprocessor = Preparation(pooled_df, BAGGED_TREES.changed(rounds=1))
    report_df = tune(preprocessor, empty_outcomes_df, output, {"max_depth": [2, 1]})
    assert collect_sorted_tuples(report_df) == [
        (1, 0, None, None, True),
        (2, 0, None, None, False),
    ]
