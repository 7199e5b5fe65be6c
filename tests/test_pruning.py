"""Tests that forests differing only in max depth are derived from a single fit."""

from pyspark.sql import functions as F

from rarescore.operators.trees import TreeSettings, draw_samples, score_vectors
from rarescore.operators.vectors import to_vectors
from rarescore.packing import pack_features
from rarescore.plans import ensemble
from tests.support import collect_sorted_tuples


def test_pruned_forests_reuse_deepest_fit_and_match_direct_fits(spark, monkeypatch):
    feature_exprs = (f"sin(id * sqrt({n})) AS a{n}" for n in range(1, 10))
    target_expr = "int(sin(id) + cos(id * id) > 0.8) AS target"
    df = pack_features(spark.range(600).selectExpr("id", *feature_exprs, target_expr))
    samples = draw_samples(df, (), F.expr("array(1)"), n_samples=1, sample_size=600)
    variants = [TreeSettings(n_trees, depth) for n_trees in (2, 4) for depth in (3, 6)]
    fitted_models = [
        model for (model,) in ensemble.fit_variants(samples, variants, seed=1)
    ]
    fit_trees, fitted_depths = ensemble.fit_trees, []

    def spy_fit_trees(sample, settings, seed):
        fitted_depths.append(settings.max_depth)
        return fit_trees(sample, settings, seed)

    monkeypatch.setattr(ensemble, "fit_trees", spy_fit_trees)
    nested_models = [
        model for (model,) in ensemble.fit_nested_variants(samples, variants, seed=1)
    ]
    assert fitted_depths == [6, 6]
    vectors = to_vectors(df)
    assert collect_sorted_tuples(
        score_vectors(vectors, nested_models)
    ) == collect_sorted_tuples(score_vectors(vectors, fitted_models))
