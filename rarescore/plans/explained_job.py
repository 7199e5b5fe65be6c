"""Job that explains each customer's score in terms of feature contributions.

The output directory contains ``contributions.parquet`` and ``quarantine.parquet``, plus the
artifacts needed to recompute them: ``features.json``, ``rules.parquet`` and ``trees/`` in MLlib
format.
"""

from functools import partial

from pyspark.sql import DataFrame

from rarescore.errors import SettingsError
from rarescore.operators.explanation import compute_contributions, read_rules
from rarescore.operators.trees import save_trees
from rarescore.operators.vectors import output_feature_names
from rarescore.plans.ensemble import fit_rounds, draw_round_samples
from rarescore.plans.features import Preparation
from rarescore.plans.settings import BAGGED_TREES, JobSettings
from rarescore.session import run_concurrently
from rarescore.sources import files
from rarescore.sources.extracts import write_quarantine
from rarescore.sources.tables import write_table


def explain_scores(
    pooled: DataFrame, output_dir: str, settings: JobSettings = BAGGED_TREES
) -> DataFrame:
    """Fit a job's trees and write each feature's contribution to each scoring row's mean score."""
    spark = pooled.sparkSession
    if settings.trees.n_trees != 1:
        raise SettingsError(
            "scores can be explained only for jobs with one tree per round"
        )
    files.require_new_path(spark, output_dir)
    preprocessor = Preparation(pooled, settings)
    counts = preprocessor.counts.require_both()
    write_rejected = partial(write_quarantine, preprocessor.rejected, output_dir)
    features, _ = run_concurrently(spark, [preprocessor.fit, write_rejected])
    trees = fit_rounds(draw_round_samples(features, counts, settings), settings)
    save_trees(spark, trees, f"{output_dir}/trees")
    features.model.save(spark, output_dir)
    scoring_df = features.packed.filter("NOT is_train")
    rules = read_rules(
        spark, f"{output_dir}/trees", output_feature_names(scoring_df, features.pending)
    )
    rules = write_table(rules, output_dir, "rules")
    return write_table(
        compute_contributions(scoring_df, features.pending, rules),
        output_dir,
        "contributions",
    )
