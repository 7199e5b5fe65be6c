"""Model persistence: fit once, then score later without the training data.

A model folder contains ``trees/``, the training ``quarantine.parquet`` and ``features.json``,
which is written last and stores the settings, the selected features and their scaling parameters.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from rarescore.operators.pooling import union_inputs
from rarescore.operators.scores import mean_score
from rarescore.operators.trees import TreeModel, load_trees, save_trees, score_vectors
from rarescore.operators.validation import validate_rows
from rarescore.operators.vectors import to_vectors
from rarescore.plans.ensemble import fit_rounds, draw_round_samples
from rarescore.plans.features import FeatureModel, Preparation
from rarescore.plans.settings import DEDUP_BAGGED_TREES, JobSettings
from rarescore.session import checkpoint, run_concurrently
from rarescore.sources import files
from rarescore.sources.extracts import read_extract, write_quarantine
from rarescore.sources.score_files import read_scores, write_scores


@dataclass(frozen=True)
class ScoringModel:
    """A fitted feature model and the trees from all rounds, for batch or streaming scoring."""

    features: FeatureModel
    trees: Sequence[TreeModel]

    def score(self, usable: DataFrame) -> DataFrame:
        """Return ``id`` and mean ``score`` for valid rows containing the model's packed inputs."""
        return self._score_vectors(self.features.vectors(usable))

    def score_cleaned(self, cleaned: DataFrame) -> DataFrame:
        """Score rows already cleaned by the feature model."""
        return self._score_vectors(to_vectors(cleaned, self.features.stages))

    def _score_vectors(self, vectors: DataFrame) -> DataFrame:
        scored = score_vectors(vectors, self.trees)
        return scored.select("id", mean_score("scores").alias("score"))


def fit_model(
    spark: SparkSession,
    training_path: str,
    model_dir: str,
    settings: JobSettings = DEDUP_BAGGED_TREES,
) -> ScoringModel:
    """Fit the feature model and trees on a labelled extract only, and save them to a new folder."""
    files.require_new_path(spark, model_dir)
    preprocessor = Preparation(
        union_inputs(read_extract(spark, training_path, settings.layout)), settings
    )
    class_counts = preprocessor.counts.require_both()
    features, _ = run_concurrently(
        spark,
        [preprocessor.fit, lambda: write_quarantine(preprocessor.rejected, model_dir)],
    )
    trees = fit_rounds(draw_round_samples(features, class_counts, settings), settings)
    save_trees(spark, trees, f"{model_dir}/trees")
    features.model.save(spark, model_dir)
    return ScoringModel(features.model, trees)


def load_model(spark: SparkSession, model_dir: str) -> ScoringModel:
    """Load a model saved by ``fit_model``."""
    feature_model = FeatureModel.load(spark, model_dir)
    trees = load_trees(
        spark,
        f"{model_dir}/trees",
        feature_model.settings.rounds,
        feature_model.settings.trees,
    )
    return ScoringModel(feature_model, trees)


def score_with_model(
    spark: SparkSession,
    model_dir: str,
    scoring_path: str,
    output: str,
    *,
    single_file: bool = False,
) -> DataFrame:
    """Score an extract with a saved model, writing ``scores/`` and ``quarantine.parquet``.

    Features are matched by name; column order, extra columns and any target are ignored.
    """
    files.require_new_path(spark, output)
    model = load_model(spark, model_dir)
    layout = model.features.settings.layout
    scoring = read_extract(spark, scoring_path, layout, model.features.inputs).drop(
        "target"
    )
    validated = validate_rows(scoring, layout.amount, prepare=model.features.compact)
    scores, _ = run_concurrently(
        spark,
        [
            lambda: checkpoint(model.score_cleaned(validated.usable)),
            lambda: write_quarantine(validated.rejected, output),
        ],
    )
    write_scores(scores, f"{output}/scores", single_file=single_file)
    return read_scores(spark, f"{output}/scores")
