"""Under-sampled forests on raw features, as a baseline and a sanity check before labels arrive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarescore.functions.expressions import class_count_aggregates
from rarescore.operators.duplicates import deduplicate, sized_vote_tasks
from rarescore.operators.sampling import (
    ClassCounts,
    count_classes,
    draws_by_round,
    undersampling_draws,
)
from rarescore.operators.scores import mean_score
from rarescore.operators.trees import TreeSettings, draw_samples, score_vectors
from rarescore.operators.validation import filter_valid_rows
from rarescore.operators.vectors import to_vectors
from rarescore.packing import squeezed
from rarescore.plans.ensemble import fit_rounds
from rarescore.plans.settings import JobSettings
from rarescore.session import stage_to_parquet

RAW_FOREST_SETTINGS = JobSettings(trees=TreeSettings(n_trees=10), rounds=1)


def score_raw_features(
    pooled: DataFrame, settings: JobSettings = RAW_FOREST_SETTINGS
) -> DataFrame:
    """Predict both class probabilities for each valid scoring row, without preprocessing."""
    packed = stage_to_parquet(filter_valid_rows(pooled, settings.layout.amount))
    counts = count_classes(packed).require_both()
    draws = draws_by_round(
        counts.fraction(settings.multiplier), settings.seed, settings.rounds
    )
    sample_size = counts.sample_size(settings.multiplier)
    samples = draw_samples(
        packed.filter("is_train"), (), draws, settings.rounds, sample_size
    )
    vectors = to_vectors(packed.filter("NOT is_train").select("id", "features"))
    scored_df = score_vectors(vectors, fit_rounds(samples, settings))
    return scored_df.withColumn("score", mean_score("scores")).selectExpr(
        "id", "1 - score AS negative_score", "score"
    )


def cross_validate(
    training_df: DataFrame,
    settings: JobSettings = RAW_FOREST_SETTINGS,
    n_folds: int = 5,
) -> DataFrame:
    """Compute an out-of-fold score for each distinct training row, using one model per fold.

    Rows are deduplicated before folds are assigned by id, so duplicates cannot leak across folds.
    """
    deduplicated_df = deduplicate(
        squeezed(filter_valid_rows(training_df, settings.layout.amount))
    )
    with sized_vote_tasks(training_df):
        packed = stage_to_parquet(
            deduplicated_df.withColumn("fold", F.pmod("id", F.lit(n_folds)).cast("int"))
        )
    fold_counts = packed.groupBy("fold").agg(*class_count_aggregates()).collect()
    if not fold_counts:
        return packed.selectExpr("id", "fold", "target", "double(NULL) AS score")

    def build_fold_draws(holdout_fold: int) -> Column:
        training_folds = [row for row in fold_counts if row.fold != holdout_fold]
        counts = ClassCounts(
            sum(row.n_pos for row in training_folds),
            sum(row.n_neg for row in training_folds),
        )
        fraction = counts.require_both().fraction(settings.multiplier)
        draws = undersampling_draws(fraction, settings.seed, holdout_fold)
        return F.when(F.col("fold") == holdout_fold, 0).otherwise(draws)

    # Size tasks by the total row count, which is independent of the labels.
    n_rows = sum(row.n_pos + row.n_neg for row in fold_counts)
    draws = F.array(*map(build_fold_draws, range(n_folds)))
    samples = draw_samples(packed, (), draws, n_folds, n_rows)
    scored_df = score_vectors(to_vectors(packed), fit_rounds(samples, settings))
    return scored_df.selectExpr("id", "fold", "target", "scores[fold] AS score")
