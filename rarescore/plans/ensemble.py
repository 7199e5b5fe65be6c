"""Fit one model per under-sampling round and score with the whole ensemble in one pass."""

import logging
from collections.abc import Iterable, Sequence
from dataclasses import replace
from functools import partial
from operator import attrgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarescore.operators.pruning import prune_forest
from rarescore.operators.sampling import ClassCounts, draws_by_round
from rarescore.operators.scores import score_summary
from rarescore.operators.trees import (
    Samples,
    TreeModel,
    TreeSettings,
    draw_samples,
    fit_trees,
    score_vectors,
)
from rarescore.plans.features import Features
from rarescore.plans.settings import JobSettings
from rarescore.session import cache_capacity, checkpoint, run_concurrently

logger = logging.getLogger(__name__)


def draw_round_samples(
    features: Features, counts: ClassCounts, settings: JobSettings
) -> Samples:
    """Draw the training sample for each round."""
    fraction = counts.require_both().fraction(settings.multiplier)
    logger.info(
        "sampling from %d positives and %d negatives", counts.n_pos, counts.n_neg
    )
    return draw_samples(
        features.packed.filter("is_train"),
        features.pending,
        draws_by_round(fraction, settings.seed, settings.rounds),
        n_samples=settings.rounds,
        sample_size=counts.sample_size(settings.multiplier),
    )


def fit_rounds(
    samples: Samples, settings: JobSettings, rounds: Iterable[int] | None = None
) -> list[TreeModel]:
    """Fit models for ``rounds`` (default: all). Fits are distributed; small ones run concurrently."""
    return fit_variants(samples, [settings.trees], settings.seed, rounds)[0]


def fit_variants(
    samples: Samples,
    variants: Sequence[TreeSettings],
    seed: int,
    rounds: Iterable[int] | None = None,
) -> list[list[TreeModel]]:
    """Fit each variant of the tree settings on the same samples and return the models by variant.

    Every fit caches its input. Concurrency is limited by the cache capacity, so that fits do not
    evict each other's data to disk.
    """
    spark = samples[0].sparkSession
    capacity = cache_capacity(spark, samples.n_values)

    def fit_round(round_no: int) -> list[TreeModel]:
        # MLlib scans its input three times before caching its internal representation.
        sample = samples[round_no].persist() if capacity else samples[round_no]
        try:
            fit_actions = (
                partial(fit_trees, sample, variant, seed + round_no)
                for variant in variants
            )
            return run_concurrently(spark, fit_actions, at_once=capacity)
        finally:
            sample.unpersist()

    rounds = range(len(samples)) if rounds is None else rounds
    round_actions = (partial(fit_round, round_no) for round_no in rounds)
    models_by_round = run_concurrently(
        spark, round_actions, at_once=capacity // len(variants)
    )
    return [list(models) for models in zip(*models_by_round, strict=True)]


def fit_nested_variants(
    samples: Samples, variants: Sequence[TreeSettings], seed: int
) -> list[list[TreeModel]]:
    """Like ``fit_variants``, but forests that differ only in depth are fitted once and pruned."""
    spark = samples[0].sparkSession

    def find_deepest_variant(variant: TreeSettings) -> TreeSettings:
        depth_variants = (
            other
            for other in variants
            if replace(other, max_depth=variant.max_depth) == variant
        )
        return (
            max(depth_variants, key=attrgetter("max_depth"))
            if variant.n_trees > 1
            else variant
        )

    def get_or_prune_models(variant: TreeSettings) -> list[TreeModel]:
        if variant in fitted_models:
            return fitted_models[variant]
        return [
            prune_forest(spark, forest, variant.max_depth)
            for forest in fitted_models[find_deepest_variant(variant)]
        ]

    variants_to_fit = list(dict.fromkeys(map(find_deepest_variant, variants)))
    fitted_models = dict(
        zip(variants_to_fit, fit_variants(samples, variants_to_fit, seed), strict=True)
    )
    return run_concurrently(
        spark, (partial(get_or_prune_models, variant) for variant in variants)
    )


def score_rounds(features: Features, models: Sequence[TreeModel]) -> DataFrame:
    """Return each scoring row's ``id`` and ``scores``, checkpointed for reuse."""
    return checkpoint(score_vectors(features.scoring_vectors(), models))


def explode_round_scores(scored_df: DataFrame, rounds: Sequence[int]) -> DataFrame:
    """Explode the given rounds' score arrays into rows of ``round_no``, ``id`` and ``score``."""
    scores_by_round = F.map_from_arrays(F.lit(list(rounds)), "scores")
    exploded_df = scored_df.select(
        "id", F.explode(scores_by_round).alias("round_no", "score")
    )
    return exploded_df.select("round_no", "id", "score")


def summarize_rounds(scored_df: DataFrame) -> DataFrame:
    """Compute the count, mean, min and max of each row's scores, without a shuffle."""
    return scored_df.select("id", *score_summary("scores"))
