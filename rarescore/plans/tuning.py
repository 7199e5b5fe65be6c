"""Grid search and job comparison by AUC. Outcomes are used only for evaluation."""

from collections import ChainMap
from collections.abc import Callable, Hashable, Iterable, Mapping, Sequence
from functools import partial, reduce
from itertools import product
from operator import attrgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarescore.errors import SettingsError
from rarescore.operators.evaluation import roc_auc, with_outcomes
from rarescore.operators.scores import mean_score
from rarescore.operators.trees import TreeModel
from rarescore.plans.ensemble import (
    fit_nested_variants,
    draw_round_samples,
    score_rounds,
)
from rarescore.plans.features import Features, Preparation
from rarescore.plans.mean_job import score_by_mean
from rarescore.plans.settings import JobSettings
from rarescore.session import run_concurrently, create_small_table
from rarescore.sources import files
from rarescore.sources.score_files import read_scores, write_scores

# Parameters that can be tuned with one shared preprocessor, and their column types.
TUNABLE_PARAM_TYPES = {
    "multiplier": "double",
    "n_components": "int",
    "n_centroids": "int",
    "n_trees": "int",
    "max_depth": "int",
    "min_leaf_rows": "int",
}

# The first set is used for model selection; the second is held out for the final evaluation.
EVAL_SETS = ("public", "private")


def tune(
    preprocessor: Preparation,
    outcomes: DataFrame,
    output: str,
    grid: Mapping[str, Sequence],
) -> DataFrame:
    """Run a job for every combination in ``grid``, write its scores and report its AUCs.

    Combinations reuse features unless the codebook differs, and samples unless the multiplier also
    does. ``is_best`` marks the highest public AUC, with ties broken by lower parameter values.
    """
    spark = outcomes.sparkSession
    if unknown := sorted(set(grid) - set(TUNABLE_PARAM_TYPES)):
        raise SettingsError(
            f"cannot tune {', '.join(unknown)}; choose from {', '.join(TUNABLE_PARAM_TYPES)}"
        )
    files.require_new_path(spark, output)
    preprocessor.counts.require_both()
    param_maps = [
        dict(zip(grid, values, strict=True))
        for values in sorted(product(*grid.values()))
    ]
    write_scores(_score_grid(preprocessor, param_maps), f"{output}/scores", list(grid))

    param_schema = ", ".join(f"{name} {TUNABLE_PARAM_TYPES[name]}" for name in grid)
    scores = read_scores(spark, f"{output}/scores", param_schema)
    labelled = with_outcomes(
        scores, outcomes.filter(F.col("eval_set").isin(*EVAL_SETS))
    )
    auc_rows = roc_auc(labelled, [*grid, "eval_set"]).collect()
    report = []
    for params in param_maps:
        matching_rows = [
            row for row in auc_rows if all(row[name] == params[name] for name in grid)
        ]
        aucs = {row.eval_set: row.auc for row in matching_rows}
        n_labelled = sum(row.n_pos + row.n_neg for row in matching_rows)
        report.append((*params.values(), n_labelled, *map(aucs.get, EVAL_SETS)))
    best_row = max(report, key=lambda row: -1 if row[-2] is None else row[-2])
    return create_small_table(
        spark,
        ((*row, row is best_row) for row in report),
        f"{param_schema}, n_labelled bigint, public_auc double, private_auc double, is_best boolean",
    )


def compare_jobs(
    spark: SparkSession,
    jobs: Mapping[str, tuple[str, str, JobSettings]],
    outcomes: DataFrame,
    output: str,
) -> DataFrame:
    """Run named jobs, given as (training path, scoring path, settings), and report their AUCs.

    Jobs run sequentially because each one sizes its caches for the whole cluster.
    """
    files.require_new_path(spark, output)

    def run_job(name: str) -> DataFrame:
        training_path, scoring_path, settings = jobs[name]
        score_by_mean(spark, training_path, scoring_path, f"{output}/{name}", settings)
        return read_scores(spark, f"{output}/{name}/scores").withColumn(
            "job", F.lit(name)
        )

    scores = reduce(DataFrame.union, map(run_job, jobs))
    return roc_auc(with_outcomes(scores, outcomes), ["job", "eval_set"])


def _score_grid(preprocessor: Preparation, param_maps: Sequence[dict]) -> DataFrame:
    """Return the mean score of each scoring row for every parameter combination."""
    spark = preprocessor.packed.sparkSession
    base_settings = preprocessor.settings
    candidates = {base_settings.changed(**params): params for params in param_maps}

    def fit_group(
        features: Features, sample_group: list[JobSettings]
    ) -> dict[JobSettings, list[TreeModel]]:
        samples = draw_round_samples(features, preprocessor.counts, sample_group[0])
        models = fit_nested_variants(
            samples, [settings.trees for settings in sample_group], base_settings.seed
        )
        return dict(zip(sample_group, models, strict=True))

    def score_group(features: Features, group: list[JobSettings]) -> DataFrame:
        sample_groups = _group_settings(group, attrgetter("multiplier"))
        fit_actions = (
            partial(fit_group, features, sample_group) for sample_group in sample_groups
        )
        models = ChainMap(*run_concurrently(spark, fit_actions))
        scored = score_rounds(
            features, [model for settings in group for model in models[settings]]
        )
        mean_scores = (
            F.struct(
                *(
                    F.lit(value).alias(name)
                    for name, value in candidates[settings].items()
                ),
                mean_score(
                    F.slice(
                        "scores", i * base_settings.rounds + 1, base_settings.rounds
                    )
                ).alias("score"),
            )
            for i, settings in enumerate(group)
        )
        return scored.select("id", F.inline(F.array(*mean_scores)))

    groups = _group_settings(candidates, attrgetter("features"))
    variants = [group[0] for group in groups]
    datasets = preprocessor.fit_each(variants)
    score_actions = (
        partial(score_group, *pair) for pair in zip(datasets, groups, strict=True)
    )
    scores = run_concurrently(
        spark, score_actions, preprocessor.variants_at_once(variants)
    )
    return reduce(DataFrame.union, scores)


def _group_settings(
    candidates: Iterable[JobSettings], key: Callable[[JobSettings], Hashable]
) -> list[list[JobSettings]]:
    groups = {}
    for settings in candidates:
        groups.setdefault(key(settings), []).append(settings)
    return list(groups.values())
