"""Retraining after labels arrive for some of the scored customers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarescore.operators.duplicates import deduplicate, rows_per_task, sized_vote_tasks
from rarescore.operators.labels import known_labels
from rarescore.operators.pooling import union_inputs
from rarescore.operators.sampling import count_classes
from rarescore.operators.validation import validate_rows
from rarescore.packing import FEATURE_TUPLE, squeezed, with_array_features
from rarescore.plans.ensemble import summarize_rounds
from rarescore.plans.features import Preparation
from rarescore.plans.mean_job import fit_and_score
from rarescore.plans.settings import DEDUP_BAGGED_TREES, JobSettings
from rarescore.session import run_concurrently, stage_to_parquet
from rarescore.sources import files
from rarescore.sources.extracts import to_extract_layout, write_quarantine
from rarescore.sources.score_files import read_scores, write_scores
from rarescore.sources.tables import write_table


def retrain(
    pooled: DataFrame,
    outcomes: DataFrame,
    output: str,
    settings: JobSettings = DEDUP_BAGGED_TREES,
    *,
    eval_set: str = "public",
    single_file: bool = False,
) -> DataFrame:
    """Move scoring rows with an outcome in ``eval_set`` to the training set, refit and rescore.

    Other outcomes are held out for evaluation. Writes the expanded, deduplicated
    ``training.parquet``, along with ``quarantine.parquet`` and ``scores/``, to ``output``.
    """
    spark = pooled.sparkSession
    files.require_new_path(spark, output)
    labels = known_labels(outcomes.filter(F.col("eval_set") == eval_set)).drop(
        "eval_set"
    )
    validated = validate_rows(
        pooled, settings.layout.amount, squeezed, file_rows=rows_per_task(pooled)
    )
    usable, rejected = (
        _promote_labelled_rows(df, labels)
        for df in (validated.usable, validated.rejected)
    )
    with sized_vote_tasks(validated.usable):
        training = with_array_features(
            stage_to_parquet(deduplicate(usable.filter("is_train")))
        )
    count_classes(training).require_both()

    def refit_and_score() -> DataFrame:
        combined = union_inputs(
            _with_composite_ids(training),
            with_array_features(usable.filter("NOT is_train")),
        )
        return fit_and_score(Preparation(combined, settings.changed(deduplicate=False)))

    scored, *_ = run_concurrently(
        spark,
        [
            refit_and_score,
            lambda: write_table(to_extract_layout(training), output, "training"),
            lambda: write_quarantine(rejected, output),
        ],
    )
    write_scores(summarize_rounds(scored), f"{output}/scores", single_file=single_file)
    return read_scores(spark, f"{output}/scores")


def _promote_labelled_rows(pooled: DataFrame, labels: DataFrame) -> DataFrame:
    """Convert scoring rows that have a label into training rows."""
    scoring_with_labels = (
        pooled.filter("NOT is_train").drop("target").join(labels, "id", "left")
    )
    relabelled = scoring_with_labels.withColumn("is_train", F.col("target").isNotNull())
    return pooled.filter("is_train").unionByName(relabelled)


def _with_composite_ids(training: DataFrame) -> DataFrame:
    """Key rows by id and features, so rows sharing an id across inputs are sampled separately."""
    return training.withColumn("id", F.xxhash64("id", *FEATURE_TUPLE))
