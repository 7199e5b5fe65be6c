"""Resumable job that writes one set of scores per round.

Output folder layout::

    run.json               settings and inputs, which must match on resume
    quarantine.parquet     rejected rows with their rejection reasons
    features.json          the fitted feature model; written after the quarantine is complete
    rounds/round_no=N/     id,score files, followed by the _finished.json marker
    unfinished/            partial output archived from interrupted attempts
"""

import logging
from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarescore.errors import SettingsError
from rarescore.functions.expressions import constant_array
from rarescore.plans.ensemble import (
    fit_rounds,
    explode_round_scores,
    draw_round_samples,
    score_rounds,
)
from rarescore.plans.features import FeatureModel, Features, Preparation
from rarescore.plans.inputs import read_pooled
from rarescore.plans.settings import BAGGED_TREES, JobSettings
from rarescore.session import MAX_CONCURRENT_ACTIONS, run_concurrently
from rarescore.sources import files
from rarescore.sources.extracts import write_quarantine
from rarescore.sources.score_files import read_scores, write_scores
from rarescore.sources.tables import table_path

logger = logging.getLogger(__name__)

# Rounds fitted together, scored in one scan and marked finished. A failure loses at most one batch.
ROUNDS_PER_BATCH = MAX_CONCURRENT_ACTIONS


def score_by_round(
    spark: SparkSession,
    training_path: str,
    scoring_path: str,
    output: str,
    settings: JobSettings = BAGGED_TREES,
    *,
    single_file: bool = False,
    resume: bool = False,
    max_rounds: int | None = None,
) -> DataFrame:
    """Fit every round, write its scores, and return the written ``round_no``, ``id``, ``score``.

    Args:
        training_path: The labelled extract, CSV or Parquet.
        scoring_path: The extract to be scored.
        output: A folder that must not exist, unless ``resume`` is set.
        settings: Features, rounds, multiplier, tree settings and seed.
        single_file: Write one file per round.
        resume: Resume the run in ``output``, leaving its finished rounds untouched.
        max_rounds: Stop after this many more rounds, to split a run across several invocations.
    """
    if not resume:
        files.require_new_path(spark, output)
    inputs = [
        [path, files.size_in_bytes(spark, path)]
        for path in (training_path, scoring_path)
    ]
    run_config = settings.to_dict() | {"single_file": single_file, "inputs": inputs}
    is_new_run = not _check_existing_run(spark, output, run_config)
    finished_rounds = get_finished_rounds(spark, output)
    pending_rounds = [n for n in range(settings.rounds) if n not in finished_rounds][
        :max_rounds
    ]
    if pending_rounds:
        pooled = read_pooled(spark, training_path, scoring_path, settings.layout)
        preprocessor = Preparation(pooled, settings)
        preprocessor.counts.require_both()
        if is_new_run:
            files.write_json(spark, f"{output}/run.json", run_config)
        _archive_unfinished_rounds(spark, output, finished_rounds)
        attempt = max(finished_rounds.values(), default=0) + 1
        for batch, scores in _score_in_batches(preprocessor, output, pending_rounds):
            rounds_dir = f"{output}/rounds"
            write_scores(
                scores, rounds_dir, ["round_no"], single_file=single_file, append=True
            )
            for round_no in batch:
                files.write_json(
                    spark,
                    _completion_marker_path(output, round_no),
                    {"attempt": attempt},
                )
            logger.info("attempt %d finished rounds %s", attempt, batch)
    return read_rounds(spark, output).drop("attempt")


def read_rounds(spark: SparkSession, output: str) -> DataFrame:
    """Read a run's finished rounds as ``round_no``, ``id``, ``score`` and ``attempt``."""
    finished_rounds = get_finished_rounds(spark, output)
    attempt_by_round = F.map_from_arrays(
        constant_array(finished_rounds.keys(), "int"),
        constant_array(finished_rounds.values(), "int"),
    )
    scores = read_scores(spark, f"{output}/rounds", "round_no int")
    return scores.filter(F.col("round_no").isin(*finished_rounds)).select(
        "round_no", "id", "score", attempt_by_round[F.col("round_no")].alias("attempt")
    )


def get_finished_rounds(spark: SparkSession, output: str) -> dict[int, int]:
    """Map each finished round of a run to the 1-based number of the attempt that wrote it."""
    names = files.list_names(spark, f"{output}/rounds")
    started_rounds = [
        int(name.partition("=")[2]) for name in names if name.startswith("round_no=")
    ]
    return {
        round_no: files.read_json(spark, _completion_marker_path(output, round_no))[
            "attempt"
        ]
        for round_no in sorted(started_rounds)
        if files.exists(spark, _completion_marker_path(output, round_no))
    }


def _completion_marker_path(output: str, round_no: int) -> str:
    return f"{output}/rounds/round_no={round_no}/_finished.json"


def _check_existing_run(spark: SparkSession, output: str, run_config: dict) -> bool:
    """Return whether the folder contains a matching run; raise if it has other content instead."""
    names = [
        name for name in files.list_names(spark, output) if not name.startswith(".")
    ]
    if not names:
        return False
    if "run.json" not in names:
        raise FileExistsError(
            f"the output folder holds no run that could be resumed: {output}"
        )
    saved_config = files.read_json(spark, f"{output}/run.json")
    if changed := [
        name for name, value in run_config.items() if saved_config.get(name) != value
    ]:
        raise SettingsError(
            f"cannot resume with other settings; changed: {', '.join(changed)}"
        )
    return True


def _score_in_batches(
    preprocessor: Preparation, output: str, rounds: list[int]
) -> Iterator[tuple[list[int], DataFrame]]:
    """Fit and score rounds in batches, yielding each batch's round numbers and scores."""
    settings = preprocessor.settings
    features = _fit_or_load_features(preprocessor, output)
    samples = draw_round_samples(features, preprocessor.counts, settings)
    for start in range(0, len(rounds), ROUNDS_PER_BATCH):
        batch = rounds[start : start + ROUNDS_PER_BATCH]
        yield batch, explode_round_scores(
            score_rounds(features, fit_rounds(samples, settings, batch)), batch
        )


def _fit_or_load_features(preprocessor: Preparation, output: str) -> Features:
    spark = preprocessor.packed.sparkSession
    if FeatureModel.is_saved(spark, output):
        return preprocessor.apply(FeatureModel.load(spark, output))
    files.archive_path(spark, table_path(output, "quarantine"), f"{output}/unfinished")
    write_rejected = partial(write_quarantine, preprocessor.rejected, output)
    features, _ = run_concurrently(spark, [preprocessor.fit, write_rejected])
    features.model.save(spark, output)
    return features


def _archive_unfinished_rounds(
    spark: SparkSession, output: str, finished_rounds: dict
) -> None:
    """Archive unfinished rounds so that stale task output is not included in the next commit."""
    names_to_keep = {
        "_SUCCESS",
        *(f"round_no={round_no}" for round_no in finished_rounds),
    }
    for name in set(files.list_names(spark, f"{output}/rounds")) - names_to_keep:
        files.archive_path(spark, f"{output}/rounds/{name}", f"{output}/unfinished")
