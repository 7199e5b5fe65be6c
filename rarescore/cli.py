"""Command-line interface with one subcommand per job."""

import argparse
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from rarescore.errors import InputError, SettingsError
from rarescore.operators.evaluation import roc_auc, with_outcomes
from rarescore.plans.explained_job import explain_scores
from rarescore.plans.inputs import (
    validate_and_quarantine,
    preprocess_inputs,
    read_pooled,
)
from rarescore.plans.mean_job import score_by_mean
from rarescore.plans.merges import export_customers
from rarescore.plans.retraining import retrain
from rarescore.plans.rounds_job import score_by_round
from rarescore.plans.saved_model import fit_model, score_with_model
from rarescore.plans.settings import (
    BAGGED_TREES,
    CODEBOOK_FOREST,
    CODEBOOK_FOREST_ROUNDS,
    DEDUP_BAGGED_TREES,
    JobSettings,
)
from rarescore.session import session_builder
from rarescore.sources.batch_store import BatchStore
from rarescore.sources.score_files import read_scores
from rarescore.streaming.ingest import ingest_files, merge_files
from rarescore.streaming.sinks import catch_up

JOBS = {
    "trees": BAGGED_TREES,
    "dedup-trees": DEDUP_BAGGED_TREES,
    "codebook-forest": CODEBOOK_FOREST,
    "codebook-forest-rounds": CODEBOOK_FOREST_ROUNDS,
}

PATHS = {
    "training": "the labelled extract: CSV with a header, or Parquet if it ends in .parquet",
    "scoring": "the extract to be scored",
    "outcomes": "a Parquet table with id, target and eval_set",
    "model": "the folder of a saved model",
    "scores": "a folder of id,score files",
    "landing": "the folder in which delivered CSV files arrive",
    "merged": "the output folder of the merge command",
    "output": "the folder to write to",
}

SWITCHES = {
    "--single-file": "write each score set as one file",
    "--resume": "finish the run that was begun in the output folder",
    "--keep-rounds": "also write every round's own scores",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("rarescore").setLevel(logging.INFO)
    spark = session_builder(f"rarescore {args.command}").getOrCreate()
    try:
        return args.run(spark, args) or 0
    except (InputError, SettingsError, FileExistsError, AnalysisException) as error:
        print(f"rarescore: {error}", file=sys.stderr)
        return 2


def _run_check(spark: SparkSession, args: Namespace) -> int:
    """Quarantine and count the inputs' faults; the exit status is 1 if there are any."""
    layout = _settings_from_args(args).layout
    pooled_df = read_pooled(spark, args.training, args.scoring, layout)
    counts = (
        validate_and_quarantine(pooled_df, args.output, layout)
        .groupBy("reason")
        .count()
        .collect()
    )
    for reason, n_rows in sorted(counts):
        print(f"{reason}: {n_rows}")
    return 1 if counts else 0


def _run_process(spark: SparkSession, args: Namespace) -> None:
    """Write a repaired, de-duplicated and narrower pair of CSV inputs."""
    layout = _settings_from_args(args).layout
    preprocess_inputs(
        read_pooled(spark, args.training, args.scoring, layout), args.output, layout
    )


def _run_rounds(spark: SparkSession, args: Namespace) -> None:
    """Fit a job and write one score set per sampling round."""
    paths = (args.training, args.scoring, args.output)
    score_by_round(
        spark,
        *paths,
        _settings_from_args(args),
        single_file=args.single_file,
        resume=args.resume,
    )


def _run_mean(spark: SparkSession, args: Namespace) -> None:
    """Fit a job and write each customer's mean score."""
    paths = (args.training, args.scoring, args.output)
    score_by_mean(
        spark,
        *paths,
        _settings_from_args(args),
        single_file=args.single_file,
        keep_rounds=args.keep_rounds,
    )


def _run_explain(spark: SparkSession, args: Namespace) -> None:
    """Fit a job and write how much each feature moves each customer's score."""
    settings = _settings_from_args(args)
    pooled_df = read_pooled(spark, args.training, args.scoring, settings.layout)
    explain_scores(pooled_df, args.output, settings)


def _run_fit(spark: SparkSession, args: Namespace) -> None:
    """Fit a job on training rows alone and save the model."""
    fit_model(spark, args.training, args.model, _settings_from_args(args))


def _run_score(spark: SparkSession, args: Namespace) -> None:
    """Score an extract with a saved model."""
    score_with_model(
        spark, args.model, args.scoring, args.output, single_file=args.single_file
    )


def _run_retrain(spark: SparkSession, args: Namespace) -> None:
    """Refit a job with the public outcomes and rescore the other customers."""
    settings = _settings_from_args(args)
    pooled_df = read_pooled(spark, args.training, args.scoring, settings.layout)
    outcomes_df = spark.read.parquet(args.outcomes)
    retrain(pooled_df, outcomes_df, args.output, settings, single_file=args.single_file)


def _run_evaluate(spark: SparkSession, args: Namespace) -> None:
    """Print a score set's AUC on each evaluation set."""
    labelled_df = with_outcomes(
        read_scores(spark, args.scores), spark.read.parquet(args.outcomes)
    )
    for row in roc_auc(labelled_df, ["eval_set"]).orderBy("eval_set").toLocalIterator():
        print(
            f"{row.eval_set}: AUC {row.auc} on {row.n_pos} positives and {row.n_neg} negatives"
        )


def _run_ingest(spark: SparkSession, args: Namespace) -> None:
    """Append the files that have landed since the last run to typed tables and a quarantine."""
    catch_up(ingest_files(args.landing, BatchStore(spark, args.output)))


def _run_merge(spark: SparkSession, args: Namespace) -> None:
    """Merge the files that have landed since the last run into each customer's latest row."""
    catch_up(merge_files(args.landing, BatchStore(spark, args.output)))


def _run_export(spark: SparkSession, args: Namespace) -> None:
    """Write the merged customers as a training and a scoring extract."""
    export_customers(BatchStore(spark, args.merged), args.output)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="rarescore", description="Score customers for a rare outcome."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, handler, arguments: str, job: str | None = None) -> None:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments.split():
            if argument in SWITCHES:
                subparser.add_argument(
                    argument, action="store_true", help=SWITCHES[argument]
                )
            else:
                subparser.add_argument(argument, help=PATHS[argument])
        if job:
            _add_settings_arguments(subparser, job)

    add_command("check", _run_check, "training scoring output", job="trees")
    add_command("process", _run_process, "training scoring output", job="trees")
    add_command(
        "rounds",
        _run_rounds,
        "training scoring output --single-file --resume",
        job="trees",
    )
    add_command(
        "mean",
        _run_mean,
        "training scoring output --single-file --keep-rounds",
        job="trees",
    )
    add_command("explain", _run_explain, "training scoring output", job="trees")
    add_command("fit", _run_fit, "training model", job="dedup-trees")
    add_command("score", _run_score, "model scoring output --single-file")
    add_command(
        "retrain",
        _run_retrain,
        "training scoring outcomes output --single-file",
        job="dedup-trees",
    )
    add_command("evaluate", _run_evaluate, "scores outcomes")
    add_command("ingest", _run_ingest, "landing output")
    add_command("merge", _run_merge, "landing output")
    add_command("export", _run_export, "merged output")
    return parser


def _add_settings_arguments(parser: ArgumentParser, default_job: str) -> None:
    """Add ``--job`` to select a preset, plus an option to override each of its settings."""
    group = parser.add_argument_group(
        "settings", "each overrides the value that the job has"
    )
    group.add_argument(
        "--job", choices=JOBS, default=default_job, help="default: %(default)s"
    )
    for name, value in CODEBOOK_FOREST.to_dict().items():
        option = "--" + name.replace("_", "-")
        if isinstance(value, bool):
            group.add_argument(option, action=argparse.BooleanOptionalAction)
        else:
            group.add_argument(option, type=type(value))


def _settings_from_args(args: Namespace) -> JobSettings:
    preset = JOBS[args.job]
    overrides = {name: getattr(args, name) for name in preset.to_dict()}
    return preset.changed(
        **{name: value for name, value in overrides.items() if value is not None}
    )
