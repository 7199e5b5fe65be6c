"""Queries that evaluate stored scores against outcomes received after scoring."""

from pyspark.sql import DataFrame, SparkSession

from rarescore.operators.calibration import apply_calibration, fit_calibration
from rarescore.operators.evaluation import (
    auc_by_last_round,
    calibration_table,
    percentile_roc_points,
    roc_auc,
    roc_points,
    with_outcomes,
)
from rarescore.operators.scores import final_scores, valid_scores
from rarescore.queries.common import auc_sql, resolve_output_folder
from rarescore.queries.scores import VALID_SCORES_SQL
from rarescore.session import stage_to_parquet
from rarescore.sources.tables import read_table, write_table

LABELLED_SCORES_SQL = f"""{VALID_SCORES_SQL},
    known AS (SELECT DISTINCT * FROM outcomes WHERE target IN (0, 1)),
    labelled_rounds AS (FROM valid JOIN known USING (id)),
    labelled AS (FROM final JOIN known USING (id))"""


def roc_auc_by_eval_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact AUC of each model's averaged scores on each evaluation set."""
    return roc_auc(_labelled_mean_scores(spark, data_dir), ["model", "eval_set"])


ROC_AUC_BY_EVAL_SET_SQL = (
    f"WITH {LABELLED_SCORES_SQL} {auc_sql('labelled', 'model, eval_set')}"
)


def roc_auc_by_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the AUC per model and round to show sampling variability."""
    return roc_auc(_labelled_round_scores(spark, data_dir), ["model", "round_no"])


ROC_AUC_BY_ROUND_SQL = (
    f"WITH {LABELLED_SCORES_SQL} {auc_sql('labelled_rounds', 'model, round_no')}"
)


def auc_by_rounds_averaged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the AUC as more rounds are averaged, to help choose the ensemble size."""
    return auc_by_last_round(_labelled_round_scores(spark, data_dir), ["model"])


AUC_BY_ROUNDS_AVERAGED_SQL = f"""
    WITH {LABELLED_SCORES_SQL},
    averaged AS (
        SELECT model, last_round, id, target, round(favg(score), 9) AS score
        FROM labelled_rounds
        JOIN (SELECT DISTINCT model, round_no AS last_round FROM labelled_rounds) USING (model)
        WHERE round_no <= last_round GROUP BY ALL)
    {auc_sql("averaged", "model, last_round")}"""


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's full ROC curve, to help choose a decision threshold."""
    return roc_points(_labelled_mean_scores(spark, data_dir), ["model"])


ROC_CURVE_SQL = f"""
    WITH {LABELLED_SCORES_SQL}
    SELECT DISTINCT model, score AS threshold,
           (sum(target) OVER above)::BIGINT AS true_pos,
           (sum(1 - target) OVER above)::BIGINT AS false_pos,
           true_pos / nullif(sum(target) OVER (PARTITION BY model), 0) AS tpr,
           false_pos / nullif(sum(1 - target) OVER (PARTITION BY model), 0) AS fpr
    FROM labelled WINDOW above AS (PARTITION BY model ORDER BY score DESC)"""


def approx_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a compact ROC curve per model, using approximate score percentiles as thresholds."""
    return percentile_roc_points(_labelled_mean_scores(spark, data_dir), ["model"])


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean score with the observed positive rate in ten equal-width score bins.

    Undersampling inflates scores, so they cannot be read directly as probabilities.
    """
    return calibration_table(_labelled_mean_scores(spark, data_dir), ["model"])


SCORE_CALIBRATION_SQL = f"""
    WITH {LABELLED_SCORES_SQL}
    SELECT model, least(floor(score * 10), 9)::INT AS band,
           count(*) FILTER (target = 1) AS n_pos, count(*) FILTER (target = 0) AS n_neg,
           avg(score) AS mean_score, avg(target) AS positive_share,
           positive_share / nullif(any_value(overall_share), 0) AS lift
    FROM (SELECT *, avg(target) OVER (PARTITION BY model) AS overall_share FROM labelled)
    GROUP BY model, band"""


def recalibrate_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit a calibration per model on the public outcomes and apply it to all customers' scores."""
    output = resolve_output_folder(spark, output)
    scores = stage_to_parquet(final_scores(read_table(spark, data_dir, "past_scores")))
    public_outcomes = read_table(spark, data_dir, "outcomes").filter(
        "eval_set = 'public'"
    )
    calibration = fit_calibration(with_outcomes(scores, public_outcomes), ["model"])
    saved_calibration = write_table(calibration, output, "correction")
    return write_table(
        apply_calibration(scores, saved_calibration, ["model"]), output, "scores"
    )


def _labelled_mean_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = final_scores(read_table(spark, data_dir, "past_scores"))
    return with_outcomes(scores, read_table(spark, data_dir, "outcomes"))


def _labelled_round_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = valid_scores(read_table(spark, data_dir, "past_scores"))
    return with_outcomes(scores, read_table(spark, data_dir, "outcomes"))
