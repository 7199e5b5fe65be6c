"""Validate, average and rank scores keyed by ``model``, ``round_no`` and ``id``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarescore.operators.ranking import running_totals

RANKING_DECIMALS = 9


def normalize_scores(raw_df: DataFrame) -> DataFrame:
    """Select ``probability2`` as ``score``, replacing values outside [0, 1] with null."""
    score = F.when(F.col("probability2").between(0, 1), F.col("probability2"))
    return raw_df.select("model", "round_no", "id", score.alias("score"))


def valid_scores(raw_df: DataFrame) -> DataFrame:
    """Return the deduplicated rows whose score is in [0, 1]."""
    return normalize_scores(raw_df).filter("score IS NOT NULL").distinct()


def aggregate_rounds(
    scores_df: DataFrame, group_cols: Sequence[str] = ("model",)
) -> DataFrame:
    """Compute each id's scored round count and mean, min and max score, ignoring duplicates."""
    round_score = F.when(F.col("score").isNotNull(), F.struct("round_no", "score"))
    score_array = F.sort_array(F.collect_set(round_score))["score"].alias("scores")
    return (
        scores_df.groupBy(*group_cols, "id")
        .agg(score_array)
        .select(*group_cols, "id", *score_summary("scores"))
    )


def mean_scores(raw_df: DataFrame) -> DataFrame:
    """Return the mean valid ``score`` per model and id, omitting those with no valid score."""
    valid_df = normalize_scores(raw_df).filter("score IS NOT NULL")
    return aggregate_rounds(valid_df).select("model", "id", "score")


def score_summary(scores_col: Column | str) -> list[Column]:
    """Return count, mean, min and max expressions for an array of scores."""
    return [
        F.size(scores_col).alias("n_rounds"),
        mean_score(scores_col).alias("score"),
        F.array_min(scores_col).alias("min_score"),
        F.array_max(scores_col).alias("max_score"),
    ]


def mean_score(scores_col: Column | str) -> Column:
    """Average an array of scores in array order, so that equal arrays have equal means."""
    total = F.aggregate(scores_col, F.lit(0.0), lambda acc, score: acc + score)
    return _clamp(
        F.try_divide(total, F.size(scores_col)),
        F.array_min(scores_col),
        F.array_max(scores_col),
    )


def ranking_score(mean: Column) -> Column:
    """Round a mean score half up, so that means differing only by summation order tie.

    A small epsilon, a few times the double-precision rounding error, makes exact midpoints round
    up regardless of summation order.
    """
    scale = 10.0**RANKING_DECIMALS
    return F.floor((mean + 1e-15) * scale + 0.5) / scale


def final_scores(raw_df: DataFrame) -> DataFrame:
    """Return the rounded mean score per model and id, used to rank customers."""
    return mean_scores(raw_df).withColumn("score", ranking_score(F.col("score")))


def audit_rounds(raw_df: DataFrame) -> DataFrame:
    """Check each model's rounds for missing ids, duplicate ids and invalid scores."""
    per_id_df = raw_df.groupBy("model", "round_no", "id").agg(
        F.expr("count(*) AS n_rows"),
        F.expr("count_if(probability2 BETWEEN 0 AND 1) AS n_valid"),
    )
    per_round_df = per_id_df.groupBy("model", "round_no").agg(
        F.expr("sum(n_rows) AS n_rows"),
        F.expr("count(*) AS n_ids"),
        F.expr("count_if(n_valid = 0) AS n_invalid"),
    )
    expected_df = raw_df.groupBy("model").agg(
        F.count_distinct("id").alias("n_expected")
    )
    return per_round_df.join(expected_df, "model").selectExpr(
        "model",
        "round_no",
        "n_rows",
        "n_ids",
        "n_expected - n_ids AS n_missing",
        "n_invalid",
        "n_rows = n_ids AND n_ids = n_expected AND n_invalid = 0 AS is_sound",
    )


def top_percent_scores(
    scores_df: DataFrame, group_cols: Sequence[str], percent: int
) -> DataFrame:
    """Return each group's top ``percent`` of ids, rounded up, with a 1-based ``risk_rank``."""
    order_cols = [F.desc("score"), "id"]
    ranked_df = running_totals(
        scores_df.withColumn("ids", F.lit(1)), group_cols, order_cols, ["ids"]
    )
    in_top_percent = (F.col("running_ids") - 1) * 100 < F.col("total_ids") * percent
    return ranked_df.filter(in_top_percent).select(
        *group_cols, "id", F.col("running_ids").alias("risk_rank"), "score"
    )


def _clamp(mean: Column, lower: Column, upper: Column) -> Column:
    """Clamp a mean to the range of its inputs to guard against floating-point error."""
    return F.least(F.greatest(mean, lower), upper)
