"""ROC curves and AUC, for many groups at once.

Metrics are computed from a *histogram*: ``n_pos`` and ``n_neg`` per group and distinct ``score``.
Tied scores are aggregated to one row before any shuffle, and no group has to fit in one task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rarescore.functions.expressions import class_count_aggregates, constant_array
from rarescore.operators.joins import lookup_join
from rarescore.operators.labels import known_labels
from rarescore.operators.ranking import (
    carry_forward,
    assign_range_slices,
    running_totals,
    sum_before_slice,
    sum_within_slice,
)
from rarescore.operators.scores import ranking_score
from rarescore.session import checkpoint


def with_outcomes(scores: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Keep the scores of customers with a 0/1 outcome, adding ``target`` and ``eval_set``."""
    return scores.join(known_labels(outcomes), "id")


def score_histogram(labelled: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count positives and negatives per group and distinct score."""
    return labelled.groupBy(*by, "score").agg(*class_count_aggregates())


def histogram_auc(histogram: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each group's ``n_pos``, ``n_neg`` and exact ``auc`` (null if a class is missing).

    The AUC is the fraction of positive-negative pairs in which the positive scores higher, with
    ties counting as half. Pairs are counted within and then between slices, using decimals because
    the count can overflow 64 bits.
    """
    n_pos = F.col("n_pos").cast("decimal(16)")
    n_neg = F.col("n_neg")

    def aggregate_counts(
        df: DataFrame, keys: Sequence[str], half_wins: Column
    ) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in ("n_pos", "n_neg", "half_wins"))
        return df.withColumn("half_wins", half_wins).groupBy(*keys).agg(*sums)

    slice_half_wins = n_pos * (2 * sum_within_slice("n_neg", by, ["score"]) - n_neg)
    slices = aggregate_counts(
        assign_range_slices(histogram, by, ["score"]), ["_slice", *by], slice_half_wins
    )
    totals = aggregate_counts(
        slices, by, F.col("half_wins") + n_pos * (2 * sum_before_slice("n_neg", by))
    )
    return totals.selectExpr(
        *by,
        "n_pos",
        "n_neg",
        "try_divide(double(half_wins), 2D * n_pos * n_neg) AS auc",
    )


def roc_auc(labelled: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute each group's exact AUC from rows with a ``score`` and a 0/1 ``target``."""
    return histogram_auc(score_histogram(labelled, by), by)


def roc_points(labelled: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each group's ROC curve, using every distinct score as an inclusive threshold."""
    histogram = score_histogram(labelled, by)
    return running_totals(
        histogram, by, [F.desc("score")], ["n_pos", "n_neg"]
    ).selectExpr(
        *by,
        "score AS threshold",
        "running_n_pos AS true_pos",
        "running_n_neg AS false_pos",
        "try_divide(running_n_pos, total_n_pos) AS tpr",
        "try_divide(running_n_neg, total_n_neg) AS fpr",
    )


def percentile_roc_points(labelled: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute 100 exact ROC points per group at approximate percentiles, avoiding a full sort."""
    labelled = checkpoint(labelled.select(*by, "id", "score", "target"))
    quantiles = constant_array(
        [percent / 100 for percent in range(99, 0, -1)], "double"
    )
    thresholds_desc = F.array_append(
        F.percentile_approx("score", quantiles), F.min("score")
    )
    thresholds = checkpoint(labelled.groupBy(*by).agg(thresholds_desc.alias("cuts")))
    # Binary search for ``step``, the number of thresholds above the score.
    binned = lookup_join(labelled, thresholds, by, spread_by="id").withColumn(
        "step", F.lit(0)
    )
    for stride in (64, 32, 16, 8, 4, 2, 1):
        is_above = f"get(cuts, step + {stride - 1}) > score"
        binned = binned.withColumn(
            "step", F.expr(f"step + if({is_above}, {stride}, 0)")
        )
    return (
        binned.groupBy(*by, "step")
        .agg(*class_count_aggregates())
        .join(thresholds, list(by))
        .select("*", F.posexplode("cuts").alias("place", "threshold"))
        .groupBy(*by, (F.col("place") + 1).alias("top_percent"))
        .agg(
            F.expr("sum(n_pos) AS n_pos"),
            F.expr("sum(n_neg) AS n_neg"),
            F.expr("max(threshold) AS threshold"),
            F.expr("sum(if(step <= place, n_pos, 0)) AS true_pos"),
            F.expr("sum(if(step <= place, n_neg, 0)) AS false_pos"),
        )
    )


def auc_by_last_round(labelled: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the AUC of the mean score over all rounds up to each ``last_round``."""
    rounds = labelled.selectExpr(
        *by, "id", "round_no AS last_round", "score", "target", "1 AS n_rounds"
    )
    sum_cols = ["score", "target", "n_rounds"]
    sums = carry_forward(checkpoint(rounds), by, "id", "last_round", sum_cols)
    means = sums.withColumns(
        {
            "score": ranking_score(F.expr("score / n_rounds")),
            "target": F.expr("least(target, 1)"),
        }
    )
    return roc_auc(means, [*by, "last_round"])


def calibration_table(
    labelled: DataFrame, by: Sequence[str], n_bands: int = 10
) -> DataFrame:
    """Compare the mean score with the observed positive rate in equal-width score bands.

    ``lift`` is the band's positive rate divided by the group's overall positive rate.
    """
    band = F.least(F.floor(F.col("score") * n_bands), F.lit(n_bands - 1)).cast("int")
    bands = labelled.groupBy(*by, band.alias("band")).agg(
        *class_count_aggregates(),
        F.avg("score").alias("mean_score"),
        F.avg("target").alias("positive_share"),
    )
    window = Window.partitionBy(*by)
    base_rate = F.sum("n_pos").over(window) / F.expr("sum(n_pos + n_neg)").over(window)
    return bands.withColumn("lift", F.try_divide("positive_share", base_rate))
