import numpy as np
import pytest
from pyspark.sql import functions as F

from rarescore.operators.evaluation import histogram_auc, roc_auc, with_outcomes
from rarescore.operators.joins import lookup_join
from rarescore.operators.ranking import carry_forward, running_totals
from rarescore.operators.scores import final_scores, top_percent_scores, ranking_score
from rarescore.queries.evaluation import approx_roc_curve
from rarescore.sources.tables import read_table
from tests.support import collect_sorted_tuples


def test_auc_counts_ties_as_half_and_is_null_for_single_class(spark):
    rows = [("a", 0.1, 0), ("a", 0.4, 0), ("a", 0.4, 1), ("a", 0.8, 1), ("b", 0.5, 1)]
    rows += [(None, 0.0, 0), (None, -0.0, 1)]
    labelled_df = spark.createDataFrame(rows, "model string, score double, target int")
    expected = [("a", 2, 2, 0.875), ("b", 1, 0, None), (None, 1, 1, 0.5)]
    assert collect_sorted_tuples(roc_auc(labelled_df, ["model"])) == expected


def test_auc_handles_pair_counts_exceeding_int64(spark):
    large_count = 10**12
    histogram = spark.createDataFrame(
        [(0.2, large_count, 3 * large_count), (0.7, 3 * large_count, large_count)],
        "score double, n_pos long, n_neg long",
    )
    assert histogram_auc(histogram, []).first().auc == 0.75


def test_ranking_score_rounds_half_up_despite_float_error(spark):
    means = [(float(np.nextafter(0.1234567895, direction)),) for direction in (0, 1)]
    rounded_df = spark.createDataFrame(means, "mean double").select(
        ranking_score(F.col("mean"))
    )
    assert collect_sorted_tuples(rounded_df) == [(0.12345679,)] * 2


@pytest.mark.parametrize(("n_ids", "n_listed"), [(1, 1), (20, 1), (21, 2), (60, 3)])
def test_top_percent_rounds_count_up_and_breaks_ties_by_id(spark, n_ids, n_listed):
    top_df = top_percent_scores(
        spark.range(n_ids).withColumn("score", F.lit(0.5)), [], percent=5
    )
    assert collect_sorted_tuples(top_df, "id", "risk_rank") == [
        (n, n + 1) for n in range(n_listed)
    ]


@pytest.mark.usefixtures("as_if_large")
def test_running_totals_accumulate_across_partitions_of_skewed_group(spark):
    df = spark.range(3000).selectExpr("id", "least(id % 9, 2) AS key", "id % 4 AS n")
    result = running_totals(df, ["key"], [F.desc("id")], ["n"]).toPandas()
    result = result.sort_values("id", ascending=False)
    assert len(result) == 3000
    assert list(result.running_n) == list(result.groupby("key").n.cumsum())
    assert list(result.total_n) == list(result.groupby("key").n.transform("sum"))


def test_carry_forward_fills_cumulative_sums_for_missing_steps(spark):
    rows = [("m", "a", 1, 5), ("m", "a", 9, 1), ("m", "b", 4, 2), ("other", "a", 7, 3)]
    df = spark.createDataFrame(rows, "model string, item string, step int, n long")
    assert collect_sorted_tuples(
        carry_forward(df, ["model"], "item", "step", ["n"])
    ) == [
        *(("m", "a", 1, 5), ("m", "a", 4, 5), ("m", "a", 9, 6)),
        *(("m", "b", 4, 2), ("m", "b", 9, 2), ("other", "a", 7, 3)),
    ]


@pytest.mark.usefixtures("as_if_large")
def test_skewed_key_is_salted_when_lookup_is_too_large_to_broadcast(spark):
    df = spark.range(7000).selectExpr("id", "if(id < 10, id, 0) AS key")
    lookup_df = spark.range(5).selectExpr("id AS key", "id * 10 AS found")
    joined_df = lookup_join(df, lookup_df, ["key"], spread_by="id", how="left")
    result = joined_df.withColumn("task", F.spark_partition_id()).toPandas()
    assert sorted(result.id) == list(range(7000))
    assert (
        result.found.fillna(-1) == np.where(result.key < 5, result.key * 10, -1)
    ).all()
    assert result.task.value_counts().max() < 3500


@pytest.mark.parametrize("tables", ["invented_dir", "supplied_dir"])
def test_approx_roc_curve_has_exact_points_near_each_percentile(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    scores = final_scores(read_table(spark, data_dir, "past_scores"))
    labelled = with_outcomes(scores, read_table(spark, data_dir, "outcomes")).toPandas()
    curves = approx_roc_curve(spark, data_dir).toPandas().sort_values("top_percent")
    assert set(curves.model) == set(labelled.model)
    for model, rows in labelled.groupby("model"):
        curve = curves[curves.model == model]
        tolerance = 0.001 * len(rows) + 1
        assert list(curve.top_percent) == list(range(1, 101))
        assert curve.threshold.is_monotonic_decreasing
        assert curve.threshold.isin(rows.score).all()
        assert curve.threshold.iloc[-1] == rows.score.min()
        for point in curve.itertuples():
            flagged = rows.target[rows.score >= point.threshold]
            rank = len(rows) * point.top_percent / 100
            assert (point.n_pos, point.n_neg) == (
                rows.target.sum(),
                (1 - rows.target).sum(),
            )
            assert (point.true_pos, point.false_pos) == (
                flagged.sum(),
                (1 - flagged).sum(),
            )
            assert (rows.score > point.threshold).sum() <= rank + tolerance
            assert len(flagged) >= rank - tolerance
