import numpy as np
import pytest

from rarescore.operators.calibration import apply_calibration, fit_calibration
from rarescore.queries.evaluation import recalibrate_scores
from tests.support import load_known_outcomes, load, collect_sorted_tuples


def reference_isotonic_fit(sums, counts):
    """Fit isotonic regression using the min-max formula over the means of all contiguous ranges."""
    sums, counts = (np.r_[0, np.cumsum(values)] for values in (sums, counts))
    with np.errstate(invalid="ignore"):
        means = (sums[1:] - sums[:-1, None]) / (counts[1:] - counts[:-1, None])
    return [means[: n + 1, n:].min(axis=1).max() for n in range(len(means))]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("tables", ["invented_dir", "supplied_dir"])
def test_calibrated_scores_match_isotonic_fit_on_public_outcomes(
    spark, request, tables, output
):
    data_dir = request.getfixturevalue(tables)
    calibrated = recalibrate_scores(spark, data_dir, output).toPandas()
    past_scores = load(data_dir, "past_scores").query("0 <= probability2 <= 1")
    assert len(calibrated) == len(past_scores.drop_duplicates(["model", "id"]))
    public_outcomes = load_known_outcomes(data_dir).query("eval_set == 'public'")
    for _, model_scores in calibrated.groupby("model"):
        points = (
            model_scores.merge(public_outcomes, on="id")
            .groupby("score")
            .target.agg(["sum", "count"])
        )
        if points.empty:
            assert model_scores.probability.isna().all()
        else:
            expected = np.interp(
                model_scores.score,
                points.index,
                reference_isotonic_fit(points["sum"], points["count"]),
            )
            np.testing.assert_allclose(model_scores.probability, expected, atol=1e-12)
    assert list(load(output, "correction").columns) == ["model", "score", "probability"]


def test_calibration_interpolates_between_knots_and_clamps_outside(spark):
    labelled = [("a", 0.25, 0), ("a", 0.5, 1), ("a", 0.625, 0), ("a", 0.75, 1)]
    labelled = spark.createDataFrame(labelled, ["model", "score", "target"])
    calibration = fit_calibration(labelled, ["model"])
    scores = [
        ("a", 1, 0.0),
        ("a", 2, 0.375),
        ("a", 3, 0.6),
        ("a", 4, 1.0),
        ("b", 5, 0.5),
    ]
    calibrated_df = apply_calibration(
        spark.createDataFrame(scores, ["model", "id", "score"]), calibration, ["model"]
    )
    assert [
        row[1] for row in collect_sorted_tuples(calibrated_df, "id", "probability")
    ] == [0, 0.25, 0.5, 1, None]
