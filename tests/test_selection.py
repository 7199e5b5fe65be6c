import statistics
from math import inf, nan

import numpy as np
import pytest

from rarescore.operators.pooling import union_inputs
from rarescore.operators.scaling import fit_scaler
from rarescore.operators.selection import (
    audit_redundancy,
    select_by_equality,
    select_by_variance,
)
from rarescore.operators.statistics import (
    describe_summaries,
    merge_summaries,
    profile_features,
    summarize,
)
from rarescore.operators.vectors import apply_stages, from_vectors, to_vectors
from rarescore.plans.features import FeatureModel, Preparation
from rarescore.plans.settings import BAGGED_TREES, JobSettings
from tests.support import packed, collect_sorted_tuples


@pytest.fixture
def table(spark):
    columns = {
        "seven": [7.0, 7.0, 7.0, 7.0],
        "x": [0.0, 1.0, 2.0, 3.0],
        "copy": [-0.0, 1.0, 2.0, 3.0],
        "mirror": [3.0, 2.0, 1.0, 0.0],
        "y": [0.0, 0.0, 0.0, 8.0],
    }
    return packed(
        spark, list(zip(range(4), *columns.values(), strict=True)), ["id", *columns]
    )


def outcomes(decisions):
    return [
        decision.same_as.name if decision.same_as else decision.verdict
        for decision in decisions
    ]


def test_select_by_variance_also_drops_anticorrelated_features(table):
    decisions = select_by_variance(profile_features(table))
    assert outcomes(decisions) == ["constant", "kept", "x", "x", "kept"]
    audit_df = audit_redundancy(table, decisions)
    assert collect_sorted_tuples(audit_df) == [
        ("copy", "x", 0, 1),
        ("mirror", "x", 4, -1),
    ]
    assert audit_redundancy(table, decisions[:2]).isEmpty()


def test_select_by_equality_treats_only_exact_duplicates_as_redundant(table):
    decisions = select_by_equality(table, profile_features(table))
    assert outcomes(decisions) == ["constant", "kept", "x", "kept", "kept"]


@pytest.mark.parametrize(
    ("center", "y"), [(False, [0, 0, 0, 2]), (True, [-0.5, -0.5, -0.5, 1.5])]
)
def test_scaler_maps_constant_features_to_zero(table, center, y):
    scaled_rows = collect_sorted_tuples(
        apply_stages(table, [fit_scaler(profile_features(table), center=center)])
    )
    assert [(values[0], values[-1]) for _, values in scaled_rows] == [
        (0, value) for value in y
    ]


@pytest.mark.parametrize(
    ("sparse", "form"), [(True, "SparseVector"), (False, "DenseVector")]
)
def test_sparse_and_dense_vectors_round_trip(table, sparse, form):
    vectors_df = to_vectors(table, sparse=sparse)
    assert type(vectors_df.first().features).__name__ == form
    assert collect_sorted_tuples(from_vectors(vectors_df)) == collect_sorted_tuples(
        table, "id", "features"
    )


@pytest.mark.parametrize("n_partitions", [1, 13])
def test_variance_is_stable_with_large_offset_across_partition_counts(
    spark, n_partitions
):
    values = sorted(np.random.default_rng(1).integers(0, 9, 5000).tolist())
    df = packed(
        spark, [(x, x + 10**12, 1 - x) for x in values], ["x", "shifted", "flipped"]
    )
    profiles = profile_features(df.repartitionByRange(n_partitions, "features"))
    expected = statistics.variance(values)
    assert [profile.variance for profile in profiles] == pytest.approx(
        [expected] * 3, rel=1e-13
    )


def test_merged_summaries_skip_invalid_values_per_feature(spark):
    rows = [(0.1, nan, 1.0, None), (0.1, 2.0, inf, None), (0.1, 4.0, None, -inf)]
    first_summary_df, second_summary_df = (
        summarize(packed(spark, batch, "a double, b double, c double, d double"))
        for batch in (rows[:1], rows[1:])
    )
    stats_df = describe_summaries(
        merge_summaries(first_summary_df.union(second_summary_df))
    )
    assert collect_sorted_tuples(
        stats_df, "feature", "n_bad", "mean", "variance", "is_constant"
    ) == [
        ("a", 0, 0.1, 0.0, True),
        ("b", 1, 3.0, 2.0, False),
        ("c", 2, 1.0, None, True),
        ("d", 3, None, None, True),
    ]


def test_empty_input_marks_all_features_constant(table):
    assert (
        outcomes(select_by_variance(profile_features(table.limit(0))))
        == ["constant"] * 5
    )


@pytest.mark.parametrize(
    ("changes", "kept"),
    [
        ({}, ["a", "b", "zero_count"]),
        ({"always_keep_zero_count": False}, ["a", "b"]),
        ({"fit_on_training": True}, ["a", "zero_count"]),
    ],
)
def test_job_settings_control_feature_selection(spark, changes, kept):
    schema = "id long, a int, b int, var38 int"
    training_df = packed(
        spark, [(1, 1, 1, 5, 0), (2, 2, 1, 5, 1)], f"{schema}, target int"
    )
    pooled_df = union_inputs(training_df, packed(spark, [(3, 1, 9, 5)], schema))
    (scaler,) = (
        Preparation(pooled_df, BAGGED_TREES.changed(**changes)).fit().model.stages
    )
    assert scaler.output_names == kept


def test_saved_model_with_no_selected_features_outputs_empty_features(spark, output):
    df = packed(spark, [(1, 2, 5, 0)], "id long, var3 int, var38 int, target int")
    Preparation(union_inputs(df), JobSettings()).fit().model.save(spark, output)
    assert FeatureModel.load(spark, output).transform(df).first().features == []
