"""Check that jobs keep wide rows losslessly compressed between passes."""

from math import inf, nan, nextafter

import numpy as np
import pytest

from rarescore.functions.matrices import iter_feature_blocks
from rarescore.operators.duplicates import deduplicate
from rarescore.operators.pooling import union_inputs
from rarescore.packing import (
    pack_features,
    squeezed,
    unpack_features,
    with_array_features,
)
from rarescore.plans import baselines, retraining, saved_model
from rarescore.plans.features import Preparation
from rarescore.plans.settings import BAGGED_TREES, DEDUP_BAGGED_TREES
from tests.support import packed, collect_sorted_tuples


@pytest.fixture
def customers(spark):
    feature_exprs = ("id % 3 AS var3", "id + 1 AS var38", "0D AS unused")
    return spark.range(100).selectExpr(
        "id", *feature_exprs, "int(id % 7 = 0) AS target"
    )


@pytest.mark.parametrize("width", [1, 32, 33])
def test_compressed_features_round_trip(spark, width):
    values = [0.0, 1.5, None, nan, 0.0, -inf, 5e-324]
    rows = [
        (n, *(values[n * (col_idx + 1) % 7] for col_idx in range(width)))
        for n in range(7)
    ]
    schema = ", ".join(["id long", *(f"a{col_idx} double" for col_idx in range(width))])
    compressed_df = squeezed(packed(spark, rows, schema))
    assert repr(
        collect_sorted_tuples(unpack_features(with_array_features(compressed_df)))
    ) == repr(rows)
    batches = (
        compressed_df.toArrow().sort_by("id").combine_chunks().slice(2).to_batches()
    )
    ((_, matrix),) = iter_feature_blocks(batches)
    np.testing.assert_array_equal(matrix, np.array(rows, float)[2:, 1:])


@pytest.mark.parametrize("settings", [BAGGED_TREES, DEDUP_BAGGED_TREES])
def test_tree_jobs_read_no_feature_arrays_after_validation(plan, customers, settings):
    assert "array<double>" not in plan(
        Preparation(union_inputs(pack_features(customers)), settings).packed
    )


def test_deduplicate_keeps_features_compressed(customers):
    deduplicated_df = deduplicate(squeezed(pack_features(customers.union(customers))))
    assert dict(deduplicated_df.dtypes)["features"] == "binary"
    assert collect_sorted_tuples(
        unpack_features(with_array_features(deduplicated_df))
    ) == collect_sorted_tuples(customers)


def test_rows_equal_only_after_cleaning_are_not_deduplicated(spark):
    features = [
        *((2.0, 5.0), (-999999.0, 5.0), (1.0, 1e15), (1.0, nextafter(1e15, inf))),
        *((0.0, 5.0), (-0.0, 5.0), (2.0, 5.0)),
    ]
    rows = [(n, *row, 0) for n, row in enumerate(features)]
    pooled_df = union_inputs(
        packed(spark, rows, "id long, var3 double, var38 double, target int")
    )
    assert collect_sorted_tuples(
        Preparation(pooled_df, DEDUP_BAGGED_TREES).packed, "id"
    ) == [(n,) for n in range(5)]


def test_retrain_joins_new_labels_to_compressed_rows(
    spark, customers, output, plan, monkeypatch
):
    captured_plans = []

    def deduplicate_spy(df):
        captured_plans.append(plan(df))
        return deduplicate(df)

    monkeypatch.setattr(retraining, "deduplicate", deduplicate_spy)
    pooled_df = union_inputs(
        pack_features(customers.filter("id < 70")),
        pack_features(customers.filter("id >= 70")),
    )
    outcomes_df = customers.filter("id >= 90").selectExpr(
        "id", "target", "'public' AS eval_set"
    )
    scores_df = retraining.retrain(
        pooled_df, outcomes_df, output, DEDUP_BAGGED_TREES.changed(rounds=1)
    )
    assert collect_sorted_tuples(scores_df, "id") == [(n,) for n in range(70, 90)]
    assert "Join" in captured_plans[0]
    assert "array<double>" not in captured_plans[0]


def test_model_scores_match_for_compressed_and_array_features(
    spark, customers, tmp_path, output
):
    customers.write.parquet(path := f"{tmp_path}/training.parquet")
    model = saved_model.fit_model(
        spark, path, output, DEDUP_BAGGED_TREES.changed(rounds=1)
    )
    df = pack_features(customers)
    assert collect_sorted_tuples(
        model.score_cleaned(model.features.compact(df))
    ) == collect_sorted_tuples(model.score(df))


def test_cross_validation_reads_deduplicated_rows_in_compressed_format(plan, customers):
    query_plan = plan(baselines.cross_validate(pack_features(customers), n_folds=2))
    assert "ReadSchema: struct<id:bigint,features:binary," in query_plan
