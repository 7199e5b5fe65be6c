import json
from math import inf, log, nan
from pathlib import Path

import pytest

from rarescore.operators.cleaning import clean_features, impute_mode
from rarescore.operators.labels import index_labels
from rarescore.operators.pooling import union_inputs
from rarescore.operators.validation import (
    filter_rejected_rows,
    validate_rows,
    filter_valid_rows,
)
from rarescore.packing import unpack_features
from rarescore.plans.inputs import validate_and_quarantine
from tests.support import packed, collect_sorted_tuples

LABELLED_SCHEMA = "id long, a double, var38 double, target int"


def test_appends_log_and_repaired_columns_before_counting_zeros(spark):
    rows = [(1, -999999, 0, 1.0), (2, 0, 4, 100.0), (3, 2, 1, 0.0)]
    rows += [(4, None, 0, -5.0), (5, 1, 1, inf)]
    cleaned_df = unpack_features(
        clean_features(packed(spark, rows, "id long, var3 int, a int, var38 double"))
    )
    assert cleaned_df.columns == ["id", "a", "log_var38", "var3_repaired", "zero_count"]
    assert collect_sorted_tuples(cleaned_df) == [
        (1, 0, 0.0, 2.0, 2),
        (2, 4, pytest.approx(log(100)), 0.0, 1),
        (3, 1, None, 2.0, 0),
        (4, 0, None, None, 1),
        (5, 1, None, 1.0, 0),
    ]


@pytest.mark.parametrize(
    ("codes", "imputed"),
    [
        ([7, 7, 3, 3, -9, -9, -9, None], [7, 7, 3, 3, 3, 3, 3, 3]),
        ([-9, None], [None, None]),
    ],
)
def test_impute_mode_ignores_missing_codes_and_breaks_ties_by_smallest_value(
    spark, codes, imputed
):
    imputed_df = impute_mode(
        packed(spark, list(enumerate(codes)), "id long, code int"), "code", -9
    )
    assert collect_sorted_tuples(imputed_df, "id", "code_imputed") == list(
        enumerate(imputed)
    )


def test_tied_labels_are_indexed_lexicographically(spark):
    df = spark.createDataFrame(
        list(enumerate([9, 10, 1, 1, None])), "id long, target int"
    )
    assert collect_sorted_tuples(index_labels(df), "target", "label_index") == [
        (1, 0),
        (1, 0),
        (9, 2),
        (10, 1),
    ]


def test_rows_are_valid_or_rejected_with_first_failed_check(spark):
    rows = [
        (1, 0.0, 1.0, 0),
        (2, None, nan, 9),
        (3, -inf, 0.0, 9),
        (4, 0.0, -0.0, 9),
        (5, 0.0, 1.0, None),
        (None, 0.0, 1.0, 1),
    ]
    reasons = [
        "null_feature",
        "non_finite_feature",
        "non_positive_amount",
        "bad_target",
        "null_id",
    ]
    df = packed(spark, rows, LABELLED_SCHEMA)
    validated = validate_rows(df)
    assert (
        collect_sorted_tuples(validated.usable, "id")
        == collect_sorted_tuples(filter_valid_rows(df), "id")
        == [(1,)]
    )
    for rejected_df in (validated.rejected, filter_rejected_rows(df)):
        assert [
            reason for _, reason in collect_sorted_tuples(rejected_df, "id", "reason")
        ] == reasons


def test_prepare_transforms_only_valid_rows(spark):
    raw_df = packed(spark, [(1, 5.0, 1.0, 0), (2, 5.0, -3.0, 0)], LABELLED_SCHEMA)
    validated = validate_rows(
        raw_df, prepare=lambda df: clean_features(df, repair_code=False)
    )
    assert collect_sorted_tuples(unpack_features(validated.usable)) == [
        (1, 5.0, 0.0, 1, 0)
    ]
    assert collect_sorted_tuples(unpack_features(validated.rejected)) == [
        (2, 5.0, -3.0, 0, "non_positive_amount")
    ]


def test_class_with_only_invalid_rows_is_reported_missing(spark, output, caplog):
    training_df = packed(spark, [(1, 0.0, 1.0, 0), (2, nan, 1.0, 1)], LABELLED_SCHEMA)
    scoring_df = packed(spark, [(1, 0.0, 1.0)], "id long, a double, var38 double")
    assert (
        validate_and_quarantine(union_inputs(training_df, scoring_df), output).count()
        == 3
    )
    report = json.loads(Path(output, "classes.json").read_text())
    assert report == {"n_pos": 0, "n_neg": 1, "missing": [1]}
    assert "a class is missing" in caplog.text
