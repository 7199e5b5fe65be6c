from decimal import Decimal
from math import inf

import pytest
from pyspark.errors import PySparkException

from rarescore.errors import InputError
from rarescore.operators.pooling import union_inputs
from rarescore.packing import (
    feature_names,
    feature_types,
    pack_features,
    unpack_features,
)
from tests.support import packed, collect_sorted_tuples


def test_unpacking_restores_types_and_values(spark):
    schema = "id long, `a.b` int, `c``d` long, e float, f double, g decimal(30,2), _note string"
    rows = [
        (1, -5, 2**63 - 1, 0.5, -inf, Decimal("1234567890123456789012345.67"), "kept"),
        (2, None, -(2**53) - 1, None, 1e-300, Decimal("0.10"), None),
        (3, 0, None, 0.0, None, None, ""),
    ]
    wide_df = spark.createDataFrame(rows, schema)
    restored_df = unpack_features(pack_features(wide_df).repartition(2))
    assert restored_df.dtypes == wide_df.dtypes
    assert collect_sorted_tuples(restored_df) == rows


def test_selected_features_are_packed_in_given_order(spark):
    wide_df = spark.createDataFrame(
        [(1, 2, "north", 3)], "id long, a int, desk string, b int"
    )
    packed_df = pack_features(wide_df, ["b", "a"])
    assert feature_names(packed_df) == ["b", "a"]
    assert packed_df.first().features == [3, 2]
    with pytest.raises(InputError, match="not: desk"):
        pack_features(wide_df)
    with pytest.raises(InputError, match="missing: c"):
        pack_features(wide_df, ["a", "c"])


def test_union_inputs_widens_to_common_types(spark):
    training_df = packed(spark, [(1, 1, 2, 1)], "id long, a int, b int, target int")
    pooled_df = union_inputs(
        training_df, packed(spark, [(1, 2**53 + 1, 0.5)], "id long, a long, b double")
    )
    assert feature_types(pooled_df) == {"a": "bigint", "b": "double"}
    assert collect_sorted_tuples(unpack_features(pooled_df)) == [
        (False, 1, None, 2**53 + 1, 0.5),
        (True, 1, 1, 1, 2.0),
    ]


def test_union_inputs_raises_on_precision_loss(spark):
    training_df = packed(spark, [(1, 2**53 + 1, 1)], "id long, a long, target int")
    pooled_df = union_inputs(
        training_df, packed(spark, [(2, 0.5)], "id long, a double")
    )
    with pytest.raises(PySparkException, match="too precise"):
        unpack_features(pooled_df).collect()


@pytest.mark.parametrize(
    ("schema", "message"),
    [
        ("id long, b int, a int", "differ in order: a, b"),
        ("id long, a int, c int", "'b'.*'c'"),
    ],
)
def test_union_inputs_rejects_mismatched_features(spark, schema, message):
    training_df = packed(spark, [], "id long, a int, b int, target int")
    with pytest.raises(InputError, match=message):
        union_inputs(training_df, packed(spark, [], schema))


def test_union_inputs_requires_target_column(spark):
    with pytest.raises(InputError, match="no target"):
        union_inputs(packed(spark, [], "id long, a int"))
