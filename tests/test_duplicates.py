from math import inf, nan

import pytest
from pyspark.sql import functions as F

from rarescore.operators import duplicates
from rarescore.operators.duplicates import deduplicate, map_to_survivors
from rarescore.packing import pack_features, unpack_features
from rarescore.plans.merges import (
    read_current_groups,
    merge_labelled_rows,
    init_vote_store,
)
from rarescore.sources.batch_store import BatchStore
from tests.support import packed, snapshot_folder, collect_sorted_tuples

SCHEMA = "id long, a int, target int"


@pytest.mark.parametrize("no", [0, -1])
def test_deduplicate_uses_majority_label_and_resolves_ties_as_positive(spark, no):
    rows = [
        (3, 0, no),
        (1, 0, 1),
        (2, 0, no),
        (4, 1, 1),
        (5, 1, no),
        (6, 2, no),
        (0, 2, 9),
    ]
    deduplicated_df = deduplicate(packed(spark, rows, SCHEMA), no)
    assert collect_sorted_tuples(unpack_features(deduplicated_df)) == [
        (1, 0, no),
        (4, 1, 1),
        (6, 2, no),
    ]
    assert collect_sorted_tuples(
        deduplicate(deduplicated_df, no)
    ) == collect_sorted_tuples(deduplicated_df)


def test_zero_labels_can_be_recoded_as_minus_one(spark):
    df = packed(spark, [(1, 0, 0), (2, 1, 0), (3, 2, 1), (4, 3, -1)], SCHEMA)
    assert collect_sorted_tuples(unpack_features(deduplicate(df, -1))) == [
        (1, 0, -1),
        (2, 1, -1),
        (3, 2, 1),
    ]


def test_features_are_compared_by_value(spark):
    features = [
        *((0.0, 1), (-0.0, 1), (nan, 1), (-nan, 1), (None, 0), (None, 0)),
        *((0.0, None), (1.0, 2**53), (1.0, 2**53 + 1), (5e-324, 1)),
    ]
    df = packed(
        spark,
        [(n, *row) for n, row in enumerate(features)],
        "id long, a double, b long",
    )
    survivor_ids = [
        survivor_id
        for _, survivor_id in collect_sorted_tuples(
            map_to_survivors(df), "id", "survivor_id"
        )
    ]
    assert survivor_ids == [0, 0, 2, 2, 4, 4, 6, 7, 8, 9]


def test_deduplicate_preserves_edge_case_values(spark):
    features = [
        *((-0.0, 1), (0.0, 1), (-nan, 1), (nan, 1), (None, 1), (None, 1), (0.0, 0)),
        *((1.0, 0), (0.0, None), (-inf, 2**53), (-inf, 2**53 + 1), (5e-324, 1)),
    ]
    rows = [(n, *row, 0) for n, row in enumerate(features)]
    deduplicated_df = deduplicate(
        packed(spark, rows, "id long, a double, b long, target int")
    )
    assert repr(collect_sorted_tuples(unpack_features(deduplicated_df))) == repr(
        [(0, 0.0, 1, 0), rows[2], rows[4], *rows[6:]]
    )


def test_shuffle_size_stays_small_for_sparse_features(spark):
    zero_columns = (f"0D AS zero{n}" for n in range(200))
    df = spark.range(1000).selectExpr(
        "id", "double(id) AS a", *zero_columns, "0 AS target"
    )
    deduplicated_df = deduplicate(pack_features(df)).select("id")
    assert len(deduplicated_df.collect()) == 1000
    node = deduplicated_df._jdf.queryExecution().executedPlan().executedPlan()
    while node.nodeName() != "Exchange":
        node = (
            node.plan()
            if node.nodeName().endswith("QueryStage")
            else node.children().head()
        )
    assert 0 < node.longMetric("dataSize").value() < 200 * 1000


def test_hash_collision_is_detected_and_resolved(spark, monkeypatch):
    original_hash_key = duplicates._hash_key
    constant_key = [
        (F.size("features") * 0).alias(key_column)
        for key_column in duplicates.GROUP_KEY
    ]
    monkeypatch.setattr(
        duplicates, "_hash_key", lambda n: original_hash_key(n) if n else constant_key
    )
    df = packed(spark, [(1, 5, 0), (2, 6, 0), (3, 5, 0)], SCHEMA)
    assert collect_sorted_tuples(map_to_survivors(df)) == [
        (1, 1, 2),
        (2, 2, 1),
        (3, 1, 2),
    ]


def test_merge_recomputes_majority_labels_and_is_idempotent(spark, output):
    store = BatchStore(spark, output)
    init_vote_store(store, packed(spark, [(10, 1, 0), (20, 2, 0), (30, 3, 0)], SCHEMA))
    batch = [(5, 1, 1), (20, 2, 0), (30, 4, 1)]
    merge_labelled_rows(store, packed(spark, batch, SCHEMA))
    columns = ("a", "id", "_is_training_id", "_n_rows", "target", "_merge_result")
    assert collect_sorted_tuples(
        unpack_features(read_current_groups(store)), *columns
    ) == [
        (1, 5, False, 2, 1, "relabelled"),
        (2, 20, True, 2, 0, "updated"),
        (3, 30, True, 1, 0, "unchanged"),
        (4, 30, False, 1, 1, "inserted"),
    ]

    before = snapshot_folder(output)
    merge_labelled_rows(store, packed(spark, batch, SCHEMA))
    assert snapshot_folder(output) == before

    merge_labelled_rows(store, packed(spark, [*batch, (40, 3, 0)], SCHEMA))
    assert collect_sorted_tuples(
        unpack_features(read_current_groups(store)), *columns
    ) == [
        (1, 5, False, 2, 1, "unchanged"),
        (2, 20, True, 2, 0, "unchanged"),
        (3, 30, True, 2, 0, "updated"),
        (4, 30, False, 1, 1, "unchanged"),
    ]
