"""Tests for query plan and session properties that matter on a cluster."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from rarescore.errors import SettingsError
from rarescore.functions.expressions import constant_array
from rarescore.operators import profiling
from rarescore.operators.duplicates import deduplicate
from rarescore.operators.joins import lookup_join
from rarescore.operators.sampling import rebalance_rounds
from rarescore.operators.trees import draw_samples
from rarescore.operators.validation import validate_rows, filter_valid_rows
from rarescore.operators.vectors import aggregate_entries
from rarescore.packing import pack_features
from rarescore.queries import codebook, inputs, scores
from rarescore.session import (
    checkpoint,
    run_concurrently,
    scratch_folder,
    new_scratch_path,
    get_shared_folder,
)
from rarescore.sources import files
from rarescore.sources.tables import read_table, repartition_if_needed, write_table


@pytest.fixture
def training(spark, invented_dir):
    return read_table(spark, invented_dir, "training_rows")


def test_validation_packs_each_row_once(plan, training):
    assert (
        plan(filter_valid_rows(pack_features(training))).count("array(cast(var1#") == 1
    )


def test_deduplicate_partially_aggregates_before_single_shuffle(plan, training):
    plan_text = plan(deduplicate(pack_features(training)))
    assert plan_text.count("hashpartitioning") == 1
    assert plan_text.index("partial_min") < plan_text.index("hashpartitioning")


def test_aggregate_entries_groups_by_position_then_adds_feature_names(spark, plan):
    df = pack_features(spark.range(3).selectExpr("id AS a", "2 * id AS b"))
    means = aggregate_entries(df, F.avg("feature_value"))
    assert plan(means).count("Keys [1]: [pos#") == 2
    assert sorted(means.collect()) == [("a", 0, 1), ("b", 1, 2)]


def test_sampling_does_not_shuffle(plan, training):
    assert "Exchange" not in plan(rebalance_rounds(training.select("id", "target")))


@pytest.mark.parametrize("query", [inputs.impute_code_mode, codebook.triangle_encoding])
def test_narrow_queries_prune_columns_and_avoid_joins(spark, invented_dir, plan, query):
    plan_text = plan(query(spark, invented_dir))
    assert "var19" not in plan_text
    assert "Join" not in plan_text


def test_validated_rows_support_column_pruning(plan, training):
    validated = validate_rows(pack_features(training))
    assert "ReadSchema: struct<target:int,reason:string>" in plan(
        validated.usable.select("target")
    )
    assert "ReadSchema: struct<reason:string,_rejected:" in plan(validated.rejected)


def test_each_sample_scans_only_its_own_partition(spark):
    df = pack_features(spark.range(100).selectExpr("id", "id AS a", "0 AS target"))
    draws = F.expr("array(int(id < 10), 2 * int(id >= 70))")
    first_sample, second_sample = draw_samples(
        df, (), draws, n_samples=2, sample_size=50
    )
    assert (first_sample.count(), second_sample.count()) == (10, 60)
    scan = second_sample._jdf.queryExecution().sparkPlan().collectLeaves().head()
    assert scan.selectedPartitions().partitionCount() == 1


def test_rounds_are_averaged_in_one_shuffle(spark, invented_dir, plan):
    assert (
        plan(scores.average_rounds(spark, invented_dir)).count("hashpartitioning") == 1
    )


@pytest.mark.parametrize(
    "report",
    [
        profiling.approximate_distinct_counts,
        lambda df: profiling.approximate_bin_edges(pack_features(df)),
    ],
)
def test_wide_table_sketches_do_not_fall_back_to_sort_aggregation(
    training, monkeypatch, report
):
    fallbacks = []

    def run_and_count_fallbacks(df):
        df.collect()
        nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
        for node in nodes:
            if node.nodeName() == "ObjectHashAggregate":
                fallbacks.append(node.longMetric("numTasksFallBacked").value())
            children = [node.children().apply(n) for n in range(node.children().size())]
            nodes += (
                [node.plan()] if node.nodeName().endswith("QueryStage") else children
            )
        return df

    monkeypatch.setattr(profiling, "checkpoint", run_and_count_fallbacks)
    report(training)
    assert fallbacks == [0, 0]


def test_z_scored_activations_are_compressed_losslessly(spark, tmp_path):
    z_scores = "transform(sequence(1, 300), n -> (greatest(sin(id * sqrt(n)), 0) - cos(n)) / 0.7)"
    df = spark.range(2000, numPartitions=1).selectExpr("id", f"{z_scores} AS features")
    assert sorted(write_table(df, str(tmp_path), "encoded").collect()) == df.collect()
    df.write.parquet(f"{tmp_path}/plain", compression="snappy")
    size = files.size_in_bytes(spark, f"{tmp_path}/encoded.parquet")
    assert size < 0.85 * files.size_in_bytes(spark, f"{tmp_path}/plain")


def test_scratch_folder_cleanup_preserves_parent(spark, tmp_path):
    (tmp_path / "kept.txt").write_text("kept")
    with scratch_folder(spark, str(tmp_path)) as folder:
        files.write_json(spark, f"{folder}/draft.json", {})
    assert [path.name for path in tmp_path.iterdir()] == ["kept.txt"]


def test_small_lookup_is_broadcast_without_shuffle(spark, plan, training):
    plan_text = plan(lookup_join(training, spark.range(5), ["id"], spread_by="id"))
    assert "BroadcastHashJoin" in plan_text
    assert "hashpartitioning" not in plan_text


def test_repartitions_only_when_input_has_few_partitions(spark, training):
    assert (
        repartition_if_needed(training, "id").rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )
    partitioned_df = spark.range(100, numPartitions=50)
    assert repartition_if_needed(partitioned_df, "id") is partitioned_df


def test_constant_arrays_are_folded_by_optimizer(spark, plan):
    constant = constant_array([1.5, 2], "double").alias("constant")
    assert "[[1.5,2.0] AS constant" in plan(spark.range(1).select(constant))


def test_checkpoints_and_scratch_paths_use_shared_folder(spark):
    assert new_scratch_path(spark).startswith(get_shared_folder(spark))
    assert b"ReliableCheckpointRDD" in checkpoint(spark.range(3)).rdd.toDebugString()


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(SettingsError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_concurrent_actions_preserve_result_order_and_local_properties(spark):
    context = spark.sparkContext
    context.setLocalProperty("owner", "nightly")
    try:
        results = run_concurrently(
            spark, [lambda: context.getLocalProperty("owner"), lambda: "second"]
        )
    finally:
        context.setLocalProperty("owner", None)
    assert results == ["nightly", "second"]
