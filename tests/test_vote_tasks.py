"""Check that label-vote deduplication scales by task count rather than task size."""

import pytest
from pyspark.sql import functions as F

from rarescore.operators import duplicates
from rarescore.operators.duplicates import merge_votes, sized_vote_tasks
from rarescore.packing import pack_features, unpack_features
from rarescore.plans import baselines, merges, retraining
from rarescore.plans.settings import DEDUP_BAGGED_TREES
from rarescore.queries.common import read_packed_table, read_pooled_table
from rarescore.queries.duplicates import dedup_label_vote, label_conflict_summary
from rarescore.queries.inputs import prepare_processed_inputs
from rarescore.queries.sampling import undersample_rounds
from rarescore.sources.batch_store import BatchStore
from rarescore.sources.tables import read_table, write_tables
from rarescore.streaming import training
from rarescore.streaming.replay import replay
from tests.support import collect_sorted_tuples

TASK_ROWS = 100

# Minimum id, row count and label per group. Rows from id 1,500 on duplicate the features of the first 500.
GROUPS = [
    (n, 1 + (n < 500), int(n % 7 == 0 or (n < 500 and n % 7 == 5))) for n in range(1500)
]
LABELS = [(row_id, target) for row_id, _, target in GROUPS]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("votes"))
    column_exprs = ("id", "int(id % 3) AS var3", "double(id % 1500 + 1) AS var38")
    labelled_df = spark.range(2000, numPartitions=20).selectExpr(
        *column_exprs, "int(id % 7 = 0) AS target"
    )
    unlabelled_df = spark.range(2000, 2200, numPartitions=2).selectExpr(*column_exprs)
    write_tables(spark, path, training_rows=labelled_df, scoring_rows=unlabelled_df)
    return path


def with_skew_guard(df):
    """Fail the job if any partition has more than 2 * TASK_ROWS rows."""
    index_in_partition = F.monotonically_increasing_id() % 2**33
    return df.filter(
        F.assert_true(index_in_partition < 2 * TASK_ROWS, "oversized task").isNull()
    )


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    def merge_with_skew_guard(votes_df, *args, **kwargs):
        return with_skew_guard(merge_votes(with_skew_guard(votes_df), *args, **kwargs))

    row_bytes = 2 * 8 + duplicates.GROUP_OVERHEAD_BYTES
    monkeypatch.setattr(duplicates, "TASK_BYTES", TASK_ROWS * row_bytes)
    for module in (duplicates, merges):
        monkeypatch.setattr(module, "merge_votes", merge_with_skew_guard)


def test_dedup_label_vote_limits_task_size(spark, data_dir):
    assert (
        collect_sorted_tuples(
            dedup_label_vote(spark, data_dir), "id", "n_rows", "target"
        )
        == GROUPS
    )


def test_cross_validation_dedup_limits_task_size(spark, data_dir):
    scores_df = baselines.cross_validate(
        read_packed_table(spark, data_dir, "training_rows"), n_folds=2
    )
    assert collect_sorted_tuples(scores_df, "id", "target") == LABELS


def test_stored_vote_merge_limits_task_size(spark, data_dir, output):
    store = BatchStore(spark, output)
    merges.init_vote_store(store, read_packed_table(spark, data_dir, "training_rows"))
    assert (
        collect_sorted_tuples(
            merges.read_current_groups(store), "id", "_n_rows", "target"
        )
        == GROUPS
    )


def test_streaming_vote_merge_limits_task_size(spark, data_dir, output, monkeypatch):
    monkeypatch.setattr(
        training, "merge_votes", lambda votes_df: with_skew_guard(merge_votes(votes_df))
    )
    store = BatchStore(spark, output)
    training_df = read_table(spark, data_dir, "training_rows")
    replay(
        training_df,
        "id",
        lambda stream_df: training.track_votes(stream_df, store),
        n_batches=2,
    )
    assert (
        collect_sorted_tuples(
            unpack_features(training.read_current_votes(store)),
            "id",
            "_n_rows",
            "target",
        )
        == GROUPS
    )


def test_task_sizing_temporarily_overrides_spark_conf_only_for_large_inputs(spark):
    original_conf = spark.conf.getAll
    with sized_vote_tasks(pack_features(spark.range(TASK_ROWS).selectExpr("id AS a"))):
        assert spark.conf.getAll == original_conf
    with sized_vote_tasks(
        pack_features(spark.range(20 * TASK_ROWS).selectExpr("id AS a", "id AS b"))
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "20"
    assert spark.conf.getAll.items() >= original_conf.items()
    assert spark.conf.get("spark.sql.files.minPartitionNum") is None
    assert spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled") == "true"


def test_retraining_dedup_limits_task_size(spark, data_dir, output):
    outcomes_df = spark.range(2000, 2001).selectExpr(
        "id", "0 AS target", "'public' AS eval_set"
    )
    settings = DEDUP_BAGGED_TREES.changed(rounds=1)
    retraining.retrain(
        read_pooled_table(spark, data_dir), outcomes_df, output, settings
    )
    assert (
        collect_sorted_tuples(read_table(spark, output, "training"), "id", "target")
        == LABELS
    )


def test_undersampling_dedup_limits_task_size(spark, data_dir):
    sampled_df = undersample_rounds(spark, data_dir, rounds=2)
    expected = [(round_no, *row) for round_no in range(2) for row in LABELS]
    assert collect_sorted_tuples(sampled_df, "round_no", "id", "target") == expected


def test_label_conflict_summary_limits_task_size(spark, data_dir):
    summary_df = label_conflict_summary(spark, data_dir)
    assert collect_sorted_tuples(summary_df) == [
        (1, 1000, 0, 0, 0, 143, 143),
        (2, 500, 143, 143, 143, 143, 143),
    ]


def test_processed_inputs_dedup_limits_task_size(spark, data_dir):
    processed_df = prepare_processed_inputs(spark, data_dir)
    assert (
        collect_sorted_tuples(processed_df.filter("is_train"), "id", "target") == LABELS
    )
    assert processed_df.filter("NOT is_train").count() == 200
