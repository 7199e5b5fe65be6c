"""Tests that stored tables and streams handle failures, reprocessing and arbitrary batching."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from rarescore.errors import InputError
from rarescore.operators.duplicates import as_votes, merge_votes
from rarescore.operators.scores import final_scores
from rarescore.operators.validation import filter_rejected_rows, filter_valid_rows
from rarescore.packing import FEATURE_TUPLE
from rarescore.plans.merges import read_current_customers, merge_deliveries
from rarescore.plans.saved_model import fit_model
from rarescore.plans.settings import BAGGED_TREES
from rarescore.queries import streams
from rarescore.queries.common import read_packed_table
from rarescore.sources import batch_store, files
from rarescore.sources.batch_store import BatchStore, TableChange
from rarescore.sources.score_files import read_scores
from rarescore.sources.tables import read_table, table_path
from rarescore.streaming import monitoring
from rarescore.streaming import replay as replaying
from rarescore.streaming.ingest import ingest_files
from rarescore.streaming.monitoring import track_weekly_auc
from rarescore.streaming.scoring import score_stream
from rarescore.streaming.sinks import catch_up
from tests.support import (
    assert_matches_sql,
    packed,
    snapshot_folder,
    collect_sorted_tuples,
)


class Stop(Exception):
    """A simulated failure."""


def fail(*_):
    raise Stop


def test_readers_see_only_committed_data(spark, output, monkeypatch):
    store = BatchStore(spark, output)

    def commit(row_id):
        df = spark.range(row_id, row_id + 1)
        store.commit({"log": TableChange(df), "latest": TableChange(df, replace=True)})

    with pytest.raises(InputError, match="no batch"):
        store.read("log")
    commit(1)
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(files, "write_json", fail)
        commit(2)
    assert (
        collect_sorted_tuples(store.read("log"))
        == collect_sorted_tuples(store.read("latest"))
        == [(1,)]
    )
    commit(3)
    assert (
        collect_sorted_tuples(store.read("log")),
        collect_sorted_tuples(store.read("latest")),
    ) == ([(1,), (3,)], [(3,)])
    for row_id in range(4, 14):
        commit(row_id)
    assert (store.read("log").count(), collect_sorted_tuples(store.read("latest"))) == (
        12,
        [(13,)],
    )


def test_appended_folders_are_compacted_in_tiers(spark, output, monkeypatch):
    monkeypatch.setattr(batch_store, "COMPACTION_INTERVAL", 2)
    store = BatchStore(spark, output)
    for row_id in range(7):
        store.commit({"log": TableChange(spark.range(row_id, row_id + 1))})
    assert store.last_commit()["live"] == {"log": [4, 6, 7]}
    assert collect_sorted_tuples(store.read("log")) == [
        (row_id,) for row_id in range(7)
    ]


def test_upsert_writes_fully_merged_rows_for_changed_keys_only(
    spark, output, monkeypatch, plan
):
    monkeypatch.setattr(batch_store, "COMPACTION_INTERVAL", 4)
    store = BatchStore(spark, output)
    written_counts = []
    merged_rows = []
    batches = [[(n, n, 0) for n in range(500)]]
    batches += [[(-1, 7, 1)], [(-2, 7, 0)], [(-3, 7, 1)], [(9, 7, 0)]]
    for version, rows in enumerate(batches, 1):
        votes = as_votes(packed(spark, rows, "id long, a int, target int"))
        store.commit(store.upsert("groups", votes, FEATURE_TUPLE, merge_votes))
        current_rows = collect_sorted_tuples(store.read("groups"))
        assert sorted(row[1] for row in current_rows) == list(range(500))
        merged_rows += [row for row in current_rows if row[1] == 7]
        written_counts.append(
            spark.read.parquet(f"{output}/groups/version={version}").count()
        )
    assert written_counts == [500, 1, 1, 500, 1]
    assert merged_rows == [
        (7, 7, 0, 1, 0),
        (-1, 7, 1, 2, 1),
        (-2, 7, 0, 3, 1),
        (-3, 7, 1, 4, 2),
        (-3, 7, 0, 5, 2),
    ]
    assert "Aggregate" not in plan(store.read("groups"))


def test_merge_deliveries_is_order_independent_and_idempotent(
    spark, invented_dir, tmp_path
):
    lines = read_table(spark, invented_dir, "export_lines")
    full_load_store, incremental_store = (
        BatchStore(spark, str(tmp_path / name)) for name in ("once", "steps")
    )
    merge_deliveries(full_load_store, lines)
    for overlapping_batch in ("file_name > 'y'", "file_name > 'k'", "true"):
        merge_deliveries(incremental_store, lines.filter(overlapping_batch))
    assert collect_sorted_tuples(
        read_current_customers(incremental_store)
    ) == collect_sorted_tuples(read_current_customers(full_load_store))

    before = snapshot_folder(incremental_store.path)
    merge_deliveries(incremental_store, lines)
    assert snapshot_folder(incremental_store.path) == before


@pytest.mark.parametrize(
    "name",
    [
        "stream_csv_ingest",
        "stream_feature_variance",
        "stream_dedup_label_vote",
        "stream_daily_class_balance",
        "stream_roc_auc",
    ],
)
def test_streams_recover_from_failures_before_and_after_commit(
    spark, invented_dir, monkeypatch, name
):
    write_json = files.write_json
    commit_side_effects = [
        write_json,
        fail,
        lambda *args: fail(write_json(*args)),
        write_json,
    ]
    monkeypatch.setattr(
        files, "write_json", lambda *args: commit_side_effects.pop(0)(*args)
    )

    def restart_until_done(writers):
        try:
            catch_up(writers)
        except StreamingQueryException as error:
            assert "Stop" in str(error)
            restart_until_done(writers)

    monkeypatch.setattr(replaying, "catch_up", restart_until_done)
    result = getattr(streams, name)(spark, invented_dir)
    assert not commit_side_effects
    assert_matches_sql(result, getattr(streams, f"{name.upper()}_SQL"), invented_dir)


def test_weekly_auc_retains_earlier_weeks_and_includes_late_data(
    spark, invented_dir, tmp_path
):
    outcomes = read_table(spark, invented_dir, "outcomes")
    scores = final_scores(read_table(spark, invented_dir, "past_scores"))
    landing_dir = str(tmp_path / "landing")
    store = BatchStore(spark, str(tmp_path / "store"))
    week = F.weekofyear("received_at")
    for batch_filter in (week < 11, week > 11, F.col("id") < 10_000, week == 11):
        outcomes.filter(batch_filter).write.mode("append").parquet(landing_dir)
        stream_df = spark.readStream.schema(outcomes.schema).parquet(landing_dir)
        catch_up(track_weekly_auc(stream_df, scores, store))
    assert_matches_sql(store.read("weeks"), streams.STREAM_ROC_AUC_SQL, invented_dir)


def test_latest_week_batch_does_not_recompute_earlier_weeks(
    spark, tmp_path, monkeypatch
):
    computed_weeks = []
    histogram_auc = monitoring.histogram_auc

    def spy_histogram_auc(histogram, by):
        computed_weeks.append(
            collect_sorted_tuples(histogram.select("week_start").distinct())
        )
        return histogram_auc(histogram, by)

    monkeypatch.setattr(monitoring, "histogram_auc", spy_histogram_auc)
    monkeypatch.setattr(batch_store, "COMPACTION_INTERVAL", 2)
    model_expr = "if(id < 2, 'old', 'new') AS model"
    scores = spark.range(6).selectExpr(model_expr, "id", "id / 10 AS score")
    outcomes = spark.range(6).selectExpr(
        "id",
        "int(id % 2) AS target",
        "date'2024-01-01' + 7 * int(id / 2) AS received_at",
    )
    landing_dir = str(tmp_path / "landing")
    store = BatchStore(spark, str(tmp_path / "store"))
    for batch_filter in ("id < 4", "id >= 4"):
        outcomes.filter(batch_filter).write.mode("append").parquet(landing_dir)
        stream_df = spark.readStream.schema(outcomes.schema).parquet(landing_dir)
        catch_up(track_weekly_auc(stream_df, scores, store))
    assert computed_weeks[1] == [(date(2024, 1, 15),)]
    assert store.last_commit()["live"]["counts"] == [2]
    assert collect_sorted_tuples(store.read("weeks")) == [
        ("new", date(2024, 1, 8), 1, 1, 1.0),
        ("new", date(2024, 1, 15), 2, 2, 0.75),
        ("old", date(2024, 1, 1), 1, 1, 1.0),
    ]


def test_streaming_scores_match_batch_scores(spark, invented_dir, tmp_path, output):
    training_path = table_path(invented_dir, "processed_training")
    model = fit_model(
        spark, training_path, str(tmp_path / "model"), BAGGED_TREES.changed(rounds=2)
    )
    scoring_df = read_table(spark, invented_dir, "processed_scoring")
    replaying.replay(
        scoring_df,
        "id",
        lambda stream_df: score_stream(stream_df, model, output),
        n_batches=4,
    )
    packed_df = read_packed_table(spark, invented_dir, "processed_scoring")
    assert collect_sorted_tuples(
        read_scores(spark, f"{output}/scores")
    ) == collect_sorted_tuples(model.score(filter_valid_rows(packed_df)))
    quarantine = read_table(spark, output, "quarantine")
    assert collect_sorted_tuples(quarantine, "id", "reason") == collect_sorted_tuples(
        filter_rejected_rows(packed_df), "id", "reason"
    )


def test_new_files_are_ingested_exactly_once(spark, tmp_path, output):
    landing_dir = tmp_path / "landing"
    store = BatchStore(spark, output)
    landing_dir.mkdir()
    # The malformed lines are synthetic test data.
    deliveries = {
        "one.csv": "ID,a,b,TARGET\n1,2,3,1\n\n4,x,6,0\n",
        "two.csv": "b,id,a\r\n9,7,8\r\n",
    }
    for name, text in deliveries.items():
        (landing_dir / name).write_text(text)
        catch_up(ingest_files(str(landing_dir), store, ["a", "b"]))
    catch_up(ingest_files(str(landing_dir), store, ["a", "b"]))
    assert collect_sorted_tuples(store.read("training"), "id", "a", "b", "target") == [
        (1, 2, 3, 1)
    ]
    assert collect_sorted_tuples(store.read("scoring"), "id", "a", "b") == [(7, 8, 9)]
    quarantine = store.read("quarantine")
    assert collect_sorted_tuples(quarantine, "line_no", "reason") == [
        (3, "blank"),
        (4, "bad_feature"),
    ]
    ledger = [
        (Path(name).name, *counts)
        for name, *counts in collect_sorted_tuples(store.read("ledger"))
    ]
    assert ledger == [("one.csv", 1, 2, 1, 0), ("two.csv", 1, 0, 0, 0)]
