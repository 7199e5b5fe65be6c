"""End-to-end job tests, evaluated against held-out outcomes."""

from pathlib import Path

import pandas as pd
import pytest

from rarescore.errors import InputError, SettingsError
from rarescore.operators.validation import filter_valid_rows
from rarescore.plans import rounds_job
from rarescore.plans.retraining import retrain
from rarescore.plans.rounds_job import get_finished_rounds, read_rounds, score_by_round
from rarescore.plans.saved_model import fit_model, load_model, score_with_model
from rarescore.plans.settings import (
    BAGGED_TREES,
    CODEBOOK_FOREST,
    DEDUP_BAGGED_TREES,
    JobSettings,
)
from rarescore.queries import models, streams
from rarescore.queries.common import input_paths, read_packed_table, read_pooled_table
from rarescore.sources.tables import read_table
from tests.support import (
    PROCESSED_TABLES,
    RAW_TABLES,
    select_feature_columns,
    load_known_outcomes,
    load,
    load_usable,
    pairwise_auc,
    read_score_files,
    snapshot_folder,
    collect_sorted_tuples,
)

THREE_ROUND_SETTINGS = BAGGED_TREES.changed(rounds=3)


def assert_valid_scores(scores, data_dir, table_names, min_auc=0.8):
    """Check one score per usable row, equal scores for identical features, and the held-out AUC."""
    usable = load_usable(data_dir, table_names[1])
    assert sorted(scores.id) == sorted(usable.id)
    assert scores.score.between(0, 1).all()
    scored = usable.merge(scores, on="id")
    duplicate_groups = scored.groupby(
        select_feature_columns(scored).apply(tuple, axis=1)
    )
    assert (duplicate_groups.score.nunique() == 1).all()
    assert pairwise_auc(scores.merge(load_known_outcomes(data_dir), on="id")) > min_auc


def assert_scores_written(scores, folder):
    expected = scores[["id", "score"]].sort_values("id", ignore_index=True)
    pd.testing.assert_frame_equal(read_score_files(folder), expected, check_exact=True)


def assert_quarantined(output, data_dir, table_names):
    rejected_ids = [
        set(load(data_dir, n).id) - set(load_usable(data_dir, n).id)
        for n in table_names
    ]
    quarantine = load(output, "quarantine")
    assert sorted(quarantine.id) == sorted(key for keys in rejected_ids for key in keys)
    assert quarantine.reason.notna().all()


@pytest.mark.parametrize(
    ("job", "pair"),
    [
        (models.random_forest_scores, RAW_TABLES),
        (streams.stream_model_scoring, PROCESSED_TABLES),
    ],
)
def test_scoring_queries_produce_valid_scores(spark, invented_dir, job, pair):
    scores = job(spark, invented_dir).toPandas()
    assert_valid_scores(scores, invented_dir, pair)
    if job is models.random_forest_scores:
        assert list(scores.negative_score) == pytest.approx(list(1 - scores.score))


def test_resumed_run_matches_uninterrupted_run(
    spark, invented_dir, tmp_path, monkeypatch
):
    inputs = input_paths(invented_dir, PROCESSED_TABLES)
    output = str(tmp_path / "stopped")
    uninterrupted_df = score_by_round(
        spark, *inputs, str(tmp_path / "unbroken"), THREE_ROUND_SETTINGS
    )
    score_by_round(spark, *inputs, output, THREE_ROUND_SETTINGS, max_rounds=1)
    first_round_snapshot = snapshot_folder(f"{output}/rounds/round_no=0")

    # Simulate a failure after writing the next rounds' scores, but before marking them complete.
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(rounds_job.files, "write_json", lambda *_: 1 / 0)
        score_by_round(spark, *inputs, output, THREE_ROUND_SETTINGS, resume=True)
    assert collect_sorted_tuples(
        read_rounds(spark, output).select("round_no").distinct()
    ) == [(0,)]

    resumed_df = score_by_round(
        spark, *inputs, output, THREE_ROUND_SETTINGS, resume=True
    )
    assert collect_sorted_tuples(resumed_df) == collect_sorted_tuples(uninterrupted_df)
    assert get_finished_rounds(spark, output) == {0: 1, 1: 2, 2: 2}
    assert snapshot_folder(f"{output}/rounds/round_no=0") == first_round_snapshot

    final_snapshot = snapshot_folder(output)
    score_by_round(spark, *inputs, output, THREE_ROUND_SETTINGS, resume=True)
    with pytest.raises(SettingsError, match="changed: max_depth, seed"):
        changed_settings = THREE_ROUND_SETTINGS.changed(seed=1, max_depth=2)
        score_by_round(spark, *inputs, output, changed_settings, resume=True)
    with pytest.raises(SettingsError, match="changed: inputs"):
        score_by_round(
            spark, *input_paths(invented_dir), output, THREE_ROUND_SETTINGS, resume=True
        )
    with pytest.raises(FileExistsError):
        score_by_round(spark, *inputs, output, THREE_ROUND_SETTINGS)
    assert snapshot_folder(output) == final_snapshot


def test_resume_rejects_unrelated_output_folder(spark, invented_dir, tmp_path):
    (tmp_path / "notes.txt").write_text("not a run")
    with pytest.raises(FileExistsError, match="no run"):
        score_by_round(spark, *input_paths(invented_dir), str(tmp_path), resume=True)


@pytest.mark.parametrize("job", [score_by_round])
@pytest.mark.parametrize(
    ("training", "message"),
    [
        ("id,b,var38,target\n1,1,1,0\n2,2,2,1\n", "features differ"),
        ("id,a,var38,target\n1,1,1,0\n2,2,0,1\n", "a class is missing"),
    ],
)
def test_job_rejects_invalid_inputs_before_writing(
    spark, tmp_path, output, job, training, message
):
    (tmp_path / "training.csv").write_text(training)
    (tmp_path / "scoring.csv").write_text("id,a,var38\n3,1,1\n")
    with pytest.raises(InputError, match=message):
        job(
            spark, str(tmp_path / "training.csv"), str(tmp_path / "scoring.csv"), output
        )
    assert not Path(output).exists()


@pytest.mark.parametrize("job", [score_by_round])
def test_job_returns_no_scores_when_all_scoring_rows_are_quarantined(
    spark, tmp_path, output, job
):
    (tmp_path / "training.csv").write_text("id,a,var38,target\n1,1,1,0\n2,2,3,1\n")
    (tmp_path / "scoring.csv").write_text("id,a,var38\n3,1,0\n")
    paths = (str(tmp_path / "training.csv"), str(tmp_path / "scoring.csv"))
    assert job(spark, *paths, output, BAGGED_TREES.changed(rounds=1)).isEmpty()
    assert list(load(output, "quarantine").id) == [3]


@pytest.mark.parametrize(
    "settings",
    [DEDUP_BAGGED_TREES.changed(rounds=2), CODEBOOK_FOREST.changed(n_centroids=10)],
)
def test_loaded_model_scores_match_fitted_model(
    spark, invented_dir, tmp_path, settings
):
    model_dir = str(tmp_path / "model")
    fitted_model = fit_model(spark, input_paths(invented_dir)[0], model_dir, settings)
    expected = fitted_model.score(
        filter_valid_rows(read_packed_table(spark, invented_dir, "scoring_rows"))
    )
    assert load_model(spark, model_dir).features.settings == settings

    subset = load(invented_dir, "scoring_rows").query("id % 2 == 0").iloc[:, ::-1]
    subset.assign(desk="north", target=9).to_csv(tmp_path / "some.csv", index=False)
    scores = score_with_model(
        spark, model_dir, str(tmp_path / "some.csv"), str(tmp_path / "scored")
    )
    assert collect_sorted_tuples(scores) == collect_sorted_tuples(
        expected.where("id % 2 = 0")
    )
    assert scores.count() + len(load(tmp_path / "scored", "quarantine")) == len(subset)

    subset.drop(columns="var12").to_csv(tmp_path / "narrow.csv", index=False)
    with pytest.raises(InputError, match="missing: var12"):
        score_with_model(
            spark, model_dir, str(tmp_path / "narrow.csv"), str(tmp_path / "refused")
        )


def test_retraining_uses_only_valid_public_outcomes(spark, invented_dir, tmp_path):
    pooled_df = read_pooled_table(spark, invented_dir, PROCESSED_TABLES)
    outcomes = read_table(spark, invented_dir, "outcomes")
    public_outcomes = outcomes.where(
        "eval_set = 'public' AND target IN (0, 1)"
    ).distinct()
    full_result, public_result = (
        retrain(
            pooled_df,
            outcomes_df,
            str(tmp_path / name),
            DEDUP_BAGGED_TREES.changed(rounds=1),
        )
        for name, outcomes_df in (("all", outcomes), ("public", public_outcomes))
    )
    assert collect_sorted_tuples(full_result) == collect_sorted_tuples(public_result)


@pytest.mark.parametrize(
    "changes",
    [
        {"rounds": 0},
        {"multiplier": 0},
        {"n_components": 0},
        {"max_depth": 31},
        {"negative_label": 1},
    ],
)
def test_rejects_invalid_settings(changes):
    with pytest.raises(SettingsError):
        JobSettings().changed(**changes)
