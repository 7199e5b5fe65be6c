"""Queries on rows with duplicate feature values."""

from pyspark.sql import DataFrame, SparkSession

from rarescore.operators.duplicates import (
    deduplicate,
    map_to_survivors,
    match_to_training,
    summarize_conflicts,
    sized_vote_tasks,
)
from rarescore.operators.labels import label_scoring_rows
from rarescore.packing import feature_types, feature_value
from rarescore.plans.merges import (
    read_current_groups,
    merge_labelled_rows,
    init_vote_store,
)
from rarescore.queries.common import (
    FEATURES_SQL,
    resolve_output_folder,
    read_packed_table,
    pooled_sql,
    read_pooled_table,
)
from rarescore.session import stage_to_parquet
from rarescore.sources.batch_store import BatchStore
from rarescore.sources.extracts import to_extract_layout
from rarescore.sources.tables import read_table, write_table

TUPLES_SQL = f"""{pooled_sql()},
    tuples AS (
        SELECT is_train, id, target, var3, struct_pack(*{FEATURES_SQL}) AS tuple FROM pooled),
    votes AS (
        SELECT tuple, var3, min(id) AS id, count(*) AS n_rows, sum(target)::BIGINT AS n_pos,
               (2 * n_pos >= n_rows)::INT AS vote
        FROM tuples WHERE target IN (0, 1) GROUP BY tuple, var3)"""


def duplicate_row_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every training row to the lowest id among the rows with identical features."""
    return map_to_survivors(read_packed_table(spark, data_dir, "training_rows"))


DUPLICATE_ROW_GROUPS_SQL = f"""
    WITH {TUPLES_SQL}
    SELECT id, min(id) OVER copies AS survivor_id, count(*) OVER copies AS group_size
    FROM tuples WHERE is_train WINDOW copies AS (PARTITION BY tuple)"""


def dedup_label_vote(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    negative_label: int = 0,
) -> DataFrame:
    """Write the deduplicated training table with majority-vote labels and return the vote counts.

    The negative (majority) class is written as ``negative_label``.
    """
    output = resolve_output_folder(spark, output)
    training = read_packed_table(spark, data_dir, "training_rows")
    deduplicated = deduplicate(training, negative_label, counts=True)
    code_col = feature_value(deduplicated, "var3").cast(
        feature_types(deduplicated)["var3"]
    )
    with sized_vote_tasks(training):
        deduplicated = stage_to_parquet(deduplicated.withColumn("var3", code_col))
    write_table(to_extract_layout(deduplicated), output, "training_rows")
    return deduplicated.selectExpr(
        "id", "_n_rows AS n_rows", "_n_pos AS n_pos", "target", "var3"
    )


DEDUP_LABEL_VOTE_SQL = f"""
    WITH {TUPLES_SQL} SELECT id, n_rows, n_pos, vote AS target, var3 FROM votes"""


def label_conflict_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize duplicates, label conflicts and the effect of majority voting by group size."""
    return summarize_conflicts(read_packed_table(spark, data_dir, "training_rows"))


LABEL_CONFLICT_SUMMARY_SQL = f"""
    WITH {TUPLES_SQL}
    SELECT n_rows AS group_size, count(*) AS n_groups,
           count(*) FILTER (n_pos NOT IN (0, n_rows)) AS n_conflicting,
           count(*) FILTER (2 * n_pos = n_rows) AS n_tied,
           sum(least(n_pos, n_rows - n_pos))::BIGINT AS n_overruled,
           sum(n_pos)::BIGINT AS pos_before, sum(vote)::BIGINT AS pos_after
    FROM votes GROUP BY n_rows"""


def scoring_rows_seen_in_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scoring rows whose features match a training row, with the majority-vote label."""
    return match_to_training(read_pooled_table(spark, data_dir))


SCORING_ROWS_SEEN_IN_TRAINING_SQL = f"""
    WITH {TUPLES_SQL}
    SELECT tuples.id, votes.id AS training_id, n_rows, n_pos, vote AS voted_target
    FROM tuples JOIN votes ON tuples.tuple IS NOT DISTINCT FROM votes.tuple WHERE NOT is_train"""


def merge_new_labels(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the deduplicated training rows, upsert newly labelled rows, and recompute the votes."""
    store = BatchStore(spark, resolve_output_folder(spark, output))
    init_vote_store(store, read_packed_table(spark, data_dir, "training_rows"))
    scoring = read_packed_table(spark, data_dir, "scoring_rows")
    merge_labelled_rows(
        store, label_scoring_rows(scoring, read_table(spark, data_dir, "outcomes"))
    )
    return read_current_groups(store).selectExpr(
        "_is_training_id AS is_train",
        "id",
        "_n_rows AS n_rows",
        "_n_pos AS n_pos",
        "target",
        "_merge_result AS merge_result",
    )


MERGE_NEW_LABELS_SQL = f"""
    WITH {TUPLES_SQL},
    labelled AS (
        SELECT is_train AS is_stored, id, tuple, if(is_train, tuples.target, known.target) AS label
        FROM tuples LEFT JOIN (SELECT DISTINCT id, target FROM outcomes) known USING (id)
        WHERE label IN (0, 1)),
    merged AS (
        SELECT min(id) AS id, min(labelled.id) FILTER (is_stored) AS stored_id, count(*) AS n_rows,
               sum(label)::BIGINT AS n_pos, (avg(label) >= 0.5)::INT AS target,
               (avg(label) FILTER (is_stored) >= 0.5)::INT AS old_target,
               bool_and(is_stored) AS is_untouched
        FROM labelled GROUP BY tuple)
    SELECT id IS NOT DISTINCT FROM stored_id AS is_train, id, n_rows, n_pos, target,
           CASE WHEN stored_id IS NULL THEN 'inserted' WHEN is_untouched THEN 'unchanged'
                WHEN target <> old_target THEN 'relabelled' ELSE 'updated' END AS merge_result
    FROM merged"""
