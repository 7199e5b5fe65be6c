"""Incremental upserts of deliveries and labels into stored tables.

Each store tracks its processed inputs and commits that record together with the rows, so merges
are idempotent.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarescore.layout import STANDARD_FEATURES
from rarescore.operators.duplicates import (
    as_votes,
    majority_label,
    merge_votes,
    sized_vote_tasks,
)
from rarescore.packing import FEATURE_TUPLE
from rarescore.session import checkpoint
from rarescore.sources import files
from rarescore.sources.batch_store import BatchStore, TableChange
from rarescore.sources.deliveries import parse_lines
from rarescore.sources.extracts import to_extract_layout
from rarescore.sources.tables import write_tables


def merge_deliveries(
    store: BatchStore, lines: DataFrame, features: Sequence[str] = STANDARD_FEATURES
) -> None:
    """Upsert the valid lines of complete delivery files into the store's customers table."""
    new_headers = lines.filter("line_no = 1")
    if store.last_commit():
        new_headers = checkpoint(
            new_headers.join(store.read("files"), "file_name", "left_anti")
        )
        if new_headers.isEmpty():
            return
    # Headers of already merged files were filtered out, so none of their lines are loaded.
    parsed = parse_lines(lines.filter("line_no > 1").unionByName(new_headers), features)
    versions = parsed.filter("status = 'loaded'").selectExpr(
        "id",
        *FEATURE_TUPLE,
        "target",
        "delivered_at AS _delivered_at",
        "file_name AS _file_name",
        "line_no AS _line_no",
        "1L AS _n_versions",
    )
    customer_changes = store.upsert("customers", versions, ["id"], _get_latest_records)
    store.commit(
        customer_changes | {"files": TableChange(new_headers.select("file_name"))}
    )


def read_current_customers(store: BatchStore) -> DataFrame:
    """Read the latest record for each customer, with its source metadata and version count."""
    return store.read("customers")


def export_customers(store: BatchStore, output: str) -> None:
    """Write the current customers as job inputs: ``training.parquet`` and ``scoring.parquet``."""
    files.require_new_path(store.spark, output)
    customers = store.read_packed("customers")
    write_tables(
        store.spark,
        output,
        training=to_extract_layout(customers.filter("target IS NOT NULL")),
        scoring=to_extract_layout(customers.filter("target IS NULL").drop("target")),
    )


def init_vote_store(store: BatchStore, training: DataFrame) -> None:
    """Initialize a store with the deduplicated training rows and their vote counts."""
    files.require_new_path(store.spark, store.path)
    _commit_votes(
        store, as_votes(training), merged_ids=store.spark.range(0), merge_no=0
    )


def merge_labelled_rows(store: BatchStore, labelled: DataFrame) -> None:
    """Merge newly labelled customers, at most once each, into the ``init_vote_store`` groups."""
    votes = checkpoint(
        as_votes(labelled).join(store.read("merged_ids"), "id", "left_anti")
    )
    if not votes.isEmpty():
        _commit_votes(store, votes, votes.select("id"), _last_merge_no(store) + 1)


def read_current_groups(store: BatchStore) -> DataFrame:
    """Read one packed row per feature tuple, with the majority label of all its rows so far.

    ``_merge_result`` is the effect of the last merge on the group. ``_is_training_id`` indicates
    whether the group's id still belongs to one of the original training rows.
    """
    prev_n_pos = F.expr("_n_pos - _added_pos")
    prev_n_rows = F.expr("_n_rows - _added_rows")
    merge_result = (
        F.when(F.col("_merge_no") < max(_last_merge_no(store), 1), "unchanged")
        .when(prev_n_rows == 0, "inserted")
        .when(majority_label(prev_n_pos, prev_n_rows) != F.col("target"), "relabelled")
        .otherwise("updated")
    )
    return store.read_packed("groups").withColumn("_merge_result", merge_result)


def _last_merge_no(store: BatchStore) -> int:
    return store.last_commit()["version"] - 1


def _commit_votes(
    store: BatchStore, votes: DataFrame, merged_ids: DataFrame, merge_no: int
) -> None:
    groups = merge_votes(votes).withColumns(
        {
            "_is_training_id": F.lit(merge_no == 0),
            "_merge_no": F.lit(merge_no),
            "_added_rows": F.col("_n_rows"),
            "_added_pos": F.col("_n_pos"),
        }
    )
    with sized_vote_tasks(votes):
        changes = store.upsert("groups", groups, FEATURE_TUPLE, _merge_groups)
        store.commit(changes | {"merged_ids": TableChange(merged_ids)})


def _merge_groups(groups: DataFrame) -> DataFrame:
    """Merge votes, tracking the last merge that updated each group and the counts it added."""
    return merge_votes(
        groups,
        _is_training_id=F.expr("min(if(_is_training_id, id, NULL)) <=> min(id)"),
        _merge_no=F.max("_merge_no"),
        _added_rows=F.max_by("_added_rows", "_merge_no"),
        _added_pos=F.max_by("_added_pos", "_merge_no"),
    )


def _get_latest_records(versions: DataFrame) -> DataFrame:
    """Return the latest record per id, by delivery time, then file name, then line number."""
    order_cols = ["_delivered_at", "_file_name", "_line_no"]
    latest = versions.groupBy("id").agg(
        F.max_by(
            F.struct(*FEATURE_TUPLE, "target", *order_cols), F.struct(*order_cols)
        ).alias("latest"),
        F.sum("_n_versions").alias("_n_versions"),
    )
    return latest.select("id", "latest.*", "_n_versions")
