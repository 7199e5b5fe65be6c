"""Streaming jobs that incrementally update the training table and its statistics."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from rarescore.operators.duplicates import as_votes, merge_votes, sized_vote_tasks
from rarescore.operators.statistics import (
    describe_summaries,
    merge_summaries,
    summarize,
)
from rarescore.packing import (
    FEATURE_TUPLE,
    pack_features,
    squeezed,
    with_array_features,
)
from rarescore.session import checkpoint
from rarescore.sources.batch_store import BatchStore, TableChange
from rarescore.streaming.sinks import to_store


def track_statistics(stream_df: DataFrame, store: BatchStore) -> list[DataStreamWriter]:
    """Merge each micro-batch into a stored summary table with one row per feature."""

    def update_summary(batch_df: DataFrame) -> dict[str, TableChange]:
        summary_df = summarize(pack_features(batch_df))
        if store.last_commit():
            summary_df = merge_summaries(summary_df.unionByName(store.read("summary")))
        return {"summary": TableChange(summary_df, replace=True)}

    return [to_store(stream_df, store, update_summary)]


def read_current_statistics(store: BatchStore) -> DataFrame:
    """Return per-feature statistics over all rows processed by ``track_statistics``."""
    return describe_summaries(store.read("summary"))


def track_votes(stream_df: DataFrame, store: BatchStore) -> list[DataStreamWriter]:
    """Upsert each micro-batch's duplicate groups into a deduplicated, full-width table.

    Duplicates can arrive arbitrarily late, so no watermark could safely evict a group. Groups are
    therefore kept in the table rather than in the executors' state stores.
    """

    def merge_groups(votes_df: DataFrame) -> DataFrame:
        with sized_vote_tasks(votes_df):
            return with_array_features(checkpoint(merge_votes(squeezed(votes_df))))

    def upsert_groups(batch_df: DataFrame) -> dict[str, TableChange]:
        return store.upsert(
            "groups", as_votes(pack_features(batch_df)), FEATURE_TUPLE, merge_groups
        )

    return [to_store(stream_df, store, upsert_groups)]


def read_current_votes(store: BatchStore) -> DataFrame:
    """Read one packed row, with its vote, per feature tuple processed by ``track_votes``."""
    return store.read_packed("groups")
