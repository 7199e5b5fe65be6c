"""Monitoring of class balance and model quality as outcomes arrive.

Each customer is counted once, however far apart duplicate outcomes arrive, and late outcomes are
never dropped. There is therefore no watermark, and the state store holds one id per customer; use
the RocksDB state store provider for large streams.
"""

from collections.abc import Iterator
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from rarescore.functions.expressions import has_label
from rarescore.operators.evaluation import histogram_auc, score_histogram
from rarescore.operators.joins import lookup_join
from rarescore.operators.ranking import carry_forward
from rarescore.session import checkpoint
from rarescore.sources.batch_store import BatchStore, TableChange
from rarescore.streaming.sinks import to_store

LATE_AFTER = timedelta(hours=24)


def deduplicate_by_id(stream_df: DataFrame) -> DataFrame:
    """Keep the first row for each id.

    Streaming ``dropDuplicates`` shuffles all duplicates of an id to one task. Each Arrow batch is
    deduplicated before the shuffle to limit skew if a faulty producer keeps resending the same id.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch.column("id"), return_index=True)[1])

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        ["id"]
    )


def track_daily_balance(
    outcomes: DataFrame, store: BatchStore, late_after: timedelta = LATE_AFTER
) -> list[DataStreamWriter]:
    """Update the class counts per answer date with each micro-batch's new customers."""
    answers_df = deduplicate_by_id(
        outcomes.filter("answered_at IS NOT NULL").drop("eval_set")
    )
    flags = {
        "n_pos": F.expr("target <=> 1"),
        "n_neg": F.expr("target <=> 0"),
        "n_stray": ~has_label(),
        "n_late": F.col("received_at") > F.col("answered_at") + F.lit(late_after),
    }
    increments_df = answers_df.select(
        F.to_date("answered_at").alias("answer_date"),
        *(flag.cast("bigint").alias(name) for name, flag in flags.items()),
    )

    def build_changes(batch_df: DataFrame) -> dict[str, TableChange]:
        combined_df = (
            batch_df.unionByName(store.read("days"))
            if store.last_commit()
            else batch_df
        )
        return {"days": TableChange(_sum_by(combined_df, "answer_date"), replace=True)}

    return [to_store(increments_df, store, build_changes)]


def read_daily_balance(store: BatchStore) -> DataFrame:
    """Read the counts from ``track_daily_balance``, with each day's positive-to-negative ratio."""
    return store.read("days").withColumn("ratio", F.try_divide("n_pos", "n_neg"))


def track_weekly_auc(
    outcomes: DataFrame, scores: DataFrame, store: BatchStore
) -> list[DataStreamWriter]:
    """Maintain ``weeks``: each model's cumulative AUC over outcomes received by each week's end.

    ``scores`` is a static table with one ``score`` per ``model`` and ``id``. The store also keeps
    class counts per week and score, so each micro-batch recomputes only the weeks that it affects.
    All earlier weeks are rolled up into one aggregate, and the scores are joined in place.
    """
    group_cols = ["model", "week_start"]
    week_start = F.trunc("received_at", "week").alias("week_start")
    labels_df = deduplicate_by_id(
        outcomes.filter(has_label()).select("id", "target", week_start)
    )

    def build_changes(batch_df: DataFrame) -> dict[str, TableChange]:
        scored_df = lookup_join(scores, batch_df, ["id"], spread_by="model")
        new_counts_df = checkpoint(score_histogram(scored_df, group_cols))
        if not store.last_commit():
            return {
                "counts": TableChange(new_counts_df),
                "weeks": TableChange(_cumulative_aucs(new_counts_df)),
            }
        counts_df = new_counts_df.unionByName(store.read("counts"))
        weeks_df = store.read("weeks")
        if earliest_week := new_counts_df.agg(F.min("week_start")).first()[0]:
            rolled_up_df = counts_df.withColumn(
                "week_start", F.greatest("week_start", F.lit(earliest_week))
            )
            recomputed_df = _cumulative_aucs(
                checkpoint(_sum_by(rolled_up_df, *group_cols, "score"))
            )
            # A model may have no outcomes in the week that its earlier counts were rolled up into.
            recomputed_df = recomputed_df.join(
                weeks_df[group_cols].union(new_counts_df[group_cols]).distinct(),
                group_cols,
                "left_semi",
            )
            weeks_df = weeks_df.filter(F.col("week_start") < earliest_week).unionByName(
                recomputed_df
            )
        compacted_counts = TableChange(
            _sum_by(counts_df, *group_cols, "score"), replace=True
        )
        return {
            "counts": (
                compacted_counts
                if store.compacts_next()
                else TableChange(new_counts_df)
            ),
            "weeks": TableChange(weeks_df, replace=True),
        }

    return [to_store(labels_df, store, build_changes)]


def _cumulative_aucs(counts: DataFrame) -> DataFrame:
    cumulative_df = carry_forward(
        counts, ["model"], "score", "week_start", ["n_pos", "n_neg"]
    )
    return histogram_auc(cumulative_df, ["model", "week_start"])


def _sum_by(df: DataFrame, *keys: str) -> DataFrame:
    sum_exprs = (F.sum(name).alias(name) for name in df.columns if name not in keys)
    return df.groupBy(*keys).agg(*sum_exprs)
