"""Deduplicate packed rows by their features, resolving label conflicts by majority vote.

Raw features are compared by value: null equals only null, NaN equals NaN and -0.0 equals 0.
Groups are always partially aggregated before the shuffle, so even a very large duplicate group
shuffles only one row per task.
"""

import math
from contextlib import AbstractContextManager
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarescore.functions.expressions import has_label, has_null
from rarescore.layout import validate_negative_label
from rarescore.operators.joins import lookup_join
from rarescore.packing import (
    FEATURE_TUPLE,
    feature_names,
    has_binary_features,
    non_feature_columns,
    squeezed,
    with_array_features,
)
from rarescore.session import at_least_tasks, checkpoint, stage_to_parquet

GROUP_KEY = ("_key_high", "_key_low")

# Memory budget for one task's groups in the worst case: no duplicate rows and no zero values.
TASK_BYTES = 512_000_000

# Memory for a group's id, counts and hash table entry.
GROUP_OVERHEAD_BYTES = 128


def rows_per_task(df: DataFrame) -> int:
    """Return how many rows one task should deduplicate, given the packed table's feature count."""
    return max(TASK_BYTES // (8 * len(feature_names(df)) + GROUP_OVERHEAD_BYTES), 1)


def sized_vote_tasks(df: DataFrame) -> AbstractContextManager[None]:
    """Return a context manager that sizes tasks for deduplicating all or part of ``df``.

    A task keeps all its distinct rows in memory, both before and after the shuffle, so the task
    count must scale with the row count. This triggers a count, which is cheap for stored Parquet.
    """
    return at_least_tasks(df.sparkSession, math.ceil(df.count() / rows_per_task(df)))


def majority_label(n_pos: Column, n_rows: Column, negative_label: int = 0) -> Column:
    """Return a group's majority label. Ties go to the positive class, as its rows are scarce."""
    return F.when(2 * n_pos >= n_rows, 1).otherwise(negative_label)


def as_votes(df: DataFrame, negative_label: int = 0) -> DataFrame:
    """Keep rows with a valid label and initialise their ``_n_rows`` and ``_n_pos`` vote counts."""
    validate_negative_label(negative_label)
    labelled = df.filter(F.col("target").isin(1, negative_label))
    return labelled.selectExpr("*", "1L AS _n_rows", "bigint(target = 1) AS _n_pos")


def merge_votes(
    votes: DataFrame, negative_label: int = 0, **extra: Column
) -> DataFrame:
    """Merge groups with equal features, keeping the lowest id, summed counts and majority label.

    The merge is associative, so it can be applied incrementally. ``extra`` adds named aggregates.
    Features are returned in the same representation as the input.
    """
    keyed = squeezed(votes)
    merged = keyed.groupBy(*FEATURE_TUPLE).agg(
        F.min("id").alias("id"),
        F.sum("_n_rows").alias("_n_rows"),
        F.sum("_n_pos").alias("_n_pos"),
        *(aggregate.alias(name) for name, aggregate in extra.items()),
    )
    target = majority_label(F.col("_n_pos"), F.col("_n_rows"), negative_label).alias(
        "target"
    )
    deduplicated = merged.select(
        "id", *FEATURE_TUPLE, target, "_n_rows", "_n_pos", *extra
    )
    return (
        deduplicated
        if has_binary_features(votes)
        else with_array_features(deduplicated)
    )


def deduplicate(
    df: DataFrame, negative_label: int = 0, *, counts: bool = False
) -> DataFrame:
    """Keep one labelled row per feature tuple, with the lowest id and the majority label.

    The negative class is written as ``negative_label``. If that is -1, the input may use either
    encoding: the more frequent of 0 and -1 is read as negative, and the other is treated as invalid.
    """
    validate_negative_label(negative_label)
    input_negative_label = _infer_negative_label(df) if negative_label else 0
    deduplicated = merge_votes(as_votes(df, input_negative_label), negative_label)
    return deduplicated if counts else deduplicated.drop("_n_rows", "_n_pos")


def deduplicate_training(pooled: DataFrame) -> DataFrame:
    """Deduplicate and stage the training rows. All scoring rows are kept, as each needs a score."""
    with sized_vote_tasks(pooled):
        training = stage_to_parquet(deduplicate(pooled.filter("is_train"))).withColumn(
            "is_train", F.lit(True)
        )
    return pooled.filter("NOT is_train").unionByName(training)


def summarize_conflicts(df: DataFrame) -> DataFrame:
    """Count label conflicts, and positives before and after deduplication, by group size."""
    groups = deduplicate(df, counts=True).selectExpr(
        "_n_rows AS group_size",
        "_n_pos AS n_pos",
        "_n_rows - _n_pos AS n_neg",
        "target",
    )
    summary = groups.groupBy("group_size").agg(
        F.expr("count(*) AS n_groups"),
        F.expr("count_if(n_pos > 0 AND n_neg > 0) AS n_conflicting"),
        F.expr("count_if(n_pos = n_neg) AS n_tied"),
        F.expr("sum(if(target = 1, n_neg, n_pos)) AS n_overruled"),
        F.expr("sum(n_pos) AS pos_before"),
        F.expr("count_if(target = 1) AS pos_after"),
    )
    with sized_vote_tasks(df):
        return checkpoint(summary)


def map_to_survivors(df: DataFrame) -> DataFrame:
    """Map each row to the lowest id and the size of its duplicate group."""
    keyed = with_group_keys(df.drop("target"))
    duplicate_groups = (
        keyed.groupBy(*GROUP_KEY)
        .agg(F.min("id").alias("survivor_id"), F.count("*").alias("group_size"))
        .filter("group_size > 1")
    )
    return lookup_join(
        keyed, duplicate_groups, GROUP_KEY, spread_by="id", how="left"
    ).selectExpr(
        "id",
        "coalesce(survivor_id, id) AS survivor_id",
        "coalesce(group_size, 1) AS group_size",
    )


def match_to_training(pooled: DataFrame) -> DataFrame:
    """Find scoring rows whose features match labelled training rows, adding the majority label."""
    keyed = with_group_keys(pooled.filter(~F.col("is_train") | has_label()))
    shared_groups = (
        keyed.groupBy(*GROUP_KEY)
        .agg(
            F.expr("min(if(is_train, id, NULL)) AS training_id"),
            F.expr("count_if(is_train) AS n_rows"),
            F.expr("count_if(target = 1) AS n_pos"),
            F.expr("bool_or(NOT is_train) AS is_scored"),
        )
        .filter("n_rows > 0 AND is_scored")
    )
    voted_target = majority_label(F.col("n_pos"), F.col("n_rows")).alias("voted_target")
    matched = lookup_join(
        keyed.filter("NOT is_train"), shared_groups, GROUP_KEY, spread_by="id"
    )
    return matched.select("id", "training_id", "n_rows", "n_pos", voted_target)


def with_group_keys(df: DataFrame) -> DataFrame:
    """Replace the features with a 16-byte key that uniquely identifies the feature tuple.

    Joining rows back to their groups then moves keys instead of kilobytes of features. The key is
    a hash, so it is checked for collisions: the feature tuples of each duplicate key are compared,
    and if any differ, hashing is retried with another seed.
    """
    for seed in count():
        keyed = stage_to_parquet(df.select("*", *_hash_key(seed)))
        duplicate_keys = (
            keyed.groupBy(*GROUP_KEY).count().filter("count > 1").drop("count")
        )
        candidates = lookup_join(
            keyed, duplicate_keys, GROUP_KEY, spread_by="id", how="left_semi"
        )
        distinct_tuples = candidates.select(*GROUP_KEY, *FEATURE_TUPLE).distinct()
        if distinct_tuples.groupBy(*GROUP_KEY).count().filter("count > 1").isEmpty():
            return keyed.select(*non_feature_columns(keyed))


def _infer_negative_label(df: DataFrame) -> int:
    return df.selectExpr(
        "if(count_if(target = -1) > count_if(target = 0), -1, 0)"
    ).first()[0]


def _hash_key(seed: int) -> list[Column]:
    """Return two feature hashes. ``xxhash64`` skips nulls, so a null mask is hashed as well."""
    null_mask = F.when(has_null("features"), F.transform("features", F.isnull))
    return [
        F.xxhash64(F.lit(f"{key_col} {seed}"), *FEATURE_TUPLE, null_mask).alias(key_col)
        for key_col in GROUP_KEY
    ]
