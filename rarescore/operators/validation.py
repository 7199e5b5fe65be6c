"""Row-level data quality checks for the scoring jobs."""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarescore.functions.expressions import (
    all_finite,
    constant_array,
    has_label,
    has_null,
    is_finite,
)
from rarescore.layout import MALFORMED_LINE, STANDARD_LAYOUT
from rarescore.operators.joins import lookup_join
from rarescore.packing import feature_names, feature_value, filter_without_pushdown
from rarescore.session import stage_to_parquet


@dataclass(frozen=True)
class Screened:
    """A packed table split into valid rows and rejected rows, the latter with a ``reason``."""

    usable: DataFrame
    rejected: DataFrame


def first_rejection_reason(
    packed: DataFrame, amount: str | None = STANDARD_LAYOUT.amount
) -> Column:
    """Return a column naming the first check each row fails, or null for valid rows.

    ``amount`` names the log-transformed feature, if any, which must be positive.
    """
    reason = (
        F.when(_is_malformed(packed), "field_count")
        .when(F.col("id").isNull(), "null_id")
        .when(has_null("features"), "null_feature")
        .when(~all_finite("features"), "non_finite_feature")
    )
    if amount:
        reason = reason.when(feature_value(packed, amount) <= 0, "non_positive_amount")
    return reason.when(_has_bad_target(packed), "bad_target")


def filter_valid_rows(
    packed: DataFrame, amount: str | None = STANDARD_LAYOUT.amount
) -> DataFrame:
    """Return the rows that pass validation."""
    return filter_without_pushdown(
        packed, first_rejection_reason(packed, amount).isNull()
    ).drop(MALFORMED_LINE)


def filter_rejected_rows(
    packed: DataFrame, amount: str | None = STANDARD_LAYOUT.amount
) -> DataFrame:
    """Return the rows that fail validation, with a ``reason`` column."""
    checked_df = packed.withColumn("reason", first_rejection_reason(packed, amount))
    return filter_without_pushdown(checked_df, F.col("reason").isNotNull())


def validate_rows(
    packed: DataFrame,
    amount: str | None = STANDARD_LAYOUT.amount,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
    file_rows: int | None = None,
) -> Screened:
    """Split rows into valid and rejected, scanning the input once and staging it to Parquet.

    Rejected rows are stored in a separate struct column, so reading them skips the other data. Each
    file comes from a single input, so a scan of the training rows skips the scoring files.

    ``prepare`` is a row-wise transform applied to the valid rows before staging, so that later
    passes need not repeat it. ``file_rows`` is the maximum number of rows per file.
    """
    checked_df = packed.withColumn("reason", first_rejection_reason(packed, amount))
    is_rejected = F.col("reason").isNotNull()
    flagged_df = checked_df.withColumn("_rejected", F.when(is_rejected, F.struct("*")))
    staged_df = stage_to_parquet(
        prepare(flagged_df) if prepare else flagged_df, file_rows=file_rows
    )
    return Screened(
        usable=staged_df.filter(~is_rejected).drop(
            "reason", "_rejected", MALFORMED_LINE
        ),
        rejected=staged_df.filter(is_rejected).select("_rejected.*"),
    )


def find_validation_errors(
    pooled: DataFrame, amount: str = STANDARD_LAYOUT.amount
) -> DataFrame:
    """Return a pooled table's invalid rows, with all of their errors in a ``faults`` array.

    Each error has a ``reason``, the number of affected features and the first affected feature. In
    addition to the rejection reasons, an id that appears in both inputs is reported as an error.
    """
    overlapping_ids = (
        pooled.groupBy("id")
        .agg((F.bool_or("is_train") & ~F.bool_and("is_train")).alias("_in_both"))
        .filter("_in_both")
    )
    joined_df = lookup_join(
        pooled, overlapping_ids, ["id"], spread_by="is_train", how="left"
    )
    names = constant_array(feature_names(pooled), "string")

    def find_matching_features(predicate: Callable[[Column, Column], Column]) -> Column:
        matches = F.zip_with(
            "features", names, lambda x, name: F.when(predicate(x, name), name)
        )
        return F.array_compact(matches)

    invalid_features = {
        "null_feature": find_matching_features(lambda x, _: x.isNull()),
        "non_finite_feature": find_matching_features(lambda x, _: ~is_finite(x)),
        "non_positive_amount": find_matching_features(
            lambda x, name: (name == amount) & (x > -math.inf) & (x <= 0)
        ),
    }
    row_checks = {
        "field_count": _is_malformed(pooled),
        "null_id": F.col("id").isNull(),
        "bad_target": _has_bad_target(pooled),
        "id_in_both": F.col("_in_both"),
    }
    errors = [
        *(
            F.when(F.size(matches) > 0, _error_struct(reason, matches))
            for reason, matches in invalid_features.items()
        ),
        *(
            F.when(failed, _error_struct(reason, F.array()))
            for reason, failed in row_checks.items()
        ),
    ]
    invalid_df = filter_without_pushdown(
        joined_df,
        first_rejection_reason(pooled, amount).isNotNull() | F.col("_in_both"),
    )
    return invalid_df.select(
        *pooled.columns, F.array_compact(F.array(*errors)).alias("faults")
    )


def _error_struct(reason: str, features: Column) -> Column:
    return F.struct(
        F.lit(reason).alias("reason"),
        F.size(features).alias("n_features"),
        F.get(features, 0).cast("string").alias("first_feature"),
    )


def _is_malformed(df: DataFrame) -> Column:
    return (
        F.col(MALFORMED_LINE).isNotNull()
        if MALFORMED_LINE in df.columns
        else F.lit(False)
    )


def _has_bad_target(df: DataFrame) -> Column:
    if "target" not in df.columns:
        return F.lit(False)
    return (
        F.col("is_train") & ~has_label() if "is_train" in df.columns else ~has_label()
    )
