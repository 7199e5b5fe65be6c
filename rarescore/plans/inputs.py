"""Read, validate and preprocess a job's training and scoring inputs."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarescore.functions.expressions import quoted
from rarescore.layout import STANDARD_LAYOUT, Layout
from rarescore.operators.cleaning import compute_mode, replace_sentinel
from rarescore.operators.duplicates import deduplicate_training, rows_per_task
from rarescore.operators.pooling import names_by_position, union_inputs
from rarescore.operators.sampling import ClassCounts, count_classes
from rarescore.operators.selection import select_by_equality
from rarescore.operators.statistics import profile_features
from rarescore.operators.validation import find_validation_errors, validate_rows
from rarescore.packing import feature_types, pack_features, stack, unpack_features
from rarescore.session import run_concurrently
from rarescore.sources import files
from rarescore.sources.extracts import (
    to_extract_layout,
    column_names,
    normalize_id_and_label,
    read_extract,
    write_csv,
    write_quarantine,
)
from rarescore.sources.tables import write_table

logger = logging.getLogger(__name__)


def read_pooled(
    spark: SparkSession,
    training_path: str,
    scoring_path: str,
    layout: Layout = STANDARD_LAYOUT,
    features: Sequence[str] | None = None,
) -> DataFrame:
    """Read and union the training and scoring extracts, optionally selecting only ``features``."""
    scoring_columns = None
    if layout.by_position:
        headers = column_names(spark, training_path), column_names(spark, scoring_path)
        scoring_columns = names_by_position(*headers, layout.target_column)
    read_actions = [
        partial(read_extract, spark, training_path, layout, features),
        partial(read_extract, spark, scoring_path, layout, features, scoring_columns),
    ]
    return union_inputs(*run_concurrently(spark, read_actions))


def write_pooled_by_position(
    training_df: DataFrame,
    scoring_df: DataFrame,
    output_dir: str,
    layout: Layout = STANDARD_LAYOUT,
) -> DataFrame:
    """Union two wide tables by position into ``pooled.parquet``, using the training column names.

    The target column is optional in both. Returns the written rows as a packed table.
    """
    files.require_new_path(training_df.sparkSession, output_dir)
    scoring_columns = names_by_position(
        training_df.columns, scoring_df.columns, layout.target_column
    )
    packed_inputs = (
        pack_features(normalize_id_and_label(df, layout)).select(
            F.lit(is_train).alias("is_train"), "*"
        )
        for is_train, df in (
            (True, training_df),
            (False, scoring_df.toDF(*scoring_columns)),
        )
    )
    wide_df = unpack_features(stack(*packed_inputs)).withColumnRenamed(
        "id", layout.id_column
    )
    return pack_features(
        write_table(wide_df, output_dir, "pooled").withColumnRenamed(
            layout.id_column, "id"
        )
    )


def validate_and_quarantine(
    pooled: DataFrame, output_dir: str, layout: Layout = STANDARD_LAYOUT
) -> DataFrame:
    """Quarantine invalid rows, write the class counts and return one row per validation error.

    ``classes.json`` contains the class counts of the usable training rows and lists any missing
    class.
    """
    spark = pooled.sparkSession
    files.require_new_path(spark, output_dir)
    quarantine_df = write_quarantine(
        find_validation_errors(pooled, layout.amount), output_dir
    )
    rejected_df = quarantine_df.filter(
        "exists(faults, fault -> fault.reason != 'id_in_both')"
    )
    total_counts, rejected_counts = run_concurrently(
        spark, (partial(count_classes, df) for df in (pooled, rejected_df))
    )
    counts = ClassCounts(
        total_counts.n_pos - rejected_counts.n_pos,
        total_counts.n_neg - rejected_counts.n_neg,
    )
    files.write_json(
        spark, f"{output_dir}/classes.json", vars(counts) | {"missing": counts.missing}
    )
    for target in counts.missing:
        logger.warning(
            "a class is missing: no usable training row has target %d", target
        )
    return quarantine_df.select("is_train", "id", F.inline("faults"))


def preprocess_inputs(
    pooled: DataFrame, output_dir: str, layout: Layout = STANDARD_LAYOUT
) -> tuple[str, str]:
    """Write cleaned, reduced training and scoring CSVs and return their paths.

    Invalid rows are quarantined, training rows are deduplicated by majority vote, the sentinel code
    is imputed with the mode, and constant or duplicate features are dropped. The amount and code
    columns are always kept under their original names, because downstream jobs require them.
    """
    spark = pooled.sparkSession
    files.require_new_path(spark, output_dir)
    validated = validate_rows(pooled, layout.amount, file_rows=rows_per_task(pooled))
    deduplicated_df = deduplicate_training(validated.usable)
    selected_names = [
        decision.feature.name
        for decision in select_by_equality(
            deduplicated_df, profile_features(deduplicated_df)
        )
        if decision.verdict == "kept"
        or decision.feature.name in (layout.amount, layout.code)
    ]
    code_mode = compute_mode(deduplicated_df, layout.code, layout.sentinel)
    fill_value = layout.usual_code if code_mode is None else code_mode
    imputed_code = replace_sentinel(
        F.col(quoted(layout.code)), layout.sentinel, fill_value
    )

    def write_processed(filename: str, packed: DataFrame) -> str:
        typed_code = imputed_code.cast(feature_types(deduplicated_df)[layout.code])
        write_csv(
            to_extract_layout(packed, selected_names).withColumn(
                layout.code, typed_code
            ),
            f"{output_dir}/{filename}",
        )
        return f"{output_dir}/{filename}"

    training_path, scoring_path, _ = run_concurrently(
        spark,
        [
            partial(
                write_processed,
                "processed_training.csv",
                deduplicated_df.filter("is_train"),
            ),
            partial(
                write_processed,
                "processed_scoring.csv",
                deduplicated_df.filter("NOT is_train").drop("target"),
            ),
            partial(write_quarantine, validated.rejected, output_dir),
        ],
    )
    return training_path, scoring_path
