"""Queries that measure class imbalance and correct it by resampling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarescore.functions.expressions import class_count_aggregates
from rarescore.operators.cleaning import clean_features
from rarescore.operators.duplicates import deduplicate, sized_vote_tasks
from rarescore.operators.sampling import (
    DEFAULT_SEED,
    balance_report,
    bootstrap,
    coverage_by_round,
    rebalance,
    rebalance_rounds,
    replicate_rows,
)
from rarescore.operators.validation import filter_valid_rows
from rarescore.packing import unpack_features
from rarescore.queries.common import (
    cleaned_sql,
    resolve_output_folder,
    read_packed_table,
    pooled_sql,
    read_wide_table,
)
from rarescore.session import checkpoint
from rarescore.sources.tables import read_table, write_table


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class counts and undersampling fractions for both labelled tables."""

    def build_report(table_name: str) -> DataFrame:
        counts = balance_report(read_table(spark, data_dir, table_name))
        return counts.select(F.lit(table_name).alias("table_name"), "*")

    return build_report("training_rows").union(build_report("processed_training"))


CLASS_BALANCE_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS table_name, count(*) FILTER (target = 1) AS n_pos, count(*) - n_pos AS n_neg,
           n_neg - count(*) FILTER (target = 0) AS n_stray,
           n_pos / nullif(n_neg, 0) AS ratio, 5 * ratio AS fraction
    FROM {name}""" for name in ("training_rows", "processed_training"))


def zero_count_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the odds of the positive class by the number of zero-valued features in a row."""
    cleaned = clean_features(
        filter_valid_rows(read_packed_table(spark, data_dir, "training_rows"))
    )
    counts = (
        unpack_features(cleaned, ["zero_count"])
        .groupBy("zero_count")
        .agg(*class_count_aggregates())
    )
    return counts.withColumn("ratio", F.try_divide("n_pos", "n_neg"))


ZERO_COUNT_CLASS_BALANCE_SQL = f"""
    WITH {pooled_sql()}, {cleaned_sql()}
    SELECT x::INT AS zero_count, count(*) FILTER (target = 1) AS n_pos,
           count(*) FILTER (target = 0) AS n_neg, n_pos / nullif(n_neg, 0) AS ratio
    FROM cleaned WHERE is_train AND feature = 'zero_count' GROUP BY x"""


def sample_with_replacement(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    fraction: float = 1.0,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write a reproducible bootstrap sample of the training table and return its draw counts."""
    sampled = bootstrap(
        read_wide_table(spark, data_dir, "training_rows"), fraction, seed
    )
    write_table(replicate_rows(sampled), resolve_output_folder(spark, output), "sample")
    return sampled.select("id", "draws")


def undersample(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    multiplier: float = 5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write an undersampled training table and return each row's draw count.

    The sample contains all positives and about ``multiplier`` negatives per positive.
    """
    sampled = rebalance(
        read_wide_table(spark, data_dir, "training_rows"), multiplier, seed
    )
    write_table(replicate_rows(sampled), resolve_output_folder(spark, output), "sample")
    return sampled.select("id", "target", "draws")


def undersample_rounds(
    spark: SparkSession,
    data_dir: str,
    rounds: int = 20,
    multiplier: float = 6,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the per-round draw counts for the tree job that trains on deduplicated rows."""
    training = read_packed_table(spark, data_dir, "training_rows")
    with sized_vote_tasks(training):
        deduplicated = checkpoint(
            deduplicate(filter_valid_rows(training)).select("id", "target")
        )
    sampled = rebalance_rounds(deduplicated, rounds, multiplier, seed)
    return sampled.select("round_no", "id", "target", "draws")


def undersample_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure cumulative coverage of the majority class after each undersampling round."""
    return coverage_by_round(
        read_table(spark, data_dir, "training_rows").select("id", "target")
    )
