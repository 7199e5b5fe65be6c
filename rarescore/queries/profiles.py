"""Queries that profile the raw features."""

from pyspark.sql import DataFrame, SparkSession

from rarescore.operators.profiling import (
    approximate_bin_edges,
    approximate_distinct_counts,
    compare_inputs,
    single_feature_aucs,
)
from rarescore.operators.statistics import describe_summaries, summarize
from rarescore.operators.validation import filter_valid_rows
from rarescore.queries.common import (
    FEATURE_LIST_SQL,
    RAW_TABLES,
    auc_sql,
    unpivot_sql,
    read_packed_table,
    pooled_sql,
    read_pooled_table,
    read_wide_table,
)


def feature_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts, range, mean and sample variance of each pooled feature's finite values."""
    return describe_summaries(summarize(read_pooled_table(spark, data_dir))).drop(
        "pos", "is_constant"
    )


FEATURE_STATISTICS_SQL = f"""
    WITH {pooled_sql()}, {unpivot_sql("pooled")}
    SELECT feature, count(v) AS n_values, count(nullif(v, 0)) AS n_nonzero,
           count(id) - count(v) AS n_bad, min(v) AS min_value, max(v) AS max_value,
           favg(v) AS mean, var_samp(v) AS variance
    FROM (SELECT *, if(isfinite(x), x, NULL) AS v FROM cells)
    RIGHT JOIN {FEATURE_LIST_SQL} USING (feature) GROUP BY feature"""


def training_scoring_feature_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature shift between training and scoring data, which can affect a pooled fit."""
    return compare_inputs(
        *(
            filter_valid_rows(read_packed_table(spark, data_dir, name))
            for name in RAW_TABLES
        )
    )


TRAINING_SCORING_FEATURE_SHIFT_SQL = f"""
    WITH {pooled_sql()}, {unpivot_sql("usable")}
    SELECT feature,
           favg(x) FILTER (is_train) AS training_mean,
           var_samp(x) FILTER (is_train) AS training_variance,
           favg(x) FILTER (NOT is_train) AS scoring_mean,
           var_samp(x) FILTER (NOT is_train) AS scoring_variance,
           CASE WHEN training_variance > 0 AND scoring_variance > 0 THEN 'neither'
                WHEN training_variance > 0 THEN 'scoring'
                WHEN scoring_variance > 0 THEN 'training' ELSE 'both' END AS constant_in
    FROM {FEATURE_LIST_SQL} LEFT JOIN cells USING (feature) GROUP BY feature"""


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the 31 quantiles that split each pooled feature into 32 equal-frequency bins."""
    return approximate_bin_edges(read_pooled_table(spark, data_dir), n_bins=32)


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feature's cardinality and the row count after deduplication."""
    return approximate_distinct_counts(
        read_wide_table(spark, data_dir, "training_rows")
    )


def feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each raw feature's univariate AUC to measure how well it separates the classes."""
    return single_feature_aucs(read_packed_table(spark, data_dir, "training_rows"))


FEATURE_AUC_SQL = f"""
    WITH {unpivot_sql("training_rows")},
    scored AS (SELECT feature, target, x AS score FROM cells WHERE isfinite(x) AND target IN (0, 1))
    SELECT feature, coalesce(n_pos, 0) AS n_pos, coalesce(n_neg, 0) AS n_neg, auc
    FROM {FEATURE_LIST_SQL} LEFT JOIN ({auc_sql("scored", "feature")}) USING (feature)"""
