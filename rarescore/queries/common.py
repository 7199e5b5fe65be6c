"""Shared query inputs and their equivalent DuckDB common table expressions (CTEs)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rarescore.operators.pooling import union_inputs
from rarescore.packing import pack_features
from rarescore.plans.inputs import read_pooled
from rarescore.session import new_scratch_path
from rarescore.sources import files
from rarescore.sources.extracts import read_extract
from rarescore.sources.tables import read_table, repartition_if_needed, table_path

RAW_TABLES = ("training_rows", "scoring_rows")
PROCESSED_TABLES = ("processed_training", "processed_scoring")


def input_paths(data_dir: str, tables: tuple[str, str] = RAW_TABLES) -> tuple[str, str]:
    """Return the paths of the training and scoring tables."""
    return table_path(data_dir, tables[0]), table_path(data_dir, tables[1])


def read_wide_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a customer table in wide format, for queries that use all its columns."""
    return repartition_if_needed(read_table(spark, data_dir, name), "id")


def read_packed_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a customer table with all its features packed."""
    return read_extract(spark, table_path(data_dir, name))


def read_pooled_table(
    spark: SparkSession, data_dir: str, tables: tuple[str, str] = RAW_TABLES
) -> DataFrame:
    """Read and union the training and scoring tables."""
    return read_pooled(spark, *input_paths(data_dir, tables))


def read_pooled_features(
    spark: SparkSession, data_dir: str, features: Sequence[str]
) -> DataFrame:
    """Read and union the raw tables, pruning the scan to the given features."""
    return union_inputs(
        *(
            pack_features(read_table(spark, data_dir, table), features)
            for table in RAW_TABLES
        )
    )


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output``, which must not exist yet, or a new scratch path if it is None."""
    if output is None:
        return new_scratch_path(spark)
    files.require_new_path(spark, output)
    return output


FEATURES_SQL = "COLUMNS('^var[0-9]+$')"
FEATURE_LIST_SQL = "(SELECT 'var' || unnest(range(1, 241)) AS feature)"


def pooled_sql(tables: tuple[str, str] = RAW_TABLES) -> str:
    """Build CTEs for the ``pooled`` union, its ``finite`` rows, and those ``usable`` by a job."""
    return f"""
        pooled AS (
            SELECT true AS is_train, * FROM {tables[0]}
            UNION ALL BY NAME
            SELECT false AS is_train, * FROM {tables[1]}),
        finite AS (SELECT * FROM pooled WHERE isfinite({FEATURES_SQL}::DOUBLE)),
        usable AS (SELECT * FROM finite WHERE var38 > 0 AND (NOT is_train OR target IN (0, 1)))"""


def unpivot_sql(relation: str) -> str:
    """Build the ``cells`` CTE, which unpivots ``relation`` into ``feature`` and its value ``x``."""
    return f"""
        cells AS (
            SELECT * REPLACE (x::DOUBLE AS x)
            FROM {relation} UNPIVOT INCLUDE NULLS (x FOR feature IN ({FEATURES_SQL})))"""


def cleaned_sql(relation: str = "usable", *, repair_code: bool = True) -> str:
    """Build the ``cleaned`` CTE from unpivoted ``relation``; ``place`` is the feature order."""
    is_code = "feature = 'var3'" if repair_code else "false"
    return f"""{unpivot_sql(relation)},
        repaired AS (
            SELECT is_train, id, target,
                   CASE WHEN feature = 'var38' THEN 'log_var38'
                        WHEN {is_code} THEN 'var3_repaired' ELSE feature END AS feature,
                   CASE WHEN feature = 'var38' THEN 1001
                        WHEN {is_code} THEN 1002 ELSE feature[4:]::INT END AS place,
                   CASE WHEN feature = 'var38' THEN if(isfinite(x) AND x > 0, ln(x), NULL)
                        WHEN {is_code} AND x = -999999 THEN 2 ELSE x END AS x
            FROM cells),
        cleaned AS (
            FROM repaired
            UNION ALL
            SELECT is_train, id, target, 'zero_count', 1003, count(*) FILTER (x = 0)
            FROM repaired GROUP BY is_train, id, target)"""


def feature_selection_sql(fit_predicate: str = "true") -> str:
    """Build the ``moments`` and ``verdicts`` CTEs for the equal-variance rule on ``cleaned``."""
    return f"""
        means AS (SELECT feature, favg(x) AS mean FROM cleaned WHERE {fit_predicate} GROUP BY ALL),
        moments AS (
            SELECT feature, place, mean,
                   if(min(x) = max(x), 0, fsum((x - mean) ** 2) / (count(*) - 1)) AS variance
            FROM cleaned JOIN means USING (feature) WHERE {fit_predicate}
            GROUP BY feature, place, mean),
        twins AS (
            SELECT later.feature, arg_min(earlier.feature, earlier.place) AS same_as
            FROM moments later JOIN moments earlier
              ON earlier.place < later.place AND later.variance > 0
             AND abs(earlier.variance - later.variance)
                 <= 1e-12 * greatest(earlier.variance, later.variance)
            GROUP BY ALL),
        verdicts AS (
            SELECT *, CASE WHEN variance = 0 THEN 'constant'
                           WHEN same_as IS NULL THEN 'kept' ELSE 'equal_variance' END AS verdict
            FROM moments LEFT JOIN twins USING (feature))"""


def auc_sql(relation: str, group_by: str) -> str:
    """Build a query for the rank-sum AUC per group, given a ``score`` and a 0/1 ``target``."""
    return f"""
        SELECT {group_by}, count(*) FILTER (target = 1) AS n_pos, count(*) FILTER (target = 0) AS n_neg,
               (sum(mid_rank * target) - n_pos * (n_pos + 1) / 2) / nullif(n_pos * n_neg, 0) AS auc
        FROM (SELECT *, rank() OVER (PARTITION BY {group_by} ORDER BY score)
                        + (count(*) OVER (PARTITION BY {group_by}, score) - 1) / 2 AS mid_rank
              FROM {relation})
        GROUP BY {group_by}"""
