"""Queries that read, validate, clean and label the jobs' inputs."""

from pyspark.sql import DataFrame, SparkSession

from rarescore.layout import STANDARD_LAYOUT
from rarescore.operators import labels
from rarescore.operators.cleaning import clean_features, impute_mode
from rarescore.packing import unpack_features
from rarescore.plans.inputs import (
    validate_and_quarantine,
    preprocess_inputs,
    read_pooled,
)
from rarescore.queries.common import (
    unpivot_sql,
    cleaned_sql,
    resolve_output_folder,
    read_pooled_features,
    pooled_sql,
    read_pooled_table,
    read_wide_table,
)
from rarescore.session import checkpoint
from rarescore.sources.extracts import read_csv, write_csv
from rarescore.sources.tables import read_table, write_table, write_tables


def validate_inputs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report all validation failures for each input row before model fitting."""
    return validate_and_quarantine(
        read_pooled_table(spark, data_dir), resolve_output_folder(spark, output)
    )


VALIDATE_INPUTS_SQL = f"""
    WITH {pooled_sql()}, {unpivot_sql("pooled")},
    faults AS (
        SELECT *, CASE WHEN x IS NULL THEN 'null_feature'
                       WHEN NOT isfinite(x) THEN 'non_finite_feature'
                       WHEN feature = 'var38' AND x <= 0 THEN 'non_positive_amount' END AS reason
        FROM cells)
    SELECT is_train, id, reason, count(*)::INT AS n_features,
           arg_min(feature, feature[4:]::INT) AS first_feature
    FROM faults WHERE reason IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT true, id, 'bad_target', 0, NULL FROM training_rows WHERE (target IN (0, 1)) IS NOT TRUE
    UNION ALL
    SELECT is_train, id, 'id_in_both', 0, NULL FROM pooled
    QUALIFY count(*) OVER (PARTITION BY id) > 1"""


def csv_scan(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Round-trip the training table through CSV with the jobs' reader to show it is lossless.

    Schema inference picks the narrowest types that fit, so they are cast back to the source schema.
    """
    path = f"{resolve_output_folder(spark, output)}/training_rows.csv"
    training = read_wide_table(spark, data_dir, "training_rows")
    write_csv(training, path)
    return read_csv(spark, path).to(training.schema)


CSV_SCAN_SQL = "SELECT * FROM training_rows"


def prepare_processed_inputs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write cleaned, deduplicated, column-pruned CSV inputs and read both back as one table."""
    paths = preprocess_inputs(
        read_pooled_table(spark, data_dir), resolve_output_folder(spark, output)
    )
    return unpack_features(read_pooled(spark, *paths))


def clean_pooled_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean and write all pooled rows, returning their log amount, imputed code and zero count."""
    cleaned = unpack_features(clean_features(read_pooled_table(spark, data_dir)))
    stored = write_table(cleaned, resolve_output_folder(spark, output), "pooled")
    return stored.select(
        "is_train", "id", "target", "log_var38", "var3_repaired", "zero_count"
    )


CLEAN_POOLED_ROWS_SQL = f"""
    WITH {pooled_sql()}, {cleaned_sql("pooled")}
    SELECT is_train, id, target,
           any_value(x) FILTER (feature = 'log_var38') AS log_var38,
           any_value(x) FILTER (feature = 'var3_repaired') AS var3_repaired,
           any_value(x::INT) FILTER (feature = 'zero_count') AS zero_count
    FROM cleaned WHERE place > 1000 GROUP BY ALL"""


def impute_code_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing residence codes with the mode of the pooled data."""
    codes = read_pooled_features(spark, data_dir, ["var3"])
    imputed = impute_mode(codes, "var3", STANDARD_LAYOUT.sentinel)
    return imputed.select("is_train", "id", "var3_imputed", "was_missing")


IMPUTE_CODE_MODE_SQL = f"""
    WITH {pooled_sql()},
    majority AS (
        SELECT var3 FROM pooled WHERE var3 <> -999999
        GROUP BY var3 ORDER BY count(*) DESC, var3 LIMIT 1)
    SELECT is_train, id, coalesce(nullif(var3, -999999), (FROM majority))::DOUBLE AS var3_imputed,
           nullif(var3, -999999) IS NULL AS was_missing
    FROM pooled"""


def attach_outcome_labels(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join outcomes to the scoring rows and split them into labelled and unlabelled tables."""
    output = resolve_output_folder(spark, output)
    scoring = read_wide_table(spark, data_dir, "scoring_rows")
    joined = checkpoint(
        labels.attach_outcomes(scoring, read_table(spark, data_dir, "outcomes"))
    )
    labelled, unlabelled = labels.split_by_label(joined)
    write_tables(spark, output, training=labelled, scoring=unlabelled)
    return joined.selectExpr(
        "id", "_status AS status", "double(target) AS target", "_eval_set AS eval_set"
    )


ATTACH_OUTCOME_LABELS_SQL = """
    SELECT id, CASE WHEN eval_set IS NULL THEN 'unanswered'
                    WHEN target IN (0, 1) THEN 'labelled' ELSE 'bad_label' END AS status,
           if(target IN (0, 1), target, NULL)::DOUBLE AS target, eval_set
    FROM scoring_rows LEFT JOIN (SELECT DISTINCT * FROM outcomes) USING (id)"""


def index_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the training labels, including invalid ones, from 0 by descending frequency."""
    training = read_table(spark, data_dir, "training_rows").select("id", "target")
    return labels.index_labels(training).select("id", "target", "label_index")


INDEX_LABELS_SQL = """
    SELECT id, target,
           (dense_rank() OVER (ORDER BY n_rows DESC, target::TEXT) - 1)::INT AS label_index
    FROM (SELECT id, target, count(*) OVER (PARTITION BY target) AS n_rows
          FROM training_rows WHERE target IS NOT NULL)"""
