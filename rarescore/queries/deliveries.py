"""Queries on delivered CSV files, stored as one row per line in ``export_lines``."""

from pyspark.sql import DataFrame, SparkSession

from rarescore.functions.expressions import zero_count
from rarescore.packing import feature_value
from rarescore.plans.merges import read_current_customers, merge_deliveries
from rarescore.queries.common import resolve_output_folder
from rarescore.sources.batch_store import BatchStore
from rarescore.sources.deliveries import (
    check_header_alignment,
    infer_schemas,
    parse_lines,
    route_lines,
)
from rarescore.sources.tables import read_table, repartition_if_needed, write_tables
from rarescore.streaming.replay import split_into_batches

NUMBER_SQL = "'-?[0-9]+([.][0-9]+)?([eE][-+]?[0-9]+)?'"

HEADERS_SQL = """
    headers AS (
        SELECT file_name, count(*) FILTER (line_no > 1) AS n_lines,
               coalesce(string_split(translate(
                   any_value(line) FILTER (line_no = 1 AND line <> ''),
                   'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ','), []) AS names,
               ['id'] || ['var' || n FOR n IN range(1, 241)] AS expected
        FROM export_lines GROUP BY file_name)"""

PARSED_LINES_SQL = f"""{HEADERS_SQL},
    layouts AS (
        SELECT file_name, names, [list_position(names, name) FOR name IN expected] AS places,
               list_sort([name FOR name IN names IF name IN expected]) = list_sort(expected)
               AND len([name FOR name IN names IF name = 'target']) <= 1 AS is_sound
        FROM headers),
    split AS (
        SELECT *, string_split(line, ',') AS fields
        FROM export_lines JOIN layouts USING (file_name) WHERE line_no > 1),
    picked AS (
        SELECT *, fields[places[1]] AS id_text, [fields[p] FOR p IN places[2:]] AS texts,
               fields[list_position(names, 'target')] AS target_text
        FROM split),
    checked AS (
        SELECT *, CASE
            WHEN NOT is_sound THEN 'bad_header'
            WHEN coalesce(line, '') = '' THEN 'blank'
            WHEN len(fields) <> len(names) THEN 'field_count'
            WHEN NOT regexp_full_match(id_text, '[0-9]{{1,18}}') THEN 'bad_id'
            WHEN NOT list_bool_and([
                regexp_full_match(t, {NUMBER_SQL}) AND isfinite(try_cast(t AS DOUBLE)) IS TRUE
                FOR t IN texts]) THEN 'bad_feature'
            WHEN target_text NOT IN ('0', '1') THEN 'bad_target'
            ELSE 'loaded' END AS status
        FROM picked),
    parsed AS (
        SELECT file_name, line_no, delivered_at, status,
               if(status = 'loaded', id_text, NULL)::BIGINT AS id,
               if(status = 'loaded', texts, NULL)::DOUBLE[] AS features,
               if(status = 'loaded', target_text, NULL)::INT AS target
        FROM checked)"""


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's schema from all its lines to detect schema drift between deliveries."""
    return infer_schemas(_read_export_lines(spark, data_dir))


CSV_SCHEMA_INFERENCE_SQL = f"""
    WITH headers AS (
        SELECT file_name, line AS header FROM export_lines WHERE line_no = 1 AND line <> ''),
    named AS (
        SELECT file_name, unnest(string_split(header, ',')) AS column_name,
               generate_subscripts(string_split(header, ','), 1)::INT AS pos
        FROM headers),
    fields AS (
        SELECT file_name, unnest(string_split(line, ',')) AS field,
               generate_subscripts(string_split(line, ','), 1)::INT AS pos
        FROM export_lines JOIN headers USING (file_name) WHERE line_no > 1 AND line <> header),
    filled AS (
        SELECT *, regexp_full_match(field, '-?[0-9]+') AS is_whole FROM fields WHERE field <> '')
    SELECT file_name, pos, column_name,
           CASE WHEN count(field) = 0 THEN 'string'
                WHEN bool_and(is_whole AND try_cast(field AS INT) IS NOT NULL) THEN 'int'
                WHEN bool_and(is_whole AND try_cast(field AS BIGINT) IS NOT NULL) THEN 'bigint'
                WHEN bool_and(regexp_full_match(field, {NUMBER_SQL})) THEN 'double'
                ELSE 'string' END AS inferred_type,
           count(field) AS n_values
    FROM named LEFT JOIN filled USING (file_name, pos)
    GROUP BY file_name, pos, column_name"""


def csv_header_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag files whose columns would be misaligned in a union by position."""
    return check_header_alignment(read_table(spark, data_dir, "export_lines"))


CSV_HEADER_ALIGNMENT_SQL = f"""
    WITH {HEADERS_SQL}
    SELECT file_name, n_lines, 'target' IN names AS has_target,
           len([name FOR name IN expected IF name NOT IN names])::INT AS n_missing,
           len([name FOR name IN names IF name NOT IN expected AND name <> 'target'])::INT
               AS n_extra,
           len([p FOR p IN range(1, 242)
                IF expected[p] IN names AND names[p] IS DISTINCT FROM expected[p]])::INT
               AS n_misplaced,
           names = expected OR names = expected || ['target'] AS stackable
    FROM headers"""


def csv_ingest_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load valid lines into typed tables, quarantine the rest, and return each line's status."""
    output = resolve_output_folder(spark, output)
    parsed = parse_lines(_read_export_lines(spark, data_dir))
    write_tables(spark, output, **route_lines(parsed))
    amount_col = feature_value(parsed, "var38").alias("var38")
    zero_count_col = zero_count("features").alias("zero_count")
    return parsed.select(
        "file_name", "line_no", "status", "id", amount_col, "target", zero_count_col
    )


CSV_INGEST_QUARANTINE_SQL = f"""
    WITH {PARSED_LINES_SQL}
    SELECT file_name, line_no, status, id, features[38] AS var38, target,
           len([x FOR x IN features IF x = 0])::INT AS zero_count
    FROM parsed"""


def csv_delivery_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the files in batches and return the latest record for each customer."""
    store = BatchStore(spark, resolve_output_folder(spark, output))
    for batch_path in split_into_batches(
        _read_export_lines(spark, data_dir), "file_name"
    ):
        merge_deliveries(store, spark.read.parquet(batch_path))
    return read_current_customers(store).selectExpr(
        "id",
        "_file_name AS file_name",
        "_line_no AS line_no",
        "var3",
        "var38",
        "target",
        "_n_versions AS n_versions",
    )


CSV_DELIVERY_UPSERT_SQL = f"""
    WITH {PARSED_LINES_SQL}
    SELECT id, file_name, line_no, features[3] AS var3, features[38] AS var38, target,
           count(*) OVER (PARTITION BY id) AS n_versions
    FROM parsed WHERE status = 'loaded'
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY delivered_at DESC, file_name DESC, line_no DESC) = 1"""


def _read_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_needed(read_table(spark, data_dir, "export_lines"), "line_no")
