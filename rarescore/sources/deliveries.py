"""Line-by-line parsing of delivered CSV files, so no bad record is silently dropped or coerced.

A lines DataFrame has ``file_name``, ``line_no`` (1 is the header), ``line`` and ``delivered_at``.
Fields are comma-separated, without quoting or trimming. Each file has its own header, and parsing
is distributed: a large file is never shuffled into a single task.
"""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarescore.functions.expressions import (
    all_finite,
    class_count_aggregates,
    constant_array,
)
from rarescore.layout import STANDARD_FEATURES
from rarescore.operators.joins import lookup_join
from rarescore.packing import (
    as_features_column,
    filter_without_pushdown,
    unpack_features,
)
from rarescore.session import checkpoint
from rarescore.sources.lines import with_split_metadata

# Valid field formats. Possessive quantifiers keep matching time linear on long lines.
NUMBER_PATTERN = r"-?[0-9]++(?:[.][0-9]++)?+(?:[eE][-+]?[0-9]++)?+"
INTEGER_PATTERN = r"-?[0-9]++"
CUSTOMER_ID_PATTERN = r"[0-9]{1,18}"

# Candidate types for schema inference, from narrowest to widest.
INFERRED_TYPES = ("int", "bigint", "double", "string")


def prepare_text_scan(text_df: DataFrame) -> DataFrame:
    """Prepare a batch or streaming text scan for ``with_line_numbers``, dating files by mtime."""
    return with_split_metadata(text_df).selectExpr(
        "_file AS file_name",
        "value AS line",
        "CAST(_metadata.file_modification_time AS timestamp_ntz) AS delivered_at",
        "* EXCEPT (value)",
    )


def infer_schemas(lines_df: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all non-empty values of each column in each file.

    Most fields are a literal 0, which fits any type. Only the other fields are aggregated, along
    with a null sentinel marking the end of each line; the zeros are counted by subtraction.
    """
    headers_df = _select_headers(lines_df)
    # Hash the headers to keep the lookup table small when there are many files.
    digests_df = headers_df.selectExpr(
        "file_name",
        "size(split(header, ',')) AS width",
        "octet_length(header) AS n_bytes",
        "sha2(header, 256) AS digest",
    )
    data_lines_df = lookup_join(
        lines_df.filter("line_no > 1"), digests_df, ["file_name"], spread_by="line_no"
    )
    fields = F.expr("array_append(slice(split(line, ','), 1, width), string(NULL))")
    field_stats_df = (
        data_lines_df.filter(
            "octet_length(line) != n_bytes OR sha2(line, 256) != digest"
        )
        .select("file_name", F.posexplode(fields).alias("pos", "field"))
        .filter("NOT field <=> '0'")
        .groupBy("file_name", "pos")
        .agg(
            F.expr("count_if(field IS NULL) AS n_ended"),
            F.expr("count_if(field = '') AS n_empty"),
            F.max(_type_rank(F.col("field"))).alias("rank"),
        )
    )
    columns_df = headers_df.select(
        "file_name", F.posexplode(F.split("header", ",")).alias("pos", "column_name")
    )
    n_present = F.expr(
        "sum(n_ended) OVER (PARTITION BY file_name ORDER BY pos DESC) - n_ended"
    )
    narrowest_type = F.get(constant_array(INFERRED_TYPES, "string"), "rank")
    return (
        columns_df.join(field_stats_df, ["file_name", "pos"], "full")
        .fillna(0)
        .withColumn("n_values", n_present - F.col("n_empty"))
        .filter("column_name IS NOT NULL")
        .select(
            "file_name",
            (F.col("pos") + 1).alias("pos"),
            "column_name",
            F.when(F.col("n_values") > 0, narrowest_type)
            .otherwise("string")
            .alias("inferred_type"),
            "n_values",
        )
    )


def check_header_alignment(
    lines_df: DataFrame, features: Sequence[str] = STANDARD_FEATURES
) -> DataFrame:
    """Report whether each file can be unioned by position, with counts of header mismatches."""
    line_counts_df = lines_df.groupBy("file_name").agg(
        F.count_if(F.col("line_no") > 1).alias("n_lines")
    )
    headers_df = line_counts_df.join(
        _select_headers(lines_df), "file_name", "left"
    ).withColumn("names", F.coalesce(_header_names(), F.array()))
    names = F.col("names")
    expected = constant_array(["id", *features], "string")
    expected_with_target = F.array_append(expected, "target")
    extra = F.filter(names, lambda name: ~F.array_contains(expected_with_target, name))
    misplaced = F.filter(
        expected,
        lambda name, pos: ~name.eqNullSafe(F.get(names, pos))
        & F.array_contains(names, name),
    )
    return headers_df.select(
        "file_name",
        "n_lines",
        F.array_contains(names, "target").alias("has_target"),
        F.size(F.array_except(expected, names)).alias("n_missing"),
        F.size(extra).alias("n_extra"),
        F.size(misplaced).alias("n_misplaced"),
        ((names == expected) | (names == expected_with_target)).alias("stackable"),
    )


def parse_lines(
    lines_df: DataFrame, features: Sequence[str] = STANDARD_FEATURES
) -> DataFrame:
    """Parse each data line using its file's header, and checkpoint the result.

    ``status`` is ``loaded`` or the line's first validation error. Loaded lines have ``id``, packed
    ``features`` and ``target`` (null if the file has none); rejected lines keep the raw ``line``.
    """
    data_lines_df = lookup_join(
        lines_df.filter("line_no > 1"),
        _field_positions(lines_df, features),
        ["file_name"],
        spread_by="line_no",
        how="left",
    )
    fields_df = data_lines_df.withColumn("fields", F.split("line", ",")).withColumns(
        {
            "id": F.get("fields", "id_at"),
            "target": F.get("fields", "target_at"),
            "texts": F.coalesce(
                F.transform("scattered_at", lambda pos: F.get("fields", pos)),
                F.slice("fields", F.col("first_at") + 1, len(features)),
            ),
        }
    )
    all_numeric = _full_match(
        F.array_join("texts", ",", "?"), f"{NUMBER_PATTERN}(?:,{NUMBER_PATTERN})*+"
    )
    parsed_df = fields_df.withColumn(
        "values", F.when(all_numeric, F.col("texts").cast("array<double>"))
    )
    status = (
        F.when(F.col("n_fields").isNull(), "bad_header")
        .when(F.col("line").isNull() | (F.col("line") == ""), "blank")
        .when(F.size("fields") != F.col("n_fields"), "field_count")
        .when(~_full_match(F.col("id"), CUSTOMER_ID_PATTERN), "bad_id")
        .when(F.col("values").isNull() | ~all_finite("values"), "bad_feature")
        .when(~F.col("target").isin("0", "1"), "bad_target")
        .otherwise("loaded")
    )
    is_loaded = F.col("status") == "loaded"
    return checkpoint(
        parsed_df.withColumn("status", status).select(
            "file_name",
            "line_no",
            "delivered_at",
            "status",
            F.when(~is_loaded, F.col("line")).alias("line"),
            F.when(is_loaded, F.col("id").try_cast("bigint")).alias("id"),
            as_features_column(F.when(is_loaded, F.col("values")), features),
            F.lit("").alias("_exact"),
            F.when(is_loaded, F.col("target").try_cast("int")).alias("target"),
        )
    )


def route_lines(parsed_df: DataFrame) -> dict[str, DataFrame]:
    """Route each parsed line to exactly one of ``training``, ``scoring`` and ``quarantine``."""
    loaded_df = parsed_df.filter("status = 'loaded'").selectExpr(
        "id", "features", "target", "file_name AS _file_name", "line_no AS _line_no"
    )
    return {
        "training": unpack_features(loaded_df.filter("target IS NOT NULL")),
        "scoring": unpack_features(loaded_df.filter("target IS NULL").drop("target")),
        "quarantine": parsed_df.filter("status != 'loaded'").selectExpr(
            "file_name", "line_no", "line", "status AS reason"
        ),
    }


def build_file_ledger(lines_df: DataFrame, parsed_df: DataFrame) -> DataFrame:
    """Count each file's lines by load status and class. Header-only files get zero counts."""
    return (
        parsed_df.select("file_name", "status", "target")
        .unionByName(
            lines_df.filter("line_no <= 1").select("file_name"),
            allowMissingColumns=True,
        )
        .groupBy("file_name")
        .agg(
            F.count_if(F.col("status") == "loaded").alias("n_loaded"),
            F.count_if(F.col("status") != "loaded").alias("n_quarantined"),
            *class_count_aggregates(),
        )
    )


def _select_headers(lines_df: DataFrame) -> DataFrame:
    return lines_df.filter("line_no = 1 AND line != ''").selectExpr(
        "file_name", "line AS header"
    )


def _header_names() -> Column:
    """Split a header into ASCII-lowercased names. ``lower`` would map some non-ASCII to ASCII."""
    return F.split(
        F.translate("header", string.ascii_uppercase, string.ascii_lowercase), ","
    )


def _field_positions(lines_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return field positions for files with no required column missing or known column duplicated.

    Most files have contiguous, ordered features starting at ``first_at``. Only the others list each
    position in ``scattered_at``, which keeps the lookup table small when there are many files.
    """
    names = F.col("names")
    required = constant_array(["id", *features], "string")

    def index_of(name: Column | str) -> Column:
        return (F.array_position(names, name) - 1).cast("int")

    known_names = F.filter(
        names, lambda name: F.array_contains(required, name) | (name == "target")
    )
    is_complete = F.size(F.array_except(required, names)) == 0
    has_no_duplicates = F.size(known_names) == F.size(F.array_distinct(known_names))
    feature_names = constant_array(features, "string")
    needs_reordering = (
        F.slice(names, index_of(features[0]) + 1, len(features)) != feature_names
    )
    headers_df = _select_headers(lines_df).withColumn("names", _header_names())
    return filter_without_pushdown(headers_df, is_complete & has_no_duplicates).select(
        "file_name",
        F.size(names).alias("n_fields"),
        index_of("id").alias("id_at"),
        index_of("target").alias("target_at"),
        index_of(features[0]).alias("first_at"),
        F.when(needs_reordering, F.transform(feature_names, index_of)).alias(
            "scattered_at"
        ),
    )


def _full_match(text: Column, pattern: str) -> Column:
    """Match the entire string against a regex. Unlike ``$``, ``\\z`` rejects a trailing newline."""
    return text.rlike(rf"\A{pattern}\z")


def _type_rank(field: Column) -> Column:
    """Return the index in ``INFERRED_TYPES`` of the narrowest type that fits a field."""
    rank_of = INFERRED_TYPES.index
    integer_value = field.try_cast("bigint")
    integer_rank = (
        F.when(integer_value.between(-(2**31), 2**31 - 1), rank_of("int"))
        .when(integer_value.isNotNull(), rank_of("bigint"))
        .otherwise(rank_of("double"))
    )
    return (
        F.when(field.isNull() | (field == ""), rank_of("int"))
        .when(_full_match(field, INTEGER_PATTERN), integer_rank)
        .when(_full_match(field, NUMBER_PATTERN), rank_of("double"))
        .otherwise(rank_of("string"))
    )
