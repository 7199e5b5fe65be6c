"""Readers and writers for wide customer extracts, stored as Parquet or as CSV with a header."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegralType,
    LongType,
    NumericType,
    StringType,
    StructType,
)

from rarescore.errors import InputError
from rarescore.functions.expressions import quoted
from rarescore.layout import MALFORMED_LINE, STANDARD_LAYOUT, Layout
from rarescore.packing import FEATURE_TUPLE, pack_features, unpack_features
from rarescore.sources import files
from rarescore.sources.tables import repartition_if_needed, write_table

logger = logging.getLogger(__name__)


def read_extract(
    spark: SparkSession,
    path: str,
    layout: Layout = STANDARD_LAYOUT,
    features: Sequence[str] | None = None,
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Read an extract as a packed DataFrame, optionally selecting only the given features.

    Paths ending in ``.parquet`` are read as Parquet and all others as CSV. Malformed CSV lines are
    kept for quarantine. ``names`` overrides the source column names.
    """
    id_column = layout.id_column
    if names:
        source_names = dict(
            zip(map(str.lower, names), column_names(spark, path), strict=True)
        )
        id_column = source_names.get(id_column.lower(), id_column)
    if _is_parquet(spark, path):
        df = spark.read.parquet(path)
    else:
        df = read_csv(spark, path, id_column=id_column, keep_malformed=True)
    if names:
        df = df.toDF(*names, *df.columns[len(names) :])
    return pack_features(
        repartition_if_needed(normalize_id_and_label(df, layout), "id"), features
    )


def column_names(spark: SparkSession, path: str) -> list[str]:
    """Return an extract's column names without scanning its rows."""
    is_parquet = _is_parquet(spark, path)
    return (
        spark.read.parquet(path) if is_parquet else spark.read.csv(path, header=True)
    ).columns


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    *,
    id_column: str = STANDARD_LAYOUT.id_column,
    keep_malformed: bool = False,
) -> DataFrame:
    """Read CSV files with a header, inferring the schema in an extra pass if none is given.

    Every file's header is validated, so a file with swapped columns fails rather than being unioned
    by position. Lines with the wrong field count, such as two concatenated records, also fail,
    unless the schema is inferred and ``keep_malformed`` captures them in a corrupt record column.
    """
    # The parser detects extra fields only when column pruning is disabled.
    options = {"header": True, "enforceSchema": False, "columnPruning": False}
    if schema is not None:
        return spark.read.options(**options).csv(path, schema, mode="FAILFAST")
    inferred_schema = StructType()
    for field in spark.read.options(**options).csv(path, inferSchema=True).schema:
        # A single fractional value would widen all ids to double, losing precision on large ids.
        is_id = field.name.lower() == id_column.lower()
        read_as_string = is_id and not isinstance(field.dataType, IntegralType)
        inferred_schema.add(
            field.name, StringType() if read_as_string else field.dataType
        )
    if keep_malformed:
        inferred_schema.add(MALFORMED_LINE, StringType())
    options |= {"mode": "PERMISSIVE" if keep_malformed else "FAILFAST"}
    options |= {"columnNameOfCorruptRecord": MALFORMED_LINE}
    df = spark.read.options(**options).csv(path, inferred_schema)
    return _coerce_numeric_columns(df, id_column)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a wide DataFrame to a new folder of CSV files, each with a header."""
    df.write.csv(path, header=True)


def to_extract_layout(
    packed_df: DataFrame, features: Sequence[str] | None = None
) -> DataFrame:
    """Unpack a DataFrame to the job input layout: ``id``, features and ``target`` if present."""
    target_cols = ["target"] if "target" in packed_df.columns else []
    return unpack_features(
        packed_df.select("id", *FEATURE_TUPLE, *target_cols), features
    )


def write_quarantine(rejected: DataFrame, folder: str) -> DataFrame:
    """Unpack rejected rows and write them to ``quarantine.parquet`` in ``folder``.

    Most input splits have only a few rejected rows, so they are rebalanced to avoid small files.
    """
    quarantine_df = write_table(
        unpack_features(rejected.hint("rebalance")), folder, "quarantine"
    )
    if logger.isEnabledFor(logging.INFO):
        logger.info("quarantined %d rows in %s", quarantine_df.count(), folder)
    return quarantine_df


def normalize_id_and_label(df: DataFrame, layout: Layout) -> DataFrame:
    """Normalize a wide DataFrame's id and label to the names and encoding that operators expect.

    An id or label that cannot be converted becomes null, so its row is quarantined downstream.
    """
    columns_by_name = {column.lower(): column for column in df.columns}
    if layout.id_column.lower() not in columns_by_name:
        raise InputError(f"the input has no id column named {layout.id_column!r}")
    for standard_name, source_name in (
        ("id", layout.id_column),
        ("target", layout.target_column),
    ):
        if columns_by_name.get(source_name.lower(), standard_name) != standard_name:
            df = df.withColumnRenamed(
                columns_by_name[source_name.lower()], standard_name
            )
    if not isinstance(df.schema["id"].dataType, NumericType):
        raise InputError(f"the id column {layout.id_column!r} must hold whole numbers")
    if not isinstance(df.schema["id"].dataType, LongType):
        integer_id = F.col("id").try_cast("bigint")
        df = df.withColumn("id", F.when(integer_id == F.col("id"), integer_id))
    if layout.negative_label != 0 and "target" in df.columns:
        target = F.col("target")
        binary_target = F.when(target == 1, 1).when(target == layout.negative_label, 0)
        df = df.withColumn("target", binary_target)
    return df


def _is_parquet(spark: SparkSession, path: str) -> bool:
    if not files.last_glob_match(spark, path):
        raise InputError(f"there is no extract at {path}")
    return path.rstrip("/").endswith(".parquet")


def _coerce_numeric_columns(df: DataFrame, id_column: str) -> DataFrame:
    """Cast string columns to numeric types if they are empty or contain any numeric values.

    Non-numeric values become null, so their rows are quarantined instead of failing the job.
    Columns with only non-numeric values remain strings.
    """
    string_cols = [
        name
        for name, dtype in df.dtypes
        if dtype == "string" and name != MALFORMED_LINE
    ]
    if not string_cols:
        return df
    counts = df.selectExpr(
        *(
            f"array(count({name}), count(try_cast({name} AS double)),"
            f" count(try_cast({name} AS bigint)))"
            for name in map(quoted, string_cols)
        )
    ).first()
    casts = {}
    for name, (n_non_null, n_numeric, n_integer) in zip(
        string_cols, counts, strict=True
    ):
        if n_numeric or not n_non_null:
            fractional_type = (
                "decimal(38, 18)" if name.lower() == id_column.lower() else "double"
            )
            dtype = "bigint" if n_integer == n_numeric else fractional_type
            casts[name] = F.col(quoted(name)).try_cast(dtype)
    return df.withColumns(casts)
