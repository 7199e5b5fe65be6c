"""Packed tables, which store all of a row's features in a single array column.

With hundreds of columns, every step of a query plan is slow to analyse, compiles into a large class
and is excluded from whole-stage code generation. Tables are therefore wide only on disk. They are
packed once on read, and operators work on ``features``, an array of doubles whose feature names and
original types are stored in the column metadata.

Packing is lossless. The rare integer or decimal that a double cannot represent exactly is also
stored in ``_exact`` as ``name:digits``, for use by comparisons and ``unpack_features``.

Between the passes of a job, ``features`` can be binary-encoded with ``squeezed``. Majority-vote
deduplication and all steps that work on NumPy blocks accept either representation; array
expressions require decoding it first using ``with_array_features``.
"""

from collections.abc import Iterable, Mapping, Sequence
from urllib.parse import quote_plus

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, NumericType

from rarescore.errors import InputError
from rarescore.functions.expressions import quoted
from rarescore.functions.squeezing import encode_arrays, decode_arrays
from rarescore.layout import feature_columns, is_feature

# Two rows have equal features if and only if they match on these columns.
FEATURE_TUPLE = ("features", "_exact")

# Integer types, ordered from narrowest to widest.
INTEGRAL_TYPES = ("tinyint", "smallint", "int", "bigint")

# Type of a feature that has fractional values and may also have values exceeding double precision.
MIXED_TYPE = "mixed"


def pack_features(df: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
    """Pack a wide table's features into an array, or only ``names`` in the order given."""
    names = feature_columns(df) if names is None else list(names)
    column_types = {field.name: field.dataType for field in df.schema}
    _require_features(names, column_types)
    if non_numeric := [
        name for name in names if not isinstance(column_types[name], NumericType)
    ]:
        raise InputError(
            f"features must be numeric, but these are not: {', '.join(non_numeric)}"
        )
    types = {name: column_types[name].simpleString() for name in names}
    doubles_sql = ", ".join(f"double({quoted(name)})" for name in names)
    exact_sql = "".join(
        f", {_exact_value_sql(name, dtype)}"
        for name, dtype in types.items()
        if _exceeds_double_precision(dtype)
    )
    columns = [column for column in df.columns if not is_feature(column)]
    features_index = min(map(df.columns.index, feature_columns(df)), default=0)
    columns[features_index:features_index] = (
        as_features_column(
            F.expr(f"CAST(array({doubles_sql}) AS array<double>)"), types
        ),
        F.expr(f"concat_ws(','{exact_sql}) AS _exact"),
    )
    return df.select(*columns)


def unpack_features(packed: DataFrame, names: Iterable[str] | None = None) -> DataFrame:
    """Expand all features, or only ``names``, into columns with their original types."""
    feature_exprs = {
        name: f"{_restore_value_sql(name, pos, dtype)} AS {quoted(name)}"
        for pos, (name, dtype) in enumerate(feature_types(packed).items())
    }
    columns = [quoted(column) for column in packed.columns if column != "_exact"]
    features_index = columns.index(quoted("features"))
    columns[features_index : features_index + 1] = (
        feature_exprs[name] for name in (feature_exprs if names is None else names)
    )
    return packed.selectExpr(*columns)


def as_features_column(
    values: Column, features: Mapping[str, str] | Iterable[str]
) -> Column:
    """Alias an array or vector column as ``features``, with feature names and types as metadata."""
    return values.alias("features", metadata=feature_metadata(features))


def feature_metadata(
    features: Mapping[str, str] | Iterable[str],
) -> dict[str, list[str]]:
    """Build the ``features`` column metadata. Types default to double if only names are given."""
    types = (
        features if isinstance(features, Mapping) else dict.fromkeys(features, "double")
    )
    return {"names": list(types), "types": list(types.values())}


def with_features(
    packed: DataFrame, values: Column, features: Mapping[str, str] | Iterable[str]
) -> DataFrame:
    """Replace a packed table's ``features`` column and its metadata."""
    column = as_features_column(values, features)
    return packed.select(
        *(column if name == "features" else name for name in packed.columns)
    )


def has_binary_features(packed: DataFrame) -> bool:
    """Return whether ``features`` is binary-encoded rather than an array."""
    return isinstance(packed.schema["features"].dataType, BinaryType)


def squeezed(packed: DataFrame) -> DataFrame:
    """Encode ``features`` as binary, which is much cheaper to store, shuffle and compare."""
    if has_binary_features(packed):
        return packed
    types = feature_types(packed)
    return with_features(packed, encode_arrays("features", len(types)), types)


def with_array_features(packed: DataFrame) -> DataFrame:
    """Decode ``features`` to an array if it is binary-encoded."""
    if not has_binary_features(packed):
        return packed
    types = feature_types(packed)
    return with_features(packed, decode_arrays("features", len(types)), types)


def preserve_exact_values(packed: DataFrame, names: Iterable[str]) -> DataFrame:
    """Append the named features to ``_exact``, so that modifying them cannot create duplicates."""
    # Adding 0.0 normalises -0.0 to 0.0.
    entries = (
        F.concat(
            F.lit(f"{quote_plus(name)}:"),
            (feature_value(packed, name) + 0.0).cast("string"),
        )
        for name in names
    )
    return packed.withColumn(
        "_exact", F.concat_ws(",", F.expr("nullif(_exact, '')"), *entries)
    )


def feature_types(packed: DataFrame) -> dict[str, str]:
    """Return a mapping from feature name to unpacked type, in array order."""
    metadata = packed.schema["features"].metadata
    return dict(zip(metadata["names"], metadata["types"], strict=True))


def feature_names(packed: DataFrame) -> list[str]:
    """Return a packed table's feature names in array order."""
    return list(feature_types(packed))


def feature_value(packed: DataFrame, name: str) -> Column:
    """Return the named feature as a double column."""
    names = feature_names(packed)
    _require_features([name], names)
    return F.get("features", names.index(name))


def non_feature_columns(packed: DataFrame) -> list[str]:
    """Return the names of a packed table's non-feature columns."""
    return [column for column in packed.columns if column not in FEATURE_TUPLE]


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on a computed array, such as ``features``, without predicate pushdown.

    Catalyst would push ``where`` below the projection that builds the array and recompute the array
    for every reference. Filtering with a generator keeps the filter at this point in the plan.
    """
    filter_generator = F.explode(F.when(condition, F.array(F.lit(True))))
    return df.withColumn("_kept", filter_generator).drop("_kept")


def stack(first: DataFrame, second: DataFrame) -> DataFrame:
    """Union two packed tables, raising ``InputError`` if their features differ in name or order.

    Inferred types can differ between extracts, so each feature is widened to a common type.
    """
    left_types = feature_types(first)
    right_types = feature_types(second)
    if left_types.keys() != right_types.keys():
        raise InputError(
            f"the inputs' features differ: only the first has {sorted(left_types.keys() - right_types)},"
            f" only the second {sorted(right_types.keys() - left_types)}"
        )
    if out_of_order := [
        name
        for name, other in zip(left_types, right_types, strict=True)
        if name != other
    ]:
        raise InputError(
            f"the inputs' features differ in order: {', '.join(out_of_order)}"
        )
    types = {
        name: _common_type(left_types[name], right_types[name]) for name in left_types
    }
    union_df = first.unionByName(second, allowMissingColumns=True)
    return with_features(union_df, F.col("features"), types)


def _common_type(left: str, right: str) -> str:
    """Return a feature's common type, given its type on each side of a union."""
    if left == right:
        return left
    if left in INTEGRAL_TYPES and right in INTEGRAL_TYPES:
        return max(left, right, key=INTEGRAL_TYPES.index)
    return (
        MIXED_TYPE
        if _exceeds_double_precision(left) or _exceeds_double_precision(right)
        else "double"
    )


def _require_features(required: Iterable[str], available: Iterable[str]) -> None:
    """Raise ``InputError`` if any required feature is missing."""
    available = set(available)
    if missing := [name for name in required if name not in available]:
        raise InputError(f"needed features are missing: {', '.join(missing)}")


def _exceeds_double_precision(dtype: str) -> bool:
    return dtype in ("bigint", MIXED_TYPE) or dtype.startswith("decimal")


def _exact_value_sql(name: str, dtype: str) -> str:
    """Build SQL for a feature's ``_exact`` entry, which is null if casting to double is lossless."""
    value = quoted(name)
    is_lossless = f"try_cast(double({value}) AS {dtype}) <=> {value}"
    return f"if({is_lossless}, NULL, '{quote_plus(name)}:' || {value})"


def _restore_value_sql(name: str, pos: int, dtype: str) -> str:
    """Build SQL to restore a feature's value. Mixed types fail the job instead of rounding."""
    value = f"get(features, {pos})"
    exact_value = f"str_to_map(nullif(_exact, ''))['{quote_plus(name)}']"
    if dtype == MIXED_TYPE:
        error_sql = "raise_error('too precise for the type that the other input has: ' || _exact)"
        return f"if({exact_value} IS NULL, {value}, {error_sql})"
    if _exceeds_double_precision(dtype):
        return f"coalesce(CAST({exact_value} AS {dtype}), CAST({value} AS {dtype}))"
    return f"CAST({value} AS {dtype})"
