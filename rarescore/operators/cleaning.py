"""Clean raw features and derive the zero count."""

from collections.abc import Mapping
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarescore.functions.expressions import is_finite, zero_count
from rarescore.layout import STANDARD_LAYOUT, Layout
from rarescore.packing import feature_types, feature_value, with_features


def log_amount(amount: Column) -> Column:
    """Return the natural logarithm of a finite, positive amount, and null otherwise."""
    return F.when(is_finite(amount), F.log(amount))


def replace_sentinel(code: Column, sentinel: float, replacement: float) -> Column:
    """Replace the missing-value sentinel with ``replacement``."""
    return F.when(code == sentinel, replacement).otherwise(code)


def compute_mode(packed: DataFrame, name: str, sentinel: float) -> float | None:
    """Return a feature's mode, ignoring nulls and the sentinel. Ties go to the smallest value."""
    counts = packed.groupBy(feature_value(packed, name).alias("value")).count()
    valid_counts = counts.filter(F.col("value") != sentinel)
    most_frequent = valid_counts.orderBy(F.desc("count"), "value").first()
    return most_frequent["value"] if most_frequent else None


def impute_mode(packed: DataFrame, name: str, sentinel: float) -> DataFrame:
    """Add ``<name>_imputed`` and ``was_missing``, imputing nulls and the sentinel with the mode."""
    value = feature_value(packed, name)
    is_missing = value.isNull() | (value == sentinel)
    imputed = F.when(is_missing, compute_mode(packed, name, sentinel)).otherwise(value)
    return packed.withColumns({f"{name}_imputed": imputed, "was_missing": is_missing})


def append_zero_count(packed: DataFrame) -> DataFrame:
    """Append a feature that counts the row's zeros, as a measure of customer inactivity."""
    values = F.concat("features", F.array(zero_count("features").cast("double")))
    return with_features(packed, values, feature_types(packed) | {"zero_count": "int"})


def clean_features(
    packed: DataFrame, layout: Layout = STANDARD_LAYOUT, *, repair_code: bool = True
) -> DataFrame:
    """Return the unchanged features, then the log amount, the repaired code and the zero count.

    The order matters, because feature selection keeps the leftmost of two redundant features.
    """
    amount = log_amount(feature_value(packed, layout.amount))
    replacements = {layout.amount: (f"log_{layout.amount}", amount)}
    if repair_code:
        code = feature_value(packed, layout.code)
        repaired = replace_sentinel(code, layout.sentinel, layout.usual_code)
        replacements[layout.code] = (f"{layout.code}_repaired", repaired)
    return append_zero_count(_drop_and_append_features(packed, replacements))


def _drop_and_append_features(
    packed: DataFrame, replacements: Mapping[str, tuple[str, Column]]
) -> DataFrame:
    """Drop each named feature and append its replacement, given as a ``(name, value)`` pair."""
    types = feature_types(packed)
    dropped_positions = [
        pos for pos, name in enumerate(types, 1) if name in replacements
    ]
    bounds = [0, *dropped_positions, len(types) + 1]
    slices = (
        F.slice("features", left + 1, right - left - 1)
        for left, right in pairwise(bounds)
    )
    names, values = zip(*replacements.values(), strict=True)
    retained_types = {
        name: dtype for name, dtype in types.items() if name not in replacements
    }
    return with_features(
        packed,
        F.concat(*slices, F.array(*values)),
        retained_types | dict.fromkeys(names, "double"),
    )
