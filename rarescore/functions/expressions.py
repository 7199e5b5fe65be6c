"""Column expression helpers for numbers, feature arrays and labels."""

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name so that dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def constant_array(values: Iterable, element_type: str) -> Column:
    """Build an array literal by sending a single string to the JVM, not one value per element."""
    strings = [str(value) for value in values]
    elements = F.split(F.lit("\x1f".join(strings)), "\x1f") if strings else F.array()
    return elements.cast(f"array<{element_type}>")


def is_finite(value: Column | str) -> Column:
    """Check that a number is neither NaN nor infinite. Spark orders NaN above infinity."""
    return F.abs(value) < math.inf


def all_finite(values: Column | str) -> Column:
    """Check that an array of doubles contains no NaN or infinity. Nulls are ignored."""
    return is_finite(F.array_max(values)) & is_finite(F.array_min(values))


def has_null(values: Column | str) -> Column:
    """Check whether an array of doubles contains a null. Supports codegen, unlike ``exists``.

    When the value is not found, ``array_contains`` returns null instead of false if and only if the
    array contains a null. A single search for NaN is therefore enough for any array without NaNs.
    """
    has_nan_or_null = ~F.array_contains(values, math.nan).eqNullSafe(False)
    return (
        has_nan_or_null
        & F.array_contains(F.array_remove(values, math.nan), math.nan).isNull()
    )


def zero_count(values: Column | str) -> Column:
    """Count the zeros in an array of doubles. -0.0 counts; null and NaN do not."""
    return F.array_size(values) - F.array_size(F.array_remove(values, 0.0))


def has_label() -> Column:
    """Check that ``target`` is 0 or 1. Evaluates to false, not null, for a null target."""
    return F.expr("target IS NOT NULL AND target IN (0, 1)")


def class_count_aggregates() -> list[Column]:
    """Return aggregates counting the ones (``n_pos``) and zeros (``n_neg``) in ``target``."""
    return [
        F.expr("count_if(target = 1) AS n_pos"),
        F.expr("count_if(target = 0) AS n_neg"),
    ]
