"""Feature selection: drop constant and redundant features, keeping the first of any duplicates."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from rarescore.operators.statistics import FeatureProfile, sum_over_blocks
from rarescore.session import create_small_table

VARIANCE_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Verdict:
    """The selection outcome for a feature and, if redundant, the earlier feature it matches."""

    feature: FeatureProfile
    verdict: str
    same_as: FeatureProfile | None = None


def select_by_variance(profiles: Sequence[FeatureProfile]) -> list[Verdict]:
    """Treat features with equal variances as redundant, without another pass over the data.

    This detects duplicate, shifted, negated and complemented columns, but may also drop an
    unrelated feature that happens to have the same variance.
    """

    def has_equal_variance(left: FeatureProfile, right: FeatureProfile) -> bool:
        return math.isclose(left.variance, right.variance, rel_tol=VARIANCE_TOLERANCE)

    return _select_features(profiles, has_equal_variance, "equal_variance")


def select_by_equality(
    packed: DataFrame, profiles: Sequence[FeatureProfile]
) -> list[Verdict]:
    """Treat only exact duplicate features as redundant, using one extra pass over the data."""
    mismatches = sum_over_blocks(
        packed, _differing_columns, (len(profiles), len(profiles))
    )
    return _select_features(
        profiles, lambda a, b: mismatches[a.pos, b.pos] == 0, "duplicate"
    )


def selected_features(decisions: Sequence[Verdict]) -> list[FeatureProfile]:
    """Return the selected features in their original order."""
    return [decision.feature for decision in decisions if decision.verdict == "kept"]


def decision_table(spark: SparkSession, decisions: Sequence[Verdict]) -> DataFrame:
    """Build a report with one row per selection decision."""
    rows = (
        (
            d.feature.name,
            d.feature.pos,
            d.feature.variance,
            d.verdict,
            d.same_as and d.same_as.name,
        )
        for d in decisions
    )
    schema = "feature string, pos int, variance double, verdict string, same_as string"
    return create_small_table(spark, rows, schema)


def audit_redundancy(packed: DataFrame, decisions: Sequence[Verdict]) -> DataFrame:
    """Report the mismatch count and correlation between each redundant feature and its match."""
    pairs = [
        (decision.feature, decision.same_as)
        for decision in decisions
        if decision.same_as
    ]
    positions = np.array([(a.pos, b.pos) for a, b in pairs], int).reshape(-1, 2).T
    means = np.array([(a.mean, b.mean) for a, b in pairs]).reshape(-1, 2).T

    def compute_pair_stats(matrix: np.ndarray) -> np.ndarray:
        dropped = matrix[:, positions[0]]
        retained = matrix[:, positions[1]]
        x, y = dropped - means[0], retained - means[1]
        return np.stack([dropped != retained, x * y, x * x, y * y], axis=-1).sum(axis=0)

    pair_stats = sum_over_blocks(packed, compute_pair_stats, (len(pairs), 4))
    return create_small_table(
        packed.sparkSession,
        (
            (dropped.name, retained.name, int(n_differing), xy / math.sqrt(xx * yy))
            for (dropped, retained), (n_differing, xy, xx, yy) in zip(
                pairs, pair_stats, strict=True
            )
        ),
        "feature string, same_as string, n_differing bigint, correlation double",
    )


def _select_features(
    profiles: Sequence[FeatureProfile],
    is_redundant: Callable[[FeatureProfile, FeatureProfile], bool],
    drop_reason: str,
) -> list[Verdict]:
    decisions, non_constant = [], []
    for feature in profiles:
        if feature.is_constant:
            decisions.append(Verdict(feature, "constant"))
            continue
        same_as = next(
            (earlier for earlier in non_constant if is_redundant(earlier, feature)),
            None,
        )
        decisions.append(Verdict(feature, drop_reason if same_as else "kept", same_as))
        non_constant.append(feature)
    return decisions


def _differing_columns(matrix: np.ndarray) -> np.ndarray:
    """Return an upper-triangular mask of differing column pairs, reading each value once."""
    ids_by_bytes: dict[bytes, int] = {}
    # Adding 0.0 normalizes -0.0 to 0.0, so that equal numbers have equal bytes.
    columns = np.add(matrix.T, 0.0, order="C")
    group_ids = [
        ids_by_bytes.setdefault(column.tobytes(), len(ids_by_bytes))
        for column in columns
    ]
    return np.triu(np.not_equal.outer(group_ids, group_ids))
