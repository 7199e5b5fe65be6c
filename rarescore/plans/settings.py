"""Scoring job settings and presets for the standard jobs."""

import math
from dataclasses import asdict, dataclass, replace

from rarescore.errors import SettingsError
from rarescore.layout import STANDARD_LAYOUT, Layout
from rarescore.operators.sampling import DEFAULT_SEED
from rarescore.operators.trees import TreeSettings


@dataclass(frozen=True)
class FeatureSettings:
    """Settings for preprocessing raw rows into model features.

    Attributes:
        deduplicate: First deduplicate training rows by features, taking the majority label.
        repair_code: Replace the sentinel in the layout's code feature.
        always_keep_zero_count: Exempt the zero count from feature selection.
        exact_duplicates: Drop only exact duplicate features, not all those with equal variance.
        fit_on_training: Fit every stage on the training rows only, excluding the scoring rows.
        n_components: If set, project onto this many principal components and fit a codebook on
            them. The model then uses triangle activations instead of the scaled features.
        n_centroids: Maximum number of centroids in the codebook.
    """

    deduplicate: bool = False
    repair_code: bool = True
    always_keep_zero_count: bool = False
    exact_duplicates: bool = False
    fit_on_training: bool = False
    n_components: int | None = None
    n_centroids: int = 300

    def __post_init__(self) -> None:
        if self.n_components is not None and (
            self.n_components < 1 or self.n_centroids < 2
        ):
            raise SettingsError(
                "a codebook needs at least one component and two centroids"
            )


@dataclass(frozen=True)
class JobSettings:
    """All settings that determine a job's scores.

    Each of the ``rounds`` fits one model to all positives and about ``multiplier`` negatives per
    positive, sampled with replacement.
    """

    features: FeatureSettings = FeatureSettings()
    trees: TreeSettings = TreeSettings()
    layout: Layout = STANDARD_LAYOUT
    rounds: int = 20
    multiplier: float = 5.0
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if self.rounds < 1 or not 0 < self.multiplier < math.inf:
            raise SettingsError(
                "a job needs at least one round and a positive multiplier"
            )

    def changed(self, **overrides) -> "JobSettings":
        """Return a copy with top-level or nested fields replaced, e.g. ``changed(max_depth=8)``."""
        sections = {}
        for name in ("features", "trees", "layout"):
            section = overrides.pop(name, getattr(self, name))
            section_overrides = {
                key: overrides.pop(key) for key in vars(section) if key in overrides
            }
            sections[name] = replace(section, **section_overrides)
        return replace(self, **sections, **overrides)

    def to_dict(self) -> dict:
        """Return all settings as a flat dict of keyword arguments for ``JobSettings().changed``."""
        fields = asdict(self)
        return (
            fields.pop("features") | fields.pop("trees") | fields.pop("layout") | fields
        )


BAGGED_TREES = JobSettings(
    FeatureSettings(repair_code=False, always_keep_zero_count=True)
)
DEDUP_BAGGED_TREES = JobSettings(FeatureSettings(deduplicate=True), multiplier=6.0)
CODEBOOK_FOREST = JobSettings(
    FeatureSettings(n_components=8), TreeSettings(n_trees=10), rounds=1
)
CODEBOOK_FOREST_ROUNDS = CODEBOOK_FOREST.changed(rounds=20, multiplier=6.0, n_trees=20)
