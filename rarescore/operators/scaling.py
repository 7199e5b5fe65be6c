"""Scale features to unit variance."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np

from rarescore.operators.statistics import FeatureProfile


@dataclass(frozen=True, eq=False)
class Scaler:
    """A stage that selects features by position, then centers and scales them.

    Constant features have a scale of 0 and are set to 0.
    """

    output_names: Sequence[str]
    positions: np.ndarray
    centers: np.ndarray
    scales: np.ndarray

    def __call__(self, matrix: np.ndarray) -> np.ndarray:
        """Scale a block of rows."""
        has_variance = self.scales > 0
        scaled = matrix.take(self.positions.astype(int), axis=1).astype(
            float, copy=False
        )
        scaled -= self.centers
        scaled /= np.where(has_variance, self.scales, 1)
        scaled[:, ~has_variance] = 0
        return scaled

    def rounded(self, digits: int) -> "Scaler":
        """Return a copy with the scales rounded to ``digits`` significant digits."""
        return replace(
            self, scales=np.array([float(f"{s:.{digits}g}") for s in self.scales])
        )


def fit_scaler(profiles: Sequence[FeatureProfile], *, center: bool) -> Scaler:
    """Build a scaler that divides each feature by its sample standard deviation.

    If ``center`` is true, the mean is subtracted first, producing z-scores.
    """
    return Scaler(
        output_names=[feature.name for feature in profiles],
        positions=np.array([feature.pos for feature in profiles], int),
        centers=np.array([feature.mean if center else 0.0 for feature in profiles]),
        scales=np.sqrt([feature.variance for feature in profiles]),
    )
