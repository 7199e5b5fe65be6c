"""Principal components of z-scored features."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from rarescore.errors import InputError
from rarescore.operators.scaling import Scaler
from rarescore.operators.statistics import sum_over_blocks


@dataclass(frozen=True, eq=False)
class Projection:
    """A stage that projects each row onto the rows of ``loadings``, without whitening."""

    loadings: np.ndarray

    @property
    def output_names(self) -> list[str]:
        """Return the component names: ``pc1``, ``pc2`` and so on."""
        return [f"pc{number}" for number in range(1, len(self.loadings) + 1)]

    def __call__(self, matrix: np.ndarray) -> np.ndarray:
        """Project a block of rows.

        A BLAS product rounds differently at block edges. ``einsum`` rounds all rows consistently,
        so customers with identical features cannot fall on opposite sides of a tree's split.
        """
        return np.einsum("ij,kj->ik", np.ascontiguousarray(matrix), self.loadings)


@dataclass(frozen=True, eq=False)
class PrincipalComponents:
    """All eigenvalues of the correlation matrix, largest first, and its eigenvectors as rows."""

    eigenvalues: np.ndarray
    loadings: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """Return each component's explained variance ratio."""
        return self.eigenvalues / len(self.eigenvalues)

    def top(self, n_components: int) -> Projection:
        """Return the projection onto the leading components."""
        if n_components > len(self.eigenvalues):
            raise InputError(
                f"cannot take {n_components} principal components"
                f" of {len(self.eigenvalues)} kept features"
            )
        return Projection(np.ascontiguousarray(self.loadings[:n_components]))


def fit_components(packed: DataFrame, scaler: Scaler) -> PrincipalComponents:
    """Fit PCA on the non-constant features that ``scaler`` standardises to z-scores.

    The rows are aggregated into a Gram matrix on the cluster, and only that matrix is decomposed.
    Each component's sign is chosen so that its loadings have a positive sum, for reproducibility.
    """

    def compute_partial_gram(matrix: np.ndarray) -> np.ndarray:
        standardised = scaler(matrix)
        return np.tril(standardised.T @ standardised)

    n_features = len(scaler.output_names)
    gram = sum_over_blocks(packed, compute_partial_gram, (n_features, n_features))
    norms = np.sqrt(gram.diagonal())
    eigenvalues, eigenvectors = np.linalg.eigh(gram / np.outer(norms, norms), UPLO="L")
    loadings = eigenvectors.T[::-1]
    signs = np.where(loadings.sum(axis=1, keepdims=True) < 0, -1.0, 1.0)
    return PrincipalComponents(eigenvalues[::-1].clip(min=0), loadings * signs)
