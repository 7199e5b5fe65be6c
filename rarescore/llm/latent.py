"""Latent semantic analysis of TF-IDF passage vectors using randomised SVD (Halko et al., 2011).

Texts are arrays of term ids, where 0 marks an out-of-vocabulary word. DataFrames store them as
bytes in the ``terms`` column. The passage matrix is never materialised or shuffled: each task
multiplies its own rows by a tall-and-skinny matrix, and Spark sums the partial products.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rarescore.llm.batches import (
    as_objects,
    segment_ids_and_offsets,
    iter_sliced_batches,
    sum_over_tasks,
)

PASSAGE_WORDS = 32

# Search passages overlap by half so that quotations spanning a passage boundary are not missed.
SEARCH_STRIDE = PASSAGE_WORDS // 2

# Each query passage retains the top-weighted terms that make up this fraction of its squared norm.
# Terms that no query retains are stop words. Unlike a frequency cutoff, this never empties a query.
RETAINED_ENERGY = 0.85

OVERSAMPLING = 8


@dataclass(frozen=True)
class Passages:
    """A sparse TF-IDF matrix with one row per passage that has a term with non-zero weight.

    Attributes:
        owners: Index of the text that each passage belongs to.
        starts: Word offset of each passage within its text.
        rows, columns, values: Matrix entries in COO format, sorted by row.
    """

    owners: np.ndarray
    starts: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of(
        cls, texts: Sequence[np.ndarray], idf: np.ndarray, stride: int = PASSAGE_WORDS
    ) -> "Passages":
        """Build the matrix by splitting whole texts into passages, one every ``stride`` words."""
        lengths = np.array([len(text) for text in texts])
        counts = passage_counts(lengths, stride)
        terms = np.concatenate(texts)
        positions = np.flatnonzero((idf > 0)[terms])
        text_ids = np.arange(len(texts)).repeat(lengths)[positions]
        lags = np.arange(PASSAGE_WORDS // stride)[:, None]
        local_ids = (
            positions - (lengths.cumsum() - lengths)[text_ids]
        ) // stride - lags
        keys = (local_ids + (counts.cumsum() - counts)[text_ids]) << 32 | terms[
            positions
        ]
        keys, tf = np.unique(
            keys[(local_ids >= 0) & (local_ids < counts[text_ids])], return_counts=True
        )
        passage_ids = keys >> 32
        columns = keys & 0xFFFFFFFF
        is_row_start = np.diff(passage_ids, prepend=-1) > 0
        row_text_ids, offsets = (
            values[passage_ids[is_row_start]]
            for values in segment_ids_and_offsets(counts)
        )
        values = (1 + np.log(tf, dtype=np.float32)) * idf[columns]
        return cls(
            row_text_ids, offsets * stride, is_row_start.cumsum() - 1, columns, values
        )

    def times(self, dense: np.ndarray) -> np.ndarray:
        """Return ``A @ dense``, where ``A`` is this matrix and ``dense`` has one row per term."""
        product = np.zeros((len(self.owners), dense.shape[1]), np.float32)
        _add_sparse_product(product, self.rows, self.columns, self.values, dense)
        return product

    def add_gram_product(self, dense: np.ndarray, total: np.ndarray) -> None:
        """Add ``A.T @ A @ dense`` to ``total`` in place, where ``A`` is this matrix."""
        order = np.argsort(self.columns)
        transposed = self.columns[order], self.rows[order], self.values[order]
        _add_sparse_product(total, *transposed, self.times(dense))


@dataclass(frozen=True)
class LatentSpace:
    """A fitted LSA model: IDF weights (0 for stop words) and the top right singular vectors."""

    idf: np.ndarray
    basis: np.ndarray

    def embed(
        self, texts: Sequence[np.ndarray]
    ) -> tuple[Passages, np.ndarray, np.ndarray]:
        """Return the texts' passages, their L2-normalised embeddings and the original norms."""
        passages = Passages.of(texts, self.idf, SEARCH_STRIDE)
        vectors = passages.times(self.basis)
        norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
        vectors /= np.maximum(norms, 1e-9)[:, None]
        return passages, vectors, norms


def passage_counts(n_words: np.ndarray, stride: int = PASSAGE_WORDS) -> np.ndarray:
    """Return the number of passages needed to cover each text, given its word count."""
    return np.maximum((n_words - PASSAGE_WORDS - 1) // stride + 2, 1)


def term_batches(
    batches: Iterable[pa.RecordBatch], n_terms: int
) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Yield each batch slice with its ``terms`` column decoded into arrays of term ids."""
    dtype = np.min_scalar_type(n_terms)
    for batch in iter_sliced_batches(batches, "terms", 2**17):
        yield batch, [
            np.frombuffer(terms, dtype) for terms in as_objects(batch["terms"])
        ]


def fit_latent_space(
    corpus: DataFrame,
    queries: Sequence[np.ndarray],
    n_terms: int,
    rank: int,
    power_iterations: int = 0,
    seed: int = 0,
) -> LatentSpace:
    """Fit a latent space to all corpus and query passages in ``2 + power_iterations`` scans.

    Query passages are weighted equally and together carry the same weight as the corpus. Otherwise
    the corpus's main topics would dominate the space and the few queries would be poorly represented.
    """
    corpus = corpus.select("terms")
    frequencies = _passage_frequencies(corpus, n_terms)
    n_passages = max(frequencies[0], 1)
    idf = np.r_[0, np.log1p(n_passages / (1 + frequencies[1:]))].astype(np.float32)
    idf *= _is_key_term(Passages.of(queries, idf, SEARCH_STRIDE), n_terms)
    query_passages = Passages.of(queries, idf, SEARCH_STRIDE)
    squared_norms = np.bincount(query_passages.rows, query_passages.values**2)
    scale = np.sqrt(squared_norms.mean() / squared_norms / len(squared_norms)).astype(
        np.float32
    )
    query_passages = replace(
        query_passages, values=query_passages.values * scale[query_passages.rows]
    )

    def compute_gram_product(dense: np.ndarray) -> np.ndarray:
        def compute_partial_product(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            total = np.zeros_like(dense)
            for _, texts in term_batches(batches, n_terms):
                Passages.of(texts, idf).add_gram_product(dense, total)
            return total

        product = sum_over_tasks(
            corpus, compute_partial_product, np.zeros_like(dense)
        ) / np.float32(n_passages)
        query_passages.add_gram_product(dense, product)
        return product

    sketch = np.random.default_rng(seed).standard_normal(
        (n_terms, rank + OVERSAMPLING), np.float32
    )
    for _ in range(1 + power_iterations):
        probes = np.ascontiguousarray(np.linalg.qr(sketch)[0])
        sketch = compute_gram_product(probes)
    return LatentSpace(idf, _leading_vectors(probes, sketch, rank))


def _leading_vectors(probes: np.ndarray, sketch: np.ndarray, rank: int) -> np.ndarray:
    """Approximate the Gram matrix's top eigenvectors from its sketch, using the Nystrom method."""
    eigenvalues, eigenvectors = np.linalg.eigh(probes.T @ sketch)
    is_significant = eigenvalues > 1e-6 * eigenvalues.max()
    factor = sketch @ (
        eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
    )
    return np.ascontiguousarray(np.linalg.svd(factor, full_matrices=False)[0][:, :rank])


def _passage_frequencies(corpus: DataFrame, n_terms: int) -> np.ndarray:
    """Count the passages containing each term. Entry 0 holds the total number of passages."""
    is_term = (np.arange(n_terms) > 0).astype(np.float32)

    def count_passages(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(n_terms, np.int64)
        for _, texts in term_batches(batches, n_terms):
            np.add.at(counts, Passages.of(texts, is_term).columns, 1)
            counts[0] += passage_counts(np.array([len(text) for text in texts])).sum()
        return counts

    return sum_over_tasks(corpus, count_passages, np.zeros(n_terms, np.int64))


def _is_key_term(queries: Passages, n_terms: int) -> np.ndarray:
    order = np.lexsort((-queries.values, queries.rows))
    energy = queries.values[order].astype(float) ** 2
    fractions = energy / np.bincount(queries.rows, energy)[queries.rows]
    prefix_sums = fractions.cumsum() - fractions - queries.rows
    return (
        np.bincount(
            queries.columns[order][prefix_sums < RETAINED_ENERGY], minlength=n_terms
        )
        > 0
    )


def _add_sparse_product(
    total: np.ndarray,
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    dense: np.ndarray,
) -> None:
    """Add a sparse-dense matrix product to ``total`` in place, batching rows by entry count."""
    row_lengths = np.bincount(rows)
    row_starts = row_lengths.cumsum() - row_lengths
    for length in np.flatnonzero(np.bincount(row_lengths)[1:]) + 1:
        batch_rows = np.flatnonzero(row_lengths == length)
        entries = row_starts[batch_rows, None] + np.arange(length)
        total[batch_rows] += (
            values[entries][:, None] @ dense.take(columns[entries], axis=0)
        )[:, 0]
