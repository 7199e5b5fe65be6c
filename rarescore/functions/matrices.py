"""Convert feature arrays between Arrow batches and NumPy matrices on executors."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from rarescore.functions.squeezing import decode_to_matrix

# Rows per block, small enough for a block with a few hundred columns to fit in the CPU cache.
BLOCK_ROWS = 512


def iter_feature_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Split batches into blocks and yield each with its ``features`` matrix. Nulls become NaN."""
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_ROWS):
            block = batch.slice(start, BLOCK_ROWS)
            features = block.column("features")
            if features.type in (pa.binary(), pa.large_binary()):
                yield block, decode_to_matrix(features)
            else:
                values = features.flatten().to_numpy(zero_copy_only=False)
                yield block, values.reshape(block.num_rows, -1)


def arrow_arrays(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    n_rows, width = matrix.shape
    offsets = np.arange(n_rows + 1, dtype=np.int32) * width
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def arrow_vectors(matrix: np.ndarray, sparse: bool | None = None) -> pa.StructArray:
    """Convert each matrix row to a vector struct with the ``VectorUDT.sqlType()`` schema.

    If ``sparse`` is None, use sparse vectors when more than half of the entries are zero.
    """
    n_rows, width = matrix.shape
    is_nonzero = matrix != 0
    if sparse is None:
        sparse = 2 * np.count_nonzero(is_nonzero) < matrix.size
    if sparse:
        rows, columns = np.divmod(np.flatnonzero(is_nonzero), max(width, 1))
        offsets = np.searchsorted(rows, np.arange(n_rows + 1)).astype(np.int32)
        size = pa.array(np.full(n_rows, width, np.int32))
        indices = pa.ListArray.from_arrays(offsets, columns.astype(np.int32))
        values = pa.ListArray.from_arrays(offsets, matrix[rows, columns])
    else:
        size = pa.nulls(n_rows, pa.int32())
        indices = pa.nulls(n_rows, pa.list_(pa.int32()))
        values = arrow_arrays(matrix)
    vector_type = pa.array(np.full(n_rows, 0 if sparse else 1, np.int8))
    return pa.StructArray.from_arrays(
        [vector_type, size, indices, values],
        names=["type", "size", "indices", "values"],
    )
