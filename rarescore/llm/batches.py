"""Helpers for processing texts in size-bounded Arrow batches and aggregating task results."""

import unicodedata
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rarescore.operators.ranking import running_totals
from rarescore.session import checkpoint, get_shuffle_partitions

# Bytes per slice, small enough for a kernel's arrays to fit in the CPU cache.
SLICE_BYTES = 2**18

SPACE = ord(" ")


def iter_slices(values: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a string or binary array into slices of one value plus at most ``max_bytes`` more."""
    ends = np.cumsum(pc.binary_length(values).to_numpy(), dtype=np.int64)
    starts = np.flatnonzero(np.diff(ends // max_bytes, prepend=-1))
    return (slice(start, stop) for start, stop in pairwise([*starts, len(values)]))


def iter_sliced_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of ``column``, using ``iter_slices``."""
    return (
        batch[rows]
        for batch in batches
        for rows in iter_slices(batch[column], max_bytes)
    )


def as_objects(values: pa.Array) -> np.ndarray:
    """Convert string or binary values to Python objects, several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False)


def arrow_struct(schema: str) -> pa.StructType:
    """Return the Arrow struct type for a Spark DDL schema, for converting tuples to rows."""
    return pa.struct(to_arrow_schema(StructType.fromDDL(schema)))


def segment_ids_and_offsets(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's segment id and offset within it, for concatenated segments."""
    segment_ids = np.repeat(np.arange(len(lengths)), lengths)
    return segment_ids, np.arange(len(segment_ids)) - np.repeat(
        np.cumsum(lengths) - lengths, lengths
    )


def normalize_code_points(text: str, categories: str) -> np.ndarray:
    """Lowercase code points in the given Unicode categories (e.g. "LN"); map the rest to spaces."""
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.intp)
    counts = np.bincount(code_points)
    lookup_table = np.full(len(counts), SPACE, "<u4")
    for code_point in np.flatnonzero(counts).tolist():
        if unicodedata.category(chr(code_point))[0] in categories:
            lookup_table[code_point] = ord(chr(code_point).lower()[0])
    return lookup_table.take(code_points)


def sum_over_tasks(
    df: DataFrame,
    partition_fn: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    zero: np.ndarray,
) -> np.ndarray:
    """Apply ``partition_fn`` to each partition's batches and sum the resulting arrays.

    Each array has the shape and dtype of ``zero``. The arrays are split into stripes that are
    summed in parallel, so only the total is collected to the driver.
    """
    n_stripes = min(get_shuffle_partitions(df.sparkSession), zero.size // 4096 + 1)
    dtype = zero.dtype

    def to_batch(
        stripe_ids: Iterable[int], values: Iterable[np.ndarray]
    ) -> pa.RecordBatch:
        return pa.record_batch(
            {"stripe": list(stripe_ids), "values": [v.tobytes() for v in values]}
        )

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        values = partition_fn(batches).astype(dtype, copy=False).ravel()
        if values.any():
            yield to_batch(range(n_stripes), np.array_split(values, n_stripes))

    def merge_partial_sums(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        buffers = (
            buffer for batch in batches for buffer in as_objects(batch["values"])
        )
        yield to_batch(
            [key[0].as_py()], [sum(np.frombuffer(buffer, dtype) for buffer in buffers)]
        )

    schema = "stripe bigint, values binary"
    by_stripe = df.mapInArrow(compute_partial_sums, schema).groupBy("stripe")
    sums = sorted(by_stripe.applyInArrow(merge_partial_sums, schema).collect())
    if not sums:
        return zero
    return np.concatenate([np.frombuffer(values, dtype) for _, values in sums]).reshape(
        zero.shape
    )


def iter_query_blocks(
    queries_df: DataFrame, order_by: Sequence[str], size_limit: int
) -> Iterator[pa.Table]:
    """Collect a query set of any size one block at a time, to send to tasks that scan a table.

    Within each block, excluding its last row, the ``size`` column sums to less than ``size_limit``.
    """
    totals_df = running_totals(queries_df, [], order_by, ["size"])
    blocks_df = checkpoint(
        totals_df.selectExpr("*", f"(running_size - size) div {size_limit:d} AS block")
    )
    for (block_id,) in sorted(blocks_df.select("block").distinct().collect()):
        yield blocks_df.where(blocks_df["block"] == block_id).toArrow().sort_by(
            "running_size"
        )
