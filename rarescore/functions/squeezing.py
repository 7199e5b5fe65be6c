"""Compact, lossless binary encoding of feature arrays for grouping, shuffling and storage.

Spark sizes tasks by compressed bytes, where zeros take almost no space, but keeps keys uncompressed
in memory and serializes arrays element by element. An encoded array is a single byte string: the
array width, a bitmap with one bit per feature, and then only the nonzero values. This keeps a
task's memory and CPU usage proportional to its input size.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Null is encoded as a NaN whose payload differs from the canonical one used for actual NaNs.
_NAN_BITS = np.uint64(0x7FF8_0000_0000_0000)
_NULL_BITS = np.uint64(0x7FF8_0000_0000_0001)

_WIDTH_BYTES = 4


def encode_arrays(arrays: Column | str, width: int) -> Column:
    """Encode arrays of ``width`` doubles as bytes that are equal if and only if the arrays are.

    Null equals only null, NaN equals NaN and -0.0 equals 0.
    """

    @F.arrow_udf("binary")
    def encode_batch(batch: pa.Array) -> pa.Array:
        elements = batch.flatten()
        matrix = elements.to_numpy(zero_copy_only=False).reshape(len(batch), width)
        is_nonzero = matrix != 0
        nonzero_indices = np.flatnonzero(is_nonzero)
        values = matrix.take(nonzero_indices)
        value_bits = np.where(np.isnan(values), _NAN_BITS, values.view(np.uint64))
        if elements.null_count:
            value_bits[
                elements.is_null().to_numpy(zero_copy_only=False)[nonzero_indices]
            ] = _NULL_BITS
        return _serialize_rows(is_nonzero, value_bits)

    return encode_batch(arrays)


def decode_arrays(encoded: Column | str, width: int) -> Column:
    """Decode the output of ``encode_arrays`` back into arrays of doubles."""

    @F.arrow_udf("array<double>")
    def decode_batch(batch: pa.Array) -> pa.Array:
        values = decode_to_matrix(batch).ravel()
        is_null = values.view(np.uint64) == _NULL_BITS
        elements = pa.array(values, mask=is_null if is_null.any() else None)
        return pa.ListArray.from_arrays(
            np.arange(len(batch) + 1, dtype=np.int32) * width, elements
        )

    return decode_batch(encoded)


def decode_to_matrix(encoded: pa.BinaryArray | pa.LargeBinaryArray) -> np.ndarray:
    """Decode encoded arrays into a matrix with one row per array. Nulls become NaN."""
    if not len(encoded):
        return np.zeros((0, 0))
    encoded = encoded.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = encoded.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(encoded) + 1, 8 * encoded.offset
    )
    words = np.frombuffer(
        data_buffer, np.uint64, (offsets[-1] - offsets[0]) // 8, offsets[0]
    )
    width = int(words[:1].view(np.uint32)[0])
    is_header = _header_mask((offsets - offsets[0]) // 8, width)
    bitmap = words[is_header].view(np.uint8).reshape(len(encoded), -1)[:, _WIDTH_BYTES:]
    is_nonzero = np.unpackbits(bitmap, axis=1, count=width).view(bool)
    value_bits = np.zeros(len(encoded) * width, np.uint64)
    value_bits[np.flatnonzero(is_nonzero)] = words[~is_header]
    return value_bits.view(np.float64).reshape(len(encoded), width)


def _serialize_rows(is_nonzero: np.ndarray, value_bits: np.ndarray) -> pa.BinaryArray:
    """Serialize each row as a header followed by its nonzero values."""
    n_rows, width = is_nonzero.shape
    bitmap = np.packbits(is_nonzero, axis=1)
    headers = np.zeros((n_rows, _header_words(width)), np.uint64)
    headers.view(np.uint32)[:, 0] = width
    headers.view(np.uint8)[:, _WIDTH_BYTES : _WIDTH_BYTES + bitmap.shape[1]] = bitmap
    lengths = headers.shape[1] + np.bitwise_count(bitmap).sum(axis=1, dtype=np.int64)
    word_offsets = np.append(0, lengths.cumsum())
    is_header = _header_mask(word_offsets, width)
    words = np.empty(word_offsets[-1], np.uint64)
    words[is_header], words[~is_header] = headers.ravel(), value_bits
    offsets_buffer = pa.array(8 * word_offsets, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), n_rows, [None, offsets_buffer, pa.py_buffer(words)]
    )


def _header_words(width: int) -> int:
    """Return the size of a row header (width and bitmap) in 8-byte words."""
    return (8 * _WIDTH_BYTES + width + 63) // 64


def _header_mask(word_offsets: np.ndarray, width: int) -> np.ndarray:
    """Return a boolean mask of the header words in rows delimited by ``word_offsets``."""
    is_header = np.zeros(word_offsets[-1], bool)
    is_header[word_offsets[:-1, None] + np.arange(_header_words(width))] = True
    return is_header
