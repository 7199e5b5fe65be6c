"""Compute MinHash signatures for all passages of a text at once (Peng, Wang and Deng, 2023).

In the Cartesian tree of a text's shingle hashes, each node holds the minimum hash of its range.
Every passage that lies in the range and includes the node has that MinHash value. Such a *compact
window* represents all of those passages, and only about ``2 * n / length`` windows contain a
passage of ``length`` shingles.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import xxhash

_POSITION_MASK = np.uint64(0xFFFFFFFF)

# The multiplier permutes 32-bit positions to spread them evenly; its modular inverse restores them.
_PERMUTE_MULTIPLIER = 0x9E3779B1
_INVERSE_MULTIPLIER = pow(_PERMUTE_MULTIPLIER, -1, 2**32)


def word_hashes(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all words, ASCII-lowercased, and the word offsets of the texts."""
    data = b" ".join([b"", *texts, b" " * 8]).lower()
    codes = np.frombuffer(data, np.uint8)
    is_whitespace = (codes == 32) | (codes >= 9) & (codes <= 13)
    starts, stops = (
        ((is_whitespace[1:] != is_whitespace[:-1]).nonzero()[0] + 1).reshape(-1, 2).T
    )
    lengths = (stops - starts).astype(np.uint64)
    # A word of up to 16 bytes is fully determined by its length and its first and last 8 bytes.
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    excess_bits = 64 - 8 * np.minimum(lengths, 8)
    prefixes, suffixes = (
        uint64_view[pos] << excess_bits
        for pos in (starts, np.maximum(stops - 8, starts))
    )
    hashes = rehash(rehash(prefixes, 0) + lengths ^ suffixes, 1)
    for word_idx in (lengths > 16).nonzero()[0].tolist():
        hashes[word_idx] = xxhash.xxh3_64_intdigest(
            data[starts[word_idx] : stops[word_idx]]
        )
    return hashes, starts.searchsorted(
        np.cumsum([1, *(len(text) + 1 for text in texts)])
    )


def shingle_hashes(hashes: np.ndarray, shingle_words: int) -> np.ndarray:
    """Hash each sliding window of ``shingle_words`` consecutive word hashes."""
    shingles = np.zeros(max(len(hashes) - shingle_words + 1, 0), np.uint64)
    for shift in range(shingle_words):
        shingles = (
            shingles * np.uint64(0x9E3779B97F4A7C15)
            + hashes[shift : shift + len(shingles)]
        )
    return rehash(shingles, 0)


def rehash(hashes: np.ndarray, seed: int) -> np.ndarray:
    """Derive new hashes for the given seed using the SplitMix64 finalizer."""
    mixed = hashes + np.uint64(xxhash.xxh64_intdigest(b"", seed))
    mixed = (mixed ^ mixed >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ mixed >> 27) * np.uint64(0x94D049BB133111EB)
    return mixed ^ mixed >> 31


def compact_windows(
    hashes: np.ndarray, starts: np.ndarray, stops: np.ndarray, length: int
) -> np.ndarray:
    """Build Cartesian trees over sorted ranges level by level, pruning ranges under ``length``.

    Return three rows: each node's position, and the first and last start positions of its passages.
    """
    # Pack the position into the low bits so the minimum also gives the argmin. Positions are
    # permuted because breaking ties to the left would give repetitive text a tree of linear depth.
    permuted_positions = np.arange(len(hashes), dtype=np.uint32) * np.uint32(
        _PERMUTE_MULTIPLIER
    )
    keys = np.append(hashes & ~_POSITION_MASK | permuted_positions, _POSITION_MASK)
    levels = [np.zeros((3, 0), np.int64)]
    ranges = np.column_stack([starts, stops])
    while len(ranges := ranges[ranges[:, 1] - ranges[:, 0] >= length]):
        min_keys = np.minimum.reduceat(keys, ranges.ravel())[::2]
        pivots = (min_keys.astype(np.uint32) * np.uint32(_INVERSE_MULTIPLIER)).astype(
            np.int64
        )
        left, right = ranges.T
        first_starts = np.maximum(left, pivots - length + 1)
        last_starts = np.minimum(pivots, right - length)
        levels.append([pivots, first_starts, last_starts])
        ranges = np.column_stack([left, pivots, pivots + 1, right]).reshape(-1, 2)
    return np.hstack(levels)


def passage_digests(shingles: np.ndarray, length: int) -> np.ndarray:
    """Hash each passage of ``length`` shingles; equal digests indicate the same shingles."""
    prefix_sums = np.append(np.uint64(0), shingles.cumsum())
    return (prefix_sums[length:] - prefix_sums[:-length]).view(np.int64)


def find_true_runs(mask: np.ndarray) -> list[list[int]]:
    """Return the start and stop index of each run of true values in a boolean mask."""
    padded = np.concatenate([[False], mask, [False]])
    return (padded[1:] != padded[:-1]).nonzero()[0].reshape(-1, 2).tolist()


def merged(ranges: Iterable[tuple[int, int]]) -> list[list[int]]:
    """Merge overlapping or adjacent ranges."""
    merged_ranges: list[list[int]] = []
    for start, stop in sorted(ranges):
        if merged_ranges and start <= merged_ranges[-1][1]:
            merged_ranges[-1][1] = max(merged_ranges[-1][1], stop)
        else:
            merged_ranges.append([start, stop])
    return merged_ranges


def lookup_values(
    values: np.ndarray, reference: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return whether each value occurs in ``reference`` and, if it does, at which index."""
    order = reference.argsort()
    indices = order.take(reference[order].searchsorted(values), mode="clip")
    return reference[indices] == values, indices


def similar_ranges(
    own: np.ndarray, source: np.ndarray, length: int, min_similarity: float
) -> Iterator[tuple[int, int, float]]:
    """Yield ranges of ``own`` that match a range of ``source`` by Jaccard similarity.

    Each range spans at least ``length`` shingles and starts and ends with a shared shingle. A range
    that is below ``min_similarity``, or contains ``length`` consecutive unshared shingles, is split
    at its longest run of unshared shingles.
    """
    is_shared, source_positions = lookup_values(own, source)
    stack = [is_shared.nonzero()[0]]
    while stack:
        shared = stack.pop()
        if len(shared) < 2 or shared[-1] + 1 - shared[0] < length:
            continue
        start = int(shared[0])
        stop = int(shared[-1]) + 1
        gaps = shared[1:] - shared[:-1]
        if (max_gap := gaps.max()) <= length:
            matches = source_positions[shared]
            similarity = _jaccard(
                own[start:stop], source[matches.min() : matches.max() + 1]
            )
            if similarity >= min_similarity:
                yield start, stop, similarity
                continue
        if max_gap > 1:
            splits = (gaps == max_gap).nonzero()[0] + 1
            stack += (
                shared[: splits[len(splits) // 2]],
                shared[splits[len(splits) // 2] :],
            )


class ShingleIndex:
    """Inverted index from shingles to sources and positions, for pruning candidates in bulk."""

    def __init__(self, sources: Sequence[np.ndarray]) -> None:
        sources = [source[_unique_mask(source)] for source in sources]
        source_ids = np.arange(len(sources)).repeat([len(source) for source in sources])
        self.shingles, shingle_ids = np.unique(
            np.concatenate(sources), return_inverse=True
        )
        self.first_holders = np.full(len(self.shingles), len(sources))
        np.minimum.at(self.first_holders, shingle_ids, source_ids)
        self.holder_bits = np.zeros(
            (len(self.shingles), (len(sources) + 7) // 8), np.uint8
        )
        np.add.at(
            self.holder_bits,
            (shingle_ids, source_ids // 8),
            (128 >> source_ids % 8).astype(np.uint8),
        )
        entries = source_ids * len(self.shingles) + shingle_ids
        self.places = entries.argsort()
        self.entries = entries[self.places]

    def candidates(
        self,
        own: np.ndarray,
        max_starts: np.ndarray,
        n_sources: int,
        min_similarity: float,
    ) -> Iterator[int]:
        """Yield each source id below ``n_sources`` where ``similar_ranges`` may find a valid range.

        A range is valid if it starts at or before the ``max_starts`` entry for its last shingle.
        Ids are yielded in order, and the caller may lower ``max_starts`` in place between yields.
        """
        shingle_ids = np.minimum(
            self.shingles.searchsorted(own), len(self.shingles) - 1
        )
        is_matched = (self.shingles[shingle_ids] == own) & (
            self.first_holders[shingle_ids] < n_sources
        )
        (matched,) = is_matched.nonzero()
        if len(matched) < 2 or max_starts[matched].max() < matched[0]:
            return
        # If all sources combined share too few shingles with a range, no single one can match it.
        is_distinct = _unique_mask(own)
        gains = np.where(is_matched, 1 - min_similarity, -min_similarity * is_distinct)
        prefix_sums = gains.cumsum()
        running_min = np.minimum.accumulate(
            np.where(is_matched, prefix_sums - gains, np.inf)
        )
        ends = matched[max_starts[matched] >= 0]
        if not (prefix_sums[ends] >= running_min[max_starts[ends]] - 1e-3).any():
            return
        runs = self._shared_runs(shingle_ids, matched, n_sources)
        ranges = self._likely_ranges(
            runs, shingle_ids, is_distinct, max_starts, min_similarity
        )
        while (ranges := ranges[:, ranges[1] <= max_starts[ranges[2] - 1]]).size:
            source_id = int(ranges[0].min())
            yield source_id
            ranges = ranges[:, ranges[0] > source_id]

    def _shared_runs(
        self, shingle_ids: np.ndarray, matched: np.ndarray, n_sources: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the source id, start and stop of each run of shingles shared with a source."""
        bitmap = np.zeros((len(shingle_ids) + 2, (n_sources + 7) // 8), np.uint8)
        bitmap[matched + 1] = self.holder_bits[shingle_ids[matched], : bitmap.shape[1]]
        changes = np.unpackbits(bitmap[1:] ^ bitmap[:-1], axis=1, count=n_sources).view(
            bool
        )
        edges = np.flatnonzero(changes.T)
        source_ids, starts = np.divmod(edges[::2], len(changes))
        return source_ids, starts, starts + edges[1::2] - edges[::2]

    def _likely_ranges(
        self,
        runs: tuple[np.ndarray, np.ndarray, np.ndarray],
        shingle_ids: np.ndarray,
        is_distinct: np.ndarray,
        max_starts: np.ndarray,
        min_similarity: float,
    ) -> np.ndarray:
        """Split all sources' runs like ``similar_ranges`` until a range could meet the threshold.

        The union of two ranges contains at least the text's distinct unshared shingles plus the
        source's distinct shingles between the range's endpoints. Return three rows: source id,
        start and stop.
        """
        source_ids, starts, stops = runs
        cum_distinct = np.append(0, is_distinct.cumsum())
        cum_shared = np.append(0, (stops - starts).cumsum())
        cum_unshared = np.append(
            0, (cum_distinct[starts[1:]] - cum_distinct[stops[:-1]]).cumsum()
        )
        gaps = np.append(starts[1:] - stops[:-1], 0) * len(starts)
        gap_keys = np.sort(gaps + np.arange(len(gaps)))
        first_runs = np.diff(source_ids, prepend=-1).nonzero()[0]
        spans = np.column_stack(
            [first_runs, np.append(first_runs[1:], len(starts)) - 1]
        )
        results = []
        while len(
            spans := spans[starts[spans[:, 0]] <= max_starts[stops[spans[:, 1]] - 1]]
        ):
            first, last = spans.T
            n_shared = cum_shared[last + 1] - cum_shared[first]
            max_source_size = (
                n_shared / min_similarity
                - (cum_unshared[last] - cum_unshared[first])
                + 1e-3
            )
            is_candidate = n_shared <= max_source_size
            ranges = np.array([source_ids[first], starts[first], stops[last]])[
                :, is_candidate
            ]
            endpoint_keys = (
                ranges[0] * len(self.shingles) + shingle_ids[ranges[1:] - [[0], [1]]]
            )
            first_pos, last_pos = self.places[self.entries.searchsorted(endpoint_keys)]
            within_bound = (
                np.abs(last_pos - first_pos) + 1 <= max_source_size[is_candidate]
            )
            results.append(ranges[:, within_bound])
            is_candidate[is_candidate.nonzero()] = within_bound
            spans = spans[~is_candidate & (first < last)]
            max_gaps = np.maximum.reduceat(gaps, spans.ravel())[::2]
            ties = gap_keys.searchsorted(spans + max_gaps[:, None])
            splits = gap_keys[(ties[:, 0] + ties[:, 1]) // 2] - max_gaps
            spans = np.column_stack(
                [spans[:, 0], splits, splits + 1, spans[:, 1]]
            ).reshape(-1, 2)
        return np.hstack([np.zeros((3, 0), np.int64), *results])


def _unique_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask selecting the occurrence of each value that ``lookup_values`` finds."""
    order = values.argsort()
    mask = np.ones(len(values), bool)
    mask[order[1:]] = values[order[1:]] != values[order[:-1]]
    return mask


def _jaccard(left: np.ndarray, right: np.ndarray) -> float:
    if left.tobytes() == right.tobytes():
        return 1.0
    left = set(left.tolist())
    right = set(right.tolist())
    intersection_size = len(left & right)
    return intersection_size / (len(left) + len(right) - intersection_size)
