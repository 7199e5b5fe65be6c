"""SimHash near-duplicate detection using the pigeonring principle (Qin and Xiao, 2018).

Split the 64 bits into a ring of ``d + 1`` segments. If two fingerprints are within Hamming distance
``d``, some segment starts a *chain* whose first ``n`` segments differ in at most
``n * d / (d + 1)`` bits, for every ``n``. The first segment therefore matches exactly and the second
differs in at most one bit, which defines the bucket keys for candidate generation. Longer chains
prune the candidates before the full Hamming distance is computed.
"""

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarescore.errors import SettingsError
from rarescore.llm.batches import as_objects, segment_ids_and_offsets, iter_slices
from rarescore.llm.documents import wrap_in_struct, document_key, sanitize_text
from rarescore.llm.graph import connected_components
from rarescore.session import checkpoint

HASH_SEED = 42

# Number of chain segments to check before computing the full Hamming distance.
CHAIN_LENGTH = 3

# Buckets with more fingerprints than this are split into blocks, which tasks compare pairwise.
BLOCK_SIZE = 512


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_bits: int = 4
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's minimum id).

    Fingerprints within Hamming distance ``max_bits`` are connected, with no false negatives. Null
    or blank text has fingerprint 0 and is matched like any other. Text is never truncated.
    Duplicate rows are all returned. Null ids are ignored when choosing the minimum. Other columns
    are ignored, and empty input returns an empty result.
    """
    groups = _assign_groups(docs, shingle_words, max_bits)
    return groups.selectExpr(
        "identity.doc_id", "fingerprint", "survivor.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_bits: int = 4
) -> DataFrame:
    """Deduplicate to exactly one row per ``near_duplicate_groups`` group, preserving all columns.

    The row with the smallest id is kept, with ties broken by text hash. If that row has exact
    duplicates, only one copy is kept.
    """
    canonical_keys = _assign_groups(docs, shingle_words, max_bits).filter(
        "identity = survivor"
    )
    deduplicated = wrap_in_struct(docs, document_key()).dropDuplicates(["identity"])
    return deduplicated.join(canonical_keys, "identity", "left_semi").select("row.*")


def fingerprint(text: Column, shingle_words: int) -> Column:
    """Compute a text's 64-bit SimHash from the XXH64 hashes of its word shingles.

    A bit is set if it is set in more than half of the hashes. ASCII letters are lowercased first.
    A text with fewer than ``shingle_words`` words is treated as a single shingle.
    """

    def hash_text(data: bytes) -> bytes:
        words = data.lower().split()
        shifted = (words[shift:] for shift in range(min(shingle_words, len(words))))
        shingles = map(b" ".join, zip(*shifted, strict=False))
        digests = b"".join(map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED)))
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
        return np.packbits(bits.sum(axis=0, dtype=np.uint32) > len(bits) // 2).tobytes()

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        hashes = (
            hash_text(data)
            for part in iter_slices(texts)
            for data in as_objects(texts[part])
        )
        return pa.array(np.frombuffer(b"".join(hashes), ">i8").astype(np.int64))

    return simhash(text.cast("binary"))


def link_fingerprints(
    fingerprints: DataFrame, max_bits: int, key_parts: int = 1
) -> DataFrame:
    """Return edges ``(a, b)`` connecting all distinct fingerprints within ``max_bits`` bits.

    Most transitively implied edges are omitted, so a dense cluster does not emit every pair.
    Increasing ``key_parts`` produces more, smaller buckets and the same connected components.
    """
    ring = _ring_segments(max_bits)
    masks = [_bit_mask(segment) for segment in ring]

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), 256):
                yield _spanning_links(batch.slice(offset, 256), masks, max_bits)

    return _candidate_tiles(fingerprints, ring, key_parts).mapInArrow(
        find_edges, "a bigint, b bigint"
    )


def _assign_groups(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """Return each row's ``identity``, ``fingerprint`` and ``survivor`` (its canonical row's key)."""
    if shingle_words < 1 or not 0 <= max_bits < 32:
        raise SettingsError(
            "shingles need a word, and the distance must be from 0 to 31 bits"
        )
    simhash = fingerprint(sanitize_text(), shingle_words).alias("fingerprint")
    hashed_docs = checkpoint(docs.select(document_key(), simhash))
    sort_key = F.struct(F.isnull("identity.doc_id"), "identity")
    fingerprints = checkpoint(
        hashed_docs.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    edges = link_fingerprints(
        fingerprints, max_bits, _choose_key_parts(fingerprints.count(), max_bits)
    )
    roots = connected_components(edges).withColumnRenamed("node", "fingerprint")
    with_roots = fingerprints.join(roots, "fingerprint", "left")
    with_roots = with_roots.withColumn("root", F.coalesce("root", "fingerprint"))
    canonical_keys = with_roots.groupBy("root").agg(
        F.min("first")["identity"].alias("survivor")
    )
    return hashed_docs.join(with_roots.join(canonical_keys, "root"), "fingerprint")


def _ring_segments(max_bits: int) -> list[np.ndarray]:
    """Split the 64 bit positions into contiguous segments."""
    return np.array_split(np.arange(64), max(max_bits + 1, 2))


def _bit_mask(positions: np.ndarray) -> np.uint64:
    return np.uint64(sum(1 << position for position in positions.tolist()))


def _choose_key_parts(n_fingerprints: int, max_bits: int) -> int:
    """Choose the fewest key parts for which a bucket of unrelated fingerprints fits in one block.

    Falls back to the longest possible keys if none are selective enough.
    """
    width = 64 // len(_ring_segments(max_bits))
    needed_bits = math.log2(max(n_fingerprints / BLOCK_SIZE, 1))
    return next(
        (n for n in range(1, width) if 2 * width - width / n >= needed_bits), width
    )


def _candidate_tiles(
    fingerprints: DataFrame, ring: list[np.ndarray], key_parts: int
) -> DataFrame:
    """Collect candidate ``fingerprints`` for each chain ``start``, one row (tile) per block pair.

    A bucket key is a chain's first segment plus all but one part of its second. The excluded part
    may contain the single bit in which the second segment is allowed to differ.
    """
    keys = [
        f"{start}, {part}, fingerprint & {(_bit_mask(first) | _bit_mask(second) ^ _bit_mask(excluded)).view('i8')}L"
        for start, (first, second) in enumerate(
            zip(ring, ring[1:] + ring[:1], strict=True)
        )
        for part, excluded in enumerate(np.array_split(second, key_parts))
    ]
    bucket_cols = ["start", "part", "bits"]
    keyed = fingerprints.selectExpr(
        "fingerprint", f"stack({len(keys)}, {', '.join(keys)}) AS (start, part, bits)"
    )
    bucket_sizes = keyed.groupBy(*bucket_cols).count().filter("count > 1")
    n_blocks = F.ceil(F.col("count") / BLOCK_SIZE)
    blocked = keyed.join(bucket_sizes, bucket_cols).select(
        "*",
        F.pmod(F.xxhash64("fingerprint"), n_blocks).alias("own"),
        F.explode(F.sequence(F.lit(0), n_blocks - 1)).alias("partner"),
    )
    paired = blocked.filter((F.col("own") != F.col("partner")) | (n_blocks == 1))
    grouped = paired.groupBy(
        *bucket_cols, F.least("own", "partner"), F.greatest("own", "partner")
    )
    tiles = grouped.agg(
        F.sort_array(F.collect_list("fingerprint")).alias("fingerprints")
    )
    return tiles.select("start", "fingerprints")


def _spanning_links(
    tiles: pa.RecordBatch, masks: list[np.uint64], max_bits: int
) -> pa.RecordBatch:
    """Return edges from each fingerprint to the first one in its component within the tile."""
    tile_sizes = tiles["fingerprints"].value_lengths().to_numpy()
    fingerprints = tiles["fingerprints"].flatten().to_numpy()
    tile_ids, offsets = segment_ids_and_offsets(tile_sizes)
    n_following = tile_sizes[tile_ids] - offsets - 1
    starts = tiles["start"].to_numpy()[tile_ids]
    chain_masks = np.bitwise_or.accumulate(
        [np.roll(masks, -step) for step in range(len(masks))]
    )
    labels = np.arange(len(fingerprints))
    active = np.arange(len(fingerprints))
    for gap in range(1, tile_sizes.max()):
        candidates = active = active[n_following[active] >= gap]
        diff_bits = (fingerprints[candidates] ^ fingerprints[candidates + gap]).view(
            np.uint64
        )
        for length in range(2, min(CHAIN_LENGTH, len(masks)) + 1):
            distances = np.bitwise_count(
                diff_bits & chain_masks[length - 1, starts[candidates]]
            )
            within_threshold = distances <= length * max_bits // len(masks)
            candidates = candidates[within_threshold]
            diff_bits = diff_bits[within_threshold]
        candidates = candidates[np.bitwise_count(diff_bits) <= max_bits]
        labels = _merge_labels(labels, candidates, candidates + gap)
    non_root = labels != np.arange(len(fingerprints))
    return pa.record_batch(
        {"a": fingerprints[non_root], "b": fingerprints[labels[non_root]]}
    )


def _merge_labels(
    labels: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge each pair's sets (union-find). An element's label is the smallest index in its set."""
    while (labels[left] != labels[right]).any():
        roots = labels[left], labels[right]
        np.minimum.at(labels, np.maximum(*roots), np.minimum(*roots))
        while ((grandparents := labels[labels]) != labels).any():
            labels = grandparents
    return labels
