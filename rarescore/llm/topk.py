"""Exact top-k inner-product search by distributed histogram selection.

Tasks score their rows against a block of queries and emit histograms instead of raw scores. The
merged histogram identifies the bin containing each query's k-th score, and each subsequent pass
subdivides that bin until it covers a single value. A final pass keeps the rows scoring at least that
value. No vectors are shuffled, and each task emits about k rows per query per pass, regardless of
how many rows it scores or how many of them tie.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rarescore.errors import InputError, SettingsError
from rarescore.llm.batches import iter_query_blocks, segment_ids_and_offsets
from rarescore.session import new_scratch_path

SCHEMA = "query_id bigint, rank int, vec_id bigint, score bigint"

# Each pass narrows the range of the k-th score by this many bits.
BIN_BITS = 9

# Number of scores a task holds in memory at a time.
SCORES_PER_BATCH = 2**18

# Values a task stores per query in addition to its vector: one for each histogram bin.
QUERY_OVERHEAD = 2**BIN_BITS + 1


def quantize(
    embeddings: DataFrame, scale: int = 1024, column: str = "embedding"
) -> DataFrame:
    """Return ``vec_id`` and an integer ``vector`` with components ``floor(scale * x)``.

    The vector is null if the embedding is null or has a null or non-finite component.
    """
    is_finite = F.forall(column, lambda x: F.abs(x) < float("inf"))
    vector = F.transform(column, lambda x: F.floor(scale * x.cast("double")))
    return embeddings.select("vec_id", F.when(is_finite, vector).alias("vector"))


def top_k(
    candidates: DataFrame, queries: DataFrame, k: int = 10, block_values: int = 2**22
) -> DataFrame:
    """Return the ``rank``, ``vec_id`` and ``score`` of the top-k inner products per ``query_id``.

    Both inputs need a ``vec_id`` and an integer ``vector``. Candidates with the query's own id are
    excluded; if fewer than ``k`` remain, all are returned. Ties are broken by ascending id. Rows
    with a null id, vector or component are dropped. Shorter vectors are zero-padded. Duplicate
    candidates are ranked separately, while queries are deduplicated. Other columns are ignored, and
    empty input returns an empty result. Raises ``InputError`` if scores could overflow 62 bits.

    Queries are processed in blocks, sized so that a task holds about ``block_values`` 8-byte values.
    """
    if k < 1:
        raise SettingsError(f"k must be at least 1, got {k}")
    spark = candidates.sparkSession
    candidates = _filter_valid_vectors(candidates)
    max_abs_expr = "greatest(double(array_max(vector)), -double(array_min(vector)))"
    max_abs_component = candidates.selectExpr(f"max({max_abs_expr})").first()[0] or 0.0
    sized_queries = (
        _filter_valid_vectors(queries)
        .distinct()
        .withColumn("size", F.size("vector") + QUERY_OVERHEAD)
    )
    results_path = new_scratch_path(spark)
    spark.createDataFrame([], SCHEMA).limit(0).write.parquet(results_path)
    for table in iter_query_blocks(sized_queries, ["vec_id"], block_values):
        block = _QueryBlock.of(
            table.combine_chunks().to_batches()[0], max_abs_component
        )
        neighbors = _select_top_k(
            candidates, block, _kth_scores(candidates, block, k), k
        )
        neighbors.write.mode("append").parquet(results_path)
    return spark.read.schema(SCHEMA).parquet(results_path)


@dataclass(frozen=True)
class _QueryBlock:
    """A block of queries that fits in task memory, with an upper bound on their absolute scores."""

    ids: np.ndarray
    vectors: np.ndarray
    bound: int

    @classmethod
    def of(cls, queries: pa.RecordBatch, max_abs_component: float) -> "_QueryBlock":
        vectors = _to_padded_matrix(
            queries["vector"], queries["vector"].value_lengths().to_numpy().max()
        )
        max_abs_score = (
            np.abs(vectors.astype(float)).sum(axis=1).max() * max_abs_component
        )
        bound = int(1.001 * max_abs_score) + 1
        if bound >= 2**61:
            raise InputError(
                "the vectors' components are too large for 64-bit inner products"
            )
        # float64 multiplication is much faster, and is exact as long as every sum fits in 53 bits.
        exact_dtype = np.float64 if bound < 2**53 else np.int64
        return cls(queries["vec_id"].to_numpy(), vectors.astype(exact_dtype), bound)

    def hits(
        self, batches: Iterator[pa.RecordBatch], thresholds: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield query indices, vector ids and scores for rows that meet each query's threshold."""
        chunk_size = max(1, SCORES_PER_BATCH // max(self.vectors.shape))
        for batch in batches:
            for offset in range(0, len(batch), chunk_size):
                chunk = batch.slice(offset, chunk_size)
                vectors = _to_padded_matrix(chunk["vector"], self.vectors.shape[1])
                scores = (vectors.astype(self.vectors.dtype) @ self.vectors.T).astype(
                    np.int64
                )
                ids = chunk["vec_id"].to_numpy()
                row_idx, query_idx = np.nonzero(
                    (scores >= thresholds) & (ids[:, None] != self.ids)
                )
                yield query_idx, ids[row_idx], scores[row_idx, query_idx]


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    valid = df.filter("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
    return valid.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(vector AS array<bigint>) AS vector"
    )


def _to_padded_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Stack vectors into a matrix, zero-padding or truncating each to ``width``.

    Truncation is safe because components beyond the query width cannot affect a score.
    """
    row_idx, col_idx = segment_ids_and_offsets(vectors.value_lengths().to_numpy())
    matrix = np.zeros((len(vectors), width), np.int64)
    in_bounds = col_idx < width
    matrix[row_idx[in_bounds], col_idx[in_bounds]] = vectors.flatten().to_numpy()[
        in_bounds
    ]
    return matrix


def _kth_scores(candidates: DataFrame, block: _QueryBlock, k: int) -> np.ndarray:
    """Find each query's k-th highest score, or a value below all scores if it has fewer than k."""
    thresholds = np.full(len(block.ids), -block.bound)
    window = Window.partitionBy("query").orderBy(F.desc("bin"))
    for shift in reversed(range(0, (2 * block.bound).bit_length(), BIN_BITS)):
        bin_counts = (
            _histograms(candidates, block, thresholds, shift, k)
            .groupBy("query", "bin")
            .sum("n")
        )
        eligible_bins = bin_counts.withColumn(
            "above", F.sum("sum(n)").over(window)
        ).filter(f"above >= {k}")
        kth_bins = (
            eligible_bins.groupBy("query").agg(F.max("bin").alias("bin")).toArrow()
        )
        thresholds[kth_bins["query"].to_numpy()] += kth_bins["bin"].to_numpy() << shift
    return thresholds


def _histograms(
    candidates: DataFrame,
    block: _QueryBlock,
    thresholds: np.ndarray,
    shift: int,
    k: int,
) -> DataFrame:
    """Build per-partition score histograms with bins of width ``2 ** shift``.

    Bins start at each query's threshold, and the last bin has no upper bound.
    """
    n_bins = 2**BIN_BITS + 1

    def build_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(thresholds), n_bins), np.int64)
        for query_idx, _, scores in block.hits(batches, thresholds):
            bins = np.minimum((scores - thresholds[query_idx]) >> shift, n_bins - 1)
            np.add.at(counts.reshape(-1), query_idx * n_bins + bins, 1)
        # A bin with k scores above it in this partition alone cannot contain the global k-th score.
        n_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
        query_idx, bins = np.nonzero((counts > 0) & (n_above < k))
        yield pa.record_batch(
            {"query": query_idx, "bin": bins, "n": counts[query_idx, bins]}
        )

    return candidates.mapInArrow(build_histograms, "query bigint, bin bigint, n bigint")


def _select_top_k(
    candidates: DataFrame, block: _QueryBlock, thresholds: np.ndarray, k: int
) -> DataFrame:
    """Rank the rows at or above the k-th score, first breaking ties within each partition."""

    def select_local_top_k(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        top_hits = np.zeros((3, 0), np.int64)
        for hits in block.hits(batches, thresholds):
            if len(hits[0]):
                query_idx, ids, scores = top_hits = np.hstack([top_hits, hits])
                top_hits = top_hits[:, np.lexsort((ids, -scores, query_idx))]
                top_hits = top_hits[
                    :, segment_ids_and_offsets(np.bincount(query_idx))[1] < k
                ]
        query_idx, ids, scores = top_hits
        yield pa.record_batch(
            {
                "query": query_idx,
                "query_id": block.ids[query_idx],
                "vec_id": ids,
                "score": scores,
            }
        )

    local_top_k = candidates.mapInArrow(
        select_local_top_k, "query bigint, query_id bigint, vec_id bigint, score bigint"
    )
    rank = F.row_number().over(
        Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    )
    return local_top_k.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        f"rank <= {k}"
    )
