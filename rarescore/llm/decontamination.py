"""Detect quoted or paraphrased benchmark items in a corpus using latent semantic retrieval.

Each document passage is compared with the benchmark passages by cosine similarity in a latent
space. Similar pairs are only candidates. A document is contaminated if the text around a candidate
shares a long common subsequence with the item, or a shorter one along with the item's answer.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarescore.errors import SettingsError
from rarescore.llm.batches import (
    SPACE,
    as_objects,
    iter_query_blocks,
    normalize_code_points,
    iter_slices,
)
from rarescore.llm.documents import wrap_in_struct, document_key, sanitize_text
from rarescore.llm.latent import (
    PASSAGE_WORDS,
    LatentSpace,
    fit_latent_space,
    term_batches,
)
from rarescore.session import scratch_folder, new_scratch_path, stage_to_parquet

MATCH_FIELDS = "item_id bigint, cosine double, overlap double, has_answer boolean"

# Longer items are split into equal parts for retrieval, then verified with a sliding window of the
# same length as a part, so quoting an excerpt is enough to match.
PART_WORDS = 100

# Maximum span of the common subsequence, as a multiple of the item's length.
MAX_SPAN_RATIO = 1.5

# Items without an answer are treated as completion tasks, with this many final words as the answer.
COMPLETION_WORDS = 3

COSINES_PER_BATCH = 2**18


@dataclass(frozen=True)
class RetrievalSettings:
    """Settings for benchmark item retrieval.

    Attributes:
        rank: Number of dimensions in the latent space.
        power_iterations: Number of extra scans used to refine the SVD.
        min_cosine: Minimum cosine similarity for a pair of passages to be a candidate.
        min_projection: Minimum projection of the document passage onto the item passage, as a
            fraction of the latter's norm. Sharing a single rare word gives a high cosine
            similarity but a small projection.
        min_overlap: Minimum fraction of an item's words that must occur in order.
        min_overlap_with_answer: Minimum overlap when the item's answer appears nearby.
        min_item_words: Shorter items are skipped because they would match by chance.
        block_chars: Approximate number of characters per benchmark block. Bounds the size of the
            vocabulary, the latent space and any other data sent to the tasks.
        seed: Seed for the randomized SVD sketch.
    """

    rank: int = 128
    power_iterations: int = 0
    min_cosine: float = 0.4
    min_projection: float = 0.3
    min_overlap: float = 0.7
    min_overlap_with_answer: float = 0.5
    min_item_words: int = 8
    block_chars: int = 2**19
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.rank, self.min_item_words, self.block_chars) < 1:
            raise SettingsError(
                "the rank, the least item length and the block must be positive"
            )
        if not 0 < self.min_overlap_with_answer <= self.min_overlap <= 1:
            raise SettingsError(
                "overlaps are shares, and that with an answer is the lesser"
            )


STANDARD_SETTINGS = RetrievalSettings()


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: RetrievalSettings = STANDARD_SETTINGS,
) -> DataFrame:
    """Return each row's ``doc_id``, a ``contaminated`` flag, and its benchmark ``matches``.

    The benchmark has ``item_id``, ``text`` and an optional ``answer`` column. Matching ignores
    case, punctuation and whitespace. Null or empty documents are clean, and null or empty items
    never match. Texts are never truncated. Duplicate rows and null ids are preserved, while
    duplicate items are listed once. Other columns are ignored. An empty corpus returns an empty
    result, and an empty benchmark marks every document as clean.
    """
    matches = _find_matches(docs, benchmark, settings)
    match_score = F.struct("overlap", "has_answer", "cosine")
    best_matches = matches.groupBy("identity", "item_id").agg(
        F.max(match_score).alias("best")
    )
    match_list = F.sort_array(F.collect_list(F.struct("item_id", "best.*"))).alias(
        "matches"
    )
    joined = docs.select(document_key()).join(
        best_matches.groupBy("identity").agg(match_list), "identity", "left"
    )
    return joined.selectExpr(
        "identity.doc_id",
        "matches IS NOT NULL AS contaminated",
        "coalesce(matches, array()) AS matches",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: RetrievalSettings = STANDARD_SETTINGS,
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination``, preserving all columns."""
    contaminated = (
        _find_matches(docs, benchmark, settings).select("identity").distinct()
    )
    return (
        wrap_in_struct(docs, document_key())
        .join(contaminated, "identity", "left_anti")
        .select("row.*")
    )


def split_words(texts: Sequence[str]) -> pa.ListArray:
    """Split texts into lowercase alphanumeric words."""
    code_points = normalize_code_points("".join(f" {text}" for text in texts), "LMN")
    is_space = code_points == SPACE
    word_boundaries = np.flatnonzero(is_space[:-1] & ~is_space[1:])
    offsets = np.searchsorted(
        word_boundaries, np.cumsum([0, *(len(text) + 1 for text in texts)])
    )
    normalized = pa.array([code_points.tobytes().decode("utf-32-le").strip()])
    return pa.ListArray.from_arrays(
        offsets, pc.ascii_split_whitespace(normalized).flatten()
    )


class BenchmarkItem:
    """A benchmark item, or one part of a long item, encoded as term ids.

    A part's ``context`` is the part plus the item's words on either side, used for sliding-window
    matching.
    """

    def __init__(
        self,
        item_id: int | None,
        terms: np.ndarray,
        answer: list[int],
        context: Sequence[int] = (),
    ) -> None:
        self.item_id = item_id
        self.terms = terms
        self.answer = answer
        context = context or terms.tolist()
        self.n_places = len(context)
        self.places: dict[int, int] = {}
        for position, term in enumerate(context):
            self.places[term] = self.places.get(term, 0) | 1 << position

    def overlap(self, terms: list[int], min_overlap: float) -> float:
        """Return the largest fraction of the item that occurs in order in any window of ``terms``.

        A part is tested at every offset within its context. Returns 0 early if an upper bound on
        the overlap is below ``min_overlap``.
        """
        masks = [self.places.get(term, 0) for term in terms]
        size = len(self.terms)
        best_length = 0
        max_span = math.ceil(MAX_SPAN_RATIO * len(self.terms))
        if self._common_length(masks, self.n_places) / size < min_overlap:
            return 0.0
        shifts = range(self.n_places - size + 1)
        full_mask = (1 << size) - 1
        shifted = ([mask >> shift & full_mask for mask in masks] for shift in shifts)
        candidates = [
            (self._common_length(part_masks, size), part_masks)
            for part_masks in shifted
        ]
        for upper_bound, part_masks in sorted(candidates, reverse=True):
            if upper_bound <= best_length or upper_bound / size < min_overlap:
                break
            for start, mask in enumerate(part_masks):
                if mask and best_length < upper_bound:
                    best_length = max(
                        best_length,
                        self._common_length(part_masks[start : start + max_span], size),
                    )
        return best_length / size

    def is_answered_in(self, terms: list[int]) -> bool:
        """Return whether the answer occurs as a contiguous sequence in ``terms``."""
        return any(
            terms[i : i + len(self.answer)] == self.answer for i in range(len(terms))
        )

    @staticmethod
    def _common_length(masks: list[int], size: int) -> int:
        """Return the longest common subsequence length (bit-parallel; Crochemore et al., 2001)."""
        row = full_mask = (1 << size) - 1
        for mask in filter(None, masks):
            row = (row + (row & mask) | row & ~mask) & full_mask
        return size - row.bit_count()


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, settings: RetrievalSettings
) -> DataFrame:
    """Match all documents against the benchmark, one block of items at a time."""
    spark = docs.sparkSession
    results_path = new_scratch_path(docs.sparkSession)
    schema = (
        f"{docs.select(document_key()).schema.toNullable().toDDL()}, {MATCH_FIELDS}"
    )
    spark.createDataFrame([], schema).limit(0).write.parquet(results_path)
    answer = sanitize_text("answer") if "answer" in benchmark.columns else F.lit("")
    items = benchmark.select(
        F.col("item_id").cast("bigint"), sanitize_text(), answer
    ).distinct()
    items = items.toDF("item_id", "text", "answer")
    sized_items = items.selectExpr("*", "1 + length(text) + length(answer) AS size")
    for block in iter_query_blocks(
        sized_items, ["item_id", "text", "answer"], settings.block_chars
    ):
        vocabulary, parts = _encode_items(block, settings.min_item_words)
        if not parts:
            continue
        with scratch_folder(spark) as scratch_dir:
            encoded_docs = docs.select(
                document_key(), _encode_terms(sanitize_text(), vocabulary)
            )
            corpus = stage_to_parquet(encoded_docs, f"{scratch_dir}/terms")
            part_terms = [part.terms for part in parts]
            space = fit_latent_space(
                corpus,
                part_terms,
                len(vocabulary),
                settings.rank,
                settings.power_iterations,
                settings.seed,
            )
            matches = _search(corpus, space, parts, settings, schema)
            matches.write.mode("append").parquet(results_path)
    return spark.read.schema(schema).parquet(results_path)


def _encode_items(
    block: pa.Table, min_words: int
) -> tuple[list[str], list[BenchmarkItem]]:
    """Build a block's vocabulary and encode its items, reserving id 0 for unknown words."""
    texts = split_words(block["text"].to_pylist()).to_pylist()
    answers = split_words(block["answer"].to_pylist()).to_pylist()
    vocabulary = sorted({"", *chain(*texts, *answers)})
    term_ids = {word: term_id for term_id, word in enumerate(vocabulary)}
    return vocabulary, [
        BenchmarkItem(
            item_id,
            part,
            [term_ids[word] for word in answer or words[-COMPLETION_WORDS:]],
            context,
        )
        for item_id, words, answer in zip(
            block["item_id"].to_pylist(), texts, answers, strict=True
        )
        if len(words) >= min_words
        for part, context in _split_item([term_ids[word] for word in words])
    ]


def _split_item(terms: list[int]) -> Iterator[tuple[np.ndarray, list[int]]]:
    """Yield an item's parts, each with a context covering all overlapping windows of its length."""
    start = 0
    for part in np.array_split(terms, -(-len(terms) // PART_WORDS)):
        yield part, terms[max(start - len(part) + 1, 0) : start + 2 * len(part) - 1]
        start += len(part)


def _encode_terms(text: Column, vocabulary: list[str]) -> Column:
    vocab_array = pa.array(vocabulary)
    dtype = np.min_scalar_type(len(vocabulary))

    @F.arrow_udf("binary")
    def to_term_ids(texts: pa.Array) -> pa.Array:
        encoded = []
        for chunk in iter_slices(texts):
            words = split_words(as_objects(texts[chunk]))
            terms = (
                pc.index_in(words.values, vocab_array)
                .fill_null(0)
                .to_numpy()
                .astype(dtype)
            )
            encoded += [
                doc_terms.tobytes()
                for doc_terms in np.split(terms, words.offsets.to_numpy())[1:-1]
            ]
        return pa.array(encoded, pa.binary())

    return to_term_ids(text).alias("terms")


def _search(
    corpus: DataFrame,
    space: LatentSpace,
    items: list[BenchmarkItem],
    settings: RetrievalSettings,
    schema: str,
) -> DataFrame:
    """Retrieve and verify candidates in one scan, while each document's terms are in memory."""
    item_passages, item_vectors, item_norms = space.embed(
        [item.terms for item in items]
    )
    batch_size = max(1, COSINES_PER_BATCH // len(item_vectors))

    def iter_candidates(
        texts: list[np.ndarray],
    ) -> Iterator[tuple[int, int, int, float]]:
        passages, vectors, norms = space.embed(texts)
        for offset in range(0, len(vectors), batch_size):
            cosines = vectors[offset : offset + batch_size] @ item_vectors.T
            doc_idx, item_idx = np.divmod(
                np.flatnonzero(cosines >= settings.min_cosine), cosines.shape[1]
            )
            cosines = cosines[doc_idx, item_idx]
            doc_idx = doc_idx + offset
            is_candidate = (
                cosines * norms[doc_idx]
                >= settings.min_projection * item_norms[item_idx]
            )
            columns = (
                passages.owners[doc_idx],
                passages.starts[doc_idx],
                item_passages.owners[item_idx],
                cosines,
            )
            yield from zip(
                *(column[is_candidate].tolist() for column in columns), strict=True
            )

    def iter_verified_matches(texts: list[np.ndarray]) -> Iterator[tuple]:
        for row, start, item_idx, cosine in iter_candidates(texts):
            item = items[item_idx]
            margin = math.ceil(MAX_SPAN_RATIO * len(item.terms)) + len(item.answer)
            window = texts[row][
                max(start - margin, 0) : start + PASSAGE_WORDS + margin
            ].tolist()
            overlap = item.overlap(window, settings.min_overlap_with_answer)
            if overlap >= settings.min_overlap_with_answer:
                has_answer = item.is_answered_in(window)
                if has_answer or overlap >= settings.min_overlap:
                    yield row, item.item_id, min(cosine, 1.0), overlap, has_answer

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in term_batches(batches, len(space.idf)):
            if matches := list(iter_verified_matches(texts)):
                rows, item_ids, *metrics = map(list, zip(*matches, strict=True))
                yield pa.record_batch(
                    [
                        batch["identity"].take(rows),
                        pa.array(item_ids, pa.int64()),
                        *metrics,
                    ],
                    names=["identity", "item_id", "cosine", "overlap", "has_answer"],
                )

    return corpus.mapInArrow(search_partition, schema)
