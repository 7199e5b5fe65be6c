"""Count greedy WordPiece tokens in linear time (LinMaxMatch; Song et al., 2021).

The vocabulary is stored as a trie with two roots, one for word-initial pieces and one for
continuation pieces. When a character has no transition, the node's failure link gives the state
that greedy matching would reach after popping its longest matching pieces, and a stored count gives
the number popped. Matching never backtracks or materialises the tokens.
"""

import string
from collections import deque
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarescore.llm.batches import SPACE, as_objects, iter_slices
from rarescore.llm.documents import sanitize_text

# Words are split on whitespace, and each punctuation mark or Han character is a separate word.
STANDALONE_CHAR_PATTERN = regex.compile(
    rf"[\p{{P}}\p{{Han}}{regex.escape(string.punctuation)}]"
)

WORD_START, CONTINUATION, NOWHERE = 0, 1, -1

COUNTS = ("n_words", "n_tokens", "n_unknown")

# Bytes of text processed per slice. Larger slices have a lower proportion of distinct words.
SLICE_BYTES = 2**23

# Words up to this length use vectorised matching; longer words are matched one at a time.
LOCKSTEP_CHARS = 64

_CODE_BITS = 21


class PieceCounter:
    """Token-counting automaton for a WordPiece vocabulary, where "##" marks a continuation."""

    def __init__(self, pieces: Iterable[str]) -> None:
        self.edges: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._insert(piece) for piece in pieces}
        self.failure = [NOWHERE] * len(self.edges)
        self.popped = [0] * len(self.edges)
        queue = deque([WORD_START, CONTINUATION])
        while queue:
            parent = queue.popleft()
            for char, node in self.edges[parent].items():
                queue.append(node)
                if node in terminal_nodes:
                    self.failure[node], self.popped[node] = CONTINUATION, 1
                else:
                    self.failure[node], popped = self._follow(
                        self.failure[parent], char
                    )
                    self.popped[node] = self.popped[parent] + popped
        transitions = sorted(
            (parent << _CODE_BITS | ord(char), node)
            for parent, edges in enumerate(self.edges)
            for char, node in edges.items()
        )
        keys, children = zip(
            *transitions, (len(self.edges) << _CODE_BITS, NOWHERE), strict=True
        )
        self.tables = tuple(map(np.array, (keys, children, self.failure, self.popped)))

    def count(self, word: str) -> int | None:
        """Return the number of pieces in a word, or None if greedy matching fails."""
        node, total = WORD_START, 0
        for char in word:
            node, popped = self._follow(node, char)
            total += popped
        while node > CONTINUATION:
            node, total = self.failure[node], total + self.popped[node]
        return None if node == NOWHERE else total

    def count_all(
        self, codes: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> np.ndarray:
        """Count the pieces in each word, given as a range of code points; 0 if matching fails."""
        keys, children, failure, popped = self.tables
        counts = np.zeros(len(starts), np.int64)
        is_long = stops - starts > LOCKSTEP_CHARS
        for word_id in np.flatnonzero(is_long):
            word = codes[starts[word_id] : stops[word_id]].tobytes().decode("utf-32-le")
            counts[word_id] = self.count(word) or 0
        word_ids = np.flatnonzero(~is_long)
        nodes = np.full(len(word_ids), WORD_START)
        offsets = starts[word_ids]
        stops = stops[word_ids]
        while len(word_ids):
            lookup_keys = nodes << _CODE_BITS | codes.take(offsets, mode="clip")
            edges = np.searchsorted(keys, lookup_keys)
            has_edge = (keys[edges] == lookup_keys) & (offsets < stops)
            counts[word_ids] += popped[nodes] * ~has_edge
            nodes = np.where(has_edge, children[edges], failure[nodes])
            offsets = offsets + has_edge
            counts[word_ids[nodes == NOWHERE]] = 0
            active = np.flatnonzero(
                (nodes > CONTINUATION) | (nodes != NOWHERE) & (offsets < stops)
            )
            word_ids = word_ids[active]
            nodes = nodes[active]
            offsets = offsets[active]
            stops = stops[active]
        return counts

    def _insert(self, piece: str) -> int:
        is_continuation = piece.startswith("##") and len(piece) > 2
        node = CONTINUATION if is_continuation else WORD_START
        for char in piece[2:] if is_continuation else piece:
            node = self.edges[node].setdefault(char, len(self.edges))
            if node == len(self.edges):
                self.edges.append({})
        return node

    def _follow(self, node: int, char: str) -> tuple[int, int]:
        """Return the next node for a character and the number of pieces popped to reach it."""
        popped = 0
        while node != NOWHERE:
            if child := self.edges[node].get(char):
                return child, popped
            node, popped = self.failure[node], popped + self.popped[node]
        return NOWHERE, popped


def read_sentencepiece_vocabulary(path: str) -> list[str]:
    """Read the non-special pieces of a SentencePiece model in WordPiece notation."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    special_checks = (model.is_unknown, model.is_control, model.is_byte)
    regular_ids = [
        i
        for i in range(model.get_piece_size())
        if not any(check(i) for check in special_checks)
    ]
    pieces = map(model.id_to_piece, regular_ids)
    return [
        piece[1:] if piece[0] == "▁" else f"##{piece}"
        for piece in pieces
        if piece.strip("▁")
    ]


def count_tokens(docs: DataFrame, pieces: Iterable[str]) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, ``n_tokens`` and ``n_unknown``, without a shuffle.

    A word that cannot be tokenised counts as one unknown token. Matching is case-sensitive, with no
    limit on text or word length. Null or blank text has counts of 0. Duplicate rows and null ids
    are preserved, other columns are ignored, and empty input produces an empty result.
    """
    counter = PieceCounter(pieces)

    @F.arrow_udf(", ".join(f"{name} bigint" for name in COUNTS))
    def count_pieces(texts: pa.Array) -> pa.Array:
        chunks = (texts[text_slice] for text_slice in iter_slices(texts, SLICE_BYTES))
        counts = np.hstack([_count_texts(counter, chunk) for chunk in chunks])
        return pa.StructArray.from_arrays(list(counts), COUNTS)

    counts_df = docs.select("doc_id", count_pieces(sanitize_text()).alias("counts"))
    return counts_df.select("doc_id", "counts.*")


def _count_texts(counter: PieceCounter, texts: pa.Array) -> list[np.ndarray]:
    """Compute counts once per distinct whitespace-delimited span, then sum them per text."""
    spans = pc.utf8_split_whitespace(texts)
    encoded = spans.flatten().dictionary_encode()
    joined = " ".join(["", *as_objects(encoded.dictionary), ""])
    codes = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    distinct_codes = np.flatnonzero(np.bincount(codes)).tolist()
    is_space = codes == SPACE
    standalone_codes = [
        code for code in distinct_codes if STANDALONE_CHAR_PATTERN.match(chr(code))
    ]
    is_delimiter = is_space | np.isin(codes, standalone_codes)
    boundaries = np.flatnonzero(is_delimiter[:-1] | is_delimiter[1:]) + 1
    starts = boundaries[~is_space[boundaries]]
    stops = boundaries[~is_space[boundaries - 1]]
    n_pieces = counter.count_all(codes, starts, stops)
    span_ids = is_space.cumsum()[starts] - 1

    def sum_per_text(per_word: np.ndarray) -> np.ndarray:
        per_span = np.bincount(span_ids, per_word, len(encoded.dictionary))
        totals = np.r_[
            0, per_span.astype(np.int64).take(encoded.indices.to_numpy()).cumsum()
        ]
        return np.diff(totals[spans.offsets.to_numpy()])

    return list(
        map(
            sum_per_text,
            (np.ones(len(n_pieces)), np.maximum(n_pieces, 1), n_pieces == 0),
        )
    )
