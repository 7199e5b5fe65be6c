"""Encode texts word by word, so the tokenizer model runs only once per distinct word.

The ids match the tokenizer's output as long as it drops whitespace, splits off trailing punctuation
and passes each run of letters to its model intact, as WordPiece and end-of-word BPE tokenizers do.
"""

from array import array
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from rarescore.llm.batches import as_objects, iter_slices

# The cache is cleared once its distinct words exceed this many bytes.
MEMO_BYTES = 2**24

# Latin-1 letters. They never combine, so words made of them can be normalised letter by letter.
PLAIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))

CLOSING_MARKS = "!#$%&*,.:;?"

_PROBE = f"\tIt's  a\r\nProbe, 42 times (Naïve) ... {PLAIN_LETTERS}{CLOSING_MARKS} "


def encode_whole(tokenizer: Tokenizer, texts: pa.Array, end_id: int) -> pa.ListArray:
    """Encode each text with the full tokenizer pipeline and append ``end_id``."""
    encodings = (
        tokenizer.encode(text, add_special_tokens=False) for text in as_objects(texts)
    )
    return pa.array(
        [[*encoding.ids, end_id] for encoding in encodings], pa.list_(pa.int32())
    )


class WordEncoder:
    """Tokenizer wrapper that caches packed ids. The cache starts empty and can outlive the encoder."""

    def __init__(self, tokenizer: Tokenizer, memo: dict[str, pa.Array]) -> None:
        self.tokenizer = tokenizer
        self.model = tokenizer.model
        self.memo = memo
        self.model_spelling = {
            ord(letter): self._spell(letter) for letter in PLAIN_LETTERS
        }
        case_variants = PLAIN_LETTERS, PLAIN_LETTERS.lower()
        normalized = (
            letters.translate(self.model_spelling) for letters in case_variants
        )
        self.ignores_case = len(set(normalized)) == 1

    def suits_tokenizer(self) -> bool:
        """Return whether the ids match the tokenizer's on a probe covering every boundary type."""
        added_tokens = (
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        )
        probe = pa.array([_PROBE + " ".join(added_tokens)])
        return self.encode(probe, 0) == encode_whole(self.tokenizer, probe, 0)

    def encode(self, texts: pa.Array, end_id: int) -> pa.ListArray:
        """Return each text's token ids, followed by ``end_id``."""
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.flatten().dictionary_encode()
        _, byte_offsets, data = (
            self._pack_words(dict_encoded.dictionary)
            .take(dict_encoded.indices)
            .buffers()
        )
        token_offsets = (
            np.frombuffer(byte_offsets, np.int32)[words.offsets.to_numpy()] // 4
        )
        ids = np.insert(
            np.frombuffer(data, np.int32, token_offsets[-1]), token_offsets[1:], end_id
        )
        return pa.ListArray.from_arrays(
            token_offsets + np.arange(len(token_offsets)), ids
        )

    def _pack_words(self, words: pa.Array) -> pa.Array:
        """Encode distinct words as packed ids, splitting trailing punctuation off Latin-1 words."""
        is_plain = pc.match_substring_regex(
            words, f"^[{PLAIN_LETTERS}]+[{CLOSING_MARKS}]*$"
        )
        letters = pc.ascii_rtrim(words, CLOSING_MARKS)
        if self.ignores_case:
            letters = pc.utf8_lower(letters)
        prefixes = pc.if_else(is_plain, letters, words)
        suffixes = pc.if_else(is_plain, pc.utf8_ltrim(words, PLAIN_LETTERS), "")
        packed = self._recall(pa.concat_arrays([prefixes, suffixes]).cast(pa.string()))
        return pc.binary_join_element_wise(
            packed[: len(words)], packed[len(words) :], b""
        )

    def _recall(self, pieces: pa.Array) -> pa.Array:
        """Return the cached packed ids for ``pieces``, encoding and caching any misses first."""
        if not self.memo or self.memo["pieces"].nbytes > MEMO_BYTES:
            self.memo.update(
                pieces=pa.array([], pa.string()), packed=pa.array([], pa.binary())
            )
        cached_pieces = self.memo["pieces"]
        dict_encoded = pieces.dictionary_encode()
        # The cache is the larger side of the lookup, so scan it and hash the input instead.
        match_indices = (
            pc.index_in(cached_pieces, dict_encoded.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(dict_encoded.dictionary), -1)
        cache_indices[match_indices[match_indices >= 0]] = np.flatnonzero(
            match_indices >= 0
        )
        misses = dict_encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(cached_pieces) + np.arange(len(misses))
        packed = [
            self.memo["packed"],
            *(self._pack_new(misses[chunk]) for chunk in iter_slices(misses)),
        ]
        self.memo.update(
            pieces=pa.concat_arrays([cached_pieces, misses]),
            packed=pa.concat_arrays(packed),
        )
        return self.memo["packed"].take(cache_indices).take(dict_encoded.indices)

    def _pack_new(self, pieces: pa.Array) -> pa.Array:
        tokenize = self.model.tokenize
        get_id = attrgetter("id")

        def encode_piece(piece: str, is_plain: bool) -> bytes:
            if is_plain:
                return array(
                    "i", map(get_id, tokenize(piece.translate(self.model_spelling)))
                ).tobytes()
            return array(
                "i", self.tokenizer.encode(piece, add_special_tokens=False).ids
            ).tobytes()

        plain_mask = as_objects(
            pc.match_substring_regex(pieces, f"^[{PLAIN_LETTERS}]+$")
        ).tolist()
        return pa.array(
            list(map(encode_piece, as_objects(pieces), plain_mask)), pa.binary()
        )

    def _spell(self, letter: str) -> str:
        """Apply the tokenizer's normalizer and pre-tokenizer to a letter."""
        if normalizer := self.tokenizer.normalizer:
            letter = normalizer.normalize_str(letter)
        pre_tokenizer = self.tokenizer.pre_tokenizer
        pieces = (
            pre_tokenizer.pre_tokenize_str(letter)
            if pre_tokenizer
            else [(letter, None)]
        )
        return "".join(piece for piece, _ in pieces)
