import os

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from rarescore.llm.queries import word_piece_counts
from rarescore.llm.wordpiece import (
    PieceCounter,
    count_tokens,
    read_sentencepiece_vocabulary,
)
from tests.llm.corpus import SYLLABLES, make_documents, sort_tuples, edge_case_rows
from tests.support import load, collect_sorted_tuples


def greedy_token_count(word, vocabulary):
    count = 0
    while word:
        prefix = "##" if count else ""
        length = next(
            (n for n in range(len(word), 0, -1) if prefix + word[:n] in vocabulary), 0
        )
        if not length:
            return None
        word, count = word[length:], count + 1
    return count


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.sets(st.text("ab", min_size=1, max_size=5), min_size=2),
    st.sets(st.text("ab", min_size=1, max_size=4), min_size=2),
    st.lists(st.text("ab", max_size=12), min_size=5),
)
def test_automaton_counts_match_greedy_reference(
    initial_pieces, continuation_pieces, words
):
    vocabulary = initial_pieces | {f"##{piece}" for piece in continuation_pieces}
    counter = PieceCounter(vocabulary)
    expected = [greedy_token_count(word, vocabulary) for word in words]
    assert [counter.count(word) for word in words] == expected
    code_points = np.frombuffer("".join([*words, "a"]).encode("utf-32-le"), "<u4")
    offsets = np.cumsum([0, *map(len, words)])
    assert list(counter.count_all(code_points, offsets[:-1], offsets[1:])) == [
        n or 0 for n in expected
    ]


def test_counts_match_wordpiece_tokenizer(spark, supplied_dir):
    vocabulary = read_sentencepiece_vocabulary(
        f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    )
    token_ids = {piece: n for n, piece in enumerate(["[UNK]", *vocabulary])}
    tokenizer = Tokenizer(models.WordPiece(token_ids, max_input_chars_per_word=10**6))
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    docs = load(supplied_dir, "documents")
    assert collect_sorted_tuples(word_piece_counts(spark, supplied_dir)) == sorted(
        (doc_id, len(set(encoded.word_ids)), len(encoded), encoded.ids.count(0))
        for doc_id, encoded in zip(
            docs.doc_id, tokenizer.encode_batch(list(docs.text)), strict=True
        )
    )


def test_handles_edge_case_rows_and_empty_input(spark, rng):
    vocabulary = [
        prefix + syllable for prefix in ("", "##") for syllable in SYLLABLES["aa"]
    ]
    rows = edge_case_rows(rng)
    unknown_counts = {9003: 8, 9008: 16}

    def get_expected_counts(doc_id, text, *_):
        words = (text or "").split()
        in_vocab_counts = len(words), len("".join(words)) // 2, 0
        return doc_id, *(
            (unknown_counts[doc_id],) * 3
            if doc_id in unknown_counts
            else in_vocab_counts
        )

    counts_df = count_tokens(make_documents(spark, rows), vocabulary)
    assert collect_sorted_tuples(counts_df) == sort_tuples(
        get_expected_counts(*row) for row in rows
    )
    assert count_tokens(make_documents(spark, []), vocabulary).isEmpty()
