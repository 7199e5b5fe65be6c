from unittest.mock import Mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rarescore.llm import passages
from rarescore.llm.compact_windows import (
    compact_windows,
    rehash,
    shingle_hashes,
    similar_ranges,
    word_hashes,
)
from rarescore.llm.passages import remove_repeated_passages
from rarescore.llm.queries import repeated_passages
from tests.llm.corpus import (
    make_documents,
    sort_tuples,
    edge_case_rows,
    random_text,
    random_words,
)
from tests.support import load, collect_sorted_tuples


def shingles(words):
    return {tuple(words[n : n + 5]) for n in range(len(words) - 4)}


def replace_words_at(words, *positions):
    return [f"edit{n}" if n in positions else word for n, word in enumerate(words)]


def hash_shingles(words):
    return shingle_hashes(word_hashes([" ".join(words).encode()])[0], 5)


def brute_force_near_duplicates(texts):
    """Return duplicate word positions, comparing all texts whose 50-word passages share 3+ MinHashes."""
    texts, removed_positions = [hash_shingles(text) for text in texts], set()
    signatures_by_doc = {}
    for doc_id, text in enumerate(texts):
        if len(text) >= 46:
            hashes = np.column_stack([rehash(text, seed) for seed in range(5)])
            signatures = np.lib.stride_tricks.sliding_window_view(
                hashes, 46, axis=0
            ).min(axis=2)
            for source_id, source_signatures in signatures_by_doc.items():
                if (signatures[:, None] == source_signatures).sum(axis=2).max() >= 3:
                    for start, stop, _ in similar_ranges(
                        text, texts[source_id], 46, 0.8
                    ):
                        removed_positions.update(
                            (doc_id, n) for n in range(start, stop + 4)
                        )
            signatures_by_doc[doc_id] = signatures
    return removed_positions


def assert_complete_and_sound(result_df, texts):
    """Assert that exact repeats are fully removed and each reported repeat is similar to its source."""
    texts = {doc_id: text.encode().lower().split() for doc_id, text in texts}
    first_doc_by_passage = {}
    for row in sorted(result_df.collect()):
        words, repeated_positions = texts[row.doc_id], set()
        for start in range(len(words) - 49):
            passage = hash(tuple(words[start : start + 50]))
            if first_doc_by_passage.setdefault(passage, row.doc_id) < row.doc_id:
                repeated_positions.update(range(start, start + 50))
        removed_positions = {
            n for repeat in row.repeats for n in range(repeat.start, repeat.stop)
        }
        assert repeated_positions <= removed_positions
        assert row.n_removed_words == len(removed_positions)
        remaining_words = [
            word for n, word in enumerate(words) if n not in removed_positions
        ]
        assert row.text.encode().lower().split() == remaining_words
        for start, stop, source_id, similarity in row.repeats:
            passage = shingles(words[start:stop])
            assert stop - start >= 50 and source_id < row.doc_id
            assert (
                len(passage & shingles(texts[source_id])) / len(passage)
                >= similarity
                >= 0.8
            )


@settings(database=None, deadline=None)
@given(st.lists(st.integers(0, 9), max_size=40), st.integers(0, 40), st.integers(1, 8))
def test_each_passage_maps_to_one_window_with_its_min_hash(values, split_index, length):
    ranges = np.array(
        [
            [0, min(split_index, len(values))],
            [min(split_index, len(values)), len(values)],
        ]
    )
    windows = compact_windows(np.array(values, np.uint64) << 32, *ranges.T, length)
    assignments = [
        (start, min_index)
        for min_index, first, last in windows.T
        for start in range(first, last + 1)
    ]
    expected_starts = [
        start for low, high in ranges for start in range(low, high - length + 1)
    ]
    assert sorted(start for start, _ in assignments) == expected_starts
    for start, min_index in assignments:
        assert start <= min_index < start + length
        assert values[min_index] == min(values[start : start + length])


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([b"a", b"\0", b"A" * 7, b" ", b"\r"])).map(b"".join)
    )
)
def test_word_hashes_match_iff_words_are_equal(texts):
    hashes, offsets = word_hashes(texts)
    words = b" ".join(texts).lower().split()
    assert list(np.diff(offsets)) == [len(text.split()) for text in texts]
    assert (
        len(set(zip(words, hashes, strict=True))) == len(set(words)) == len(set(hashes))
    )


def test_window_count_is_bounded_for_single_repeated_shingle():
    windows = compact_windows(
        np.zeros(100_000, np.uint64), np.array([0]), np.array([100_000]), 46
    )
    assert windows.shape[1] <= 2 * 100_000 / 46


@pytest.mark.usefixtures("as_if_large")
def test_detects_exact_duplicate_despite_earlier_partial_match(spark, rng):
    texts = []
    for _ in range(30):
        shared_words = random_words(rng, 52)
        for fragment in (shared_words[6:46], shared_words, shared_words[1:51]):
            texts.append(
                f"{random_text(rng, 80)} {' '.join(fragment)} {random_text(rng, 80)}"
            )
    result_df = remove_repeated_passages(make_documents(spark, enumerate(texts)))
    assert_complete_and_sound(result_df, enumerate(texts))
    assert collect_sorted_tuples(result_df.filter("n_removed_words > 0"), "doc_id") == [
        (n,) for n in range(2, 90, 3)
    ]


@pytest.mark.usefixtures("as_if_large")
def test_detects_near_duplicates_despite_less_similar_variants_and_fragments(
    spark, rng, monkeypatch
):
    # The edits and fragments are synthetic.
    texts = []
    for _ in range(25):
        words = random_words(rng, 60)
        texts += [
            replace_words_at(words, *[20, 40, 30, 10][:n])
            for n in (0, 1, 1, 2, 3, 4, 4)
        ]
        words = random_words(rng, 60)
        for fragment in (
            words[:45],
            words[8:53],
            words[15:],
            words,
            replace_words_at(words, 30),
        ):
            texts.append(
                [f"{len(texts)}-{n}" for n in range(40)]
                + fragment
                + [f"{len(texts)}-end"]
            )
    rows = [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]
    result_df = remove_repeated_passages(make_documents(spark, rows))
    actual = sorted(result_df.collect())
    removed_positions = {
        (row.doc_id, n)
        for row in actual
        for repeat in row.repeats
        for n in range(*repeat[:2])
    }
    expected_positions = brute_force_near_duplicates(texts)
    assert len({doc_id for doc_id, _ in expected_positions}) > 160
    assert (
        sorted({doc_id for doc_id, _ in expected_positions - removed_positions}) == []
    )
    assert_complete_and_sound(result_df, rows)
    monkeypatch.setattr(passages, "BLOCK_WORDS", 100)
    assert (
        sorted(remove_repeated_passages(make_documents(spark, rows)).collect())
        == actual
    )


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.lists(st.integers(0, 12), min_size=1, max_size=30), min_size=2, max_size=6
    )
)
def test_shingle_index_has_no_false_negatives(texts):
    query, *sources = (np.array(text, np.uint64) for text in texts)
    index = passages.ShingleIndex(sources)
    candidates = set(
        index.candidates(query, np.arange(len(query)) - 3, len(sources), 0.6)
    )
    assert candidates >= {
        n
        for n, source in enumerate(sources)
        if any(similar_ranges(query, source, 4, 0.6))
    }


def test_verifies_near_duplicates_only_when_they_cover_new_words(rng, monkeypatch):
    # The edits are synthetic.
    base_words = random_words(rng, 300)
    edit_positions = np.random.default_rng(1).integers(0, 300, (120, 7))
    texts = [
        replace_words_at(base_words, *positions)
        for positions in edit_positions.tolist()
    ]
    hashes = [hash_shingles(words) for words in texts]
    expected = []
    for doc_id, doc_hashes in enumerate(hashes):
        matches = [
            (start, stop + 4, source_id, similarity)
            for source_id in range(doc_id)
            for start, stop, similarity in similar_ranges(
                doc_hashes, hashes[source_id], 46, 0.8
            )
        ]
        expected += [
            (doc_id, 0, repeat) for repeat in passages._filter_new_repeats(matches, [])
        ]
    common_fields = {"text_hash": 0, "region": 0, "groups": [0], "repeats": []}
    members = [
        common_fields
        | {"doc_id": doc_id, "asks": is_query, "words": " ".join(words).encode()}
        for doc_id, words in enumerate(texts)
        for is_query in (True, False)
    ]
    similar_ranges_spy = Mock(wraps=similar_ranges)
    monkeypatch.setattr(passages, "similar_ranges", similar_ranges_spy)
    assert (
        list(passages._verify_peers(passages.STANDARD_SETTINGS, 0, members)) == expected
    )
    assert similar_ranges_spy.call_count <= len(expected) < 10 * len(texts)


def test_handles_near_duplicates_frequent_passages_and_edge_cases(spark, rng):
    passage = random_words(rng, 300)
    repeated_text = random_text(rng, 80)
    long_text = random_text(rng, 50_000)
    lightly_edited, heavily_edited = (
        " ".join(
            "EDIT" if n % step == step // 2 else word for n, word in enumerate(passage)
        )
        for step in (100, 10)
    )
    rows = [
        (0, " ".join(passage)),
        (1, f"Before.\n{lightly_edited.upper()}\nAfter."),
        (2, heavily_edited),
    ]
    rows += [(3, f"{repeated_text} {repeated_text}" + " echo" * 20_000)]
    rows += [(4, f"{long_text} {' '.join(passage[:60])}")]
    rows += [
        (n, f"x{n} {' '.join(passage[100:170])} y{n}") for n in [5, *range(5, 200)]
    ]
    edge_cases = edge_case_rows(rng)
    result_df = remove_repeated_passages(make_documents(spark, rows + edge_cases))
    actual = collect_sorted_tuples(
        result_df, "doc_id", "text", "n_removed_words", "n_borrowers", "is_repeated"
    )
    assert actual == sort_tuples(
        [
            (*rows[0], 0, 197, True),
            (1, "Before.\nAfter.", 300, 0, True),
            (4, f"{long_text} ", 60, 0, True),
            *((n, f"x{n} y{n}", 70, 0, True) for n in [5, *range(5, 200)]),
            *((*row[:2], 0, 0, False) for row in rows[2:4] + edge_cases),
        ]
    )


def test_handles_empty_input(spark):
    assert remove_repeated_passages(make_documents(spark, [])).isEmpty()


def test_deduplicates_passages_in_supplied_documents(spark, supplied_dir):
    texts = load(supplied_dir, "documents").set_index("doc_id").text
    assert_complete_and_sound(repeated_passages(spark, supplied_dir), texts.items())
