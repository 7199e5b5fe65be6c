import re
from itertools import combinations

import pytest
import xxhash

from rarescore.llm import simhash
from rarescore.llm.graph import connected_components
from rarescore.llm.queries import simhash_groups
from rarescore.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
)
from tests.llm.corpus import make_documents, sort_tuples, edge_case_rows, random_words
from tests.support import collect_sorted_tuples


def reference_simhash(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[n : n + 4]) for n in range(max(len(words) - 3, 1)) if words
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def components(nodes, edges):
    groups = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        merged = groups[a] | groups[b]
        groups |= dict.fromkeys(merged, merged)
    return groups


@pytest.fixture
def rows(rng):
    """Build near-duplicate chains by single-word edits, so each chain's endpoints are dissimilar."""
    variants = []
    for _ in range(3):
        words = random_words(rng, 400)
        for _ in range(25):
            words[rng.randrange(400)] = "OTHER"
            variants.append(" ".join(words))
    rng.shuffle(variants)
    short_texts = [
        "one",
        "ONE",
        "one two three",
        "one\ttwo\n three ",
        "a b c d a b c d",
        "É",
        "é",
    ]
    return [*enumerate(variants + short_texts), *edge_case_rows(rng)]


def expected_groups(rows):
    fingerprints = [(row[0], reference_simhash(row[1])) for row in rows]
    values = {value for _, value in fingerprints}
    groups = components(
        values,
        [pair for pair in combinations(values, 2) if hamming_distance(*pair) <= 4],
    )
    with_id = [(doc_id, value) for doc_id, value in fingerprints if doc_id is not None]
    return [
        (
            doc_id,
            f"{value:016x}",
            min((k for k, v in with_id if v in groups[value]), default=None),
        )
        for doc_id, value in fingerprints
    ]


def test_groups_match_brute_force(spark, rows, tmp_path):
    make_documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_sorted_tuples(simhash_groups(spark, str(tmp_path))) == sort_tuples(
        expected_groups(rows)
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark, rows):
    docs = make_documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    # Two unrelated texts share doc_id 9007, so two groups have that ID.
    groups = {(group,) for *_, group in expected_groups(rows)}
    assert collect_sorted_tuples(deduplicated_df, "doc_id") == sort_tuples(
        [*groups, (9007,)]
    )


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(make_documents(spark, [])).isEmpty()


@pytest.mark.parametrize(
    ("max_bits", "key_parts"), [(0, 1), (1, 2), (4, 1), (4, 12), (7, 3)]
)
def test_skewed_bucket_preserves_connected_components(
    spark, rng, monkeypatch, max_bits, key_parts
):
    monkeypatch.setattr(simhash, "BLOCK_SIZE", 16)
    base_fingerprint = rng.getrandbits(64)
    masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 9)))
        for _ in range(400)
    )
    values = {(base_fingerprint ^ mask) - 2**63 for mask in masks}
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in values], "fingerprint long"
    )
    expected_edges = [
        pair for pair in combinations(values, 2) if hamming_distance(*pair) <= max_bits
    ]
    edges = link_fingerprints(fingerprints_df, max_bits, key_parts).collect()
    assert components(values, edges) == components(values, expected_edges)


def test_connected_components_of_path_and_star_graphs(spark, rng):
    path = rng.sample(range(40), 40)
    edges = [
        *zip(path, path[1:], strict=False),
        *((500, leaf) for leaf in range(100, 300)),
        (7, 7),
    ]
    roots_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    star = [*range(101, 300), 500]
    assert collect_sorted_tuples(roots_df) == [
        *((n, 0) for n in range(1, 40)),
        *((n, 100) for n in star),
    ]
