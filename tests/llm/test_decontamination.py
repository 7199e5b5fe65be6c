import math

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from rarescore.llm.decontamination import (
    BenchmarkItem,
    RetrievalSettings,
    drop_contaminated,
    find_contamination,
    split_words,
)
from rarescore.llm.latent import Passages, fit_latent_space
from rarescore.llm.queries import benchmark_contamination
from tests.llm.corpus import (
    make_documents,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
    random_words,
)
from tests.support import load, collect_sorted_tuples

ITEM_SCHEMA = "item_id long, text string, answer string"

TERMS = st.lists(st.integers(1, 5), min_size=1, max_size=20)


def lcs_length(first, second):
    row = [0] * (len(second) + 1)
    for term in first:
        prev_row, row = row, [0]
        for n, other_term in enumerate(second):
            row.append(
                prev_row[n] + 1 if term == other_term else max(prev_row[n + 1], row[n])
            )
    return row[-1]


def replace_random_words(rng, words, fraction):
    replaced_indices = set(rng.sample(range(len(words)), int(fraction * len(words))))
    return " ".join(
        f"synonym{n}" if n in replaced_indices else word for n, word in enumerate(words)
    )


def embed_in_random_text(rng, passage):
    return f"{random_text(rng, rng.randrange(200))} {passage} {random_text(rng, rng.randrange(200))}"


@settings(database=None, deadline=None)
@given(TERMS, TERMS)
def test_overlap_matches_max_lcs_over_sliding_windows(item_terms, doc_terms):
    window_size = math.ceil(1.5 * len(item_terms))
    max_lcs = max(
        lcs_length(item_terms, doc_terms[start : start + window_size])
        for start in range(len(doc_terms))
    )
    assert BenchmarkItem(0, np.array(item_terms), []).overlap(
        doc_terms, 0
    ) == max_lcs / len(item_terms)


def test_split_words_returns_alphanumeric_tokens():
    texts = ["“Éa”—b2\xa0c.", "", "?!", "x"]
    assert split_words(texts).to_pylist() == [["éa", "b2", "c"], [], [], ["x"]]
    assert split_words(["", "."]).to_pylist() == [[], []]


def test_randomized_basis_spans_leading_singular_vectors(spark):
    np_rng = np.random.default_rng(2)
    topics = [np.arange(1 + 12 * n, 13 + 12 * n, dtype=np.uint8) for n in range(3)]
    texts = [np_rng.choice(topics[n % 3], 80) for n in range(30)]
    corpus_df = spark.createDataFrame(
        [(text.tobytes(),) for text in texts], "terms binary"
    )
    latent_space = fit_latent_space(
        corpus_df, topics, n_terms=37, rank=3, power_iterations=1
    )
    matrix = Passages.of(texts, latent_space.idf).times(np.eye(37, dtype=np.float32))
    exact_basis = np.linalg.svd(matrix)[2][:3]
    assert matrix.shape == (30 * 3, 37)
    np.testing.assert_allclose(
        np.linalg.svd(exact_basis @ latent_space.basis, compute_uv=False), 1, atol=0.01
    )


def test_detects_paraphrases_with_far_more_items_than_dimensions(spark, rng):
    items = [random_words(rng, rng.randint(12, 90)) for _ in range(400)]
    rows = [
        (n, embed_in_random_text(rng, replace_random_words(rng, item, 0.2 * (n % 2))))
        for n, item in enumerate(items)
    ]
    rows += [(n, random_text(rng, 300)) for n in range(400, 700)]
    benchmark_rows = [(n, " ".join(item), None) for n, item in enumerate(items)]
    contaminated_rows = (
        find_contamination(
            make_documents(spark, rows),
            spark.createDataFrame(benchmark_rows, ITEM_SCHEMA),
            RetrievalSettings(block_chars=70_000),
        )
        .where("contaminated")
        .collect()
    )
    assert all(
        [match.item_id for match in row.matches] == [row.doc_id]
        for row in contaminated_rows
    )
    assert sum(row.doc_id % 2 == 0 for row in contaminated_rows) == 200
    assert sum(row.doc_id % 2 == 1 for row in contaminated_rows) >= 0.97 * 200


def test_handles_answers_long_items_and_edge_cases(spark, rng):
    question = random_words(rng, 40)
    long_item = random_words(rng, 500)
    question_text = " ".join(question)
    items = [
        (1, question_text, "Forty-two"),
        (1, question_text, "Forty-two"),
        (2, " ".join(long_item), None),
    ]
    items += [(3, None, None), (4, "", "lo"), (None, "ka lo", None)]
    benchmark_df = with_conflicting_columns(spark.createDataFrame(items, ITEM_SCHEMA))
    paraphrase = replace_random_words(rng, question, 0.4)
    contaminated_rows = [
        (1, embed_in_random_text(rng, ",\n".join(question).upper())),
        (2, embed_in_random_text(rng, f"{paraphrase}? It is forty two.")),
        (3, embed_in_random_text(rng, " ".join(long_item[190:320]))),
        (4, f"{random_text(rng, 50_000)} {question_text}"),
        (None, question_text),
    ]
    clean_rows = [
        (5, embed_in_random_text(rng, paraphrase)),
        (6, embed_in_random_text(rng, " ".join(reversed(question)))),
        *edge_case_rows(rng),
    ]
    docs_df = make_documents(spark, contaminated_rows + clean_rows)
    actual = find_contamination(docs_df, benchmark_df).collect()
    assert len(actual) == len(contaminated_rows + clean_rows)
    assert {
        row.doc_id: [
            (match.item_id, match.overlap, match.has_answer) for match in row.matches
        ]
        for row in actual
        if row.contaminated
    } == {
        1: [(1, 1.0, False)],
        2: [(1, 0.6, True)],
        3: [(2, 1.0, False)],
        4: [(1, 1.0, False)],
        None: [(1, 1.0, False)],
    }
    assert collect_sorted_tuples(
        drop_contaminated(docs_df, benchmark_df)
    ) == collect_sorted_tuples(make_documents(spark, clean_rows))


def test_overlap_is_independent_of_quote_position_in_long_item(spark, rng):
    long_item = random_words(rng, 200)
    spans = [(31, 169), *((start, start + 70) for start in range(0, 131, 5))]
    quotes = [" ".join(long_item[start:stop]) for start, stop in spans]
    # The paraphrase is synthetic. The last quote is one word too short to match.
    quotes += [
        replace_random_words(rng, long_item[50:150], 0.2),
        " ".join(long_item[65:134]),
    ]
    texts = [
        f"{random_text(rng, 90, 'bb')} {quote} {random_text(rng, 90, 'bb')}"
        for quote in quotes
    ]
    benchmark_df = spark.createDataFrame(
        [(1, " ".join(long_item), "Forty-two")], ITEM_SCHEMA
    )
    result_df = find_contamination(
        make_documents(spark, enumerate(texts)), benchmark_df
    )
    overlaps = [
        [match.overlap for match in row.matches] for row in sorted(result_df.collect())
    ]
    assert overlaps == [[1.0], *[[0.7]] * 27, [0.8], []]


def test_handles_empty_inputs(spark, rng):
    benchmark_df = spark.createDataFrame([(1, random_text(rng, 20), None)], ITEM_SCHEMA)
    assert find_contamination(make_documents(spark, []), benchmark_df).isEmpty()
    result_df = find_contamination(
        make_documents(spark, [(1, "word")]), benchmark_df.limit(0)
    )
    assert collect_sorted_tuples(result_df) == [(1, False, [])]


def test_flags_exactly_the_supplied_documents_that_quote_an_item(spark, supplied_dir):
    def load_normalized_texts(table_name):
        return (
            load(supplied_dir, table_name)
            .text.str.lower()
            .str.findall(r"[^\W_]+")
            .str.join(" ")
        )

    items = list(load_normalized_texts("benchmark"))
    contains_item = [
        any(item in text for item in items)
        for text in load_normalized_texts("documents")
    ]
    contaminated_pdf = (
        benchmark_contamination(spark, supplied_dir).where("contaminated").toPandas()
    )
    assert (
        sorted(contaminated_pdf.doc_id)
        == sorted(load(supplied_dir, "documents").doc_id[contains_item])
        != []
    )
