from math import inf, nan

import pytest

from rarescore.errors import InputError
from rarescore.llm.queries import NEAREST_EMBEDDINGS_SQL, nearest_embeddings
from rarescore.llm.topk import quantize, top_k
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_matches_sql, collect_sorted_tuples


def vectors(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, vector array<long>")
    )


def reference_top_k(rows, queries, k):
    results = []
    for query_id, query in sorted(queries):
        scores = [
            (-sum(map(int.__mul__, query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return results


def test_nearest_embeddings_match_sql_on_supplied_data(spark, supplied_dir):
    result_df = nearest_embeddings(spark, supplied_dir)
    assert_matches_sql(result_df, NEAREST_EMBEDDINGS_SQL, supplied_dir)


def test_handles_ties_duplicates_and_ragged_vectors_across_blocks(spark, rng):
    rows = [
        (n, [rng.randint(-2, 2) for _ in range(rng.randint(0, 4))]) for n in range(200)
    ]
    rows += [(n, [900, -3, 7]) for n in range(200, 300)] + [
        (300, [0, 0]),
        (200, [900, -3, 7]),
    ]
    invalid_rows = [(None, [999]), (301, None), (302, [999, None])]
    queries = rows[::50]
    result_df = top_k(
        vectors(spark, rows + invalid_rows),
        vectors(spark, queries * 2 + invalid_rows),
        7,
        2000,
    )
    assert collect_sorted_tuples(result_df) == reference_top_k(rows, queries, 7)


def test_handles_fewer_than_k_rows_and_scores_beyond_double_precision(spark):
    rows = [
        (1, [2**29 + 1, 1]),
        (2, [2**29 + 1, 2]),
        (3, [2**29 + 1, 3]),
        (4, [-(2**29), 0]),
    ]
    df = vectors(spark, rows).coalesce(1)
    assert collect_sorted_tuples(top_k(df, df, 5)) == reference_top_k(rows, rows, 5)
    overflow_df = vectors(spark, [(1, [2**40])])
    with pytest.raises(InputError, match="too large"):
        top_k(overflow_df, overflow_df)


def test_quantize_floors_components_and_nulls_invalid_embeddings(spark):
    embeddings = [[0.5, -0.0001], [], None, [1.0, None], [nan], [-inf]]
    df = spark.createDataFrame(
        enumerate(embeddings), "vec_id long, embedding array<float>"
    )
    assert [vector for _, vector in collect_sorted_tuples(quantize(df))] == [
        [512, -1],
        [],
        *[None] * 4,
    ]


def test_empty_input_returns_no_matches(spark):
    non_empty_df = vectors(spark, [(1, [1])])
    empty_df = vectors(spark, [])
    assert top_k(non_empty_df, empty_df).isEmpty()
    assert top_k(empty_df, non_empty_df).isEmpty()
