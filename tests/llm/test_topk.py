import random

import pytest

from tests.llm.support import to_multiset, with_conflicting_columns
from voyagemart.llm.topk import quantize_vector, top_k


def table(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id bigint, vector array<bigint>").coalesce(3)
    )


def top_k_brute_force(queries, corpus, k):
    def filter_valid(rows):
        return [
            (key, vector)
            for key, vector in rows
            if key is not None and vector is not None and None not in vector
        ]

    for query_id, query in filter_valid(queries):
        scores = [
            (-sum(map(int.__mul__, query, vector)), key)
            for key, vector in filter_valid(corpus)
            if key != query_id
        ]
        for rank, (score, key) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, key, -score


def test_matches_brute_force_with_ties_duplicates_and_malformed_vectors(spark):
    rng = random.Random(6)
    corpus = [
        (key, [9] * 6 if key % 3 == 1 else rng.choices(range(-9, 10), k=6))
        for key in range(-300, 600)
    ]
    edge_cases = [
        (700, None),
        (701, [1, None]),
        (None, [50] * 6),
        (702, []),
        (703, [60]),
        (704, [1] * 9),
        (703, [60]),
    ]
    rng.shuffle(corpus)
    queries = corpus[:20] + edge_cases
    corpus = corpus + edge_cases
    result_df = top_k(
        table(spark, queries), table(spark, corpus), 5, queries_per_block=16
    )
    assert to_multiset(result_df.collect()) == to_multiset(
        top_k_brute_force(queries, corpus, 5)
    )


def test_handles_fewer_than_k_candidates_and_scores_beyond_double_precision(spark):
    corpus = [(1, [2**29, 1]), (2, [2**29, 2]), (3, [2**29, 3]), (4, [-(2**29), 0])]
    df = table(spark, corpus)
    assert to_multiset(top_k(df, df, 5).collect()) == to_multiset(
        top_k_brute_force(corpus, corpus, 5)
    )


@pytest.mark.parametrize("large", [4095, 4096])
def test_adjacent_scores_stay_distinct_at_single_precision_limit(spark, large):
    corpus = [*((key, [large, key]) for key in range(1, 9)), (9, [-large, -8])]
    df = table(spark, corpus)
    assert to_multiset(top_k(df, df, 8).collect()) == to_multiset(
        top_k_brute_force(corpus, corpus, 8)
    )


def test_raises_on_integer_score_overflow(spark):
    df = table(spark, [(1, [2**40]), (2, [2**40])])
    with pytest.raises(OverflowError):
        top_k(df, df, 1)


def test_returns_no_rows_without_queries_or_candidates(spark):
    empty_df = table(spark, [])
    single_row_df = table(spark, [(1, [1])])
    assert [
        top_k(*inputs, 3).count()
        for inputs in (
            (empty_df, single_row_df),
            (single_row_df, empty_df),
            (single_row_df, single_row_df),
        )
    ] == [0, 0, 0]


def test_quantization_floors_values_and_returns_null_for_invalid_vectors(spark):
    vectors = [[0.5, -0.001], [], None, [1.0, None], [float("nan")], [float("-inf")]]
    quantized_df = spark.createDataFrame(
        [(vector,) for vector in vectors], "v array<float>"
    ).selectExpr(quantize_vector("v", 256))
    assert [row[0] for row in quantized_df.collect()] == [
        [128, -1],
        [],
        None,
        None,
        None,
        None,
    ]
