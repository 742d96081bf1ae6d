import math
import random

import pytest

from studyflow.llm.search import quantise_to_sparse_vectors, top_k_search
from tests.helpers import row_multiset, make_df
from tests.llm.corpus import with_conflicting_columns

SPARSE_SCHEMA = "vec_id long, terms array<long>, weights array<long>"


def brute_force_top_k(queries, candidates, k):
    hits = []
    for query_id, *query in queries:
        query_weights = dict(zip(*query))
        scores = [
            (
                -sum(
                    query_weights.get(term, 0) * weight
                    for term, weight in zip(terms, weights)
                ),
                vec_id,
            )
            for vec_id, terms, weights in candidates
            if vec_id != query_id
        ]
        top_k = enumerate(sorted(scores)[:k], 1)
        hits += [(query_id, rank, vec_id, -score) for rank, (score, vec_id) in top_k]
    return hits


@pytest.mark.parametrize(("terms", "largest"), [(6, 2), (12, 3), (400, 3), (12, 10**8)])
def test_dense_and_sparse_vectors_with_many_ties_match_brute_force(
    spark, terms, largest
):
    rng, rows = random.Random(terms), []
    for vec_id in rng.sample(range(-200, 200), 250):
        term_ids = rng.sample(range(terms), rng.randint(0, 6))
        term_ids += [terms] * (rng.random() < 0.8)
        rows.append(
            (vec_id, term_ids, [rng.randint(-largest, largest) for _ in term_ids])
        )
    actual = top_k_search(
        make_df(spark, SPARSE_SCHEMA, rows[:90]),
        make_df(spark, SPARSE_SCHEMA, rows),
        7,
        50,
        40,
    )
    assert row_multiset(actual) == row_multiset(brute_force_top_k(rows[:90], rows, 7))


def test_handles_edge_case_rows(spark):
    rows = [
        (1, [1.0, -0.001]),
        (2, [0.5, 0.5]),
        (2, [0.5, 0.5]),
        (3, []),
        (4, [2.0, 0.0, 9.0]),
    ]
    rows += [
        (5, None),
        (6, [None, 1.0]),
        (7, [math.nan, 1.0]),
        (8, [-math.inf]),
        (None, [1.0]),
    ]
    embeddings = with_conflicting_columns(
        make_df(spark, "vec_id long, embedding array<float>", rows)
    )
    vectors = with_conflicting_columns(quantise_to_sparse_vectors(embeddings, 64))
    assert row_multiset(
        top_k_search(vectors.filter("vec_id IN (1, 5, 6, 7, 8)"), vectors, 20)
    ) == row_multiset([(1, 1, 4, 64 * 128), (1, 2, 2, 63 * 32), (1, 3, 3, 0)])
    assert top_k_search(vectors.limit(0), vectors, 3).isEmpty()
    assert top_k_search(vectors, vectors.limit(0), 3).isEmpty()


def test_overflowing_scores_are_clamped_to_int64_max(spark):
    vectors = make_df(
        spark, SPARSE_SCHEMA, [(1, [0], [2**40]), (2, [0], [2**40]), (3, [0], [3])]
    )
    actual = top_k_search(vectors.filter("vec_id = 1"), vectors, 2)
    assert row_multiset(actual) == row_multiset(
        [(1, 1, 2, 2**63 - 1), (1, 2, 3, 3 * 2**40)]
    )
