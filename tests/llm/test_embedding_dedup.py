import math

import numpy as np
import pytest

from studyflow.llm.embedding_dedup import QuantisedVectors, embedding_groups
from tests.helpers import row_multiset, make_df
from tests.llm.corpus import find_connected_components, with_conflicting_columns

SCHEMA = "vec_id long, label int, embedding array<double>"


def is_near_duplicate(one, other):
    a, b = np.array(one[2]), np.array(other[2])
    return (
        one[1] == other[1] and a @ b / (np.linalg.norm(a) * np.linalg.norm(b)) >= 0.98
    )


@pytest.mark.parametrize("block", [2048, 16])
def test_pairs_near_threshold_match_brute_force(spark, block):
    rng = np.random.default_rng(0)
    vectors = np.repeat(rng.normal(size=(8, 24)), 40, axis=0)
    vectors += rng.normal(scale=0.17, size=vectors.shape)
    vectors[::9] = vectors[0]
    ids = rng.permutation(len(vectors)).tolist()
    rows = [
        (vec_id, vec_id % 2, vector.tolist()) for vec_id, vector in zip(ids, vectors)
    ]
    component_ids = [
        min(ids[n] for n in component)
        for component in find_connected_components(rows, is_near_duplicate)
    ]
    expected = [
        (
            row[0],
            sum(is_near_duplicate(row, other) for other in rows) - 1,
            component_id,
            row[0] == component_id,
        )
        for row, component_id in zip(rows, component_ids)
    ]
    assert 20 < len(set(component_ids)) < 250
    assert row_multiset(
        embedding_groups(make_df(spark, SCHEMA, rows), 0.98, block)
    ) == row_multiset(expected)


@pytest.mark.parametrize("width", [1, 3, 64, 2000])
def test_quantised_upper_bound_is_valid_and_tight(width):
    vectors = np.random.default_rng(width).standard_t(4, size=(200, width))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    quantised = QuantisedVectors.of(unit_vectors)
    slack = (
        quantised.upper_bounds(np.arange(200), np.arange(200))
        - unit_vectors @ unit_vectors.T
    )
    assert quantised.codes.dtype == np.int8
    assert slack.min() >= 0 and slack.mean() < 0.06


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [(10 + n, 1, vector) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [(30, None, [1.0, 1.0]), (31, None, [1.0, 1.0]), (32, 1, [1.0, 1.0, 0.0])]
    expected = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    rows += [(2, 1, [1.0, 1.0])] * 2 + [
        (3, 1, [1e300, 1e300]),
        (None, 1, [1e-300, 1e-300]),
    ]
    expected += [(2, 3, 2, True)] * 2 + [(3, 3, 2, False), (None, 3, 2, False)]
    actual = embedding_groups(
        with_conflicting_columns(make_df(spark, SCHEMA, rows)), 0.98
    )
    assert row_multiset(actual) == row_multiset(expected)


def test_handles_empty_input(spark):
    assert embedding_groups(make_df(spark, SCHEMA, []), 0.98).isEmpty()
