import itertools
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from studyflow.functions.expressions import ceil_div
from studyflow.operators import ordered, rows
from studyflow.operators.numbering import number_stored_rows
from studyflow.operators.pairs import count_co_occurrences
from studyflow.operators.similarity import generate_candidate_pairs, find_similar_texts
from studyflow.session import materialize
from tests.helpers import row_multiset, make_df


@pytest.fixture
def small_blocks(settings):
    """Disable AQE partition coalescing so that small groups still span multiple blocks."""
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.mark.parametrize("size", [0, 1, 1000])
def test_row_numbers_are_consecutive_across_files_of_identical_rows(
    spark, settings, size
):
    settings({"spark.sql.files.maxRecordsPerFile": "70"})
    stored_df = materialize(
        spark.range(size, numPartitions=5).select(F.lit("same").alias("value"))
    )
    assert row_multiset(number_stored_rows(stored_df)) == row_multiset(
        [(n + 1, "same") for n in range(size)]
    )


def test_repeat_rows_distributes_copies_across_partitions(spark, small_blocks):
    counts = {("a",): 1, ("b",): 1024, (None,): 20_001}
    input_df = make_df(
        spark, "value string, times bigint", [(*key, n) for key, n in counts.items()]
    )
    repeated_df = rows.repeat_rows(input_df, "times")
    assert row_multiset(repeated_df) == counts
    assert (
        max(row_multiset(repeated_df.select(F.spark_partition_id())).values()) < 10_000
    )


def test_keep_unique_key_rows_drops_all_rows_with_duplicate_keys(spark):
    input_rows = [("a", 1), ("a", 2), ("b", None), (None, 3), (None, 3)]
    assert row_multiset(
        rows.keep_unique_key_rows(make_df(spark, "k string, v int", input_rows), ["k"])
    ) == row_multiset([("b", None)])


def test_order_statistics_are_exact_with_skewed_group(spark, small_blocks):
    rng = random.Random(1)
    values = [None, -1.5, *range(150)]
    input_rows = [
        (rng.choice(["hot"] * 6 + ["b", None]), rng.choice(values)) for _ in range(900)
    ]
    input_rows += [("single", 4.0), ("empty", None)]
    groups = defaultdict(list)
    for key, value in sorted(
        (row for row in input_rows if row[1] is not None), key=lambda r: r[1]
    ):
        groups[key].append(value)
    rank_functions = {"low": lambda n: ceil_div(n, 4), "top": lambda n: n}
    result_df = ordered.order_statistics(
        make_df(spark, "k string, v double", input_rows), ["k"], "v", rank_functions
    )
    expected = [(key, v[(len(v) + 3) // 4 - 1], v[-1]) for key, v in groups.items()]
    assert row_multiset(result_df) == row_multiset(expected)


def test_validity_intervals_span_block_boundaries(spark, small_blocks):
    rng = random.Random(2)
    states = {
        1: [rng.choice("aaab") for _ in range(150)],
        2: ["a"] * 200 + [None] * 2 + ["a"] * 60,
        3: ["z"],
    }
    input_rows, expected = [], []
    for key, history in states.items():
        input_rows += [
            (key, position // 2, position, state)
            for position, state in enumerate(history)
        ]
        starts = [
            next(run)
            for _, run in itertools.groupby(enumerate(history), lambda s: s[1])
        ]
        ends = [position // 2 for position, _ in starts[1:]] + [None]
        for version, ((position, state), end) in enumerate(zip(starts, ends), 1):
            expected.append((key, version, state, position // 2, end))
    rng.shuffle(input_rows)
    observations_df = make_df(
        spark, "k int, time int, place int, state string", input_rows
    )
    result_df = ordered.build_validity_intervals(
        observations_df, "k", ["time", "place"], ["state"]
    )
    assert row_multiset(result_df) == row_multiset(expected)


def test_stratified_sample_is_exact_deterministic_and_uniform(spark):
    sizes = {"hot": 20_000, None: 51, "small": 1, "exact": 50}
    input_rows = [
        (site, f"{site}-{n}", n) for site, size in sizes.items() for n in range(size)
    ]

    def draw_sample(population, seed):
        population_df = make_df(spark, "site string, name string, n int", population)
        return ordered.stratified_sample(
            population_df, ["site"], "name", 50, seed
        ).collect()

    sample = draw_sample(input_rows, seed=1)
    quotas = {("hot", 20_000): 400, (None, 51): 2, ("small", 1): 1, ("exact", 50): 1}
    assert Counter((row.site, row.stratum_size) for row in sample) == quotas
    assert row_multiset(draw_sample(input_rows[::-1], seed=1)) == row_multiset(sample)
    assert len(set(draw_sample(input_rows, seed=2)) & set(sample)) < 30
    quartile_counts = Counter(row.n // 5000 for row in sample if row.site == "hot")
    assert all(65 < quartile_counts[quartile] < 135 for quartile in range(4))


@pytest.mark.parametrize("items_per_tile", [4, 256])
def test_co_occurrence_counts_match_brute_force(spark, items_per_tile):
    rng = random.Random(3)
    groups = {n: rng.sample(range(8), rng.randint(1, 5)) for n in range(60)} | {
        None: range(40)
    }
    members = [(group, item) for group, items in groups.items() for item in items]
    pair_counts = Counter(
        pair
        for items in groups.values()
        for pair in itertools.combinations(sorted(items), 2)
    )
    input_df = make_df(spark, "g int, item int", members)
    result_df = count_co_occurrences(
        input_df, ["g"], "item", items_per_tile=items_per_tile
    )
    assert row_multiset(result_df) == row_multiset(
        [(*pair, count) for pair, count in pair_counts.items()]
    )


def reference_edit_distance(left, right):
    previous_row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        row = [i]
        for j, b in enumerate(right, 1):
            row.append(
                min(previous_row[j] + 1, row[-1] + 1, previous_row[j - 1] + (a != b))
            )
        previous_row = row
    return previous_row[-1]


def test_find_similar_texts_returns_all_matches_at_any_length(spark):
    rng, alphabet = random.Random(4), "abcé😀"

    def apply_random_edit(word):
        position = rng.randint(0, len(word))
        return (
            word[:position]
            + rng.choice(["", *alphabet])
            + word[position + rng.randint(0, 1) :]
        )

    input_rows = set()
    for block, length in enumerate([1, 2, 5, 12, 29, 30, 31, 32, 33, 34, 35, 60]):
        word = "".join(rng.choices(alphabet, k=length))
        variants = [word, word[2:], word[:-2], "cc" + word, word + "cc", word[1:] + "c"]
        variants += [apply_random_edit(apply_random_edit(word)) for _ in range(12)] + [
            apply_random_edit(word) for _ in range(8)
        ]
        input_rows |= {(block, variant) for variant in variants}
    input_rows |= {
        (99, "".join(word))
        for n in range(7)
        for word in itertools.product("ab", repeat=n)
    }
    expected = [
        (block, a, b, distance)
        for (block, a), (other_block, b) in itertools.combinations(
            sorted(input_rows), 2
        )
        if block == other_block and (distance := reference_edit_distance(a, b)) <= 2
    ]
    result_df = find_similar_texts(
        make_df(spark, "block int, name string", [*input_rows] * 2), "block", "name"
    )
    assert row_multiset(
        result_df, "block", "text_a", "text_b", "edits"
    ) == row_multiset(expected)


def test_long_shared_prefix_does_not_cause_quadratic_candidate_pairs(spark):
    rng = random.Random(8)
    prefix = "maria de los angeles guadalupe "
    # These names are synthetic test data.
    names = [
        (1, prefix + "".join(rng.choices("abcdefghijklmnop", k=10))) for _ in range(600)
    ]
    for size in (300, 600):
        names_df = make_df(spark, "block int, name string", names[:size])
        assert generate_candidate_pairs(names_df, "block", "name").count() < size
