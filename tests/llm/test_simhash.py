import random

import pytest
from xxhash import xxh64_intdigest

from studyflow.llm import queries
from studyflow.llm.components import label_connected_components
from studyflow.llm.simhash import (
    build_anchor_edges,
    drop_near_duplicates,
    simhash_groups,
)
from tests.helpers import row_multiset, make_df
from tests.llm.corpus import (
    find_connected_components,
    make_documents,
    generate_text,
    table,
    with_conflicting_columns,
    split_words,
)


def reference_simhash(text):
    words = [word.encode().lower() for word in split_words(text)]
    shingles = [
        b" ".join(words[n : n + 4]) for n in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def make_hamming_predicate(max_distance):
    return lambda a, b: ((a ^ b) % 2**64).bit_count() <= max_distance


def test_query_matches_brute_force(spark, sample_folder):
    rows = table(sample_folder, "documents")
    fingerprints = [reference_simhash(row["text"]) for row in rows]
    expected = [
        (
            row["doc_id"],
            f"{fingerprint:016x}",
            min(rows[n]["doc_id"] for n in component),
        )
        for row, fingerprint, component in zip(
            rows,
            fingerprints,
            find_connected_components(fingerprints, make_hamming_predicate(4)),
        )
    ]
    assert row_multiset(
        queries.near_duplicate_documents(spark, sample_folder)
    ) == row_multiset(expected)


@pytest.mark.parametrize(
    "distance, residents", [(0, 512), (3, 512), (4, 512), (4, 3), (5, 512)]
)
def test_anchor_edges_connect_near_duplicates_regardless_of_bit_positions(
    spark, distance, residents
):
    rng, fingerprints = random.Random(distance), set()
    for _ in range(150):
        fingerprint = rng.getrandbits(64)
        bit_positions = rng.choice(
            [range(64), range(32), range(32, 64), [0, 30, 31, 32, 62, 63]]
        )
        for _ in range(rng.choice([2, 2, 2, 12])):
            fingerprints.add(fingerprint - (fingerprint >> 63 << 64))
            fingerprint ^= sum(
                1 << bit for bit in rng.sample(bit_positions, rng.randint(3, 6))
            )
    fingerprints = sorted(fingerprints)
    nodes = make_df(
        spark, "node long, name long", [(value, value) for value in fingerprints]
    )
    actual = label_connected_components(
        nodes, build_anchor_edges(nodes.select("node"), distance, residents)
    )
    components = find_connected_components(
        fingerprints, make_hamming_predicate(distance)
    )
    assert row_multiset(actual) == row_multiset(
        [
            (v, fingerprints[min(c)])
            for v, c in zip(fingerprints, components)
            if len(c) > 1
        ]
    )


def test_path_and_star_graphs_each_form_one_component_across_small_batches(
    spark, settings
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    path_nodes = random.Random(1).sample(range(400), 400)
    edges = [(max(pair), min(pair)) for pair in zip(path_nodes, path_nodes[1:])]
    edges += [(2000, leaf) for leaf in range(1000, 1100)]
    nodes = [*range(400), *range(1000, 1100), 2000]
    node_labels = make_df(
        spark, "node long, name long", [(node, -node) for node in nodes]
    )
    actual = label_connected_components(
        node_labels, make_df(spark, "node long, parent long", edges)
    )
    assert row_multiset(actual) == row_multiset(
        [(node, -399 if node < 400 else -2000) for node in nodes]
    )


def test_handles_edge_case_rows(spark):
    long_text = generate_text(1, 40_000)
    rows = [
        (5, None),
        (3, ""),
        (4, " \t"),
        (6, "ÀB c"),
        (7, "Àb\nC"),
        (8, "àb c"),
        (8, "àb c"),
    ]
    rows += [
        (None, long_text),
        (9, long_text + " more"),
        (None, "alone"),
        (3, "shares only an id"),
    ]
    docs = with_conflicting_columns(make_documents(spark, rows))
    groups = simhash_groups(docs).collect()
    assert row_multiset(
        [(row.doc_id, row.fingerprint % 2**64, row.component_id) for row in groups]
    ) == row_multiset(
        [
            (doc_id, reference_simhash(text), component_id)
            for (doc_id, text), component_id in zip(
                rows, [3, 3, 3, 6, 6, 8, 8, 9, 9, None, 3]
            )
        ]
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert row_multiset(deduplicated, "doc_id", "text") == row_multiset(
        [rows[n] for n in (1, 3, 5, 8, 9, 10)]
    )


def test_handles_empty_input(spark):
    assert simhash_groups(make_documents(spark, [])).isEmpty()
