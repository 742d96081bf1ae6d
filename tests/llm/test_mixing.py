from collections import Counter

import pytest

from studyflow.llm import queries
from studyflow.llm.mixing import allocate_word_budget, mix_sources
from tests.helpers import row_multiset, make_df
from tests.llm.corpus import (
    generate_text,
    uses_python_udf,
    table,
    with_conflicting_columns,
    split_words,
)

SCHEMA = "doc_id long, source string, text string"


def compute_redistributed_targets(sizes, weights, share, max_epochs):
    targets, remaining_budget = {}, share * sum(sizes.values())
    while unallocated := [source for source in sizes if source not in targets]:
        scale = remaining_budget / sum(weights[source] for source in unallocated)
        capped = {
            s: max_epochs * sizes[s]
            for s in unallocated
            if scale * weights[s] > max_epochs * sizes[s]
        }
        targets |= capped or {source: scale * weights[source] for source in unallocated}
        remaining_budget -= sum(capped.values())
    return targets


def assert_mix_matches_plan(allocations, rows):
    sizes, allocated_words = Counter(), Counter()
    for _, source, text in rows:
        sizes[source] += len(split_words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = compute_redistributed_targets(
        sizes, {s: (3, 1, 2)[n % 3] for n, s in enumerate(sorted_sources)}, 1.5, 2
    )
    assert row_multiset(
        [(row.doc_id, row.source, row.size) for row in allocations]
    ) == row_multiset(
        [(doc_id, source, len(split_words(text))) for doc_id, source, text in rows]
    )
    for row in allocations:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert 0 <= row.taken <= 2 * row.size
        allocated_words[row.source] += row.taken
    assert all(
        abs(allocated_words[source] - target) <= 0.5
        for source, target in targets.items()
    )
    truncated_counts = Counter(
        row.source for row in allocations if row.size and row.taken % row.size
    )
    assert max(truncated_counts.values()) == 1


def test_query_meets_word_targets_deterministically(spark, sample_folder, settings):
    rows = [
        (r["doc_id"], r["source"], r["text"]) for r in table(sample_folder, "documents")
    ]
    allocations = queries.source_mix(spark, sample_folder).collect()
    assert_mix_matches_plan(allocations, rows)
    settings({"spark.sql.shuffle.partitions": "31"})
    assert row_multiset(queries.source_mix(spark, sample_folder)) == row_multiset(
        allocations
    )


def test_mixed_texts_match_allocations_for_edge_case_rows(spark):
    rows = [
        (n, "hot", generate_text(n, 5 + n % 7).replace(" ", "\n ", 2))
        for n in range(60)
    ]
    rows += [(60, None, "a b c d"), (61, "Z", None), (62, "é", ""), (None, "😀", "x y")]
    rows += [(63, "\uffff", "p q r")] * 3 + [
        (64, "long", " " + generate_text(0, 200_000))
    ]
    docs = with_conflicting_columns(make_df(spark, SCHEMA, rows))
    allocations = allocate_word_budget(docs, **queries.MIX_CONFIG).collect()
    assert_mix_matches_plan(allocations, rows)
    mixed = mix_sources(docs, **queries.MIX_CONFIG)
    assert sorted(mixed.columns) == sorted(docs.columns) and not uses_python_udf(mixed)
    texts = {doc_id: text for doc_id, _, text in rows}
    remaining_words = Counter()
    for row in allocations:
        remaining_words[row.doc_id] += row.taken
    for row in mixed.collect():
        assert texts[row.doc_id].startswith(row.text) and row.epoch in (0, 1)
        remaining_words[row.doc_id] -= len(split_words(row.text))
    assert not any(remaining_words.values())


@pytest.mark.parametrize(
    ("share", "expected"),
    [(0.4, {"a": 30, None: 10, "b": 0}), (9, {"a": 100, None: 100, "b": 0})],
)
def test_allocation_respects_source_weights_and_epoch_caps(spark, share, expected):
    rows = [
        (n, ["a", "a", None, None, "b"][n % 5], generate_text(n, 10)) for n in range(10)
    ]
    allocations = allocate_word_budget(
        make_df(spark, SCHEMA, rows), {"a": 3, None: 1}, share, max_epochs=2.5
    )
    assert dict(allocations.groupBy("source").sum("taken").collect()) == expected


def test_handles_empty_input(spark):
    assert mix_sources(make_df(spark, SCHEMA, []), **queries.MIX_CONFIG).isEmpty()
