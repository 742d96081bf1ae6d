import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from studyflow.llm import queries
from studyflow.llm.substring_dedup import ShardingConfig, remove_repeated_spans
from studyflow.llm.suffix_automaton import RepeatAutomaton
from studyflow.llm.words import TokenizedTexts
from tests.helpers import row_multiset
from tests.llm.corpus import (
    make_documents,
    generate_text,
    table,
    with_conflicting_columns,
    split_words,
)


def reference_substring_dedup(texts, width):
    tokenized = [split_words(text) for text in texts]
    ngrams = [
        [tuple(w[n : n + width]) for n in range(len(w) - width + 1)] for w in tokenized
    ]
    counts = Counter(ngram for doc_ngrams in ngrams for ngram in doc_ngrams)
    for words, doc_ngrams in zip(tokenized, ngrams):
        covered = {
            n + k
            for n, ngram in enumerate(doc_ngrams)
            if counts[ngram] > 1
            for k in range(width)
        }
        yield [word for n, word in enumerate(words) if n not in covered]


def as_words(strings):
    return TokenizedTexts.of(pa.array([" ".join(letters) for letters in strings]))


@settings(deadline=None)
@given(
    st.dictionaries(st.text("abc", min_size=1), st.integers(1, 2), min_size=1),
    st.text("abcd"),
)
def test_matching_statistics_measure_the_longest_repeated_suffix(passages, probe):
    counts = Counter()
    for text, copies in passages.items():
        counts.update(
            [text[a:b] for b in range(len(text) + 1) for a in range(b)] * copies
        )
    automaton = RepeatAutomaton.build(
        as_words(passages), np.array([*passages.values()])
    )
    assert automaton.matching_statistics(as_words([probe, *passages])).tolist() == [
        max(
            (end - start for start in range(end) if counts[text[start:end]] > 1),
            default=0,
        )
        for text in [probe, *passages]
        for end in range(1, len(text) + 1)
    ]


def test_query_matches_brute_force(spark, sample_folder):
    rows = table(sample_folder, "documents")
    expected = []
    for row, retained_words in zip(
        rows, reference_substring_dedup([row["text"] for row in rows], 35)
    ):
        word_count = len(split_words(row["text"]))
        digest = hashlib.sha256(" ".join(retained_words).encode())
        expected.append(
            (
                row["doc_id"],
                word_count,
                word_count - len(retained_words),
                digest.hexdigest(),
            )
        )
    assert row_multiset(
        queries.repeated_passages(spark, sample_folder)
    ) == row_multiset(expected)


@pytest.mark.parametrize(
    ("width", "vocabulary", "sharding"),
    [
        (1, 3000, ShardingConfig()),
        (
            7,
            4,
            ShardingConfig(
                shard_words=300, broadcast_bytes=20_000, max_occurrences=1000
            ),
        ),
        (12, 2, ShardingConfig(shard_words=20, broadcast_bytes=0, max_occurrences=2)),
        (
            12,
            50,
            ShardingConfig(shard_words=100, broadcast_bytes=3000, max_occurrences=4),
        ),
    ],
)
def test_dedup_is_exact_for_any_sharding_config(spark, width, vocabulary, sharding):
    rng = random.Random(width)
    shared_words = generate_text(-1, 40, vocabulary).split()
    texts = []
    for n in range(60):
        start = rng.randrange(30)
        passage = " ".join(shared_words[start : start + rng.randrange(30)])
        texts.append(
            f"{generate_text(n, n % 40, vocabulary)}\t{passage}\n{generate_text(-2 - n, 9, vocabulary)}"
        )
    result_df = remove_repeated_spans(
        make_documents(spark, texts), width, sharding
    ).orderBy("doc_id")
    assert [split_words(row.text) for row in result_df.collect()] == list(
        reference_substring_dedup(texts, width)
    )


def test_handles_edge_case_rows(spark):
    long_text = generate_text(0, 150_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "a b c d e"),
        (4, "a b c d e"),
        (5, "x " * 9000),
    ]
    rows += [
        (None, " keep\nf g h i j k  it\n"),
        (6, "f\tg h i j k"),
        (6, "F g h i j k"),
    ]
    rows += [(7, f"head {long_text}"), (8, f"{long_text} tail")]
    docs_df = with_conflicting_columns(make_documents(spark, rows))
    result_df = remove_repeated_spans(docs_df, 5)
    assert result_df.columns == [*docs_df.columns, "n_removed"]
    assert row_multiset(
        result_df, "doc_id", "text", "n_words", "n_removed"
    ) == row_multiset(
        [(1, None, 0, 0), (2, "", 0, 0), (3, " \n", 0, 0), (4, "", 5, 5), (4, "", 5, 5)]
        + [
            (5, "", 9000, 9000),
            (None, " keep\nit\n", 7, 5),
            (6, "", 5, 5),
            (*rows[8], 5, 0),
        ]
        + [(7, "head ", 150_001, 150_000), (8, "tail", 150_001, 150_000)]
    )


def test_handles_empty_input(spark):
    assert remove_repeated_spans(make_documents(spark, []), 35).isEmpty()
