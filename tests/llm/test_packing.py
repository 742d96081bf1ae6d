import os
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from studyflow.llm import packing, queries
from studyflow.llm.tokens import CachingEncoder, tokenize
from tests.helpers import make_df
from tests.llm.corpus import (
    make_documents,
    generate_text,
    table,
    with_conflicting_columns,
)

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\x1c",
    "\x85",
    "\xa0",
    "\u2003",
    "\u3000",
    "'s",
    "'",
    "the",
]
FRAGMENTS += ["é", "12", "😀", "中", ".", "<", "<|endoftext|>"]


def get_tokenizer_path(name=queries.TOKENIZER):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_texts(texts):
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for text in texts
    ]


def validate_sequence_sizes(pieces, max_length):
    """Assert that each sequence is contiguous and within ``max_length``, and return the sizes."""
    sequences = defaultdict(list)
    for piece in pieces:
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    sizes = []
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert [*offsets, sum(lengths)] == [0, *accumulate(lengths)]
        sizes.append(sum(lengths))
    assert sorted(sequences) == list(range(len(sizes))) and max(sizes) <= max_length
    return sizes


@pytest.mark.parametrize("name", [queries.TOKENIZER, "word_bpe_49k.json"])
def test_caching_encoder_matches_tokenizer(name, monkeypatch):
    monkeypatch.setattr("studyflow.llm.tokens._MEMORY_BYTES", 8000)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    encoder = CachingEncoder(tokenizer)

    @settings(deadline=None, max_examples=400)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join), min_size=1
        )
    )
    def assert_token_ids_match(texts):
        ids, offsets = encoder.encode(pa.array(texts))
        assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]

    assert_token_ids_match()


@given(st.dictionaries(st.integers(1, 24), st.integers(0, 12)))
def test_histogram_packing_matches_sequential_greedy_packing(histogram):
    pack_sizes = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        if not pack_sizes or min(pack_sizes) + length > 24:
            pack_sizes.append(0)
        pack_sizes[pack_sizes.index(min(pack_sizes))] += length
    patterns = packing.shortest_pack_first(histogram, 24)
    packed_counts = Counter()
    for pattern in patterns:
        packed_counts.update(
            {length: repeats * pattern.sequences for length, repeats in pattern.runs}
        )
    assert packed_counts == Counter(histogram) and len(patterns) <= 2 * len(histogram)
    assert sorted(p.tokens for p in patterns for _ in range(p.sequences)) == sorted(
        pack_sizes
    )


def test_query_packs_every_token_once_with_little_padding(spark, sample_folder):
    rows = table(sample_folder, "documents")
    tokens_by_doc = dict(
        zip((row["doc_id"] for row in rows), encode_texts(row["text"] for row in rows))
    )
    pieces = sorted(queries.packed_pieces(spark, sample_folder).collect())
    packed_counts = Counter()
    for piece in pieces:
        token_ids = np.array(tokens_by_doc[piece.doc_id], "<u4")
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    assert np.mean(validate_sequence_sizes(pieces, 2048)) > 0.99 * 2048


def test_splits_documents_further_only_when_packing_is_inefficient(spark):
    def build_plan(sizes):
        return packing.plan_packing(
            make_df(spark, "doc_tokens long", [(n,) for n in sizes]), 64
        )

    assert build_plan([40, 24, 128] * 100).tail_length == 64
    assert sum(pattern.sequences for pattern in build_plan([33] * 640).patterns) <= 331


def test_edge_case_rows_round_trip_through_assembled_sequences(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (None, "no id"),
        (4, generate_text(0, 60_000)),
    ]
    docs = with_conflicting_columns(make_documents(spark, rows))
    tokens = with_conflicting_columns(tokenize(docs, get_tokenizer_path(), end_id=1))
    plan = packing.plan_packing(tokens, 100)
    assigned = packing.assign_pieces_to_sequences(
        packing.split_into_pieces(tokens, plan), plan
    )
    assembled = packing.assemble_sequences(assigned, 100, pad_id=7)
    sequences = {row.sequence_id: row for row in assembled.collect()}
    for row in sequences.values():
        padding = 0 if row.tokens.bit_count() == 1 else 100 - row.tokens
        assert np.frombuffer(row.ids, "<u4")[row.tokens :].tolist() == [7] * padding
    pieces, actual = assigned.collect(), Counter()
    validate_sequence_sizes(pieces, 100)
    for piece in pieces:
        stored_ids = np.frombuffer(sequences[piece.sequence_id].ids, "<u4")[
            piece.offset :
        ]
        actual.update(
            (piece.doc_id, piece.start + n, stored_ids[n]) for n in range(piece.length)
        )
    expected = zip(
        (doc_id for doc_id, _ in rows), encode_texts(text for _, text in rows)
    )
    assert actual == Counter(
        (doc_id, *token) for doc_id, ids in expected for token in enumerate(ids)
    )


def test_handles_empty_input(spark):
    assert queries.pack_documents(make_documents(spark, [])).isEmpty()
