"""Encode documents as token ids with a pretrained tokenizer."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from studyflow.llm.words import (
    array_from_bytes,
    counts_to_offsets,
    release_unused_memory,
    iter_batch_slices,
    text_bytes,
)
from studyflow.session import materialize

ID_BYTES = 4

_SLICE_BYTES = 4 << 20
_CHUNKS_PER_CALL = 512
# Per-worker chunk cache limit. There is no eviction, since frequent chunks tend to appear early.
_MEMORY_BYTES = 48 << 20
# In UTF-8, every non-ASCII whitespace character starts with one of these bytes.
_UNICODE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]


def tokenize(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Tokenize documents and materialize ``doc_id``, ``doc_tokens`` (token count) and ``ids``.

    ``ids`` is a binary column of little-endian uint32 token ids, terminated by ``end_id``. The
    tokenizer's JSON file is read on the driver, and the tokenizer adds no special tokens. Null and
    empty texts encode to just ``end_id``, long texts are not truncated, and invalid UTF-8 is
    replaced with U+FFFD. Duplicate rows and null ids are preserved, extra columns are ignored, and
    empty input produces empty output.
    """
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _get_worker_encoder(definition.value)
        for batch in batches:
            for row_slice in iter_batch_slices(batch["text"], _SLICE_BYTES):
                ids, offsets = encoder.encode(batch["text"][row_slice])
                ids = np.insert(ids, offsets[1:], end_id).astype("<u4", copy=False)
                offsets = offsets + np.arange(len(offsets))
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row_slice],
                        "doc_tokens": np.diff(offsets),
                        "ids": array_from_bytes(ids, offsets * ID_BYTES, pa.binary()),
                    }
                )
            release_unused_memory()

    texts = docs.select(
        F.col("doc_id").cast("bigint"), F.make_valid_utf8("text").alias("text")
    )
    return materialize(
        texts.mapInArrow(encode_batches, "doc_id long, doc_tokens long, ids binary"),
        "zstd",
    )


class CachingEncoder:
    """Tokenizer wrapper that caches token ids per distinct text chunk without changing the output.

    Byte-level BPE never merges across a space followed by a visible character, so texts are split
    there into chunks, mostly single words. With any other tokenizer, each text is a single chunk.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._opens_chunk = _chunk_boundary_mask(tokenizer)
        self._memory = pa.schema(
            {"chunk": pa.binary(), "ids": pa.binary()}
        ).empty_table()
        # Byte-level tokens use one character per input byte, so string length equals byte length.
        byte_lengths = {
            token_id: len(token) for token, token_id in tokenizer.get_vocab().items()
        }
        for token_id, added_token in tokenizer.get_added_tokens_decoder().items():
            byte_lengths[token_id] = len(added_token.content.encode())
        self._token_bytes = np.bincount(
            [*byte_lengths], [*byte_lengths.values()]
        ).astype(np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        data, offsets = text_bytes(texts)
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[spaces] = self._opens_chunk[data[spaces + 1]]
        is_boundary[offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = array_from_bytes(data, chunk_offsets, pa.binary()).dictionary_encode()
        ids, id_offsets = text_bytes(
            self._look_up(chunks.dictionary).take(chunks.indices)
        )
        return (
            ids.view("<u4"),
            id_offsets[chunk_offsets.searchsorted(offsets)] // ID_BYTES,
        )

    def _look_up(self, chunks: pa.Array) -> pa.Array:
        """Return the token ids of each distinct chunk, encoding only the cache misses."""
        entries = self._memory.filter(pc.is_in(self._memory["chunk"], chunks))
        new_entries = self._encode_new(
            chunks.filter(pc.invert(pc.is_in(chunks, entries["chunk"])))
        )
        if self._memory.nbytes + new_entries.nbytes <= _MEMORY_BYTES and len(
            new_entries
        ):
            self._memory = pa.concat_tables([self._memory, new_entries])
        entries = pa.concat_tables([entries, new_entries])
        return (
            entries["ids"].take(pc.index_in(chunks, entries["chunk"])).combine_chunks()
        )

    def _encode_new(self, uncached_chunks: pa.Array) -> pa.Table:
        """Encode uncached chunks.

        Chunks that start at a split boundary are safe to concatenate, so they are encoded in batches.
        """
        boundary_prefixes = {
            b" " + bytes([lead_byte]) for lead_byte in np.flatnonzero(self._opens_chunk)
        }
        chunks = uncached_chunks.to_numpy(zero_copy_only=False).tolist()
        standalone = [chunk for chunk in chunks if chunk[:2] not in boundary_prefixes]
        batchable = [chunk for chunk in chunks if chunk[:2] in boundary_prefixes]
        id_arrays = [
            pa.array(
                [self._ids_of(chunk).tobytes() for chunk in standalone], pa.binary()
            )
        ]
        for start in range(0, len(batchable), _CHUNKS_PER_CALL):
            batch = batchable[start : start + _CHUNKS_PER_CALL]
            ids = self._ids_of(b"".join(batch))
            offsets = counts_to_offsets(self._token_bytes[ids]).searchsorted(
                counts_to_offsets([*map(len, batch)])
            )
            id_arrays.append(array_from_bytes(ids, offsets * ID_BYTES, pa.binary()))
        return pa.table(
            [standalone + batchable, pa.concat_arrays(id_arrays)],
            schema=self._memory.schema,
        )

    def _ids_of(self, text: bytes) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text.decode()], add_special_tokens=False
        )
        return np.array(encoding.ids, "<u4")


@lru_cache(maxsize=1)
def _get_worker_encoder(definition: str) -> CachingEncoder:
    """Return a per-worker encoder so that successive tasks reuse its cache."""
    return CachingEncoder(Tokenizer.from_str(definition))


def _chunk_boundary_mask(tokenizer: Tokenizer) -> np.ndarray:
    """Return a mask of byte values that, following a space, allow a split before that space."""
    mask = np.zeros(256, bool)
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    splits_words = isinstance(pre_tokenizer, ByteLevel) and pre_tokenizer.use_regex
    if (
        not splits_words
        or pre_tokenizer.add_prefix_space
        or tokenizer.normalizer is not None
    ):
        return mask
    if not any(token.rstrip or " " in token.content for token in added_tokens):
        mask[ord("!") :] = True
        mask[
            _UNICODE_SPACE_LEAD_BYTES
            + [token.content.encode()[0] for token in added_tokens]
        ] = False
    return mask
