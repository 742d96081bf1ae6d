"""The words of a batch of texts as flat arrays, for work inside a task."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

# Texts are worked on in slices of about this size, which bounds a task's temporary arrays.
SLICE_BYTES = 1 << 20

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class TokenizedTexts:
    """Text ``i`` has the words ``values[offsets[i]:offsets[i + 1]]``."""

    values: pa.Array
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        lists = pc.ascii_split_whitespace(texts.cast(pa.string()).fill_null(""))
        values = lists.flatten()
        filled = pc.binary_length(values).to_numpy() > 0
        return cls(
            values.filter(filled), counts_to_offsets(filled)[lists.offsets.to_numpy()]
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The number of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)

    @cached_property
    def encoded(self) -> pa.DictionaryArray:
        return self.values.dictionary_encode()

    def hashes(
        self, normalise: Callable[[pa.Array], pa.Array] | None = None
    ) -> np.ndarray:
        """Hash each word to 64 bits; each distinct word is normalised and hashed only once."""
        distinct = (
            normalise(self.encoded.dictionary) if normalise else self.encoded.dictionary
        )
        raw = distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(map(xxh3_64_intdigest, raw), np.uint64, len(raw))
        return hashes[self.encoded.indices.to_numpy()]

    def phrases(self, starts: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
        """Yield the words from each start up to its end, joined by single spaces, in UTF-8."""
        everything = pa.ListArray.from_arrays([0, len(self.values)], self.values)
        joined = pc.binary_join(everything, " ").cast(pa.binary())[0].as_py()
        places = counts_to_offsets(pc.binary_length(self.values).to_numpy() + 1)
        return (
            joined[a:b] for a, b in zip(places[starts].data, (places[ends] - 1).data)
        )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Turn the sizes of consecutive groups into their boundaries, starting at 0."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def hash_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash ordered pairs of hashes."""
    mixed = left * _ODD_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    mixed += right
    mixed *= _ODD_MULTIPLIER
    return mixed


def doubling_steps(length: int) -> Iterator[int]:
    """Yield the shifts by which stretches of one item, joined in pairs, grow to ``length``."""
    covered = 1
    while covered < length:
        step = min(covered, length - covered)
        yield step
        covered += step


def hash_ngrams(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash every ``length`` consecutive words, also across the ends of texts."""
    for step in doubling_steps(length):
        hashes = hash_pairs(hashes[:-step], hashes[step:])
    return hashes


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes of all texts in a row, and the texts' boundaries among them."""
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def array_from_bytes(
    data: np.ndarray, offsets: np.ndarray, kind: pa.DataType
) -> pa.Array:
    """Make strings or binary values from the bytes of ``data`` between the offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(kind, len(offsets) - 1, buffers)


def iter_batch_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Cut a batch into runs of whole texts of about ``size`` bytes."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
    cuts = np.flatnonzero(np.diff(ends // size)) + 1
    return (
        slice(start, end) for start, end in pairwise([0, *cuts.tolist(), len(texts)])
    )


def make_text_udf(
    function: Callable[..., pa.Array], kind: str
) -> Callable[..., Column]:
    """Make a column function of one that maps texts, and further arrays, to a value each."""

    def apply(*columns: pa.Array) -> pa.Array:
        parts = (
            function(*(column[part] for column in columns))
            for part in iter_batch_slices(columns[0])
        )
        results = pa.concat_arrays(list(parts))
        release_unused_memory()
        return results

    return F.arrow_udf(apply, kind)


def release_unused_memory() -> None:
    """Hand freed memory back to the system. A worker outlives its task and would sit on it."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
