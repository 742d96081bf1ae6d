"""Build a suffix automaton for a reference shard and compute matching statistics against it."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from studyflow.llm.words import TokenizedTexts, counts_to_offsets


@dataclass(frozen=True)
class RepeatAutomaton:
    """Recognises exactly the word sequences that occur at least twice in a set of passages.

    State ``s`` represents sequences of up to ``depth[s]`` words, and ``link[s]`` is its suffix link.
    Its outgoing edges start at ``first_edge[s]`` and are sorted by word id. The initial state is 0.
    """

    vocabulary: pa.Array
    depth: np.ndarray
    link: np.ndarray
    first_edge: np.ndarray
    edge_word: np.ndarray
    edge_target: np.ndarray

    @classmethod
    def build(
        cls, passages: TokenizedTexts, occurrences: np.ndarray
    ) -> RepeatAutomaton:
        """Index the passages, given their occurrence counts, and prune non-repeated states."""
        encoded = passages.encoded
        # A unique separator after each passage prevents repeats from crossing passage boundaries.
        separators = len(encoded.dictionary) + np.arange(len(occurrences))
        symbols = np.insert(
            encoded.indices.to_numpy(), passages.offsets[1:], separators
        )
        depth, link, edges, prefix_states = _build_suffix_automaton(symbols.tolist())

        # A state has multiple end positions if it is a suffix link target or its passage repeats.
        is_repeated = np.zeros(len(depth), bool)
        is_repeated[link[1:]] = True
        is_word = symbols < len(encoded.dictionary)
        is_repeated[
            prefix_states[np.repeat(occurrences > 1, passages.counts + 1) & is_word]
        ] = True
        new_state_ids = np.cumsum(is_repeated) - 1

        transitions = [edges[state] for state in np.flatnonzero(is_repeated).tolist()]
        sources = np.repeat(
            np.arange(len(transitions)), [len(outgoing) for outgoing in transitions]
        )
        word_ids = np.fromiter(chain.from_iterable(transitions), np.int32)
        targets = np.fromiter(
            chain.from_iterable(map(dict.values, transitions)), np.int32
        )
        order = np.lexsort((word_ids, sources))
        order = order[is_repeated[targets[order]]]
        arrays = (
            depth[is_repeated],
            new_state_ids[link[is_repeated].clip(0)],
            counts_to_offsets(np.bincount(sources[order], minlength=len(transitions))),
            word_ids[order],
            new_state_ids[targets[order]],
        )
        return cls(encoded.dictionary, *(array.astype(np.int32) for array in arrays))

    @classmethod
    def from_bytes(cls, data: pa.Buffer) -> RepeatAutomaton:
        batch = pa.ipc.open_stream(data).read_next_batch()
        vocabulary, *arrays = (column.values for column in batch.columns)
        return cls(vocabulary, *(array.to_numpy() for array in arrays))

    def to_bytes(self) -> bytes:
        """Serialize to a compressed Arrow IPC stream, which Spark treats as opaque binary."""
        columns = {
            name: pa.ListArray.from_arrays([0, len(v)], v)
            for name, v in vars(self).items()
        }
        batch = pa.record_batch(columns)
        sink = pa.BufferOutputStream()
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
            writer.write_batch(batch)
        return sink.getvalue().to_pybytes()

    def matching_statistics(self, passages: TokenizedTexts) -> np.ndarray:
        """Return the length of the longest match ending at each word, within its passage."""
        word_ids = (
            pc.index_in(passages.values, self.vocabulary)
            .fill_null(-1)
            .to_numpy()
            .tolist()
        )
        match_lengths = (
            self._walk(word_ids[start:end])
            for start, end in pairwise(passages.offsets.tolist())
        )
        return np.fromiter(chain.from_iterable(match_lengths), np.int64, len(word_ids))

    def _walk(self, word_ids: list[int]) -> Iterator[int]:
        depth = self.depth.data
        link = self.link.data
        first_edge = self.first_edge.data
        edge_word = self.edge_word.data
        edge_target = self.edge_target.data
        state = match_length = 0
        for word_id in word_ids:
            while True:
                end = first_edge[state + 1]
                edge = bisect_left(edge_word, word_id, first_edge[state], end)
                if edge < end and edge_word[edge] == word_id:
                    state = edge_target[edge]
                    match_length = match_length + 1
                    break
                if state == 0:
                    break
                state = link[state]
                match_length = depth[state]
            yield match_length


def _build_suffix_automaton(
    symbols: list[int],
) -> tuple[np.ndarray, np.ndarray, list[dict[int, int]], np.ndarray]:
    """Return each state's depth, suffix link and edges, and the state reached after each symbol.

    Uses the linear-time online construction of Blumer et al. (1985).
    """
    depth = [0]
    link = [-1]
    edges = [{}]
    prefix_states = []
    last = 0
    for symbol in symbols:
        state, last = last, len(depth)
        depth.append(depth[state] + 1)
        link.append(0)
        edges.append({})
        prefix_states.append(last)
        while state >= 0 and (target := edges[state].setdefault(symbol, last)) == last:
            state = link[state]
        if state < 0:
            continue
        if depth[target] == depth[state] + 1:
            link[last] = target
            continue
        clone = len(depth)
        depth.append(depth[state] + 1)
        link.append(link[target])
        edges.append(edges[target].copy())
        link[target] = link[last] = clone
        while state >= 0 and edges[state][symbol] == target:
            edges[state][symbol] = clone
            state = link[state]
    return np.array(depth), np.array(link), edges, np.array(prefix_states)
