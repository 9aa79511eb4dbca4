"""Apply the merges of a byte-level BPE vocabulary using forced-boundary splitting.

A merge can join two adjacent bytes only if some token contains that byte pair. Every other pair is a guaranteed
token boundary. The fragments between boundaries cannot affect each other, so they are merged independently in a
vectorised batch. Concatenating their token ids gives the encoding of the full input.
"""

from __future__ import annotations

import heapq
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillmart.llm.arrays import flatten_bytes

# Marks a byte that has been merged into the preceding token.
MERGED_SENTINEL = -1

# Vectorised merging takes one iteration per merge in the longest fragment, so fragments longer than this use a heap.
MAX_VECTORISED_LENGTH = 48

_NO_MERGE = 1 << 62
_POSITION_MASK = (1 << 32) - 1


def _build_byte_symbols() -> list[str]:
    """Return each byte's vocabulary symbol: printable bytes map to themselves, the rest to U+0100 onwards."""
    unused_code_points = count(256)
    return [
        chr(
            byte
            if chr(byte).isprintable() and byte != ord(" ")
            else next(unused_code_points)
        )
        for byte in range(256)
    ]


class MergeTable:
    """BPE merges from the ``model`` section of a ``tokenizers`` file. ``spellings`` maps token ids to their bytes."""

    def __init__(self, model: dict) -> None:
        vocab = model["vocab"]
        word_suffix = model.get("end_of_word_suffix") or ""
        symbols = _build_byte_symbols()
        self._byte_ids = np.array(
            [
                [vocab[symbol + suffix] for symbol in symbols]
                for suffix in ("", word_suffix)
            ]
        )
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._ranks = {(vocab[a], vocab[b]): rank for rank, (a, b) in enumerate(pairs)}
        self._pairs = pa.array(
            [vocab[a] << 32 | vocab[b] for a, b in pairs], pa.int64()
        )
        self._products = np.array([vocab[a + b] for a, b in pairs], np.int64)

        symbol_to_byte = {ord(symbol): byte for byte, symbol in enumerate(symbols)}
        self.spellings = {
            token_id: token.removesuffix(word_suffix)
            .translate(symbol_to_byte)
            .encode("latin-1")
            for token, token_id in vocab.items()
        }
        data, offsets = flatten_bytes(pa.array(self.spellings.values(), pa.binary()))
        interior_idx = np.delete(np.arange(len(data) + 1), offsets)
        self._is_joinable = np.zeros((256, 256), bool)
        self._is_joinable[data[interior_idx - 1], data[interior_idx]] = True

    def forced_cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask over adjacent byte pairs that is true where no token contains the pair."""
        return ~self._is_joinable[data[:-1], data[1:]]

    def encode(self, data: np.ndarray, is_pretoken_boundary: np.ndarray) -> np.ndarray:
        """Return the id of the token starting at each byte, or ``MERGED_SENTINEL`` where none starts.

        ``is_pretoken_boundary`` marks the start of each pre-token and the end of ``data``.
        """
        ids = self._byte_ids[is_pretoken_boundary[1:].view(np.uint8), data]
        is_boundary = is_pretoken_boundary.copy()
        is_boundary[1:-1] |= self.forced_cuts(data)
        boundaries = np.flatnonzero(is_boundary)
        fragments = np.column_stack([boundaries[:-1], boundaries[1:]])
        is_long = np.diff(boundaries) > MAX_VECTORISED_LENGTH
        self._merge_in_step(ids, is_boundary, fragments[~is_long])
        for start, end in fragments[is_long]:
            ids[start:end] = self._merge_by_heap(ids[start:end].tolist())
        return ids

    def _priorities(
        self, ids: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return sort keys that order merges by rank, then left to right."""
        ranks = pc.index_in(ids[left] << 32 | ids[right], self._pairs).fill_null(
            _NO_MERGE >> 32
        )
        return ranks.to_numpy().astype(np.int64) << 32 | left

    def _merge_in_step(
        self, ids: np.ndarray, is_boundary: np.ndarray, fragments: np.ndarray
    ) -> None:
        """Merge ``ids`` in place. Each iteration applies the best merge in every active (start, end) fragment."""
        prev_pos = np.arange(-1, len(ids))
        next_pos = np.arange(1, len(ids) + 1)
        priorities = np.full(len(ids) + 1, _NO_MERGE)
        changed = np.flatnonzero(~is_boundary[1:])
        while len(fragments):
            priorities[changed] = self._priorities(ids, changed, next_pos[changed])
            best = np.minimum.reduceat(priorities, fragments.ravel())[::2]
            active = np.flatnonzero(best < _NO_MERGE)
            fragments = fragments.take(active, axis=0)
            best = best[active]
            left = best & _POSITION_MASK
            right = next_pos[left]
            next_pos[left] = successor = next_pos[right]
            prev_pos[successor] = left
            ids[left], ids[right] = self._products[best >> 32], MERGED_SENTINEL
            priorities[left] = priorities[right] = _NO_MERGE
            changed = np.concatenate(
                [prev_pos[left[~is_boundary[left]]], left[~is_boundary[successor]]]
            )

    def _merge_by_heap(self, fragment: list[int]) -> list[int]:
        ids = [MERGED_SENTINEL, *fragment, MERGED_SENTINEL]
        prev_pos = list(range(-1, len(ids)))
        next_pos = list(range(1, len(ids) + 1))
        heap = [
            (self._ranks[pair], pos)
            for pos, pair in enumerate(pairwise(ids))
            if pair in self._ranks
        ]
        heapq.heapify(heap)
        while heap:
            rank, left = heapq.heappop(heap)
            right = next_pos[left]
            if self._ranks.get((ids[left], ids[right])) != rank:
                continue
            ids[left], ids[right] = self._products.item(rank), MERGED_SENTINEL
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            for pos in (prev_pos[left], left):
                if (pair := (ids[pos], ids[next_pos[pos]])) in self._ranks:
                    heapq.heappush(heap, (self._ranks[pair], pos))
        return ids[1:-1]
