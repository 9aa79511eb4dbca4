"""Suffix arrays over byte strings in NumPy: construction, longest common prefix (LCP) arrays and merging."""

from __future__ import annotations

from itertools import pairwise

import numpy as np

from tillmart.llm.arrays import find_run_boundaries

# Two ranks and a position are packed into one 64-bit sort key, which limits the text size per suffix array.
POSITION_BITS = 21
MAX_TEXT_BYTES = (1 << POSITION_BITS) - 1

FIRST_KEY_BYTES = 5

# Kasai's algorithm is sequential, so it is vectorized across chunks of this many suffixes.
KASAI_CHUNK_SIZE = 8


def sliding_view(text: np.ndarray, kind: str, beyond: int = 0) -> np.ndarray:
    """Return a value of dtype ``kind`` at each byte offset of ``text``, plus ``beyond`` more, with zero padding."""
    padded = np.concatenate(
        [text, np.zeros(np.dtype(kind).itemsize + beyond, np.uint8)]
    )
    return np.ndarray(len(text) + beyond, kind, padded, strides=(1,))


def build_suffix_array(text: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes by at least their first ``depth`` bytes, using Larsson-Sadakane prefix doubling.

    Suffixes that share their first ``prefix_length`` bytes form a group, ranked by its first slot. Sorting a group
    by the ranks of the suffixes ``prefix_length`` bytes later doubles that length. Singleton groups are skipped.
    Also returns the slots sorted in the last round: only their suffixes can share ``depth`` bytes with another.
    """
    if len(text) > MAX_TEXT_BYTES:
        raise ValueError(f"A suffix array holds at most {MAX_TEXT_BYTES} bytes")
    prefix_length = min(depth, FIRST_KEY_BYTES)
    slots = suffixes = np.arange(len(text), dtype=np.int32)
    suffix_array = np.empty(len(text), np.int64)
    ranks = np.zeros(len(text) + depth, np.int32)
    keys = (sliding_view(text, ">u8") >> (64 - 8 * prefix_length)).view(np.int64)
    while True:
        keys <<= POSITION_BITS
        keys |= suffixes
        keys.sort()
        suffix_array[slots] = suffixes = keys & MAX_TEXT_BYTES
        if prefix_length >= depth or not len(slots):
            return suffix_array, slots
        keys >>= POSITION_BITS
        is_group_start = np.ones(len(keys) + 1, bool)
        is_group_start[1:-1] = keys[1:] != keys[:-1]
        ranks[suffixes] = group_ranks = (
            np.maximum.accumulate(slots * is_group_start[:-1]) + 1
        )
        tied = np.flatnonzero(~(is_group_start[:-1] & is_group_start[1:]))
        slots = slots[tied]
        suffixes = suffixes[tied]
        keys = group_ranks[tied].astype(np.int64)
        keys <<= POSITION_BITS
        keys |= ranks[prefix_length:][suffixes]
        prefix_length *= 2


def build_lcp_array(
    text: np.ndarray, suffix_array: np.ndarray, limit: int
) -> np.ndarray:
    """Return the LCP length of each suffix with its predecessor in ``suffix_array``, capped at ``limit``.

    Uses Kasai's algorithm: in text order, the LCP drops by at most one from a suffix to the next, so comparison
    resumes from that lower bound. ``suffix_array`` may be any subsequence of a full suffix array.
    """
    words = sliding_view(text, "<u8", beyond=1)
    slot_by_suffix = np.full(len(text) + 1, len(suffix_array), np.int32)
    slot_by_suffix[suffix_array] = np.arange(len(suffix_array))
    lcp = np.zeros(len(suffix_array) + 1, np.int64)
    in_text_order = np.sort(suffix_array[1:])
    for step in range(KASAI_CHUNK_SIZE):
        suffixes = in_text_order[step::KASAI_CHUNK_SIZE]
        slots = slot_by_suffix[suffixes]
        prev_slots = slot_by_suffix[suffixes - 1]
        predecessors = suffix_array[slots - 1]
        # The bound holds if the previous suffix's predecessor, without its first byte, sorts before this suffix.
        can_reuse_lcp = slot_by_suffix[suffix_array[prev_slots - 1] + 1] < slots
        lengths = np.maximum(lcp[prev_slots] - 1, 0) * can_reuse_lcp
        max_lengths = np.minimum(len(text) - np.maximum(suffixes, predecessors), limit)
        active = np.flatnonzero(lengths < max_lengths)
        while len(active):
            diff_bits = (
                words[suffixes[active] + lengths[active]]
                ^ words[predecessors[active] + lengths[active]]
            )
            lengths[active] += np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3
            active = active[(diff_bits == 0) & (lengths[active] < max_lengths[active])]
        lcp[slots] = np.minimum(lengths, max_lengths)
    return lcp[:-1]


class MergedSuffixArray:
    """Sorted index of the distinct ``length``-byte windows from multiple suffix arrays over one text."""

    def __init__(self, text: np.ndarray, length: int) -> None:
        self._windows = sliding_view(text, f"S{length}")
        self._heads = sliding_view(text, ">u8")
        self._spare_bits = 8 * max(8 - length, 0)
        self._starts = np.empty(0, np.int64)
        self._keys = np.empty(0, np.uint64)

    def merge(self, starts: np.ndarray) -> np.ndarray:
        """Merge sorted, distinct windows into the index and return the offset of each one's first indexed copy."""
        keys = self._heads[starts] >> self._spare_bits
        low = self._keys.searchsorted(keys, "left")
        high = self._keys.searchsorted(keys, "right")
        first_starts = starts.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) >> 1
            pivots = self._windows[self._starts[middle]]
            targets = self._windows[starts[active]]
            is_match = pivots == targets
            is_greater = pivots < targets
            first_starts[active[is_match]] = self._starts[middle[is_match]]
            low[active[is_greater]] = middle[is_greater] + 1
            high[active[~is_greater]] = middle[~is_greater]
            active = active[~is_match & (low[active] < high[active])]
        new_indices = np.flatnonzero(first_starts == starts)
        self._starts = np.insert(self._starts, low[new_indices], starts[new_indices])
        self._keys = np.insert(self._keys, low[new_indices], keys[new_indices])
        return first_starts


def find_first_occurrences(
    text: np.ndarray, is_window: np.ndarray, length: int, boundaries: np.ndarray
) -> np.ndarray:
    """Map each position where ``is_window`` is set to the first such position with the same ``length`` bytes.

    Builds one suffix array per segment between consecutive ``boundaries``. No window may cross a boundary.
    """
    first_starts = np.arange(len(text), dtype=np.int32)
    merged = MergedSuffixArray(text, length) if len(boundaries) > 2 else None
    for start, end in pairwise(boundaries):
        suffix_array, tied_slots = build_suffix_array(text[start:end], length)
        tied = suffix_array[tied_slots]
        tied = tied[is_window[start:][tied]]
        group_offsets = find_run_boundaries(
            np.cumsum(build_lcp_array(text[start:end], tied, length) < length)
        )
        first_starts[start + tied] = start + np.repeat(
            np.minimum.reduceat(tied, group_offsets[:-1]), np.diff(group_offsets)
        )
        if merged:
            is_first = is_window[start:end] & (
                first_starts[start:end] == np.arange(start, end)
            )
            distinct_starts = start + suffix_array[is_first[suffix_array]]
            first_starts[distinct_starts] = merged.merge(distinct_starts)
            first_starts[start:end] = first_starts[first_starts[start:end]]
    return first_starts
