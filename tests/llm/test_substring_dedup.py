"""Test suffix arrays and substring deduplication against brute-force implementations."""

from __future__ import annotations

import hashlib
import re
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, apply_random_edits, prose
from tests.support import to_multiset
from tillmart.llm import queries
from tillmart.llm.arrays import lengths_to_offsets
from tillmart.llm.substring_dedup import PartitionSizes, remove_duplicate_substrings
from tillmart.llm.suffix_array import (
    build_lcp_array,
    find_first_occurrences,
    build_suffix_array,
)

REPETITIVE_BYTES = st.lists(
    st.sampled_from([b"a", b"\x00", b"\xff", b"abababab", b"a" * 11]), max_size=25
).map(b"".join)


def expected_removals(rows: list[tuple], length: int) -> list[tuple]:
    """Return (doc_id, removed spans, retained segments) for each row."""
    ranked_docs = [
        (float("inf") if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    min_rank_by_window: dict[bytes, float] = {}
    for rank, data in sorted(ranked_docs):
        for start in range(len(data) - length + 1):
            min_rank_by_window.setdefault(data[start : start + length], rank)
    results = []
    for (doc_id, _), (rank, data) in zip(rows, ranked_docs, strict=True):
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if min_rank_by_window[data[start : start + length]] < rank:
                duplicate_mask[start : start + length] = b"x" * length
        segments = [
            data[slice(*gap.span())] for gap in re.finditer(b"\0+", duplicate_mask)
        ]
        results.append(
            (
                doc_id,
                tuple(match.span() for match in re.finditer(b"x+", duplicate_mask)),
                segments,
            )
        )
    return results


@settings(max_examples=300, deadline=None, database=None)
@given(REPETITIVE_BYTES, st.integers(2, 30))
def test_suffix_and_lcp_arrays_match_brute_force(data, depth):
    text = np.frombuffer(data, np.uint8)
    suffix_array, _ = build_suffix_array(text, depth)
    prefixes = [data[start : start + depth] for start in suffix_array]
    assert sorted(suffix_array) == list(range(len(data)))
    assert prefixes == sorted(prefixes, key=lambda prefix: prefix.ljust(depth, b"\0"))
    assert build_lcp_array(text, suffix_array, depth)[1:].tolist() == [
        len(commonprefix(pair)) for pair in pairwise(prefixes)
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(REPETITIVE_BYTES.filter(len), min_size=1, max_size=4), st.integers(2, 21)
)
def test_merged_suffix_arrays_find_first_occurrence_of_each_window(chunks, length):
    data = b"".join(chunks)
    offsets = lengths_to_offsets(np.array([len(chunk) for chunk in chunks]))
    starts = [
        start
        for low, high in pairwise(offsets)
        for start in range(low, high - length + 1)
    ]
    first_occurrences = find_first_occurrences(
        np.frombuffer(data, np.uint8),
        np.isin(range(len(data)), starts),
        length,
        offsets,
    )
    seen = {}
    assert first_occurrences[starts].tolist() == [
        seen.setdefault(data[start : start + length], start) for start in starts
    ]


@pytest.mark.parametrize(
    ("length", "sizes"),
    [
        (50, PartitionSizes()),
        (50, PartitionSizes(2048, 16_384, 3, 5)),
        (7, PartitionSizes(4096, 32_768, 2, 8)),
    ],
)
def test_removals_match_brute_force_across_partition_sizes(spark, length, sizes):
    boilerplate = prose(1, 20)
    long_text = prose(2, 3000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, long_text),
        (21, apply_random_edits(long_text, 3, 30)),
        (22, "a" * 70),
        (23, prose(4, 15) * 3),
    ]
    rows += [
        (100 + n, f"{prose(n % 40, 3)} {boilerplate} {prose(100 + n, 9)}")
        for n in range(120)
    ]
    # Edge cases: a span that starts and ends inside multi-byte characters, a duplicate row, a duplicate ID and a null ID.
    rows += [
        (30, f"é{prose(5, 15)}ä"),
        (31, f"©{prose(5, 15)}ö"),
        (20, long_text),
        (30, prose(5, 15)),
        (None, boilerplate),
    ]
    actual = remove_duplicate_substrings(
        corpora.with_conflicting_columns(documents(spark, rows)), length, sizes
    ).collect()
    assert to_multiset(
        (row.doc_id, tuple(map(tuple, row.spans)), row.kept_bytes, row.text or "")
        for row in actual
    ) == to_multiset(
        (
            doc_id,
            spans,
            b"".join(segments),
            "".join(segment.decode(errors="ignore") for segment in segments),
        )
        for doc_id, spans, segments in expected_removals(rows, length)
    )
    assert corpora.has_conflicting_columns(actual) and [
        row.text for row in actual if row.doc_id == 0
    ] == [None]


def test_finds_duplicates_in_text_exceeding_suffix_array_size(spark):
    long_text = prose(1, 400_000)
    actual_df = remove_duplicate_substrings(
        documents(spark, [(1, long_text), (2, f"#{long_text[-200_000:]}#")])
    ).select("doc_id", "text")
    assert to_multiset(actual_df) == to_multiset([(1, long_text), (2, "##")])


def test_repeated_passages_query_matches_brute_force(spark, shop):
    expected = []
    for doc_id, spans, segments in expected_removals(
        corpora.read_table_rows(shop, "documents", "doc_id", "text"), 50
    ):
        kept_bytes = b"".join(segments)
        num_removed = sum(end - start for start, end in spans)
        expected.append(
            (
                doc_id,
                len(kept_bytes) + num_removed,
                num_removed,
                len(spans),
                hashlib.sha256(kept_bytes).hexdigest(),
            )
        )
    assert to_multiset(queries.repeated_passages(spark, shop)) == to_multiset(expected)
