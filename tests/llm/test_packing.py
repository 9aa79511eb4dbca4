"""Test that packing places each chunk exactly once, without gaps, in a near-optimal number of sequences."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    read_table_rows,
    with_conflicting_columns,
)
from tests.llm.test_tokenising import WORD_TOKENIZER_PATH, reference_token_ids
from tests.support import to_multiset, create_df
from tillmart.llm import packing, queries
from tillmart.llm.tokens import pack_ids, unpack_ids


def get_sequence_lengths(rows: list) -> list[int]:
    """Return the sorted token counts per sequence, asserting that each sequence is contiguous."""
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: (row.offset, row.length or 0)):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length or 0
    return sorted(sequence_lengths.values())


def expected_pieces(rows: list[tuple], capacity: int) -> list[tuple]:
    return [
        (
            doc_id,
            start // capacity,
            start,
            len(ids[start : start + capacity]),
            pack_ids(ids[start : start + capacity]),
        )
        for doc_id, text in rows
        for ids in [[*reference_token_ids(WORD_TOKENIZER_PATH, text), 1]]
        for start in range(0, len(ids), capacity)
    ]


def test_best_fit_selects_fullest_bin_with_capacity():
    assert packing.pack_best_fit([6, 7, 3, 4], 10) == ([0, 1, 1, 0], [0, 0, 7, 6])


def test_underfilled_bins_are_merged_across_groups(spark):
    items_df = create_df(
        spark,
        "number int, length int",
        [(number, 1 + number % 3) for number in range(240)],
    )
    rows = packing.pack(items_df, 500, items_per_group=16, fan_in=4).collect()
    assert sorted(row.number for row in rows) == list(range(240))
    assert get_sequence_lengths(rows) == [480]


def test_packing_is_near_optimal_with_many_groups(spark):
    rng = random.Random(1)
    lengths = [min(1000, int(rng.lognormvariate(5, 1)) + 1) for _ in range(6000)]
    rows = packing.pack(
        create_df(spark, "length int", zip(lengths)),
        1000,
        items_per_group=500,
        fan_in=4,
    ).collect()
    assert (
        sum(get_sequence_lengths(rows)) == sum(lengths)
        and max(get_sequence_lengths(rows)) <= 1000
    )
    assert len(get_sequence_lengths(rows)) <= 1.005 * sum(lengths) / 1000 + 1


def test_pack_handles_unmergeable_bins_and_edge_case_lengths(spark):
    lengths = [60] * 100 + [None, 0, 250]
    rows = packing.pack(
        create_df(spark, "length int", zip(lengths)), 100, items_per_group=8, fan_in=8
    ).collect()
    assert len(rows) == len(lengths) and get_sequence_lengths(rows) == [60] * 100 + [
        250
    ]


def test_assembled_sequences_preserve_edge_case_documents(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (3, "one"),
        (20, prose(1, 20_000)),
        (21, "the " * 63),
    ]
    chunks_df = packing.split_into_chunks(
        with_conflicting_columns(documents(spark, rows)), WORD_TOKENIZER_PATH, 64, 1
    )
    actual = [
        (
            doc_id,
            chunk_index,
            chunk_index * 64,
            length,
            pack_ids(unpack_ids(sequence.token_ids)[offset : offset + length]),
        )
        for sequence in packing.assemble_sequences(
            packing.pack(chunks_df, 64)
        ).collect()
        for offset, length, doc_id, chunk_index in sequence.contents
    ]
    assert to_multiset(actual) == to_multiset(expected_pieces(rows, 64))


def test_packed_documents_query_matches_reference_token_ids(spark, small_shop):
    rows = queries.packed_documents(spark, small_shop).collect()
    expected = expected_pieces(
        read_table_rows(small_shop, "documents", "doc_id", "text"), 4096
    )
    assert to_multiset(row[:5] for row in rows) == to_multiset(
        (*chunk[:4], zlib.crc32(chunk[4])) for chunk in expected
    )
    assert (
        max(get_sequence_lengths(rows)) <= 4096
        and len(get_sequence_lengths(rows))
        <= sum(get_sequence_lengths(rows)) / 4096 + 2
    )
