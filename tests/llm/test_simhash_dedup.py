"""Test anchor-based SimHash grouping against brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    components,
    documents,
    apply_random_edits,
    prose,
)
from tests.support import to_multiset, create_df
from tillmart.llm import queries, simhash_dedup
from tillmart.llm.components import find_connected_components


def simhash(features: list[bytes]) -> int:
    hashes = np.array(
        [xxhash.xxh64_intdigest(feature, 42) for feature in features], np.uint64
    )
    bit_counts = (hashes[:, None] >> np.arange(64, dtype=np.uint64) & 1).sum(axis=0)
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(features))


def fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, 1))
        if words
    ]
    return simhash(shingles)


def group_by_hamming_distance(
    fingerprints: set[int], max_bits: int
) -> dict[int, set[int]]:
    return components(
        fingerprints,
        (
            p
            for p in combinations(fingerprints, 2)
            if ((p[0] ^ p[1]) % 2**64).bit_count() <= max_bits
        ),
    )


def expected_groups(rows: list[tuple]) -> list[tuple]:
    doc_fingerprints = [
        (doc_id, fingerprint(text)) for doc_id, text in dict.fromkeys(rows)
    ]
    groups = group_by_hamming_distance({fp for _, fp in doc_fingerprints}, 4)
    return [
        (
            doc_id,
            fp,
            min(
                (
                    other_id
                    for other_id, other_fp in doc_fingerprints
                    if other_fp in groups[fp] and other_id is not None
                ),
                default=None,
            ),
        )
        for doc_id, fp in doc_fingerprints
    ]


@pytest.mark.parametrize("max_bits", [0, 3, 4])
def test_spanning_edges_preserve_components_with_skewed_anchors(
    spark, settings, max_bits
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "97"})
    rng, fingerprints = random.Random(max_bits), set()
    for _ in range(300):
        base = rng.getrandbits(64)
        fingerprints |= {
            base,
            base ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5))),
        }
    fingerprints |= {
        base ^ sum(1 << bit for bit in rng.sample(range(20, 64), 4)) for _ in range(300)
    }
    fingerprints = {(value ^ 1 << 63) - (1 << 63) for value in fingerprints}
    edges = simhash_dedup.find_spanning_edges(
        create_df(spark, "fingerprint bigint", zip(fingerprints)), max_bits, 8
    ).collect()
    assert components(fingerprints, edges) == group_by_hamming_distance(
        fingerprints, max_bits
    )


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    chain = rng.sample(range(100), 40)
    edges = [*zip(chain, chain[1:]), *((150, leaf) for leaf in range(100, 200))]
    edges += [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(120)]
    expected = {
        node: min(group)
        for node, group in components(range(400), edges).items()
        if node != min(group)
    }
    assert to_multiset(
        find_connected_components(create_df(spark, "a bigint, b bigint", edges))
    ) == to_multiset(expected.items())


def test_groups_and_deduplicates_edge_case_documents(spark):
    long_text = prose(1, 20_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, long_text),
        (21, apply_random_edits(long_text, 2)),
        (22, "ONE"),
        (3, "one"),
        (3, "another text"),
    ]
    rows += [(None, long_text), (None, "has no id")]
    docs_df = corpora.with_conflicting_columns(documents(spark, rows))
    actual = [
        (doc_id, fp % 2**64, group_id)
        for doc_id, fp, group_id in simhash_dedup.near_duplicate_groups(
            docs_df
        ).collect()
    ]
    assert to_multiset(actual) == to_multiset(expected_groups(rows))
    deduplicated_rows = simhash_dedup.drop_near_duplicates(docs_df).collect()
    assert to_multiset(row[:1] for row in deduplicated_rows) == to_multiset(
        zip([0, 3, 3, 4, 5, 6, 7, 8, 20, None])
    )
    assert corpora.has_conflicting_columns(deduplicated_rows)


def test_simhash_groups_query_matches_brute_force(spark, shop):
    expected = expected_groups(
        corpora.read_table_rows(shop, "documents", "doc_id", "text")
    )
    assert len({group_id for _, _, group_id in expected}) < len(
        {fp for _, fp, _ in expected}
    )
    assert to_multiset(queries.simhash_groups(spark, shop)) == to_multiset(
        (doc_id, f"{fp:016x}", group_id) for doc_id, fp, group_id in expected
    )
