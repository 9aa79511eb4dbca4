"""Test cosine similarity threshold matching and top-k search against brute-force implementations."""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpora import (
    components,
    read_table_rows,
    create_vectors_df,
    with_conflicting_columns,
)
from tests.support import to_multiset, connect_duckdb
from tillmart.llm import embedding_dedup, queries, top_k
from tillmart.llm.cover_tree import LEAF_LEVEL, CoverTree, match_within_threshold
from tillmart.statements import load_statement

INVALID_VECTORS = [None, [1.0, None], [1.0, math.nan], [math.inf, 1.0]]


def make_clustered_vectors(seed: int, count: int, dim: int) -> np.ndarray:
    """Generate unit vectors around a few cluster centres, ranging from near-duplicates to unrelated vectors."""
    rng = np.random.default_rng(seed)
    noise_scale = rng.choice([0.003, 0.15, 0.4, 3], (count, 1))
    centres = rng.normal(size=(4, dim))
    points = centres[rng.integers(4, size=count)] + noise_scale * rng.normal(
        size=(count, dim)
    )
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def is_finite(vector: list | None) -> bool:
    return vector is not None and all(
        x is not None and math.isfinite(x) for x in vector
    )


def expected_links(rows: list[tuple], min_cosine: float) -> list[tuple[int, int]]:
    valid_indices = [
        i
        for i, (vec_id, v, label) in enumerate(rows)
        if None not in (vec_id, label) and is_finite(v) and any(v)
    ]
    return [
        (a, b)
        for a, b in combinations(valid_indices, 2)
        if (rows[a][2], len(x := rows[a][1])) == (rows[b][2], len(y := rows[b][1]))
        and np.dot(x, y) / math.hypot(*x) / math.hypot(*y) >= min_cosine
    ]


def expected_groups(rows: list[tuple], min_cosine: float) -> list[tuple]:
    edges = expected_links(rows, min_cosine)
    degrees = np.bincount(np.array(edges, int).ravel(), minlength=len(rows))
    groups = components(range(len(rows)), edges)
    group_ids = [min(rows[member][0] for member in groups[i]) for i in range(len(rows))]
    return [
        (row[0], degree, group_id, row[0] == group_id)
        for row, degree, group_id in zip(rows, degrees, group_ids, strict=True)
    ]


def expected_neighbours(rows: list[tuple], query_stride: int, k: int) -> list[tuple]:
    quantized = {
        n: [math.floor(256 * x) for x in vector]
        for n, vector, _ in rows
        if n is not None and is_finite(vector)
    }
    results = []
    for query_id in (n for n in quantized if n % query_stride == 0):
        scores = sorted(
            (-sum(x * y for x, y in zip(quantized[query_id], quantized[n])), n)
            for n in quantized
            if n != query_id
        )
        results += [
            (query_id, rank, n, -score) for rank, (score, n) in enumerate(scores[:k], 1)
        ]
    return results


def test_cover_tree_satisfies_covering_and_separation_invariants():
    tree, order = CoverTree.build(make_clustered_vectors(1, 400, 5))
    assert sorted(order) == list(range(400))
    for level in range(1, LEAF_LEVEL):
        centres, radii = tree.balls(np.arange(np.sum(tree.levels <= level)), level)
        _, parents = tree.descendants(
            np.arange(np.sum(tree.levels < level)), level - 1, level
        )
        siblings = np.triu(parents[:, None] == parents, 1)
        assert (
            radii.max()
            <= 2.0 ** (1 - level)
            < np.linalg.norm(centres[:, None] - centres, axis=2)[siblings].min()
        )


@pytest.mark.parametrize("size", [2, 6, 64])
@pytest.mark.parametrize("min_cosine", [-0.5, 0.6, 0.93, 0.99999])
def test_dual_tree_traversal_matches_brute_force(size, min_cosine):
    points = make_clustered_vectors(size, 500, size)
    (left, _), (right, _) = CoverTree.build(points[:300]), CoverTree.build(points[300:])
    assert (
        match_within_threshold(left, right, min_cosine)
        == (left.points @ right.points.T >= min_cosine)
    ).all()


def test_grouping_handles_skewed_labels_and_invalid_rows(spark):
    rows = [
        (n, list(point * (1 + n % 3)), int(n % 5 == 0))
        for n, point in enumerate(make_clustered_vectors(2, 500, 6))
    ]
    rows += [
        (600 + n, vector, 0)
        for n, vector in enumerate(
            [*INVALID_VECTORS, [], [0.0] * 6, [1.0, 0.0], [2.0, -0.0]]
        )
    ]
    rows += [
        (700, rows[1][1], None),
        (701, rows[1][1], None),
        (None, rows[1][1], 0),
        rows[1],
        (2, rows[3][1], 1),
    ]
    actual_df = embedding_dedup.find_near_duplicate_groups(
        with_conflicting_columns(create_vectors_df(spark, rows)),
        0.93,
        points_per_cell=16,
    )
    assert to_multiset(actual_df) == to_multiset(expected_groups(rows, 0.93))


def test_similar_pairs_contain_only_representatives(spark):
    rows = [
        (n, list(point), 0) for n, point in enumerate(make_clustered_vectors(3, 200, 6))
    ]
    duplicates = [(1000 + n, rows[0][1], 0) for n in range(100)]
    pairs_df, members_df = embedding_dedup.find_similar_pairs(
        create_vectors_df(spark, rows + duplicates), 0.93, points_per_cell=80
    )
    assert to_multiset(
        pairs_df.filter("cosine >= 0.93").select("a", "b")
    ) == to_multiset(expected_links(rows, 0.93))
    assert to_multiset(members_df) == to_multiset(
        (n, n if n < 1000 else 0) for n, _, _ in rows + duplicates
    )


def test_search_across_multiple_blocks_matches_brute_force(spark):
    rows = [
        (n, list(point * (1 + n % 3)), 0)
        for n, point in enumerate(make_clustered_vectors(4, 900, 20))
    ]
    rows += [
        (1000 + 5 * n, vector, None)
        for n, vector in enumerate([*INVALID_VECTORS, [], [0.0] * 20, [-0.001, 9.0]])
    ]
    rows += [(2000 + n, rows[10][1], 0) for n in range(12)] + [
        rows[20],
        (None, rows[20][1], 0),
    ]
    rows += [(3000, [3e6 + 0.3, -1.0], 0), (3001, [3e6 + 0.7, 1.0], 0)]
    quantized_df = top_k.quantize(
        with_conflicting_columns(create_vectors_df(spark, [*rows, (4000, [1e30], 0)])),
        256,
    )
    block_sizes = {
        "queries_per_block": 40,
        "candidates_per_block": 400,
        "dimensions_per_step": 4,
    }
    assert to_multiset(
        top_k.search(
            quantized_df.filter("vec_id % 10 = 0"), quantized_df, 5, **block_sizes
        )
    ) == to_multiset(expected_neighbours(rows, 10, 5))


def test_search_returns_all_candidates_when_fewer_than_k(spark):
    rows = [(0, [1.0], 0), (1, [-1.0], 0), (2, [-1.0], 0)]
    quantized_df = top_k.quantize(create_vectors_df(spark, rows), 256)
    assert to_multiset(
        top_k.search(quantized_df, quantized_df, 5, candidates_per_block=1)
    ) == to_multiset(expected_neighbours(rows, 1, 5))


def test_bounds_prune_nearly_all_candidates():
    quantized = np.floor(256 * np.random.default_rng(1).normal(size=(4000, 64)))
    columnar_vectors = top_k.Columns(np.arange(20), quantized[:20], 16), top_k.Columns(
        np.arange(4000), quantized, 16
    )
    assert len(top_k.prune_candidates(*columnar_vectors, 5, 1.0)[0]) < 0.02 * 20 * 4000


def test_embedding_queries_match_brute_force(spark, shop):
    rows = read_table_rows(shop, "embeddings", "vec_id", "embedding", "label")
    assert to_multiset(queries.embedding_groups(spark, shop)) == to_multiset(
        expected_groups(rows, 0.93)
    )
    assert to_multiset(queries.nearest_vectors(spark, shop)) == to_multiset(
        expected_neighbours(rows, 50, 5)
    )


@pytest.mark.parametrize("query", [queries.embedding_groups, queries.nearest_vectors])
def test_embedding_queries_match_reference_sql_on_large_dataset(
    spark, large_shop, query
):
    assert to_multiset(query(spark, large_shop)) == to_multiset(
        connect_duckdb(large_shop).sql(load_statement(query.__name__)).fetchall()
    )
