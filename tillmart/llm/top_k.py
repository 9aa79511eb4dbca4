"""Exact top-k search by integer inner product, using columnar branch and bound (de Vries et al., 2002).

Queries and candidates are hash-partitioned into blocks of bounded size, and each pair of blocks is one tile. A tile
stores its candidates in columnar layout, one row per dimension, and accumulates scores a few dimensions at a time.
The remaining dimensions contribute at most the product of the two remaining norms. Candidates whose upper bound is
below a query's k-th best known score are pruned, and the rest are compacted. Spark merges the per-tile top-k results.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillmart.llm.arrays import to_padded_matrix, concat_ranges, find_run_boundaries
from tillmart.llm.corpus import is_finite_vector
from tillmart.llm.runtime import map_groups, count_partitions

# Below this squared norm, no inner product overflows 64 bits.
MAX_SQUARED_NORM = 9e18

# Query batch size within a tile.
QUERIES_PER_PASS = 32

# While more than this fraction of pairs remains, a dense matrix product is cheaper than scoring individual pairs.
DENSITY_THRESHOLD = 0.1


def quantize(vectors: DataFrame, scale: int) -> DataFrame:
    """Quantize (vec_id, embedding) rows to (vec_id, codes), using ``floor(scale * x)`` for each component x.

    Drops null ids, null vectors, vectors with a null or non-finite component, and vectors whose squared norm would
    overflow 64 bits. Deduplicates by id, keeping the lexicographically smallest vector.
    """
    scaled = F.expr(f"transform(embedding, x -> double(x) * {scale})")
    within_norm_limit = F.expr(
        f"aggregate(scaled, 0D, (mass, x) -> mass + x * x) < {MAX_SQUARED_NORM}"
    )
    return (
        vectors.select(F.col("vec_id").cast("long"), scaled.alias("scaled"))
        .filter(
            F.col("vec_id").isNotNull()
            & is_finite_vector(F.col("scaled"))
            & within_norm_limit
        )
        .groupBy("vec_id")
        .agg(F.expr("min(transform(scaled, x -> floor(x))) AS codes"))
    )


def search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    queries_per_block: int = 8192,
    candidates_per_block: int = 8192,
    dimensions_per_step: int = 16,
) -> DataFrame:
    """Return each query's top ``k`` candidates as (query_id, rank, vec_id, score) rows.

    Both inputs must come from ``quantize``. Self-matches by id are excluded, and ties go to the smaller vec_id.
    A query with fewer than ``k`` candidates returns them all. Shorter vectors are zero-padded. If either input is
    empty, so is the result. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be positive")
    block_counts = {
        "query_block": count_partitions(queries.count(), queries_per_block),
        "candidate_block": count_partitions(candidates.count(), candidates_per_block),
    }

    def replicate_to_tiles(
        df: DataFrame, block_col: str, other_block_col: str
    ) -> DataFrame:
        return df.selectExpr(
            "vec_id",
            "codes",
            f"{block_col == 'query_block'} AS is_query",
            f"pmod(xxhash64(vec_id), {block_counts[block_col]}) AS {block_col}",
            f"explode(sequence(0L, {block_counts[other_block_col] - 1})) AS {other_block_col}",
        )

    tiles = replicate_to_tiles(queries, *block_counts).unionByName(
        replicate_to_tiles(candidates, *reversed(block_counts))
    )
    search_tile = partial(_search_tile, k=k, step=dimensions_per_step)
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        map_groups(
            tiles,
            list(block_counts),
            search_tile,
            "query_id long, vec_id long, score long",
        )
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )


class Columns:
    """Vectors in columnar layout, split into slabs of ``step`` dimensions, with the remaining norm after each slab."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, step: int) -> None:
        self.ids = ids
        columns = np.ascontiguousarray(vectors.T)
        self.slabs = [
            columns[start : start + step]
            for start in range(0, max(len(columns), 1), step)
        ]
        squared_norms = [
            np.square(slab, dtype=float).sum(axis=0) for slab in self.slabs[1:]
        ] + [np.zeros(len(ids))]
        self.remaining = np.sqrt(np.cumsum(squared_norms[::-1], axis=0)[::-1])


def prune_candidates(
    queries: Columns, candidates: Columns, k: int, rounding: float
) -> tuple[np.ndarray, ...]:
    """Return (query ids, candidate ids, scores) for a superset of each query's top ``k``, including ties.

    Bounds are computed in floating point, so they are compared with a tolerance of ``rounding``.
    """
    slabs = list(zip(queries.slabs, candidates.slabs, strict=True))
    scores = slabs[0][0].T @ slabs[0][1]

    # Fully score the best partial matches to get a threshold that k candidates reach, even excluding a self-match.
    thresholds = np.full(len(queries.ids), -np.inf)
    if len(candidates.ids) > k:
        shortlist_size = min(16 * k, len(candidates.ids))
        shortlist = np.argpartition(scores, -shortlist_size, axis=1)[
            :, -shortlist_size:
        ]
        full_scores = sum(
            np.einsum("dq,dqc->qc", query_slab, candidate_slab[:, shortlist])
            for query_slab, candidate_slab in slabs
        )
        thresholds = np.sort(full_scores, axis=1)[:, -k - 1] - rounding

    slabs_done = 0
    while True:
        is_active = (
            scores
            + np.outer(queries.remaining[slabs_done], candidates.remaining[slabs_done])
            >= thresholds[:, None]
        )
        slabs_done += 1
        if (
            slabs_done == len(slabs)
            or np.count_nonzero(is_active) <= DENSITY_THRESHOLD * is_active.size
        ):
            break
        scores += slabs[slabs_done][0].T @ slabs[slabs_done][1]
    (query_idx, candidate_idx), scores = np.nonzero(is_active), scores[is_active]
    for i, (query_slab, candidate_slab) in enumerate(slabs[slabs_done:], slabs_done):
        scores += np.einsum(
            "dp,dp->p", query_slab[:, query_idx], candidate_slab[:, candidate_idx]
        )
        is_active = (
            scores
            + queries.remaining[i][query_idx] * candidates.remaining[i][candidate_idx]
            >= thresholds[query_idx]
        )
        query_idx = query_idx[is_active]
        candidate_idx = candidate_idx[is_active]
        scores = scores[is_active]
    return (
        queries.ids[query_idx],
        candidates.ids[candidate_idx],
        scores.astype(np.int64),
    )


def _search_tile(rows: pa.Table, k: int, step: int) -> pa.Table:
    ids = rows["vec_id"].to_numpy()
    is_query = rows["is_query"].to_numpy()
    vectors = to_padded_matrix(rows["codes"])
    squares = np.square(vectors, dtype=float)
    max_sq_norm = squares.sum(axis=1).max()
    # Order dimensions by descending sum of squares so bounds tighten early. Doubles hold sums below 2**53 exactly.
    vectors = vectors[:, np.argsort(-squares.sum(axis=0))].astype(
        float if max_sq_norm < 2**52 else np.int64
    )
    candidates = Columns(ids[~is_query], vectors[~is_query], step)
    query_indices = np.flatnonzero(is_query)
    results = [np.empty((3, 0), np.int64)]
    for start in range(0, len(query_indices), QUERIES_PER_PASS):
        batch = query_indices[start : start + QUERIES_PER_PASS]
        matches = np.array(
            prune_candidates(
                Columns(ids[batch], vectors[batch], step),
                candidates,
                k,
                rounding=max_sq_norm * 1e-9,
            )
        )
        matches = matches[:, matches[0] != matches[1]]
        matches = matches[:, np.lexsort((matches[1], -matches[2], matches[0]))]
        boundaries = find_run_boundaries(matches[0])
        results.append(
            matches[
                :, concat_ranges(boundaries[:-1], np.minimum(np.diff(boundaries), k))
            ]
        )
    return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])
