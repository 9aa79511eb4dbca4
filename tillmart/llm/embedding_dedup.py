"""Exact cosine similarity self-join of the vectors within each label, using dual-tree traversal of cover trees.

Two vectors are *linked* if their cosine similarity meets the threshold. Vectors with the same direction are
deduplicated into one *point*. A label with too many points for one task is recursively partitioned around pivots
into *cells*. Spark traverses these upper tree levels with joins, pruning node pairs whose bounding balls are too far
apart. Each cell holds a cover tree, and a task continues the traversal for each remaining cell pair. Links for cell
pairs entirely within the threshold are counted without shuffling their vectors.

A vector has no links if its label or id is null, or if it is null, empty or zero or has a null or non-finite
component. Vectors of different dimensions are never linked. Duplicate rows are linked to each other.
Empty input produces empty output. Only vec_id, embedding and label are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillmart.llm.arrays import find_component_roots, to_padded_matrix
from tillmart.llm.components import find_connected_components
from tillmart.llm.corpus import is_finite_vector
from tillmart.llm.cover_tree import (
    TOLERANCE,
    CoverTree,
    cosine_to_distance,
    match_within_threshold,
)
from tillmart.llm.runtime import materialize_and_clean_up, map_batches, map_groups
from tillmart.operators.frames import (
    repartition_for_fanout,
    union_all,
    with_columns_evaluated_once,
)
from tillmart.operators.joins import skew_join
from tillmart.sources.storage import materialize

MAX_PIVOTS = 16


def _distance_expr(a: str, b: str) -> str:
    return f"sqrt(aggregate(zip_with({a}, {b}, (x, y) -> (x - y) * (x - y)), 0D, (total, square) -> total + square))"


def find_near_duplicate_groups(
    vectors: DataFrame, min_cosine: float, *, points_per_cell: int = 1536
) -> DataFrame:
    """Group near-duplicate vectors, returning (vec_id, n_links, component_id, kept) for each input row.

    ``n_links`` counts the other directly linked rows, ``component_id`` is the smallest vec_id in the connected
    component, and ``kept`` is true if that is the row's own vec_id. Tasks emit link counts and a spanning forest
    instead of every matching pair.
    """

    def assign_components() -> DataFrame:
        index = _CellIndex.build(vectors, min_cosine, points_per_cell)
        aggregate_links = partial(_aggregate_links, min_cosine=min_cosine)
        tile_links = map_batches(
            index.tiles(index.cell_pairs.filter("NOT whole")),
            aggregate_links,
            "a long, b long, links long",
        )
        edges = materialize(
            union_all([tile_links, _link_fully_connected_cells(index)]), "links"
        )
        roots = find_connected_components(edges).toDF("point", "root")
        link_counts = edges.groupBy(F.col("a").alias("point")).agg(
            F.sum("links").alias("links")
        )
        points = (
            index.points.join(link_counts, "point", "left")
            .join(roots, "point", "left")
            .selectExpr(
                "key",
                "first_id",
                "coalesce(root, point) AS root",
                "copies - 1 + coalesce(links, 0) AS links",
            )
        )
        points = materialize(points, "points")
        points = skew_join(
            points,
            points.groupBy("root").agg(F.min("first_id").alias("component_id")),
            "root",
        )
        valid_rows = index.rows.join(points, "key").selectExpr(
            "vec_id", "links AS n_links", "component_id"
        )
        return valid_rows.union(
            index.rows.filter("key IS NULL").selectExpr("vec_id", "0L", "vec_id")
        )

    return materialize_and_clean_up(
        vectors.sparkSession, "vector-groups", assign_components
    ).withColumn("kept", F.expr("vec_id <=> component_id"))


def find_similar_pairs(
    vectors: DataFrame, min_cosine: float, *, points_per_cell: int = 1536
) -> tuple[DataFrame, DataFrame]:
    """Return all linked representative pairs (a, b, cosine), a <= b, and the (vec_id, representative) mapping.

    Vectors with the same label and direction are represented by their smallest vec_id.
    """
    index = _CellIndex.build(vectors, min_cosine, points_per_cell)
    emit_links = partial(_emit_links, min_cosine=min_cosine)
    pairs = map_batches(
        index.tiles(index.cell_pairs), emit_links, "a long, b long, cosine double"
    )
    return pairs, index.rows.join(index.points, "key").selectExpr(
        "vec_id", "first_id AS representative"
    )


@dataclass(frozen=True)
class _CellIndex:
    """Spatial index of input ``rows`` with their point keys, ``points`` with their cells, and candidate cell pairs."""

    rows: DataFrame
    points: DataFrame
    cell_pairs: DataFrame

    @classmethod
    def build(
        cls, vectors: DataFrame, min_cosine: float, points_per_cell: int
    ) -> _CellIndex:
        if not -1 <= min_cosine <= 1 or points_per_cell < 1:
            raise ValueError(
                "min_cosine must be between -1 and 1, and points_per_cell positive"
            )
        rows = materialize(_normalise_vectors(vectors), "directions")
        points = (
            rows.filter("key IS NOT NULL")
            .groupBy("key", "cell", "unit")
            .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
            .withColumns(
                {"point": F.monotonically_increasing_id(), "distance": F.lit(2.0)}
            )
        )
        points = materialize(points, "points")
        pairs = points.selectExpr("cell AS a", "cell AS b", "false AS whole").distinct()
        while not (
            large_cells := points.groupBy("cell")
            .count()
            .filter(F.col("count") > points_per_cell)
        ).isEmpty():
            points = materialize(
                _split_large_cells(points, large_cells, points_per_cell), "points"
            )
            pairs = materialize(
                _expand_cell_pairs(pairs, points, cosine_to_distance(min_cosine)),
                "cell-pairs",
            )
        return cls(rows.select("vec_id", "key"), points, pairs)

    def tiles(self, pairs: DataFrame) -> DataFrame:
        """Return one tile per cell pair: a row holding the serialised cover trees of both cells."""
        schema = "cell string, point binary, first_id binary, copies binary, levels binary, units binary"
        cell_points = self.points.select("cell", "point", "first_id", "copies", "unit")
        trees = materialize(
            map_groups(cell_points, ["cell"], _build_cover_tree, schema), "trees"
        ).select("cell", F.struct("*"))
        with_left = repartition_for_fanout(
            pairs.join(trees.toDF("a", "left"), "a"), "b"
        )
        return with_left.join(trees.toDF("b", "right"), "b").selectExpr(
            "left", "right", "a = b AS is_same"
        )


def _normalise_vectors(vectors: DataFrame) -> DataFrame:
    """L2-normalise vectors, returning (vec_id, cell, unit, key).

    The key is a hash of the label and direction, and is null for invalid rows.
    """
    rows = vectors.selectExpr(
        "bigint(vec_id) AS vec_id",
        "label",
        "cast(embedding AS array<double>) AS vector",
    )
    rows = with_columns_evaluated_once(
        rows, norm=F.expr("sqrt(aggregate(vector, 0D, (total, x) -> total + x * x))")
    )
    is_valid = F.expr(
        "vec_id IS NOT NULL AND label IS NOT NULL AND norm > 0"
    ) & is_finite_vector(F.array("norm"))
    return rows.select(
        "vec_id",
        F.to_json(F.struct("label", F.size("vector").alias("size"))).alias("cell"),
        F.when(is_valid, F.expr("transform(vector, x -> x / norm + 0D)")).alias("unit"),
    ).withColumn("key", F.expr("unhex(md5(concat(cell, to_json(unit))))"))


def _split_large_cells(
    points: DataFrame, large_cells: DataFrame, points_per_cell: int
) -> DataFrame:
    """Split each of ``large_cells`` by assigning its points to the child cell of their nearest pivot."""
    pivot_rank = F.row_number().over(Window.partitionBy("cell").orderBy("key"))
    pivots = (
        points.select("cell", "unit", pivot_rank.alias("turn"))
        .filter(F.col("turn") <= MAX_PIVOTS)
        .join(large_cells, "cell")
        .filter(F.col("turn") <= F.ceil(2 * F.col("count") / points_per_cell))
        .groupBy("cell")
        .agg(F.collect_list(F.struct("turn", "unit")).alias("pivots"))
    )
    sort_key = f"struct({_distance_expr('unit', 'pivot.unit')} AS distance, hash(key, cell, pivot.turn), pivot.turn AS turn)"
    nearest = F.expr(f"array_min(transform(pivots, pivot -> {sort_key}))")
    return with_columns_evaluated_once(
        skew_join(points, pivots, "cell", "left"), nearest=nearest
    ).selectExpr(
        *("key", "point", "first_id", "copies", "unit"),
        "cell AS parent",
        "concat_ws('/', cell, nearest.turn) AS cell",
        "coalesce(nearest.distance, distance) AS distance",
    )


def _expand_cell_pairs(
    pairs: DataFrame, points: DataFrame, max_distance: float
) -> DataFrame:
    """Expand ``pairs`` into the child cell pairs that may contain a link.

    ``whole`` flags fully connected pairs, where every point in one cell is linked to every point in the other.
    """
    balls = points.groupBy("parent", "cell").agg(
        F.min_by("unit", "distance"), F.max("distance")
    )
    for side in "ab":
        pairs = pairs.join(
            balls.toDF(side, f"cell_{side}", f"centre_{side}", f"radius_{side}"), side
        )
    pairs = pairs.filter("a != b OR cell_a <= cell_b")
    return (
        with_columns_evaluated_once(
            pairs, apart=F.expr(_distance_expr("centre_a", "centre_b"))
        )
        .filter(f"apart - radius_a - radius_b <= {max_distance + TOLERANCE}D")
        .selectExpr(
            "cell_a AS a",
            "cell_b AS b",
            f"apart + radius_a + radius_b < {max_distance - TOLERANCE}D AS whole",
        )
    )


def _link_fully_connected_cells(index: _CellIndex) -> DataFrame:
    """Return (a, b, links) for fully connected cell pairs: link counts per point a, and edges connecting the points."""
    cells = index.points.groupBy("cell").agg(F.min("point"), F.sum("copies"))
    both_directions = "inline(array_distinct(array(struct(a AS cell, b AS other), struct(b AS cell, a AS other))))"
    neighbours = (
        index.cell_pairs.filter("whole")
        .selectExpr(both_directions)
        .join(cells.toDF("other", "b", "rows"), "other")
    )
    neighbour_stats = neighbours.groupBy("cell").agg(
        F.min("b").alias("b"),
        F.sum("rows").alias("rows"),
        F.expr("any(cell = other) AS itself"),
    )
    link_counts = index.points.join(neighbour_stats, "cell").selectExpr(
        "point AS a", "b", "rows - if(itself, copies, 0) AS links"
    )
    return link_counts.union(
        neighbours.join(cells.toDF("cell", "a", "own"), "cell").selectExpr(
            "a", "b", "0L"
        )
    )


def _build_cover_tree(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("point")
    tree, order = CoverTree.build(to_padded_matrix(rows["unit"]))
    arrays = {
        name: rows[name].to_numpy()[order] for name in ("point", "first_id", "copies")
    }
    arrays |= {"levels": tree.levels, "units": tree.points}
    return pa.table(
        {
            "cell": rows["cell"][:1],
            **{name: [array.tobytes()] for name, array in arrays.items()},
        }
    )


class _Cell:
    """A deserialised cover tree with the point id, smallest vec_id and row count of each point."""

    def __init__(self, serialised: dict[str, bytes]) -> None:
        self.point, self.first_id, self.copies = (
            np.frombuffer(serialised[name], np.int64)
            for name in ("point", "first_id", "copies")
        )
        unit_vectors = np.frombuffer(serialised["units"]).reshape(len(self.point), -1)
        self.tree = CoverTree(
            unit_vectors, np.frombuffer(serialised["levels"], np.int8)
        )


def _traverse_tiles(
    batches: Iterator[pa.RecordBatch], min_cosine: float
) -> Iterator[tuple]:
    """Yield each tile's two cells and the left and right point indices of its links, listing each link once."""
    for batch in batches:
        for tile in batch.to_pylist():
            left = _Cell(tile["left"])
            right = _Cell(tile["right"])
            links = match_within_threshold(left.tree, right.tree, min_cosine)
            yield left, right, *np.nonzero(
                np.triu(links, 1) if tile["is_same"] else links
            )


def _emit_links(
    batches: Iterator[pa.RecordBatch], min_cosine: float
) -> Iterator[pa.RecordBatch]:
    for left, right, left_idx, right_idx in _traverse_tiles(batches, min_cosine):
        a = left.first_id[left_idx]
        b = right.first_id[right_idx]
        unique_left_idx, inverse = np.unique(left_idx, return_inverse=True)
        cosines = (left.tree.points[unique_left_idx] @ right.tree.points.T)[
            inverse, right_idx
        ]
        yield pa.record_batch(
            {"a": np.minimum(a, b), "b": np.maximum(a, b), "cosine": cosines}
        )


def _aggregate_links(
    batches: Iterator[pa.RecordBatch], min_cosine: float
) -> Iterator[pa.RecordBatch]:
    """Per tile, yield each linked point a, the smallest point b in its local component, and its linked row count."""
    for left, right, left_idx, right_idx in _traverse_tiles(batches, min_cosine):
        points, inverse = np.unique(
            np.concatenate([left.point, right.point]), return_inverse=True
        )
        a = inverse[left_idx]
        b = inverse[len(left.point) :][right_idx]
        link_counts = np.bincount(
            a, right.copies[right_idx], len(points)
        ) + np.bincount(b, left.copies[left_idx], len(points))
        columns = {
            "a": points,
            "b": points[find_component_roots(len(points), a, b)],
            "links": link_counts.astype(np.int64),
        }
        yield pa.record_batch(columns).filter(link_counts > 0)
