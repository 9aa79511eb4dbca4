"""Cover trees (Beygelzimer, Kakade and Langford 2006) over a bounded set of unit vectors."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np

from tillmart.llm.arrays import concat_ranges

# Safety margin for distance bounds. Distances computed from inner products are accurate to about 1e-8 near zero.
TOLERANCE = 1e-6

# Level at which every point is its own leaf. Level 0 has radius 2, which covers the unit sphere.
LEAF_LEVEL = 6


def cosine_to_distance(cosine: float) -> float:
    """Convert cosine similarity to the Euclidean distance between two unit vectors."""
    return float(np.sqrt(2 - 2 * cosine))


@dataclass(frozen=True)
class CoverTree:
    """A cover tree stored as points in depth-first order, each with the first level at which it is a node centre.

    A node spans its centre and the points up to the next centre of its level. These lie within ``2 ** (1 - level)``
    of the centre, and sibling centres are further apart than that. A centre remains a centre at all deeper levels.
    """

    points: np.ndarray
    levels: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray) -> tuple[CoverTree, np.ndarray]:
        """Build a tree and return it with the permutation that puts ``points`` in tree order."""
        order = np.arange(len(points))
        levels = np.full(len(points), LEAF_LEVEL, np.int8)
        levels[0] = 0
        for level in range(1, LEAF_LEVEL):
            covering_cosine = 1 - 4.0 ** (1 - level) / 2
            for start, end in pairwise([*np.flatnonzero(levels < level), len(points)]):
                if end - start == 1:
                    continue
                members = order[start:end].copy()
                covers = points[members] @ points[members].T >= covering_cosine
                unassigned = np.ones(len(members), bool)
                for centre in range(len(members)):
                    if unassigned[centre]:
                        child = members[unassigned & covers[centre]]
                        unassigned &= ~covers[centre]
                        order[start : start + len(child)] = child
                        levels[start] = min(levels[start], level)
                        start += len(child)
        return cls(points[order], levels), order

    @cached_property
    def _nodes(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Node offsets and radii for each level. A radius is the actual distance from centre to furthest point."""
        nodes = []
        for level in range(LEAF_LEVEL + 1):
            is_centre = self.levels <= level
            centres = np.flatnonzero(is_centre)
            non_centres = np.flatnonzero(~is_centre)
            node_ids = np.cumsum(is_centre)[non_centres] - 1
            radii = np.zeros(len(centres))
            np.maximum.at(
                radii,
                node_ids,
                np.linalg.norm(
                    self.points[non_centres] - self.points[centres[node_ids]], axis=1
                ),
            )
            nodes.append((np.append(centres, len(self.points)), radii))
        return nodes

    def descendants(
        self, nodes: np.ndarray, level: int, target_level: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``target_level`` descendants of ``nodes`` at ``level``, and each one's ancestor index in ``nodes``."""
        offsets = np.searchsorted(self._nodes[target_level][0], self._nodes[level][0])
        counts = offsets[nodes + 1] - offsets[nodes]
        return concat_ranges(offsets[nodes], counts), np.repeat(
            np.arange(len(nodes)), counts
        )

    def balls(self, nodes: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
        offsets, radii = self._nodes[level]
        return self.points[offsets[nodes]], radii[nodes]


def match_within_threshold(
    left: CoverTree, right: CoverTree, min_cosine: float
) -> np.ndarray:
    """Return a boolean matrix of the (``left``, ``right``) point pairs with cosine similarity >= ``min_cosine``.

    Uses dual-tree traversal. A node pair is pruned if its bounding balls are too far apart for any points to match,
    and accepted in full if they are close enough that all points must match. Only undecided pairs are expanded.
    """
    max_distance = cosine_to_distance(min_cosine)
    matches = np.zeros((len(left.points), len(right.points)), bool)
    rows = columns = np.zeros(1, np.int64)
    undecided = np.ones((1, 1), bool)

    def expand_pairs(
        pairs: np.ndarray, level: int, target_level: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        active_rows = np.flatnonzero(pairs.any(axis=1))
        active_columns = np.flatnonzero(pairs.any(axis=0))
        left_nodes, left_parents = left.descendants(
            rows[active_rows], level, target_level
        )
        right_nodes, right_parents = right.descendants(
            columns[active_columns], level, target_level
        )
        return (
            left_nodes,
            right_nodes,
            pairs[active_rows[left_parents]].take(
                active_columns[right_parents], axis=1
            ),
        )

    for level in range(LEAF_LEVEL):
        (left_centres, left_radii), (right_centres, right_radii) = left.balls(
            rows, level
        ), right.balls(columns, level)
        excess_distance = (
            np.sqrt(np.maximum(2 - 2 * (left_centres @ right_centres.T), 0))
            - max_distance
        )
        is_decided = np.abs(excess_distance) > np.add.outer(
            left_radii + TOLERANCE, right_radii
        )
        left_nodes, right_nodes, accepted = expand_pairs(
            undecided & is_decided & (excess_distance < 0), level, LEAF_LEVEL
        )
        matches[np.ix_(left_nodes, right_nodes)] |= accepted
        rows, columns, undecided = expand_pairs(
            undecided & ~is_decided, level, level + 1
        )
    matches[np.ix_(rows, columns)] |= undecided & (
        left.points[rows] @ right.points[columns].T >= min_cosine
    )
    return matches
