"""Per-task NumPy routines for nearest-neighbour search: assigning points to cells and scanning one block."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

LEAF_POINTS = 256
# Distances may be rounded to nine decimals, so pruning allows for a tie just beyond the radius.
TIE_MARGIN = 2e-9
# Maximum number of array elements that one traversal or scan step may allocate.
WORK_ENTRIES = 1 << 21


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length lists to a matrix with one row per list."""
    flat = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    ).flatten()
    return flat.to_numpy().reshape(len(vectors), -1)


def _find_median_split(points: np.ndarray, min_points: int) -> tuple[int, float]:
    """Return (axis, threshold) for the highest-variance median split that leaves at least `min_points` on each side."""
    if len(points) >= 2 * min_points:
        for axis in np.argsort(-points.var(axis=0)):
            median = np.median(points[:, axis])
            for threshold in (median, np.nextafter(median, -np.inf)):
                if (
                    min_points
                    <= np.count_nonzero(points[:, axis] <= threshold)
                    <= len(points) - min_points
                ):
                    return axis, threshold
    return 0, np.inf


@dataclass(frozen=True)
class Cells:
    """A k-d tree (Bentley 1975) that partitions space into 2^depth cells, stored in a 1-indexed heap layout."""

    depth: int
    axes: np.ndarray
    thresholds: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, depth: int, min_points: int) -> "Cells":
        axes = np.zeros(1 << depth, dtype=int)
        thresholds = np.full(1 << depth, np.inf)
        points_by_node = {1: points}
        for node in range(1, 1 << depth):
            node_points = points_by_node.pop(node)
            axes[node], thresholds[node] = _find_median_split(node_points, min_points)
            is_right = node_points[:, axes[node]] > thresholds[node]
            points_by_node[2 * node], points_by_node[2 * node + 1] = (
                node_points[~is_right],
                node_points[is_right],
            )
        return cls(depth, axes, thresholds)

    def grafted(
        self, cells: np.ndarray, axes: np.ndarray, thresholds: np.ndarray
    ) -> "Cells":
        """Return a deeper tree with each of `cells` replaced by the subtree in its row of `axes` and `thresholds`."""
        subtree_depth = axes.shape[1].bit_length() - 1
        depth = self.depth + subtree_depth
        roots = (1 << self.depth) + cells[:, None]
        tree = Cells(
            depth, np.zeros(1 << depth, dtype=int), np.full(1 << depth, np.inf)
        )
        tree.axes[: 1 << self.depth], tree.thresholds[: 1 << self.depth] = (
            self.axes,
            self.thresholds,
        )
        for level in range(subtree_depth):
            nodes = (roots << level) + np.arange(1 << level)
            level_slice = slice(1 << level, 2 << level)
            tree.axes[nodes], tree.thresholds[nodes] = (
                axes[:, level_slice],
                thresholds[:, level_slice],
            )
        return tree

    def home(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the cell that contains each point."""
        nodes = np.ones(len(points), dtype=np.int32)
        for _ in range(self.depth):
            nodes = 2 * nodes + (
                points[np.arange(len(points)), self.axes[nodes]]
                > self.thresholds[nodes]
            )
        return nodes - (1 << self.depth)

    def within(
        self, points: np.ndarray, radii: np.ndarray, norm: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield chunks of (point row, cell) pairs for the cells within each point's radius, excluding its own cell."""
        point_cells = self.home(points)
        stack = [
            (
                0,
                np.arange(len(points)),
                np.ones(len(points), dtype=np.int32),
                np.zeros_like(points),
            )
        ]
        while stack:
            level, rows, nodes, axis_dists = stack.pop()
            if level == self.depth:
                cells = nodes - (1 << level)
                is_other_cell = cells != point_cells[rows]
                yield rows[is_other_cell], cells[is_other_cell]
                continue
            offsets = points[rows, self.axes[nodes]] - self.thresholds[nodes]
            near_nodes = 2 * nodes + (offsets > 0)
            far_axis_dists = axis_dists.copy()
            far_axis_dists[np.arange(len(rows)), self.axes[nodes]] = np.abs(offsets)
            in_radius = np.isfinite(offsets) & (
                np.linalg.norm(far_axis_dists, norm, axis=1) <= radii[rows] + TIE_MARGIN
            )
            rows, nodes = np.concatenate([rows, rows[in_radius]]), np.concatenate(
                [near_nodes, near_nodes[in_radius] ^ 1]
            )
            axis_dists = np.concatenate([axis_dists, far_axis_dists[in_radius]])
            chunks = [
                np.array_split(column, 1 + axis_dists.size // WORK_ENTRIES)
                for column in (rows, nodes, axis_dists)
            ]
            stack += [(level + 1, *chunk) for chunk in zip(*chunks, strict=True)]


def find_k_nearest(
    points: np.ndarray,
    queries: np.ndarray,
    radii: np.ndarray,
    k: int,
    norm: int,
    slack: float,
    decimals: int | None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return distances and row indices of each query's k nearest points within its radius; ties go to the earlier row.

    Unfilled slots have an infinite distance. Each leaf is scanned first for the queries it contains,
    then for other queries whose results could still improve given the leaf's bounding box.
    """
    tree = Cells.fit(points, (len(points) // LEAF_POINTS).bit_length(), k)
    point_leaves = tree.home(points)
    query_leaves = tree.home(queries)
    best_distances = np.full((len(queries), k), np.inf)
    best_rows = np.zeros((len(queries), k), dtype=int)

    def scan_leaf(rows: np.ndarray, query_rows: np.ndarray) -> None:
        for chunk in np.array_split(
            query_rows, 1 + query_rows.size * points[rows].size // WORK_ENTRIES
        ):
            leaf_distances = np.linalg.norm(
                queries[chunk, None] - points[rows], norm, axis=2
            )
            leaf_distances = (
                leaf_distances if decimals is None else leaf_distances.round(decimals)
            )
            leaf_top_k = np.argsort(leaf_distances, axis=1, kind="stable")[:, :k]
            distances = np.hstack(
                [
                    best_distances[chunk],
                    np.take_along_axis(leaf_distances, leaf_top_k, 1),
                ]
            )
            candidates = np.hstack([best_rows[chunk], rows[leaf_top_k]])
            top_k = np.lexsort((candidates, distances))[:, :k]
            best_distances[chunk] = np.take_along_axis(distances, top_k, 1)
            best_rows[chunk] = np.take_along_axis(candidates, top_k, 1)

    rows_by_leaf = {
        leaf: np.flatnonzero(point_leaves == leaf) for leaf in np.unique(point_leaves)
    }
    for leaf, rows in rows_by_leaf.items():
        scan_leaf(rows, np.flatnonzero(query_leaves == leaf))
    for leaf, rows in rows_by_leaf.items():
        bbox_offsets = queries - queries.clip(
            points[rows].min(axis=0), points[rows].max(axis=0)
        )
        search_radii = (
            np.minimum(radii, best_distances[:, -1]) / (1 + slack) + TIE_MARGIN
        )
        scan_leaf(
            rows,
            np.flatnonzero(
                (query_leaves != leaf)
                & (np.linalg.norm(bbox_offsets, norm, axis=1) <= search_radii)
            ),
        )
    return np.where(best_distances <= radii[:, None], best_distances, np.inf), best_rows


def scan_block(
    queries: pa.Table,
    points: pa.Table,
    k: int,
    norm: int,
    slack: float,
    decimals: int | None,
) -> pa.Table:
    """Find `neighbours` for queries (vector, radius) among points (id, label, vector), omitting unmatched queries."""
    points = points.sort_by("id")
    distances = np.empty((0, k))
    rows = np.empty((0, k), dtype=int)
    if queries.num_rows and points.num_rows:
        vectors = as_matrix(queries["vector"])
        radii = queries["radius"].to_numpy()
        distances, rows = find_k_nearest(
            as_matrix(points["vector"]), vectors, radii, k, norm, slack, decimals
        )
    is_match = np.isfinite(distances)
    matches = (
        points.select(["id", "label"])
        .take(rows[is_match])
        .add_column(0, "distance", pa.array(distances[is_match]))
    )
    entries = pa.StructArray.from_arrays(
        [column.combine_chunks() for column in matches.columns], matches.column_names
    )
    matched_queries = np.flatnonzero(is_match[:, 0])
    neighbours = pa.ListArray.from_arrays(
        np.concatenate([[0], is_match[matched_queries].sum(axis=1).cumsum()]), entries
    )
    query_vectors = queries["vector"].take(matched_queries).cast(pa.list_(pa.float64()))
    return pa.table({"vector": query_vectors, "neighbours": neighbours})
