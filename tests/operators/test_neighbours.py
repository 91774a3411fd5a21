import numpy as np
import pytest
from pyspark.sql import functions as F

from tabcycle.operators import neighbours, spatial
from tabcycle.operators.neighbours import NORMS, NeighbourIndex, majority_vote
from tests.support import column, rows

POINTS_SCHEMA = "id bigint, label string, vector array<double>"


def brute_force_knn(points, query, k, norm):
    distances = np.linalg.norm(points - query, norm, axis=1).round(9)
    return sorted(zip(distances.tolist(), range(len(points)), strict=True))[:k]


def make_grid_points(rng, size):
    """Generate points on a coarse grid, about a third of them identical, to force distance ties and duplicates."""
    points = rng.integers(0, 12, (size, 3)) / 10
    points[rng.random(size) < 1 / 3] = 0.5
    return points


@pytest.mark.parametrize("norm", [1, 2])
def test_block_scan_matches_brute_force(norm):
    rng = np.random.default_rng(norm)
    points = make_grid_points(rng, 3000)
    queries = rng.integers(-5, 20, (200, 3)) / 10
    distances, indices = spatial.find_k_nearest(
        points, queries, np.full(200, np.inf), 5, norm, slack=0, decimals=9
    )
    for query, *result in zip(queries, distances, indices, strict=True):
        assert list(zip(*result, strict=True)) == brute_force_knn(
            points, query, 5, norm
        )


def test_tree_fitted_per_cell_matches_global_fit(frame, monkeypatch):
    monkeypatch.setattr(neighbours, "UPPER_DEPTH", 2)
    monkeypatch.setattr(neighbours, "CELL_POINTS", 20)
    monkeypatch.setattr(neighbours, "SAMPLES_PER_CELL", 1000)
    points = np.random.default_rng(3).normal(size=(1000, 3))
    cells = NeighbourIndex(
        frame(
            POINTS_SCHEMA, [(i, "a", point.tolist()) for i, point in enumerate(points)]
        ),
        5,
    ).cells
    assert (
        cells.depth >= 6
        and (
            cells.home(points) == spatial.Cells.fit(points, cells.depth, 5).home(points)
        ).all()
    )


def test_infinite_radius_queries_are_routed_in_bounded_chunks(monkeypatch):
    monkeypatch.setattr(spatial, "WORK_ENTRIES", 90)
    points = np.random.default_rng(4).normal(size=(1000, 3))
    cells = spatial.Cells.fit(points, 6, 5)
    queries = points[:20]
    chunks = list(cells.within(queries, np.full(20, np.inf), 2))
    expected = [
        (row, cell)
        for row, home_cell in enumerate(cells.home(queries))
        for cell in range(64)
        if cell != home_cell
    ]
    assert (
        sorted(pair for chunk in chunks for pair in zip(*chunk, strict=True))
        == expected
    )
    assert max(len(query_indices) for query_indices, _ in chunks) <= 30


@pytest.mark.parametrize(
    ("metric", "upper_depth"), [("manhattan", 2), ("euclidean", neighbours.UPPER_DEPTH)]
)
def test_search_matches_brute_force_across_cells_and_blocks(
    frame, monkeypatch, metric, upper_depth
):
    monkeypatch.setattr(neighbours, "UPPER_DEPTH", upper_depth)
    monkeypatch.setattr(neighbours, "BLOCK_POINTS", 15)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 8)
    rng = np.random.default_rng(2)
    points = make_grid_points(rng, 600)
    queries = np.vstack([make_grid_points(rng, 150), [[9.0, -9.0, 0.0]]])
    index = NeighbourIndex(
        frame(
            POINTS_SCHEMA, [(i, "a", point.tolist()) for i, point in enumerate(points)]
        ),
        5,
    )
    result_df = index.search(
        frame("q int, vector array<double>", list(enumerate(queries.tolist()))),
        metric,
        decimals=9,
    )
    actual = [
        [(hit.distance, hit.id) for hit in hits]
        for hits in column(result_df, "neighbours", "q")
    ]
    assert actual == [
        brute_force_knn(points, query, 5, NORMS[metric]) for query in queries
    ]


def test_search_returns_all_points_when_fewer_than_k(frame):
    queries_df = frame("vector array<double>", [[0.0]])
    index = NeighbourIndex(
        frame(POINTS_SCHEMA, [(7, "far", [3.0]), (9, "near", [-1.0])]), 5
    )
    assert rows(index.search(queries_df, "euclidean"), "neighbours") == [
        ([(1.0, 9, "near"), (3.0, 7, "far")],)
    ]
    assert (
        NeighbourIndex(frame(POINTS_SCHEMA, []), 5)
        .search(queries_df, "euclidean")
        .isEmpty()
    )


def test_majority_vote_with_uniform_and_distance_weights(frame):
    cases = [
        ([(0.1, "z"), (1.0, "a"), (1.0, "a")], "a", "z"),
        ([(1.0, "b"), (1.0, "a")], "a", "a"),
        ([(0.0, "z"), (0.0, "y"), (1e-9, "z"), (1e-9, "z")], "z", "y"),
    ]
    df = frame(
        "hits array<struct<distance: double, label: string>>, uniform string, weighted string",
        cases,
    )
    votes_df = df.select(
        "uniform",
        "weighted",
        majority_vote(F.col("hits"), False),
        majority_vote(F.col("hits"), True),
    )
    assert all(row[:2] == row[2:] for row in votes_df.collect())
