import numpy as np
import pytest

from tabcycle.ml import splits

LAYOUT = splits.FeatureLayout([list(range(31)), [0.0]], [300], 3)
N_ROWS = 3001


@pytest.fixture(scope="module")
def tree():
    """Return encoded rows, the links of a deep tree fitted on them, and each row's leaf index."""
    rng = np.random.default_rng(4)
    codes = rng.integers(0, LAYOUT.sizes, (N_ROWS, 3)).astype(LAYOUT.code_type)
    labels = rng.integers(0, 3, N_ROWS)
    labels = np.where(rng.random(N_ROWS) < 0.5, labels, (codes[:, 0] + codes[:, 1]) % 3)
    bag = splits.Bag(
        codes.ravel(),
        np.arange(0, codes.size, 3),
        np.zeros(N_ROWS, int),
        labels,
        np.ones(N_ROWS),
    )
    totals = splits.sum_by_key(LAYOUT, bag.nodes, 1, labels, bag.weights)
    builder = splits.Sapling.of_roots(np.zeros(1, np.uint64), np.zeros(1, int), totals)
    builder.finish(
        splits.TreeParams(LAYOUT, choices=302, max_depth=30, min_leaf=1, seed=0), bag
    )
    return codes, builder.links, splits.descend(LAYOUT, builder.links, *bag[:3])


@pytest.mark.parametrize("kept_bytes", [0, 1 << 20])
@pytest.mark.parametrize("words", [1, 30, 512])
def test_bitset_routing_matches_per_row_traversal(monkeypatch, tree, words, kept_bytes):
    monkeypatch.setattr(splits, "SIEVED_WORDS", words)
    monkeypatch.setattr(splits, "SIEVE_BYTES", kept_bytes)
    (codes, links, leaves), row_indices = tree, np.arange(0, N_ROWS, 3)
    router = splits.BitsetRouter(LAYOUT, codes)
    assert router.leaves(links).tolist() == leaves.tolist()
    assert router.leaves(links, row_indices).tolist() == leaves[row_indices].tolist()


def test_large_nodes_do_not_fall_back_to_per_row_traversal(monkeypatch):
    monkeypatch.delattr(splits, "descend")
    codes = (
        np.random.default_rng(5)
        .integers(0, LAYOUT.sizes, (50_000, 3))
        .astype(LAYOUT.code_type)
    )
    links = np.array([[0, 2, 0, 0, 0], [16, 7, 0, 0, 0], [1, 3, 0, 0, 0]], np.int32)
    expected = np.where(codes[:, 0] >= 16, 2, 3 + (codes[:, 2] == 7))
    assert (
        splits.BitsetRouter(LAYOUT, codes).leaves(links).tolist() == expected.tolist()
    )
