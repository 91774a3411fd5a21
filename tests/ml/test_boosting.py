import numpy as np
import pytest

from tabcycle.ml import boosting


@pytest.mark.parametrize(
    "depth", [0, 1, boosting.NARROW_LEVELS, boosting.NARROW_LEVELS + 3]
)
def test_routing_matches_per_row_traversal_for_narrow_and_wide_levels(depth):
    rng = np.random.default_rng(depth)
    bins = rng.integers(0, boosting.NUM_BINS, (4, 200)).astype(np.uint8)
    levels = [
        [rng.integers(0, high, 3 << level).tolist() for high in (4, boosting.NUM_BINS)]
        for level in range(depth)
    ]

    def find_leaf(node, row):
        for features, thresholds in levels:
            node = 2 * node + int(row[features[node]] > thresholds[node])
        return node

    assert boosting._route_to_nodes(bins, 3, levels).tolist() == [
        [find_leaf(root, row) for row in bins.T] for root in range(3)
    ]
