import numpy as np
import pyarrow as pa
import pytest

from tabcycle.ml import bagging, splits

# Nodes 2 and 3 are active (still being split); rows in node 4 do not contribute to any histogram.
LINKS = np.array([[0, 2, 0, 0, 0], [16, 1, 0, 0, 0], [1, 3, 0, 0, 0]], np.int32)
N_TREES, N_ROWS = 30, 2001


def compute_histograms(n_classes):
    rng = np.random.default_rng(6)
    layout = splits.FeatureLayout([list(range(31)), [0.0]], [3, 300, 90], n_classes)
    codes = rng.integers(0, layout.sizes, (N_ROWS, 5)).astype(layout.code_type)
    labels = rng.integers(0, 3, N_ROWS).astype(layout.label_type)
    block = pa.record_batch(
        {"block": [0], "codes": [codes.tobytes()], "labels": [labels.tobytes()]}
    )
    active_nodes = {
        tree: (np.array([2, 3]), np.array([tree, 99 + tree], np.uint64))
        for tree in range(N_TREES)
    }
    histograms = bagging._compute_block_histograms(
        splits.TreeParams(layout, 20, 5, 1, 0),
        dict.fromkeys(active_nodes, LINKS),
        active_nodes,
        [block],
    )
    return [
        (sorted(zip(bins.tolist(), sums.T.tolist())), totals.tobytes())
        for _, _, bins, sums, totals in histograms
    ]


@pytest.mark.parametrize("n_classes", [0, 3])
def test_posting_list_histograms_match_full_column_scan(monkeypatch, n_classes):
    indexed_histograms = compute_histograms(n_classes)
    monkeypatch.setattr(bagging, "LISTED_SHARE", 0)
    assert indexed_histograms == compute_histograms(n_classes)


def test_avoids_full_scan_of_categorical_columns_with_few_active_nodes(monkeypatch):
    rows_read = []
    original_of = splits._HistogramBuilder.of

    def track_rows_read(builder, codes, *args):
        rows_read.append(len(codes))
        return original_of(builder, codes, *args)

    monkeypatch.setattr(splits._HistogramBuilder, "of", track_rows_read)
    compute_histograms(3)
    assert 0 < sum(rows_read) < N_TREES * N_ROWS / 4
