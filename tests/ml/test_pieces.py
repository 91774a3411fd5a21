import numpy as np
import pytest

from tabcycle.ml import bagging, splits


@pytest.mark.parametrize("slots, n_classes", [(9, 3), (300, 0), (70_000, 300)])
def test_column_compression_is_lossless_and_more_than_halves_size(slots, n_classes):
    rng = np.random.default_rng(7)
    layout = splits.FeatureLayout([list(range(31)), [0.0]], [slots], n_classes)
    codes = rng.integers(0, layout.sizes, (5000, 3)).astype(layout.code_type)
    roots = rng.integers(0, 3, 5000, np.int32)
    labels = rng.integers(0, n_classes or 9000, 5000).astype(layout.label_type)
    columns = codes, roots, labels, rng.integers(1, 4, 5000, np.uint8)
    chunks = [
        {
            "n_rows": end - start,
            "planes": bagging._compress_columns(
                *(column[start:end] for column in columns)
            ),
        }
        for start, end in ((0, 1), (1, 5000))
    ]
    assert 2 * sum(len(chunk["planes"]) for chunk in chunks) < sum(
        column.nbytes for column in columns
    )
    for selected_chunks, n_rows in (chunks, 5000), (chunks[:1], 1):
        bag = bagging._decompress_columns(layout, selected_chunks)
        assert [array.tolist() for array in (bag.codes.T, *bag[2:])] == [
            column[:n_rows].tolist() for column in columns
        ]
