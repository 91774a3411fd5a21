from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tabcycle.ml import bagging, splits

N_NODES = 40


def make_random_bag(layout, n_rows):
    rng = np.random.default_rng(3)
    codes = rng.integers(0, layout.sizes, (n_rows, len(layout.sizes))).astype(
        layout.code_type
    )
    nodes = rng.integers(0, N_NODES + 1, n_rows)
    labels = rng.integers(0, 3, n_rows).astype(layout.label_type)
    row_offsets = np.arange(0, codes.size, codes.shape[1])
    weights = rng.integers(1, 4, n_rows).astype(float)
    return splits.Bag(codes.ravel(), row_offsets, nodes, labels, weights)


@pytest.mark.parametrize("n_rows", [0, 100, 4000])
@pytest.mark.parametrize("choices", [3, 20, 48])
@pytest.mark.parametrize("n_classes", [0, 3])
def test_sampled_feature_histograms_match_brute_force(n_classes, choices, n_rows):
    layout = splits.FeatureLayout(
        [list(range(count)) for count in (31, 1, 7, 31, 4)], [3, 40], n_classes
    )
    bag = make_random_bag(layout, n_rows)
    keys = np.arange(N_NODES, dtype=np.uint64)
    sampled_features = list(map(set, splits._draw(keys, 48, choices).T.tolist()))
    expected = defaultdict(float)
    feature_offsets = layout.starts[:-1].tolist()
    for row_offset, node, label, weight in zip(
        *bag.take(np.flatnonzero(bag.nodes < N_NODES))[1:], strict=True
    ):
        for column, feature_offset in enumerate(feature_offsets):
            code = int(bag.codes[row_offset + column])
            feature = (
                feature_offset
                if column < 5
                else feature_offset + code - 1 if code else None
            )
            if choices == 48 or feature in sampled_features[node]:
                label_stats = np.eye(3)[label] if n_classes else np.array([label, 1])
                expected[(column * N_NODES + node) * 41 + code] += weight * label_stats

    bins, sums = splits.build_histograms(
        splits.TreeParams(layout, choices, 5, 1, 0), bag, keys
    )
    actual = sorted(zip(bins.tolist(), sums.T.tolist(), strict=True))
    assert actual == sorted(
        (bin_id, bin_sums.tolist()) for bin_id, bin_sums in expected.items()
    )


def test_passes_per_level_equal_sampled_columns_per_node(monkeypatch):
    layout = splits.FeatureLayout([[0.0]] * 16, [], 3)
    passes = []
    codes_in = splits.Bag.codes_in
    monkeypatch.setattr(
        splits.Bag,
        "codes_in",
        lambda bag, columns: passes.append(1) or codes_in(bag, columns),
    )
    splits.build_histograms(
        splits.TreeParams(layout, 4, 5, 1, 0),
        make_random_bag(layout, 500),
        np.arange(N_NODES, dtype=np.uint64),
    )
    assert len(passes) == 4


def test_active_node_histograms_exclude_rows_in_small_finalized_leaf():
    params = splits.TreeParams(splits.FeatureLayout([[0.0]], [], 2), 1, 5, 1, 0)
    is_rare = (np.arange(400) < 20).astype(np.uint8)
    block = pa.record_batch(
        {"block": [0], "codes": [is_rare.tobytes()], "labels": [is_rare.tobytes()]}
    )
    links = np.array([[0, 0, 0], [1, 0, 0], [1, 0, 0]], np.int32)
    active_nodes = (np.array([1]), np.zeros(1, np.uint64))
    ((_, _, bins, sums, totals),) = bagging._compute_block_histograms(
        params, {0: links}, {0: active_nodes}, [block]
    )
    assert bins.tolist() == [0]
    assert totals.tolist() == sums.tolist()
    assert totals[0, 0] > totals[1, 0] == 0


def test_features_are_sampled_once_per_task_for_all_trees_and_blocks(monkeypatch):
    params = splits.TreeParams(splits.FeatureLayout([[0.0]] * 4, [], 2), 2, 5, 1, 0)
    calls = []
    original_draw = splits._draw
    monkeypatch.setattr(
        splits, "_draw", lambda *args: calls.append(1) or original_draw(*args)
    )
    blocks = pa.record_batch(
        {"block": [0, 7], "codes": [bytes(404)] * 2, "labels": [bytes(101)] * 2}
    )
    active_nodes = {
        tree: (np.zeros(1, int), np.array([tree], np.uint64)) for tree in range(5)
    }
    histograms = list(
        bagging._compute_block_histograms(
            params,
            dict.fromkeys(active_nodes, np.zeros((3, 1), np.int32)),
            active_nodes,
            [blocks],
        )
    )
    assert len(calls) == 1
    expected = [
        sorted(2 * original_draw(keys, 4, 2)[:, 0]) for _, keys in active_nodes.values()
    ]
    assert [bins.tolist() for _, _, bins, _, _ in histograms] == 2 * expected


def test_known_class_counts_are_not_recomputed_and_produce_same_split():
    params = splits.TreeParams(splits.FeatureLayout([[0.0]], [], 2), 1, 5, 1, 0)
    flags = bytes([0, 1, 1] * 50)
    block = pa.record_batch({"block": [0], "codes": [flags], "labels": [flags]})
    root_state = {0: np.zeros((3, 1), np.int32)}, {
        0: (np.zeros(1, int), np.zeros(1, np.uint64))
    }

    def select_split(known_totals):
        ((_, _, bins, sums, totals),) = bagging._compute_block_histograms(
            params, *root_state, [block], with_totals=not known_totals
        )
        assert (totals is None) == bool(known_totals)
        row = {"tree": 0, "cells": bins.tobytes(), "sums": sums.tobytes()}
        row["totals"] = None if known_totals else totals.tobytes()
        ((_, *split),) = bagging._select_splits(
            params, known_totals, [pa.RecordBatch.from_pylist([row])]
        )
        return [array.tolist() for array in split]

    computed_split = select_split({})
    assert computed_split[1] == [[0], [0], [1]]
    assert select_split({0: np.array(computed_split[0])}) == computed_split
