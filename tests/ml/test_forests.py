import numpy as np
import pytest

from tabcycle.ml import bagging, examples, forests, splits
from tabcycle.ml.examples import prepare_examples
from tabcycle.ml.learners import Forest, RegressionForest
from tabcycle.ml.model import Model
from tabcycle.ml.preprocessing import FeatureSpec
from tabcycle.runtime import create_local_dataframe
from tests.support import column

SPEC = FeatureSpec(("x", "y"), ("town",))


@pytest.fixture(scope="module")
def points(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=900)
    y = rng.integers(0, 5, 900)
    town = rng.integers(0, 12, 900)
    price = np.round(10 * x + y + 20 * (town == 3) + rng.normal(size=900))
    columns = (
        range(900),
        x.tolist(),
        y.tolist(),
        map(str, town),
        price.tolist(),
        np.digitize(price, [0, 9]).tolist(),
    )
    return create_local_dataframe(
        spark,
        zip(*columns),
        "k bigint, x double, y int, town string, price double, kind int",
    )


def grow_by_brute_force(split_masks, targets, weights, node_mask, depth, min_leaf):
    def weighted_mean(mask):
        return np.average(targets[mask], axis=0, weights=weights[mask])

    def squared_error(mask):
        return weights[mask] @ ((targets[mask] - weighted_mean(mask)) ** 2).sum(axis=1)

    candidates = [
        (node_mask & split_mask, node_mask & ~split_mask) for split_mask in split_masks
    ]
    candidates = [
        children
        for children in candidates
        if min(weights[child].sum() for child in children) >= min_leaf
    ]
    if not depth or not candidates:
        return np.outer(node_mask, weighted_mean(node_mask))
    best_split = min(
        candidates, key=lambda children: round(sum(map(squared_error, children)), 8)
    )
    return sum(
        grow_by_brute_force(split_masks, targets, weights, child, depth - 1, min_leaf)
        for child in best_split
    )


@pytest.mark.parametrize("table_keys", [0, splits.TABLE_KEYS])
@pytest.mark.parametrize("n_classes", [0, 3])
def test_subtree_matches_brute_force(monkeypatch, n_classes, table_keys):
    monkeypatch.setattr(splits, "TABLE_KEYS", table_keys)
    rng = np.random.default_rng(1)
    layout = splits.FeatureLayout([list(range(31)), [0.0]], [40], n_classes)
    codes = rng.integers(0, layout.sizes, (300, 3)).astype(np.uint8)
    weights = rng.integers(1, 4, 300).astype(float)
    labels = (
        codes[:, 0] // 9 + codes[:, 1] + (codes[:, 2] == 7) + (rng.random(300) < 0.2)
    ) % 3
    labels = labels if n_classes else labels + rng.normal(size=300)
    bag = splits.Bag(
        codes.ravel(), np.arange(0, 900, 3), np.zeros(300, int), labels, weights
    )
    totals = splits.sum_by_key(layout, bag.nodes, 1, labels, weights)
    tree_builder = splits.Sapling.of_roots(
        np.zeros(1, np.uint64), np.zeros(1, int), totals
    )
    tree_builder.finish(
        splits.TreeParams(layout, choices=42, max_depth=4, min_leaf=3, seed=0), bag
    )
    (links, values), _ = tree_builder.cut_back(layout, 2)

    split_masks = [
        *(codes[:, 0] > threshold for threshold in range(31)),
        codes[:, 1] > 0,
        *(codes[:, 2] == n for n in range(1, 41)),
    ]
    targets = np.eye(3)[labels] if n_classes else labels[:, None]
    expected = grow_by_brute_force(
        split_masks, targets, weights, np.ones(300, bool), 4, 3
    )
    assert values[splits.descend(layout, links, *bag[:3])] == pytest.approx(
        expected, abs=1e-6
    )


@pytest.mark.parametrize(
    "learner, label", [(Forest(trees=3), "kind"), (RegressionForest(trees=3), "price")]
)
def test_partitioned_forest_predictions_match_unpartitioned_forest(
    spark, points, tmp_path, monkeypatch, learner, label
):
    def collect_predictions(model):
        scored_df = model.predict(points, score_of=1 if label == "kind" else None)
        return column(scored_df, scored_df.columns[-1], "k")

    monkeypatch.setattr(examples, "ROWS_PER_TASK", 300)
    monkeypatch.setattr(bagging, "FEW_BLOCKS", 2)
    prepared = prepare_examples(points, SPEC, label, ["k"], regression=label == "price")
    unpartitioned_model = Model.fit(learner, prepared)
    expected = collect_predictions(unpartitioned_model)

    monkeypatch.setattr(bagging, "SUBTREE_ROWS", 300)
    monkeypatch.setattr(bagging, "VISITS_PER_GROVE", 1500)
    partitioned_model = Model.fit(learner, prepared)
    assert (
        partitioned_model.parts[0].subtrees.count()
        > unpartitioned_model.parts[0].subtrees.count()
        == 3
    )
    assert (
        partitioned_model.parts[0].totalNumNodes
        == unpartitioned_model.parts[0].totalNumNodes
    )
    assert collect_predictions(partitioned_model) == expected

    monkeypatch.setattr(forests, "SMALL_FOREST_BYTES", 0)
    monkeypatch.delattr(forests.StoredForest, "_votes_in_place")
    partitioned_model.save(str(tmp_path / "model"))
    loaded_model = Model.load(spark, str(tmp_path / "model"))
    assert collect_predictions(loaded_model) == pytest.approx(expected, rel=1e-12)
    assert loaded_model.predict(points.filter("k < 0")).isEmpty()


@pytest.mark.parametrize("max_depth", [2, None])
@pytest.mark.parametrize(
    "family, label", [(Forest, "kind"), (RegressionForest, "price")]
)
def test_small_trees_predict_without_replicating_rows_per_tree(
    points, monkeypatch, family, label, max_depth
):
    def collect_predictions():
        scored_df = model.predict(points, score_of=1 if label == "kind" else None)
        return column(scored_df, scored_df.columns[-1], "k")

    # With this threshold at depth 2, some trees have subtrees and others consist only of their top levels.
    monkeypatch.setattr(bagging, "SUBTREE_ROWS", 400)
    prepared = prepare_examples(points, SPEC, label, ["k"], regression=label == "price")
    model = Model.fit(family(trees=11, max_depth=max_depth), prepared)
    expected = collect_predictions()

    monkeypatch.setattr(forests, "SMALL_FOREST_BYTES", model.parts[0].n_bytes - 1)
    monkeypatch.setattr(forests, "LANE_ROWS", 400)
    monkeypatch.delattr(forests, "_visits")
    assert collect_predictions() == pytest.approx(expected, rel=1e-12)
    assert model.predict(points.filter("k < 0")).isEmpty()
