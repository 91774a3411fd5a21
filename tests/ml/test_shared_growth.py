import numpy as np
import pytest

from tabcycle.ml import bagging
from tabcycle.ml.examples import prepare_examples
from tabcycle.ml.learners import Forest
from tabcycle.ml.model import Model
from tabcycle.ml.preprocessing import FeatureSpec
from tests.support import column


@pytest.mark.parametrize("subtree_rows", [250, bagging.SUBTREE_ROWS])
def test_forests_of_different_sizes_and_depths_share_training_and_match_individual_fits(
    frame, monkeypatch, subtree_rows
):
    x, y, noise = np.random.default_rng(6).normal(size=(3, 600))
    labels = np.digitize(x + y + noise, [-1, 1])
    columns = range(600), x.tolist(), y.tolist(), labels.tolist()
    df = frame("k bigint, x double, y double, kind int", list(zip(*columns)))
    examples = prepare_examples(df, FeatureSpec(("x", "y")), "kind", ["k"])
    grid = [
        Forest(trees=2, max_depth=1),
        Forest(trees=2, min_split=9),
        Forest(trees=4, max_depth=4),
    ]

    def summarize_model(model):
        (ensemble,) = model.parts
        return (
            ensemble.getNumTrees,
            ensemble.totalNumNodes,
            column(model.predict(df, score_of=1), "score", "k"),
        )

    expected = [summarize_model(Model.fit(forest, examples)) for forest in grid]
    monkeypatch.setattr(bagging, "SUBTREE_ROWS", subtree_rows)
    resolved = [forest.resolved(examples) for forest in grid]
    assert len({forest.fit_group for forest in resolved}) == 1
    assert (
        list(map(summarize_model, Model.fit_together(resolved, examples))) == expected
    )
