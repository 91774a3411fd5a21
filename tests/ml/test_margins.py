import numpy as np
import pytest

from tabcycle.ml import kernels, learners
from tabcycle.ml.examples import prepare_examples
from tabcycle.ml.learners import SupportVectors
from tabcycle.ml.preprocessing import FeatureSpec
from tests.support import column


def test_tasks_map_rows_as_the_expressions_do(frame):
    points = np.random.default_rng(1).normal(size=(6, 3))
    df = frame("k int, x array<double>", list(enumerate(points.tolist())))
    for expression, feature_map in [
        (
            kernels.polynomial_features(df.x, 3, 0.5, 3),
            kernels.make_polynomial_map(3, 0.5, 3),
        ),
        (
            kernels.rbf_features(df.x, 3, 0.5, 64, 1),
            kernels.make_rbf_map(3, 0.5, 64, 1),
        ),
    ]:
        expected = np.array(column(df.withColumn("mapped", expression), "mapped", "k"))
        assert feature_map(points) == pytest.approx(expected, abs=1e-6)


def test_a_kernel_fit_stores_no_mapped_rows_and_is_as_good_as_mllibs(
    frame, monkeypatch
):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(300, 2))
    inner = np.square(points).sum(axis=1) + rng.normal(0, 0.5, 300) < 1.4
    df = frame(
        "k bigint, x double, y double, kind int",
        list(zip(range(300), *points.T.tolist(), map(int, inner))),
    )
    examples = prepare_examples(df, FeatureSpec(("x", "y")), "kind", ["k"])
    learner = SupportVectors(gamma=0.5, radial_size=16)
    mapped = kernels.make_rbf_map(2, 0.5, 16, learner.seed)(points)

    def objectives(parts):
        weights, intercepts = np.hsplit(np.array(parts), [-1])
        margins = np.where([~inner, inner], 1, -1) * (weights @ mapped.T + intercepts)
        return (
            np.maximum(1 - margins, 0).sum(axis=1) + np.square(weights).sum(axis=1) / 2
        )

    with monkeypatch.context() as patch:
        patch.delattr(SupportVectors, "_mapped")
        streamed = objectives(learner.fit(examples))
    monkeypatch.setattr(learners, "MAX_CURVATURES", 0)
    stored = objectives(learner.fit(examples))
    assert all(streamed <= stored * (1 + learner.tolerance))
    assert streamed == pytest.approx(stored, rel=0.01)
