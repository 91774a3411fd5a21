import numpy as np
import pytest
from pyspark.sql import functions as F

from tabcycle.errors import DataQualityError, SizeLimitError
from tabcycle.ml import boosting, kernels, learners, preprocessing
from tabcycle.ml.examples import prepare_examples
from tabcycle.ml.learners import (
    Boosting,
    Forest,
    Logistic,
    Neighbours,
    RegressionForest,
    SupportVectors,
    Tree,
)
from tabcycle.ml.model import Model
from tabcycle.ml.preprocessing import FeatureSpec, Preprocessor
from tabcycle.runtime import create_local_dataframe
from tests.support import column, rows

CENTRES = {"": (3, 0), "b": (-2, 3), "é": (-2, -3)}
SPEC = FeatureSpec(("x", "y"), standardize=True)


@pytest.fixture(scope="module")
def blobs(spark):
    rng = np.random.default_rng(0)
    labels = list(CENTRES) * 60
    points = [
        (i, *rng.normal(CENTRES[label]).tolist(), label)
        for i, label in enumerate(labels)
    ]
    return create_local_dataframe(
        spark, points, "k bigint, x double, y double, kind string"
    )


@pytest.fixture(scope="module")
def examples(blobs):
    return prepare_examples(blobs.filter("k < 120"), SPEC, "kind", ["k"])


def collect_feature_vectors(preprocessor, df):
    return [
        vector.toArray().tolist()
        for vector in column(preprocessor.transform(df), "features", "k")
    ]


def test_imputes_nulls_from_training_data_and_ignores_unseen_categories(frame):
    schema = "k int, n int, empty int, c string"
    train_df = frame(
        schema,
        [(0, 1, None, "b"), (1, 5, None, ""), (2, 1, None, "b"), (3, 5, None, None)],
    )
    spec = FeatureSpec(
        ("n", "empty"), ("c",), fill_median=True, fill_mode=True, standardize=True
    )
    preprocessor = Preprocessor.fit(train_df, spec)
    assert preprocessor.feature_names == ["n", "empty", "c=", "c=b"]
    requests_df = frame(
        schema, [(0, None, None, None), (1, 7, None, ""), (2, 1, None, "B")]
    )
    assert collect_feature_vectors(preprocessor, requests_df) == [
        [0, 0, 0, 1],
        [2, 0, 1, 0],
        [-1, 0, 0, 0],
    ]


def test_ordinal_codes_follow_sorted_training_categories(frame):
    preprocessor = Preprocessor.fit(
        frame("c string", ["m", "d", "x"]), FeatureSpec((), ("c",), encoding="ordinal")
    )
    requests_df = frame(
        "k int, c string", list(enumerate(["d", "m", "x", "a", "n", None]))
    )
    assert collect_feature_vectors(preprocessor, requests_df) == [
        [0],
        [1],
        [2],
        [-1],
        [-1],
        [-1],
    ]


def test_one_hot_encoding_handles_high_cardinality_and_enforces_category_limit(
    spark, monkeypatch
):
    df = spark.range(40_001).selectExpr("id AS k", "string(id) AS c")
    spec = FeatureSpec((), ("c",))
    encoded = column(
        Preprocessor.fit(df.filter("k > 0"), spec).transform(df), "features", "k"
    )
    assert encoded[0].numNonzeros() == 0
    assert sorted(index for vector in encoded[1:] for index in vector.indices) == list(
        range(40_000)
    )
    monkeypatch.setattr(preprocessing, "MAX_CATEGORIES", 4)
    with pytest.raises(SizeLimitError, match="categories"):
        Preprocessor.fit(df, spec)


def test_feature_maps_reproduce_their_kernels(frame):
    points = np.random.default_rng(1).normal(size=(6, 3))
    df = frame("k int, x array<double>", list(enumerate(points.tolist())))
    poly, rbf = (
        np.array(column(df.withColumn("mapped", feature_map), "mapped", "k"))
        for feature_map in (
            kernels.polynomial_features(df.x, 3, 0.5, 3),
            kernels.rbf_features(df.x, 3, 0.5, 4000, 1),
        )
    )
    assert poly @ poly.T == pytest.approx((0.5 * points @ points.T) ** 3)
    assert rbf @ rbf.T == pytest.approx(
        np.exp(-0.5 * ((points[:, None] - points) ** 2).sum(axis=2)), abs=0.06
    )


@pytest.mark.parametrize(
    "learner, has_probability",
    [
        (Forest(trees=3), True),
        (Tree(max_depth=4, criterion="entropy"), True),
        (Logistic(), True),
        (Boosting(trees=3, max_depth=2), True),
        (SupportVectors(kernel="rbf"), False),
        (Neighbours(k=3, weights="distance"), False),
    ],
    ids=lambda value: getattr(value, "family", ""),
)
def test_save_and_load_preserves_holdout_predictions(
    spark, blobs, examples, tmp_path, learner, has_probability
):
    model = Model.fit(learner, examples)
    holdout_df = blobs.filter("k >= 120")
    model.save(str(tmp_path / "model"))
    scored = rows(
        Model.load(spark, str(tmp_path / "model")).predict(holdout_df, score_of="b")
    )
    assert scored == rows(model.predict(holdout_df, score_of="b"))
    assert np.mean([label == predicted for *_, label, predicted, _ in scored]) >= 0.9
    if has_probability:
        assert all(predicted == "b" for *_, predicted, score in scored if score > 0.5)
    else:
        assert {score for *_, score in scored} == {None}


def test_boosting_fit_together_matches_individual_fits(examples):
    grid = [
        Boosting(trees=2, max_depth=2),
        Boosting(trees=4, max_depth=2),
        Boosting(trees=1, max_depth=3, rate=0.5),
    ]
    assert Boosting.fit_together(grid, examples) == [
        learner.fit(examples) for learner in grid
    ]


def boost_by_brute_force(x, y_one_hot, n_stages, max_depth, learning_rate):
    """Return reference boosting probabilities, fitting each class's trees by exhaustive split search on all rows."""

    def grow_tree(node_mask, gradient, hessian, remaining_depth):
        def leaf_value(mask):
            return gradient[mask].sum() / (hessian[mask].sum() + 1)

        if remaining_depth == 0:
            return node_mask * leaf_value(node_mask)
        splits = [
            (node_mask & (col <= threshold), node_mask & (col > threshold))
            for col in x.T
            for threshold in np.unique(col)
        ]
        best_split = max(
            splits,
            key=lambda split: sum(
                gradient[mask].sum() * leaf_value(mask) for mask in split
            ),
        )
        return sum(
            grow_tree(mask, gradient, hessian, remaining_depth - 1)
            for mask in best_split
        )

    scores = np.tile(np.log(y_one_hot.mean(axis=0)), (len(x), 1))
    root_mask = np.ones(len(x), dtype=bool)
    for _ in range(n_stages + 1):
        probs = np.exp(scores) / np.exp(scores).sum(axis=1, keepdims=True)
        updates = [
            grow_tree(root_mask, y - p, p * (1 - p), max_depth)
            for y, p in zip(y_one_hot.T, probs.T, strict=True)
        ]
        scores += learning_rate * (1 - 1 / y_one_hot.shape[1]) * np.transpose(updates)
    return probs


@pytest.mark.parametrize("n_classes", [2, 4])
def test_boosting_across_tasks_and_checkpoints_matches_brute_force(
    frame, monkeypatch, n_classes
):
    monkeypatch.setattr(boosting, "SCORES_PER_TASK", 100)
    monkeypatch.setattr(boosting, "PASSES_PER_CHECKPOINT", 3)
    monkeypatch.setattr(boosting, "FAN_IN", 2)
    rng = np.random.default_rng(2)
    x = np.column_stack([rng.integers(-5, 6, (200, 2)), np.full(200, 7)]).astype(float)
    labels = (x[:, 0] * x[:, 1] // 8 + (rng.random(200) < 0.1)).astype(int) % n_classes
    data = [(k, *x[k].tolist(), int(labels[k])) for k in range(200)]
    df = frame("k bigint, a double, b double, flat double, kind int", data)
    model = Model.fit(
        Boosting(4, 2, 0.3),
        prepare_examples(df, FeatureSpec(("a", "b", "flat")), "kind", ["k"]),
    )
    expected = boost_by_brute_force(
        x, labels[:, None] == np.arange(n_classes), 4, 2, 0.3
    )
    assert column(model.predict(df, score_of=1), "score", "k") == pytest.approx(
        expected[:, 1]
    )


def test_forest_is_independent_of_row_order_and_partitioning(blobs):
    def fit_and_predict(train_df):
        prepared = prepare_examples(
            train_df, FeatureSpec(("x",), ("kind",)), "y", ["k"], regression=True
        )
        return rows(
            Model.fit(RegressionForest(trees=3, max_depth=3), prepared).predict(blobs)
        )

    assert fit_and_predict(blobs) == fit_and_predict(
        blobs.orderBy(F.desc("x")).repartition(5)
    )


def test_exceeding_node_limit_raises_instead_of_truncating_model(examples, monkeypatch):
    monkeypatch.setattr(learners, "MAX_NODES", 3)
    with pytest.raises(SizeLimitError, match="min_leaf"):
        Model.fit(Tree(), examples)
    (tree,) = Model.fit(Tree(min_leaf=41), examples).parts
    assert (tree.numNodes, tree.getMinInstancesPerNode()) == (3, 41)


def test_node_split_requires_min_split_rows(frame):
    df = frame(
        "k bigint, x double, kind int",
        [(k, float(k), label) for k, label in enumerate([0, 1, 1, 1, 2])],
    )
    prepared = prepare_examples(df, FeatureSpec(("x",)), "kind", ["k"])
    fitted = Tree.fit_together(
        [Tree(min_split=size) for size in (2, 4, 5, 6)], prepared
    )
    assert [tree.numNodes for (tree,) in fitted] == [5, 5, 3, 1]


def test_subforests_are_merged_and_pruned_by_min_split(examples):
    forests = [Forest(trees=5, groves=2, min_split=size) for size in (2, 60, 999)]
    (unpruned,), (pruned,), (roots_only,) = Forest.fit_together(forests, examples)
    assert (
        unpruned.getNumTrees
        == len(pruned.trees)
        == roots_only.totalNumNodes
        == 5
        < pruned.totalNumNodes
        < unpruned.totalNumNodes
    )
    assert RegressionForest().max_features == "all"


def test_predict_reports_missing_and_mistyped_feature_columns(blobs, examples):
    model = Model.fit(Tree(max_depth=1), examples)
    assert (
        model.predict(blobs.withColumn("x", F.col("x").cast("int"))).count()
        == blobs.count()
    )
    with pytest.raises(
        DataQualityError, match="x is absent; y is string but was double"
    ):
        model.predict(blobs.selectExpr("string(y)"))


def test_training_accepts_single_row_and_rejects_empty_input(blobs):
    prepared = prepare_examples(
        blobs.filter("k = 0").withColumn("price", F.lit(0.1)),
        SPEC,
        "price",
        ["k"],
        True,
    )
    assert set(
        column(
            Model.fit(RegressionForest(trees=3), prepared).predict(blobs),
            "predicted",
            "k",
        )
    ) == {0.1}
    with pytest.raises(DataQualityError, match="no rows"):
        prepare_examples(blobs.filter("k < 0"), SPEC, "kind", ["k"])
