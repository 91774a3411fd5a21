"""Model families. A learner holds hyperparameters, fits the model components ("parts") and predicts with them.

Hyperparameters use conventional names (`c`, `min_split`) and are mapped to MLlib parameters here.
"""

import json
from abc import ABC, abstractmethod
from collections.abc import Hashable, Sequence
from dataclasses import dataclass, field, replace
from math import ceil, log2, sqrt
from typing import ClassVar, Literal

import numpy as np
from pyspark.ml import Estimator
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
    LinearSVC,
    LogisticRegression,
    LogisticRegressionModel,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabcycle.errors import SizeLimitError
from tabcycle.functions.arrays import argmax
from tabcycle.ml.bagging import SubforestSpec, fit_layout, fit_forests
from tabcycle.ml.boosting import (
    BoostedTrees,
    BoostingParams,
    BoostingStage,
    predict_probabilities,
    fit_boosted_trees,
)
from tabcycle.ml.examples import TrainingExamples
from tabcycle.ml.forests import StoredForest
from tabcycle.ml.kernels import (
    FeatureMap,
    polynomial_features,
    make_polynomial_map,
    rbf_features,
    make_rbf_map,
)
from tabcycle.ml.margins import (
    MAX_CURVATURES,
    fit_hyperplanes,
    predict_max_margin_class,
)
from tabcycle.ml.preprocessing import FEATURES_COL
from tabcycle.ml.splits import TreeParams
from tabcycle.ml.trees import cut_back
from tabcycle.operators.neighbours import NeighbourIndex, majority_vote
from tabcycle.operators.splitting import SEED
from tabcycle.runtime import checkpoint, map_concurrently
from tabcycle.sources import files

OUTPUT_COL = "_output"
PROBABILITIES_COL = "_probabilities"
# MLlib's maximum tree depth, used to represent "unlimited".
MAX_TREE_DEPTH = 30
# A single tree is held in one process and sent in full to every scoring task. Exceeding this limit raises an error.
MAX_NODES = 100_000_000
# MLlib splits continuous features only at quantiles. Its default of 32 bins often misses a clean gap between classes,
# so use more bins for a single tree, where the extra thresholds are cheap.
FINE_BINS = 128


class Learner(ABC):
    family: ClassVar[str]
    part_type: ClassVar[type]

    @abstractmethod
    def fit(self, examples: TrainingExamples) -> list:
        """Train the model and return its fitted parts."""

    @abstractmethod
    def predict(self, df: DataFrame, parts: Sequence, width: int) -> DataFrame:
        """Add OUTPUT_COL (a class index or regression value), and PROBABILITIES_COL if the family supports it."""

    def resolved(self, examples: TrainingExamples) -> "Learner":
        """Return a learner with canonical hyperparameters. Learners that are equal once resolved fit the same model."""
        return self

    @property
    def fit_group(self) -> Hashable:
        """Grouping key for learners that share computation when fitted together."""
        return self

    @classmethod
    def fit_together(
        cls, learners: Sequence["Learner"], examples: TrainingExamples
    ) -> list[list]:
        """Fit learners that share a `fit_group` and return the fitted parts of each."""
        return [learner.fit(examples) for learner in learners]

    def save_part(self, part, path: str) -> None:
        part.save(path)

    def load_part(self, spark: SparkSession, path: str):
        return self.part_type.load(path)


def _add_raw_scores(df: DataFrame, models: Sequence) -> tuple[DataFrame, list[Column]]:
    """Apply each classifier, adding only its raw prediction column."""
    for i, model in enumerate(models):
        unused = [
            model.getParam(name)
            for name in ("predictionCol", "probabilityCol")
            if model.hasParam(name)
        ]
        df = model.transform(
            df, {model.rawPredictionCol: f"_raw{i}", **dict.fromkeys(unused, "")}
        )
    return df, [vector_to_array(F.col(f"_raw{i}")) for i in range(len(models))]


def _predict_from_votes(df: DataFrame) -> DataFrame:
    votes = F.col("_votes")
    total = F.aggregate(votes, F.lit(0.0), lambda acc, x: acc + x)
    output_cols = {
        OUTPUT_COL: argmax(votes),
        PROBABILITIES_COL: F.transform(votes, lambda v: v / total),
    }
    return df.withColumns(output_cols)


def _fit_one_vs_rest(estimator: Estimator, train_df: DataFrame, n_classes: int) -> list:
    """Fit one binary model per class. MLlib's `OneVsRest` is avoided because it scores row by row in Python."""

    def fit_binary(class_index: int):
        return estimator.copy().fit(
            train_df.select(
                FEATURES_COL,
                (F.col("label") == class_index).cast("double").alias("label"),
            )
        )

    return map_concurrently(fit_binary, range(n_classes))


@dataclass(frozen=True, kw_only=True)
class _Trees(Learner):
    """Base tree learner. A split needs `min_split` rows in the node and `min_leaf` per child, at any dataset size."""

    max_depth: int | None = None
    min_split: int = 2
    min_leaf: int = 1
    seed: int = SEED

    @property
    def depth(self) -> int:
        return MAX_TREE_DEPTH if self.max_depth is None else self.max_depth

    def resolved(self, examples: TrainingExamples) -> "_Trees":
        return replace(self, max_depth=self.depth)

    @property
    def fit_group(self) -> Hashable:
        return replace(self, min_split=2)

    def fit(self, examples: TrainingExamples) -> list:
        return self.fit_together([self], examples)[0]


@dataclass(frozen=True, kw_only=True)
class _Bagging(_Trees):
    trees: int = 100
    # Number of candidate features per split: 'sqrt', 'log2', 'onethird', 'all', a count or a fraction such as '0.5'.
    max_features: str = "sqrt"
    # A large forest's subtrees are trained in up to this many groups, one shuffle each. Does not affect the model.
    groves: int = 8

    part_type = StoredForest

    @property
    def fit_group(self) -> Hashable:
        """Single-tree forests are grouped separately, because 'auto' gives them more candidate features."""
        return replace(self, trees=min(self.trees, 2), max_depth=None, min_split=2)

    def _choices(self, width: int) -> int:
        presets = {
            "sqrt": sqrt(width),
            "log2": log2(width),
            "onethird": width / 3,
            "all": width,
        }
        presets["auto"] = presets[
            (
                "all"
                if self.trees == 1
                else "sqrt" if self.family == "forest" else "onethird"
            )
        ]
        strategy = self.max_features.lower()
        count = (
            presets[strategy]
            if strategy in presets
            else int(strategy) if strategy.isdigit() else float(strategy) * width
        )
        return min(max(1, ceil(count)), width)

    @classmethod
    def fit_together(
        cls, learners: Sequence["_Bagging"], examples: TrainingExamples
    ) -> list[list]:
        """Train the forest once, then prune it to each learner's tree count, depth and `min_split`."""
        first = learners[0]
        specs = [
            SubforestSpec(learner.trees, learner.depth, learner.min_split)
            for learner in learners
        ]
        max_features = first._choices(examples.width)
        seed = first.seed % 2**64
        params = TreeParams(
            fit_layout(examples),
            max_features,
            max(spec.depth for spec in specs),
            first.min_leaf,
            seed,
        )
        return [
            [forest] for forest in fit_forests(examples, params, first.groves, specs)
        ]


@dataclass(frozen=True, kw_only=True)
class Forest(_Bagging):
    """A random forest classifier."""

    family = "forest"

    def predict(self, df: DataFrame, parts: Sequence, width: int) -> DataFrame:
        (forest,) = parts
        return _predict_from_votes(forest.with_votes(df, FEATURES_COL, "_votes"))


@dataclass(frozen=True, kw_only=True)
class RegressionForest(_Bagging):
    """A random forest regressor."""

    max_features: str = "all"

    family = "regression_forest"

    def predict(self, df: DataFrame, parts: Sequence, width: int) -> DataFrame:
        (forest,) = parts
        return forest.with_votes(df, FEATURES_COL, "_votes").withColumn(
            OUTPUT_COL, F.col("_votes")[0] / forest.getNumTrees
        )


@dataclass(frozen=True, kw_only=True)
class Tree(_Trees):
    """A single decision tree."""

    # Histogram memory budget per task. With more memory, each tree level needs fewer passes over the data.
    pass_memory_mb: int = 256
    criterion: Literal["gini", "entropy"] = "gini"

    family = "tree"
    part_type = DecisionTreeClassificationModel

    def _grow(self, examples: TrainingExamples) -> DecisionTreeClassificationModel:
        """Train as if `min_split` were 2, since MLlib has no equivalent parameter."""
        limits = {
            "maxDepth": self.depth,
            "minInstancesPerNode": self.min_leaf,
            "maxMemoryInMB": self.pass_memory_mb,
        }
        estimator = DecisionTreeClassifier(
            impurity=self.criterion, maxBins=FINE_BINS, seed=self.seed, **limits
        )
        model = estimator.fit(examples.frame)
        if model.numNodes > MAX_NODES:
            raise SizeLimitError(
                f"The model would have {model.numNodes:,} nodes. Raise min_leaf, or lower max_depth."
            )
        return model

    @classmethod
    def fit_together(
        cls, learners: Sequence["Tree"], examples: TrainingExamples
    ) -> list[list]:
        """Train the tree once, then prune it for each `min_split`."""
        full_tree = learners[0]._grow(examples)
        return [
            [pruned_tree]
            for pruned_tree in cut_back(
                full_tree, [learner.min_split for learner in learners]
            )
        ]

    def predict(self, df: DataFrame, parts: Sequence, width: int) -> DataFrame:
        df, (scores,) = _add_raw_scores(df, parts)
        return _predict_from_votes(df.withColumn("_votes", scores))


@dataclass(frozen=True)
class Boosting(Learner):
    """Gradient-boosted trees with multinomial log loss. Fits `trees` stages, each with one tree per class."""

    trees: int = 100
    max_depth: int = 3
    rate: float = 0.1

    family = fit_group = "boosting"

    def fit(self, examples: TrainingExamples) -> list:
        return self.fit_together([self], examples)[0]

    @classmethod
    def fit_together(
        cls, learners: Sequence["Boosting"], examples: TrainingExamples
    ) -> list[list]:
        """Fit the longest model per (depth, rate). Boosting is additive, so shorter models are prefixes of it."""
        longest_params = {
            (learner.max_depth, learner.rate): BoostingParams(
                learner.trees, learner.max_depth, learner.rate
            )
            for learner in sorted(learners, key=lambda learner: learner.trees)
        }
        models = dict(
            zip(
                longest_params,
                fit_boosted_trees(examples, list(longest_params.values())),
                strict=True,
            )
        )

        def truncate_model(learner: Boosting) -> BoostedTrees:
            edges, stages = models[learner.max_depth, learner.rate]
            return BoostedTrees(edges, stages[: 1 + learner.trees])

        return [[truncate_model(learner)] for learner in learners]

    def predict(self, df: DataFrame, parts: Sequence, width: int) -> DataFrame:
        scored_df = df.withColumn(
            PROBABILITIES_COL, predict_probabilities(parts[0], F.col(FEATURES_COL))
        )
        return scored_df.withColumn(OUTPUT_COL, argmax(F.col(PROBABILITIES_COL)))

    def save_part(self, part: BoostedTrees, path: str) -> None:
        files.write_text(SparkSession.active(), path, json.dumps(part))

    def load_part(self, spark: SparkSession, path: str) -> BoostedTrees:
        edges, stages = json.loads(files.read_text(spark, path))
        return BoostedTrees(edges, [BoostingStage(*stage) for stage in stages])


@dataclass(frozen=True)
class Logistic(Learner):
    """Logistic regression that minimizes `c` times the total log loss plus half the squared L2 norm of the weights.

    The optimum is unique, so `solver` is only stored as metadata: every fit uses distributed L-BFGS.
    """

    c: float = 1.0
    solver: str = field(default="lbfgs", compare=False)
    max_iter: int = 1000
    tolerance: float = 1e-6
    softmax: bool = False

    family = "logistic"
    part_type = LogisticRegressionModel

    def fit(self, examples: TrainingExamples) -> list:
        estimator = LogisticRegression(
            regParam=1 / (self.c * examples.n_rows),
            standardization=False,
            maxIter=self.max_iter,
            tol=self.tolerance,
            family="multinomial" if self.softmax else "auto",
        )
        return [estimator.fit(examples.sparse_frame)]

    def predict(self, df: DataFrame, parts: Sequence, width: int) -> DataFrame:
        (model,) = parts
        scored_df = model.transform(
            df,
            {
                model.probabilityCol: "_vector",
                model.rawPredictionCol: "",
                model.predictionCol: "",
            },
        )
        scored_df = scored_df.withColumn(
            PROBABILITIES_COL, vector_to_array(F.col("_vector"))
        )
        return scored_df.withColumn(OUTPUT_COL, argmax(F.col(PROBABILITIES_COL)))


@dataclass(frozen=True)
class SupportVectors(Learner):
    """A one-vs-rest SVM classifier with hinge loss, trained on standardized features.

    The cubic kernel is expanded exactly, and the RBF kernel is approximated by `radial_size` random Fourier features.
    Gamma 'auto' is 1 / number of features, and 'scale' is 1 / total feature variance.
    Each part is the hyperplane for one class: its weights followed by its intercept.
    """

    c: float = 1.0
    kernel: Literal["linear", "rbf", "poly"] = "rbf"
    gamma: Literal["scale", "auto"] | float = "scale"
    radial_size: int = 256
    tolerance: float = 1e-4
    seed: int = SEED

    family = "svm"

    def resolved(self, examples: TrainingExamples) -> "SupportVectors":
        n_nonconstant = sum(
            scale > 0 for _, scale in examples.preprocessor.scales.values()
        )
        presets = {
            "auto": 1 / examples.width,
            "scale": 1 / (n_nonconstant or examples.width),
        }
        return replace(
            self,
            gamma=(
                0.0 if self.kernel == "linear" else presets.get(self.gamma, self.gamma)
            ),
        )

    def _mapped(self, df: DataFrame, width: int) -> DataFrame:
        if self.kernel == "linear":
            return df
        x = F.col("_inputs")
        if self.kernel == "rbf":
            mapped = rbf_features(x, width, self.gamma, self.radial_size, self.seed)
        else:
            mapped = polynomial_features(x, width, self.gamma, degree=3)
        return df.withColumn(
            "_inputs", vector_to_array(F.col(FEATURES_COL))
        ).withColumn(FEATURES_COL, array_to_vector(mapped))

    def _feature_map(self, width: int) -> FeatureMap:
        if self.kernel == "rbf":
            return make_rbf_map(width, self.gamma, self.radial_size, self.seed)
        return (
            make_polynomial_map(width, self.gamma, degree=3)
            if self.kernel == "poly"
            else np.asarray
        )

    def fit(self, examples: TrainingExamples) -> list:
        """Use Newton's method for nonlinear kernels if the Hessians fit, as MLlib copies the mapped rows per class."""
        feature_map = self._feature_map(examples.width)
        n_classes = len(examples.classes)
        n_components = feature_map(np.zeros((1, examples.width))).size
        if self.kernel != "linear" and n_classes * n_components**2 <= MAX_CURVATURES:
            return fit_hyperplanes(
                examples, feature_map, n_components, self.c, self.tolerance
            )
        estimator = LinearSVC(
            regParam=1 / (self.c * examples.n_rows),
            standardization=False,
            tol=self.tolerance,
        )
        train_df = checkpoint(
            self._mapped(examples.frame, examples.width).select(FEATURES_COL, "label")
        )
        models = _fit_one_vs_rest(estimator, train_df, n_classes)
        return [
            [*model.coefficients.toArray().tolist(), model.intercept]
            for model in models
        ]

    def predict(self, df: DataFrame, parts: Sequence, width: int) -> DataFrame:
        return df.withColumn(
            OUTPUT_COL,
            predict_max_margin_class(
                parts, self._feature_map(width), F.col(FEATURES_COL)
            ),
        )

    def save_part(self, part: list[float], path: str) -> None:
        files.write_text(SparkSession.active(), path, json.dumps(part))

    def load_part(self, spark: SparkSession, path: str) -> list[float]:
        return json.loads(files.read_text(spark, path))


@dataclass(frozen=True)
class Neighbours(Learner):
    """An exact k-nearest neighbours classifier. Its only part is the DataFrame of training rows."""

    k: int = 5
    weights: Literal["uniform", "distance"] = "uniform"
    metric: Literal["manhattan", "euclidean"] = "euclidean"

    family = fit_group = "knn"

    def fit(self, examples: TrainingExamples) -> list:
        return [
            examples.frame.select(
                "id", "label", vector_to_array(F.col(FEATURES_COL)).alias("vector")
            )
        ]

    @classmethod
    def fit_together(
        cls, learners: Sequence["Neighbours"], examples: TrainingExamples
    ) -> list[list]:
        return [learners[0].fit(examples)] * len(learners)

    def winner(self) -> Column:
        """Return the class index chosen by majority vote among the first k of a row's `neighbours`."""
        return majority_vote(
            F.slice("neighbours", 1, self.k), self.weights == "distance"
        ).cast("int")

    def predict(self, df: DataFrame, parts: Sequence, width: int) -> DataFrame:
        queries_df = checkpoint(
            df.withColumn("vector", vector_to_array(F.col(FEATURES_COL)))
        )
        return (
            NeighbourIndex(parts[0], self.k)
            .search(queries_df, self.metric)
            .withColumn(OUTPUT_COL, self.winner())
        )

    def save_part(self, part: DataFrame, path: str) -> None:
        part.write.parquet(path)

    def load_part(self, spark: SparkSession, path: str) -> DataFrame:
        return spark.read.parquet(path)


LEARNERS_BY_FAMILY = {
    learner.family: learner
    for learner in (
        Forest,
        RegressionForest,
        Tree,
        Boosting,
        Logistic,
        SupportVectors,
        Neighbours,
    )
}
