"""Training jobs for each family of penguin species classifiers."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabcycle.ml.examples import prepare_examples
from tabcycle.ml.learners import (
    Boosting,
    Forest,
    Learner,
    Logistic,
    SupportVectors,
    Tree,
)
from tabcycle.ml.model import Model
from tabcycle.ml.preprocessing import FeatureSpec
from tabcycle.ml.registry import ModelRegistry
from tabcycle.ml.training import train_and_publish
from tabcycle.operators.cleaning import drop_incomplete
from tabcycle.operators.evaluation import (
    accuracy_and_f1,
    classification_report,
    confusion_matrix,
)
from tabcycle.operators.neighbours import (
    NORMS,
    NeighbourIndex,
    add_standardized_vectors,
    majority_vote,
)
from tabcycle.operators.relational import union_batches
from tabcycle.operators.splitting import (
    SPLIT_COL,
    Strata,
    split_random,
    split_stratified,
)
from tabcycle.operators.validation import MIN_CLASSES
from tabcycle.plans.penguins.loading import refresh_curated
from tabcycle.plans.penguins.schema import (
    CATEGORICAL_COLUMNS,
    KEY,
    LABEL,
    MEASUREMENT_COLUMNS,
    NUMERIC_COLUMNS,
    get_complete_penguins,
    read_penguins,
    parse_penguins,
)
from tabcycle.runtime import checkpoint, map_concurrently, create_local_dataframe
from tabcycle.sources.csv import CsvSource
from tabcycle.sources.tables import Workspace

ONE_HOT_FEATURES = FeatureSpec(NUMERIC_COLUMNS, CATEGORICAL_COLUMNS, standardize=True)
ORDINAL_FEATURES = FeatureSpec(
    NUMERIC_COLUMNS, CATEGORICAL_COLUMNS, encoding="ordinal", standardize=True
)
# Models available for serving, keyed by the name used in requests.
SERVED_MODELS = {"RF": Forest(trees=100), "LR": Logistic(c=1.0, max_iter=1000)}
N_NEIGHBOURS = 5
PREDICTION_COLUMNS = [*KEY, "model_name", SPLIT_COL, LABEL, "predicted"]


def train_served_models(curated_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Train the random forest and logistic regression on a stratified split, publish them and write test reports."""
    split_df = split_stratified(curated_df, KEY, Strata(curated_df, LABEL))
    scored_df = train_and_publish(
        split_df, ONE_HOT_FEATURES, LABEL, KEY, SERVED_MODELS, ModelRegistry(workspace)
    )
    test_df = scored_df.filter(F.col(SPLIT_COL) == "test").withColumnRenamed(
        LABEL, "actual"
    )
    reports = {
        "accuracy": accuracy_and_f1,
        "class_report": classification_report,
        "confusion_matrix": confusion_matrix,
    }
    map_concurrently(
        lambda name: workspace.table(name).replace(
            reports[name](test_df, ["model_name"])
        ),
        reports,
    )
    return scored_df.select(*PREDICTION_COLUMNS)


def refresh_and_train(source: CsvSource, workspace: Workspace) -> DataFrame:
    """Reload, clean and validate the penguin CSV, then train, evaluate and publish both served models."""
    return train_served_models(refresh_curated(source, workspace), workspace)


def _compare_models(
    spark: SparkSession,
    data_dir: str,
    spec: FeatureSpec,
    learners: Mapping[str, Learner],
) -> DataFrame:
    """Train all learners on the same random split and return their predictions for every complete row."""
    split_df = split_random(
        checkpoint(get_complete_penguins(read_penguins(spark, data_dir))), KEY
    )
    registry = ModelRegistry(Workspace.scratch(spark, "birds"))
    return train_and_publish(split_df, spec, LABEL, KEY, learners, registry).select(
        *PREDICTION_COLUMNS
    )


def penguin_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict species with decision trees of maximum depth 5, using the Gini and entropy criteria."""
    learners = {
        criterion: Tree(max_depth=5, criterion=criterion)
        for criterion in ("gini", "entropy")
    }
    return _compare_models(
        spark, data_dir, ONE_HOT_FEATURES, learners
    ).withColumnRenamed("model_name", "criterion")


def penguin_gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict species with gradient boosting, using 50 trees of maximum depth 3 per class."""
    learners = {"boosting": Boosting(trees=50, max_depth=3, rate=0.1)}
    return _compare_models(spark, data_dir, ONE_HOT_FEATURES, learners).drop(
        "model_name"
    )


def penguin_linear_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict species with a linear support vector classifier."""
    return _compare_models(
        spark, data_dir, ORDINAL_FEATURES, {"linear": SupportVectors(kernel="linear")}
    ).drop("model_name")


def penguin_kernel_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict species with support vector classifiers, using RBF and cubic polynomial kernels."""
    learners = {
        kernel: SupportVectors(kernel=kernel, gamma="auto")
        for kernel in ("rbf", "poly")
    }
    return _compare_models(
        spark, data_dir, ORDINAL_FEATURES, learners
    ).withColumnRenamed("model_name", "kernel")


def penguin_logistic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit softmax regression to convergence on the standardized measurements and return its coefficients."""
    penguins_df = checkpoint(get_complete_penguins(read_penguins(spark, data_dir)))
    rows = []
    if penguins_df.select(LABEL).distinct().count() >= MIN_CLASSES:
        examples = prepare_examples(
            penguins_df, FeatureSpec(MEASUREMENT_COLUMNS, standardize=True), LABEL, KEY
        )
        (model,) = Model.fit(Logistic(softmax=True, tolerance=1e-12), examples).parts
        weights = model.coefficientMatrix.toArray()
        intercepts = model.interceptVector.toArray()
        # MLlib averages the objective over rows, so multiply by the row count to get the total.
        objective = model.summary.objectiveHistory[-1] * examples.n_rows
        for class_index, species in enumerate(examples.classes):
            terms = {
                **dict(zip(MEASUREMENT_COLUMNS, weights[class_index], strict=True)),
                "intercept": intercepts[class_index],
            }
            rows += [
                (species, term, float(value), objective)
                for term, value in terms.items()
            ]
    return create_local_dataframe(
        spark, rows, "species string, term string, coefficient double, objective double"
    )


def penguin_knn_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify unlabelled rows with exact k-NN (k=5), using uniform and weighted voting for each distance metric."""
    typed_df = parse_penguins(read_penguins(spark, data_dir))
    complete_df = checkpoint(
        drop_incomplete(
            typed_df.select(*KEY, LABEL, *MEASUREMENT_COLUMNS), MEASUREMENT_COLUMNS
        )
    )
    vectors_df = add_standardized_vectors(
        complete_df.dropna(subset=LABEL), complete_df, MEASUREMENT_COLUMNS
    )
    labelled_df = vectors_df.dropna(subset=LABEL).withColumnsRenamed(
        {"line_no": "id", LABEL: "label"}
    )
    index = NeighbourIndex(labelled_df, N_NEIGHBOURS)
    neighbours = F.col("neighbours")

    def classify(metric: str) -> DataFrame:
        return index.search(
            vectors_df.filter(F.isnull(LABEL)), metric, decimals=9
        ).select(
            *KEY,
            F.lit(metric).alias("distance_kind"),
            majority_vote(neighbours, weighted=False).alias("uniform_vote"),
            majority_vote(neighbours, weighted=True).alias("weighted_vote"),
            F.array_max(neighbours["distance"]).alias("kth_distance"),
        )

    return union_batches(map_concurrently(classify, NORMS))
