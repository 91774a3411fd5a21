"""Evaluation metrics per historical run and split, computed from stored holdout predictions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabcycle.functions.numbers import is_finite
from tabcycle.operators import evaluation
from tabcycle.sources.tables import read_table

RUN_SPLIT_KEY = ["run_id", "data_split"]
CLASSIFICATION_TASKS = ("binary", "multiclass")


def _read_holdout_scores(
    spark: SparkSession, data_dir: str, tasks: Sequence[str], output: str = "predicted"
) -> DataFrame:
    """Read deduplicated holdout rows for `tasks` where both the label and the `output` column are finite."""
    scores = read_table(spark, data_dir, "holdout_scores")
    valid_scores = scores.filter(
        F.col("task").isin(*tasks)
        & is_finite(F.col("actual"))
        & is_finite(F.col(output))
    )
    return valid_scores.select(
        *RUN_SPLIT_KEY, "example_id", "actual", output
    ).distinct()


def holdout_accuracy_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and support-weighted F1 for each classification run."""
    return evaluation.accuracy_and_f1(
        _read_holdout_scores(spark, data_dir, CLASSIFICATION_TASKS), RUN_SPLIT_KEY
    )


def holdout_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full confusion matrix for each classification run."""
    return evaluation.confusion_matrix(
        _read_holdout_scores(spark, data_dir, CLASSIFICATION_TASKS), RUN_SPLIT_KEY
    )


def holdout_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class precision, recall, F1 and support for each classification run, with metric averages."""
    return evaluation.classification_report(
        _read_holdout_scores(spark, data_dir, CLASSIFICATION_TASKS), RUN_SPLIT_KEY
    )


def holdout_binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute positive-class precision, recall and F1 for each binary classification run."""
    return evaluation.binary_metrics(
        _read_holdout_scores(spark, data_dir, ["binary"]), RUN_SPLIT_KEY
    )


def holdout_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for each binary classification run."""
    return evaluation.roc_auc(
        _read_holdout_scores(spark, data_dir, ["binary"], output="score"), RUN_SPLIT_KEY
    )


def holdout_regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MAE, RMSE and R2 for each regression run."""
    return evaluation.regression_metrics(
        _read_holdout_scores(spark, data_dir, ["regression"]), RUN_SPLIT_KEY
    )
