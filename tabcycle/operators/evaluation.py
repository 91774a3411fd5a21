"""Per-group model metrics for any DataFrame with `actual` and `predicted` (or `score`) columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabcycle.functions.numbers import ratio_or_zero
from tabcycle.operators.ordering import preceding_agg, with_running_aggregates
from tabcycle.runtime import checkpoint


def _count_confusion_cells(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    return scored.groupBy(*by, "actual", "predicted").agg(F.count("*").alias("n"))


def _compute_class_metrics(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute counts, precision, recall and F1 for every class in `actual` or `predicted`."""

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    support = count_where(F.col("actual") == F.col("class_code"))
    n_predicted = count_where(F.col("predicted") == F.col("class_code"))
    n_correct = count_where(F.col("actual") == F.col("predicted"))
    return (
        _count_confusion_cells(scored, by)
        .withColumn(
            "class_code", F.explode(F.array_distinct(F.array("actual", "predicted")))
        )
        .groupBy(*by, "class_code")
        .agg(
            support.alias("support"),
            n_correct.alias("correct"),
            ratio_or_zero(n_correct, n_predicted).alias("class_precision"),
            ratio_or_zero(n_correct, support).alias("class_recall"),
            ratio_or_zero(2 * n_correct, support + n_predicted).alias("class_f1"),
        )
    )


def accuracy_and_f1(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute accuracy and support-weighted F1."""
    n = F.sum("support")
    return (
        _compute_class_metrics(scored, by)
        .groupBy(*by)
        .agg(
            n.alias("n_examples"),
            (F.sum("correct") / n).alias("accuracy"),
            (F.sum(F.col("class_f1") * F.col("support")) / n).alias("f1_weighted"),
        )
    )


def classification_report(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, with the group's macro and weighted averages on each row."""
    group_window = Window.partitionBy(*by)
    support = F.col("support")
    metrics = {name: F.col(f"class_{name}") for name in ("precision", "recall", "f1")}
    macro = {
        f"macro_{name}": F.avg(value).over(group_window)
        for name, value in metrics.items()
    }
    weighted = {
        f"weighted_{name}": F.sum(value * support).over(group_window)
        / F.sum(support).over(group_window)
        for name, value in metrics.items()
    }
    return (
        _compute_class_metrics(scored, by).drop("correct").withColumns(macro | weighted)
    )


def confusion_matrix(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count examples for every pair of actual and predicted classes, including zero counts."""
    cell_counts = checkpoint(_count_confusion_cells(scored, by))
    classes = cell_counts.select(
        *by, F.explode(F.array("actual", "predicted")).alias("actual")
    ).distinct()
    class_pairs = classes.join(
        classes.withColumnRenamed("actual", "predicted"), list(by)
    )
    return class_pairs.join(cell_counts, [*by, "actual", "predicted"], "left").select(
        *by,
        F.col("actual").alias("actual_class"),
        F.col("predicted").alias("predicted_class"),
        F.zeroifnull("n").alias("n_examples"),
    )


def binary_metrics(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute confusion counts, precision, recall and F1, treating class 1 as positive and all others as negative."""
    actual_positive = F.col("actual") == 1
    predicted_positive = F.col("predicted") == 1
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    counts = scored.groupBy(*by).agg(
        F.count_if(actual_positive & predicted_positive).alias("tp"),
        F.count_if(~actual_positive & predicted_positive).alias("fp"),
        F.count_if(actual_positive & ~predicted_positive).alias("fn"),
        F.count_if(~actual_positive & ~predicted_positive).alias("tn"),
    )
    return counts.withColumns(
        {
            "precision_score": ratio_or_zero(tp, tp + fp),
            "recall_score": ratio_or_zero(tp, tp + fn),
            "f1_score": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
        }
    )


def roc_auc(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the exact ROC AUC, counting ties as 0.5; null unless both classes are present.

    Each distinct score only needs the count of lower-scoring negatives, which avoids a pairwise join.
    """
    positives = F.col("positives")
    negatives = F.col("negatives")
    counts = scored.groupBy(*by, "score").agg(
        F.count_if(F.col("actual") == 1).alias("positives"),
        F.count_if(F.col("actual") != 1).alias("negatives"),
    )
    ranked = with_running_aggregates(
        checkpoint(counts), ["score"], by, below=preceding_agg(F.sum, negatives)
    )
    u_statistic = F.sum(positives * (F.zeroifnull("below") + negatives / 2))
    return ranked.groupBy(*by).agg(
        F.sum(positives).alias("n_positive"),
        F.sum(negatives).alias("n_negative"),
        F.try_divide(
            u_statistic, F.sum(positives).cast("double") * F.sum(negatives)
        ).alias("roc_auc"),
    )


def regression_metrics(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute MAE, RMSE and R2. R2 is null if `actual` is constant."""
    error = F.col("predicted") - F.col("actual")
    mse = F.avg(error * error)
    return scored.groupBy(*by).agg(
        F.count("*").alias("n_examples"),
        F.avg(F.abs(error)).alias("mae"),
        F.sqrt(mse).alias("rmse"),
        F.when(
            F.min("actual") < F.max("actual"),
            1 - F.try_divide(mse, F.var_pop("actual")),
        ).alias("r2"),
    )
