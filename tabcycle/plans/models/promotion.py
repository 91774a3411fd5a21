"""Model promotion and serving version resolution."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabcycle.functions.numbers import is_finite
from tabcycle.operators import selection
from tabcycle.operators.selection import PRODUCTION, VERSION_KEY
from tabcycle.runtime import checkpoint
from tabcycle.sources.tables import VersionedParquetTable, Workspace, read_table


def promote_best_per_family(
    runs: DataFrame, versions: DataFrame, registry: VersionedParquetTable
) -> DataFrame:
    """Promote each model family's most accurate version to Production in the registry, and return those versions."""
    best_versions = checkpoint(
        selection.best_version_per_family(runs, versions, "accuracy")
    )
    registry.replace(selection.move_to_stage(versions, best_versions, PRODUCTION))
    return best_versions


def register_best_runs(
    runs: DataFrame, versions: DataFrame, registry: VersionedParquetTable
) -> DataFrame:
    """Register each experiment's best-F1 run as the champion of the model named after the experiment.

    The registry table is initialized from `versions`. Idempotent: reruns add no versions and reassign no aliases.
    """
    best_runs = selection.best_runs(runs, "f1_score", ["experiment"]).withColumnRenamed(
        "experiment", "model_name"
    )
    return registry.replace(
        selection.promote_runs(
            registry.read() if registry.exists() else versions, best_runs
        )
    )


def _runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_runs")


def _versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_versions")


def best_run_per_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most accurate run per experiment and model family, with the version promoted to Production."""
    registry = Workspace.scratch(spark, "registry").table("model_versions")
    return promote_best_per_family(
        _runs(spark, data_dir), _versions(spark, data_dir), registry
    )


def best_run_registration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register each experiment's best run as champion, and return the registry with new versions flagged."""
    versions = _versions(spark, data_dir)
    registry = Workspace.scratch(spark, "registry").table("model_versions")
    updated_versions = register_best_runs(_runs(spark, data_dir), versions, registry)
    existing_versions = versions.select(*VERSION_KEY, F.lit(False).alias("is_new"))
    return (
        updated_versions.drop("created_at")
        .join(existing_versions, VERSION_KEY, "left")
        .fillna(True, "is_new")
    )


def best_recall_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run with the highest validation recall in each experiment that records that metric."""
    return selection.best_runs(_runs(spark, data_dir), "val_recall", ["experiment"])


def resolve_serving_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the serving version of each registered model and the rule that selected it."""
    return selection.resolve_model_version(_versions(spark, data_dir)).select(
        *VERSION_KEY, "run_id", "resolved_by"
    )


def champion_challenger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's latest version to its champion on validation recall (binary) or test MAE (regression)."""
    uses_recall = (F.col("task") == "binary") & (F.col("data_split") == "val")
    uses_mae = (F.col("task") == "regression") & (F.col("data_split") == "test")
    scores = (
        read_table(spark, data_dir, "holdout_scores")
        .filter(
            (uses_recall | uses_mae)
            & is_finite(F.col("actual"))
            & is_finite(F.col("predicted"))
        )
        .withColumn("metric", F.when(uses_recall, "recall").otherwise("mae"))
    )
    return selection.compare_challengers_to_champions(
        scores, _versions(spark, data_dir)
    )


def promotion_history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each price run's promotion outcome under the 2% MAE threshold, with recency rank and running totals."""
    return selection.replay_promotions(_runs(spark, data_dir))


def promotion_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count promoted, rejected and skipped runs per experiment."""
    return selection.outcome_counts(
        promotion_history_audit(spark, data_dir), ["experiment"]
    )
