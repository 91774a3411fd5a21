"""Drift detection for listings. Unless noted, a batch's baseline is the priced records of all earlier batches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabcycle.functions.times import HOUR, floor_time
from tabcycle.operators import drift
from tabcycle.operators.baseline import wasserstein_to_baseline
from tabcycle.operators.gating import (
    parse_records,
    retrain_decisions,
    summarize_batches,
    count_batch_values,
)
from tabcycle.operators.history import history_statistics, pair_category_with_history
from tabcycle.operators.relational import history_excluding_batch, get_batch_rows
from tabcycle.plans.listings.schema import (
    CATEGORICAL_COLUMNS,
    FOR_SALE,
    LISTING_SPEC,
    NUMERIC_COLUMNS,
    PRICE,
    parse_listings,
    read_listings,
    read_raw_listings,
)
from tabcycle.runtime import checkpoint
from tabcycle.sources.tables import read_table

BATCH_KEY = ["batch_id"]
LOCATION_COLUMNS = ("city", "state")
_HISTORY_COLUMN_RENAMES = {"n_baseline": "n_history", "baseline_share": "history_share"}


def _compute_value_counts(
    spark: SparkSession, data_dir: str, fields: Sequence[str]
) -> DataFrame:
    return checkpoint(
        count_batch_values(
            read_listings(spark, data_dir, [*fields, PRICE]), LISTING_SPEC, fields
        )
    )


def _compute_drift_statistics(
    spark: SparkSession, data_dir: str, fields: Sequence[str]
) -> DataFrame:
    return history_statistics(_compute_value_counts(spark, data_dir, fields))


def listing_retrain_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine whether each batch passes the quality gates and has drifted enough to trigger retraining."""
    return retrain_decisions(
        summarize_batches(read_listings(spark, data_dir), LISTING_SPEC), LISTING_SPEC
    )


def listing_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report drift per batch and field, using the appropriate test for each."""
    return drift.drift_report(
        _compute_drift_statistics(
            spark, data_dir, [*NUMERIC_COLUMNS, *CATEGORICAL_COLUMNS]
        ),
        BATCH_KEY,
    )


def drift_ks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Kolmogorov-Smirnov test on each batch's numeric fields."""
    return drift.drift_ks(
        _compute_drift_statistics(spark, data_dir, NUMERIC_COLUMNS), BATCH_KEY
    ).withColumnsRenamed(_HISTORY_COLUMN_RENAMES)


def drift_wasserstein(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Wasserstein distance for each batch's numeric fields."""
    return drift.drift_wasserstein(
        _compute_drift_statistics(spark, data_dir, NUMERIC_COLUMNS), BATCH_KEY
    ).withColumnsRenamed(_HISTORY_COLUMN_RENAMES)


def drift_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the chi-square test on each batch's category counts."""
    return drift.drift_chi_square(
        _compute_drift_statistics(spark, data_dir, CATEGORICAL_COLUMNS), BATCH_KEY
    )


def drift_jensen_shannon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Jensen-Shannon distance for each batch's category distributions."""
    distances_df = drift.drift_jensen_shannon(
        _compute_drift_statistics(spark, data_dir, CATEGORICAL_COLUMNS), BATCH_KEY
    )
    return distances_df.withColumnsRenamed(_HISTORY_COLUMN_RENAMES)


def drift_proportion_z(spark: SparkSession, data_dir: str) -> DataFrame:
    """The z-test of every batch's share of houses that are ready for sale."""
    paired_counts_df = pair_category_with_history(
        _compute_value_counts(spark, data_dir, ["status"]), FOR_SALE
    )
    return (
        drift.drift_proportion_z(paired_counts_df, FOR_SALE, BATCH_KEY)
        .drop("field_name")
        .withColumnsRenamed(_HISTORY_COLUMN_RENAMES)
    )


def drift_against_other_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each batch's categorical drift against its rerun baseline: the priced records of all other batches."""
    return drift.drift_against_other_batches(
        _compute_value_counts(spark, data_dir, CATEGORICAL_COLUMNS)
    )


def listing_new_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cities and states in each batch that are absent from its baseline."""
    return drift.find_new_categories(
        _compute_value_counts(spark, data_dir, LOCATION_COLUMNS)
    )


def listing_latest_batch_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report dataset-level drift and the drifted fields for the latest batch against all other priced records."""
    raw_df = read_raw_listings(spark, data_dir)
    latest_batch_id = F.lit(raw_df.agg(F.max("batch_id")).first()[0])
    listings_df = checkpoint(
        parse_listings(raw_df).select("raw_id", *LISTING_SPEC.fields)
    )
    baseline_df = history_excluding_batch(
        listings_df.dropna(subset=PRICE), raw_df, latest_batch_id
    )
    return drift.dataset_drift(
        baseline_df,
        get_batch_rows(listings_df, raw_df, latest_batch_id),
        NUMERIC_COLUMNS,
        CATEGORICAL_COLUMNS,
    )


def serving_input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly Wasserstein distance between logged price request inputs and the priced listings."""
    training_df = read_listings(spark, data_dir, [*NUMERIC_COLUMNS, PRICE]).filter(
        F.isnotnull(PRICE)
    )
    inference_log_df = read_table(spark, data_dir, "inference_log", heavy=True).filter(
        F.col("model_name") == "house_price"
    )
    hourly_df = inference_log_df.select(
        floor_time(F.col("inference_timestamp"), HOUR).alias("hour_start"), "input_data"
    )
    serving_df = parse_records(hourly_df, "input_data", LISTING_SPEC, NUMERIC_COLUMNS)
    distances_df = wasserstein_to_baseline(
        training_df, serving_df, NUMERIC_COLUMNS, ["hour_start"]
    )
    return distances_df.withColumnsRenamed(
        {"n_baseline": "n_training", "n_current": "n_serving"}
    )
