"""Summary statistics and categorical encodings for the raw listings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabcycle.operators.profiling import QUARTILES, approx_quantiles, describe_numeric
from tabcycle.operators.validation import check_null_ratio
from tabcycle.operators.vocabulary import apply_vocabulary, slot_vocabulary
from tabcycle.plans.listings.schema import (
    CATEGORICAL_COLUMNS,
    KEY,
    LISTING_SPEC,
    NUMERIC_COLUMNS,
    PRICE,
    UNKNOWN_CATEGORY,
    read_listings,
)
from tabcycle.runtime import checkpoint

SIZE_AND_PRICE_COLUMNS = ("acre_lot", "house_size", PRICE)


def listing_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact count, mean, standard deviation and quartiles of prices and sizes per batch."""
    fields = [*NUMERIC_COLUMNS, PRICE]
    summary_df = describe_numeric(
        read_listings(spark, data_dir, fields), fields, ["batch_id"]
    )
    return summary_df.drop("n_distinct").withColumnRenamed("column_name", "field_name")


def approx_listing_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate price and size quartiles per state, using a single-pass sketch to avoid shuffling raw values."""
    listings_df = read_listings(
        spark, data_dir, [*SIZE_AND_PRICE_COLUMNS, "state"]
    ).fillna(UNKNOWN_CATEGORY, "state")
    quartiles_df = approx_quantiles(
        listings_df, SIZE_AND_PRICE_COLUMNS, ["state"], QUARTILES, rank_error=0.001
    )
    return quartiles_df.withColumnRenamed("column_name", "field_name")


def listing_field_gap_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the null ratio is at most 20% for each batch and field."""
    checks_df = check_null_ratio(
        read_listings(spark, data_dir), LISTING_SPEC.fields, by=["batch_id"]
    )
    return checks_df.withColumnRenamed("check_name", "field_name")


def listing_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's one-hot indices, fitted on all but the latest batch. Unseen categories map to null."""
    categories_df = read_listings(spark, data_dir, CATEGORICAL_COLUMNS).select(
        *KEY, "batch_id", *CATEGORICAL_COLUMNS
    )
    listings_df = checkpoint(categories_df.fillna(UNKNOWN_CATEGORY))
    slot_columns = {name: f"{name}_slot" for name in CATEGORICAL_COLUMNS}
    history_df = listings_df.filter(
        F.col("batch_id") < listings_df.agg(F.max("batch_id")).scalar()
    )
    vocabulary_df = checkpoint(slot_vocabulary(history_df, CATEGORICAL_COLUMNS))
    encoded_df = apply_vocabulary(listings_df, vocabulary_df, slot_columns, unseen=None)
    return encoded_df.select(
        *KEY, F.lit(vocabulary_df.count()).alias("n_slots"), *slot_columns.values()
    )
