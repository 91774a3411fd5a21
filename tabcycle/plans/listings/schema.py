"""Schema and readers for listings, which arrive as batches of JSON records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tabcycle.operators.gating import RecordSpec, parse_records
from tabcycle.sources.tables import read_table

RAW_SCHEMA = "raw_id bigint, batch_id string, load_timestamp timestamp, load_status string, record_data string"
KEY = ["raw_id"]
PRICE = "price"
NUMERIC_COLUMNS = ("bed", "bath", "acre_lot", "house_size")
CATEGORICAL_COLUMNS = ("status", "city", "state")
LISTING_SPEC = RecordSpec(
    NUMERIC_COLUMNS, CATEGORICAL_COLUMNS, PRICE, missing_markers=("", "None", "null")
)
FOR_SALE = "ready for sale"
TO_BUILD = "ready to build"
# Placeholder category for missing values.
UNKNOWN_CATEGORY = "unknown"


def read_raw_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listing_records", heavy=True)


def parse_listings(raw: DataFrame, fields: Sequence[str] | None = None) -> DataFrame:
    """Parse each record into raw_id, batch_id and the typed `fields` (all fields by default)."""
    return parse_records(
        raw.select(*KEY, "batch_id", "record_data"), "record_data", LISTING_SPEC, fields
    )


def read_listings(
    spark: SparkSession, data_dir: str, fields: Sequence[str] | None = None
) -> DataFrame:
    return parse_listings(read_raw_listings(spark, data_dir), fields)
