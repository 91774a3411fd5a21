"""Column definitions and parsing for the raw penguin dataset, whose values are all strings."""

from pyspark.sql import DataFrame, SparkSession

from tabcycle.operators.cleaning import (
    coerce_numeric,
    drop_incomplete,
    nullify_sentinels,
)
from tabcycle.sources.tables import read_table

KEY = ["line_no"]
LABEL = "species"
MEASUREMENT_COLUMNS = (
    "bill_length_mm",
    "bill_depth_mm",
    "flipper_length_mm",
    "body_mass_g",
)
NUMERIC_COLUMNS = (*MEASUREMENT_COLUMNS, "study_year")
CATEGORICAL_COLUMNS = ("island", "sex")
COLUMNS = (LABEL, "island", *MEASUREMENT_COLUMNS, "sex", "study_year")
MISSING_MARKERS = ("", "NA")


def read_penguins(spark: SparkSession, data_dir: str, heavy: bool = True) -> DataFrame:
    return read_table(spark, data_dir, "penguin_rows", heavy)


def parse_penguins(raw_df: DataFrame) -> DataFrame:
    """Cast numeric columns to double and replace missing or malformed values with null."""
    return coerce_numeric(nullify_sentinels(raw_df, MISSING_MARKERS), NUMERIC_COLUMNS)


def get_complete_penguins(raw_df: DataFrame) -> DataFrame:
    """Parse the raw rows and drop those with missing values."""
    return drop_incomplete(parse_penguins(raw_df.select(*KEY, *COLUMNS)))
