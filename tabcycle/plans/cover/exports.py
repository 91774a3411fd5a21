"""Convert the wide, one-hot encoded forest plot file into compact CSV datasets."""

import logging
from fractions import Fraction
from math import ceil, floor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabcycle.errors import DataQualityError
from tabcycle.functions.arrays import first_set_flag
from tabcycle.functions.numbers import adjust_numeric
from tabcycle.operators.cleaning import decode_one_hot, hold_out_category
from tabcycle.operators.faults import (
    inject_anomalies,
    inject_missing,
    mark_leading_rows,
)
from tabcycle.operators.splitting import SEED, SPLIT_COL, Strata, sample_stratified_n
from tabcycle.plans.cover.schema import (
    AREA_FLAGS,
    FIELDS,
    LABEL,
    SOIL_FLAGS,
    WIDE_COLUMNS,
)
from tabcycle.runtime import map_concurrently, stage
from tabcycle.sources.csv import LINE_NO, CsvSource, write_csv

# Dataset sizes, as fractions of the 581,009 rows in the full file after excluding the held-out soil type.
TRAINING_SHARE = Fraction(431_009, 581_009)
EVALUATION_SHARE = Fraction(75_000, 581_009)
SMALL_SHARE = Fraction(100_000, 581_009)
NULL_INJECTION_SHARE = Fraction(9_000, 581_009)
# Injected data quality faults: a soil type unseen in training, a column with nulls, and an out-of-range slope.
HELD_OUT_SOIL = 15
NULL_INJECTION_COLUMN = "horizontal_distance_to_hydrology"
ANOMALY_ROWS = 5
ANOMALY_SLOPE = 110

log = logging.getLogger(__name__)


def read_decoded_plots(spark: SparkSession, source: CsvSource) -> DataFrame:
    """Read a wide CSV by column position, decode its one-hot columns to category codes, and add `soil_no`."""
    source_columns = [name for name in source.header(spark) if name != LINE_NO]
    if len(source_columns) != len(WIDE_COLUMNS):
        raise DataQualityError(
            f"Expected {len(WIDE_COLUMNS)} columns but found {len(source_columns)}."
        )
    wide_df = (
        source.scan(spark, dict.fromkeys(source_columns, "int"))
        .select(LINE_NO, *source_columns)
        .toDF(LINE_NO, *WIDE_COLUMNS)
    )
    with_soil_no_df = wide_df.withColumn(
        "soil_no", F.coalesce(first_set_flag(list(SOIL_FLAGS)), F.lit(1))
    )
    return decode_one_hot(
        decode_one_hot(with_soil_no_df, "wilderness_area", AREA_FLAGS),
        "soil_type",
        SOIL_FLAGS,
    )


def convert_wide_csv(spark: SparkSession, source: CsvSource, output: str) -> DataFrame:
    """Convert the 55-column file to 13-column CSV in a new directory and return the written rows."""
    plots_df = read_decoded_plots(spark, source).select(LINE_NO, *FIELDS)
    write_csv(plots_df, output)
    written_df = CsvSource(output).scan(spark, dict(plots_df.dtypes))
    log.info("Wrote %d plots to %s", written_df.count(), output)
    return written_df


def assign_datasets(plots_df: DataFrame) -> DataFrame:
    """Add dataset assignments and fault injection flags to each decoded plot.

    Labels are shifted to be zero-based. Sampling excludes unlabelled plots and the held-out soil type.
    """
    plots_df = stage(
        plots_df.withColumn(LABEL, adjust_numeric(F.col(LABEL), offset=-1))
    )
    remaining_df, held_out_df = hold_out_category(plots_df, "soil_no", HELD_OUT_SOIL)
    eligible_df, unlabelled_df = hold_out_category(remaining_df, LABEL, None)
    strata = Strata(eligible_df, LABEL)

    split_sizes = {
        "training": floor(TRAINING_SHARE * strata.total),
        "evaluation": floor(EVALUATION_SHARE * strata.total),
    }
    eligible_df = sample_stratified_n(
        eligible_df, [LINE_NO], strata, split_sizes, "serving"
    )
    small_sample_sizes = {True: floor(SMALL_SHARE * strata.total)}
    eligible_df = sample_stratified_n(
        eligible_df,
        [LINE_NO],
        strata,
        small_sample_sizes,
        False,
        "in_small",
        seed=SEED + 1,
    )
    fault_counts = {
        "training": ceil(NULL_INJECTION_SHARE * strata.total),
        "evaluation": ANOMALY_ROWS,
    }
    eligible_df = mark_leading_rows(
        eligible_df, [LINE_NO], SPLIT_COL, fault_counts, "faulty"
    )

    flag_columns = {
        "held_out": F.col("soil_no") == HELD_OUT_SOIL,
        "distance_blanked": F.col("faulty") & (F.col(SPLIT_COL) == "training"),
        "slope_spoiled": F.col("faulty") & (F.col(SPLIT_COL) == "evaluation"),
    }
    combined_df = eligible_df.unionByName(
        held_out_df.union(unlabelled_df), allowMissingColumns=True
    )
    return stage(combined_df.withColumns(flag_columns).drop("faulty").fillna(False))


def export_datasets(spark: SparkSession, source: CsvSource, output: str) -> DataFrame:
    """Write the stratified CSV datasets and fault-injected variants to `output`, and return each plot's assignments."""
    plots_df = assign_datasets(read_decoded_plots(spark, source))
    training_df = plots_df.filter(F.col(SPLIT_COL) == "training")
    evaluation_df = plots_df.filter(F.col(SPLIT_COL) == "evaluation")
    held_out_df = plots_df.filter("held_out")
    datasets = {
        "full": plots_df,
        "small": plots_df.filter("in_small"),
        "training": training_df,
        "evaluation": evaluation_df,
        "serving": plots_df.filter(F.col(SPLIT_COL) == "serving").drop(LABEL),
        "training_missing": inject_missing(
            training_df, NULL_INJECTION_COLUMN, "distance_blanked"
        ),
        "evaluation_anomalies": inject_anomalies(
            evaluation_df, "slope", ANOMALY_SLOPE, "slope_spoiled", held_out_df
        ),
    }

    def write_dataset(name: str) -> None:
        df = datasets[name]
        write_csv(
            df.select(LINE_NO, *[field for field in FIELDS if field in df.columns]),
            f"{output}/{name}",
        )

    map_concurrently(write_dataset, datasets)
    return plots_df.select(
        LINE_NO,
        "soil_no",
        LABEL,
        "held_out",
        SPLIT_COL,
        "in_small",
        "distance_blanked",
        "slope_spoiled",
    )
