"""Validation, train/test splitting and feature encoding for the penguin dataset."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabcycle.operators.cleaning import (
    coerce_numeric,
    drop_incomplete,
    is_complete,
    nullify_sentinels,
)
from tabcycle.operators.features import fit_scales, standard_scale
from tabcycle.operators.splitting import SPLIT_COL, TEST_SHARE, Strata, split_stratified
from tabcycle.operators.validation import (
    MIN_CLASSES,
    MIN_ROWS_TO_SPLIT,
    MIN_ROWS_TO_TRAIN,
    check_at_least,
    at_most,
    run_checks,
)
from tabcycle.operators.vocabulary import one_hot
from tabcycle.plans.penguins.schema import (
    CATEGORICAL_COLUMNS,
    COLUMNS,
    KEY,
    LABEL,
    MISSING_MARKERS,
    NUMERIC_COLUMNS,
    read_penguins,
    parse_penguins,
)
from tabcycle.runtime import checkpoint


def penguin_training_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the training data: row counts after each cleaning stage, missing labels and number of classes."""
    cleaned_df = nullify_sentinels(
        read_penguins(spark, data_dir), MISSING_MARKERS
    ).withColumn("filled", is_complete(COLUMNS))
    typed_df = coerce_numeric(cleaned_df, NUMERIC_COLUMNS).withColumn(
        "complete", is_complete(COLUMNS)
    )
    checks = {
        "rows_loaded": check_at_least(F.count("*"), 1),
        "blank_labels": at_most(F.count_if(F.isnull(LABEL)), 0),
        "rows_without_blanks": check_at_least(F.count_if("filled"), 1),
        "rows_to_split": check_at_least(F.count_if("complete"), MIN_ROWS_TO_SPLIT),
        "rows_to_train": check_at_least(F.count_if("complete"), MIN_ROWS_TO_TRAIN),
        "classes": check_at_least(
            F.count_distinct(F.when(F.col("complete"), F.col(LABEL))), MIN_CLASSES
        ),
    }
    return run_checks(typed_df, checks)


def penguin_stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an exact 80/20 stratified split of the labelled rows, with total and test row counts per species."""
    labelled_df = read_penguins(spark, data_dir, heavy=False).filter(
        ~F.col(LABEL).isin(*MISSING_MARKERS)
    )
    strata = Strata(labelled_df, LABEL)
    (test_quotas,) = strata.quotas([ceil(TEST_SHARE * strata.total)])
    count_columns = strata.lookup(strata.sizes).alias("class_rows"), strata.lookup(
        test_quotas
    ).alias("class_test_rows")
    return split_stratified(labelled_df, KEY, strata).select(
        *KEY, LABEL, *count_columns, SPLIT_COL
    )


def penguin_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize and one-hot encode all rows with complete features, fitting on the labelled rows only."""
    complete_df = drop_incomplete(
        parse_penguins(read_penguins(spark, data_dir)),
        [*NUMERIC_COLUMNS, *CATEGORICAL_COLUMNS],
    )
    penguins_df = checkpoint(complete_df.withColumn("is_training", F.isnotnull(LABEL)))
    train_df = penguins_df.filter("is_training")
    one_hot_columns = {name: f"{name}_flags" for name in CATEGORICAL_COLUMNS}
    scales = fit_scales(train_df, NUMERIC_COLUMNS)
    features_df = one_hot(
        train_df, standard_scale(penguins_df, scales), one_hot_columns
    ).select(*KEY, "is_training", *NUMERIC_COLUMNS, *one_hot_columns.values())
    return features_df.filter(F.lit(bool(scales)))
