"""Non-blocking data quality checks. Each reports rows of (check_name, observed, threshold, passed)."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabcycle.errors import DataQualityError

MIN_ROWS_TO_SPLIT = 11
MIN_ROWS_TO_TRAIN = 100
MIN_CLASSES = 2


def _build_check_result(observed: Column, threshold: float, passed: Column) -> Column:
    return F.struct(
        observed.alias("observed"),
        F.lit(threshold).alias("threshold"),
        passed.alias("passed"),
    )


def check_at_least(observed: Column, threshold: float) -> Column:
    """Build a check that passes when `observed` >= `threshold`."""
    return _build_check_result(observed, threshold, observed >= threshold)


def at_most(observed: Column, threshold: float) -> Column:
    """Build a check that passes when `observed` <= `threshold`."""
    return _build_check_result(observed, threshold, observed <= threshold)


def run_checks(
    df: DataFrame, checks: Mapping[str, Column], by: Sequence[str] = ()
) -> DataFrame:
    """Evaluate aggregate checks for each group in a single pass."""
    wide_df = df.groupBy(*by).agg(
        *[check.alias(name) for name, check in checks.items()]
    )
    results_df = wide_df.unpivot(list(by), None, "check_name", "result").select(
        *by, "check_name", "result.*"
    )
    return results_df.withColumn(
        "threshold", F.col("threshold").cast(results_df.schema["observed"].dataType)
    )


def check_null_ratio(
    df: DataFrame,
    columns: Sequence[str],
    max_ratio: float = 0.2,
    by: Sequence[str] = (),
) -> DataFrame:
    """Check that each column's null ratio is at most `max_ratio`."""
    return run_checks(
        df,
        {
            name: at_most(F.avg(F.isnull(name).cast("int")), max_ratio)
            for name in columns
        },
        by,
    )


def check_min_rows(
    df: DataFrame, expected_df: DataFrame, min_rows: int = 1
) -> DataFrame:
    """Check that each batch in `expected_df` has at least `min_rows` rows. Missing batches count as 0."""
    key_cols = expected_df.columns
    counts_df = expected_df.join(df.groupBy(*key_cols).count(), key_cols, "left")
    return run_checks(
        counts_df,
        {"rows": check_at_least(F.zeroifnull(F.max("count")), min_rows)},
        key_cols,
    )


def check_target(df: DataFrame, target_col: str) -> DataFrame:
    """Check that classifier training data is non-empty, with no null labels and at least two classes."""
    checks = {
        "rows": check_at_least(F.count("*"), 1),
        "null_labels": at_most(F.count_if(F.isnull(target_col)), 0),
        "classes": check_at_least(F.count_distinct(target_col), MIN_CLASSES),
    }
    return run_checks(df, checks)


def require_checks_pass(results_df: DataFrame) -> None:
    """Raise `DataQualityError` if any check failed, reporting one of the failures."""
    failure = results_df.filter("NOT passed").drop("passed").first()
    if failure:
        raise DataQualityError(f"A check failed: {failure.asDict()}")


def require_columns(df: DataFrame, columns: Sequence[str]) -> None:
    """Raise `DataQualityError` if any required column is missing."""
    missing_cols = [name for name in columns if name not in df.columns]
    if missing_cols:
        raise DataQualityError(
            f"Required columns are absent: {', '.join(missing_cols)}"
        )
