"""Imputation and scaling. Fitted statistics are per-column scalars, so they are applied as literals."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabcycle.operators.profiling import (
    describe_numeric,
    most_frequent,
    aggregate_per_column,
)
from tabcycle.runtime import broadcast_if_small


def fit_means(train: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Return the mean of each column, omitting all-null columns."""
    return (
        dict(aggregate_per_column(train, columns, mean="avg({})").dropna().collect())
        if columns
        else {}
    )


def fit_medians(train: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Return each column's exact median, omitting all-null columns. Even counts average the two middle values."""
    if not columns:
        return {}
    medians = describe_numeric(train, columns, quantiles={"median": 0.5}).select(
        "column_name", "median"
    )
    return dict(medians.dropna().collect())


def fit_modes(train: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Return the most frequent value of each string column, omitting all-null columns."""
    return dict(most_frequent(train, columns).collect()) if columns else {}


def impute(df: DataFrame, fill_values: Mapping[str, float | str]) -> DataFrame:
    """Fill nulls with fitted values. Integer columns widen to double, so a median such as 2.5 is not truncated."""
    return df.withColumns(
        {name: F.coalesce(name, F.lit(value)) for name, value in fill_values.items()}
    )


def fit_scales(
    train: DataFrame, columns: Sequence[str]
) -> dict[str, tuple[float, float]]:
    """Return each column's mean and population standard deviation (exactly 0 if constant), omitting all-null columns."""
    stats = aggregate_per_column(
        train,
        columns,
        mean="if(min({}) = max({}), double(min({})), avg({}))",
        deviation="if(min({}) = max({}), 0D, stddev_pop({}))",
    )
    return {
        row.column_name: (row.mean, row.deviation)
        for row in stats.collect()
        if row.mean is not None
    }


def standard_scale(df: DataFrame, scales: Mapping[str, Sequence[float]]) -> DataFrame:
    """Standardize columns using their fitted mean and standard deviation, dividing by 1 if the latter is 0."""
    return df.withColumns(
        {
            name: (F.col(name) - mean) / (stddev or 1.0)
            for name, (mean, stddev) in scales.items()
        }
    )


def zscore_per_batch(
    df: DataFrame, columns: Sequence[str], batch_col: str
) -> DataFrame:
    """Standardize columns using the per-batch mean and sample standard deviation.

    A column that is constant within a batch, as in a single-row batch, is left unchanged.
    """
    template = "if(min({0}) < max({0}), named_struct('mean', avg({0}), 'spread', stddev_samp({0})), NULL)"
    stats = df.groupBy(batch_col).agg(
        *[F.expr(template.format(f"`{name}`")).alias(f"_{name}") for name in columns]
    )
    scaled = {
        name: F.expr(
            f"coalesce(try_divide(`{name}` - `_{name}`.mean, `_{name}`.spread), `{name}`)"
        )
        for name in columns
    }
    return (
        df.join(broadcast_if_small(stats), batch_col, "left")
        .withColumns(scaled)
        .select(*df.columns)
    )
