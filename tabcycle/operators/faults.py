"""Fault injection for building datasets that should fail validation."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabcycle.functions.arrays import constant
from tabcycle.operators.ordering import cut


def mark_leading_rows(
    df: DataFrame,
    order_by: Sequence[str],
    group_col: str,
    counts: Mapping[str, int],
    output_col: str,
) -> DataFrame:
    """Flag the first `counts[group]` rows of each group. Groups missing from `counts` have no rows flagged."""
    n_flagged = F.zeroifnull(
        constant(dict(counts), "map<string,bigint>")[F.col(group_col)]
    )
    return cut(
        df, order_by, lambda _: [n_flagged], [True, False], output_col, by=[group_col]
    )


def inject_missing(df: DataFrame, column: str, flag_col: str) -> DataFrame:
    """Set a column to null in the flagged rows."""
    return df.withColumn(column, F.when(~F.col(flag_col), F.col(column)))


def inject_anomalies(
    df: DataFrame, column: str, value, flag_col: str, unseen_rows: DataFrame
) -> DataFrame:
    """Set a column to an invalid value in the flagged rows, and append rows from a held-out category."""
    return df.withColumn(
        column, F.when(F.col(flag_col), value).otherwise(F.col(column))
    ).unionByName(unseen_rows)
