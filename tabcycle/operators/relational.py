"""Joins and set operations between the layers of a dataset."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabcycle.runtime import broadcast_if_small


def union_batches(batches: Iterable[DataFrame], distinct: bool = False) -> DataFrame:
    """Union DataFrames by column name, optionally dropping duplicate rows."""
    union_df = reduce(lambda left, right: left.unionByName(right), batches)
    return union_df.distinct() if distinct else union_df


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row in `order_by` order. Null keys compare equal.

    Uses an aggregate rather than a window, so even a heavily skewed key is reduced to one
    row per task before the shuffle.
    """
    value_cols = [
        name for name in dict.fromkeys([*order_by, *df.columns]) if name not in key_cols
    ]
    if not value_cols:
        return df.distinct()
    if len(value_cols) == 1:
        return (
            df.groupBy(*key_cols)
            .agg(F.min(value_cols[0]).alias(value_cols[0]))
            .select(*df.columns)
        )
    # Spark uses a sort-based aggregate here, and a leading hash short-circuits nearly every key comparison.
    grouped = df.groupBy(F.xxhash64(*key_cols), *key_cols)
    first_rows_df = grouped.agg(
        F.min_by(F.struct(*value_cols), F.struct(*order_by)).alias("_first")
    )
    return first_rows_df.select(*key_cols, "_first.*").select(*df.columns)


def anti_join_rows(
    new_df: DataFrame, existing_df: DataFrame | None, join_key: str
) -> DataFrame:
    """Return the rows of `new_df` whose join key is not in `existing_df`."""
    return (
        new_df
        if existing_df is None
        else new_df.join(existing_df.select(join_key), join_key, "left_anti").select(
            *new_df.columns
        )
    )


def anti_join_batches(
    new_df: DataFrame, existing_df: DataFrame | None, batch_col: str
) -> DataFrame:
    """Apply `anti_join_rows` on a low-cardinality key. Small key sets are broadcast to avoid shuffling `new_df`."""
    return (
        new_df
        if existing_df is None
        else anti_join_rows(
            new_df,
            broadcast_if_small(existing_df.select(batch_col).distinct()),
            batch_col,
        )
    )


def semi_join_batches(df: DataFrame, other_df: DataFrame, batch_col: str) -> DataFrame:
    """Return the rows whose batch is also in `other_df`. Small key sets are broadcast to avoid shuffling `df`."""
    return df.join(
        broadcast_if_small(other_df.select(batch_col).distinct()),
        batch_col,
        "left_semi",
    ).select(*df.columns)


def _get_batch_raw_ids(raw_df: DataFrame, batch_id) -> DataFrame:
    return raw_df.filter(F.col("batch_id") == batch_id).select("raw_id")


def get_batch_rows(clean_df: DataFrame, raw_df: DataFrame, batch_id) -> DataFrame:
    """Return the clean rows that came from the given raw batch, matched on `raw_id`."""
    return clean_df.join(_get_batch_raw_ids(raw_df, batch_id), "raw_id", "left_semi")


def history_excluding_batch(
    clean_df: DataFrame, raw_df: DataFrame, batch_id
) -> DataFrame:
    """Return the clean rows from all other raw batches, excluding rows with a null `raw_id`."""
    return clean_df.filter(F.isnotnull("raw_id")).join(
        _get_batch_raw_ids(raw_df, batch_id), "raw_id", "left_anti"
    )


def decode_labels(code: Column, label_names: Mapping[int, str]) -> Column:
    """Map a class code to its label. Unknown integer codes are formatted as strings; fractional codes become null."""
    numeric_code = code.cast("double")
    label_exprs = [
        F.when(numeric_code == value, name) for value, name in label_names.items()
    ]
    return F.coalesce(
        *label_exprs,
        F.when(numeric_code % 1 == 0, F.format_string("%.0f", numeric_code))
    )
