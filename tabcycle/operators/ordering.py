"""Order-dependent operations that avoid sorting a whole table or group in one task.

A standard window sends each group to a single task. Here the sort key is range-partitioned first.
Each (group, range) partition is processed independently, and any state it needs from other
partitions comes from a summary with one row per partition.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tabcycle.functions.arrays import count_at_most
from tabcycle.runtime import checkpoint, fits_broadcast, get_shuffle_partitions

RANGES_PER_TASK = 4
SAMPLES_PER_RANGE = 20
# Every task gets several ranges, subject to these limits on rows per range.
MIN_RANGE_ROWS = 1_000
MAX_RANGE_ROWS = 5_000_000

_MICROSECOND_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over a window frame from the start of the group to `last_row`, relative to the current row.

    `combine` must give the same result when reapplied to partial aggregates, as sum, min and max do.
    """

    combine: Callable[[str], Column]
    value: Column
    last_row: int


def cumulative_agg(combine: Callable[[str], Column], value: Column) -> RunningAggregate:
    """Aggregate up to and including the current row."""
    return RunningAggregate(combine, value, Window.currentRow)


def preceding_agg(combine: Callable[[str], Column], value: Column) -> RunningAggregate:
    """Aggregate over all preceding rows. The result is null for the first row."""
    return RunningAggregate(combine, value, -1)


def group_agg(combine: Callable[[str], Column], value: Column) -> RunningAggregate:
    """Aggregate over the whole group."""
    return RunningAggregate(combine, value, Window.unboundedFollowing)


def get_range_count(spark: SparkSession) -> int:
    """Return the number of ranges needed to balance load across shuffle partitions."""
    return RANGES_PER_TASK * get_shuffle_partitions(spark)


def _sort_key(order_by: Sequence[str]) -> Column:
    return F.col(order_by[0]) if len(order_by) == 1 else F.struct(*order_by)


def balanced_range_id(
    df: DataFrame, order_by: Sequence[str], min_rows: int = 1
) -> Column:
    """Return a range ID expression that splits the sort key into ranges with roughly equal row counts.

    The boundaries come from a small sample and are embedded in the plan as a literal, so they are stable
    across task retries. They affect only how work is distributed, never the result.
    """
    keys = df.select(_sort_key(order_by).alias("key"))
    n_rows = keys.count()
    target_range_count = min(
        get_range_count(df.sparkSession), n_rows // max(min_rows, MIN_RANGE_ROWS)
    )
    n_ranges = max(target_range_count, ceil(n_rows / MAX_RANGE_ROWS))
    boundaries_json, n_boundaries = "[]", 0
    if n_ranges > 1:
        sample = keys.sample(min(1.0, n_ranges * SAMPLES_PER_RANGE / n_rows), seed=0)
        boundary_keys = F.filter(
            F.sort_array(F.collect_list("key")),
            lambda _, i: (i + 1) % SAMPLES_PER_RANGE == 0,
        )
        boundaries_json, n_boundaries = sample.agg(
            F.to_json(boundary_keys, _MICROSECOND_TIMESTAMP_OPTIONS),
            F.size(boundary_keys),
        ).first()
    boundaries = F.from_json(
        F.lit(boundaries_json), ArrayType(keys.schema["key"].dataType)
    )
    return count_at_most(boundaries, n_boundaries, _sort_key(order_by))


def _range_totals_window(by: Sequence[str]) -> WindowSpec:
    """Return an ordered window over a group's range summaries: one row per range, regardless of group size.

    Without grouping columns, the summaries intentionally go to a single partition. An always-true partition
    key suppresses Spark's warning about moving all data to a single partition.
    """
    return Window.partitionBy(*by or [F.col("count") > 0]).orderBy("_range")


def with_running_aggregates(
    df: DataFrame,
    order_by: Sequence[str],
    by: Sequence[str] = (),
    ranges: Column | None = None,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates ordered by `order_by`, which must be unique within each `by` group.

    `ranges` is any expression that is non-decreasing in a group's sort key, such as the day of a
    timestamp. By default it is derived by sampling, so a skewed group spans many ranges and a small
    one is not split. `df` is read more than once, so checkpoint it if it is expensive to compute.
    """
    if ranges is None:
        ranges = balanced_range_id(df, [*by, *order_by])
    ranged_df = df.withColumns(
        {"_range": ranges, **{name: agg.value for name, agg in aggregates.items()}}
    )
    partial_aggs = [agg.combine(name).alias(name) for name, agg in aggregates.items()]
    range_totals = ranged_df.groupBy(*by, "_range").agg(
        F.count("*").alias("count"), *partial_aggs
    )

    # Pass state from other ranges to each partition as one seed row that sorts before its data rows.
    totals_window = _range_totals_window(by)
    range_window = Window.partitionBy(*by, "_range").orderBy(
        F.desc("_inherited"), *order_by
    )
    seed_cols = {"_inherited": F.lit(True)}
    result_cols = {}
    for name, agg in aggregates.items():
        if agg.last_row == Window.unboundedFollowing:
            seed_cols[name] = agg.combine(name).over(
                totals_window.rowsBetween(Window.unboundedPreceding, agg.last_row)
            )
            result_cols[name] = F.first(name).over(
                range_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            )
        else:
            seed_cols[name] = agg.combine(name).over(
                totals_window.rowsBetween(Window.unboundedPreceding, -1)
            )
            result_cols[name] = agg.combine(name).over(
                range_window.rowsBetween(Window.unboundedPreceding, agg.last_row)
            )
    return (
        ranged_df.unionByName(
            range_totals.withColumns(seed_cols).drop("count"), allowMissingColumns=True
        )
        .withColumns(result_cols)
        .filter(F.isnull("_inherited"))
        .drop("_range", "_inherited")
    )


def with_row_number(
    df: DataFrame,
    order_by: Sequence[str],
    by: Sequence[str] = (),
    output_col: str = "ordinal",
    ranges: Column | None = None,
) -> DataFrame:
    """Add a 1-based row number within each group, ordered by `order_by`."""
    return with_running_aggregates(
        df, order_by, by, ranges, **{output_col: cumulative_agg(F.sum, F.lit(1))}
    )


def cut(
    df: DataFrame,
    order_by: Sequence[str],
    split_sizes: Callable[[Column], Sequence[Column]],
    labels: Sequence,
    output_col: str,
    by: Sequence[str] = (),
    ranges: Column | None = None,
) -> DataFrame:
    """Divide each ordered group into consecutive labelled splits of exact sizes.

    `split_sizes` maps a group's row count to the size of every split but the last, which takes the
    remainder; it may also use the `by` columns. Keys are ranked only in ranges that contain a split
    boundary. The rows themselves are labelled by comparison and are not sorted.
    """
    if ranges is None:
        ranges = balanced_range_id(df, [*by, *order_by])
    sort_key = _sort_key(order_by)
    ranged_df = df.withColumn("_range", ranges).withColumn(
        "_cell", F.struct(*by, "_range")
    )

    totals_window = _range_totals_window(by)
    cumulative_count = F.sum("count").over(
        totals_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    total_count = F.sum("count").over(
        totals_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    range_offsets = checkpoint(
        ranged_df.groupBy(*by, "_range")
        .count()
        .withColumns({"_through": cumulative_count, "_total": total_count})
        .select(
            F.struct(*by, "_range").alias("_cell"),
            (F.col("_through") - F.col("count")).alias("_before"),
            "_through",
            F.array(*accumulate(split_sizes(F.col("_total")))).alias("_ends"),
        )
    )
    join_hint = "broadcast" if fits_broadcast(range_offsets) else "merge"

    split_ends = [F.col("_ends")[i] for i in range(len(labels) - 1)]
    boundary_ranges = range_offsets.filter(
        F.exists(
            "_ends", lambda end: (F.col("_before") < end) & (end < F.col("_through"))
        )
    )
    boundary_keys = (
        ranged_df.select("_cell", sort_key.alias("_key"))
        .join(boundary_ranges.hint(join_hint), "_cell")
        .withColumn(
            "_rank",
            F.col("_before")
            + F.row_number().over(Window.partitionBy("_cell").orderBy("_key")),
        )
        .filter(F.array_contains("_ends", F.col("_rank")))
        .groupBy("_cell")
        .agg(
            F.array(
                *[
                    F.max(F.when(F.col("_rank") == end, F.col("_key")))
                    for end in split_ends
                ]
            ).alias("_last_keys")
        )
    )

    label = F.lit(labels[-1])
    for i, end in reversed(list(enumerate(split_ends))):
        label = F.when(
            (F.col("_through") <= end) | (sort_key <= F.col("_last_keys")[i]), labels[i]
        ).otherwise(label)
    return (
        ranged_df.join(range_offsets.hint(join_hint), "_cell")
        .join(checkpoint(boundary_keys).hint(join_hint), "_cell", "left")
        .select(*df.columns, label.alias(output_col))
    )


def first_rows(
    df: DataFrame,
    order_by: Sequence[str | Column],
    count: int,
    by: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Return the first `count` rows per group, numbered from 1. Tasks apply the group limit before the shuffle."""
    numbered = df.withColumn(
        output_col, F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    )
    return numbered.filter(F.col(output_col) <= count)
