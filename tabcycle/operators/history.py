"""Drift statistics for each batch against the cumulative history of earlier batches.

Each batch is compared only on the values it contains, so the cost scales with the number of histogram rows rather
than batches times values. The contribution of the remaining history values to chi-square and Jensen-Shannon is
derived from their combined share. For Kolmogorov-Smirnov and Wasserstein, numeric values are range-partitioned, and
each range replays the batches in order using its own counts and the totals of the lower ranges.
"""

import math

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabcycle.operators import replay
from tabcycle.operators.drift import (
    MIN_STDDEV,
    VALUE_KEY,
    jensen_shannon_term,
    drop_missing_values,
    root,
    z_score,
)
from tabcycle.operators.ordering import (
    balanced_range_id,
    with_running_aggregates,
    cumulative_agg,
)
from tabcycle.runtime import broadcast_if_small, checkpoint

# Pickle the module by value so executors need NumPy and Arrow but not this package.
cloudpickle.register_pickle_by_value(replay)

# Each range gets one totals row per batch, so it should contain many more values than there are batches.
VALUES_PER_BATCH_AND_RANGE = 64
_FIELD_BATCH_KEY = ["field_name", "batch_no"]


def number_batches(batches: DataFrame, **totals) -> DataFrame:
    """Add a 1-based `batch_no` and any extra running totals to a DataFrame with one row per batch_id."""
    return broadcast_if_small(
        with_running_aggregates(
            checkpoint(batches),
            ["batch_id"],
            batch_no=cumulative_agg(F.sum, F.lit(1)),
            **totals
        )
    )


def _sum_over_prior_batches(
    value: Column, by: list[str], order_by: str = "batch_no"
) -> Column:
    """Sum `value` over earlier batches. Each window partition has at most one row per batch."""
    prior_window = (
        Window.partitionBy(*by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.zeroifnull(F.sum(value).over(prior_window))


def _build_count_deltas(
    histograms: DataFrame, batches: DataFrame, history: DataFrame | None
) -> DataFrame:
    """Return value counts by `batch_no`. Stored history is batch 0, which seeds the baseline and is not tested."""
    deltas = (
        drop_missing_values(histograms)
        .join(batches, "batch_id")
        .select(*VALUE_KEY, "batch_no", "n_current", "n_kept")
    )
    if history is not None:
        initial_counts = (
            drop_missing_values(history)
            .groupBy(*VALUE_KEY)
            .agg(F.sum("n_kept").alias("n_kept"))
        )
        deltas = deltas.unionByName(
            initial_counts.withColumns({"batch_no": F.lit(0), "n_current": F.lit(0)})
        )
    return checkpoint(
        deltas.withColumn(
            "n_baseline", _sum_over_prior_batches(F.col("n_kept"), VALUE_KEY)
        )
    )


def _compute_sample_sizes(deltas: DataFrame) -> DataFrame:
    """Return the batch size `n` and the history's size `m`, distinct count and stddev `spread` per field and batch."""
    n_kept = F.col("n_kept")
    offset = F.col("number") - F.col("origin")
    # Shift by a value present in every history to keep the squares small. There is one origin per field.
    first_value = F.min(
        F.when(n_kept > 0, F.struct("batch_no", F.abs("number"), "number"))
    )["number"]
    origins = F.broadcast(deltas.groupBy("field_name").agg(first_value.alias("origin")))
    sums = {
        "m": n_kept,
        "n_known": ((n_kept > 0) & (F.col("n_baseline") == 0)).cast("long"),
        "moment": n_kept * offset,
        "squares": n_kept * offset * offset,
    }
    mean = F.try_divide("moment", "m")
    mean_square = F.try_divide("squares", "m")
    return (
        deltas.join(origins, "field_name")
        .groupBy(*_FIELD_BATCH_KEY)
        .agg(
            F.sum("n_current").alias("n"),
            *[F.sum(value).alias(name) for name, value in sums.items()]
        )
        .withColumns(
            {
                name: _sum_over_prior_batches(F.col(name), ["field_name"])
                for name in sums
            }
        )
        .select(
            *_FIELD_BATCH_KEY,
            "m",
            "n",
            "n_known",
            root(mean_square - mean * mean).alias("spread")
        )
    )


def _build_range_inputs(
    deltas: DataFrame, sizes: DataFrame, n_batches: int
) -> DataFrame:
    """Return numeric value counts with their range ID `part`, plus one totals row per range and batch."""
    numeric_counts = deltas.dropna(subset="number").select(
        *_FIELD_BATCH_KEY, "number", "n_current", "n_kept"
    )
    range_id = balanced_range_id(
        numeric_counts,
        ["field_name", "number"],
        min_rows=VALUES_PER_BATCH_AND_RANGE * n_batches,
    )
    numeric_counts = numeric_counts.withColumn("part", range_id)
    next_start = F.lead("start").over(Window.partitionBy("field_name").orderBy("part"))
    range_bounds = (
        numeric_counts.groupBy("field_name", "part")
        .agg(F.min("number").alias("start"))
        .withColumn("end", next_start)
    )

    # Safe to broadcast: the table is about as small as the list of boundaries already embedded in the plan.
    batch_ranges = sizes.select(*_FIELD_BATCH_KEY, "m", "n").join(
        F.broadcast(range_bounds.drop("start")), "field_name"
    )
    range_counts = numeric_counts.groupBy(*_FIELD_BATCH_KEY, "part").agg(
        *[F.sum(name).alias(name) for name in ("n_current", "n_kept")]
    )
    lower_ranges_window = (
        Window.partitionBy(*_FIELD_BATCH_KEY)
        .orderBy("part")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    totals = (
        batch_ranges.unionByName(range_counts, allowMissingColumns=True)
        .withColumns(
            {
                name: F.zeroifnull(F.sum(name).over(lower_ranges_window))
                for name in ("n_current", "n_kept")
            }
        )
        .dropna(subset="m")
    )
    return numeric_counts.unionByName(totals, allowMissingColumns=True)


def _distribution_gaps(inputs: DataFrame) -> DataFrame:
    """Compute the maximum distance `ks` and the `area` between the CDFs of each batch and its history."""

    def compare_cdfs(table: pa.Table) -> pa.Table:
        return replay.replay_range(table)

    schema = "field_name string, batch_no long, ks double, area double"
    range_distances = inputs.groupBy("field_name", "part").applyInArrow(
        compare_cdfs, schema
    )
    return range_distances.groupBy(*_FIELD_BATCH_KEY).agg(
        F.max("ks").alias("ks"), F.sum("area").alias("area")
    )


def history_statistics(
    histograms: DataFrame,
    batches: DataFrame | None = None,
    history: DataFrame | None = None,
) -> DataFrame:
    """Compute the `field_statistics` columns per batch_id and field with values in both the batch and its history.

    `histograms` has batch_id, n_current and `n_kept`, the number of rows added to the history. `history` is an optional
    histogram of `n_kept` from before the first batch. `batches` is the output of `number_batches`. `z` covers only values
    present in the batch, which is sufficient for a binary test. Spark computes only the columns the caller selects.
    """
    if batches is None:
        batches = number_batches(histograms.select("batch_id").distinct())
    deltas = _build_count_deltas(histograms, batches, history)
    sizes = broadcast_if_small(_compute_sample_sizes(deltas))

    a, b, m, n = map(F.col, ("n_baseline", "n_current", "m", "n"))
    expected = a / m * n
    history_only_share = (m - F.sum(a)) / m
    partial_chi_square = F.sum(F.try_divide((b - expected) ** 2, expected))
    frequency_stats = (
        deltas.join(sizes.filter((m > 0) & (n > 0)), _FIELD_BATCH_KEY)
        .groupBy(*sizes.columns)
        .agg(
            (F.col("n_known") + F.count_if(a == 0)).alias("n_distinct"),
            (F.count("number") > 0).alias("is_numeric"),
            F.when(F.min(a) > 0, partial_chi_square + history_only_share * n).alias(
                "chi_square"
            ),
            F.max(F.abs(z_score(a, m, b, n))).alias("z"),
            root(
                F.sum(jensen_shannon_term(a / m, b / n))
                + history_only_share * math.log(2) / 2
            ).alias("jensen_shannon"),
        )
    )
    return (
        frequency_stats.join(
            _distribution_gaps(_build_range_inputs(deltas, sizes, batches.count())),
            _FIELD_BATCH_KEY,
            "left",
        )
        .join(batches.select("batch_id", "batch_no"), "batch_no")
        .withColumn(
            "wasserstein", F.col("area") / F.greatest("spread", F.lit(MIN_STDDEV))
        )
        .withColumnsRenamed({"m": "n_baseline", "n": "n_current"})
        .drop("batch_no", "n_known")
    )


def pair_category_with_history(histograms: DataFrame, category: str) -> DataFrame:
    """Return one-vs-rest current and baseline counts per batch and field. The "rest" row has a null category."""
    histograms = drop_missing_values(histograms)
    matches_side = F.col("category").eqNullSafe(category) == F.col("side")
    counts = [
        F.sum(F.when(matches_side, F.col(name)).otherwise(0)).alias(name)
        for name in ("n_current", "n_kept")
    ]
    return (
        histograms.withColumn("side", F.explode(F.lit([True, False])))
        .groupBy("batch_id", "field_name", "side")
        .agg(*counts)
        .withColumn(
            "n_baseline",
            _sum_over_prior_batches(
                F.col("n_kept"), ["field_name", "side"], "batch_id"
            ),
        )
        .withColumn("category", F.when(F.col("side"), category))
    )
