"""Serving metrics from an inference log and from process samples.

The log has inference_timestamp, status and response_time_ms. Samples have sampled_at and
sample_value. Time windows are in seconds, aligned to UTC, start-inclusive and end-exclusive.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabcycle.functions.arrays import constant
from tabcycle.functions.numbers import is_finite
from tabcycle.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    add_seconds,
    ceil_time,
    floor_time,
)
from tabcycle.operators.ordering import (
    balanced_range_id,
    preceding_agg,
    first_rows,
    with_running_aggregates,
    cumulative_agg,
)
from tabcycle.runtime import checkpoint

SUCCESS, FAILED = "success", "failed"
TIME = "inference_timestamp"
LATENCY = "response_time_ms"
# Upper bounds of the latency histogram, in milliseconds. An unbounded overflow bucket follows the last.
LATENCY_BOUNDS_MS = (
    5,
    10,
    25,
    50,
    75,
    100,
    250,
    500,
    750,
    1000,
    2500,
    5000,
    7500,
    10000,
)


def outcome_totals() -> list[Column]:
    """Return aggregate expressions for total, successful and failed request counts."""
    return [
        F.count("*").alias("n_requests"),
        F.count_if(F.col("status") == SUCCESS).alias("n_success"),
        F.count_if(F.col("status") == FAILED).alias("n_failed"),
    ]


def success_latency() -> Column:
    """Return the response time for successful requests and null otherwise."""
    return F.when(F.col("status") == SUCCESS, F.col(LATENCY))


def _sliding_counts(
    log: DataFrame, by: Sequence[str], width: int, slide: int
) -> DataFrame:
    """Return partial `count`s per window_start. Rows are pre-aggregated per slide, so only the counts are exploded."""
    if width % slide:
        raise ValueError("The window width must be a multiple of its slide.")
    panes = log.groupBy(*by, floor_time(F.col(TIME), slide).alias("pane")).count()
    window_starts = F.array(
        *[add_seconds(F.col("pane"), -offset) for offset in range(0, width, slide)]
    )
    return panes.select(*by, F.explode(window_starts).alias("window_start"), "count")


def request_rate(log: DataFrame, by: str, width: int, slide: int) -> DataFrame:
    """Compute requests per second and share of traffic per sliding window for each value of `by`."""
    n = F.col("n_requests")
    partial_counts = _sliding_counts(log, [by], width, slide)
    counts = partial_counts.groupBy("window_start", by).agg(
        F.sum("count").alias("n_requests")
    )
    share = n / F.sum(n).over(Window.partitionBy("window_start"))
    return counts.withColumns({"requests_per_second": n / width, f"{by}_share": share})


def traffic_panel(log: DataFrame, width: int = MINUTE) -> DataFrame:
    """Compute request counts, running totals, rate, error ratio and mean successful-request latency per window."""
    window_start = F.col("window_start")
    windows = log.groupBy(floor_time(F.col(TIME), width).alias("window_start")).agg(
        *outcome_totals(), F.avg(success_latency()).alias("mean_latency_ms")
    )
    totals = {
        f"total_{name}": cumulative_agg(F.sum, F.col(f"n_{name}"))
        for name in ("requests", "success", "failed")
    }
    return with_running_aggregates(
        checkpoint(windows),
        ["window_start"],
        ranges=floor_time(window_start, DAY),
        **totals,
    ).select(
        window_start,
        "n_requests",
        "n_success",
        "n_failed",
        *totals,
        (F.col("n_requests") / width).alias("requests_per_second"),
        (F.col("n_failed") / F.col("n_requests")).alias("error_ratio"),
        "mean_latency_ms",
    )


def _latency_histograms(
    log: DataFrame, by: Sequence[str], width: int, slide: int, bounds: Sequence[float]
) -> DataFrame:
    """Return `at_most` per window: the cumulative count of successful requests at each bound, then their total."""
    branches = " ".join(
        f"WHEN {LATENCY} <= {bound} THEN {bucket}"
        for bucket, bound in enumerate(bounds)
    )
    successes = log.filter(F.col("status") == SUCCESS)
    bucketed = successes.withColumn(
        "bucket", F.expr(f"CASE {branches} ELSE {len(bounds)} END")
    )
    cumulative_counts = [
        F.expr(f"sum(if(bucket <= {bucket}, count, 0))")
        for bucket in range(len(bounds) + 1)
    ]
    counts = _sliding_counts(bucketed, [*by, "bucket"], width, slide)
    return counts.groupBy(*by, "window_start").agg(
        F.array(*cumulative_counts).alias("at_most")
    )


def latency_buckets(
    log: DataFrame,
    by: Sequence[str],
    width: int,
    bounds: Sequence[float] = LATENCY_BOUNDS_MS,
) -> DataFrame:
    """Build a cumulative latency histogram of successful requests per window. The last bucket is unbounded."""
    histograms = _latency_histograms(log, by, width, width, bounds)
    return histograms.select(*by, "window_start", F.posexplode("at_most")).select(
        *by,
        "window_start",
        (F.col("pos") + 1).alias("bucket_no"),
        F.get(constant(bounds, "array<double>"), "pos").alias("upper_ms"),
        F.col("col").alias("n_at_most"),
    )


def latency_quantiles(
    log: DataFrame,
    quantiles: Mapping[str, Fraction],
    width: int,
    slide: int,
    bounds: Sequence[float] = LATENCY_BOUNDS_MS,
) -> DataFrame:
    """Estimate latency quantiles of successful requests by interpolating within histogram buckets.

    A quantile that falls in the overflow bucket is reported as the last finite bound.
    """
    cumulative_counts = F.col("at_most")
    n = F.col("at_most")[len(bounds)]
    edges = constant([0, *bounds], "array<double>")

    def interpolate(q: Fraction) -> Column:
        # Scale counts by the denominator so bucket selection uses exact integer arithmetic.
        scaled_rank = n * q.numerator
        bucket = F.size(
            F.filter(
                cumulative_counts, lambda count: count * q.denominator < scaled_rank
            )
        )
        n_below = F.zeroifnull(F.get(cumulative_counts, bucket - 1))
        fraction = (scaled_rank - n_below * q.denominator) / (
            (cumulative_counts[bucket] - n_below) * q.denominator
        )
        interpolated = edges[bucket] + (edges[bucket + 1] - edges[bucket]) * fraction
        return F.when(bucket < len(bounds), interpolated).otherwise(float(bounds[-1]))

    return _latency_histograms(log, [], width, slide, bounds).select(
        "window_start",
        n.alias("n_requests"),
        *[interpolate(q).alias(name) for name, q in quantiles.items()],
    )


def request_summary(log: DataFrame) -> DataFrame:
    """Roll up request counts and min, mean and max latency per model version, per model and overall."""
    group_cols = ["model_name", "model_version"]
    per_version = log.groupBy(*group_cols).agg(
        *outcome_totals(),
        F.min(LATENCY).alias("min_ms"),
        F.sum(LATENCY).alias("sum_ms"),
        F.max(LATENCY).alias("max_ms"),
    )
    measures = {
        **{name: F.sum(name) for name in ("n_requests", "n_success", "n_failed")},
        "min_ms": F.min("min_ms"),
        "mean_ms": F.sum("sum_ms") / F.sum("n_requests"),
        "max_ms": F.max("max_ms"),
    }
    level = (
        F.when(F.grouping_id() == 0, "version")
        .when(F.grouping_id() == 1, "model")
        .otherwise("all")
    )
    return (
        per_version.rollup(*group_cols)
        .agg(
            level.alias("summary_level"),
            *[value.alias(name) for name, value in measures.items()],
        )
        .filter("n_requests > 0")
        .select("summary_level", *group_cols, *measures)
        .fillna("", group_cols)
    )


def first_errors(
    log: DataFrame, limit: int = 5, excerpt_length: int = 200
) -> DataFrame:
    """Return the earliest `limit` failures per model, with the number of failures omitted."""
    failures = log.filter(F.col("status") == FAILED).select(
        "model_name",
        "inference_id",
        TIME,
        F.substring("error_message", 1, excerpt_length).alias("error_excerpt"),
    )
    omitted_counts = failures.groupBy("model_name").agg(
        F.greatest(F.count("*") - limit, F.lit(0)).alias("n_more")
    )
    earliest_failures = first_rows(
        failures, [TIME, "inference_id"], limit, ["model_name"], "error_no"
    )
    return earliest_failures.select(
        "model_name", "error_no", "inference_id", TIME, "error_excerpt"
    ).join(omitted_counts, "model_name")


def count_recent_predictions(
    log: DataFrame, lookback: int = HOUR, as_of: Column | None = None
) -> DataFrame:
    """Count successes per model and prediction in the `lookback` seconds up to `as_of` (default: end of the log)."""
    if as_of is None:
        # Use a literal cutoff so predicate pushdown can skip older files.
        as_of = F.timestamp_micros(
            F.lit(log.agg(F.unix_micros(F.max(TIME))).first()[0]).cast("long")
        )
    recent = log.filter(
        (F.col(TIME) > add_seconds(as_of, -lookback)) & (F.col(TIME) <= as_of)
    )
    successes = recent.filter(F.col("status") == SUCCESS)
    return successes.groupBy("model_name", "prediction").agg(
        F.count("*").alias("n_requests")
    )


def _filter_finite_samples(samples: DataFrame, series_keys: Sequence[str]) -> DataFrame:
    return samples.filter(is_finite(F.col("sample_value"))).select(
        *series_keys, "sampled_at", "sample_value"
    )


def counter_rate(
    samples: DataFrame, series_keys: Sequence[str], width: int = MINUTE
) -> DataFrame:
    """Compute a counter's total increase and per-second rate per window.

    Each increase is attributed to the window of the later sample. A decrease is treated as a counter reset to zero.
    """
    sampled_at = F.col("sampled_at")
    value = F.col("sample_value")
    finite_samples = _filter_finite_samples(samples, series_keys)
    deduplicated = finite_samples.groupBy(*series_keys, sampled_at).agg(
        F.max(value).alias("sample_value")
    )
    ranges = balanced_range_id(finite_samples, [*series_keys, "sampled_at"])
    with_previous = with_running_aggregates(
        deduplicated,
        ["sampled_at"],
        series_keys,
        ranges,
        previous=preceding_agg(F.max, F.struct(sampled_at, value)),
    )
    previous = F.col("previous.sample_value")
    increase = F.sum(F.when(value < previous, value).otherwise(value - previous))
    return (
        with_previous.filter(previous.isNotNull())
        .groupBy(*series_keys, floor_time(sampled_at, width).alias("window_start"))
        .agg(
            increase.alias("increase"),
            (increase / width).alias("per_second"),
            F.count_if(value < previous).alias("n_restarts"),
        )
    )


def gauge_last(
    samples: DataFrame,
    series_keys: Sequence[str],
    step: int = MINUTE,
    lookback: int = 5 * MINUTE,
) -> DataFrame:
    """Return the latest gauge sample at each step, forward-filled while its age is less than `lookback`."""
    latest_aggs = [
        F.max("sampled_at").alias("sampled_at"),
        F.max_by("sample_value", "sampled_at").alias("sample_value"),
    ]
    first_step = ceil_time(F.col("sampled_at"), step).alias("first_step")
    steps = F.array(
        *[
            add_seconds(F.col("first_step"), offset)
            for offset in range(0, lookback, step)
        ]
    )
    return (
        _filter_finite_samples(samples, series_keys)
        .groupBy(*series_keys, first_step)
        .agg(*latest_aggs)
        .withColumn("step_time", F.explode(steps))
        .filter(F.col("step_time") < add_seconds(F.col("sampled_at"), lookback))
        .groupBy(*series_keys, "step_time")
        .agg(*latest_aggs)
    )
