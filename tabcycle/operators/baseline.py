"""Wasserstein distance between many groups and one fixed baseline, without replicating the baseline per group.

The sorted baseline spans ranks 0 to m. With a group's ranks scaled to the same range, each distinct
value x covers a rank interval, and the distance is the total cost of transporting every interval
to its x. That cost is derived from the baseline's cumulative sum (`mass`) at three ranks: the two
endpoints of the interval and the point where the baseline crosses x.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabcycle.operators.drift import (
    DEFAULT_RULES,
    MIN_STDDEV,
    DriftRules,
    drop_missing_values,
    count_field_values,
)
from tabcycle.operators.ordering import (
    balanced_range_id,
    group_agg,
    with_running_aggregates,
    cumulative_agg,
)
from tabcycle.runtime import checkpoint


def _count_numeric_values(
    df: DataFrame, numeric: Sequence[str], by: Sequence[str]
) -> DataFrame:
    return checkpoint(
        drop_missing_values(
            count_field_values(df, numeric, [], by, weight=F.lit(True))
        ).drop("category")
    )


def _build_cdf_steps(baseline: DataFrame) -> DataFrame:
    """Return each distinct baseline value with its starting rank and the cumulative sum of all smaller values."""
    weight = F.col("weight")
    weighted_value = F.col("weight") * F.col("number")
    totals = with_running_aggregates(
        baseline,
        ["number"],
        ["field_name"],
        rank=cumulative_agg(F.sum, weight),
        mass=cumulative_agg(F.sum, weighted_value),
    )
    step_starts = {
        "rank": (F.col("rank") - weight).cast("double"),
        "mass": F.col("mass") - weighted_value,
    }
    return checkpoint(totals.withColumns(step_starts))


def _asof_join_steps(
    probes: DataFrame, steps: DataFrame, asof_col: str, output_col: str
) -> DataFrame:
    """As-of join each probe row to the last step at or before its `asof_col` value, using a single sort."""
    step_rows = steps.select(
        "field_name",
        asof_col,
        F.struct("rank", "number", "weight", "mass").alias("_step"),
    )
    combined = step_rows.unionByName(
        checkpoint(probes), allowMissingColumns=True
    ).withColumn("_is_probe", F.isnull("_step"))
    last_step_agg = {output_col: cumulative_agg(F.max, F.col("_step"))}
    joined = with_running_aggregates(
        combined,
        [asof_col, "_is_probe"],
        ["field_name"],
        balanced_range_id(combined, [asof_col]),
        **last_step_agg,
    )
    return joined.filter("_is_probe").drop("_step", "_is_probe")


def _excess_mass(step_col: str, rank: Column) -> Column:
    """Return the baseline's cumulative sum up to a rank within the given step, minus `rank` * x."""
    mass = F.col(f"{step_col}.mass") + (rank - F.col(f"{step_col}.rank")) * F.col(
        f"{step_col}.number"
    )
    return F.zeroifnull(mass - rank * F.col("number"))


def wasserstein_to_baseline(
    baseline: DataFrame,
    current: DataFrame,
    numeric: Sequence[str],
    by: Sequence[str],
    rules: DriftRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute the exact Wasserstein distance per group and field, normalized by the baseline standard deviation."""
    x, weight, m, n, rank = map(
        F.col, ("number", "weight", "n_baseline", "n_current", "rank")
    )
    baseline_counts, current_counts = _count_numeric_values(
        baseline, numeric, []
    ), _count_numeric_values(current, numeric, by)
    # Both broadcast tables have one row per field, so their size is bounded. Centring keeps cumulative sums small.
    mean = (F.sum(weight * x) / F.sum(weight)).alias("mean")
    baseline_stats = F.broadcast(
        checkpoint(
            baseline_counts.groupBy("field_name").agg(
                F.sum(weight).alias("n_baseline"), mean
            )
        )
    )
    baseline_counts, current_counts = (
        df.join(baseline_stats, "field_name").withColumn("number", x - F.col("mean"))
        for df in (baseline_counts, current_counts)
    )
    stddevs = F.broadcast(
        baseline_counts.groupBy("field_name").agg(
            F.sqrt(F.sum(weight / m * x * x)).alias("spread")
        )
    )

    group_cols = [*by, "field_name"]
    intervals = with_running_aggregates(
        current_counts,
        ["number"],
        group_cols,
        through=cumulative_agg(F.sum, weight),
        n_current=group_agg(F.sum, weight),
    )
    start = (F.col("through") - weight) / n * m
    end = F.col("through") / n * m
    steps = _build_cdf_steps(baseline_counts)
    endpoints = _asof_join_steps(intervals, steps, "number", "passing").withColumn(
        "rank", F.explode(F.array(start, end))
    )

    # Excess mass decreases until the baseline crosses x, then increases; an interval's cost is its total variation.
    crossing_rank = F.zeroifnull(F.col("passing.rank") + F.col("passing.weight"))
    signed_cost = (
        F.signum(rank - crossing_rank)
        * (_excess_mass("reached", rank) - _excess_mass("passing", crossing_rank))
        / m
    )
    distance = F.greatest("area", F.lit(0.0)) / F.greatest("spread", F.lit(MIN_STDDEV))
    return (
        _asof_join_steps(endpoints, steps, "rank", "reached")
        .groupBy(*group_cols, m, n)
        .agg(
            F.sum(F.when(rank == end, signed_cost).otherwise(-signed_cost)).alias(
                "area"
            )
        )
        .join(stddevs, "field_name")
        .select(
            *group_cols,
            m,
            n,
            distance.alias("distance"),
            (distance >= rules.distance).alias("drifted"),
        )
    )
