"""Drift tests between a baseline and current data.

Rows are first aggregated into *value counts*: one count per field and distinct value, where the value
is either a `number` or a `category`. Counts are additive across batches, so historical rows never
need to be rescanned. *Paired* counts have both `n_baseline` and `n_current` for every value.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabcycle.functions.numbers import ratio_or_zero
from tabcycle.functions.tails import (
    chi_square_tail,
    kolmogorov_tail,
    normal_two_sided_tail,
)
from tabcycle.operators.ordering import (
    balanced_range_id,
    group_agg,
    get_range_count,
    with_running_aggregates,
    cumulative_agg,
)
from tabcycle.runtime import broadcast_if_small, checkpoint

VALUE_KEY = ["field_name", "number", "category"]
MIN_P_VALUE = 1e-9
MIN_STDDEV = 0.001


@dataclass(frozen=True)
class DriftRules:
    """Thresholds for selecting each field's test and flagging drift."""

    # Significance tests flag negligible differences on large samples, so larger baselines use distance metrics.
    small_baseline: int = 1000
    # A numeric field with at most this many distinct values is treated as categorical.
    few_values: int = 5
    significance: float = 0.05
    distance: float = 0.1
    # Minimum fraction of drifted fields required to flag dataset-level drift.
    field_share: float = 0.5
    # With fewer baseline rows than this, nothing is tested and drift is assumed.
    cold_start_rows: int = 100


DEFAULT_RULES = DriftRules()


def count_field_values(
    df: DataFrame,
    numeric: Sequence[str],
    categorical: Sequence[str],
    by: Sequence[str] = (),
    **conditions: Column,
) -> DataFrame:
    """Count rows per group, field and value in one pass. Each keyword maps a count column to its condition.

    Missing values are also counted, with both `number` and `category` set to null.
    """
    struct_template = (
        "named_struct('number', double({}), 'category', string({})) AS `{}`"
    )
    value_exprs = [
        struct_template.format(f"`{name}`", "NULL", name) for name in numeric
    ]
    value_exprs += [
        struct_template.format("NULL", f"`{name}`", name) for name in categorical
    ]
    return (
        df.withColumns(conditions)
        .selectExpr(*by, *conditions, *value_exprs)
        .unpivot([*by, *conditions], None, "field_name", "value")
        .groupBy(*by, "field_name", "value.number", "value.category")
        .agg(*[F.count_if(name).alias(name) for name in conditions])
    )


def drop_missing_values(value_counts: DataFrame) -> DataFrame:
    """Drop the rows that count missing values."""
    return value_counts.dropna(how="all", subset=["number", "category"])


def _value_partition_id(value_counts: DataFrame) -> Column:
    """Return a partition ID for each value: numbers are range-partitioned and categories are hash-partitioned."""
    hash_id = F.pmod(
        F.hash("category"), F.lit(get_range_count(value_counts.sparkSession))
    )
    range_id = balanced_range_id(value_counts.dropna(subset="number"), ["number"])
    return F.when(F.isnull("number"), hash_id).otherwise(range_id)


def build_paired_counts(
    baseline: DataFrame,
    current: DataFrame,
    numeric: Sequence[str],
    categorical: Sequence[str],
) -> DataFrame:
    """Return the baseline and current counts for each field and non-null value."""
    fields = [*numeric, *categorical]
    is_current = F.col("_current")
    combined = baseline.select(*fields, F.lit(False).alias("_current")).union(
        current.select(*fields, F.lit(True))
    )
    return checkpoint(
        drop_missing_values(
            count_field_values(
                combined,
                numeric,
                categorical,
                n_baseline=~is_current,
                n_current=is_current,
            )
        )
    )


def jensen_shannon_term(p: Column, q: Column) -> Column:
    """Return one value's contribution to the Jensen-Shannon divergence, given its proportions p and q."""
    mixture = (p + q) / 2
    return (
        F.when(p > 0, p * F.log(p / mixture)).otherwise(0)
        + F.when(q > 0, q * F.log(q / mixture)).otherwise(0)
    ) / 2


def root(value: Column) -> Column:
    """Return the square root, clamping the input at 0 because rounding error can make it slightly negative."""
    return F.sqrt(F.greatest(value, F.lit(0.0)))


def z_score(
    baseline_hits: Column, m: Column, current_hits: Column, n: Column
) -> Column:
    pooled = (baseline_hits + current_hits) / (m + n)
    return ratio_or_zero(
        current_hits / n - baseline_hits / m,
        F.sqrt(pooled * (1 - pooled) * (1 / m + 1 / n)),
    )


def _clamp_p_value(p_value: Column) -> Column:
    return F.greatest(p_value, F.lit(MIN_P_VALUE))


def field_statistics(paired_counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute all test statistics in one sorted pass, for each group and field with values in both samples.

    Spark prunes any statistics that the caller does not select.
    """
    group_cols = [*by, "field_name"]
    x, a, b, m, n = map(F.col, ("number", "n_baseline", "n_current", "m", "n"))
    cumulative_counts = with_running_aggregates(
        paired_counts,
        ["number", "category"],
        group_cols,
        _value_partition_id(paired_counts),
        a_through=cumulative_agg(F.sum, a),
        b_through=cumulative_agg(F.sum, b),
        m=group_agg(F.sum, a),
        n=group_agg(F.sum, b),
        baseline_sum=group_agg(F.sum, a * x),
    ).filter((m > 0) & (n > 0))

    cdf_diff = F.abs(F.col("a_through") / m - F.col("b_through") / n)
    prev_cdf_diff = F.abs((F.col("a_through") - a) / m - (F.col("b_through") - b) / n)
    centred = x - F.col("baseline_sum") / m
    expected = a / m * n
    statistics = cumulative_counts.groupBy(*group_cols).agg(
        F.max(m).alias("n_baseline"),
        F.max(n).alias("n_current"),
        F.count("*").alias("n_distinct"),
        (F.count(x) > 0).alias("is_numeric"),
        F.max(cdf_diff).alias("ks"),
        # Area between the CDFs, using summation by parts to avoid looking up the next row.
        F.greatest(F.sum(centred * (prev_cdf_diff - cdf_diff)), F.lit(0.0)).alias(
            "area"
        ),
        F.sqrt(F.sum(a / m * centred * centred)).alias("spread"),
        F.when(F.min(a) > 0, F.sum(F.try_divide((b - expected) ** 2, expected))).alias(
            "chi_square"
        ),
        F.max(F.abs(z_score(a, m, b, n))).alias("z"),
        root(F.sum(jensen_shannon_term(a / m, b / n))).alias("jensen_shannon"),
    )
    return statistics.withColumn(
        "wasserstein", F.col("area") / F.greatest("spread", F.lit(MIN_STDDEV))
    )


def _ks_p_value() -> Column:
    effective_size = 1 / (1 / F.col("n_baseline") + 1 / F.col("n_current"))
    return _clamp_p_value(kolmogorov_tail(F.col("ks") * F.sqrt(effective_size)))


def _chi_square_p_value() -> Column:
    """Return the p-value, or `MIN_P_VALUE` if a value absent from the baseline makes the statistic null."""
    return _clamp_p_value(chi_square_tail(F.col("chi_square"), F.col("n_distinct") - 1))


def _flag_drift_by_p_value(results: DataFrame, rules: DriftRules) -> DataFrame:
    return results.withColumn("drifted", F.col("p_value") < rules.significance)


def _flag_drift_by_distance(results: DataFrame, rules: DriftRules) -> DataFrame:
    return results.withColumn("drifted", F.col("distance") >= rules.distance)


def drift_ks(
    statistics: DataFrame, by: Sequence[str] = (), rules: DriftRules = DEFAULT_RULES
) -> DataFrame:
    """Run the two-sample Kolmogorov-Smirnov test, using the asymptotic p-value."""
    result_cols = [F.col("ks").alias("statistic"), _ks_p_value().alias("p_value")]
    return _flag_drift_by_p_value(
        statistics.select(*by, "field_name", "n_baseline", "n_current", *result_cols),
        rules,
    )


def drift_wasserstein(
    statistics: DataFrame, by: Sequence[str] = (), rules: DriftRules = DEFAULT_RULES
) -> DataFrame:
    """Report the exact Wasserstein distance, both raw and normalized by the baseline standard deviation."""
    result_cols = [
        F.col("area").alias("raw_distance"),
        F.col("wasserstein").alias("distance"),
    ]
    return _flag_drift_by_distance(
        statistics.select(*by, "field_name", "n_baseline", "n_current", *result_cols),
        rules,
    )


def drift_chi_square(
    statistics: DataFrame, by: Sequence[str] = (), rules: DriftRules = DEFAULT_RULES
) -> DataFrame:
    """Run Pearson's chi-square test of the current counts against the baseline proportions."""
    result_cols = [
        F.col("chi_square").alias("statistic"),
        _chi_square_p_value().alias("p_value"),
    ]
    n_categories = F.col("n_distinct").alias("n_categories")
    return _flag_drift_by_p_value(
        statistics.select(*by, "field_name", n_categories, *result_cols), rules
    )


def drift_jensen_shannon(
    statistics: DataFrame, by: Sequence[str] = (), rules: DriftRules = DEFAULT_RULES
) -> DataFrame:
    """Report the Jensen-Shannon distance (natural log) between the baseline and current distributions."""
    distance = F.col("jensen_shannon").alias("distance")
    return _flag_drift_by_distance(
        statistics.select(*by, "field_name", "n_baseline", "n_current", distance), rules
    )


def drift_proportion_z(
    paired_counts: DataFrame,
    category: str,
    by: Sequence[str] = (),
    rules: DriftRules = DEFAULT_RULES,
) -> DataFrame:
    """Run a pooled two-sided z-test on the proportion of one category."""
    m, n, baseline_hits, current_hits = map(
        F.col, ("n_baseline", "n_current", "baseline_hits", "current_hits")
    )
    indicator = (F.col("category") == category).cast("int")
    counts = paired_counts.groupBy(*by, "field_name").agg(
        F.sum(m).alias("n_baseline"),
        F.sum(n).alias("n_current"),
        F.sum(m * indicator).alias("baseline_hits"),
        F.sum(n * indicator).alias("current_hits"),
    )
    results = counts.filter((m > 0) & (n > 0)).select(
        *by,
        "field_name",
        m,
        n,
        (baseline_hits / m).alias("baseline_share"),
        (current_hits / n).alias("current_share"),
        z_score(baseline_hits, m, current_hits, n).alias("z_score"),
    )
    return _flag_drift_by_p_value(
        results.withColumn(
            "p_value", _clamp_p_value(normal_two_sided_tail(F.col("z_score")))
        ),
        rules,
    )


def drift_report(
    statistics: DataFrame, by: Sequence[str] = (), rules: DriftRules = DEFAULT_RULES
) -> DataFrame:
    """Select and apply a drift test for each field based on its type, baseline size and cardinality.

    `score` is a p-value for a small baseline and a distance for a large one.
    """
    is_small_sample = F.col("n_baseline") <= rules.small_baseline
    is_continuous = F.col("is_numeric") & (F.col("n_distinct") > rules.few_values)
    test_name = (
        F.when(is_small_sample & is_continuous, "ks")
        .when(is_small_sample & (F.col("n_distinct") > 2), "chi_square")
        .when(is_small_sample, "proportion_z")
        .when(is_continuous, "wasserstein")
        .otherwise("jensen_shannon")
    )
    scores = {
        "ks": _ks_p_value(),
        "chi_square": _chi_square_p_value(),
        "proportion_z": _clamp_p_value(normal_two_sided_tail(F.col("z"))),
        "wasserstein": F.col("wasserstein"),
        "jensen_shannon": F.col("jensen_shannon"),
    }
    selected_test = F.col("test_name")
    score = F.col("score")
    return (
        statistics.withColumn("test_name", test_name)
        .withColumn(
            "score",
            F.coalesce(
                *[
                    F.when(selected_test == name, value)
                    for name, value in scores.items()
                ]
            ),
        )
        .withColumn(
            "drifted",
            F.when(is_small_sample, score < rules.significance).otherwise(
                score >= rules.distance
            ),
        )
        .select(*by, "field_name", "n_distinct", "test_name", "score", "drifted")
    )


def dataset_drift(
    baseline: DataFrame,
    current: DataFrame,
    numeric: Sequence[str],
    categorical: Sequence[str],
    rules: DriftRules = DEFAULT_RULES,
) -> DataFrame:
    """Return a one-row summary of whether the dataset has drifted from the baseline, and on which fields."""
    n_fields = len(numeric) + len(categorical)
    n_baseline = baseline.count()
    report = drift_report(
        field_statistics(build_paired_counts(baseline, current, numeric, categorical)),
        rules=rules,
    )
    drifted_fields = F.sort_array(
        F.collect_list(F.when(F.col("drifted"), F.col("field_name")))
    )
    return report.agg(
        F.lit(n_baseline).cast("long").alias("n_baseline"),
        F.size(drifted_fields).alias("n_drifted"),
        F.array_join(drifted_fields, ",").alias("drifted_fields"),
        (
            (F.size(drifted_fields) >= rules.field_share * n_fields)
            | F.lit(n_baseline < rules.cold_start_rows)
        ).alias("drifted"),
    )


def find_new_categories(value_counts: DataFrame) -> DataFrame:
    """Return the categories in each batch that are absent from its history, skipping batches with no history."""
    history_batch_id = F.when(F.col("n_kept") > 0, F.col("batch_id"))
    first_history_batch_id = value_counts.agg(F.min(history_batch_id)).scalar()
    return (
        value_counts.dropna(subset="category")
        .withColumn(
            "known_after",
            F.min(history_batch_id).over(Window.partitionBy("field_name", "category")),
        )
        .filter(
            (F.col("batch_id") > first_history_batch_id)
            & (F.col("batch_id") <= F.coalesce("known_after", "batch_id"))
        )
        .select(
            "batch_id", "field_name", "category", F.col("n_current").alias("n_records")
        )
    )


def drift_against_other_batches(
    value_counts: DataFrame, rules: DriftRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the Jensen-Shannon distance between each batch and the retained rows of all other batches.

    Values absent from a batch contribute to the divergence in proportion to their total baseline
    probability, so only the values present in the batch need to be enumerated.
    """
    value_counts = drop_missing_values(value_counts)
    group_cols = ["batch_id", "field_name"]
    n_kept = F.col("n_kept")
    m = F.col("m")
    n = F.col("n")
    sample_sizes = (
        value_counts.groupBy(*group_cols)
        .agg(F.sum(n_kept).alias("n_kept"), F.sum("n_current").alias("n"))
        .select(
            *group_cols,
            (F.sum(n_kept).over(Window.partitionBy("field_name")) - n_kept).alias("m"),
            n,
        )
        .filter(m > 0)
    )
    baseline_count = F.col("elsewhere")
    present_divergence = F.sum(
        jensen_shannon_term(baseline_count / m, F.col("n_current") / n)
    )
    absent_divergence = (m - F.sum(baseline_count)) / m * math.log(2) / 2
    distances = (
        value_counts.withColumn(
            "elsewhere", F.sum(n_kept).over(Window.partitionBy(*VALUE_KEY)) - n_kept
        )
        .join(broadcast_if_small(sample_sizes), group_cols)
        .groupBy(*group_cols, m, n)
        .agg(root(present_divergence + absent_divergence).alias("distance"))
    )
    return _flag_drift_by_distance(
        distances.withColumnsRenamed({"m": "n_baseline", "n": "n_current"}), rules
    )
