"""Column statistics. Rows are pre-aggregated to value counts before any shuffle or sort."""

from collections import Counter
from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabcycle.functions.numbers import finite
from tabcycle.operators.ordering import (
    group_agg,
    with_running_aggregates,
    cumulative_agg,
)
from tabcycle.runtime import checkpoint, create_local_dataframe

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}
# 2^14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_BITS = 14


def aggregate_per_column(
    df: DataFrame, columns: Sequence[str], **measures: str
) -> DataFrame:
    """Compute one row per column in a single pass. Each measure is a SQL aggregate with `{}` for the column."""

    def build_stats_struct(name: str) -> Column:
        values = [
            F.expr(f"{sql.replace('{}', f'`{name}`')} AS {alias}")
            for alias, sql in measures.items()
        ]
        return F.struct(F.lit(name).alias("column_name"), *values)

    return df.agg(F.array(*map(build_stats_struct, columns)).alias("rows")).select(
        F.inline("rows")
    )


def fill_missing_column_stats(
    stats: DataFrame, columns: Sequence[str], count_cols: Sequence[str]
) -> DataFrame:
    """Add a row with zero counts for each column missing from `stats`, e.g. when the table is empty."""
    names_df = create_local_dataframe(
        stats.sparkSession, [(name,) for name in columns], "column_name string"
    )
    return names_df.join(stats, "column_name", "left").fillna(0, list(count_cols))


def _unpivot_columns(
    df: DataFrame, columns: Sequence[str], data_type: str, by: Sequence[str] = ()
) -> DataFrame:
    typed = df.selectExpr(
        *by, *[f"CAST(`{name}` AS {data_type}) AS `{name}`" for name in columns]
    )
    return typed.unpivot(list(by), list(columns), "column_name", "value")


def _numbers(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    return _unpivot_columns(df, columns, "double", by).withColumn(
        "value", finite(F.col("value"))
    )


def table_shape(df: DataFrame) -> DataFrame:
    """Return the number of columns of each data type, with the table's row and column counts."""
    type_counts = sorted(Counter(data_type for _, data_type in df.dtypes).items())
    type_structs = [
        F.struct(F.lit(name).alias("data_type"), F.lit(count).alias("n_of_type"))
        for name, count in type_counts
    ]
    row_count_df = df.agg(F.count("*").alias("n_rows"))
    return row_count_df.select(
        F.inline(F.array(*type_structs)),
        F.lit(len(df.columns)).alias("n_columns"),
        "n_rows",
    )


def null_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the null count and null rate of each column that has nulls, highest first."""
    null_counts = aggregate_per_column(
        df, columns, n_missing="count_if({} IS NULL)", n_rows="count(*)"
    ).filter("n_missing > 0")
    null_rates = null_counts.select(
        "column_name",
        "n_missing",
        (F.col("n_missing") / F.col("n_rows")).alias("missing_share"),
    )
    return null_rates.orderBy(F.desc("n_missing"), "column_name")


def cardinality(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return exact counts of non-null, null and distinct values per column."""
    is_not_null = F.isnotnull("value")
    counts = (
        _unpivot_columns(df, columns, "string")
        .groupBy("column_name", "value")
        .count()
        .groupBy("column_name")
        .agg(
            F.sum(F.when(is_not_null, F.col("count"))).alias("n_values"),
            F.sum(F.when(~is_not_null, F.col("count"))).alias("n_missing"),
            F.count("value").alias("n_distinct"),
        )
    )
    return fill_missing_column_stats(
        counts, columns, ["n_values", "n_missing", "n_distinct"]
    )


def approx_cardinality(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Estimate distinct counts of integer and string columns. Only fixed-size HyperLogLog sketches are shuffled."""
    estimate_sql = f"hll_sketch_estimate(hll_sketch_agg({{}}, {SKETCH_BITS}))"
    return aggregate_per_column(
        df, columns, n_present="count({})", approx_distinct=estimate_sql
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count each value, including null, with its share of all rows and of non-null rows."""
    counts = (
        _unpivot_columns(df, columns, "string")
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("n_rows"))
    )
    n_non_null = F.when(F.isnotnull("value"), F.col("n_rows"))
    # One row per column, so the broadcast size is bounded.
    totals = counts.groupBy("column_name").agg(
        F.sum("n_rows").alias("all"), F.sum(n_non_null).alias("present")
    )
    return counts.join(F.broadcast(totals), "column_name").select(
        "column_name",
        F.col("value").alias("cell_value"),
        "n_rows",
        (F.col("n_rows") / F.col("all")).alias("share_of_all"),
        (n_non_null / F.col("present")).alias("share_of_present"),
    )


def most_frequent(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the `mode` of each string column with non-null values, breaking ties in ascending code point order."""
    counts = (
        _unpivot_columns(df, columns, "string")
        .dropna()
        .groupBy("column_name", "value")
        .count()
    )
    return counts.groupBy("column_name").agg(
        F.min_by("value", F.struct(-F.col("count"), "value")).alias("mode")
    )


def describe_numeric(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    quantiles: Mapping[str, float] = QUARTILES,
) -> DataFrame:
    """Compute counts, mean, sample stddev, min, max and exact interpolated quantiles per group and column.

    Spark's exact `percentile` holds all of a group's values in one task. To avoid that, distinct
    values are ranked using range partitioning, and each quantile is looked up by rank.
    """
    group_cols = [*by, "column_name"]
    value = F.col("value")
    weight = F.col("weight")
    n = F.col("n")
    counts = checkpoint(_numbers(df, columns, by).groupBy(*group_cols, "value").count())
    ranked = with_running_aggregates(
        counts.withColumn(
            "weight", F.when(value.isNotNull(), F.col("count")).otherwise(0)
        ),
        ["value"],
        group_cols,
        through=cumulative_agg(F.sum, weight),
        n=group_agg(F.sum, weight),
        total=group_agg(F.sum, weight * value),
    ).withColumn("centre", F.try_divide("total", n))

    def get_value_at(position: Column) -> Column:
        return F.min(F.when(F.col("through") > position, value))

    def interpolate_quantile(q: float) -> Column:
        position = (n - 1) * q
        lower = get_value_at(F.floor(position))
        upper = get_value_at(F.ceil(position))
        return lower + (upper - lower) * F.max(position - F.floor(position))

    # Deviations sum to zero in exact arithmetic, so their actual sum is used to correct floating-point error.
    deviation = value - F.col("centre")
    n_values = F.max(n)
    deviation_sum = F.sum(weight * deviation)
    sum_of_squares = F.sum(weight * deviation * deviation) - F.try_divide(
        deviation_sum * deviation_sum, n_values
    )
    return ranked.groupBy(*group_cols).agg(
        n_values.alias("n_values"),
        (F.sum("count") - n_values).alias("n_missing"),
        F.count(value).alias("n_distinct"),
        (F.max("centre") + F.try_divide(deviation_sum, n_values)).alias("mean_value"),
        F.when(
            n_values > 1,
            F.sqrt(F.greatest(sum_of_squares, F.lit(0.0)) / (n_values - 1)),
        ).alias("std_dev"),
        F.min(value).alias("min_value"),
        *[interpolate_quantile(q).alias(name) for name, q in quantiles.items()],
        F.max(value).alias("max_value"),
    )


def approx_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str],
    quantiles: Mapping[str, float],
    rank_error: float,
) -> DataFrame:
    """Compute the exact count, min and max, and approximate quantiles with rank error of at most `rank_error` * n."""
    estimates = F.percentile_approx(
        "value", list(quantiles.values()), int(1 / rank_error)
    )
    return (
        _numbers(df, columns, by)
        .dropna(subset="value")
        .groupBy(*by, "column_name")
        .agg(
            F.count("*").alias("n_values"),
            F.min("value").alias("min_value"),
            *[estimates[i].alias(name) for i, name in enumerate(quantiles)],
            F.max("value").alias("max_value"),
        )
    )


def histogram(df: DataFrame, columns: Sequence[str], bins: int = 30) -> DataFrame:
    """Count values in equal-width bins from each column's minimum to its maximum, including empty bins.

    Bins include their lower edge; the last also includes its upper edge. A constant column is padded by 0.5 per side.
    """
    numeric_df = _numbers(df, columns).dropna()
    padding = F.when(F.min("value") == F.max("value"), 0.5).otherwise(0.0)
    bound_aggs = (F.min("value") - padding).alias("low"), (
        F.max("value") + padding
    ).alias("high")
    # One row per column, so the broadcast size is bounded.
    bounds = checkpoint(numeric_df.groupBy("column_name").agg(*bound_aggs))
    low = F.col("low")
    width = F.col("high") - F.col("low")
    bin_no = F.col("bin_no")
    # Multiply before dividing to keep integers exact, so a value on an edge is not rounded into the lower bin.
    assigned_bin = F.least(
        F.floor((F.col("value") - low) * bins / width) + 1, F.lit(bins)
    ).cast("int")
    counts = (
        numeric_df.join(F.broadcast(bounds), "column_name")
        .groupBy("column_name", assigned_bin.alias("bin_no"))
        .count()
    )
    return (
        bounds.withColumn("bin_no", F.explode(F.sequence(F.lit(1), F.lit(bins))))
        .join(counts, ["column_name", "bin_no"], "left")
        .select(
            "column_name",
            "bin_no",
            ((low * bins + width * (bin_no - 1)) / bins).alias("lower_edge"),
            ((low * bins + width * bin_no) / bins).alias("upper_edge"),
            F.zeroifnull("count").alias("n_rows"),
        )
    )


def target_rate(df: DataFrame, target: str, columns: Sequence[str]) -> DataFrame:
    """Compute the positive rate of a 0/1 target per category of each column, and overall under the name 'all'."""
    labelled = df.dropna(subset=target).withColumn("all", F.lit("all"))
    return (
        _unpivot_columns(labelled, [*columns, "all"], "string", [target])
        .dropna()
        .groupBy("column_name", F.col("value").alias("category"))
        .agg(
            F.count("*").alias("n_rows"),
            F.sum(target).alias("n_positive"),
            F.avg(target).alias("positive_rate"),
        )
    )


def correlations(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Compute the Pearson correlation of each column pair over pairwise-complete rows; null if either is constant."""
    structs = [
        f"named_struct('pair', {i}, 'a', double(`{a}`), 'b', double(`{b}`))"
        for i, (a, b) in enumerate(pairs)
    ]
    has_variance = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    pearson = F.try_divide(
        F.covar_pop("a", "b"), F.sqrt(F.var_pop("a") * F.var_pop("b"))
    )
    stats = (
        df.selectExpr(*[f"{struct} AS pair_{i}" for i, struct in enumerate(structs)])
        .unpivot([], None, "name", "cell")
        .select("cell.*")
        .dropna()
        .groupBy("pair")
        .agg(
            F.count("*").alias("n_pairs"),
            F.when(
                has_variance, F.greatest(F.lit(-1.0), F.least(pearson, F.lit(1.0)))
            ).alias("correlation"),
        )
    )
    rows = [(i, a, b) for i, (a, b) in enumerate(pairs)]
    pairs_df = create_local_dataframe(
        df.sparkSession, rows, "pair int, column_a string, column_b string"
    )
    return pairs_df.join(stats, "pair", "left").fillna(0, "n_pairs").drop("pair")


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return correlations for all ordered column pairs by computing the upper triangle and mirroring it."""
    upper_triangle = correlations(df, list(combinations_with_replacement(columns, 2)))
    swapped_pair = F.struct(
        F.col("column_b").alias("column_a"), F.col("column_a").alias("column_b")
    )
    on_diagonal = (F.col("column_a") == F.col("column_b")) & F.isnotnull("correlation")
    return upper_triangle.withColumn(
        "correlation", F.when(on_diagonal, 1.0).otherwise(F.col("correlation"))
    ).select(
        F.inline(
            F.array_distinct(F.array(F.struct("column_a", "column_b"), swapped_pair))
        ),
        "n_pairs",
        "correlation",
    )


def rank_target_correlations(
    df: DataFrame, columns: Sequence[str], target: str
) -> DataFrame:
    """Rank columns by absolute target correlation rounded to nine decimals, dropping nulls and breaking ties by name."""
    target_correlations = correlations(df, [(name, target) for name in columns]).dropna(
        subset="correlation"
    )
    sort_key = F.struct(-F.round(F.abs("correlation"), 9), "column_a", "correlation")
    ranking = target_correlations.agg(
        F.sort_array(F.collect_list(sort_key)).alias("ranking")
    )
    return ranking.select(F.posexplode("ranking")).selectExpr(
        "col.column_a AS column_name",
        "col.correlation AS target_corr",
        "pos + 1 AS corr_rank",
    )


def integer_totals(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the null count, sum, mean, min and max of integer columns. For a one-hot flag, the sum counts the 1s."""
    stats = (
        _unpivot_columns(df, columns, "int")
        .groupBy("column_name")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.isnull("value")).alias("n_null"),
            F.sum("value").alias("total"),
            F.avg("value").alias("mean_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )
    return fill_missing_column_stats(stats, columns, ["n_rows", "n_null", "total"])
