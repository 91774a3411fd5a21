"""Data profiling jobs for hospital encounters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabcycle.functions.arrays import constant
from tabcycle.operators import profiling
from tabcycle.plans.encounters.schema import (
    COLUMN_TYPES,
    ID_COLUMNS,
    KEY,
    MISSING_MARKER,
    NUMERIC_COLUMNS,
    STRING_COLUMNS,
    UTILIZATION_COLUMNS,
    read_encounters,
    add_early_readmission_target,
    nullify_missing_markers,
)
from tabcycle.runtime import map_concurrently
from tabcycle.sources.csv import CsvSource
from tabcycle.sources.tables import Workspace

RATE_COLUMNS = ("a1cresult", "insulin", "diabetesmed")
TOP_CARDINALITY_LIMIT = 20


def profile_columns(encounters_df: DataFrame) -> DataFrame:
    """Return one row per column with its role, null and distinct counts, and summary statistics if numeric."""
    column_name = F.col("column_name")
    role = (
        F.when(column_name.isin(*ID_COLUMNS), "id")
        .when(column_name.isin(*NUMERIC_COLUMNS), "numeric")
        .otherwise("categorical")
    )
    count_columns = ["n_values", "n_missing", "n_distinct"]
    numeric_stats_df = profiling.fill_missing_column_stats(
        profiling.describe_numeric(encounters_df, NUMERIC_COLUMNS),
        NUMERIC_COLUMNS,
        count_columns,
    )
    n_rows = F.col("n_values") + F.col("n_missing")
    return numeric_stats_df.unionByName(
        profiling.cardinality(encounters_df, [*ID_COLUMNS, *STRING_COLUMNS]),
        allowMissingColumns=True,
    ).select(
        column_name,
        role.alias("column_role"),
        n_rows.alias("n_rows"),
        "n_missing",
        F.try_divide("n_missing", n_rows).alias("missing_share"),
        *numeric_stats_df.drop("column_name", "n_values", "n_missing").columns,
    )


def profile_csv(source: CsvSource, workspace: Workspace) -> DataFrame:
    """Write and return the column profile of an encounters CSV. Also write shape, null and cardinality summaries."""
    encounters_df = nullify_missing_markers(
        source.scan(workspace.spark, COLUMN_TYPES, MISSING_MARKER)
    )
    profile_df = workspace.table("stay_columns").replace(profile_columns(encounters_df))
    null_profile_df = profile_df.filter("n_missing > 0").orderBy(
        F.desc("missing_share"), "column_name"
    )
    cardinality_df = profile_df.filter("column_role = 'categorical'").orderBy(
        F.desc("n_distinct"), "column_name"
    )
    data_type = constant(COLUMN_TYPES, "map<string,string>")[
        F.col("column_name")
    ].alias("data_type")
    summaries = {
        "stay_shape": profile_df.groupBy(data_type, "n_rows").agg(
            F.count("*").alias("n_columns")
        ),
        "stay_gaps": null_profile_df.select("column_name", "missing_share"),
        "stay_richest_columns": cardinality_df.select(
            "column_name", "n_distinct"
        ).limit(TOP_CARDINALITY_LIMIT),
    }
    map_concurrently(
        lambda name: workspace.table(name).replace(summaries[name]), summaries
    )
    return profile_df


def infer_csv_roles(spark: SparkSession, source: CsvSource) -> DataFrame:
    """Return each column's inferred type, role and null count for an encounters CSV with an unknown schema."""
    encounters_df = nullify_missing_markers(
        source.scan(spark, null_marker=MISSING_MARKER, infer=True)
    ).drop(*KEY)
    column_stats_df = profiling.aggregate_per_column(
        encounters_df,
        encounters_df.columns,
        data_type="typeof(min({}))",
        n_missing="count_if({} IS NULL)",
    )
    role = F.when(
        F.col("data_type").isin("int", "bigint", "double"), "numeric"
    ).otherwise("categorical")
    return column_stats_df.select(
        "column_name", "data_type", role.alias("column_role"), "n_missing"
    )


def _read_normalized_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    return nullify_missing_markers(read_encounters(spark, data_dir))


def encounter_table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and the number of columns of each data type."""
    return profiling.table_shape(read_encounters(spark, data_dir).drop(*KEY))


def encounter_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns containing nulls, by descending null ratio, without the cost of a full profile."""
    return profiling.null_profile(
        _read_normalized_encounters(spark, data_dir), list(COLUMN_TYPES)
    )


def encounter_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts and proportions for each string column, with nulls shown as '?'."""
    return profiling.value_counts(
        _read_normalized_encounters(spark, data_dir), STRING_COLUMNS
    ).fillna(MISSING_MARKER, "cell_value")


def encounter_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 30-bin histograms of the seven utilization columns."""
    return profiling.histogram(read_encounters(spark, data_dir), UTILIZATION_COLUMNS)


def encounter_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation matrix of the seven utilization columns."""
    return profiling.correlation_matrix(
        read_encounters(spark, data_dir), UTILIZATION_COLUMNS
    )


def encounter_target_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the early readmission rate overall and by A1C result, insulin and diabetes medication."""
    return profiling.target_rate(
        add_early_readmission_target(_read_normalized_encounters(spark, data_dir)),
        "target",
        RATE_COLUMNS,
    )


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of every column, including IDs. Use when exact counts are too expensive."""
    return profiling.approx_cardinality(
        _read_normalized_encounters(spark, data_dir), list(COLUMN_TYPES)
    )
