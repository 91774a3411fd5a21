"""Data skew tests: a group, run or file with most of the rows must not end up in one task or cause row explosion."""

import re

import pytest
from pyspark.sql import functions as F

from tabcycle.operators.cleaning import coerce_numeric, drop_incomplete
from tabcycle.operators.ordering import balanced_range_id, with_row_number
from tabcycle.operators.selection import compare_challengers_to_champions
from tabcycle.operators.splitting import split_random
from tests.support import get_physical_plan, rows


@pytest.fixture
def lopsided(spark):
    """Yield a skewed DataFrame with 90% of rows in one group. AQE coalescing is disabled to mimic large partitions."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield spark.range(100_000).withColumn(
        "g", F.when(F.col("id") % 10 == 0, F.col("id") % 100).otherwise(-1)
    )
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_row_numbering_distributes_hot_key_across_tasks(lopsided):
    hot_key_df = (
        with_row_number(lopsided, ["id"], ["g"])
        .withColumn("task", F.spark_partition_id())
        .filter("g = -1")
    )
    task_stats = (
        hot_key_df.groupBy("task").agg(F.count("*"), F.sum("ordinal")).collect()
    )
    assert max(row_count for _, row_count, _ in task_stats) < 90_000 / 3
    assert sum(ordinal_sum for *_, ordinal_sum in task_stats) == sum(range(90_001))


def test_small_groups_span_at_most_two_ranges(lopsided):
    group_ranges_df = lopsided.select(
        "g", balanced_range_id(lopsided, ["g", "id"])
    ).distinct()
    ranges_per_group = dict(rows(group_ranges_df.groupBy("g").count()))
    assert ranges_per_group.pop(-1) > 20
    assert max(ranges_per_group.values()) <= 2


def test_exact_split_preserves_partitioning(lopsided):
    input_df = lopsided.withColumn("before", F.spark_partition_id())
    split_df = split_random(input_df, ["id"], by=["g"]).withColumn(
        "moved", F.spark_partition_id() != F.col("before")
    )
    counts_df = split_df.filter("g = -1").groupBy("data_split", "moved").count()
    assert rows(counts_df) == [("test", False, 18_000), ("train", False, 72_000)]


def test_large_challenger_run_is_not_replicated_per_model(spark):
    """Replicating the run for each model would produce four billion rows."""
    large_run_df = spark.range(200_000).selectExpr(
        "'huge' AS run_id", "id AS example_id", "1D AS predicted"
    )
    small_runs_df = spark.range(20_000).selectExpr("string(id)", "id", "1 + id % 2")
    scores_df = large_run_df.union(small_runs_df).withColumns(
        {"metric": F.lit("mae"), "actual": F.lit(0.0)}
    )
    versions_df = spark.range(20_000).selectExpr(
        "id AS model_name",
        "stack(2, 1, string(id), 'champion', 2, 'huge', NULL) AS (model_version, run_id, model_alias)",
        "'None' AS current_stage",
    )
    counts_df = (
        compare_challengers_to_champions(scores_df, versions_df)
        .groupBy("n_examples", "champion_value", "promote")
        .count()
    )
    assert rows(counts_df) == [(1, 1.0, False, 10_000), (1, 2.0, True, 10_000)]


def test_drop_incomplete_parses_each_column_once_on_wide_table(spark):
    columns = [f"c{i}" for i in range(20)]
    raw_df = spark.range(30).selectExpr(
        *[
            f"if(id = {i}, '90d', string(id)) AS {name}"
            for i, name in enumerate(columns)
        ]
    )
    complete_df = drop_incomplete(coerce_numeric(raw_df, columns))
    assert not re.search("Condition.*RLIKE", get_physical_plan(complete_df))
    assert complete_df.count() == 10
