import random
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tabcycle.operators.ordering import (
    balanced_range_id,
    cut,
    preceding_agg,
    first_rows,
    group_agg,
    with_running_aggregates,
    cumulative_agg,
    with_row_number,
)
from tests.support import column, get_physical_plan, rows


def make_grouped_rows():
    """Generate a hot-key group, a null group and a single-row group, with 64-bit sort keys and some null amounts."""
    rng = random.Random(1)
    groups = ["hot"] * 150 + [None] * 30 + ["single"]
    return [
        (group, rng.randrange(-(2**62), 2**62), rng.choice([None, -3, 0, 5, 9]))
        for group in groups
    ]


def split_by_group(records):
    sorted_records = sorted(records, key=lambda row: (row[0] or "", row[1]))
    return [list(group) for _, group in groupby(sorted_records, key=lambda row: row[0])]


def get_non_null_amounts(records):
    return [amount for _, _, amount in records if amount is not None]


def test_running_aggregates_match_python_reference(frame, many_ranges):
    records = make_grouped_rows()
    amount = F.col("amount")
    expected = []
    for group in split_by_group(records):
        for i, row in enumerate(group):
            cumulative = get_non_null_amounts(group[: i + 1])
            preceding = get_non_null_amounts(group[:i])
            all_amounts = get_non_null_amounts(group)
            expected.append(
                (
                    *row,
                    sum(cumulative) if cumulative else None,
                    min(preceding, default=None),
                    max(all_amounts, default=None),
                )
            )
    df = frame("g string, k bigint, amount bigint", records)
    aggregates = {
        "total": cumulative_agg(F.sum, amount),
        "low": preceding_agg(F.min, amount),
        "high": group_agg(F.max, amount),
    }
    assert rows(with_running_aggregates(df, ["k"], ["g"], **aggregates)) == expected


def test_row_numbers_follow_composite_keys_in_code_point_order(frame, many_ranges):
    keys = [
        (part, word)
        for part in (2, 1)
        for word in ["b", "B", "", "é", "\U0001f600", "\uffff", "a ", "a"]
    ]
    numbered_df = with_row_number(
        frame("part int, word string", keys), ["part", "word"]
    )
    assert rows(numbered_df, "ordinal", "part", "word") == [
        (i, *key) for i, key in enumerate(sorted(keys), 1)
    ]


def test_ranges_stay_balanced_with_skewed_keys(spark):
    df = spark.range(64_000).select(
        F.when(F.col("id") < 60_000, F.col("id")).otherwise(F.col("id") ** 3).alias("k")
    )
    sizes = [
        row["count"]
        for row in df.groupBy(balanced_range_id(df, ["k"])).count().collect()
    ]
    assert len(sizes) > 20
    assert max(sizes) < 64_000 / 10


def test_cut_labels_contiguous_segments_of_exact_size(frame, many_ranges):
    records = make_grouped_rows()
    df = frame("g string, k bigint, amount bigint", records)
    segment_names = ["none", "third", "seven", "rest"]
    result_df = cut(
        df,
        ["k"],
        lambda n: [F.lit(0), F.floor(n / 3), F.lit(7)],
        segment_names,
        "p",
        ["g"],
    )
    expected = []
    for group in split_by_group(records):
        labels = ["third"] * (len(group) // 3) + ["seven"] * 7 + ["rest"] * len(group)
        expected += [(*row, label) for row, label in zip(group, labels, strict=False)]
    assert rows(result_df) == expected


@pytest.mark.parametrize("size", [0, 1])
def test_row_number_and_cut_handle_empty_and_single_row_input(spark, size):
    df = spark.range(size)
    assert column(with_row_number(df, ["id"]), "ordinal", "id") == [1] * size
    assert Counter(
        column(cut(df, ["id"], lambda n: [n], ["a", "b"], "p"), "p", "id")
    ) == Counter("a" * size)


def test_first_rows_applies_partial_limit_before_shuffle(spark):
    df = spark.range(100).withColumn("g", F.col("id") % 2)
    top_n_df = first_rows(df, [F.desc("id")], 2, ["g"], "place")
    assert rows(top_n_df, "id", "place") == [(96, 2), (97, 2), (98, 1), (99, 1)]
    assert "Partial" in get_physical_plan(top_n_df)


def test_timestamps_within_one_millisecond_spread_across_ranges(spark, many_ranges):
    df = spark.range(900).select(F.timestamp_micros("id").alias("at"))
    assert df.select(balanced_range_id(df, ["at"])).distinct().count() > 10
