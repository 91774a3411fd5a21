from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tabcycle import runtime
from tabcycle.operators import splitting
from tabcycle.operators.splitting import SPLIT_COL, Strata, apportion, split_random
from tests.support import get_physical_plan, rows


def test_apportion_uses_largest_remainder_and_breaks_ties_in_order():
    assert apportion(3, {"a": 5, "b": 5, "c": 5, "d": 5}) == {
        "a": 1,
        "b": 1,
        "c": 1,
        "d": 0,
    }
    assert apportion(4, {"a": 1, "b": 12, "c": 7}) == {"a": 0, "b": 3, "c": 1}
    with pytest.raises(ValueError, match="Cannot draw"):
        apportion(2, {"a": 1})


def test_random_split_depends_on_seed_not_row_order_or_partitioning(spark):
    df = spark.range(1003)
    assignments = rows(split_random(df, ["id"]))
    assert Counter(split for _, split in assignments) == {"train": 802, "test": 201}
    assert (
        rows(split_random(df.orderBy(F.desc("id")).repartition(3), ["id"]))
        == assignments
    )
    assert rows(split_random(df, ["id"], seed=7)) != assignments
    assert 80 < sum(split == "test" for key, split in assignments if key < 500) < 120


def test_random_split_avoids_shuffle(spark, no_automatic_broadcast):
    assert "hashpartitioning" not in get_physical_plan(
        split_random(spark.range(100), ["id"])
    )


def test_groups_are_split_independently_without_broadcast(
    frame, monkeypatch, no_automatic_broadcast
):
    monkeypatch.setattr(runtime, "BROADCAST_BYTES", 0)
    df = frame(
        "g int, k int", [(size, k) for size in (1, 4, 5, 300) for k in range(size)]
    )
    train_counts = Counter(
        g
        for g, _, split in rows(split_random(df, ["g", "k"], by=["g"]))
        if split == "train"
    )
    assert train_counts == {4: 3, 5: 4, 300: 240}


def test_three_way_split_preserves_class_proportions_within_two_rows(frame):
    labels = [None] * 17 + ["rare"] * 3 + ["common"] * 581
    df = frame("k int, label string", list(enumerate(labels)))
    assignments = rows(
        splitting.split_three_way(df, ["k"], Strata(df, "label")), "label", SPLIT_COL
    )
    sizes = Counter(split for _, split in assignments)
    assert sizes == {"train": 420, "test": 91, "val": 90}
    for label, count in Counter(labels).items():
        assert all(
            abs(assignments.count((label, split)) - size * count / 601) < 2
            for split, size in sizes.items()
        )


@pytest.mark.parametrize("size, block, drawn", [(9, 0, 0), (47, 4, 2)])
def test_blocks_are_contiguous_and_equally_sampled(
    spark, many_ranges, size, block, drawn
):
    df = spark.range(size).select((F.col("id") ** 2).alias("k"))
    sample = rows(splitting.sample_blocks(df, ["k"], share=Fraction(1, 2)))
    assert [row[1] for row in sample] == [
        b for b in range(10) for _ in range(block)
    ] + [None] * (size - 10 * block)
    assert Counter(b for _, b, is_sampled in sample if is_sampled) == Counter(
        dict.fromkeys(range(10), drawn)
    )
