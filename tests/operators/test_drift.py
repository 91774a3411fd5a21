import json
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabcycle.operators import drift, gating, history
from tabcycle.operators.baseline import wasserstein_to_baseline
from tests.support import rows

SPEC = gating.RecordSpec(("x",), ("c",), "y", missing_markers=("", "None"))


def compute_ks_and_wasserstein(baseline, current):
    grid = np.unique(np.concatenate([baseline, current]))
    cdf_diffs = np.abs(
        [
            np.mean(np.array(baseline) <= x) - np.mean(np.array(current) <= x)
            for x in grid
        ]
    )
    return cdf_diffs.max(), float(cdf_diffs[:-1] @ np.diff(grid))


def jensen_shannon(baseline, current):
    pmfs = [
        {value: count / len(sample) for value, count in Counter(sample).items()}
        for sample in (baseline, current)
    ]
    mixture = {
        value: (pmfs[0].get(value, 0) + pmfs[1].get(value, 0)) / 2
        for value in {*baseline, *current}
    }
    return math.sqrt(
        sum(
            p * math.log(p / mixture[value]) for pmf in pmfs for value, p in pmf.items()
        )
        / 2
    )


@pytest.fixture
def statistics(frame):
    def compute(data_type, baseline, current):
        fields = (["v"], []) if data_type == "double" else ([], ["v"])
        sample_dfs = (
            frame(f"v {data_type}", list(sample)) for sample in (baseline, current)
        )
        return drift.field_statistics(drift.build_paired_counts(*sample_dfs, *fields))

    return compute


@pytest.fixture
def summary(frame):
    """Return a function that summarizes synthetic batches, given a list of records per batch ID."""

    def summarize(batches):
        raw_rows = [
            (batch_id, json.dumps(record))
            for batch_id, records in batches.items()
            for record in records
        ]
        parsed_df = gating.parse_records(
            frame("batch_id string, record string", raw_rows), "record", SPEC
        )
        return gating.summarize_batches(parsed_df, SPEC)

    return summarize


@pytest.mark.parametrize("offset", [0.0, 1e9])
def test_numeric_statistics_match_brute_force(statistics, many_ranges, offset):
    rng = np.random.default_rng(5)
    baseline = offset + rng.integers(0, 40, 150) / 4
    current = offset + rng.integers(8, 60, 70) / 4
    stats = statistics("double", [*baseline, None], current).first()
    ks, area = compute_ks_and_wasserstein(baseline, current)
    assert (stats.n_baseline, stats.n_current) == (150, 70)
    assert (stats.ks, stats.area, stats.wasserstein) == pytest.approx(
        (ks, area, area / baseline.std()), rel=1e-9
    )
    assert stats.jensen_shannon == pytest.approx(jensen_shannon(baseline, current))


def test_identical_distributions_have_exactly_zero_distance(statistics):
    stats = statistics("double", [0.1, 0.7, 0.7] * 7, [0.1, 0.7, 0.7]).first()
    assert (stats.ks, stats.area, stats.jensen_shannon) == (0, 0, 0)


def test_chi_square_uses_baseline_proportions_and_flags_unseen_category(statistics):
    result = drift.drift_chi_square(
        statistics("string", "aabc" * 5, "aaabbbbb")
    ).first()
    assert (result.n_categories, result.statistic) == (3, 6.75)
    assert result.p_value == pytest.approx(math.exp(-6.75 / 2))
    unseen_result = drift.drift_chi_square(statistics("string", "aabc", "abz")).first()
    assert (unseen_result.statistic, unseen_result.p_value, unseen_result.drifted) == (
        None,
        1e-9,
        True,
    )


@pytest.mark.parametrize(
    "size, expected",
    [
        (1000, ["proportion_z", "chi_square", "ks"]),
        (1001, ["jensen_shannon", "jensen_shannon", "wasserstein"]),
    ],
)
def test_drift_method_depends_on_baseline_size_and_cardinality(spark, size, expected):
    df = spark.range(size).selectExpr(
        "id % 2 AS of_2", "id % 5 AS of_5", "id % 6 AS of_6"
    )
    report_df = drift.drift_report(
        drift.field_statistics(drift.build_paired_counts(df, df, df.columns, []))
    )
    actual = [row[1:] for row in rows(report_df, "field_name", "test_name", "drifted")]
    assert actual == [(name, False) for name in expected]


def test_distances_to_fixed_baseline_match_brute_force(frame, many_ranges):
    rng = np.random.default_rng(8)
    baseline = 1e6 + rng.integers(0, 30, 90) / 2
    groups = {
        "same": baseline,
        "below": [5.0, 7.0],
        "above": [2e6],
        "mixed": 1e6 + rng.normal(8, 9, 37).round(),
    }
    current_df = frame(
        "g string, v double",
        [(name, float(v)) for name, values in groups.items() for v in values],
    )
    distances_df = wasserstein_to_baseline(
        frame("v double", list(baseline)), current_df, ["v"], ["g"]
    )
    actual = dict(rows(distances_df, "g", "distance"))
    expected = {
        name: compute_ks_and_wasserstein(baseline, values)[1] / baseline.std()
        for name, values in groups.items()
    }
    assert actual == pytest.approx(expected, rel=1e-9, abs=1e-12)


@pytest.mark.parametrize("offset", [0.0, 1e9])
def test_history_statistics_match_brute_force(frame, many_ranges, monkeypatch, offset):
    monkeypatch.setattr(history, "VALUES_PER_BATCH_AND_RANGE", 1)
    rng = np.random.default_rng(3)
    batch_specs = [(0, 30), (0, 50), (90, 1), (-50, 9), (20, 70)]
    batches = [
        offset + rng.integers(low, low + 40, size) / 4 for low, size in batch_specs
    ]
    records = [
        (str(i), value, row % 4 != 3)
        for i, batch in enumerate(batches)
        for row, value in enumerate(batch)
    ]
    df = frame("batch_id string, v double, kept boolean", records)
    actual = history.history_statistics(
        drift.count_field_values(
            df, ["v"], [], ["batch_id"], n_current=F.lit(True), n_kept=df.kept
        )
    )
    actual = rows(
        actual, "batch_id", "n_distinct", "ks", "area", "spread", "jensen_shannon"
    )
    assert len(actual) == len(batches) - 1
    for batch_id, *stats in actual:
        baseline = [
            value
            for other_id, value, in_history in records
            if in_history and other_id < batch_id
        ]
        current = batches[int(batch_id)]
        expected = (
            len({*baseline, *current}),
            *compute_ks_and_wasserstein(baseline, current),
            np.std(baseline),
            jensen_shannon(baseline, current),
        )
        assert stats == pytest.approx(expected, rel=1e-9)


def test_history_statistics_avoids_row_explosion_with_many_batches_of_distinct_values(
    spark, monkeypatch
):
    """Joining each batch to every earlier value would produce eight million rows."""
    df = spark.range(40_000).selectExpr(
        "id div 100 AS batch_id", "id * 7919 % 40000 AS v"
    )
    row_counts = []
    original_fn = history._distribution_gaps
    monkeypatch.setattr(
        history,
        "_distribution_gaps",
        lambda input_df: row_counts.append(input_df.count()) or original_fn(input_df),
    )
    counts_df = drift.count_field_values(
        df, ["v"], [], ["batch_id"], n_current=F.lit(True), n_kept=F.lit(True)
    )
    stats_df = history.history_statistics(counts_df)
    assert stats_df.agg(F.count("ks"), F.max("n_distinct")).first() == (399, 40_000)
    assert row_counts[0] < 42_000


def test_mistyped_fields_parse_as_null_without_reporting_missing_keys(frame):
    records = [
        '{"x": "2", "c": "a", "y": 1}',
        '{"x": true, "c": 5, "y": null}',
        '{"c": "None"}',
        '{"x": 1, "c": "a"',
    ]
    parsed_df = gating.parse_records(
        frame("i int, record string", list(enumerate(records))), "record", SPEC
    )
    expected = [
        (0, 2.0, "a", 1.0, ""),
        (1, None, None, None, ""),
        (2, None, None, None, "x,y"),
    ]
    assert rows(parsed_df) == [*expected, (3, None, None, None, "x,c,y")]


def test_gates_require_each_key_at_least_once_and_allow_20_percent_unlabelled(summary):
    labelled = {"x": 1, "c": "a", "y": 1}
    unlabelled = {"x": 1, "c": "a", "y": "None"}
    batches = {
        "fifth": [labelled] * 80 + [unlabelled] * 20,
        "more": [labelled] * 79 + [unlabelled] * 21,
        "null key": [{"y": 1, "c": "a"}, {"y": 1, "x": None}],
        "renamed": [{"y": 1, "X": 1}],
    }
    actual = rows(
        gating.evaluate_batch_gates(summary(batches), SPEC),
        "batch_id",
        "missing_keys",
        "passed",
    )
    assert actual == [
        ("fifth", "", True),
        ("more", "", False),
        ("null key", "", True),
        ("renamed", "c,x", False),
    ]


def test_retrain_decisions_handle_cold_start_and_exclude_failed_batches_from_history(
    summary,
):
    stable = [{"x": i % 10, "c": "ab"[i % 2], "y": 1} for i in range(100)]
    drifted = [{"x": 50 + i % 10, "c": "z", "y": 1} for i in range(100)]
    unlabelled = [{**record, "y": None} for record in drifted]
    batches = {
        "1": stable[:99],
        "2": stable[99:],
        "3": drifted + unlabelled,
        "4": stable,
        "5": drifted,
    }
    assert rows(gating.retrain_decisions(summary(batches), SPEC)) == [
        ("1", 99, 0, None, "cold_start", True),
        ("2", 1, 99, None, "cold_start", True),
        ("3", 200, 100, None, "failed_gate", False),
        ("4", 100, 100, 0, "stable", False),
        ("5", 100, 200, 2, "drift", True),
    ]


def test_category_seen_only_in_unlabelled_records_is_reported_as_new(summary):
    batches = {
        "1": [{"c": "a"}],
        "2": [{"c": "a"}, {"c": "b", "y": 1}],
        "3": [{"c": "a"}, {"c": "b"}, {"c": "B"}],
    }
    new_categories_df = drift.find_new_categories(
        summary(batches).filter("field_name = 'c'")
    )
    assert rows(new_categories_df) == [("3", "c", "B", 1), ("3", "c", "a", 1)]
