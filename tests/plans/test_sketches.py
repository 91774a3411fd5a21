"""Test approximate reports on synthetic tables against exact results computed in Python."""

import json
import math
import random
from datetime import UTC, datetime, timedelta

import pytest

from tabcycle.plans.encounters.exploration import approx_column_cardinality
from tabcycle.plans.encounters.schema import COLUMN_TYPES
from tabcycle.plans.listings.exploration import approx_listing_quartiles
from tabcycle.plans.serving.panels import approx_latency_percentiles
from tests.support import rows

NOON = datetime(2026, 1, 1, 12, tzinfo=UTC)


def assert_ranks_within(estimates, values, quantiles, rank_error):
    sorted_values, n = sorted(values), len(values)
    for estimate, q in zip(estimates, quantiles, strict=True):
        min_rank = max(math.floor((q - rank_error) * n), 1)
        max_rank = min(math.ceil((q + rank_error) * n) + 1, n)
        assert sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def test_latency_percentiles_use_only_successful_requests_per_hour(spark, data_dir):
    rng = random.Random(1)
    latencies = [rng.lognormvariate(3, 1) for _ in range(20_000)] + [0.0] * 50
    records = [
        ("m", NOON + timedelta(seconds=i % 3600), "success", ms)
        for i, ms in enumerate(latencies)
    ]
    records += [("m", NOON, status, 1e9) for status in (None, "failed", "Success")]
    records += [("m", NOON - timedelta(microseconds=1), "success", 7.0)]
    schema = "model_name string, inference_timestamp timestamp, status string, response_time_ms double"
    previous_hour_row, noon_row = rows(
        approx_latency_percentiles(spark, data_dir("inference_log", schema, records))
    )
    assert previous_hour_row[2:] == (1, 7.0, 7.0, 7.0, 7.0)
    assert (noon_row[2], noon_row[-1]) == (len(latencies), max(latencies))
    assert_ranks_within(noon_row[3:-1], latencies, (0.5, 0.95, 0.99), 0.002)


def test_listing_quartiles_skip_non_numeric_values_and_label_missing_state_unknown(
    spark, data_dir
):
    rng = random.Random(2)
    prices = [rng.paretovariate(1) for _ in range(10_000)]
    records = [
        json.dumps({"state": "a", "price": rng.choice([price, str(price)])})
        for price in prices
    ]
    records += [
        '{"state": "a", "price": "NaN"}',
        '{"state": "a", "price": 1',
        '{"state": "None", "acre_lot": " 2 "}',
    ]
    raw_rows = [(i, "b", record) for i, record in enumerate(records)]
    input_dir = data_dir(
        "listing_records",
        "raw_id bigint, batch_id string, record_data string",
        raw_rows,
    )
    known_row, unknown_row = rows(approx_listing_quartiles(spark, input_dir))
    assert unknown_row == ("unknown", "acre_lot", 1, *[2.0] * 5)
    assert (*known_row[:4], known_row[-1]) == (
        "a",
        "price",
        len(prices),
        min(prices),
        max(prices),
    )
    assert_ranks_within(known_row[4:-1], prices, (0.25, 0.5, 0.75), 0.005)


def test_cardinality_is_case_and_whitespace_sensitive_and_excludes_missing_markers(
    spark, data_dir
):
    races = [None, "", "?", " ?", "x", "X"]
    encounters = [
        {"encounter_id": 2**62 + i // 2, "race": races[i % 6], "weight": "?"}
        for i in range(12_000)
    ]
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in COLUMN_TYPES.items()
    )
    input_dir = data_dir(
        "encounters",
        schema,
        [tuple(map(encounter.get, COLUMN_TYPES)) for encounter in encounters],
    )
    actual = {
        name: counts
        for name, *counts in rows(approx_column_cardinality(spark, input_dir))
    }
    assert actual["encounter_id"] == [12_000, pytest.approx(6000, rel=0.05)]
    assert (actual["race"], actual["weight"], len(actual)) == (
        [6000, 3],
        [0, 0],
        len(COLUMN_TYPES),
    )
