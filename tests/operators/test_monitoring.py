import math
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tabcycle.operators import monitoring
from tests.support import rows


def cast_timestamps_to_seconds(df):
    timestamp_cols = [name for name, data_type in df.dtypes if data_type == "timestamp"]
    return df.withColumns({name: F.col(name).cast("double") for name in timestamp_cols})


@pytest.fixture
def log(frame):
    """Return a factory that builds a synthetic inference log from (second, status, response_time_ms) rows."""

    def make_log(records):
        df = frame("second double, status string, response_time_ms double", records)
        constant_cols = {
            "model_name": F.lit("m"),
            "model_version": F.lit("1"),
            "prediction": F.lit(1.0),
        }
        return df.withColumns(
            {"inference_timestamp": F.timestamp_seconds("second"), **constant_cols}
        )

    return make_log


@pytest.fixture
def samples(frame):
    def make_samples(readings):
        df = frame("second double, sample_value double", readings)
        return df.withColumns(
            {"sampled_at": F.timestamp_seconds("second"), "series": F.lit("s")}
        )

    return make_samples


def test_window_includes_start_and_excludes_end(log):
    rates_df = monitoring.request_rate(
        log([(0, "a", 1), (59.999999, "a", 1), (60, "a", 1)]), "status", 60, 30
    )
    assert rows(cast_timestamps_to_seconds(rates_df), "window_start", "n_requests") == [
        (-30, 1),
        (0, 2),
        (30, 2),
        (60, 1),
    ]


def test_running_totals_span_days_and_latency_uses_only_successes(log):
    panel_df = monitoring.traffic_panel(
        log([(1, "success", 4), (2, None, 9), (86_400, "failed", 7)])
    )
    actual = rows(
        panel_df, "total_requests", "total_failed", "error_ratio", "mean_latency_ms"
    )
    assert actual == [(2, 0, 0.0, 4.0), (3, 1, 1.0, None)]


def test_latency_buckets_include_upper_bound_and_quantiles_interpolate(log):
    log_df = log([(0, "success", ms) for ms in (10, 11, 20, 21)] + [(0, "failed", 1)])
    buckets_df = monitoring.latency_buckets(log_df, [], 60, bounds=(5, 10, 20))
    assert rows(buckets_df, "bucket_no", "upper_ms", "n_at_most") == [
        (1, 5, 0),
        (2, 10, 1),
        (3, 20, 3),
        (4, None, 4),
    ]
    quantiles = {"p25": Fraction(1, 4), "p50": Fraction(1, 2), "p99": Fraction(99, 100)}
    assert rows(
        monitoring.latency_quantiles(log_df, quantiles, 60, 60, (5, 10, 20)), *quantiles
    ) == [(10.0, 15.0, 20.0)]


def test_recent_predictions_exclude_start_of_last_hour(log):
    recent_df = monitoring.count_recent_predictions(
        log([(0, "success", 1), (0.5, "success", 1), (3600, "failed", 1)])
    )
    assert rows(recent_df) == [("m", 1.0, 1)]


def test_empty_log_returns_no_rows(log):
    assert monitoring.request_summary(log([])).isEmpty()
    assert monitoring.count_recent_predictions(log([])).isEmpty()


def test_counter_rate_handles_duplicates_gaps_and_resets(samples):
    readings = [
        (0, 5),
        (0, 5),
        (70, 5),
        (80, math.nan),
        (20_000, 9),
        (20_000, 9),
        (20_015, 2),
    ]
    rates_df = cast_timestamps_to_seconds(
        monitoring.counter_rate(samples(readings), ["series"])
    )
    assert rows(rates_df, "window_start", "increase", "n_restarts") == [
        (60, 0, 0),
        (19_980, 6, 1),
    ]


def test_gauge_is_forward_filled_for_less_than_five_minutes(samples):
    steps_df = cast_timestamps_to_seconds(
        monitoring.gauge_last(
            samples([(0, 1), (601, 3), (630, 2), (650, None)]), ["series"]
        )
    )
    expected = [(second, 1) for second in range(0, 300, 60)] + [
        (second, 2) for second in range(660, 960, 60)
    ]
    assert rows(steps_df, "step_time", "sample_value") == expected
