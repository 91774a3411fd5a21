import pytest
from tabcycle.operators import features
from tests.support import column, rows


def test_imputation_uses_exact_statistics_and_skips_all_null_columns(frame):
    data = [
        (1, "b", None),
        (2, "a", None),
        (3, "b", None),
        (10, "a", None),
        (None, None, None),
    ]
    df = frame("n int, t string, empty int", data)
    assert features.fit_means(df, ["n", "empty"]) == {"n": 4.0}
    fill_values = features.fit_medians(df, ["n", "empty"]) | features.fit_modes(
        df, ["t"]
    )
    assert fill_values == {"n": 2.5, "t": "a"}
    assert (2.5, "a", None) in rows(features.impute(df, fill_values))


def test_scaling_uses_population_stddev_and_unit_scale_for_constant_columns(frame):
    scales = features.fit_scales(
        frame("x double, c double", [(1.0, 0.1), (3.0, 0.1)] * 3), ["x", "c"]
    )
    assert scales == {"x": (2.0, pytest.approx(1.0)), "c": (0.1, 0.0)}
    scaled_df = features.standard_scale(
        frame("x double, c double", [(5.0, 2.1)]), scales
    )
    assert tuple(scaled_df.first()) == pytest.approx((3.0, 2.0))


def test_constant_and_single_row_batches_are_not_scaled(frame):
    df = frame(
        "batch int, x double",
        [(1, 1.0), (1, 2.0), (1, 3.0), (2, 0.1), (2, 0.1), (2, 0.1), (3, 7.0)],
    )
    assert column(features.zscore_per_batch(df, ["x"], "batch"), "x", "batch") == [
        -1.0,
        0.0,
        1.0,
        0.1,
        0.1,
        0.1,
        7.0,
    ]
