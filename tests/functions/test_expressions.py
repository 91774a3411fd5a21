import csv
import json
import math
from bisect import bisect_right
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from tabcycle.functions import arrays, numbers, records, tails, times
from tests.support import column


@pytest.fixture
def apply(frame):
    """Evaluate a column expression on each value and return the results in input order."""

    def evaluate(expr_fn, data_type, values):
        df = frame(f"i int, x {data_type}", list(enumerate(values)))
        return column(df.withColumn("y", expr_fn(F.col("x"))), "y", "i")

    return evaluate


def test_to_number_parses_only_finite_decimals(apply):
    valid = {
        "12": 12.0,
        " +3.5 ": 3.5,
        "-.5": -0.5,
        "7.": 7.0,
        "1E3": 1000.0,
        "1e-999": 0.0,
    }
    invalid = [
        "NaN",
        "Infinity",
        "1e999",
        "1,250",
        "90d",
        "3f",
        "0x1p3",
        "true",
        "",
        " ",
        ".",
        "5\n",
        "\t5",
        "٣",
        None,
    ]
    assert apply(numbers.to_number, "string", [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_finite_converts_nan_and_infinity_to_null(apply):
    assert apply(
        numbers.finite, "double", [1.5, math.nan, math.inf, -math.inf, None]
    ) == [1.5, None, None, None, None]


def test_adjust_numeric_scales_offsets_and_rounds_half_to_even(apply):
    assert apply(
        lambda x: numbers.adjust_numeric(x, scale=0.5, digits=0), "double", [5.0, 7.0]
    ) == [2.0, 4.0]
    assert apply(
        lambda x: numbers.adjust_numeric(x, offset=-1), "int", [1, 7, None]
    ) == [0, 6, None]


def test_floor_div_is_exact_beyond_double_precision(apply):
    assert apply(lambda x: numbers.floor_div(x, 3), "bigint", [2**62 + 2]) == [
        (2**62 + 2) // 3
    ]


@pytest.mark.parametrize("known", [[], [3], [1, 3, 3, 8], list(range(0, 14, 2))])
def test_binary_search_matches_bisect(apply, known):
    keys = list(range(-1, 15))
    actual = apply(
        lambda x: arrays.count_at_most(
            arrays.constant(known, "array<int>"), len(known), x
        ),
        "int",
        keys,
    )
    assert actual == [bisect_right(known, key) for key in keys]


def test_timestamps_are_rounded_and_formatted_in_utc(apply):
    timestamps = [
        datetime(2026, 1, 31, 8, 5, 9, 120000, UTC),
        datetime(1969, 12, 31, 23, 59, 0, 0, UTC),
    ]
    assert apply(times.iso_utc, "timestamp", [timestamps[0], None]) == [
        "2026-01-31T08:05:09.120000Z",
        None,
    ]
    floors = apply(
        lambda x: times.iso_utc(times.floor_time(x, times.HOUR)),
        "timestamp",
        timestamps,
    )
    assert floors == ["2026-01-31T08:00:00.000000Z", "1969-12-31T23:00:00.000000Z"]
    ceilings = apply(
        lambda x: times.iso_utc(times.ceil_time(x, times.MINUTE)),
        "timestamp",
        timestamps,
    )
    assert ceilings == ["2026-01-31T08:06:00.000000Z", "1969-12-31T23:59:00.000000Z"]


def test_pack_json_preserves_nulls_and_fingerprints_distinguish_rows(frame):
    df = frame(
        "b string, a string",
        [("x", None), (None, "x"), ("x", ""), ("", "x"), ("x", "null"), ("x", None)],
    )
    assert list(
        json.loads(df.select(records.pack_json(["b", "a"])).first()[0]).items()
    ) == [("a", None), ("b", "x")]
    assert df.select(records.row_fingerprint(["a", "b"])).distinct().count() == 5


def chi_square_sf_even_dof(statistic, dof):
    x = statistic / 2
    return sum(
        math.exp(j * math.log(x) - x - math.lgamma(j + 1)) for j in range(dof // 2)
    )


def test_chi_square_tail_matches_reference_values_and_closed_form(frame):
    cases = [
        (3.841458820694124, 1, 0.05),
        (11.070497693516351, 5, 0.05),
        (0.0, 3, 1.0),
        (5.0, 0, 1.0),
        (1e9, 7, 0.0),
    ]
    for dof in (2, 10, 300, 20_000):
        for z_score in (-0.9, 0, 1, 6):
            statistic = dof + z_score * math.sqrt(2 * dof)
            cases.append((statistic, dof, chi_square_sf_even_dof(statistic, dof)))
    df = frame("statistic double, degrees int, expected double", cases)
    for row in df.withColumn(
        "tail", tails.chi_square_tail(F.col("statistic"), F.col("degrees"))
    ).collect():
        assert row.tail == pytest.approx(row.expected, rel=1e-9, abs=0)


def test_normal_and_kolmogorov_tails_match_known_values(apply):
    z_scores = [0.0, 0.01, -1.0, 1.7, 1.96, 6.0]
    expected = [math.erfc(abs(z) / math.sqrt(2)) for z in z_scores]
    assert apply(tails.normal_two_sided_tail, "double", z_scores) == pytest.approx(
        expected, rel=1e-10, abs=0
    )
    ks_cases = {
        0.0: 1.0,
        0.16: 1.0,
        0.5: 0.9639452436648751,
        1.0: 0.26999967167735456,
        1.3580986393225505: 0.05,
    }
    assert apply(tails.kolmogorov_tail, "double", list(ks_cases)) == pytest.approx(
        list(ks_cases.values()), rel=1e-9
    )
