import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabcycle.operators import profiling
from tests.support import rows


def test_summary_statistics_match_numpy(frame, many_ranges):
    rng = np.random.default_rng(3)
    groups = {
        "ties": rng.integers(0, 9, 201),
        "offset": 1e9 + rng.normal(size=100),
        "constant": np.full(7, 0.1),
    }
    records = [
        (name, float(x)) for name, values in groups.items() for x in [*values, math.nan]
    ]
    df = frame("g string, x double", [*records, ("one", 4.0), ("none", None)])
    stats = {
        row[0]: row[2:] for row in rows(profiling.describe_numeric(df, ["x"], ["g"]))
    }
    for name, values in groups.items():
        counts = (len(values), 1, len(set(values)))
        quantiles = np.quantile(values, [0, 0.25, 0.5, 0.75, 1])
        assert stats[name] == pytest.approx(
            (*counts, values.mean(), values.std(ddof=1), *quantiles), rel=1e-12
        )
    assert stats["constant"][4] == 0
    assert stats["one"] == (1, 0, 1, 4.0, None, *[4.0] * 5)
    assert stats["none"] == (0, 1, 0, *[None] * 7)


def test_histogram_bins_are_left_closed_and_last_bin_includes_max(frame):
    df = frame(
        "x int, c int, none int", [(x, 5, None) for x in (0, 1, 2, 2, 3, 6, None)]
    )
    assert rows(profiling.histogram(df, ["x", "c", "none"], bins=2)) == [
        ("c", 1, 4.5, 5.0, 0),
        ("c", 2, 5.0, 5.5, 7),
        ("x", 1, 0.0, 3.0, 4),
        ("x", 2, 3.0, 6.0, 2),
    ]


def test_correlations_use_pairwise_complete_rows(frame):
    df = frame(
        "a int, b int, c int", [(1, 9, 4), (2, 7, 4), (4, 1, None), (None, 3, 8)]
    )
    matrix = {
        row[:2]: row[2:]
        for row in rows(profiling.correlation_matrix(df, ["a", "b", "c"]))
    }
    assert len(matrix) == 9
    assert (
        matrix["a", "b"]
        == matrix["b", "a"]
        == (3, pytest.approx(np.corrcoef([1, 2, 4], [9, 7, 1])[0, 1]))
    )
    assert matrix["a", "c"] == (2, None)
    assert matrix["c", "c"] == (3, 1.0)


def test_correlation_ranking_breaks_ties_by_column_name(frame):
    df = frame(
        "y int, up int, down int, weak int, flat int",
        [(1, 1, 3, 1, 0), (2, 2, 2, 3, 0), (3, 3, 1, 2, 0)],
    )
    ranking_df = profiling.rank_target_correlations(
        df, ["up", "down", "weak", "flat"], "y"
    )
    assert rows(ranking_df, "corr_rank", "column_name") == [
        (1, "down"),
        (2, "up"),
        (3, "weak"),
    ]


def test_empty_input_returns_one_row_per_column(frame):
    df = frame("a int", [])
    assert rows(profiling.cardinality(df, ["a"])) == [("a", 0, 0, 0)]
    assert rows(profiling.approx_cardinality(df, ["a"])) == [("a", 0, 0)]
    assert rows(profiling.correlation_matrix(df, ["a"])) == [("a", "a", 0, None)]
    assert rows(profiling.integer_totals(df, ["a"])) == [
        ("a", 0, 0, 0, None, None, None)
    ]


def test_sketches_stay_within_error_bounds(spark):
    df = spark.range(200_000).select(
        "id", (F.col("id") % 7).cast("string").alias("few")
    )
    estimates = dict(
        rows(
            profiling.approx_cardinality(df, ["id", "few"]),
            "column_name",
            "approx_distinct",
        )
    )
    assert estimates == {"id": pytest.approx(200_000, rel=0.05), "few": 7}
    sketch = profiling.approx_quantiles(
        df, ["id"], [], profiling.QUARTILES, rank_error=0.001
    ).first()
    assert (sketch.min_value, sketch.max_value) == (0, 199_999)
    assert (sketch.q25, sketch.q50, sketch.q75) == pytest.approx(
        (50_000, 100_000, 150_000), abs=200
    )
