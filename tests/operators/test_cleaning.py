import math
from datetime import UTC, datetime

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tabcycle.operators import cleaning, relational
from tests.support import column, rows


def test_select_features_uses_requested_columns_or_falls_back_to_non_excluded(frame):
    df = frame("id int, a int, b int, label int", [])
    assert cleaning.select_features(df, ["b", "absent", "id"], ["id", "label"]) == ["b"]
    assert cleaning.select_features(df, ["absent"], ["id", "label"]) == ["a", "b"]


def test_category_holdout_excludes_nulls(frame):
    remaining_df, holdout_df = cleaning.hold_out_category(
        frame("c string", ["a", "b", None]), "c", "a"
    )
    assert (rows(remaining_df), rows(holdout_df)) == ([(None,), ("b",)], [("a",)])


def test_nullify_sentinels_requires_exact_match(frame):
    df = frame(
        "i int, t string, x double",
        [(0, "NA", math.nan), (1, "na", math.inf), (2, " NA", 1.0)],
    )
    assert rows(cleaning.nullify_sentinels(df, ["NA"])) == [
        (0, None, None),
        (1, "na", None),
        (2, " NA", 1.0),
    ]


def test_trims_column_names_and_values_and_truncates_strings(frame):
    trimmed_df = cleaning.trim_strings(
        frame("` t ` string, n int", [("\tabcd ", 12345), (None, None)])
    )
    assert trimmed_df.columns == ["t", "n"]
    assert rows(cleaning.stringify(trimmed_df, ["t", "n"], 3)) == [
        ("", ""),
        ("abc", "123"),
    ]


def test_dedup_keeps_first_row_and_treats_nulls_as_equal(frame):
    df = frame(
        "a int, b int, v string",
        [(2, 1, None), (1, 9, None), (1, 5, "x"), (1, 4, "x"), (0, 0, "X")],
    )
    assert rows(cleaning.dedup_rows(df, ["a", "b"])) == [
        (0, 0, "X"),
        (1, 4, "x"),
        (1, 9, None),
    ]


def test_column_with_any_non_numeric_value_is_inferred_as_categorical(frame):
    df = frame(
        "a string, b string, c string",
        [("1", "2", None), ("", "NaN", ""), (" 3e1", "90d", None)],
    )
    assert rows(cleaning.infer_column_roles(df, ["a", "b", "c"])) == [
        (1, "a", "numeric", 1, 2, 0, None),
        (2, "b", "categorical", 0, 1, 2, "90d"),
        (3, "c", "numeric", 3, 0, 0, None),
    ]


def test_positional_to_columns_drops_short_rows_and_truncates_long_rows(frame):
    df = frame("cells array<string>", [["a"], ["b", None], ["c", "d", "e"], None])
    assert rows(cleaning.positional_to_columns(df, "cells", ["x", "y"])) == [
        ("b", None),
        ("c", "d"),
    ]
    assert rows(
        cleaning.positional_to_columns(df, "cells", ["x", "y"], exact=True)
    ) == [("b", None)]


def test_decode_one_hot_uses_first_set_flag(frame):
    df = frame(
        "i int, f1 int, f2 int, f3 int",
        [(0, 0, 1, 1), (1, None, 2, 1), (2, 0, 0, None)],
    )
    codes = {"f1": "one", "f2": "two", "f3": "three"}
    assert rows(cleaning.decode_one_hot(df, "code", codes)) == [
        (0, "two"),
        (1, "three"),
        (2, "one"),
    ]
    with pytest.raises(SparkRuntimeException, match="no code flag"):
        cleaning.decode_one_hot(df, "code", codes, require_flag=True).collect()


@pytest.mark.parametrize(
    "labels, targets",
    [
        ([None, "no", "yes", "no"], [None, 1, 0, 1]),
        (["NO", "<30", "other", ">30", None], [0, 1, 0, 0, None]),
        (["c", "a", None, "b", "a"], [0, 1, None, 2, 1]),
        ([None], [None]),
    ],
)
def test_normalize_target_selects_encoding_from_observed_labels(frame, labels, targets):
    df = frame("i int, label string", list(enumerate(labels)))
    normalized_df = cleaning.normalize_target(
        df, "label", "i", ["<30", ">30", "NO"], "<30", "target"
    )
    assert column(normalized_df, "target", "i") == targets


def test_request_metadata_is_deterministic_with_distinct_ids_per_key(frame):
    df = frame(
        "k int, at timestamp",
        [(k, datetime(2026, 1, 1, tzinfo=UTC)) for k in (1, 2, 1)],
    )
    metadata = rows(
        cleaning.add_request_metadata(df, "at", ["k"]).distinct(),
        "logged_at",
        "request_id",
    )
    assert [row[0] for row in metadata] == ["2026-01-01T00:00:00.000000Z"] * 2
    assert metadata[0][1] != metadata[1][1]
    assert metadata[0][1].startswith("1767225600000-")


def test_clean_rows_are_matched_to_their_raw_batch(frame):
    raw_df = frame("raw_id int, batch_id string", [(1, "a"), (2, "b")])
    clean_df = frame("raw_id int", [1, 2, 3, None])
    assert rows(relational.get_batch_rows(clean_df, raw_df, "a")) == [(1,)]
    assert rows(relational.history_excluding_batch(clean_df, raw_df, "a")) == [
        (2,),
        (3,),
    ]


def test_batches_are_unioned_by_column_name(frame):
    batches = [frame("a int, b int", [(1, 2)]), frame("b int, a int", [(2, 1), (4, 3)])]
    assert rows(relational.union_batches(batches)) == [(1, 2), (1, 2), (3, 4)]
    assert rows(relational.union_batches(batches, distinct=True)) == [(1, 2), (3, 4)]


def test_unknown_class_codes_decode_to_numeric_strings(frame):
    label_col = relational.decode_labels(F.col("code"), {0: "a"})
    df = frame("code double", [-2.0, 0.0, 0.5, 7.0]).withColumn("name", label_col)
    assert column(df, "name", "code") == ["-2", "a", None, "7"]


def test_dedup_treats_zero_and_negative_zero_as_equal(frame):
    df = frame(
        "a int, b int, x string", [(1, 1, "-0"), (1, 2, "0.0"), (1, 3, "1e-999")]
    )
    assert rows(
        cleaning.dedup_rows(cleaning.coerce_numeric(df, ["x"]), ["a", "b"])
    ) == [(1, 1, 0.0)]
