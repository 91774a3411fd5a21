"""Tests for JSON parsing and validation. The malformed JSON samples are synthetic."""

import pytest
from pyspark.sql import functions as F

from tabcycle.errors import DataQualityError
from tabcycle.operators import documents, validation
from tabcycle.operators.requests import (
    Field,
    validate_instances,
    validate_positional,
    validate_requests,
)
from tests.support import column, get_physical_plan, rows

INVALID_JSON_OBJECTS = [
    '{"a": 1} x',
    '{"a": 1}, {"a": 2}]',
    '[{"a": 1}]',
    '{"a": 1',
    "{'a': 1}",
    '{"a": NaN}',
    "null",
    "",
    None,
]
INVALID_JSON_OBJECTS += ['{"a": 5},{"_end_of_text_":"1"}] junk']


@pytest.fixture
def bodies(frame):
    return lambda payloads: frame("i int, body string", list(enumerate(payloads)))


def test_parses_only_valid_json_objects_and_keeps_last_duplicate_key(bodies):
    df = bodies([' {"a": 1, "a": 2}\n', '{"A": 1}', *INVALID_JSON_OBJECTS])
    parsed_df = documents.parse_members(
        documents.parse_object(df, F.col("body"), ["a: int"], "o"), F.col("body"), "m"
    )
    assert column(parsed_df, "o.a", "i") == [2] + [None] * (
        1 + len(INVALID_JSON_OBJECTS)
    )
    assert column(parsed_df, "m", "i") == [{"a": "2"}, {"A": "1"}] + [None] * len(
        INVALID_JSON_OBJECTS
    )


def test_filter_on_parsed_fields_does_not_reparse_json(spark):
    df = spark.range(3).select(F.to_json(F.struct("id")).alias("body"))
    parsed_df = (
        documents.parse_object(df, F.col("body"), ["id: int"], "o")
        .filter("o.id > 0")
        .select("o.id")
    )
    assert get_physical_plan(parsed_df).count("from_json") == 1


def test_discovered_keys_flatten_to_distinct_columns(frame):
    records = [
        '{"city": "a", "City": "b", "x.y": null}',
        '{"city": "z", "city": null, "batch": [1]}',
        "{}",
        "[]",
    ]
    df = frame(
        "batch int, record string", list(zip([1, 1, 2, 2], records, strict=True))
    )
    keys, coverage_df = documents.key_coverage(df, "record", "batch")
    assert keys == ["City", "batch", "city", "x.y"]
    first_batch = [
        (1, "City", 2, 1, 1),
        (1, "batch", 2, 1, 1),
        (1, "city", 2, 2, 1),
        (1, "x.y", 2, 1, 0),
    ]
    assert rows(coverage_df) == first_batch + [(2, key, 2, 0, 0) for key in keys]
    flat_df = documents.flatten_json(df, "record", keys).filter("batch = 1")
    assert rows(flat_df, "city", "City_2", "batch_2", "x_y") == [
        (None, None, "[1]", None),
        ("a", "b", None, None),
    ]


def test_validates_type_range_and_presence_of_named_fields(bodies):
    fields = [
        Field("size", "number", optional=True, default=5.0, minimum=1, maximum=10),
        Field("kind", "text", allowed=("a", "b")),
        Field("count", "whole", optional=True, nullable=True),
    ]
    cases = {
        '{"kind": "a", "other": 1}': (5.0, ""),
        '{"kind": "b", "size": " 10 ", "count": null}': (10.0, ""),
        '{"kind": "a", "size": null, "count": 2.0}': (None, "size"),
        '{"kind": "A", "size": 10.01, "count": 2.5}': (10.01, "count,kind,size"),
        '{"kind": 1, "size": true}': (None, "kind,size"),
        '{"size": [1]}': (None, "kind,size"),
        **dict.fromkeys(INVALID_JSON_OBJECTS, (5.0, "body")),
    }
    validated_df = validate_requests(bodies(cases), "body", fields)
    assert [row[1:] for row in rows(validated_df, "i", "size", "bad_fields")] == list(
        cases.values()
    )


def test_nested_fields_must_be_in_an_object(bodies):
    payloads = [
        '{"f": {"x": null}}',
        '{"f": {}}',
        '{"f": "{\\"x\\": 1}"}',
        '{"f": [{"x": 1}]}',
        '{"f": ""}',
        '{"x": 1}',
    ]
    validated_df = validate_requests(
        bodies(payloads), "body", [Field("x", "number", nullable=True)], inside="f"
    )
    assert column(validated_df, "bad_fields", "i") == [
        "",
        "x",
        "body",
        "body",
        "body",
        "body",
    ]


def test_positional_values_require_exact_length(bodies):
    payloads = [
        '{"f": ["1", "a"]}',
        '{"f": [1]}',
        '{"f": [1, "a", 2]}',
        '{"f": [null, 2]}',
        '{"f": "[1]"}',
        '{"f": null}',
    ]
    validated_df = validate_positional(
        bodies(payloads), "body", [Field("x", "number"), Field("t", "text")], "f"
    )
    assert column(validated_df, "bad_fields", "i") == [
        "",
        "length",
        "length",
        "t,x",
        "body",
        "body",
    ]


def test_instances_are_numbered_and_validated_individually(bodies):
    payloads = [
        '{"f": [{"x": 1}, {"x": "no"}, null]}',
        '{"f": []}',
        '{"f": {"x": 1}}',
        '{"f": [{"x": 1}, 7, {"x": 2}]}',
    ]
    validated_df = validate_instances(
        bodies(payloads), "body", [Field("x", "number")], "f"
    )
    expected = [
        (0, 1, ""),
        (0, 2, "x"),
        (0, 3, "x"),
        (2, None, "body"),
        (3, None, "body"),
    ]
    assert rows(validated_df, "i", "instance_no", "bad_fields") == expected


def test_duplicate_envelope_key_uses_last_value(bodies):
    payloads = [
        '{"f": [{"x": 1}], "f": 5}',
        '{"f": 5, "f": [{"x": 1}]}',
        '{"f": [{"x": 1}], "f": null}',
    ]
    validated_df = validate_instances(
        bodies(payloads), "body", [Field("x", "number")], "f"
    )
    assert column(validated_df, "bad_fields", "i") == ["body", "", "body"]


def test_null_ratio_check_passes_at_exactly_20_percent(frame):
    df = frame(
        "gaps int, x int",
        [
            (n_nulls, None if i < n_nulls else i)
            for n_nulls in (20, 21)
            for i in range(100)
        ],
    )
    assert column(
        validation.check_null_ratio(df, ["x"], by=["gaps"]), "passed", "gaps"
    ) == [True, False]


def test_min_rows_check_fails_for_expected_batch_with_no_rows(frame):
    checks_df = validation.check_min_rows(
        frame("batch int", [1] * 99 + [2] * 100), frame("batch int", [1, 2, 3]), 100
    )
    assert rows(checks_df, "batch", "observed", "passed") == [
        (1, 99, False),
        (2, 100, True),
        (3, 0, False),
    ]


@pytest.mark.parametrize(
    "labels, fault",
    [([], "rows"), (["a", "a"], "classes"), (["a", "b", None], "null_labels")],
)
def test_invalid_target_raises_data_quality_error(frame, labels, fault):
    with pytest.raises(DataQualityError, match=fault):
        validation.require_checks_pass(
            validation.check_target(frame("label string", labels), "label")
        )
