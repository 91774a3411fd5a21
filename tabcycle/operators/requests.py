"""Batch validation of JSON prediction requests."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabcycle.functions.records import STRICT_JSON, json_number, json_string
from tabcycle.operators.documents import parse_object
from tabcycle.runtime import evaluate_once

BAD_FIELDS = "bad_fields"
# Error codes reported in `bad_fields` when the request as a whole is malformed.
BAD_BODY, BAD_LENGTH = "body", "length"
ABSENT = "absent"
NULL = "null"
MISTYPED = "mistyped"


@dataclass(frozen=True)
class Field:
    """The schema of one request field. Numbers may be quoted; bounds are inclusive."""

    name: str
    kind: Literal["number", "whole", "text"]
    optional: bool = False
    default: float | str | None = None
    nullable: bool = False
    minimum: float | None = None
    maximum: float | None = None
    allowed: tuple[str, ...] = ()

    def typed(self, raw_value: Column) -> Column:
        """Convert a variant to the field's type. A missing key yields the default; a type mismatch yields null."""
        value = (
            json_string(raw_value) if self.kind == "text" else json_number(raw_value)
        )
        return (
            value
            if self.default is None
            else F.coalesce(value, F.when(raw_value.isNull(), self.default))
        )

    def accepts(self, raw_value: Column, value: Column) -> Column:
        """Return whether the raw variant and its typed `value` satisfy the field's constraints."""
        is_valid = value.isNotNull()
        if self.kind == "whole":
            is_valid &= value % 1 == 0
        if self.minimum is not None:
            is_valid &= value >= self.minimum
        if self.maximum is not None:
            is_valid &= value <= self.maximum
        if self.allowed:
            is_valid &= value.isin(*self.allowed)
        if self.nullable:
            is_valid |= F.is_variant_null(raw_value)
        return is_valid | raw_value.isNull() if self.optional else is_valid


def _variant_field_ddl(fields: Sequence[Field]) -> list[str]:
    return [f"`{field.name}`: variant" for field in fields]


def _validate_fields(
    df: DataFrame,
    fields: Sequence[Field],
    raw_values: Sequence[Column],
    shape_error: Column,
) -> DataFrame:
    """Add a typed column per field, plus `bad_fields`: the invalid field names in alphabetical order, or ''."""
    pairs = sorted(zip(fields, raw_values, strict=True), key=lambda pair: pair[0].name)
    typed_df = df.withColumns(
        {field.name: field.typed(value) for field, value in pairs}
    )
    invalid_names = [
        F.when(~field.accepts(value, F.col(field.name)), field.name)
        for field, value in pairs
    ]
    return typed_df.withColumn(
        BAD_FIELDS, F.coalesce(shape_error, F.concat_ws(",", *invalid_names))
    ).drop("_sent")


def _with_member(df: DataFrame, body_col: str, key: str, data_type: str) -> DataFrame:
    """Parse the body's object or array under `key` into `_sent`; null if the key's last value has the wrong type."""
    # With duplicate keys, a typed parse would skip a last value of the wrong type and keep an earlier one.
    last_value = F.from_json(body_col, f"`{key}` string", STRICT_JSON)[key]
    has_expected_type = last_value.startswith(
        "[" if data_type.startswith("array") else "{"
    )
    parsed_df = parse_object(df, F.col(body_col), [f"`{key}`: {data_type}"], "_sent")
    return evaluate_once(
        parsed_df, "_sent", F.when(has_expected_type, F.col("_sent")[key])
    )


def _with_fields(
    df: DataFrame, body_col: str, fields: Sequence[Field], inside: str | None
) -> DataFrame:
    if inside is None:
        return parse_object(df, F.col(body_col), _variant_field_ddl(fields), "_sent")
    return _with_member(
        df, body_col, inside, f"struct<{', '.join(_variant_field_ddl(fields))}>"
    )


def validate_requests(
    df: DataFrame, body_col: str, fields: Sequence[Field], inside: str | None = None
) -> DataFrame:
    """Validate requests whose fields are in a JSON object, either top-level or nested under the key `inside`."""
    raw_values = [F.col("_sent")[field.name] for field in fields]
    return _validate_fields(
        _with_fields(df, body_col, fields, inside),
        fields,
        raw_values,
        F.when(F.isnull("_sent"), BAD_BODY),
    )


def add_field_states(
    df: DataFrame, body_col: str, fields: Sequence[Field], inside: str | None = None
) -> DataFrame:
    """Add `states`, which maps each field to ABSENT, NULL or MISTYPED, or to null if it has the expected type."""

    def get_state(field: Field) -> Column:
        raw_value = F.col("_sent")[field.name]
        missing_state = F.when(raw_value.isNull(), ABSENT).when(
            F.is_variant_null(raw_value), NULL
        )
        return missing_state.when(field.typed(raw_value).isNull(), MISTYPED)

    states = F.map_from_arrays(
        F.lit([field.name for field in fields]), F.array(*map(get_state, fields))
    )
    return (
        _with_fields(df, body_col, fields, inside)
        .withColumn("states", states)
        .drop("_sent")
    )


def validate_positional(
    df: DataFrame, body_col: str, fields: Sequence[Field], inside: str
) -> DataFrame:
    """Validate requests that contain an array with exactly one value per field, in field order."""
    values = F.col("_sent")
    shape_error = F.when(values.isNull(), BAD_BODY).when(
        F.size(values) != len(fields), BAD_LENGTH
    )
    raw_values = [F.get(values, position) for position in range(len(fields))]
    return _validate_fields(
        _with_member(df, body_col, inside, "array<variant>"),
        fields,
        raw_values,
        shape_error,
    )


def validate_instances(
    df: DataFrame, body_col: str, fields: Sequence[Field], inside: str
) -> DataFrame:
    """Explode and validate each request's array of objects, giving one row per element with a 1-based `instance_no`.

    A malformed request yields a single row with a null `instance_no`; an empty array yields no rows.
    The body column is dropped to avoid duplicating it for every element.
    """
    instances = F.col("_sent")
    exploded_df = (
        _with_member(
            df,
            body_col,
            inside,
            f"array<struct<{', '.join(_variant_field_ddl(fields))}>>",
        )
        .filter(instances.isNull() | (F.size(instances) > 0))
        .select(
            *df.drop(body_col).columns,
            F.posexplode_outer(instances).alias("instance_no", "_sent"),
        )
        .withColumn("instance_no", F.col("instance_no") + 1)
    )
    raw_values = [F.col("_sent")[field.name] for field in fields]
    return _validate_fields(
        exploded_df, fields, raw_values, F.when(F.isnull("instance_no"), BAD_BODY)
    )
