"""Model input signatures and validation of inputs against the training schema."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tabcycle.errors import DataQualityError
from tabcycle.operators.requests import Field

_NUMERIC_TYPES = ("tinyint", "smallint", "int", "bigint", "float", "double", "decimal")


def _get_type_family(data_type: str) -> str:
    """Map all numeric types to "number" so they are interchangeable. Return other types unchanged."""
    return "number" if data_type.partition("(")[0] in _NUMERIC_TYPES else data_type


def require_inputs(df: DataFrame, input_types: Mapping[str, str]) -> None:
    """Raise `DataQualityError` listing any features that are missing from `df` or have an incompatible type."""
    actual_types, errors = dict(df.dtypes), []
    for name, expected_type in input_types.items():
        if name not in actual_types:
            errors.append(f"{name} is absent")
        elif _get_type_family(actual_types[name]) not in (
            _get_type_family(expected_type),
            "void",
        ):
            errors.append(
                f"{name} is {actual_types[name]} but was {expected_type} in training"
            )
    if errors:
        raise DataQualityError(
            f"The rows do not fit the model's input schema: {'; '.join(errors)}."
        )


def build_request_fields(input_types: Mapping[str, str]) -> list[Field]:
    """Convert the input schema to JSON request fields, all of which are required but nullable."""
    field_types = {
        name: "number" if _get_type_family(data_type) == "number" else "text"
        for name, data_type in input_types.items()
    }
    return [
        Field(name, field_type, nullable=True)
        for name, field_type in field_types.items()
    ]
