"""Expressions for serializing rows to JSON and extracting JSON values from variants."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabcycle.functions.numbers import to_number

# Spark accepts single quotes and unquoted NaN by default; JSON allows neither.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def pack_json(columns: Sequence[str]) -> Column:
    """Serialize the columns as one JSON object with sorted keys and explicit nulls."""
    return F.to_json(
        F.struct(*sorted(columns)), {"ignoreNullFields": "false", "timeZone": "UTC"}
    )


def row_fingerprint(columns: Sequence[str]) -> Column:
    """Return a SHA-256 row hash that matches only for rows that are equal in all the given columns."""
    return F.sha2(pack_json(columns), 256)


def json_string(value: Column) -> Column:
    """Extract a JSON string from a variant, or return null for any other type."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def json_number(value: Column) -> Column:
    """Extract a finite number, quoted or unquoted, from a variant, or return null for any other value."""
    return to_number(value.try_cast("string"))


def deduplicate_map_keys(json_map: Column) -> Column:
    """Deduplicate the keys of a parsed JSON map, keeping each key's first position and last value."""
    keys = F.map_keys(json_map)
    distinct_keys = F.array_distinct(keys)

    def get_last_value(key: Column) -> Column:
        return F.element_at(
            F.map_values(json_map), -F.array_position(F.reverse(keys), key).cast("int")
        )

    deduplicated = F.map_from_arrays(
        distinct_keys, F.transform(distinct_keys, get_last_value)
    )
    return F.when(F.size(distinct_keys) < F.size(keys), deduplicated).otherwise(
        json_map
    )
