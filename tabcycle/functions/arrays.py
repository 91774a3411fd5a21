"""Array expressions."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def constant(value: Sequence | dict, data_type: str) -> Column:
    """Build an array or map literal that is sent to the JVM as one JSON string and constant-folded at planning time."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def count_at_most(sorted_values: Column, max_length: int, key: Column) -> Column:
    """Count the values <= `key` by binary search over up to `max_length` sorted values. Null input gives 0."""
    steps = [1 << power for power in reversed(range(max_length.bit_length()))]
    return F.aggregate(
        constant(steps, "array<int>"),
        F.lit(0),
        lambda acc, step: F.when(
            F.try_element_at(sorted_values, acc + step) <= key, acc + step
        ).otherwise(acc),
    )


def argmax(values: Column) -> Column:
    """Return the 0-based index of the first maximum."""
    return (F.array_position(values, F.array_max(values)) - 1).cast("int")


def first_set_flag(flags: Sequence[str]) -> Column:
    """Return the 1-based position of the first flag column that equals 1, or null if none does."""
    branches = " ".join(
        f"WHEN `{flag}` = 1 THEN {position}" for position, flag in enumerate(flags, 1)
    )
    return F.expr(f"CASE {branches} END")
