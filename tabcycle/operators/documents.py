"""Strict parsing of JSON string columns, and flattening of records with an unknown schema."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabcycle.functions.arrays import constant
from tabcycle.functions.records import STRICT_JSON, deduplicate_map_keys
from tabcycle.runtime import checkpoint, collect_bounded, evaluate_once

MAX_COLUMNS = 10_000

# Spark stops parsing after the first JSON value and ignores trailing content. To detect it, the input
# is parsed as the first element of a two-element array whose second element, a sentinel, must be intact.
# The sentinel holds a hash of the input, so the input cannot spoof it.
_END_SENTINEL = "_end_of_text_"


def _parse_json_strict(
    df: DataFrame, text: Column, element_type: str, output_col: str
) -> DataFrame:
    checksum = F.xxhash64(text).cast("string")
    wrapped = F.concat(
        F.lit("["), text, F.lit(f',{{"{_END_SENTINEL}":"'), checksum, F.lit('"}]')
    )
    elements = F.col(output_col)
    sentinel = F.get(elements, 1)
    checksum_matches = (
        sentinel.contains(checksum)
        if element_type == "string"
        else sentinel[_END_SENTINEL] == checksum
    )
    parsed = evaluate_once(
        df, output_col, F.from_json(wrapped, f"array<{element_type}>", STRICT_JSON)
    )
    return parsed.withColumn(
        output_col,
        F.when((F.size(elements) == 2) & checksum_matches, F.get(elements, 0)),
    )


def parse_value(df: DataFrame, text: Column, output_col: str) -> DataFrame:
    """Add the compact form of a JSON value; null unless the entire input is valid JSON."""
    return _parse_json_strict(df, text, "string", output_col)


def parse_object(
    df: DataFrame, text: Column, fields: Sequence[str], output_col: str
) -> DataFrame:
    """Add a struct of the given 'name: type' fields; null unless the entire input is a JSON object."""
    return _parse_json_strict(
        df,
        text,
        f"struct<{', '.join([*fields, f'{_END_SENTINEL}: string'])}>",
        output_col,
    )


def parse_members(df: DataFrame, text: Column, output_col: str) -> DataFrame:
    """Add a map of all top-level keys to their values as strings; null unless the entire input is a JSON object."""
    return _parse_json_strict(df, text, "map<string,string>", output_col).withColumn(
        output_col, deduplicate_map_keys(F.col(output_col))
    )


def key_coverage(
    df: DataFrame, payload_col: str, batch_col: str
) -> tuple[list[str], DataFrame]:
    """Discover the top-level keys of a JSON column, and count per batch how often each is present and non-null."""
    members = parse_members(
        df.select(batch_col, payload_col), F.col(payload_col), "members"
    )
    counts = checkpoint(
        members.select(
            batch_col,
            F.posexplode_outer("members").alias("position", "json_key", "value"),
        )
        .groupBy(batch_col, "json_key")
        .agg(
            F.count_if(F.zeroifnull("position") == 0).alias("n_leading"),
            F.count("*").alias("n_present"),
            F.count("value").alias("n_filled"),
        )
    )
    key_rows = collect_bounded(
        counts.select("json_key").dropna().distinct(),
        MAX_COLUMNS,
        f"keys in {payload_col}",
    )
    keys = sorted(row.json_key for row in key_rows)
    coverage = (
        counts.groupBy(batch_col)
        .agg(F.sum("n_leading").alias("n_records"))
        .withColumn("json_key", F.explode(constant(keys, "array<string>")))
        .join(counts, [batch_col, "json_key"], "left")
        .select(batch_col, "json_key", "n_records", "n_present", "n_filled")
        .fillna(0, ["n_present", "n_filled"])
    )
    return keys, coverage


def column_names(keys: Sequence[str], reserved_names: Sequence[str]) -> dict[str, str]:
    """Map JSON keys to sanitized column names. Names are case-insensitive, so collisions get a numeric suffix."""
    used_names = {name.lower() for name in reserved_names}
    names = {}
    for key in sorted(
        keys, key=lambda key: (not re.fullmatch(r"[a-z0-9_]+", key), key)
    ):
        name = base_name = re.sub(r"\W", "_", key) or "_"
        suffix = 1
        while name.lower() in used_names:
            suffix += 1
            name = f"{base_name}_{suffix}"
        used_names.add(name.lower())
        names[key] = name
    return names


def flatten_json(df: DataFrame, payload_col: str, keys: Sequence[str]) -> DataFrame:
    """Replace a JSON column with one string column per key; missing keys and JSON nulls both become null."""
    passthrough_cols = [name for name in df.columns if name != payload_col]
    members = F.col("_members")
    value_cols = [
        members[key].alias(name)
        for key, name in column_names(keys, passthrough_cols).items()
    ]
    return parse_members(df, F.col(payload_col), "_members").select(
        *passthrough_cols, *value_cols
    )
