"""Row-level cleaning: missing-value sentinels, type coercion, target encoding and reshaping."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabcycle.functions.arrays import constant, first_set_flag
from tabcycle.functions.numbers import finite, to_number
from tabcycle.functions.text import strip
from tabcycle.functions.times import iso_utc
from tabcycle.operators.relational import first_per_key
from tabcycle.operators.vocabulary import apply_vocabulary, grow_vocabulary
from tabcycle.runtime import evaluate_once, create_local_dataframe


def _get_columns_by_type(df: DataFrame, *data_types: str) -> list[str]:
    return [name for name, data_type in df.dtypes if data_type in data_types]


def select_features(
    df: DataFrame, requested: Sequence[str], excluded: Sequence[str]
) -> list[str]:
    """Return the requested columns that exist, or all columns if none do. Excluded columns are always ignored."""
    allowed = [name for name in df.columns if name not in excluded]
    return [name for name in requested if name in allowed] or allowed


def hold_out_category(df: DataFrame, column: str, value) -> tuple[DataFrame, DataFrame]:
    """Split rows into those where `column` differs from `value` and those where it matches, using null-safe equality."""
    matches = F.col(column).eqNullSafe(value)
    return df.filter(~matches), df.filter(matches)


def nullify_sentinels(df: DataFrame, sentinels: Sequence[str]) -> DataFrame:
    """Replace NaN, infinity and strings that exactly match a sentinel with null."""
    finite_cols = {
        name: finite(F.col(name))
        for name in _get_columns_by_type(df, "double", "float")
    }
    return df.replace(list(sentinels), None).withColumns(finite_cols)


def trim_strings(df: DataFrame) -> DataFrame:
    """Trim leading and trailing whitespace from string values and column names."""
    renamed = df.toDF(*[name.strip() for name in df.columns])
    return renamed.withColumns(
        {name: strip(F.col(name)) for name in _get_columns_by_type(renamed, "string")}
    )


def stringify(df: DataFrame, columns: Sequence[str], max_length: int) -> DataFrame:
    """Cast columns to strings truncated to `max_length`; nulls become empty strings."""
    return df.withColumns(
        {
            name: F.expr(f"coalesce(left(string(`{name}`), {max_length:d}), '')")
            for name in columns
        }
    )


def coerce_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse string columns as doubles; non-numeric values become null."""
    parsed = evaluate_once(
        df,
        "_numbers",
        F.struct(*[to_number(F.col(name)).alias(name) for name in columns]),
    )
    return parsed.selectExpr(
        *[
            f"_numbers.`{name}`" if name in columns else f"`{name}`"
            for name in df.columns
        ]
    )


def is_complete(columns: Sequence[str]) -> Column:
    """Return a predicate that is true when all the given columns are non-null."""
    return F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def drop_incomplete(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null in any of the given columns (all columns by default).

    Unlike `dropna`, this filter is pushed down to the scan, and its planning time does not double
    with each additional column.
    """
    return df.filter(is_complete(columns or df.columns))


def dedup_rows(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Deduplicate on all columns except `order_by`, keeping the first row in that order."""
    return first_per_key(
        df, [name for name in df.columns if name not in order_by], order_by
    )


def infer_column_roles(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Classify each string column as numeric, or as categorical if any non-empty value is not a number."""
    cell = F.col("cell")
    kind = (
        F.when(to_number(cell).isNotNull(), "numbers")
        .when(cell != "", "other")
        .otherwise("missing")
    )
    kinds = ["missing", "numbers", "other"]
    counts = (
        df.unpivot([], list(columns), "field_name", "cell")
        .withColumn("kind", kind)
        .groupBy("field_name", F.when(F.col("kind") == "other", cell).alias("other"))
        .agg(*[F.count_if(F.col("kind") == name).alias(f"n_{name}") for name in kinds])
        .groupBy("field_name")
        .agg(
            *[F.sum(f"n_{name}").alias(f"n_{name}") for name in kinds],
            F.min("other").alias("first_other"),
        )
    )
    fields = create_local_dataframe(
        df.sparkSession, enumerate(columns, 1), "field_no int, field_name string"
    )
    role = (
        F.when(F.col("n_other") > 0, "categorical")
        .otherwise("numeric")
        .alias("field_role")
    )
    return (
        fields.join(counts, "field_name", "left")
        .fillna(0)
        .select(
            "field_no",
            "field_name",
            role,
            "n_missing",
            "n_numbers",
            "n_other",
            "first_other",
        )
    )


def positional_to_columns(
    df: DataFrame, array_col: str, names: Sequence[str], exact: bool = False
) -> DataFrame:
    """Expand an array into named columns. Short rows are dropped; long rows are truncated, or dropped if `exact`."""
    length = F.array_size(array_col)
    valid_df = df.filter(length == len(names) if exact else length >= len(names))
    return valid_df.selectExpr(
        "*", *[f"`{array_col}`[{i}] AS `{name}`" for i, name in enumerate(names)]
    ).drop(array_col)


def decode_one_hot(
    df: DataFrame, output_col: str, codes: Mapping[str, str], require_flag: bool = False
) -> DataFrame:
    """Replace one-hot flag columns with the code of the first flag that is set.

    `codes` is an ordered mapping of flag columns to codes. A row with no flag set defaults to the
    first code, or fails the job if `require_flag` is set.
    """
    fallback = (
        F.raise_error(f"A row has no {output_col} flag set.")
        if require_flag
        else F.lit(1)
    )
    position = F.coalesce(first_set_flag(list(codes)), fallback)
    return df.withColumn(
        output_col,
        F.element_at(constant(list(codes.values()), "array<string>"), position),
    ).drop(*codes)


def binarize_target(
    label: Column, positive: str | None = None, negative: str | None = None
) -> Column:
    """Encode `positive` as 1 and the rest as 0, or `negative` as 0 and the rest as 1. Null labels stay null."""
    if (positive is None) == (negative is None):
        raise ValueError("Name either the positive or the negative label.")
    return (label == positive if negative is None else label != negative).cast("int")


def normalize_target(
    df: DataFrame,
    label: str,
    order_by: str,
    known_labels: Sequence[str],
    positive: str,
    output_col: str,
) -> DataFrame:
    """Add a numeric target column, choosing the encoding from the observed labels.

    With at most two labels, the one that appears first is 1. If all `known_labels` occur,
    `positive` is 1. Otherwise labels are indexed from 0 in order of first appearance.
    """
    first_occurrences = (
        df.filter(F.isnotnull(label)).groupBy(label).agg(F.min(order_by).alias("first"))
    )
    n_labels, n_known, first_label = first_occurrences.agg(
        F.count("*"),
        F.count_if(F.col(label).isin(*known_labels)),
        F.min_by(label, "first"),
    ).first()
    if n_labels <= 2:
        return df.withColumn(
            output_col, (F.col(label) == F.lit(first_label)).cast("int")
        )
    if n_known == len(known_labels):
        return df.withColumn(output_col, binarize_target(F.col(label), positive))
    return apply_vocabulary(
        df,
        grow_vocabulary(None, df, [label], [order_by]),
        {label: output_col},
        unseen=None,
    )


def add_request_metadata(
    df: DataFrame, timestamp_col: str, key_cols: Sequence[str]
) -> DataFrame:
    """Add a UTC `logged_at` timestamp and a deterministic `request_id` that is stable across retries."""
    request_id = F.format_string(
        "%d-%016x", F.unix_millis(timestamp_col), F.xxhash64(*key_cols)
    )
    return df.withColumns(
        {"logged_at": iso_utc(F.col(timestamp_col)), "request_id": request_id}
    )
