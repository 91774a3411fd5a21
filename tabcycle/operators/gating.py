"""Validate batches of raw JSON records and decide whether to reject the batch, keep the model, or retrain."""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabcycle.functions.arrays import constant
from tabcycle.functions.numbers import to_number
from tabcycle.functions.records import json_string
from tabcycle.operators.documents import parse_object
from tabcycle.operators.drift import (
    DEFAULT_RULES,
    DriftRules,
    drift_report,
    count_field_values,
)
from tabcycle.operators.history import history_statistics, number_batches
from tabcycle.operators.ordering import preceding_agg
from tabcycle.runtime import checkpoint

ABSENT_KEYS = "absent_keys"


@dataclass(frozen=True)
class RecordSpec:
    """Schema and validation settings for JSON records with a numeric label."""

    numeric: tuple[str, ...]
    categorical: tuple[str, ...]
    label: str
    missing_markers: tuple[str, ...]
    max_unlabelled: Fraction = Fraction(1, 5)

    @property
    def fields(self) -> tuple[str, ...]:
        return (*self.numeric, *self.categorical, self.label)


def parse_records(
    raw: DataFrame,
    payload_col: str,
    spec: RecordSpec,
    fields: Sequence[str] | None = None,
) -> DataFrame:
    """Replace a JSON column with typed columns (null where missing) and an `absent_keys` column.

    Pass only the required `fields` to let the parser skip the others.
    """
    fields = spec.fields if fields is None else fields
    # Numbers may be quoted, so read them as strings. Categoricals need variant to distinguish strings from other types.
    field_ddls = [
        f"`{name}`: {'variant' if name in spec.categorical else 'string'}"
        for name in fields
    ]
    record = F.col("_record")
    typed_cols = {
        name: (json_string if name in spec.categorical else to_number)(record[name])
        for name in fields
    }

    # A null field can mean a missing key or a null value, so only records with nulls are scanned for keys.
    is_complete = F.expr(
        " AND ".join(f"_record.`{name}` IS NOT NULL" for name in fields)
    )
    present_keys = F.when(
        record.isNotNull(), F.json_object_keys(payload_col)
    ).otherwise(F.array())
    absent_keys = F.array_except(constant(fields, "array<string>"), present_keys)
    absent_keys_csv = F.when(is_complete, "").otherwise(F.array_join(absent_keys, ","))
    parsed = parse_object(raw, F.col(payload_col), field_ddls, "_record").withColumns(
        {**typed_cols, ABSENT_KEYS: absent_keys_csv}
    )
    categorical = [name for name in fields if name in spec.categorical]
    return parsed.drop(payload_col, "_record").replace(
        list(spec.missing_markers), None, subset=categorical
    )


def build_labelled_features(
    records: DataFrame,
    spec: RecordSpec,
    numeric_default: float,
    categorical_default: str,
) -> DataFrame:
    """Return the labelled records, filling missing features with defaults."""
    defaults = dict.fromkeys(spec.numeric, numeric_default) | dict.fromkeys(
        spec.categorical, categorical_default
    )
    return records.filter(F.isnotnull(spec.label)).fillna(defaults).drop(ABSENT_KEYS)


def count_batch_values(
    records: DataFrame, spec: RecordSpec, fields: Sequence[str]
) -> DataFrame:
    """Count field values per batch: `n_current` counts all records and `n_kept` counts labelled records."""
    numeric = [name for name in fields if name in spec.numeric]
    categorical = [name for name in fields if name not in spec.numeric]
    return count_field_values(
        records,
        numeric,
        categorical,
        ["batch_id"],
        n_current=F.lit(True),
        n_kept=F.isnotnull(spec.label),
    )


def summarize_batches(records: DataFrame, spec: RecordSpec) -> DataFrame:
    """Compute the per-batch value counts needed by the validation gates and drift tests in a single pass."""
    return checkpoint(
        count_batch_values(
            records, spec, [*spec.numeric, *spec.categorical, ABSENT_KEYS]
        )
    )


def evaluate_batch_gates(summary: DataFrame, spec: RecordSpec) -> DataFrame:
    """Validate each batch using its `absent_keys` value counts.

    The schema gate fails if a required key is missing from every record in the batch. The quality
    gate fails if the fraction of unlabelled records exceeds `spec.max_unlabelled`.
    """
    n_records = F.sum("n_current")
    n_unlabelled = F.sum(F.col("n_current") - F.col("n_kept"))

    def get_key_if_missing(key: str) -> Column:
        return F.when(F.bool_and(F.find_in_set(F.lit(key), "category") > 0), key)

    missing_keys = F.concat_ws(",", *map(get_key_if_missing, sorted(spec.fields)))
    threshold = spec.max_unlabelled
    return (
        summary.filter(F.col("field_name") == ABSENT_KEYS)
        .groupBy("batch_id")
        .agg(
            n_records.alias("n_records"),
            missing_keys.alias("missing_keys"),
            n_unlabelled.alias("n_unlabelled"),
            (n_unlabelled / n_records).alias("unlabelled_share"),
            (missing_keys == "").alias("schema_ok"),
            (
                n_unlabelled * threshold.denominator <= n_records * threshold.numerator
            ).alias("quality_ok"),
        )
        .withColumn("passed", F.col("schema_ok") & F.col("quality_ok"))
    )


def retrain_decisions(
    summary: DataFrame,
    spec: RecordSpec,
    history: DataFrame | None = None,
    rules: DriftRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute all retraining decisions in one query plan, comparing each batch with earlier ones that passed the gates.

    `history` is the summary of previously processed batches that passed. The reason is one of
    'failed_gate', 'cold_start', 'drift' or 'stable'; 'cold_start' and 'drift' trigger retraining.
    """
    passed = F.col("passed")
    is_feature = F.col("field_name") != ABSENT_KEYS
    n_labelled = F.when(passed, F.col("n_records") - F.col("n_unlabelled"))
    n_stored = (
        0
        if history is None
        else history.filter(~is_feature).agg(F.sum("n_kept")).first()[0] or 0
    )
    batches = number_batches(
        evaluate_batch_gates(summary, spec), n_history=preceding_agg(F.sum, n_labelled)
    )
    batches = batches.withColumn("n_history", F.zeroifnull("n_history") + n_stored)

    value_counts = summary.filter(is_feature).join(
        batches.filter(passed), "batch_id", "left_semi"
    )
    history_counts = None if history is None else history.filter(is_feature)
    report = drift_report(
        history_statistics(value_counts, batches, history_counts), ["batch_id"], rules
    )
    drift_counts = report.groupBy("batch_id").agg(F.count_if("drifted").alias("found"))

    is_testable = passed & (F.col("n_history") >= rules.cold_start_rows)
    n_drifted = F.when(is_testable, F.zeroifnull("found").cast("int"))
    reason = (
        F.when(~passed, "failed_gate")
        .when(~is_testable, "cold_start")
        .when(
            n_drifted
            >= rules.field_share * (len(spec.numeric) + len(spec.categorical)),
            "drift",
        )
        .otherwise("stable")
    )
    return drift_counts.join(batches, "batch_id", "right").select(
        "batch_id",
        "n_records",
        "n_history",
        n_drifted.alias("n_drifted"),
        reason.alias("reason"),
        reason.isin("cold_start", "drift").alias("retrain"),
    )
