"""Batch scoring of request tables and inference logging."""

import time
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabcycle.functions.times import iso_utc
from tabcycle.ml.model import Model
from tabcycle.operators.relational import anti_join_rows, first_per_key, union_batches
from tabcycle.runtime import checkpoint
from tabcycle.sources import files
from tabcycle.sources.tables import VersionedParquetTable


def score_by_model_name(
    df: DataFrame, models: Mapping[str, Model], model_col: str
) -> DataFrame:
    """Add `predicted` using the model named in each row's `model_col`, or null if the model is unknown.

    Each model scores only its own rows, and the filter is pushed down to the scan.
    """
    model_name = F.col(model_col)
    unmatched_df = df.filter(
        model_name.isNull() | ~model_name.isin(list(models))
    ).withColumn("predicted", F.lit(None))
    return union_batches(
        [
            *[
                model.predict(df.filter(model_name == name))
                for name, model in models.items()
            ],
            unmatched_df,
        ]
    )


def build_log_entries(predictions_df: DataFrame) -> DataFrame:
    """Materialize the predictions and add inference timestamp and latency columns.

    Requests are scored as a batch, so `response_time_ms` is the elapsed time divided by the row count.
    `waiting_time_ms` is the delay between `received_at` and the start of scoring.
    """
    started_at = F.lit(datetime.now(UTC))
    timer_start = time.perf_counter()
    predictions_df = checkpoint(predictions_df)
    elapsed_ms = 1000 * (time.perf_counter() - timer_start)
    return predictions_df.withColumns(
        {
            "inference_timestamp": started_at,
            "response_time_ms": F.lit(elapsed_ms / max(1, predictions_df.count())),
            "waiting_time_ms": (
                F.unix_micros(started_at) - F.unix_micros("received_at")
            )
            / 1000,
        }
    )


def get_unlogged_requests(
    requests_df: DataFrame, log_table: VersionedParquetTable
) -> DataFrame:
    """Deduplicate by `request_id`, keeping the first arrival, and exclude requests that are already logged."""
    return anti_join_rows(
        first_per_key(requests_df, ["request_id"], ["arrival_no"]),
        log_table.read_if_exists(),
        "request_id",
    )


def log_inferences(
    entries_df: DataFrame, log_table: VersionedParquetTable
) -> DataFrame:
    """Append entries from `build_log_entries` once per `request_id` and return the newly logged rows."""
    return log_table.append(get_unlogged_requests(entries_df, log_table))


def write_prediction_jsonl(
    predictions_df: DataFrame, features: Sequence[str], label: str, path: str
) -> None:
    """Append predictions to `path` as JSON Lines, skipping any `arrival_no` already written.

    Each record contains the timestamp, model name, nested features, label and arrival number.
    """
    spark = predictions_df.sparkSession
    logged_df = (
        spark.read.json(path, "arrival_no bigint")
        if files.exists(spark, path)
        else None
    )
    new_records_df = anti_join_rows(predictions_df, logged_df, "arrival_no").select(
        iso_utc(F.col("received_at")).alias("timestamp"),
        F.col("model_name").alias("model"),
        F.struct(*features).alias("features"),
        label,
        "arrival_no",
    )
    new_records_df.write.mode("append").json(path)
