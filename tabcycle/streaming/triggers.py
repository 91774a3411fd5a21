"""Helpers for streaming file sources and `foreachBatch` sinks."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tabcycle.sources.tables import VersionedParquetTable, Workspace

# Tables that are read in every micro-batch are compacted once they exceed this many writes.
COMPACT_BEYOND = 32


def landed_files(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    file_format: str = "parquet",
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream files from a landing directory, oldest first, using an explicit schema."""
    options = (
        {} if files_per_trigger is None else {"maxFilesPerTrigger": files_per_trigger}
    )
    return spark.readStream.load(path, file_format, schema, mode="FAILFAST", **options)


def build_foreach_batch_writer(
    stream: DataFrame,
    handler: Callable[[DataFrame, str], object],
    workspace: Workspace,
    name: str,
    mode: str = "append",
) -> DataStreamWriter:
    """Build a writer that calls `handler(batch_df, token)` per micro-batch. Replays get the same rows and token."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        handler(batch_df, f"{name}_{batch_id}")

    checkpoint_dir = workspace.path(f"stream_positions/{name}")
    return (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(process_batch)
    )


def append_stateful(
    table: VersionedParquetTable, batch_df: DataFrame, token: str
) -> None:
    """Idempotently append a micro-batch from a stateful aggregation.

    Spark only commits state when the micro-batch is evaluated, so a replay is written to the `noop` sink.
    """
    if table.appended_with(token) is None:
        table.append(batch_df, token)
    else:
        batch_df.write.format("noop").mode("append").save()


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all data that has arrived since the last run, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
