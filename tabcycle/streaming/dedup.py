"""Streaming deduplication that keeps the first record per key, with no state expiry."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tabcycle.sources.tables import Workspace
from tabcycle.streaming.triggers import append_stateful, build_foreach_batch_writer

FIRST_REQUESTS_TABLE = "first_requests"


def stream_dedup(
    stream: DataFrame, key: str, order_col: str, workspace: Workspace, table: str
) -> DataStreamWriter:
    """Append the first row per key to `table`, ordering rows within a micro-batch by the unique `order_col`.

    `dropDuplicates` would keep an arbitrary row from the micro-batch and send a hot key to one task.
    Instead, the state is a running count per key: a key is new if its count in this micro-batch equals
    its total count. The state holds no payload, and the output table is never read back.
    """
    value_cols = stream.drop(key).columns
    counts = stream.groupBy(key).agg(F.count("*").alias("_ever"))

    def append_first_records(batch_df: DataFrame, token: str) -> None:
        first_df = batch_df.groupBy(key).agg(
            F.min_by(F.struct(*value_cols), order_col).alias("first"),
            (F.count(order_col) == F.max("_ever")).alias("is_new"),
        )
        append_stateful(
            workspace.table(table),
            first_df.filter("is_new").select(key, "first.*"),
            token,
        )

    rows_and_counts = stream.unionByName(counts, allowMissingColumns=True)
    return build_foreach_batch_writer(
        rows_and_counts, append_first_records, workspace, table, "update"
    )


def stream_first_requests(
    requests: DataFrame, workspace: Workspace
) -> DataStreamWriter:
    """Deduplicate by request ID, keeping the first record no matter how late a duplicate arrives."""
    return stream_dedup(
        requests, "request_id", "arrival_no", workspace, FIRST_REQUESTS_TABLE
    )
