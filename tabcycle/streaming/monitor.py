"""Live model serving metrics over sliding windows of the inference log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tabcycle.functions.times import MINUTE
from tabcycle.operators.monitoring import (
    LATENCY_BOUNDS_MS,
    TIME,
    outcome_totals,
    success_latency,
)
from tabcycle.sources.tables import Workspace
from tabcycle.streaming.triggers import (
    COMPACT_BEYOND,
    append_stateful,
    build_foreach_batch_writer,
)

PANEL_TABLE = "serving_panel"
PANEL_KEY = ["window_start", "model_name"]


def stream_monitor(
    log: DataFrame,
    workspace: Workspace,
    width: int = 5 * MINUTE,
    slide: int = MINUTE,
    forget_after: str | None = None,
) -> DataStreamWriter:
    """Maintain the request rate, error ratio and latency histogram per model and window.

    State is a few counters per window and model. By default it never expires, so no late rows are
    lost. Set `forget_after` to a watermark delay, such as '1 day', to bound the state and drop older rows.
    """
    if forget_after is not None:
        log = log.withWatermark(TIME, forget_after)
    latency = F.col("latency")
    n_requests = F.col("n_requests")
    metrics_df = (
        log.withColumn("latency", success_latency())
        .groupBy(F.window(TIME, f"{width} seconds", f"{slide} seconds"), "model_name")
        .agg(
            *outcome_totals(),
            F.avg(latency).alias("mean_latency_ms"),
            F.array(
                *[F.count_if(latency <= bound) for bound in LATENCY_BOUNDS_MS]
            ).alias("latency_counts"),
        )
        .select(
            F.col("window.start").alias("window_start"),
            "model_name",
            n_requests,
            "n_failed",
            (n_requests / width).alias("requests_per_second"),
            (F.col("n_failed") / n_requests).alias("error_ratio"),
            "mean_latency_ms",
            "latency_counts",
        )
    )

    def write_updates(batch_df: DataFrame, token: str) -> None:
        table = workspace.table(PANEL_TABLE)
        append_stateful(table, batch_df, token)
        table.compact(COMPACT_BEYOND, _latest)

    return build_foreach_batch_writer(
        metrics_df, write_updates, workspace, "monitor", "update"
    )


def _latest(changes: DataFrame) -> DataFrame:
    """Return the latest row per window and model.

    Each micro-batch writes only the windows it updated. Counts never decrease, so the highest is the latest.
    """
    latest = F.max_by(F.struct(*changes.drop(*PANEL_KEY).columns), "n_requests")
    return (
        changes.groupBy(*PANEL_KEY)
        .agg(latest.alias("latest"))
        .select(*PANEL_KEY, "latest.*")
    )


def read_panel(workspace: Workspace) -> DataFrame:
    """Return the serving metrics as of the latest micro-batch."""
    return _latest(workspace.table(PANEL_TABLE).read())
