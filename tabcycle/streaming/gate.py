"""Streaming data quality gates and drift detection for batches of JSON records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tabcycle.operators.drift import DEFAULT_RULES, VALUE_KEY, DriftRules
from tabcycle.operators.gating import (
    RecordSpec,
    evaluate_batch_gates,
    parse_records,
    retrain_decisions,
    summarize_batches,
)
from tabcycle.operators.relational import (
    anti_join_batches,
    anti_join_rows,
    semi_join_batches,
)
from tabcycle.plans.listings.schema import LISTING_SPEC
from tabcycle.runtime import checkpoint
from tabcycle.sources.tables import Workspace
from tabcycle.streaming.triggers import COMPACT_BEYOND, build_foreach_batch_writer

DECISIONS_TABLE = "batch_decisions"
HISTORY_TABLE = "history_tallies"
LATE_TABLE = "late_records"


def _aggregate_baseline_counts(tallies: DataFrame) -> DataFrame:
    return (
        tallies.filter("n_kept > 0")
        .groupBy(*VALUE_KEY)
        .agg(F.sum("n_kept").alias("n_kept"))
    )


def stream_drift_gate(
    raw: DataFrame,
    payload_col: str,
    spec: RecordSpec,
    workspace: Workspace,
    rules: DriftRules = DEFAULT_RULES,
) -> DataStreamWriter:
    """Append one retraining decision per batch. Micro-batches should deliver complete batches in ID order.

    The drift baseline is stored as value counts, so earlier records are never reread. Records for a
    batch that already has a decision are late: they are counted in `LATE_TABLE` and added to the baseline
    unless their batch was rejected. The existing decision does not change.
    """
    decisions = workspace.table(DECISIONS_TABLE)
    baseline = workspace.table(HISTORY_TABLE)

    def process_batch(batch_df: DataFrame, token: str) -> None:
        summary = summarize_batches(
            parse_records(batch_df.select("batch_id", payload_col), payload_col, spec),
            spec,
        )
        pending = checkpoint(
            anti_join_batches(summary, decisions.read_if_exists(), "batch_id")
        )
        # Commit decisions first so that a replay reuses them even if the baseline has since changed.
        committed = decisions.append(
            retrain_decisions(pending, spec, baseline.read_if_exists(), rules), token
        )
        late = anti_join_rows(
            evaluate_batch_gates(summary, spec).select("batch_id", "n_records"),
            committed,
            "batch_id",
        )
        workspace.table(LATE_TABLE).append(late, token)
        accepted = decisions.read().filter("reason != 'failed_gate'")
        baseline.append(
            _aggregate_baseline_counts(
                semi_join_batches(summary, accepted, "batch_id")
            ),
            token,
        )
        baseline.compact(COMPACT_BEYOND, _aggregate_baseline_counts)

    return build_foreach_batch_writer(raw, process_batch, workspace, "gate")


def stream_listing_gate(raw: DataFrame, workspace: Workspace) -> DataStreamWriter:
    """Classify each incoming listing batch as rejected, stable or requiring retraining."""
    return stream_drift_gate(raw, "record_data", LISTING_SPEC, workspace)
