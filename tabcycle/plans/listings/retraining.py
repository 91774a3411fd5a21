"""Drift-triggered retraining of the price model."""

import logging
from collections.abc import Sequence
from datetime import UTC, datetime
from itertools import batched

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tabcycle.ml.learners import RegressionForest
from tabcycle.ml.registry import ModelRegistry, Run
from tabcycle.operators.drift import find_new_categories
from tabcycle.operators.evaluation import regression_metrics
from tabcycle.operators.gating import (
    evaluate_batch_gates,
    retrain_decisions,
    summarize_batches,
)
from tabcycle.operators.relational import anti_join_batches, semi_join_batches
from tabcycle.operators.selection import PROMOTED, REJECTED, SKIPPED, lowers_error
from tabcycle.operators.splitting import SPLIT_COL, split_random
from tabcycle.plans.listings.drift import BATCH_KEY, LOCATION_COLUMNS
from tabcycle.plans.listings.layers import update_clean_layer, ingest_new_records
from tabcycle.plans.listings.schema import (
    KEY,
    LISTING_SPEC,
    PRICE,
    parse_listings,
    read_raw_listings,
)
from tabcycle.plans.listings.training import MODEL_NAME, PRICE_FOREST, fit_price_model
from tabcycle.runtime import (
    checkpoint,
    collect_bounded,
    map_concurrently,
    create_local_dataframe,
    stage,
)
from tabcycle.sources.tables import Workspace

HISTORY_TABLE = "retraining_history"
HISTORY_SCHEMA = (
    "batch_id string, reason string, n_clean bigint, outcome string, "
    "candidate_mae double, champion_mae double, decided_at timestamp"
)
# At least one training row and one test row.
MIN_ROWS = 2
MAX_PENDING_BATCHES = 1_000_000
# Limit concurrency because each fitted forest stays in memory until it is saved.
MAX_CONCURRENT_CANDIDATES = 3

log = logging.getLogger(__name__)


def _find_stale_batches(raw: DataFrame, summary: DataFrame) -> DataFrame:
    """Return batches whose summary is missing or counts fewer records than are stored."""
    counts = raw.groupBy(*BATCH_KEY).agg(F.count("*").alias("n_records"))
    return counts.join(
        evaluate_batch_gates(summary, LISTING_SPEC),
        [*BATCH_KEY, "n_records"],
        "left_anti",
    )


def _ingest_batches(
    raw: DataFrame, workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Ingest, validate and clean new records, and return the clean table and the summary of all batches.

    A batch's summary is written last as a commit marker, so its JSON is reparsed only for late-arriving rows.
    """
    raw_table = workspace.table("listings_raw")
    summary_table = workspace.table("listing_summaries")
    ingest_new_records(raw, raw_table, workspace)
    records = raw_table.read()
    existing_summary = summary_table.read_if_exists()
    if existing_summary is not None:
        records = semi_join_batches(
            records, _find_stale_batches(records, existing_summary), "batch_id"
        )
    listings = stage(parse_listings(records))
    summary = summarize_batches(listings, LISTING_SPEC)
    clean_listings = update_clean_layer(
        listings, evaluate_batch_gates(summary, LISTING_SPEC), workspace
    )
    if (
        existing_summary is None
        or semi_join_batches(existing_summary, summary, "batch_id").isEmpty()
    ):
        summary_table.append(summary)
    else:
        summary_table.replace(
            anti_join_batches(existing_summary, summary, "batch_id").unionByName(
                summary
            )
        )
    return clean_listings, summary_table.read()


def _passing(summary: DataFrame) -> DataFrame:
    return semi_join_batches(
        summary,
        evaluate_batch_gates(summary, LISTING_SPEC).filter("passed"),
        "batch_id",
    )


def _get_pending_batches(
    summary: DataFrame, processed_batches: DataFrame | None
) -> list[Row]:
    """Return retraining decisions for summarized batches with no history row yet, sorted by batch ID."""
    unprocessed = anti_join_batches(summary, processed_batches, "batch_id")
    history = (
        None
        if processed_batches is None
        else summary.join(processed_batches, BATCH_KEY, "left_semi")
    )
    priced_counts = evaluate_batch_gates(unprocessed, LISTING_SPEC).selectExpr(
        *BATCH_KEY, "n_records - n_unlabelled AS n_priced"
    )
    n_clean = F.col("n_history") + F.col("n_priced")
    should_retrain = F.col("retrain") & (n_clean >= MIN_ROWS)
    decisions = retrain_decisions(unprocessed, LISTING_SPEC, history).join(
        priced_counts, BATCH_KEY
    )
    pending = decisions.select(
        *BATCH_KEY, "reason", n_clean.alias("n_clean"), should_retrain.alias("retrain")
    )
    return sorted(collect_bounded(pending, MAX_PENDING_BATCHES, "pending batches"))


def _build_run_id(batch_id: str) -> str:
    return f"{MODEL_NAME}:{batch_id}"


def _train_candidate(listings: DataFrame, run_id: str, forest: RegressionForest) -> Run:
    split_listings = checkpoint(split_random(listings, KEY))
    model = fit_price_model(split_listings.filter(F.col(SPLIT_COL) == "train"), forest)
    holdout = model.predict(
        split_listings.filter(F.col(SPLIT_COL) == "test")
    ).withColumnRenamed(PRICE, "actual")
    return Run(
        MODEL_NAME, model, regression_metrics(holdout).first().asDict(), run_id=run_id
    )


def _evaluate_candidates(
    clean_listings: DataFrame,
    batch_ids: Sequence[str],
    last_processed_id: str,
    registry: ModelRegistry,
    forest: RegressionForest,
) -> dict[str, float]:
    """Return each batch's candidate holdout MAE, training only candidates not recorded by an interrupted run."""

    def train(batch_id: str) -> Run:
        # For an out-of-order batch, also train on the later batches that were already processed.
        available_listings = clean_listings.filter(
            F.col("batch_id") <= max(batch_id, last_processed_id)
        )
        return _train_candidate(available_listings, _build_run_id(batch_id), forest)

    mae_by_batch = {
        batch_id: registry.metric(_build_run_id(batch_id), "mae")
        for batch_id in batch_ids
    }
    for chunk in batched(
        [batch_id for batch_id in batch_ids if mae_by_batch[batch_id] is None],
        MAX_CONCURRENT_CANDIDATES,
    ):
        runs = map_concurrently(train, chunk)
        registry.record(runs)
        mae_by_batch |= {
            batch_id: run.metrics["mae"]
            for batch_id, run in zip(chunk, runs, strict=True)
        }
    return mae_by_batch


def read_history(workspace: Workspace) -> DataFrame:
    """Return the audit history, latest batch first."""
    return (
        workspace.table(HISTORY_TABLE)
        .read_or_empty(HISTORY_SCHEMA)
        .orderBy(F.desc("batch_id"))
    )


def retrain_on_drift(
    raw: DataFrame, workspace: Workspace, forest: RegressionForest = PRICE_FOREST
) -> DataFrame:
    """Ingest raw batches, train a candidate for each that triggers retraining, and return the audit history.

    Quality gates and drift tests run on all batches together, and candidates train concurrently. Promotion
    decisions are sequential because each promotion changes the champion MAE for the next comparison. Batches
    with a history row are not reprocessed, and recorded candidates are not retrained. Late-arriving rows are
    stored, cleaned, reported and used for all later batches, but do not change existing decisions.
    """
    registry = ModelRegistry(workspace)
    history_table = workspace.table(HISTORY_TABLE)
    clean_listings, summary = _ingest_batches(raw, workspace)
    summary = _passing(summary)
    workspace.table("listing_new_places").replace(
        find_new_categories(summary.filter(F.col("field_name").isin(*LOCATION_COLUMNS)))
    )
    latest_promoted_mae = F.max_by(
        "candidate_mae", F.when(F.col("outcome") == PROMOTED, F.col("n_clean"))
    )
    last_processed_id, champion_mae = (
        read_history(workspace).agg(F.max("batch_id"), latest_promoted_mae).first()
    )
    pending = _get_pending_batches(summary, history_table.read_if_exists())
    retrain_batch_ids = [batch.batch_id for batch in pending if batch.retrain]
    mae_by_batch = _evaluate_candidates(
        clean_listings, retrain_batch_ids, last_processed_id or "", registry, forest
    )

    history_rows = []
    for batch_id, reason, n_clean, should_retrain in pending:
        if not should_retrain:
            decision = SKIPPED, None, None
        elif lowers_error(mae_by_batch[batch_id], champion_mae):
            decision = PROMOTED, mae_by_batch[batch_id], champion_mae
            registry.crown({_build_run_id(batch_id): MODEL_NAME})
            champion_mae = mae_by_batch[batch_id]
        else:
            decision = REJECTED, mae_by_batch[batch_id], champion_mae
        log.info("Batch %s: %s with MAE %s against %s", batch_id, *decision)
        history_rows.append((batch_id, reason, n_clean, *decision, datetime.now(UTC)))
    if history_rows:
        history_table.append(
            create_local_dataframe(
                workspace.spark, history_rows, HISTORY_SCHEMA
            ).coalesce(1)
        )
    return read_history(workspace)


def listing_retrain_on_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all batches and return the audit history of skipped batches and promoted or rejected candidates."""
    return retrain_on_drift(
        read_raw_listings(spark, data_dir), Workspace.scratch(spark, "listings")
    ).drop("decided_at")
