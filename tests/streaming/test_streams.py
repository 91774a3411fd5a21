"""Streaming tests that ingest files incrementally, restart between triggers, and replay a failed micro-batch."""

import json
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tabcycle.ml.learners import RegressionForest
from tabcycle.ml.registry import ModelRegistry
from tabcycle.plans.cover.schema import REPLY_SCHEMA
from tabcycle.plans.listings.schema import (
    LISTING_SPEC,
    read_listings,
    read_raw_listings,
)
from tabcycle.plans.listings.serving import answer_price_requests
from tabcycle.plans.listings.sql import LISTING_RETRAIN_DECISIONS
from tabcycle.plans.listings.training import MODEL_NAME, publish_price_model
from tabcycle.sources.tables import VersionedParquetTable
from tabcycle.streaming import dedup, feed, gate, monitor, scoring
from tabcycle.streaming.triggers import run_available_now, landed_files
from tests.support import assert_same_rows, get_data_dir, rows, run_sql

NOON = datetime(2026, 1, 1, 12, tzinfo=UTC)


@pytest.fixture
def play(spark, workspace, monkeypatch):
    """Run a streaming job batch by batch. The last trigger fails after writing `fail_after_table` and is retried."""

    def run(job, batches, fail_after_table):
        def consume():
            run_available_now(
                job(
                    landed_files(spark, workspace.path("inbox"), batches[0].schema),
                    workspace,
                )
            )

        def append_and_crash(table, *args):
            result = original_append(table, *args)
            if table.path.endswith(fail_after_table):
                raise InterruptedError
            return result

        for batch_df in batches:
            batch_df.write.mode("append").parquet(workspace.path("inbox"))
            if batch_df is batches[-1]:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="InterruptedError"
                ):
                    patch.setattr(VersionedParquetTable, "append", append_and_crash)
                    consume()
            consume()

    original_append = VersionedParquetTable.append
    return run


@pytest.fixture
def replies(frame):
    def make_reply(reply_id, *soil_types):
        records = [["1"] * 10 + ["area", soil_type, "0"] for soil_type in soil_types]
        return frame(
            REPLY_SCHEMA, [(reply_id, NOON, None, None, [["short"], *records])]
        )

    return [make_reply(1, "b", "a"), make_reply(2, "c" * 300, "a", None)]


def test_ingests_feed_rows_exactly_once(play, replies, workspace):
    play(feed.stream_ingest, replies, feed.LANDED_TABLE)
    ingested_rows = rows(
        workspace.table(feed.LANDED_TABLE).read(),
        "reply_id",
        "row_no",
        "group_number",
        "soil_type",
    )
    assert ingested_rows == [
        (1, 2, 1, "b"),
        (1, 3, 1, "a"),
        (2, 2, 1, "c" * 255),
        (2, 3, 1, "a"),
        (2, 4, 1, ""),
    ]


def test_encoding_is_stable_across_restarts_and_replays(play, replies, workspace):
    play(feed.stream_encode, replies, "vocabulary")
    encoded_rows = rows(workspace.table(feed.CODED_TABLE).read())
    assert encoded_rows == [
        (1, 2, 0, 0),
        (1, 3, 0, 1),
        (2, 2, 0, 2),
        (2, 3, 0, 1),
        (2, 4, 0, 3),
    ]


def test_dedup_keeps_first_record_within_and_across_triggers(play, frame, workspace):
    schema = "arrival bigint, id string, body string"
    batches = [
        frame(schema, [(5, "a", "later"), (4, "a", None)]),
        frame(schema, [(1, "a", "late"), (6, "A", "new")]),
    ]
    play(
        lambda stream_df, ws: dedup.stream_dedup(
            stream_df, "id", "arrival", ws, "firsts"
        ),
        batches,
        "firsts",
    )
    assert rows(workspace.table("firsts").read()) == [("A", 6, "new"), ("a", 4, None)]


def test_late_row_updates_its_event_time_windows(play, frame, workspace, monkeypatch):
    monkeypatch.setattr(monitor, "COMPACT_BEYOND", 1)
    schema = "inference_timestamp timestamp, model_name string, status string, response_time_ms double"
    initial_df = frame(
        schema,
        [(NOON, "m", "success", 10.0), (NOON + timedelta(days=9), "m", None, 1.0)],
    )
    late_df = frame(schema, [(NOON + timedelta(minutes=1), "m", "failed", 1.0)])
    play(monitor.stream_monitor, [initial_df, late_df], monitor.PANEL_TABLE)
    panel_rows = rows(monitor.read_panel(workspace))
    assert [row[2:4] for row in panel_rows] == [
        (1, 0),
        *[(2, 1)] * 4,
        (1, 1),
        *[(1, 0)] * 5,
    ]
    assert panel_rows[1][4:] == (2 / 300, 0.5, 10.0, [0] + [1] * 13)


def test_streaming_decisions_match_batch_decisions(play, spark, workspace, monkeypatch):
    monkeypatch.setattr(gate, "COMPACT_BEYOND", 0)
    data_dir = get_data_dir("sf0.001")
    raw_df = read_raw_listings(spark, data_dir)
    batches = [
        raw_df.filter(f"batch_id {op} 'run_2026-09-14T09'") for op in ("<", ">=")
    ]
    play(
        lambda stream_df, ws: gate.stream_drift_gate(
            stream_df, "record_data", LISTING_SPEC, ws
        ),
        batches,
        "decisions",
    )
    assert_same_rows(
        workspace.table(gate.DECISIONS_TABLE).read(),
        run_sql(LISTING_RETRAIN_DECISIONS, data_dir),
    )


def test_late_records_are_reported_and_added_to_history_without_changing_decisions(
    play, frame, workspace
):
    schema = "batch_id string, record_data string"
    record = json.dumps(dict.fromkeys(LISTING_SPEC.fields, 1))
    batches = [
        frame(schema, [(batch_id, record) for batch_id in batch_ids])
        for batch_ids in ("aa", "ab")
    ]
    play(gate.stream_listing_gate, batches, gate.LATE_TABLE)
    assert rows(
        workspace.table(gate.DECISIONS_TABLE).read(), "batch_id", "n_records"
    ) == [("a", 2), ("b", 1)]
    assert rows(workspace.table(gate.LATE_TABLE).read()) == [("a", 1)]
    assert (
        workspace.table(gate.HISTORY_TABLE)
        .read()
        .filter("field_name = 'bed'")
        .agg(F.sum("n_kept"))
        .first()[0]
        == 4
    )


def test_running_stream_switches_to_new_champion_unless_loading_fails(
    spark, frame, workspace
):
    schema = "request_id string, arrival_no bigint, received_at timestamp, body string"
    listings_df = read_listings(spark, get_data_dir("sf0.001"))
    forest = RegressionForest(trees=1, max_depth=2)
    registry_updates = [
        lambda: None,
        lambda: publish_price_model(listings_df, workspace, forest),
        lambda: ModelRegistry(workspace).crown(
            {"a run without a saved model": MODEL_NAME}
        ),
        lambda: publish_price_model(listings_df, workspace, forest),
    ]
    frame(schema, []).write.parquet(workspace.path("inbox"))
    requests_df = landed_files(spark, workspace.path("inbox"), schema)
    writer = scoring.stream_score(
        requests_df, MODEL_NAME, answer_price_requests, workspace, "log"
    )
    query = writer.trigger(processingTime="200 milliseconds").start()
    try:
        for arrival_no, update_registry in enumerate(registry_updates):
            update_registry()
            frame(schema, [("same id", arrival_no, NOON, "{}")]).write.mode(
                "append"
            ).parquet(workspace.path("inbox"))
            while (
                not workspace.table("log").exists()
                or workspace.table("log").read().count() <= arrival_no
            ):
                query.processAllAvailable()
    finally:
        query.stop()
    log_rows = rows(
        workspace.table("log").read(), "arrival_no", "model_version", "status"
    )
    assert log_rows == [
        (0, "Unknown", "failed"),
        (1, "1", "success"),
        (2, "1", "success"),
        (3, "3", "success"),
    ]


def test_encoding_is_stable_after_vocabulary_compaction(
    play, replies, workspace, monkeypatch
):
    monkeypatch.setattr(feed, "COMPACT_BEYOND", 1)
    play(
        feed.stream_encode,
        [*replies, replies[0].withColumn("reply_id", F.lit(3).cast("long"))],
        feed.CODED_TABLE,
    )
    encoded_df = workspace.table(feed.CODED_TABLE).read()
    assert [row[-1] for row in rows(encoded_df)] == [0, 1, 2, 1, 3, 0, 1]
    assert len(workspace.table("vocabulary").live_paths()) == 1


def test_deduplicates_redelivered_rows(play, frame, workspace):
    batches = [
        frame("arrival_no bigint, request_id string", [(1, "a")] * n_copies)
        for n_copies in (2, 1)
    ]
    play(dedup.stream_first_requests, batches, dedup.FIRST_REQUESTS_TABLE)
    assert rows(workspace.table(dedup.FIRST_REQUESTS_TABLE).read()) == [("a", 1)]
