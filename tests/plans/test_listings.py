import json
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from tabcycle.errors import ModelNotFoundError
from tabcycle.ml.learners import RegressionForest
from tabcycle.ml.registry import ModelRegistry
from tabcycle.plans.listings import drift, layers, retraining, serving, sql, training
from tabcycle.plans.listings.schema import read_listings, read_raw_listings
from tests.support import assert_same_rows, column, rows, run_sql

QUICK_FOREST = RegressionForest(trees=4, max_depth=5)
RAW_LISTINGS_SCHEMA = "raw_id bigint, batch_id string, record_data string"


def make_raw_listings(batch_id, size, shift, price_fn):
    """Generate synthetic raw listings with all four numeric features offset by `shift`."""
    numeric_features = [
        dict.fromkeys(("bed", "bath", "acre_lot", "house_size"), shift + i % 10)
        for i in range(size)
    ]
    categoricals = {
        "status": "ready for sale",
        "city": f"city {shift}",
        "state": "state",
    }
    records = [
        json.dumps({**features, **categoricals, "price": price_fn(i)})
        for i, features in enumerate(numeric_features)
    ]
    return [
        (batch_id * 1000 + i, str(batch_id), record) for i, record in enumerate(records)
    ]


def test_ingestion_is_idempotent_and_reports_empty_or_unreadable_files(
    frame, workspace
):
    payloads = ['[{"a": 1}, 2, {"a": 1}]', '{"data": []}', '[{"cut":']
    files = [
        (i, datetime(2026, 1, 1, tzinfo=UTC), payload)
        for i, payload in enumerate(payloads)
    ]
    landed_df = frame("file_id bigint, landed_at timestamp, file_text string", files)
    layers.land_replies(landed_df, workspace)
    assert rows(layers.land_replies(landed_df, workspace), "file_id", "record_no") == [
        (0, 1),
        (0, 3),
    ]
    assert rows(workspace.table("listing_failed_replies").read()) == [
        (1, "empty"),
        (2, "unreadable"),
    ]


def test_clean_layer_includes_late_rows_and_is_idempotent(spark, small, workspace):
    raw_df = read_raw_listings(spark, small)
    layers.build_clean_layer(
        raw_df.filter("batch_id < 'run_2026-09-14T08' AND raw_id % 9 > 0"), workspace
    )
    layers.build_clean_layer(raw_df, workspace)
    assert_same_rows(
        layers.build_clean_layer(raw_df, workspace),
        run_sql(sql.LISTING_CLEAN_LAYER, small),
    )
    rejected_sql = f"SELECT batch_id, missing_keys FROM ({sql.LISTING_BATCH_GATES}) WHERE NOT passed"
    rejected_df = workspace.table("listing_refused_batches").read()
    assert_same_rows(
        rejected_df.select("batch_id", "missing_keys"), run_sql(rejected_sql, small)
    )


def test_late_rows_are_reported_and_can_flip_batch_validation_result(frame, workspace):
    passing_batch = make_raw_listings(1, 10, 0, lambda i: i or None)
    failing_batch = make_raw_listings(2, 10, 0, lambda i: None if i else 5)
    assert rows(
        layers.build_clean_layer(
            frame(RAW_LISTINGS_SCHEMA, [passing_batch[0], failing_batch[0]]), workspace
        ),
        "raw_id",
    ) == [(2000,)]
    clean_df = layers.build_clean_layer(
        frame(RAW_LISTINGS_SCHEMA, passing_batch[1:] + failing_batch[1:]), workspace
    )
    assert column(clean_df, "raw_id", "raw_id") == list(range(1001, 1010))
    assert rows(workspace.table("listing_refused_batches").read(), "batch_id") == [
        ("2",)
    ]
    assert workspace.table(layers.LATE_ROWS_TABLE).read().count() == 18


def test_latest_batch_drift_includes_unpriced_records(spark, data_dir):
    unpriced = [
        (raw_id, "3", record)
        for raw_id, _, record in make_raw_listings(4, 50, 90, lambda i: None)
    ]
    input_dir = data_dir(
        "listing_records",
        RAW_LISTINGS_SCHEMA,
        [
            *make_raw_listings(1, 1500, 0, float),
            *make_raw_listings(3, 200, 0, float),
            *unpriced,
        ],
    )
    assert rows(
        drift.listing_latest_batch_drift(spark, input_dir), "n_drifted", "drifted"
    ) == [(5, True)]


def test_saved_champion_scores_all_listings_and_meets_r2_threshold(spark, small):
    scored = training.listing_batch_scoring(spark, small).toPandas()
    assert (
        len(scored) == read_raw_listings(spark, small).count()
        and scored.predicted.notna().all()
    )
    assert (
        1 - ((scored.predicted - scored.price) ** 2).mean() / scored.price.var(ddof=0)
        >= 0.7
    )


def test_predicted_prices_increase_with_house_size(spark, small):
    responses = serving.price_request_scoring(spark, small).toPandas()
    assert (
        responses.request_id.is_unique
        and responses.prediction.rank().corr(responses.house_size.rank()) > 0.5
    )


def test_retrained_candidate_mae_is_below_quarter_of_mean_price(spark, small):
    history_df = retraining.listing_retrain_on_drift(spark, small).filter(
        "n_clean > 200"
    )
    max_mae_df = history_df.agg(F.max("candidate_mae"))
    mean_price_df = read_listings(spark, small).agg(F.avg("price"))
    assert max_mae_df.first()[0] < mean_price_df.first()[0] / 4


def test_forest_regressor_meets_r2_threshold_on_test_split(spark, small):
    scored = training.listing_forest_regressor(spark, small).toPandas()
    train, test = (scored[scored.data_split == name] for name in ("train", "test"))
    assert scored.predicted.between(train.price.min(), train.price.max()).all()
    assert (
        1 - ((test.predicted - test.price) ** 2).mean() / test.price.var(ddof=0) >= 0.55
    )


def test_requests_are_logged_once_and_fail_without_a_model(
    spark, small, workspace, requests
):
    listings_df = read_listings(spark, small)
    with pytest.raises(ModelNotFoundError):
        training.score_listings(listings_df, workspace)
    serving.score_price_requests(requests([{}], ["early"]), workspace)
    training.publish_price_model(listings_df, workspace, QUICK_FOREST)
    assert (
        training.score_listings(listings_df, workspace)
        .filter("predicted IS NOT NULL")
        .count()
        == listings_df.count()
    )

    bodies = [
        {},
        {},
        {"house_size": "1500", "city": "Bogotá"},
        {"bed": None},
        "[]",
        {"house_size": 1},
    ]
    log_df = serving.score_price_requests(
        requests(bodies, ["early", "a", "b", "c", "d", "c"]), workspace
    )
    assert rows(
        log_df, "request_id", "model_version", "status", "house_size", "error_message"
    ) == [
        ("a", "1", "success", 1500.0, None),
        ("b", "1", "success", 1500.0, None),
        ("c", "1", "failed", None, "Invalid: bed"),
        ("d", "1", "failed", None, "Invalid: body"),
        ("early", "Unknown", "failed", None, "No model is available."),
    ]
    assert log_df.select(
        F.count_distinct("prediction"), F.count("prediction")
    ).first() == (1, 2)
    assert (
        log_df.filter(
            "response_time_ms BETWEEN 0.001 AND 600000 AND abs(waiting_time_ms) > 600000"
        ).count()
        == 5
    )


def test_retraining_promotes_skips_rejects_and_resumes_after_interruption(
    frame, workspace, monkeypatch
):
    records = [
        *make_raw_listings(1, 100, 0, lambda i: 1000 + 100 * (i % 7)),
        *make_raw_listings(2, 50, 0, lambda i: 1300),
        *make_raw_listings(3, 50, 20, lambda i: None),
        *make_raw_listings(4, 600, 40, lambda i: 1300),
        *make_raw_listings(5, 300, 80, lambda i: 9000 * (i % 7)),
    ]
    raw_df = frame(RAW_LISTINGS_SCHEMA, records)
    on_time_df = raw_df.filter("raw_id NOT BETWEEN 2040 AND 2049")

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ModelRegistry, "crown", raise_interrupted)
        retraining.retrain_on_drift(
            on_time_df.filter("batch_id < 3"), workspace, QUICK_FOREST
        )
    retraining.retrain_on_drift(
        on_time_df.filter("batch_id < 4"), workspace, QUICK_FOREST
    )
    history_df = retraining.retrain_on_drift(raw_df, workspace, QUICK_FOREST)

    assert rows(history_df, "batch_id", "reason", "n_clean", "outcome") == [
        ("1", "cold_start", 100, "PROMOTED"),
        ("2", "stable", 140, "SKIPPED"),
        ("4", "drift", 750, "PROMOTED"),
        ("5", "drift", 1050, "REJECTED"),
    ]
    candidate_maes = column(history_df, "candidate_mae", "batch_id")
    assert column(history_df, "champion_mae", "batch_id") == [
        None,
        None,
        candidate_maes[0],
        candidate_maes[2],
    ]
    registry = ModelRegistry(workspace)
    assert rows(registry.versions(), "model_version", "model_alias") == [
        (1, None),
        (2, "champion"),
    ]
    assert registry.runs().count() == 3
    assert rows(workspace.table("listing_new_places").read(), "category") == [
        ("city 40",),
        ("city 80",),
    ]
    assert [
        workspace.table(name).read().count()
        for name in (layers.LATE_ROWS_TABLE, "listings_clean")
    ] == [10, 1050]
