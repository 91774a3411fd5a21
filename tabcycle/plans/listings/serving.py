"""Validation and scoring of price requests."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabcycle.functions.records import pack_json
from tabcycle.ml.model import Model
from tabcycle.ml.registry import CHAMPION_ONLY, ModelRegistry, Version
from tabcycle.ml.scoring import build_log_entries, get_unlogged_requests
from tabcycle.operators.monitoring import FAILED, SUCCESS
from tabcycle.operators.requests import BAD_FIELDS, Field, validate_requests
from tabcycle.plans.listings.schema import FOR_SALE, TO_BUILD, read_listings
from tabcycle.plans.listings.training import (
    FEATURE_SPEC,
    MODEL_NAME,
    filter_priced_listings,
    publish_price_model,
)
from tabcycle.plans.serving.schema import read_requests
from tabcycle.runtime import checkpoint
from tabcycle.sources.tables import Workspace

# Model input fields, with defaults for missing keys.
MODEL_FIELDS = (
    Field("bed", "number", optional=True, default=3.0),
    Field("bath", "number", optional=True, default=2.0),
    Field("acre_lot", "number", optional=True, default=0.25),
    Field("house_size", "number", optional=True, default=1500.0),
    Field("status", "text", optional=True, default=FOR_SALE),
    Field("city", "text", optional=True, default="Bogotá"),
    Field("state", "text", optional=True, default="Cundinamarca"),
)
# The input form has stricter constraints than the model, plus extra fields that the model ignores.
FORM_LIMITS = {
    "bed": {"minimum": 1, "maximum": 10},
    "bath": {"minimum": 1, "maximum": 10},
    "acre_lot": {"minimum": 0.01, "maximum": 100},
    "house_size": {"minimum": 100, "maximum": 20_000},
    "status": {"allowed": (FOR_SALE, TO_BUILD)},
}
FORM_FIELDS = (
    *[replace(field, **FORM_LIMITS.get(field.name, {})) for field in MODEL_FIELDS],
    Field("brokered_by", "whole", optional=True, nullable=True, minimum=1),
    *[
        Field(name, "text", optional=True, nullable=True)
        for name in ("street", "zip_code", "prev_sold_date")
    ],
)
UNKNOWN_VERSION = "Unknown"
LOG_TABLE = "price_log"


def sort_price_requests(requests: DataFrame, workspace: Workspace) -> DataFrame:
    """Store valid requests as typed rows and rejected ones with reasons, and return each validation result."""
    key_columns = ["arrival_no", "request_id"]
    validated = validate_requests(
        requests.select(*key_columns, "body"), "body", FORM_FIELDS
    )
    validated = checkpoint(validated.withColumn("is_valid", F.col(BAD_FIELDS) == ""))
    valid_requests = validated.filter("is_valid").select(
        *key_columns, *[field.name for field in FORM_FIELDS]
    )
    workspace.table("price_requests_valid").insert_if_absent(
        valid_requests, "arrival_no"
    )
    rejected_requests = validated.filter("NOT is_valid").select(
        *key_columns, BAD_FIELDS, "body"
    )
    workspace.table("price_requests_rejected").insert_if_absent(
        rejected_requests, "arrival_no"
    )
    return validated.select(*key_columns, "is_valid", BAD_FIELDS)


def answer_price_requests(
    requests: DataFrame, serving: tuple[Version, Model] | None
) -> DataFrame:
    """Score requests and return a log entry for each. Invalid requests fail, and all fail if there is no model."""
    is_valid = F.col(BAD_FIELDS) == ""
    metadata_columns = ["request_id", "arrival_no", "received_at"]
    validated = validate_requests(
        requests.select(*metadata_columns, "body"), "body", MODEL_FIELDS
    )
    if serving is None:
        version = UNKNOWN_VERSION
        error = F.lit("No model is available.")
        scored = validated.withColumn("predicted", F.lit(None).cast("double"))
    else:
        version = str(serving[0].number)
        error = F.when(~is_valid, F.concat(F.lit("Invalid: "), BAD_FIELDS))
        scored = serving[1].predict(validated)
    return scored.select(
        *metadata_columns,
        F.when(is_valid, pack_json(FEATURE_SPEC.columns))
        .otherwise(F.col("body"))
        .alias("input_data"),
        F.lit(MODEL_NAME).alias("model_name"),
        F.lit(version).alias("model_version"),
        F.when(error.isNull(), SUCCESS).otherwise(FAILED).alias("status"),
        F.when(error.isNull(), F.col("house_size")).alias("house_size"),
        F.when(error.isNull(), F.col("predicted")).alias("prediction"),
        error.alias("error_message"),
    )


def score_price_requests(requests: DataFrame, workspace: Workspace) -> DataFrame:
    """Score each new request ID once with the champion, log successes and failures, and return the log."""
    registry = ModelRegistry(workspace)
    log_table = workspace.table(LOG_TABLE)
    champion = registry.resolve(MODEL_NAME, CHAMPION_ONLY)
    serving = (champion, registry.load(champion)) if champion else None
    log_table.append(
        build_log_entries(
            answer_price_requests(get_unlogged_requests(requests, log_table), serving)
        )
    )
    return log_table.read()


def price_request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every price request against the form's types, ranges and allowed values."""
    return sort_price_requests(
        read_requests(spark, data_dir, "price"), Workspace.scratch(spark, "listings")
    )


def price_request_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every price request with a forest trained on all priced listings, and return the inference log."""
    listings = checkpoint(filter_priced_listings(read_listings(spark, data_dir)))
    workspace = Workspace.scratch(spark, "listings")
    if not listings.isEmpty():
        publish_price_model(listings, workspace)
    inference_log = score_price_requests(
        read_requests(spark, data_dir, "price"), workspace
    )
    responses = inference_log.drop(
        "input_data",
        "model_name",
        "inference_timestamp",
        "response_time_ms",
        "waiting_time_ms",
    )
    return responses.withColumnRenamed("status", "outcome")
