"""Routing and scoring of species prediction requests by model name."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabcycle.errors import ModelNotFoundError
from tabcycle.functions.times import iso_utc
from tabcycle.ml.model import Model
from tabcycle.ml.registry import ModelRegistry
from tabcycle.ml.scoring import score_by_model_name, write_prediction_jsonl
from tabcycle.operators.requests import (
    BAD_FIELDS,
    Field,
    validate_positional,
    validate_requests,
)
from tabcycle.plans.penguins.loading import replace_encoded
from tabcycle.plans.penguins.schema import (
    CATEGORICAL_COLUMNS,
    LABEL,
    MEASUREMENT_COLUMNS,
    get_complete_penguins,
    read_penguins,
)
from tabcycle.plans.penguins.search import (
    ENCODED_FEATURES,
    MODEL_NAMES,
    ONE_OF_EACH,
    search_species_models,
)
from tabcycle.plans.penguins.training import SERVED_MODELS, train_served_models
from tabcycle.plans.serving.schema import read_requests
from tabcycle.runtime import checkpoint, map_concurrently
from tabcycle.sources.tables import Workspace, read_table

REQUEST_FIELDS = (
    *[Field(name, "text") for name in CATEGORICAL_COLUMNS],
    *[Field(name, "number") for name in MEASUREMENT_COLUMNS],
    Field("study_year", "whole"),
)
ENCODED_FIELDS = tuple(Field(name, "number") for name in ENCODED_FEATURES.columns)


def _route_requests(validated_df: DataFrame, models: Mapping[str, Model]) -> DataFrame:
    """Score validated requests by model name, adding `outcome` and, on success, the predicted species."""
    is_known_model = F.col("model_name").isin(*models)
    is_valid = F.col(BAD_FIELDS) == ""
    result_columns = {
        "outcome": F.when(is_known_model & is_valid, "success")
        .when(is_known_model, "invalid")
        .otherwise("unknown_model"),
        LABEL: F.when(is_valid, F.col("predicted")),
    }
    return (
        score_by_model_name(validated_df.drop("body"), models, "model_name")
        .withColumns(result_columns)
        .drop("predicted")
    )


def score_encoded_requests(requests: DataFrame, workspace: Workspace) -> DataFrame:
    """Score requests of seven encoded features with the requested model family or tuned model (default: forest).

    Each family uses its Production version, falling back to its latest version.
    """
    registry = ModelRegistry(workspace)
    versions = [
        version
        for version in map_concurrently(registry.resolve, MODEL_NAMES.values())
        if version
    ]
    if not versions:
        raise ModelNotFoundError("No search has registered a species model.")
    models = dict(
        map_concurrently(
            lambda version: (version.model_name, registry.load(version)), versions
        )
    )
    resolved_df = requests.fillna({"model_name": "forest"}).replace(
        MODEL_NAMES, subset="model_name"
    )
    validated_df = validate_positional(
        resolved_df, "body", ENCODED_FIELDS, inside="features"
    )
    return _route_requests(validated_df, models).select(
        "arrival_no", "model_name", "outcome", LABEL
    )


def score_species_requests(requests: DataFrame, workspace: Workspace) -> DataFrame:
    """Score requests with the published models, log predictions as JSON Lines and store rejected requests."""
    registry = ModelRegistry(workspace)
    is_success = F.col("outcome") == "success"
    models = {
        version.model_name: model
        for version, model in map_concurrently(registry.serving, SERVED_MODELS)
    }
    responses_df = checkpoint(
        _route_requests(validate_requests(requests, "body", REQUEST_FIELDS), models)
    )

    feature_columns = [field.name for field in REQUEST_FIELDS]
    write_prediction_jsonl(
        responses_df.filter(is_success),
        feature_columns,
        LABEL,
        workspace.path("species_predictions"),
    )
    rejected_df = responses_df.filter(~is_success).select(
        "arrival_no", "outcome", BAD_FIELDS
    )
    workspace.table("species_refusals").insert_if_absent(rejected_df, "arrival_no")
    logged_at = F.when(is_success, iso_utc(F.col("received_at"))).alias("logged_at")
    return responses_df.select("arrival_no", "model_name", "outcome", logged_at, LABEL)


def species_request_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the random forest and logistic regression models, then score each species request by model name."""
    workspace = Workspace.scratch(spark, "birds")
    train_served_models(
        checkpoint(get_complete_penguins(read_penguins(spark, data_dir))), workspace
    )
    return score_species_requests(read_requests(spark, data_dir, "species"), workspace)


def encoded_species_request_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the model search, then score each positional request with the requested family's Production model."""
    workspace = Workspace.scratch(spark, "birds")
    encoded_df = replace_encoded(read_penguins(spark, data_dir), workspace)
    search_species_models(encoded_df, ONE_OF_EACH, workspace, "bird_families")
    return score_encoded_requests(
        read_table(spark, data_dir, "bird_vector_requests", heavy=True), workspace
    )
