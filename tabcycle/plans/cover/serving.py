"""Score cover type requests containing either one plot as positional values or multiple plots with named fields."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabcycle.ml.registry import ModelRegistry
from tabcycle.operators.requests import (
    BAD_BODY,
    BAD_FIELDS,
    BAD_LENGTH,
    Field,
    validate_instances,
    validate_positional,
)
from tabcycle.operators.vocabulary import apply_vocabulary, unseen_values
from tabcycle.plans.cover.schema import (
    CATEGORICAL,
    CODE_COLUMNS,
    MEASURES,
    read_replies,
)
from tabcycle.plans.cover.training import (
    MODEL_NAME,
    train_cover_forest,
    train_with_growing_vocabulary,
)
from tabcycle.plans.serving.schema import read_requests
from tabcycle.runtime import checkpoint
from tabcycle.sources.tables import Workspace

PLOT_FIELDS = (
    *[Field(name, "number") for name in MEASURES],
    *[Field(name, "text") for name in CATEGORICAL],
)


def score_positional_requests(requests: DataFrame, workspace: Workspace) -> DataFrame:
    """Score requests of 12 positional values. Encode unseen categories as -1 and persist a warning for each."""
    _, model = ModelRegistry(workspace).serving(MODEL_NAME)
    validation_error = F.col(BAD_FIELDS)
    is_valid = F.col(BAD_FIELDS) == ""
    validated_df = validate_positional(
        requests.select("arrival_no", "body"), "body", PLOT_FIELDS, inside="features"
    )
    encoded_df = apply_vocabulary(
        validated_df.drop("body"), model.vocabulary, CODE_COLUMNS
    )
    predictions_df = checkpoint(
        model.predict(encoded_df).withColumn("warnings", unseen_values(CODE_COLUMNS))
    )
    warnings_df = predictions_df.filter(is_valid).select(
        "arrival_no", F.inline("warnings")
    )
    workspace.table("unseen_values").insert_if_absent(warnings_df, "arrival_no")

    outcome = (
        F.when(is_valid, "success")
        .when(validation_error == BAD_BODY, "bad_body")
        .when(validation_error == BAD_LENGTH, "bad_length")
        .otherwise("bad_value")
    )
    result_columns = [*CODE_COLUMNS.values(), "n_warnings", "predicted"]
    return predictions_df.withColumn("n_warnings", F.size("warnings")).select(
        "arrival_no",
        outcome.alias("outcome"),
        *[F.when(is_valid, F.col(name)).alias(name) for name in result_columns]
    )


def score_instance_requests(requests: DataFrame, workspace: Workspace) -> DataFrame:
    """Score multi-instance requests in order, rejecting any with an invalid instance. Encode unseen categories as 0."""
    _, model = ModelRegistry(workspace).serving(MODEL_NAME)
    instances_df = checkpoint(
        validate_instances(
            requests.select("arrival_no", "body"), "body", PLOT_FIELDS, "instances"
        )
    )
    rejected_df = checkpoint(
        instances_df.filter(F.col(BAD_FIELDS) != "")
        .groupBy("arrival_no")
        .agg(F.min(F.struct("instance_no", BAD_FIELDS)).alias("first"))
        .select("arrival_no", "first.*")
    )
    workspace.table("cover_refusals").insert_if_absent(rejected_df, "arrival_no")
    encoded_df = apply_vocabulary(
        instances_df.join(rejected_df, "arrival_no", "left_anti"),
        model.vocabulary,
        CODE_COLUMNS,
        unseen=0,
    )
    return model.predict(encoded_df).select(
        "arrival_no", "instance_no", *CODE_COLUMNS.values(), "predicted"
    )


def cover_request_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome, category codes, warning count and predicted cover type for each positional request."""
    workspace = Workspace.scratch(spark, "plots")
    train_with_growing_vocabulary(read_replies(spark, data_dir), workspace)
    return score_positional_requests(read_requests(spark, data_dir, "cover"), workspace)


def cover_instance_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted cover type for each plot in the accepted multi-instance requests."""
    workspace = Workspace.scratch(spark, "plots")
    train_cover_forest(read_replies(spark, data_dir), workspace)
    return score_instance_requests(
        read_requests(spark, data_dir, "cover_batch"), workspace
    )
