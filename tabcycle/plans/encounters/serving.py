"""Score readmission requests, returning a predicted class and probability."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabcycle.functions.records import pack_json
from tabcycle.ml.model import Model
from tabcycle.ml.registry import CHAMPION_ONLY, ModelRegistry, Version
from tabcycle.ml.scoring import build_log_entries, log_inferences
from tabcycle.operators.requests import BAD_FIELDS, Field, validate_requests
from tabcycle.plans.encounters.layers import clean_stays
from tabcycle.plans.encounters.schema import FEATURES, STRING_COLUMNS, read_encounters
from tabcycle.plans.encounters.training import (
    ANY_MODEL,
    EARLY_MODEL,
    load_and_crown_forest,
    publish_logistic_model,
)
from tabcycle.plans.serving.schema import read_requests
from tabcycle.runtime import checkpoint
from tabcycle.sources.tables import Workspace, read_table

EARLY_READMISSION_FIELDS = tuple(
    Field(name, "text" if name in STRING_COLUMNS else "number", nullable=True)
    for name in FEATURES
)
# Input features of the any-readmission model, with the defaults used when a request omits a key.
ANY_READMISSION_DEFAULTS = {
    "age": "[50-60)",
    "time_in_hospital": 5,
    "num_lab_procedures": 45,
    "num_procedures": 1,
    "num_medications": 15,
    "number_outpatient": 0,
    "number_emergency": 0,
    "number_inpatient": 0,
    "number_diagnoses": 6,
    "med_change": "No",
    "diabetesmed": "Yes",
}
ANY_READMISSION_FIELDS = tuple(
    Field(
        name,
        "text" if name in STRING_COLUMNS else "whole",
        optional=True,
        default=default,
    )
    for name, default in ANY_READMISSION_DEFAULTS.items()
)


def _score_and_log(
    validated_df: DataFrame, version: Version, model: Model, workspace: Workspace
) -> DataFrame:
    """Score validated requests and write successful ones to the model's inference log, once per request ID."""
    is_valid = F.col(BAD_FIELDS) == ""
    log_entries_df = build_log_entries(
        model.predict(validated_df, score_of=1).select(
            "arrival_no",
            "request_id",
            "received_at",
            pack_json(model.preprocessor.spec.columns).alias("input_data"),
            F.lit(version.model_name).alias("model_name"),
            F.lit(str(version.number)).alias("model_version"),
            F.when(is_valid, "success").otherwise("error").alias("status"),
            F.when(is_valid, F.col("score")).alias("score"),
            F.when(is_valid, F.col("predicted")).alias("prediction"),
        )
    )
    log_inferences(
        log_entries_df.filter("status = 'success'"),
        workspace.table(f"{version.model_name}_log"),
    )
    return log_entries_df.selectExpr(
        "arrival_no",
        "request_id",
        "model_version",
        "status AS outcome",
        "score",
        "prediction",
    )


def score_readmission_requests(requests: DataFrame, workspace: Workspace) -> DataFrame:
    """Score requests with the serving early-readmission model. Each request must include all 20 features."""
    version, model = ModelRegistry(workspace).serving(EARLY_MODEL)
    validated_df = validate_requests(
        requests, "body", EARLY_READMISSION_FIELDS, inside="features"
    )
    return _score_and_log(validated_df, version, model, workspace)


def score_any_readmission_requests(
    requests: DataFrame, workspace: Workspace, inside: str | None = None
) -> DataFrame:
    """Score requests with the champion any-readmission random forest, using defaults for omitted fields.

    Fields are read from the top level of the request body, or from the object nested under `inside` if given.
    """
    version, model = ModelRegistry(workspace).serving(ANY_MODEL, CHAMPION_ONLY)
    return _score_and_log(
        validate_requests(requests, "body", ANY_READMISSION_FIELDS, inside),
        version,
        model,
        workspace,
    )


def readmission_request_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logistic regression model's predicted class and probability for each readmission request."""
    workspace = Workspace.scratch(spark, "stays")
    publish_logistic_model(
        checkpoint(clean_stays(read_encounters(spark, data_dir, heavy=True))), workspace
    )
    return score_readmission_requests(
        read_requests(spark, data_dir, "readmission"), workspace
    )


def any_readmission_request_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict readmission at any time for each 11-field form request, using the champion random forest."""
    workspace = Workspace.scratch(spark, "stays")
    load_and_crown_forest(
        read_encounters(spark, data_dir, heavy=True), data_dir, workspace
    )
    return score_any_readmission_requests(
        read_table(spark, data_dir, "stay_form_requests", heavy=True), workspace
    )
