"""Request validation against the input schemas saved with the models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabcycle.ml.registry import ModelRegistry
from tabcycle.ml.signature import build_request_fields
from tabcycle.operators.requests import ABSENT, MISTYPED, NULL, add_field_states
from tabcycle.plans.encounters.layers import clean_stays
from tabcycle.plans.encounters.schema import read_encounters
from tabcycle.plans.encounters.training import EARLY_MODEL, publish_logistic_model
from tabcycle.plans.listings.schema import read_listings
from tabcycle.plans.listings.training import MODEL_NAME as PRICE_MODEL
from tabcycle.plans.listings.training import filter_priced_listings, publish_price_model
from tabcycle.plans.serving.schema import read_requests
from tabcycle.runtime import checkpoint, run_concurrently
from tabcycle.sources.tables import Workspace


def check_inputs(
    requests: DataFrame,
    workspace: Workspace,
    model_name: str,
    inside: str | None = None,
) -> DataFrame:
    """Validate request bodies against the serving model's input schema, and return a row of counts per feature.

    A request is rejected if a feature is missing or has the wrong type. Each violation is stored with its cause in
    `<model_name>_refused_inputs`. Features are read from the body's top level, or the nested object named by `inside`.
    """
    _, model = ModelRegistry(workspace).serving(model_name)
    field_states = add_field_states(
        requests.select("arrival_no", "body"),
        "body",
        build_request_fields(model.input_types),
        inside,
    )
    invalid_fields = F.map_filter(
        "states", lambda _, state: state.isin(ABSENT, MISTYPED)
    )
    field_states = checkpoint(field_states.drop("body")).withColumn(
        "faults", invalid_fields
    )
    violations = field_states.select(
        "arrival_no", F.explode("faults").alias("feature_name", "cause")
    )
    workspace.table(f"{model_name}_refused_inputs").insert_if_absent(
        violations, "arrival_no"
    )

    feature_stats = [
        F.struct(
            F.lit(name).alias("feature_name"),
            F.lit(data_type).alias("input_type"),
            F.count("*").alias("n_inputs"),
            *[
                F.count_if(F.col("states")[name] == state).alias(f"n_{state}")
                for state in (ABSENT, NULL, MISTYPED)
            ],
            F.count_if(F.size("faults") > 0).alias("n_refused"),
        )
        for name, data_type in model.input_types.items()
    ]
    totals = field_states.agg(F.array(*feature_stats).alias("features"))
    return totals.select(F.lit(model_name).alias("model_name"), F.inline("features"))


def model_input_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price and readmission models' saved input schemas, with request validation counts per feature."""
    listings_workspace = Workspace.scratch(spark, "listings")
    stays_workspace = Workspace.scratch(spark, "stays")

    def check_price_inputs() -> DataFrame:
        publish_price_model(
            checkpoint(filter_priced_listings(read_listings(spark, data_dir))),
            listings_workspace,
        )
        return check_inputs(
            read_requests(spark, data_dir, "price"), listings_workspace, PRICE_MODEL
        )

    def check_readmission_inputs() -> DataFrame:
        publish_logistic_model(
            checkpoint(clean_stays(read_encounters(spark, data_dir, heavy=True))),
            stays_workspace,
        )
        return check_inputs(
            read_requests(spark, data_dir, "readmission"),
            stays_workspace,
            EARLY_MODEL,
            inside="features",
        )

    return DataFrame.unionByName(
        *run_concurrently(check_price_inputs, check_readmission_inputs)
    )
