"""Training and batch scoring for the house price random forest."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabcycle.ml.learners import RegressionForest
from tabcycle.ml.model import Model
from tabcycle.ml.preprocessing import FeatureSpec
from tabcycle.ml.registry import CHAMPION_ONLY, ModelRegistry, Run
from tabcycle.ml.training import fit_models, train_and_publish
from tabcycle.operators.evaluation import regression_metrics
from tabcycle.operators.gating import ABSENT_KEYS
from tabcycle.operators.splitting import SPLIT_COL, split_random
from tabcycle.plans.listings.schema import (
    CATEGORICAL_COLUMNS,
    KEY,
    LISTING_SPEC,
    NUMERIC_COLUMNS,
    PRICE,
    UNKNOWN_CATEGORY,
    read_listings,
)
from tabcycle.runtime import checkpoint
from tabcycle.sources.tables import Workspace

MODEL_NAME = "house_price"
PRICE_FOREST = RegressionForest(trees=100, max_depth=15)
FEATURE_SPEC = FeatureSpec(
    NUMERIC_COLUMNS, CATEGORICAL_COLUMNS, fill_median=True, fill_text=UNKNOWN_CATEGORY
)


def filter_priced_listings(listings: DataFrame) -> DataFrame:
    """Return listings with a price. Drop the absent-keys column, which no model uses, to avoid a second JSON parse."""
    return listings.filter(F.isnotnull(PRICE)).drop(ABSENT_KEYS)


def fit_price_model(
    listings: DataFrame, forest: RegressionForest = PRICE_FOREST
) -> Model:
    """Fit the forest on the listings that have a price. Fails if there are none."""
    return fit_models(
        filter_priced_listings(listings), FEATURE_SPEC, PRICE, KEY, {MODEL_NAME: forest}
    )[MODEL_NAME]


def publish_price_model(
    listings: DataFrame, workspace: Workspace, forest: RegressionForest = PRICE_FOREST
) -> None:
    """Fit the forest, register it as the next version and promote it to champion."""
    ModelRegistry(workspace).publish(
        MODEL_NAME, Run(MODEL_NAME, fit_price_model(listings, forest))
    )


def score_listings(listings: DataFrame, workspace: Workspace) -> DataFrame:
    """Overwrite the scored table with the champion's predicted price for every listing."""
    version, model = ModelRegistry(workspace).serving(MODEL_NAME, CHAMPION_ONLY)
    scored = model.predict(listings).select(
        *KEY, F.lit(str(version.number)).alias("model_version"), PRICE, "predicted"
    )
    return workspace.table("listings_scored").replace(scored)


def _read_checkpointed_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return checkpoint(read_listings(spark, data_dir).select(*KEY, *LISTING_SPEC.fields))


def listing_forest_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a forest on the training split only, and return every priced listing with its split and prediction."""
    split_listings = split_random(
        filter_priced_listings(_read_checkpointed_listings(spark, data_dir)), KEY
    )
    registry = ModelRegistry(Workspace.scratch(spark, "listings"))
    scored = train_and_publish(
        split_listings,
        FEATURE_SPEC,
        PRICE,
        KEY,
        {MODEL_NAME: PRICE_FOREST},
        registry,
        regression_metrics,
    )
    return scored.select(*KEY, PRICE, SPLIT_COL, "predicted")


def listing_batch_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a champion model and score every raw listing with it, including those without a price."""
    listings = _read_checkpointed_listings(spark, data_dir)
    workspace = Workspace.scratch(spark, "listings")
    publish_price_model(listings, workspace)
    return score_listings(listings, workspace)
