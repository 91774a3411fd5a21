"""Common training steps: fit on the training split, score all rows, evaluate and record the runs."""

import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabcycle.ml.examples import prepare_examples
from tabcycle.ml.learners import Learner, RegressionForest
from tabcycle.ml.model import Model
from tabcycle.ml.preprocessing import FeatureSpec
from tabcycle.ml.registry import ModelRegistry, Run
from tabcycle.operators.evaluation import accuracy_and_f1
from tabcycle.operators.relational import union_batches
from tabcycle.operators.splitting import SPLIT_COL
from tabcycle.runtime import checkpoint, map_concurrently, spread

MetricsFn = Callable[[DataFrame, Sequence[str]], DataFrame]

log = logging.getLogger(__name__)


def fit_models(
    train_df: DataFrame,
    spec: FeatureSpec,
    label: str,
    key_cols: Sequence[str],
    learners: Mapping[str, Learner],
    vocabulary: DataFrame | None = None,
) -> dict[str, Model]:
    """Fit the learners concurrently on the same preprocessed training data."""
    is_regression = any(
        isinstance(learner, RegressionForest) for learner in learners.values()
    )
    examples = prepare_examples(train_df, spec, label, key_cols, is_regression)
    models = map_concurrently(
        lambda learner: Model.fit(learner, examples, vocabulary), learners.values()
    )
    return dict(zip(learners, models, strict=True))


def score_candidates(
    df: DataFrame, models: Mapping[str, Model], score_of=None
) -> DataFrame:
    """Score a checkpointed DataFrame once per model and union the results, tagged with `model_name`."""
    df = spread(df)

    def score(name: str) -> DataFrame:
        return checkpoint(
            models[name].predict(df, score_of).withColumn("model_name", F.lit(name))
        )

    return union_batches(map_concurrently(score, models))


def evaluate_candidates(
    scored_df: DataFrame, label: str, metrics_fn: MetricsFn
) -> dict[str, dict[str, dict[str, float]]]:
    """Compute metrics for each model on each data split."""
    results = {}
    for row in metrics_fn(
        scored_df.withColumn("actual", F.col(label)), ["model_name", SPLIT_COL]
    ).collect():
        metrics = row.asDict()
        name = metrics.pop("model_name")
        split = metrics.pop(SPLIT_COL)
        results.setdefault(name, {})[split] = metrics
        log.info("Model %s on %s rows: %s", name, split, metrics)
    return results


def train_and_record(
    df: DataFrame,
    spec: FeatureSpec,
    label: str,
    key_cols: Sequence[str],
    learners: Mapping[str, Learner],
    registry: ModelRegistry,
    metrics_fn: MetricsFn = accuracy_and_f1,
    vocabulary: DataFrame | None = None,
) -> tuple[list[Run], DataFrame]:
    """Fit each learner on the 'train' split and record its run. Return the runs and predictions for all rows.

    Each run stores test metrics without a prefix and training metrics as `train_<name>`.
    """
    df = checkpoint(df)
    models = fit_models(
        df.filter(F.col(SPLIT_COL) == "train"),
        spec,
        label,
        key_cols,
        learners,
        vocabulary,
    )
    scored_df = score_candidates(df, models)
    runs = []
    for name, metrics_by_split in evaluate_candidates(
        scored_df, label, metrics_fn
    ).items():
        train_metrics = {
            f"train_{metric}": value
            for metric, value in metrics_by_split["train"].items()
        }
        runs.append(
            Run(name, models[name], metrics_by_split.get("test", {}) | train_metrics)
        )
    registry.record(runs)
    return runs, scored_df


def train_and_publish(
    df: DataFrame,
    spec: FeatureSpec,
    label: str,
    key_cols: Sequence[str],
    learners: Mapping[str, Learner],
    registry: ModelRegistry,
    metrics_fn: MetricsFn = accuracy_and_f1,
    vocabulary: DataFrame | None = None,
) -> DataFrame:
    """Run `train_and_record`, then promote each model to champion under its name."""
    runs, scored_df = train_and_record(
        df, spec, label, key_cols, learners, registry, metrics_fn, vocabulary
    )
    registry.crown({run.run_id: run.experiment for run in runs})
    return scored_df
