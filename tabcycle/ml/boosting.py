"""Multiclass gradient-boosted trees. MLlib's classifier only supports binary labels.

Each stage adds one tree per class to reduce the softmax log loss (Friedman 2001), with splits and
leaves chosen by second-order gain (Chen and Guestrin 2016). Rows stay in their partitions. Each
pass aggregates gradients into histograms, whose size is independent of the row count, and grows
the trees by one level. All classes and hyperparameter settings share each pass, so a whole
parameter grid needs no more passes than its longest-running model.
"""

import sys
from collections.abc import Iterator, Sequence
from functools import partial
from math import ceil, log, prod
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabcycle.functions.arrays import constant
from tabcycle.ml.examples import TrainingExamples
from tabcycle.ml.preprocessing import FEATURES_COL
from tabcycle.operators import spatial
from tabcycle.operators.spatial import as_matrix
from tabcycle.runtime import checkpoint

# Pickle the task code by value, so executors need NumPy and Arrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(spatial)

NUM_BINS = 128
LEAF_PENALTY = 1.0
# Completed trees are applied on the fly, then added to the checkpointed scores after this many passes.
PASSES_PER_CHECKPOINT = 16
# Number of scores (rows * classes * settings) that justifies a separate task.
SCORES_PER_TASK = 200_000
# Maximum number of histograms merged by a single task or the driver.
FAN_IN = 32
# For this many top levels, evaluating every split on every row is faster than looking up each row's split.
NARROW_LEVELS = 6

# A block stores one Arrow batch as raw buffers, which each pass reads without conversion.
_BLOCK_SCHEMA = "labels binary, bins binary, scores binary"
SUMS_SCHEMA = "sums binary"


class BoostingParams(NamedTuple):
    stages: int
    depth: int
    rate: float


class BoostingStage(NamedTuple):
    """One complete binary tree per class. Class k is rooted at node k, and node n has children 2n and 2n + 1.

    Each level lists its nodes' split features and thresholds, where a threshold is the last bin routed left.
    """

    levels: list[tuple[list[int], list[int]]]
    leaves: list[float]


class BoostedTrees(NamedTuple):
    """A fitted model. `edges` holds each feature's bin edges. The first stage has no levels and holds the log priors."""

    edges: list[list[float]]
    stages: list[BoostingStage]


def _bin_features(vectors: pa.Array, edges: Sequence[Sequence[float]]) -> np.ndarray:
    """Return bin indices with shape (n_features, n_rows)."""
    return np.array(
        list(map(np.searchsorted, edges, as_matrix(vectors).T)), dtype=np.uint8
    )


def _route_to_nodes(bins: np.ndarray, n_classes: int, levels: Sequence) -> np.ndarray:
    """Return the node that each row reaches in each class's tree."""
    node_offsets = np.zeros((n_classes, bins.shape[1]), np.uint8)
    for features, thresholds in levels[:NARROW_LEVELS]:
        shape = n_classes, len(thresholds) // n_classes, bins.shape[1]
        goes_right = (
            bins[features] > np.array(thresholds, bins.dtype)[:, None]
        ).reshape(shape)
        goes_right &= (
            node_offsets[:, None]
            == np.arange(goes_right.shape[1], dtype=np.uint8)[:, None]
        )
        node_offsets += node_offsets + goes_right.any(axis=1)
    nodes = node_offsets + (
        np.arange(n_classes)[:, None] << min(len(levels), NARROW_LEVELS)
    )
    for features, thresholds in levels[NARROW_LEVELS:]:
        nodes = 2 * nodes + (
            bins[np.take(features, nodes), np.arange(bins.shape[1])]
            > np.take(thresholds, nodes)
        )
    return nodes


def _add_stage_scores(
    scores: np.ndarray, bins: np.ndarray, stages: Sequence[BoostingStage]
) -> np.ndarray:
    return sum(
        (
            np.take(leaves, _route_to_nodes(bins, len(scores), levels))
            for levels, leaves in stages
        ),
        scores,
    )


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=0))
    return exp_scores / exp_scores.sum(axis=0)


def _serialize_block(
    labels: np.ndarray, bins: np.ndarray, scores: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "labels": [labels.tobytes()],
            "bins": [bins.tobytes()],
            "scores": [scores.tobytes()],
        }
    )


def _pack_blocks(
    edges: list[list[float]], n_scores: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield _serialize_block(
            batch["label"].to_numpy(),
            _bin_features(batch["vector"], edges),
            np.zeros((n_scores, len(batch))),
        )


def _unpack_blocks(
    pending: list[list[BoostingStage]], batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    """Yield each block's labels, bins and per-model scores, adding the `pending` stages to the stored scores."""
    for batch in batches:
        for block in zip(*batch.columns, strict=True):
            labels, bins, stored_scores = (field.as_buffer() for field in block)
            labels = np.frombuffer(labels)
            bins = np.frombuffer(bins, np.uint8).reshape(-1, len(labels))
            by_model = zip(
                np.frombuffer(stored_scores).reshape(len(pending), -1, len(labels)),
                pending,
                strict=True,
            )
            yield labels, bins, [
                _add_stage_scores(scores, bins, stages) for scores, stages in by_model
            ]


def _apply_pending_stages(
    pending: list[list[BoostingStage]], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for labels, bins, scores in _unpack_blocks(pending, batches):
        yield _serialize_block(labels, bins, np.stack(scores))


def _compute_gradient_histogram(
    bins: np.ndarray, labels: np.ndarray, scores: np.ndarray, levels: Sequence
) -> np.ndarray:
    """Return the gradient and Hessian sums, flattened in (feature, statistic, open node, bin) order."""
    one_hot_labels = labels == np.arange(len(scores))[:, None]
    probabilities = _softmax(scores)
    stats = (one_hot_labels - probabilities).ravel(), (
        probabilities * (1 - probabilities)
    ).ravel()
    bin_offsets = _route_to_nodes(bins, len(scores), levels) * NUM_BINS
    n_nodes = len(scores) << len(levels)
    cell_indices = ((bin_offsets + feature_bins).ravel() for feature_bins in bins)
    return np.concatenate(
        [
            np.bincount(indices, stat, n_nodes * NUM_BINS)
            for indices in cell_indices
            for stat in stats
        ]
    )


def sum_within_task(histograms: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Yield one row with the sum of a task's histograms, or nothing if there are none."""
    if (first := next(histograms, None)) is not None:
        yield pa.record_batch({"sums": [sum(histograms, first).tobytes()]})


def _compute_task_histograms(
    pending: list[list[BoostingStage]],
    growing: dict[int, list],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    return sum_within_task(
        np.concatenate(
            [
                _compute_gradient_histogram(bins, labels, scores[model], levels)
                for model, levels in growing.items()
            ]
        )
        for labels, bins, scores in _unpack_blocks(pending, batches)
    )


def _merge_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return sum_within_task(
        np.frombuffer(sums.as_buffer()) for batch in batches for sums in batch["sums"]
    )


def sum_over_tasks(histograms_df: DataFrame, n_tasks: int) -> np.ndarray:
    """Sum the per-task histograms with a tree reduction, so the driver collects at most FAN_IN of them."""
    while n_tasks > FAN_IN:
        n_tasks = ceil(n_tasks / FAN_IN)
        histograms_df = histograms_df.repartition(n_tasks).mapInArrow(
            _merge_histograms, SUMS_SCHEMA
        )
    return sum(np.frombuffer(row.sums) for row in histograms_df.collect())


def _find_level_splits(
    histogram: np.ndarray,
) -> tuple[tuple[list[int], list[int]], np.ndarray]:
    """Return each open node's best split and its children's Newton steps. A split at the last bin sends all rows left."""
    left_sums = histogram.transpose(1, 2, 0, 3).cumsum(axis=-1)
    gradient, hessian = np.stack(
        [left_sums, left_sums[..., -1:] - left_sums], axis=1
    ).reshape(2, 2, left_sums.shape[1], -1)
    steps = gradient / (hessian + LEAF_PENALTY)
    best = (gradient * steps).sum(axis=0).argmax(axis=1)
    return ((best // NUM_BINS).tolist(), (best % NUM_BINS).tolist()), steps[
        :, np.arange(len(best)), best
    ].T.ravel()


def _compute_bin_edges(rows: DataFrame) -> list[list[float]]:
    """Compute bin edges as the midpoints between each feature's quantiles, so any wide gap contains an edge."""
    percentages = constant(np.linspace(0, 1, NUM_BINS).tolist(), "array<double>")
    quantiles_df = (
        rows.select(F.posexplode("vector"))
        .groupBy("pos")
        .agg(F.percentile_approx("col", percentages))
    )
    distinct = [np.unique(values) for _, values in sorted(quantiles_df.collect())]
    return [(values[:-1] / 2 + values[1:] / 2).tolist() for values in distinct]


def fit_boosted_trees(
    examples: TrainingExamples, settings: Sequence[BoostingParams]
) -> list[BoostedTrees]:
    """Fit one model per hyperparameter setting.

    The checkpointed blocks hold each model's scores after its first `n_checkpointed` stages. `growing`
    maps each model to the levels of its current stage. A model is removed once all its stages are complete.
    """
    n_classes = len(examples.classes)
    parallelism = examples.frame.sparkSession.sparkContext.defaultParallelism
    target_tasks = ceil(examples.n_rows * n_classes * len(settings) / SCORES_PER_TASK)
    n_tasks = max(examples.n_partitions, min(target_tasks, parallelism))
    rows_df = examples.frame.select(
        "id", "label", vector_to_array(F.col(FEATURES_COL)).alias("vector")
    )
    edges = _compute_bin_edges(rows_df)
    pack = partial(_pack_blocks, edges, n_classes * len(settings))
    blocks_df = checkpoint(
        rows_df.repartition(n_tasks, "id").mapInArrow(pack, _BLOCK_SCHEMA)
    ).persist()

    prior_stage = BoostingStage(
        [], [log(count / examples.n_rows) for count in examples.class_rows]
    )
    stages, n_checkpointed = [[prior_stage] for _ in settings], [0] * len(settings)
    growing = {model: [] for model in range(len(settings))}
    for pass_number in range(
        1, 1 + max(params.stages * params.depth for params in settings)
    ):
        pending = [
            model_stages[count:]
            for model_stages, count in zip(stages, n_checkpointed, strict=True)
        ]
        sums = sum_over_tasks(
            blocks_df.mapInArrow(
                partial(_compute_task_histograms, pending, growing), SUMS_SCHEMA
            ),
            n_tasks,
        )
        if pass_number % PASSES_PER_CHECKPOINT == 0:
            updated_df = checkpoint(
                blocks_df.mapInArrow(
                    partial(_apply_pending_stages, pending), _BLOCK_SCHEMA
                )
            )
            blocks_df.unpersist()
            blocks_df, n_checkpointed = updated_df.persist(), list(map(len, stages))

        for model, levels in list(growing.items()):
            params, shape = settings[model], (
                len(edges),
                2,
                n_classes << len(levels),
                NUM_BINS,
            )
            histogram, sums = np.split(sums, [prod(shape)])
            level, steps = _find_level_splits(histogram.reshape(shape))
            levels.append(level)
            if len(levels) == params.depth:
                leaves = steps * params.rate * (n_classes - 1) / n_classes
                stages[model].append(BoostingStage(growing.pop(model), leaves.tolist()))
                if len(stages[model]) <= params.stages:
                    growing[model] = []
    blocks_df.unpersist()
    return [BoostedTrees(edges, model_stages) for model_stages in stages]


def predict_probabilities(model: BoostedTrees, features: Column) -> Column:
    """Return an array column of class probabilities."""
    edges, stages = model
    n_classes = len(stages[0].leaves)

    @F.arrow_udf("array<double>")
    def predict(vectors: pa.Array) -> pa.Array:
        scores = _add_stage_scores(
            np.zeros((n_classes, len(vectors))), _bin_features(vectors, edges), stages
        )
        return pa.FixedSizeListArray.from_arrays(
            _softmax(scores).T.ravel(), n_classes
        ).cast(pa.list_(pa.float64()))

    return predict(vector_to_array(features))
