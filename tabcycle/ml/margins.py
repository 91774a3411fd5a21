"""Support vector classifiers on mapped features, trained with Newton's method in the primal (Chapelle 2007).

Mapped rows are many times wider than the input, so they are never persisted: tasks map one small batch at a time, and
all classes share each pass. The hinge loss is smoothed within a band that shrinks until its effect is negligible.
"""

import sys
from collections.abc import Iterator, Sequence
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column
from pyspark.sql import functions as F

from tabcycle.ml.boosting import SUMS_SCHEMA, sum_over_tasks, sum_within_task
from tabcycle.ml.examples import TrainingExamples
from tabcycle.ml.kernels import FeatureMap
from tabcycle.ml.preprocessing import FEATURES_COL
from tabcycle.operators.spatial import as_matrix
from tabcycle.runtime import checkpoint

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Each task accumulates one Hessian per class. Newton's method is practical up to this many entries in total.
MAX_CURVATURES = 1 << 21
MAX_ITERATIONS = 100
FEATURE_MAP_BATCH_ROWS = 1024
# Use more than FEW_TASKS tasks only when each would otherwise exceed ROWS_PER_TASK rows.
FEW_TASKS = 12
ROWS_PER_TASK = 1_000_000
LINE_SEARCH_STEPS = np.array(
    [0, *2 ** np.arange(1, -3, -0.5), *2.0 ** np.arange(-3, -14, -2)]
)


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        labels = batch["label"].to_numpy()
        points = as_matrix(batch["vector"])
        yield pa.record_batch(
            {"labels": [labels.tobytes()], "points": [points.tobytes()]}
        )


def _iter_mapped_chunks(
    feature_map: FeatureMap, classes: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    """Yield chunks of mapped features with a one-vs-rest target (+1 or -1) per class and row."""
    for batch in batches:
        for block in zip(*batch.columns, strict=True):
            labels, points = (np.frombuffer(value.as_buffer()) for value in block)
            points = points.reshape(len(labels), -1)
            for start in range(0, len(labels), FEATURE_MAP_BATCH_ROWS):
                chunk = slice(start, start + FEATURE_MAP_BATCH_ROWS)
                yield feature_map(points[chunk]), np.where(
                    labels[chunk] == classes[:, None], 1.0, -1.0
                )


def _compute_margins(planes: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Compute the margin per hyperplane and row. Each hyperplane holds its weights followed by its intercept."""
    return planes[:, :-1] @ features.T + planes[:, -1:]


def _compute_derivatives(
    portions, planes: np.ndarray, bands: np.ndarray, batches: Iterator
) -> Iterator[pa.RecordBatch]:
    """Compute the gradient of the total loss and the upper triangle of its Hessian for each class."""
    gradients = np.zeros(planes.shape)
    hessians = np.zeros((*planes.shape, planes.shape[1]))
    for features, targets in portions(batches):
        scaled_slack = (1 - targets * _compute_margins(planes, features)) / bands[
            :, None
        ]
        residuals = targets * (np.clip(scaled_slack, -1, 1) + 1) / 2
        gradients -= np.column_stack([residuals @ features, residuals.sum(axis=1)])
        for hessian, in_band in zip(hessians, np.abs(scaled_slack) < 1, strict=True):
            if in_band.any():
                design_matrix = np.column_stack(
                    [features[in_band], np.ones(np.count_nonzero(in_band))]
                )
                hessian += design_matrix.T @ design_matrix
    upper_triangles = hessians[:, *np.triu_indices(planes.shape[1])] / (
        2 * bands[:, None]
    )
    return sum_within_task(iter([np.hstack([gradients, upper_triangles])]))


def _compute_step_losses(
    portions,
    planes: np.ndarray,
    bands: np.ndarray,
    moves: np.ndarray,
    batches: Iterator,
) -> Iterator[pa.RecordBatch]:
    """Compute the total hinge loss and the smoothing term for each line search step size and class."""

    def compute_losses(features: np.ndarray, targets: np.ndarray) -> np.ndarray:
        margins, deltas = np.split(
            _compute_margins(np.vstack([planes, moves]), features), 2
        )
        slack = (
            1
            - targets * margins
            - LINE_SEARCH_STEPS[:, None, None] * (targets * deltas)
        )
        smoothing = np.square(np.maximum(bands[:, None] - np.abs(slack), 0)).sum(
            axis=2
        ) / (4 * bands)
        return np.stack([np.maximum(slack, 0).sum(axis=2), smoothing])

    return sum_within_task(compute_losses(*chunk) for chunk in portions(batches))


def minimize_hinge(
    run_pass,
    feature_map: FeatureMap,
    shape: tuple[int, int],
    c: float,
    tolerance: float,
) -> np.ndarray:
    """Fit a hyperplane per class, minimizing `c` times the total hinge loss plus half the weights' squared L2 norm."""
    planes = np.zeros(shape)
    bands = np.full(shape[0], 1.25)
    active = np.arange(shape[0])
    penalty_mask = np.arange(shape[1]) < shape[1] - 1
    upper_indices = np.triu_indices(shape[1])
    for _ in range(MAX_ITERATIONS):
        current = planes[active]
        indices = np.arange(len(active))
        state = (
            partial(_iter_mapped_chunks, feature_map, active),
            current,
            bands[active],
        )
        gradients, upper_triangles = np.hsplit(
            c
            * run_pass(partial(_compute_derivatives, *state)).reshape(len(indices), -1),
            [shape[1]],
        )
        hessians = np.zeros((*current.shape, shape[1]))
        hessians[:, *upper_indices] = hessians[:, *upper_indices[::-1]] = (
            upper_triangles
        )
        directions = -np.linalg.solve(
            hessians + np.eye(shape[1]), (gradients + current * penalty_mask)[..., None]
        )[..., 0]

        hinge, smoothing = c * run_pass(
            partial(_compute_step_losses, *state, directions)
        ).reshape(2, len(LINE_SEARCH_STEPS), -1)
        candidates = current + LINE_SEARCH_STEPS[:, None, None] * directions
        objectives = (
            hinge + smoothing + np.square(candidates * penalty_mask).sum(axis=2) / 2
        )
        best = objectives.argmin(axis=0), indices
        improvement = objectives[0] - objectives[best]
        threshold = tolerance * np.maximum(objectives[best], c)
        planes[active] = candidates[best]
        bands[
            active[(improvement < smoothing[best]) & (smoothing[best] > threshold)]
        ] /= 3
        active = active[np.maximum(improvement, smoothing[best]) > threshold]
        if not len(active):
            break
    return planes


def fit_hyperplanes(
    examples: TrainingExamples,
    feature_map: FeatureMap,
    n_components: int,
    c: float,
    tolerance: float,
) -> list[list[float]]:
    """Fit one-vs-rest hyperplanes on the `n_components` mapped features."""
    n_tasks = min(
        examples.n_partitions,
        FEW_TASKS * ceil(examples.n_rows / ROWS_PER_TASK / FEW_TASKS),
    )
    train_df = examples.frame.select(
        "label", vector_to_array(F.col(FEATURES_COL)).alias("vector")
    ).coalesce(n_tasks)
    blocks_df = checkpoint(
        train_df.mapInArrow(_pack_blocks, "labels binary, points binary")
    )

    def run_pass(func) -> np.ndarray:
        return sum_over_tasks(blocks_df.mapInArrow(func, SUMS_SCHEMA), n_tasks)

    return minimize_hinge(
        run_pass, feature_map, (len(examples.classes), n_components + 1), c, tolerance
    ).tolist()


def predict_max_margin_class(
    planes: Sequence[Sequence[float]], feature_map: FeatureMap, features: Column
) -> Column:
    """Return the index of the hyperplane with the largest margin for each row. Ties go to the lowest index."""
    coefficients = np.array(planes)

    @F.arrow_udf("int")
    def predict(vectors: pa.Array) -> pa.Array:
        chunks = np.array_split(
            as_matrix(vectors), ceil(len(vectors) / FEATURE_MAP_BATCH_ROWS)
        )
        predictions = [
            _compute_margins(coefficients, feature_map(points)).argmax(axis=0)
            for points in chunks
        ]
        return pa.array(np.concatenate(predictions), pa.int32())

    return predict(vector_to_array(features))
