"""Preprocessed training data, prepared once and reused across model fits."""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabcycle.errors import DataQualityError
from tabcycle.functions.arrays import constant
from tabcycle.ml.preprocessing import FEATURES_COL, FeatureSpec, Preprocessor
from tabcycle.runtime import checkpoint, collect_bounded

MAX_CLASSES = 10_000
# Learners make hundreds of passes, so tasks should be large enough to amortize scheduling overhead.
ROWS_PER_TASK = 50_000
MAX_TASKS = 8192
# Sparse passes are fast, so their tasks grow to this many rows before the task count exceeds FEW_TASKS.
SPARSE_ROWS_PER_TASK = 250_000
FEW_TASKS = 12
# Tree learners store features densely, at four bytes per feature per row. Each task also
# emits a histogram per open node, so tasks should be as large as memory allows.
ENTRIES_PER_TASK = 100_000_000


def _get_task_count(n_rows: int) -> int:
    return min(ceil(n_rows / ROWS_PER_TASK), MAX_TASKS)


@dataclass(frozen=True)
class TrainingExamples:
    """Training data. `frame` has id, features and label columns. For classification, the label indexes `classes`."""

    frame: DataFrame
    preprocessor: Preprocessor
    n_rows: int
    n_partitions: int
    input_types: dict[str, str]
    label_type: str
    classes: list | None = None
    class_rows: list[int] | None = None
    label_range: tuple[float, float] | None = None

    @property
    def width(self) -> int:
        return len(self.preprocessor.feature_names)

    @property
    def sparse_frame(self) -> DataFrame:
        """`frame` coalesced for sparsity-aware learners, which need no extra partitions for wide rows."""
        max_partitions = max(FEW_TASKS, ceil(self.n_rows / SPARSE_ROWS_PER_TASK))
        return self.frame.coalesce(min(_get_task_count(self.n_rows), max_partitions))


def prepare_examples(
    train: DataFrame,
    spec: FeatureSpec,
    label: str,
    key: Sequence[str],
    regression: bool = False,
) -> TrainingExamples:
    """Fit the preprocessor on the training data and apply it.

    Rows are partitioned and sorted by key, so seeded learners produce the same model regardless
    of input layout or cluster size. `train` is read more than once, so checkpoint it if it is
    expensive to compute.
    """
    row_id = F.col(key[0]) if len(key) == 1 else F.xxhash64(*key)
    train = train.select(row_id.alias("id"), *spec.columns, label)
    label_type = train.schema[label].dataType.simpleString()
    classes = class_counts = label_range = None
    if regression:
        n_rows, *label_range = train.agg(
            F.count("*"), F.min(label), F.max(label)
        ).first()
        target = F.col(label).cast("double").alias("label")
    else:
        counts = dict(
            collect_bounded(
                train.groupBy(label).count(), MAX_CLASSES, f"classes in {label}"
            )
        )
        n_rows, classes = sum(counts.values()), sorted(counts)
        class_counts = [counts[name] for name in classes]
        class_index = (
            F.array_position(constant(classes, f"array<{label_type}>"), F.col(label))
            - 1.0
        )
        target = class_index.alias(
            "label",
            metadata={"ml_attr": {"type": "nominal", "num_vals": max(2, len(classes))}},
        )
    if not n_rows:
        raise DataQualityError("There are no rows to train on.")

    preprocessor = Preprocessor.fit(train, spec)
    n_entries = n_rows * len(preprocessor.feature_names)
    n_partitions = max(_get_task_count(n_rows), ceil(n_entries / ENTRIES_PER_TASK))
    partitioned_df = train.repartition(n_partitions, "id").sortWithinPartitions("id")
    examples_df = checkpoint(
        preprocessor.transform(partitioned_df).select("id", FEATURES_COL, target)
    )
    types = dict(train.select(*spec.columns).dtypes), label_type
    return TrainingExamples(
        examples_df,
        preprocessor,
        n_rows,
        n_partitions,
        *types,
        classes,
        class_counts,
        label_range,
    )
