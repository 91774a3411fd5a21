"""A trained model packaged with the preprocessing and metadata needed to score raw DataFrames."""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabcycle.functions.arrays import constant
from tabcycle.ml.examples import TrainingExamples
from tabcycle.ml.learners import (
    LEARNERS_BY_FAMILY,
    OUTPUT_COL,
    PROBABILITIES_COL,
    Learner,
)
from tabcycle.ml.preprocessing import FeatureSpec, Preprocessor
from tabcycle.ml.signature import require_inputs
from tabcycle.runtime import map_concurrently
from tabcycle.sources import files


@dataclass
class Model:
    """A fitted model. `input_types` and `label_type` record the training schema; `input_example` may hold sample rows.

    `vocabulary` holds the category codes of a model trained on pre-encoded columns.
    """

    learner: Learner
    preprocessor: Preprocessor
    parts: list
    input_types: dict[str, str]
    label_type: str
    classes: list | None = None
    label_range: tuple[float, float] | None = None
    vocabulary: DataFrame | None = None
    input_example: Sequence[dict] = ()

    @classmethod
    def fit(
        cls,
        learner: Learner,
        examples: TrainingExamples,
        vocabulary: DataFrame | None = None,
    ) -> "Model":
        return replace(
            cls.fit_together([learner.resolved(examples)], examples)[0],
            vocabulary=vocabulary,
        )

    @classmethod
    def fit_together(
        cls, learners: Sequence[Learner], examples: TrainingExamples
    ) -> list["Model"]:
        """Fit resolved learners that have the same `fit_group`."""
        signature = (
            examples.input_types,
            examples.label_type,
            examples.classes,
            examples.label_range,
        )
        fitted = zip(
            learners, learners[0].fit_together(learners, examples), strict=True
        )
        return [
            cls(learner, examples.preprocessor, parts, *signature)
            for learner, parts in fitted
        ]

    def label_of(self, output: Column) -> Column:
        """Map a predicted class index to its label, or clip a regression output to the training label range."""
        if self.classes is not None:
            return constant(self.classes, f"array<{self.label_type}>")[output]
        min_label, max_label = map(F.lit, self.label_range)
        return F.greatest(min_label, F.least(output, max_label))

    def predict(self, df: DataFrame, score_of=None) -> DataFrame:
        """Add a `predicted` column. Raise an error if a feature column is missing or has the wrong type.

        If `score_of` is set, also add `score`: that class's probability, or null if the family has no probabilities.
        """
        require_inputs(df, self.input_types)
        features_df = self.preprocessor.transform(df)
        scored_df = self.learner.predict(
            features_df, self.parts, len(self.preprocessor.feature_names)
        )
        output_cols = [self.label_of(F.col(OUTPUT_COL)).alias("predicted")]
        if score_of is not None:
            score = F.lit(None).cast("double")
            if PROBABILITIES_COL in scored_df.columns:
                score = (
                    F.col(PROBABILITIES_COL)[self.classes.index(score_of)]
                    if score_of in self.classes
                    else F.lit(0.0)
                )
            output_cols.append(score.alias("score"))
        return scored_df.select(*df.columns, *output_cols)

    def save(self, path: str, parts_path: str | None = None) -> None:
        """Save the model to a new directory. The metadata file is written last and marks the save as complete.

        `parts_path` points to a saved model with the same parts, which are referenced instead of written again.
        """
        spark = SparkSession.active()
        if parts_path is None:
            map_concurrently(
                lambda i: self.learner.save_part(self.parts[i], f"{path}/part-{i}"),
                range(len(self.parts)),
            )
        if self.vocabulary is not None:
            self.vocabulary.write.parquet(f"{path}/vocabulary")
        metadata = {
            "family": self.learner.family,
            "settings": asdict(self.learner),
            "preprocessor": asdict(self.preprocessor),
            "signature": [
                self.input_types,
                self.label_type,
                self.classes,
                self.label_range,
            ],
            "input_example": self.input_example,
            "n_parts": len(self.parts),
            "parts_path": parts_path,
            "has_vocabulary": self.vocabulary is not None,
        }
        files.write_text(spark, f"{path}/model.json", json.dumps(metadata))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Model":
        metadata = json.loads(files.read_text(spark, f"{path}/model.json"))
        learner = LEARNERS_BY_FAMILY[metadata["family"]](**metadata["settings"])
        preprocessor_state = metadata["preprocessor"]
        preprocessor = Preprocessor(
            **{**preprocessor_state, "spec": FeatureSpec(**preprocessor_state["spec"])}
        )
        part_paths = [
            f"{metadata['parts_path'] or path}/part-{i}"
            for i in range(metadata["n_parts"])
        ]
        parts = map_concurrently(
            lambda part_path: learner.load_part(spark, part_path), part_paths
        )
        vocabulary = (
            spark.read.parquet(f"{path}/vocabulary")
            if metadata["has_vocabulary"]
            else None
        )
        return cls(
            learner,
            preprocessor,
            parts,
            *metadata["signature"],
            vocabulary,
            metadata["input_example"],
        )
