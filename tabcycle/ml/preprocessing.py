"""Convert table columns into a feature vector. All fitted state is saved with the model."""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property
from typing import Literal

from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabcycle.functions.arrays import constant, count_at_most
from tabcycle.operators.features import fit_medians, fit_modes, fit_scales
from tabcycle.runtime import collect_bounded, run_concurrently

FEATURES_COL = "features"
# Models store every training category. Exceeding this total across all columns raises an error.
MAX_CATEGORIES = 2_000_000
# Up to this many one-hot slots are encoded with direct comparisons, which is cheaper than assembling sparse vectors.
DENSE_SLOTS = 16


@dataclass(frozen=True)
class FeatureSpec:
    """A model's feature columns and preprocessing options.

    One-hot encoding ignores unseen values. Ordinal encoding indexes the sorted training values,
    maps unseen values to -1, and treats the codes as numeric. Missing numeric values are imputed
    with the training median if `fill_median` is set, otherwise 0. Missing categorical values are
    imputed with the training mode if `fill_mode` is set, otherwise `fill_text`.
    """

    numeric: tuple[str, ...]
    categorical: tuple[str, ...] = ()
    encoding: Literal["one_hot", "ordinal"] = "one_hot"
    fill_median: bool = False
    fill_mode: bool = False
    fill_text: str | None = None
    standardize: bool = False

    @property
    def columns(self) -> list[str]:
        return [*self.numeric, *self.categorical]


def _fit_categories(train: DataFrame, spec: FeatureSpec) -> dict[str, list[str]]:
    """Return the sorted distinct values of each categorical column."""
    if not spec.categorical:
        return {}
    unpivoted_df = train.unpivot([], list(spec.categorical), "name", "value")
    # Mode imputation never introduces a new category.
    non_null_df = (
        unpivoted_df.dropna()
        if spec.fill_mode or spec.fill_text is None
        else unpivoted_df.fillna(spec.fill_text)
    )
    categories = defaultdict(list)
    for name, value in collect_bounded(
        non_null_df.distinct(), MAX_CATEGORIES, f"categories in {spec.categorical}"
    ):
        categories[name].append(value)
    return {name: sorted(categories[name]) for name in spec.categorical}


def _to_dense_vector(columns: list[Column]) -> Column:
    return array_to_vector(F.array(*columns).cast("array<double>"))


@dataclass
class Preprocessor:
    """A `FeatureSpec` with its fitted imputation values, categories and scaling statistics."""

    spec: FeatureSpec
    fills: dict[str, float | str] = field(default_factory=dict)
    categories: dict[str, list[str]] = field(default_factory=dict)
    scales: dict[str, tuple[float, float]] = field(default_factory=dict)

    @classmethod
    def fit(cls, train: DataFrame, spec: FeatureSpec) -> "Preprocessor":
        medians, modes, categories = run_concurrently(
            lambda: fit_medians(train, spec.numeric) if spec.fill_median else {},
            lambda: fit_modes(train, spec.categorical) if spec.fill_mode else {},
            lambda: _fit_categories(train, spec),
        )
        defaults = dict.fromkeys(spec.numeric, 0.0) | dict.fromkeys(
            spec.categorical, spec.fill_text
        )
        preprocessor = cls(spec, defaults | medians | modes, categories)
        if spec.standardize:
            numeric_cols = preprocessor._numbers()
            preprocessor.scales = fit_scales(
                train.withColumns(numeric_cols), list(numeric_cols)
            )
        return preprocessor

    def _filled(self, name: str) -> Column:
        return F.coalesce(name, F.lit(self.fills[name]))

    def _code(self, name: str) -> Column:
        categories = constant(self.categories[name], "array<string>")
        value = self._filled(name)
        code = count_at_most(categories, len(self.categories[name]), value) - 1
        return F.when(F.get(categories, code) == value, code).otherwise(-1)

    def _numbers(self) -> dict[str, Column]:
        codes = (
            {name: self._code(name) for name in self.spec.categorical}
            if self.spec.encoding == "ordinal"
            else {}
        )
        return {name: self._filled(name) for name in self.spec.numeric} | codes

    def _slot_values(self) -> Iterator[tuple[str, str]]:
        columns = self.spec.categorical if self.spec.encoding == "one_hot" else ()
        return (
            (name, str(value)) for name in columns for value in self.categories[name]
        )

    def _slots(self) -> list[str]:
        return [f"{name}={value}" for name, value in self._slot_values()]

    def _flags(self) -> list[Column]:
        matches = (
            self._filled(name).cast("string").eqNullSafe(value)
            for name, value in self._slot_values()
        )
        return [match.cast("double") for match in matches]

    @cached_property
    def _slot_encoder(self) -> CountVectorizerModel:
        return CountVectorizerModel.from_vocabulary(
            self._slots(), "_tokens", "_flags", binary=True
        )

    @property
    def feature_names(self) -> list[str]:
        """The feature names, in vector order."""
        return (
            self.spec.columns
            if self.spec.encoding == "ordinal"
            else [*self.spec.numeric, *self._slots()]
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the `features` vector: numeric features, then one-hot slots (sparse above `DENSE_SLOTS`)."""
        numeric_cols = []
        for name, value in self._numbers().items():
            mean, scale = self.scales.get(name, (0.0, 1.0))
            numeric_cols.append((value - mean) / (scale or 1.0))
        slots = self._slots()
        if len(slots) <= DENSE_SLOTS:
            return df.withColumn(
                FEATURES_COL, _to_dense_vector([*numeric_cols, *self._flags()])
            )
        tokens = [
            F.concat(F.lit(f"{name}="), self._filled(name))
            for name in self.spec.categorical
        ]
        numeric_meta = {"ml_attr": {"num_attrs": len(numeric_cols)}}
        tokenized_df = df.select(
            "*",
            _to_dense_vector(numeric_cols).alias("_numbers", metadata=numeric_meta),
            F.array(*tokens).alias("_tokens"),
        )
        encoded_df = self._slot_encoder.transform(tokenized_df)
        assembled_df = VectorAssembler(
            inputCols=["_numbers", "_flags"], outputCol=FEATURES_COL
        ).transform(encoded_df)
        # Keep only the vector size in the metadata, or Spark carries every slot name through downstream plans.
        features_meta = {"ml_attr": {"num_attrs": len(numeric_cols) + len(slots)}}
        return assembled_df.drop("_numbers", "_tokens", "_flags").withMetadata(
            FEATURES_COL, features_meta
        )
