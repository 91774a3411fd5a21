"""Quality filtering: reject texts whose statistics are outliers for their language and source."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabcycle.llm.corpus import materialize_lookup, materialize, row_key
from tabcycle.llm.robust import (
    chi_square_quantile,
    fit_mcd,
    squared_mahalanobis_distance,
)
from tabcycle.llm.text_statistics import COUNT_COLUMNS, text_statistics

# Maps each variance-stabilized feature to its tolerance, a deviation too small to cause a rejection by itself.
FEATURES = {
    "ln(word_chars / n_words)": 0.08,
    "sqrt(n_symbols / word_chars)": 0.03,
    "sqrt(n_punctuation / word_chars)": 0.04,
    "sqrt(n_capitals / word_chars)": 0.05,
    "n_digits / word_chars": 0.06,
    "n_dup_lines / n_lines": 0.08,
    "n_repeat_words / n_words": 0.08,
}
# A document is scored against the first of these groups that is large enough.
GROUPING_LEVELS = (("lang", "source"), ("lang",), ())
_KEY_COLUMNS = ("text", "lang", "source")


@dataclass(frozen=True)
class QualityRules:
    """Fixed thresholds that a text must meet, and settings for the subsequent outlier detection."""

    min_words: int = 50
    max_repeat_percent: int = 50
    # MCD support fraction: the share of each group assumed to be inliers.
    support: float = 0.6
    # False positive rate: the share of a normally distributed group that would exceed the cutoff.
    false_alarm: float = 1e-6
    min_group: int = 50

    @property
    def cutoff(self) -> float:
        """The Mahalanobis distance beyond which a document is rejected."""
        return chi_square_quantile(1 - self.false_alarm, len(FEATURES)) ** 0.5


def _apply_quality_rules(docs: DataFrame, rules: QualityRules) -> DataFrame:
    group_keys = [
        F.xxhash64(F.lit(len(level)), *map(F.xxhash64, level))
        for level in GROUPING_LEVELS
    ]
    df = docs.select(
        row_key(*_KEY_COLUMNS).alias("key"),
        F.array(*group_keys).alias("groups"),
        "text",
    )
    n_words = F.col("n_words")
    base_failed = F.col("base_failed")
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    df = (
        materialize(text_statistics(df, keep=["key", "groups"]))
        .withColumn("base_failed", (n_words < max(rules.min_words, 1)) | too_repetitive)
        .withColumn("x", F.when(~base_failed, F.array(*map(F.expr, FEATURES))))
        .withColumn("distance", F.lit(None))
    )
    feature_vectors = df.filter(~base_failed).select(
        "x", F.explode("groups").alias("grp")
    )
    estimates = fit_mcd(
        feature_vectors, list(FEATURES.values()), rules.support, rules.min_group
    )
    for level in range(len(GROUPING_LEVELS)):
        df = (
            df.withColumn("grp", F.col("groups")[level])
            .join(estimates, "grp", "left")
            .withColumn(
                "distance",
                F.coalesce(
                    "distance", F.sqrt(squared_mahalanobis_distance(len(FEATURES)))
                ),
            )
            .select(*df.columns)
        )
    return df.withColumn(
        "kept",
        ~base_failed & F.coalesce(F.col("distance") <= rules.cutoff, F.lit(True)),
    )


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Check each row's `text` against fixed thresholds, then by robust distance from its `lang` and `source` group.

    Returns `doc_id`, the counts from `text_statistics`, `base_failed` (too short or too repetitive), the
    Mahalanobis `distance` and `kept`. Estimates are fitted on all rows that meet the fixed thresholds. A source
    with too few such rows falls back to its language, then to the whole corpus; if that is also too small,
    the distance is null and only the fixed thresholds apply.

    Null text is treated as empty and fails. A null language or source forms its own group. Every row is
    evaluated and counts towards its groups, including duplicates and rows with a null id. Other columns are
    ignored, and empty input gives empty output.
    """
    return _apply_quality_rules(docs, rules).select(
        "key.doc_id", *COUNT_COLUMNS, "base_failed", "distance", "kept"
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, preserving all input columns."""
    rejected = materialize_lookup(
        _apply_quality_rules(docs, rules).filter("NOT kept").select("key").distinct()
    )
    return docs.join(rejected, row_key(*_KEY_COLUMNS) == rejected["key"], "left_anti")
