"""Random splits and samples with exact sizes.

The random order is a seeded hash of the row key. Membership therefore depends only on the
rows and the seed: not on partitioning, file order or retried tasks.
"""

from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabcycle.functions.arrays import constant
from tabcycle.functions.numbers import floor_div
from tabcycle.operators.ordering import cut, get_range_count
from tabcycle.runtime import broadcast_if_small, collect_bounded

SEED = 42
SPLIT_COL = "data_split"
TEST_SHARE = Fraction(1, 5)
MAX_CLASSES = 100_000
SMALL_GROUP_ROWS = 10_000


def _assign_random_splits(
    df: DataFrame,
    key_cols: Sequence[str],
    get_sizes: Callable[[Column], Sequence[Column]],
    labels: Sequence,
    output_col: str,
    by: Sequence[str],
    seed: int,
    is_large: Column | None = None,
) -> DataFrame:
    """Apply `cut` in random order. Groups where `is_large` is false are each ranked in a single range."""
    # Hashes are uniform, so their leading bits give balanced ranges without sampling.
    range_id = F.shiftright("_draw", 64 - get_range_count(df.sparkSession).bit_length())
    if is_large is not None:
        range_id = F.when(is_large, range_id).otherwise(0)
    hashed_df = df.withColumn("_draw", F.xxhash64(F.lit(seed), *key_cols))
    return cut(
        hashed_df, ["_draw", *key_cols], get_sizes, labels, output_col, by, range_id
    ).drop("_draw")


def _floor_share(n_rows: Column, share: Fraction) -> Column:
    return floor_div(n_rows * share.numerator, share.denominator)


def split_random(
    df: DataFrame,
    key_cols: Sequence[str],
    test_share: Fraction = TEST_SHARE,
    by: Sequence[str] = (),
    seed: int = SEED,
) -> DataFrame:
    """Assign ceil(test_share * n) of each group's n rows to 'test' and the rest to 'train'."""
    input_df, is_large = df, None
    if by:
        # There may be billions of small groups, and splitting each into ranges would only inflate the group count.
        group_key = F.struct(*by)
        large_groups_df = (
            df.groupBy(group_key.alias("_large"))
            .count()
            .filter(F.col("count") > SMALL_GROUP_ROWS)
            .select("_large")
        )
        input_df = df.join(
            broadcast_if_small(large_groups_df), group_key == F.col("_large"), "left"
        )
        is_large = F.isnotnull("_large")

    def get_train_size(n_rows: Column) -> list[Column]:
        return [_floor_share(n_rows, 1 - test_share)]

    return _assign_random_splits(
        input_df,
        key_cols,
        get_train_size,
        ["train", "test"],
        SPLIT_COL,
        by,
        seed,
        is_large,
    ).drop("_large")


def apportion(n_samples: int, sizes: Mapping[str, int]) -> dict[str, int]:
    """Allocate `n_samples` in proportion to `sizes` by the largest remainder method; ties go to earlier classes."""
    total = sum(sizes.values())
    if n_samples > total:
        raise ValueError(f"Cannot draw {n_samples} of {total} rows.")
    if total == 0:
        return dict.fromkeys(sizes, 0)
    quotas = {stratum: n_samples * size // total for stratum, size in sizes.items()}
    by_remainder = sorted(
        sizes, key=lambda stratum: -(n_samples * sizes[stratum] % total)
    )
    for stratum in by_remainder[: n_samples - sum(quotas.values())]:
        quotas[stratum] += 1
    return quotas


class Strata:
    """Per-class row counts of a DataFrame, in label order."""

    def __init__(self, df: DataFrame, label: str):
        self.label = label
        self._stratum = F.to_json(F.struct(label))
        counts_df = df.groupBy(label).count().withColumn("stratum", self._stratum)
        rows = collect_bounded(counts_df, MAX_CLASSES, f"classes in {label}")
        rows.sort(key=lambda row: (row[label] is not None, row[label]))
        self.sizes = {row["stratum"]: row["count"] for row in rows}
        self.total = sum(self.sizes.values())

    def quotas(self, split_sizes: Sequence[int]) -> list[dict[str, int]]:
        """Return the per-class row counts for each split, allocated in order from the remaining rows."""
        remaining, split_quotas = self.sizes, []
        for size in split_sizes:
            split_quotas.append(apportion(size, remaining))
            remaining = {
                stratum: n_rows - split_quotas[-1][stratum]
                for stratum, n_rows in remaining.items()
            }
        return split_quotas

    def lookup(self, values_by_class: Mapping[str, int]) -> Column:
        """Return an expression that looks up each row's class in `values_by_class`."""
        return constant(dict(values_by_class), "map<string,bigint>")[self._stratum]


def sample_stratified_n(
    df: DataFrame,
    key_cols: Sequence[str],
    strata: Strata,
    sizes: Mapping,
    default_label,
    output_col: str = SPLIT_COL,
    seed: int = SEED,
) -> DataFrame:
    """Label disjoint stratified random samples of the given sizes; the remaining rows get `default_label`."""
    quotas = [strata.lookup(quota) for quota in strata.quotas(list(sizes.values()))]
    return _assign_random_splits(
        df,
        key_cols,
        lambda _: quotas,
        [*sizes, default_label],
        output_col,
        [strata.label],
        seed,
    )


def split_stratified(
    df: DataFrame,
    key_cols: Sequence[str],
    strata: Strata,
    test_share: Fraction = TEST_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Assign ceil(test_share * n) rows to 'test' and the rest to 'train', stratified by class."""
    return sample_stratified_n(
        df,
        key_cols,
        strata,
        {"test": ceil(test_share * strata.total)},
        "train",
        seed=seed,
    )


def split_three_way(
    df: DataFrame,
    key_cols: Sequence[str],
    strata: Strata,
    val_share: Fraction = Fraction(15, 100),
    test_share: Fraction = Fraction(15, 100),
    seed: int = SEED,
) -> DataFrame:
    """Hold out ceil((val_share + test_share) * n) rows and split them into 'test' and 'val', stratified by class."""
    n_holdout = ceil((val_share + test_share) * strata.total)
    n_test = ceil(n_holdout * test_share / (val_share + test_share))
    return sample_stratified_n(
        df,
        key_cols,
        strata,
        {"test": n_test, "val": n_holdout - n_test},
        "train",
        seed=seed,
    )


def sample_blocks(
    df: DataFrame,
    order_by: Sequence[str],
    n_blocks: int = 10,
    share: Fraction = Fraction(1, 10),
    seed: int = SEED,
) -> DataFrame:
    """Split ordered rows into equal-sized blocks and sample a fraction of each without replacement.

    Adds `block_no` (0-based, null for leftover rows) and `is_sampled`.
    """
    blocks_df = cut(
        df,
        order_by,
        lambda n_rows: [floor_div(n_rows, n_blocks)] * n_blocks,
        [*range(n_blocks), None],
        "block_no",
    )

    def get_sample_size(n_rows: Column) -> list[Column]:
        return [
            F.when(F.isnotnull("block_no"), _floor_share(n_rows, share)).otherwise(0)
        ]

    return _assign_random_splits(
        blocks_df,
        order_by,
        get_sample_size,
        [True, False],
        "is_sampled",
        ["block_no"],
        seed,
    )


def split_summary(df: DataFrame, target_col: str) -> DataFrame:
    """Return the row count and the positive rate of a binary target for each split."""
    return df.groupBy(SPLIT_COL).agg(
        F.count("*").alias("n_rows"), F.avg(target_col).alias("positive_rate")
    )
