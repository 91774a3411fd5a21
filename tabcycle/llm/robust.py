"""Minimum covariance determinant (MCD) estimation for many groups at once, without sampling.

A concentration step (Rousseeuw and Van Driessen, 1999) refits a group's centre and covariance to the rows
closest to its current estimate. To find those rows without sorting the group, Spark aggregates moments
into narrow distance bins (*shells*). A task then sums each group's innermost shells.
"""

from collections.abc import Iterator, Sequence
from itertools import combinations_with_replacement
from math import ceil, sqrt
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabcycle.llm.corpus import map_batches, materialize
from tabcycle.llm.texts import unnest
from tabcycle.runtime import BROADCAST_BYTES

# Shells per doubling of the squared distance. A group has a few hundred shells regardless of its row count.
SHELLS_PER_OCTAVE = 16
GROUPS_PER_TASK = 2_000
MAX_STEPS = 20
# The fit has converged once no group's log determinant changes by more than this.
TOLERANCE = 0.02

_ESTIMATE_SCHEMA = "grp long, n_rows long, centre array<double>, whitening array<double>, log_det double, change double"


def _wilson_hilferty_distribution(dof: int) -> NormalDist:
    """Return the Wilson-Hilferty normal approximation to the cube root of a chi-square variable divided by `dof`."""
    return NormalDist(1 - 2 / (9 * dof), sqrt(2 / (9 * dof)))


def chi_square_quantile(probability: float, dof: int) -> float:
    return dof * _wilson_hilferty_distribution(dof).inv_cdf(probability) ** 3


def _consistency_factor(support: float, n_features: int) -> float:
    """Return the factor that scales the covariance of a normal sample's innermost fraction to the full covariance."""
    cutoff = chi_square_quantile(support, n_features)
    return support / _wilson_hilferty_distribution(n_features + 2).cdf(
        (cutoff / (n_features + 2)) ** (1 / 3)
    )


def squared_mahalanobis_distance(n_features: int) -> Column:
    """Return the squared Mahalanobis distance of column `x`, using the `centre` and `whitening` columns."""
    components = [
        " + ".join(
            f"get(whitening, {i * n_features + j}) * (get(x, {j}) - get(centre, {j}))"
            for j in range(i + 1)
        )
        for i in range(n_features)
    ]
    return F.expr(" + ".join(f"pow({component}, 2)" for component in components))


def _run_concentration_step(
    batches: Iterator[pa.RecordBatch], floors: np.ndarray, support: float
) -> Iterator[list]:
    n_features = len(floors)
    upper_indices = np.triu_indices(n_features)
    consistency = _consistency_factor(support, n_features)
    for batch in batches:
        shells, offsets = unnest(batch["shells"])
        moments = shells.field("moments").flatten().to_numpy().reshape(len(shells), -1)
        estimates = []
        for group_moments, prev_log_det in zip(
            np.split(moments, offsets[1:-1]), batch["log_det"].to_pylist(), strict=True
        ):
            counts = group_moments[:, 0]
            support_size = support * counts.sum()
            # Weight the boundary shell by the fraction of its rows needed to reach the support size.
            weights = np.clip(
                (support_size - (np.cumsum(counts) - counts)) / counts, 0, 1
            )
            _, centre, products = np.split(
                weights @ group_moments / support_size, [1, 1 + n_features]
            )
            second_moments = np.empty((n_features, n_features))
            second_moments[upper_indices] = second_moments.T[upper_indices] = products
            covariance = consistency * (
                second_moments - np.outer(centre, centre)
            ) + np.diag(floors**2)
            whitening = np.linalg.inv(np.linalg.cholesky(covariance))
            log_det = np.linalg.slogdet(covariance).logabsdet
            estimates.append(
                (
                    round(counts.sum()),
                    centre,
                    whitening.ravel(),
                    log_det,
                    abs(log_det - prev_log_det),
                )
            )
        yield [batch["grp"], *zip(*estimates, strict=True)]


def _initialize_from_medians(
    points_df: DataFrame, floors: Sequence[float], min_rows: int
) -> DataFrame:
    """Build an outlier-robust initial estimate from medians, quantizing values to keep the aggregation state small."""
    medians = [
        f"median(round(get(x, {i}) / {floor / 4}D)) * {floor / 4}D"
        for i, floor in enumerate(floors)
    ]
    centre = F.expr(f"array({', '.join(medians)})")
    groups_df = points_df.groupBy("grp").agg(
        F.count("*").alias("n_rows"), centre.alias("centre")
    )
    whitening = F.lit(np.diag(1 / np.array(floors)).ravel().tolist())
    return groups_df.filter(F.col("n_rows") >= min_rows).withColumns(
        {"whitening": whitening, "log_det": F.lit(np.inf)}
    )


def fit_mcd(
    points_df: DataFrame, floors: Sequence[float], support: float, min_rows: int
) -> DataFrame:
    """Estimate the `centre` and `whitening` of the vectors `x` for each `grp` with at least `min_rows` rows.

    `support` is the fraction of a group's rows used in the estimate. `floors` are standard deviations whose
    squares are added to the covariance diagonal, because a near-constant feature would make it singular.
    The result is ready to join on `grp` and carries a broadcast hint if it is small enough.
    """
    if not 0.5 <= support < 1:
        raise ValueError("The support must be at least a half and less than one.")
    n_features = len(floors)
    features = [f"get(x, {i})" for i in range(n_features)]
    terms = [
        "1D",
        *features,
        *(f"{a} * {b}" for a, b in combinations_with_replacement(features, 2)),
    ]
    moments = F.expr(f"array({', '.join(f'sum({term})' for term in terms)})")
    shell = F.floor(
        F.log2(1 + squared_mahalanobis_distance(n_features)) * SHELLS_PER_OCTAVE
    )

    estimates_df = materialize(_initialize_from_medians(points_df, floors, min_rows))
    n_groups = estimates_df.count()
    join_hint = (
        "broadcast"
        if 8 * (n_features + 2) ** 2 * n_groups <= BROADCAST_BYTES
        else "merge"
    )
    for _ in range(MAX_STEPS if n_groups else 0):
        shells_df = (
            points_df.join(estimates_df.hint(join_hint), "grp")
            .groupBy("grp", "log_det", shell.alias("shell"))
            .agg(moments.alias("moments"))
            .groupBy("grp", "log_det")
            .agg(
                F.sort_array(F.collect_list(F.struct("shell", "moments"))).alias(
                    "shells"
                )
            )
            .coalesce(ceil(n_groups / GROUPS_PER_TASK))
        )
        estimates_df = materialize(
            map_batches(
                shells_df,
                _run_concentration_step,
                _ESTIMATE_SCHEMA,
                np.array(floors),
                support,
            )
        )
        if estimates_df.filter(F.col("change") > TOLERANCE).isEmpty():
            break
    return estimates_df.select("grp", "n_rows", "centre", "whitening").hint(join_hint)
