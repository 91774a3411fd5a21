"""Feature maps that let a linear classifier stand in for a kernel one, at a cost linear in the rows."""

import math
from collections import Counter
from collections.abc import Callable
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from tabcycle.functions.arrays import constant

# Turns a matrix of rows into a matrix of mapped rows, inside a task.
FeatureMap = Callable[[np.ndarray], np.ndarray]


def _sample_fourier_params(
    width: int, gamma: float, size: int, seed: int
) -> list[list[float]]:
    frequencies = (
        np.random.RandomState(seed)
        .normal(0, math.sqrt(2 * gamma), (size // 2, width))
        .tolist()
    )
    return [
        [*frequency, phase] for frequency in frequencies for phase in (0.0, math.pi / 2)
    ]


def rbf_features(x: Column, width: int, gamma: float, size: int, seed: int) -> Column:
    """Random Fourier features (Rahimi and Recht 2007), whose dot products approximate exp(-gamma * |x - y|^2).

    NumPy guarantees that `RandomState` never changes, so a saved model needs only the seed.
    """
    waves = _sample_fourier_params(width, gamma, size, seed)

    def feature(wave: Column) -> Column:
        return F.cos(
            sum((wave[axis] * x[axis] for axis in range(width)), wave[width])
        ) * math.sqrt(2 / len(waves))

    return F.transform(constant(waves, "array<array<double>>"), feature)


def make_rbf_map(width: int, gamma: float, size: int, seed: int) -> FeatureMap:
    """`radial_features` for a matrix. Cosines are taken in single precision, which is several times faster."""
    waves = np.array(_sample_fourier_params(width, gamma, size, seed)).T
    scale = np.sqrt(2 / waves.shape[1])
    return (
        lambda points: np.cos(
            np.column_stack([points, np.ones(len(points))]) @ waves, dtype=np.float32
        )
        * scale
    )


def _build_monomials(width: int, gamma: float, degree: int) -> list[dict]:
    def weight(axes: tuple[int, ...]) -> float:
        orderings = math.factorial(degree) / math.prod(
            map(math.factorial, Counter(axes).values())
        )
        return math.sqrt(orderings * gamma**degree)

    return [
        {"axes": axes, "weight": weight(axes)}
        for axes in combinations_with_replacement(range(width), degree)
    ]


def polynomial_features(x: Column, width: int, gamma: float, degree: int) -> Column:
    """Weighted monomials whose dot products are exactly (gamma * x . y)^degree."""
    return F.transform(
        constant(
            _build_monomials(width, gamma, degree),
            "array<struct<axes: array<int>, weight: double>>",
        ),
        lambda term: math.prod(
            (x[term["axes"][factor]] for factor in range(degree)), start=term["weight"]
        ),
    )


def make_polynomial_map(width: int, gamma: float, degree: int) -> FeatureMap:
    """`polynomial_features` for a matrix."""
    terms = _build_monomials(width, gamma, degree)
    factors = np.array([term["axes"] for term in terms]).T
    weights = np.array([[term["weight"]] for term in terms])
    return lambda points: math.prod(
        (points.T.take(axes, axis=0) for axes in factors), start=weights
    ).T
