"""Tail probabilities of test statistics.

The formulas are from Abramowitz and Stegun, Handbook of Mathematical Functions
(6.1.41, 6.5.29 and 6.5.31), and Smirnov (1948).
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_STIRLING_SHIFT = 20
_KOLMOGOROV_TERMS = 100
# Below this the Kolmogorov tail is 1 to double precision, and its series converges slowly.
_KOLMOGOROV_MIN_STATISTIC = 0.15


def _log_gamma(a: Column) -> Column:
    """Approximate log-gamma with Stirling's series, shifting the argument up for accuracy and correcting the result."""
    z = a + _STIRLING_SHIFT
    series = 1 / (12 * z) - 1 / (360 * z**3) + 1 / (1260 * z**5)
    shift = F.aggregate(
        F.sequence(F.lit(0), F.lit(_STIRLING_SHIFT - 1)),
        F.lit(0.0),
        lambda acc, i: acc + F.log(a + i),
    )
    return (z - 0.5) * F.log(z) - z + math.log(2 * math.pi) / 2 + series - shift


def chi_square_tail(statistic: Column, dof: Column) -> Column:
    """Return the probability that a chi-square variable exceeds `statistic`, or 1 for zero degrees of freedom."""
    a, x = dof / 2, statistic / 2
    terms = F.sequence((200 + 10 * F.sqrt(a)).cast("int"), F.lit(1))
    prefactor = F.exp(a * F.log(x) - x - _log_gamma(a))
    series = F.aggregate(terms, F.lit(1.0), lambda acc, i: 1 + acc * x / (a + i))
    continued_fraction = F.aggregate(
        terms, F.lit(0.0), lambda acc, i: i * (a - i) / (x + 2 * i + 1 - a + acc)
    )
    return (
        F.when((statistic <= 0) | (dof <= 0), 1.0)
        .when(x < a + 1, 1 - prefactor * series / a)
        .otherwise(prefactor / (x + 1 - a + continued_fraction))
    )


def normal_two_sided_tail(z: Column) -> Column:
    """Return the two-sided p-value of `z` under the standard normal distribution."""
    return chi_square_tail(z * z, F.lit(1))


def kolmogorov_tail(scaled_gap: Column) -> Column:
    """Return the asymptotic p-value of a Kolmogorov-Smirnov statistic scaled by sqrt(effective sample size)."""

    def add_term(acc: Column, j: Column) -> Column:
        return acc - 2 * F.pow(-1.0, j) * F.exp(-2 * (j * scaled_gap) ** 2)

    series = F.aggregate(
        F.sequence(F.lit(1), F.lit(_KOLMOGOROV_TERMS)), F.lit(0.0), add_term
    )
    return F.when(scaled_gap < _KOLMOGOROV_MIN_STATISTIC, 1.0).when(
        scaled_gap.isNotNull(), F.least(series, F.lit(1.0))
    )
