"""Ratios, growth rates and scores.

Quantities are summed as decimals, so totals are exact regardless of order. They are cast to double
only here, just before division, because a decimal quotient would keep at most six decimal places.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def _ratio(numerator: str, denominator: str) -> str:
    return f"if(({denominator}) > 0, double({numerator}) / double({denominator}), NULL)"


def ratio(numerator: str, denominator: str) -> Column:
    """Return the quotient if the denominator is positive, otherwise null."""
    return F.expr(_ratio(numerator, denominator))


def per_capita(amount: str, population: str = "population") -> Column:
    """Return the amount per capita; null unless the population is positive."""
    return ratio(amount, population)


def total_growth(now: str, before: str) -> Column:
    """Return cumulative growth, not annualised; null unless ``before`` is positive."""
    return F.expr(f"{_ratio(now, before)} - 1")


def cagr(now: str, before: str, periods: int) -> Column:
    """Return compound growth per period: -1 for a drop to 0, and null if the rate is undefined."""
    return F.expr(
        f"if(({now}) >= 0, pow({_ratio(now, before)}, 1D / {periods}) - 1, NULL)"
    )


def is_slip(value: str, usual: str, factor: int) -> Column:
    """Flag a scale error, where one of two positive values is at least ``factor`` times the other.

    The comparison is exact because it avoids division.
    """
    return F.expr(
        f"({value}) >= ({usual}) * {factor} OR ({value}) * {factor} <= ({usual})"
    )


def weighted_score(weights: Mapping[str, float | str]) -> Column:
    """Return the weighted mean of score columns; each weight is a number or another column.

    Null scores count as 0, and weights that sum to 0 give 0.
    """
    weighted_sum = " + ".join(
        f"double({w}) * coalesce({score}, 0)" for score, w in weights.items()
    )
    total_weight = " + ".join(f"double({w})" for w in weights.values())
    return F.expr(f"({weighted_sum}) / if({total_weight} = 0, 1, {total_weight})")


def scale_round(
    value: str, digits: int, multiply: float = 1, divide: float = 1
) -> Column:
    """Convert a value to another unit and round it half to even for display."""
    return F.expr(
        f"rint(double({value}) * {multiply} / {divide} * 1e{digits}) / 1e{digits} + 0"
    )
