"""Money and number expressions shared by the metric and report operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def cents(price: Column) -> Column:
    """A price in whole cents."""
    return (price * 100).cast("bigint")


def from_cents(mean: Column) -> Column:
    """A mean of whole cents as a price. Equal prices have exactly themselves as mean."""
    return mean / 100


def mean_price(price_sum: Column, count: Column) -> Column:
    """Unweighted mean price, sum over count rounded half up to cents.

    ``sum(decimal(10,2)) / count`` is computed at 20 decimal places before the
    final rounding, so the half-up rule is applied to the exact quotient
    (``avg`` would round to 6 places first and can round twice).
    """
    return (price_sum / count.cast("decimal(20,0)")).cast("decimal(10,2)")


def dollars(amount: Column) -> Column:
    """``$`` then the amount with exactly two decimals and no grouping ($-1.50 for negatives)."""
    rounded = F.round(amount.cast("decimal(38,2)"), 2)
    return F.concat(F.lit("$"), rounded.cast("string"))


def grouped(amount: Column, places: int) -> Column:
    """The number with comma thousands separators and ``places`` decimals."""
    return F.format_number(amount, places)
