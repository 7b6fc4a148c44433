"""Ratio helpers with division-by-zero handling and consistent rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator / denominator`, or 0 if the denominator is zero or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def rounded_ratio(numerator: Column, denominator: Column, decimals: int = 4) -> Column:
    """Divide two integers and round the exact quotient half to even.

    Scaling before dividing makes true ties exactly representable. No other value is mistaken for
    a tie as long as the scaled numerator stays below 2**52.
    """
    scale = float(10**decimals)
    return F.rint(safe_ratio(numerator * scale, denominator)) / scale
