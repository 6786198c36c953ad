"""Percentages, exact percentage comparisons and confidence bounds."""

from pyspark.sql import Column
from pyspark.sql import functions as F

GIGABYTE = 10**9
SIZE_UNITS = ("kB", "MB", "GB", "TB", "PB", "EB")


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is zero."""
    return F.try_divide(part * 100.0, total)


def percent_margin(part: Column, total: Column, pct: int) -> Column:
    """Return a value with the sign of ``part`` minus ``pct`` percent of ``total``, exact for any two bigints."""
    return part.cast("decimal(19,0)") * 100 - total.cast("decimal(19,0)") * pct


def wilson_lower_bound(successes: Column, trials: Column, z: float = 1.96) -> Column:
    """Compute the lower bound of the Wilson (1927) score interval for a success rate, from 0 to 1."""
    n = trials.cast("double")
    rate = successes / n
    margin = z * F.sqrt(rate * (1 - rate) / n + z * z / (4 * n * n))
    return F.when(
        successes > 0, (rate + z * z / (2 * n) - margin) / (1 + z * z / n)
    ).otherwise(0.0)


def readable_size(size_bytes: Column) -> Column:
    """Format a byte count with a decimal unit, such as ``9.3 GB``."""
    formatted = F.concat(size_bytes.cast("string"), F.lit(" B"))
    for power, unit in enumerate(SIZE_UNITS, start=1):
        scaled = size_bytes / 1000.0**power
        formatted = F.when(
            F.abs(scaled) >= 0.99995, F.format_string(f"%.1f {unit}", scaled)
        ).otherwise(formatted)
    return formatted
