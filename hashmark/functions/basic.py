"""General-purpose column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def flag(condition: Column) -> Column:
    """Return 1 if ``condition`` is true, and 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def all_not_null(*columns: str) -> Column:
    """Check that all ``columns`` are non-null. Unlike ``dropna``, this supports predicate pushdown to the file scan."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in columns))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is zero or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def sample_std(value: Column) -> Column:
    """Compute a group's sample standard deviation. Constant values give exactly 0 regardless of partitioning."""
    return F.stddev_samp(value) * flag(F.min(value) < F.max(value))


def deterministic_uniform(seed: int, *keys: str) -> Column:
    """Hash the seed and keys to a uniform value in [0, 1).

    Unlike ``rand``, the result is independent of partitioning, row order and task retries, and rows with equal keys
    get the same value without a join.
    """
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) / float(2**53)
