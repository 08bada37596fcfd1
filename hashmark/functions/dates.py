"""Column expressions for seasons and cutoff timestamps."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hashmark.functions.basic import flag
from hashmark.seasons import SEASON_START_MONTH


def calendar_season(day: Column) -> Column:
    """Return the season of a date: its year from September onward, otherwise the previous year."""
    return F.year(day) - flag(F.month(day) < SEASON_START_MONTH)


def legacy_season(day: Column) -> Column:
    """Return the legacy season: the year through September, otherwise the previous year. Only correct in September."""
    return F.year(day) - flag(F.month(day) > SEASON_START_MONTH)


def is_before(timestamp: Column, cutoff: str) -> Column:
    """Check whether a ``timestamp_ntz`` value precedes ``cutoff``, regardless of the session time zone."""
    return timestamp < F.lit(cutoff).cast("timestamp_ntz")
