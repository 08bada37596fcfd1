"""Column expressions for over/under bets and odds."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Positive American odds are the profit on a stake of this amount; negative odds are the stake needed to win it.
_ODDS_BASE = 100


def implied_probability(odds: Column) -> Column:
    """Convert American ``odds`` to a break-even probability, or null if the odds are invalid."""
    abs_odds = F.abs(odds)
    return F.when(
        abs_odds >= _ODDS_BASE,
        F.when(odds < 0, abs_odds).otherwise(_ODDS_BASE) / (abs_odds + _ODDS_BASE),
    )


def over_under_outcome(actual: Column, line: Column) -> Column:
    """Return ``over``, ``under`` or ``push``, or ``unmatched`` if either input is null."""
    outcome = (
        F.when(actual > line, "over")
        .when(actual < line, "under")
        .when(actual == line, "push")
    )
    return outcome.otherwise("unmatched")
