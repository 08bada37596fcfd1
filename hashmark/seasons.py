"""Parse user-supplied season arguments into lists of seasons."""

from collections.abc import Iterable
from datetime import date

ALL_SEASONS = tuple(range(1999, 2023))
SEASON_START_MONTH = 9

# Regular-season games per team, and the first season with the longer schedule.
SHORT_SEASON_GAMES = 16
LONG_SEASON_GAMES = 17
FIRST_LONG_SEASON = 2021

# This season and later ones are held out for model validation.
FIRST_VALIDATION_SEASON = 2021

SeasonRequest = int | str | Iterable[int | str] | None


def season_on(day: date) -> int:
    """Return the season in progress on ``day``, or the most recent season during the off-season."""
    return day.year if day.month >= SEASON_START_MONTH else day.year - 1


def resolve_seasons(
    request: SeasonRequest, current_season: int | None = None
) -> list[int]:
    """Resolve integers, strings or ``"all"`` to sorted, distinct seasons. Default to the current season if empty."""
    items = [request] if isinstance(request, (int, str)) else list(request or ())
    if not items:
        return [current_season or season_on(date.today())]
    return sorted(
        {
            int(season)
            for item in items
            for season in (ALL_SEASONS if item == "all" else [item])
        }
    )
