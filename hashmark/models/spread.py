"""Settings and training examples for the two logistic regression baselines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashmark.football.plays import (
    filter_finished_games,
    filter_regular_season,
    with_outcome_flags,
)
from hashmark.functions.basic import all_not_null, flag
from hashmark.models.logistic import LogisticSettings
from hashmark.sources.schemas import PLAY_KEY

# Despite its legacy name, the label indicates that the home team covered the spread.
HOME_COVER = LogisticSettings(
    label="away_beat_spread",
    numbers=("score_differential", "game_seconds_remaining"),
    categories=("away_team_on_offense",),
)

# Final scores are excluded from the features to avoid target leakage.
MATCHUP = LogisticSettings(
    label="beat_spread",
    numbers=("spread_line", "week"),
    categories=("away_team", "home_team", "posteam", "defteam", "season_type"),
    fill_medians=True,
)


def _select_examples(plays: DataFrame, settings: LogisticSettings) -> DataFrame:
    return plays.select(
        *PLAY_KEY, "season", *settings.numbers, *settings.categories, settings.label
    )


def home_cover_examples(plays: DataFrame) -> DataFrame:
    """Return plays from finished regular-season games with a non-null spread, score differential and time remaining."""
    has_inputs = all_not_null("spread_line", *HOME_COVER.numbers)
    return _select_examples(
        with_outcome_flags(
            filter_finished_games(filter_regular_season(plays)).filter(has_inputs)
        ),
        HOME_COVER,
    )


def matchup_examples(plays: DataFrame) -> DataFrame:
    """Return all plays from finished games. Games without a spread line are labeled 0."""
    flagged_df = with_outcome_flags(filter_finished_games(plays))
    return _select_examples(
        flagged_df.withColumn(MATCHUP.label, flag(F.col(MATCHUP.label))), MATCHUP
    )
