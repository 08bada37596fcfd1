"""Column expressions for possession and game situation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hashmark.functions.basic import flag
from hashmark.functions.clock import time_decay


def has_offense(posteam_type: Column) -> Column:
    """Check whether either team has possession. Game start, break and timeout rows have no offense."""
    return posteam_type.isin("home", "away")


def side_sign(posteam_type: Column) -> Column:
    """Return the sign that converts a home margin to an offense margin: 1 for home, -1 for away, otherwise null."""
    return F.when(posteam_type == "home", 1).when(posteam_type == "away", -1)


def posteam_is_home(posteam_type: Column) -> Column:
    """Return 1 for the home offense, 0 for the away offense, otherwise null."""
    return F.when(posteam_type == "home", 1).when(posteam_type == "away", 0)


def away_on_offense(posteam: Column, away_team: Column) -> Column:
    """Return 1 if the away team has possession, otherwise 0."""
    return flag(posteam == away_team)


def receive_2h_ko(
    game_half: Column, posteam_type: Column, first_receiver: Column
) -> Column:
    """Flag first-half plays by the team that did not receive the opening kickoff, or by both teams if unknown."""
    return flag(
        (game_half == "Half1") & F.coalesce(posteam_type != first_receiver, F.lit(True))
    )


def is_pat(play_type: Column) -> Column:
    """Return 1 for an extra-point attempt, otherwise 0."""
    return flag(play_type == "extra_point")


def diff_time_ratio(score_differential: Column, game_seconds: Column) -> Column:
    """Return the offense's score differential, weighted more heavily as time runs out."""
    return F.try_divide(score_differential, time_decay(game_seconds))


def down_category(down: Column) -> Column:
    """Format the down as a categorical value such as ``down_1``."""
    return F.concat(F.lit("down_"), down.cast("int").cast("string"))


def is_rain(weather: Column) -> Column:
    """Return 1 if the weather description contains ``rain`` (ASCII case-insensitive), otherwise 0."""
    return flag(weather.rlike("(?i)rain"))
