"""Filters, labels and joins on the play-by-play table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashmark.functions import situation, spread
from hashmark.functions.basic import all_not_null, flag
from hashmark.operators.joins import many_to_many_join
from hashmark.operators.ordering import greatest_per_key
from hashmark.sources.schemas import PLAY_KEY

CLOCK_KEY = ("game_id", "season", "game_seconds_remaining")
CATEGORY_COLUMNS = ("down_str", "location", "surface", "roof")
GAME_CONTEXT = ("away_team", "home_team", "away_score", "home_score", "posteam")


def filter_regular_season(df: DataFrame) -> DataFrame:
    """Return only the regular-season rows."""
    return df.filter(F.col("season_type") == "REG")


def filter_finished_games(plays: DataFrame) -> DataFrame:
    """Return the plays from games that have a final result."""
    return plays.filter(F.col("result").isNotNull())


def with_outcome_flags(plays: DataFrame) -> DataFrame:
    """Add flags for possession and beating the spread, plus the legacy target columns."""
    line = F.col("spread_line")
    result = F.col("result")
    return plays.withColumns(
        {
            "away_team_on_offense": situation.away_on_offense(
                F.col("posteam"), F.col("away_team")
            ),
            **spread.beat_spread_flags(line, result),
            **spread.legacy_targets(line, result, F.col("total")),
        }
    )


def select_play_categories(plays: DataFrame) -> DataFrame:
    """Select the play key and ``CATEGORY_COLUMNS``, treating the down as categorical."""
    return plays.withColumn("down_str", situation.down_category(F.col("down"))).select(
        *PLAY_KEY, *CATEGORY_COLUMNS
    )


def select_feed_win_probabilities(plays: DataFrame) -> DataFrame:
    """Keep plays where the feed's win probability can be evaluated; add ``probability`` and ``label`` (offense won)."""
    side = F.col("posteam_type")
    valid = filter_finished_games(plays).filter(
        situation.has_offense(side) & F.col("vegas_wp").between(0, 1)
    )
    offense_won = situation.side_sign(side) * F.signum("result") > 0
    return valid.withColumns(
        {"label": flag(offense_won), "probability": F.col("vegas_wp").cast("double")}
    )


def predict_cover_baseline(plays: DataFrame) -> DataFrame:
    """Return the ``actual`` cover class and a ``predicted`` baseline that assumes the current cover margin holds."""
    side = F.col("posteam_type")
    line = F.col("spread_line")
    valid = filter_finished_games(plays).filter(
        situation.has_offense(side) & all_not_null("spread_line", "score_differential")
    )
    current_margin = spread.spread_line_differential(
        side, line, F.col("score_differential")
    )
    return valid.select(
        spread.margin_class(spread.cover_margin(side, line, F.col("result"))).alias(
            "actual"
        ),
        spread.margin_class(current_margin).alias("predicted"),
    )


def join_game_context(
    df: DataFrame, plays: DataFrame, join_keys: Sequence[str] = CLOCK_KEY
) -> DataFrame:
    """Join the teams and final scores from every play that matches on ``join_keys``.

    The default key is for rows identified only by game clock. Clock values are not unique, so the join returns one
    row per matching play. Pass the play key instead when it is available.
    """
    context = plays.select(
        *join_keys, F.col("play_id").alias("context_play_id"), *GAME_CONTEXT
    )
    return many_to_many_join(df, context, join_keys)


def live_games(plays: DataFrame) -> DataFrame:
    """Return the home lead and cover margin at each game's latest play. Supports batch and streaming DataFrames."""
    side = F.col("posteam_type")
    home_lead = situation.side_sign(side) * F.col("score_differential")
    states = plays.filter(
        situation.has_offense(side) & F.isnotnull("score_differential")
    ).select(
        "game_id",
        "play_id",
        "landed_at",
        "game_seconds_remaining",
        home_lead.alias("home_lead"),
        (home_lead - F.col("spread_line")).alias("home_cover_margin"),
    )
    recency_order = [
        "play_id",
        "landed_at",
        "home_lead",
        "home_cover_margin",
        "game_seconds_remaining",
    ]
    return greatest_per_key(states, ["game_id"], recency_order, "n_rows").select(
        "game_id", "n_rows", *states.columns[1:]
    )
