"""Feature engineering for the cover models, shared by recorded plays and manually entered game states."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashmark.functions import clock, situation, spread
from hashmark.functions.basic import all_not_null
from hashmark.operators.columns import nan_to_null, require_columns
from hashmark.operators.joins import lookup_join

# Model features, in feature vector order.
COVER_FEATURES = (
    "spread_time",
    "score_differential",
    "diff_time_ratio",
    "posteam_is_home",
    "half_seconds_remaining",
    "game_seconds_remaining",
    "down",
    "ydstogo",
    "yardline_100",
    "posteam_timeouts_remaining",
    "defteam_timeouts_remaining",
    "receive_2h_ko",
    "is_pat",
    "spread_line_differential",
)
THREE_WAY_FEATURES = (*COVER_FEATURES, "is_half_point_spread")

LABEL = "cover_result"
FRAME_BASE_COLUMNS = ("game_id", "play_id", "season", LABEL)

# A play is complete when it has an offense and all of these columns are non-null.
_NUMERIC_INPUTS = (
    "spread_line",
    "score_differential",
    "half_seconds_remaining",
    "game_seconds_remaining",
    "down",
    "ydstogo",
    "yardline_100",
    "posteam_timeouts_remaining",
    "defteam_timeouts_remaining",
)
PLAY_INPUTS = (
    "game_id",
    "play_id",
    "season",
    "result",
    "posteam_type",
    "play_type",
    "game_half",
    *_NUMERIC_INPUTS,
)


def filter_complete_plays(plays: DataFrame) -> DataFrame:
    """Return the plays for which every feature can be computed."""
    return plays.filter(
        situation.has_offense(F.col("posteam_type")) & all_not_null(*_NUMERIC_INPUTS)
    )


def is_kickoff() -> Column:
    """Return a predicate that matches kickoff plays."""
    return F.col("play_type") == "kickoff"


def first_kickoff() -> Column:
    """Return an aggregate for a game's earliest kickoff, or null if none. ``receiver`` holds the receiving side.

    Among duplicates of that play, a row with a non-null receiver takes precedence. Partial results can be merged
    by taking their minimum, which lets a stream combine micro-batches.
    """
    receiver = F.col("posteam_type")
    kickoff = F.struct(
        "play_id", receiver.isNull().alias("is_unknown"), receiver.alias("receiver")
    )
    return F.min(F.when(is_kickoff(), kickoff))


def _spread_features() -> dict[str, Column]:
    side = F.col("posteam_type")
    line = F.col("spread_line")
    score_diff = F.col("score_differential")
    seconds_remaining = F.col("game_seconds_remaining")
    return {
        "spread_time": spread.spread_time(
            spread.posteam_spread(side, line), seconds_remaining
        ),
        "diff_time_ratio": situation.diff_time_ratio(score_diff, seconds_remaining),
        "posteam_is_home": situation.posteam_is_home(side),
        "spread_line_differential": spread.spread_line_differential(
            side, line, score_diff
        ),
        "is_half_point_spread": spread.is_half_point_spread(line),
    }


def with_row_features(plays: DataFrame, three_way: bool = False) -> DataFrame:
    """Filter to complete plays and add the label and all row-level features."""
    require_columns(plays.columns, PLAY_INPUTS)
    label_fn = spread.cover_label_3way if three_way else spread.cover_label
    return filter_complete_plays(plays).withColumns(
        {
            **_spread_features(),
            "is_pat": situation.is_pat(F.col("play_type")),
            LABEL: label_fn(
                F.col("posteam_type"), F.col("spread_line"), F.col("result")
            ),
        }
    )


def with_kickoff_feature(plays: DataFrame, first_receiver: Column) -> DataFrame:
    """Set ``receive_2h_ko``, given the side that received the game's first kickoff."""
    receive_2h_ko = situation.receive_2h_ko(
        F.col("game_half"), F.col("posteam_type"), first_receiver
    )
    return plays.withColumn("receive_2h_ko", receive_2h_ko)


def with_play_features(plays: DataFrame, three_way: bool = False) -> DataFrame:
    """Filter to complete plays and add the label and all features, preserving the input columns.

    Kickoffs have no down and are never complete, so they are looked up in the unfiltered plays. Features are
    computed after that join to avoid shuffling them.
    """
    require_columns(plays.columns, PLAY_INPUTS)
    receivers = (
        plays.filter(is_kickoff())
        .groupBy("game_id")
        .agg(first_kickoff()["receiver"].alias("first_receiver"))
    )
    features = with_row_features(lookup_join(plays, receivers, ["game_id"]), three_way)
    return with_kickoff_feature(features, F.col("first_receiver")).drop(
        "first_receiver"
    )


def with_possession_columns(states: DataFrame) -> DataFrame:
    """Derive offense/defense columns from home/away game states. An unknown offense defaults to the away side."""
    is_home = F.col("posteam") == F.col("home_team")

    def select_by_side(if_home: str, if_away: str) -> Column:
        return F.when(is_home, F.col(if_home)).otherwise(F.col(if_away))

    return states.withColumns(
        {
            "posteam_type": F.when(is_home, "home").otherwise("away"),
            "spread_line": F.col("away_spread"),
            "score_differential": F.try_subtract(
                select_by_side("home_score", "away_score"),
                select_by_side("away_score", "home_score"),
            ),
            "posteam_timeouts_remaining": select_by_side(
                "home_timeouts_remaining", "away_timeouts_remaining"
            ),
            "defteam_timeouts_remaining": select_by_side(
                "away_timeouts_remaining", "home_timeouts_remaining"
            ),
        }
    )


def with_state_features(states: DataFrame) -> DataFrame:
    """Deduplicate game state requests and add all features. Unparseable values become null."""
    qtr = F.col("qtr")
    return nan_to_null(
        with_possession_columns(states.distinct())
        .withColumn(
            "game_seconds_remaining",
            clock.game_seconds_remaining(qtr, F.col("clock_time")),
        )
        .withColumn(
            "half_seconds_remaining",
            clock.half_seconds_remaining(qtr, F.col("game_seconds_remaining")),
        )
        .withColumns(_spread_features())
    )
