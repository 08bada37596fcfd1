"""Season-level aggregates of weekly player stats."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from hashmark.football.plays import filter_regular_season
from hashmark.functions.basic import all_not_null, sample_std
from hashmark.operators.columns import cast_to_string, columns_of_type
from hashmark.operators.joins import lookup_join

# Stats whose week-to-week variance matters for props and fantasy lineups.
VARIANCE_STATS = (
    "completions",
    "attempts",
    "passing_yards",
    "passing_tds",
    "interceptions",
    "rushing_yards",
    "rushing_tds",
    "rushing_fumbles_lost",
    "receptions",
    "targets",
    "receiving_yards",
    "receiving_tds",
    "fantasy_points",
    "fantasy_points_ppr",
)

# A season needs more weeks than this for its standard deviation to be meaningful.
QUALIFYING_WEEKS_THRESHOLD = 10

DESCRIPTIVE_COLUMNS = (
    "player_name",
    "player_display_name",
    "position",
    "position_group",
    "headshot_url",
)

# Share name -> (player stats summed in the numerator, team stats summed in the denominator).
_SHARE_DEFINITIONS = {
    "tgt_sh": (["targets"], ["attempts"]),
    "ay_sh": (["receiving_air_yards"], ["passing_air_yards"]),
    "yac_sh": (["receiving_yards_after_catch"], ["passing_yards_after_catch"]),
    "ry_sh": (["receiving_yards"], ["passing_yards"]),
    "rtd_sh": (["receiving_tds"], ["passing_tds"]),
    "rfd_sh": (["receiving_first_downs"], ["passing_first_downs"]),
    "rtdfd_sh": (
        ["receiving_tds", "receiving_first_downs"],
        ["passing_tds", "passing_first_downs"],
    ),
    "yptmpa": (["receiving_yards"], ["attempts"]),
    "ppr_sh": (["fantasy_points_ppr"], ["fantasy_points_ppr"]),
}


def _total(stat: str, name: str | None = None) -> Column:
    return F.expr(f"coalesce(sum({stat}), 0) AS {name or stat}")


def season_rollup(weekly: DataFrame) -> DataFrame:
    """Sum the weekly stats per player, season and season type. Descriptive columns come from the latest week."""
    stats = [
        name
        for name in columns_of_type(weekly, NumericType)
        if name not in ("season", "week")
    ]
    return (
        cast_to_string(weekly, DESCRIPTIVE_COLUMNS)
        .groupBy("player_id", "season", "season_type")
        .agg(
            *(
                F.max(F.struct("week", name))[name].alias(name)
                for name in DESCRIPTIVE_COLUMNS
            ),
            *(_total(stat, "wopr_x" if stat == "wopr" else stat) for stat in stats),
            F.count("*").alias("games"),
        )
    )


def compute_weekly_variance(
    weekly: DataFrame,
    keys: Sequence[str],
    stats: Sequence[str] = VARIANCE_STATS,
    weeks_threshold: int = QUALIFYING_WEEKS_THRESHOLD,
) -> DataFrame:
    """Compute ``n_weeks``, ``is_qualified`` and each stat's mean and sample standard deviation per key.

    ``n_weeks`` counts the rows with non-null ``completions``. Rows with a null key are excluded. Supports batch and
    streaming DataFrames.
    """
    n_weeks = F.count("completions")
    aggs = [
        agg
        for stat in stats
        for agg in (
            F.avg(stat).alias(f"{stat}_mean"),
            sample_std(F.col(stat)).alias(f"{stat}_std"),
        )
    ]
    valid = weekly.filter(all_not_null(*keys))
    return valid.groupBy(*keys).agg(
        n_weeks.alias("n_weeks"),
        (n_weeks > weeks_threshold).alias("is_qualified"),
        *aggs,
    )


def with_qualified_counts(
    weekly: DataFrame, keys: Sequence[str], qualified_only: bool = False
) -> DataFrame:
    """Add ``n_weeks`` to rows with a qualified key. Other rows get null, or are dropped if ``qualified_only``."""
    counts = (
        compute_weekly_variance(weekly, keys, stats=[])
        .filter("is_qualified")
        .drop("is_qualified")
    )
    return lookup_join(weekly, counts, keys, "inner" if qualified_only else "left")


def compute_team_shares(weekly: DataFrame) -> DataFrame:
    """Compute each player's share of team totals per regular season, over the weeks they were on the team."""
    team_week_key = ["recent_team", "season", "week"]
    player_stats = sorted(
        {stat for player_cols, _ in _SHARE_DEFINITIONS.values() for stat in player_cols}
    )
    team_stats = {
        f"team_{stat}": stat
        for _, team_cols in _SHARE_DEFINITIONS.values()
        for stat in team_cols
    }

    regular_season = filter_regular_season(weekly).filter(
        F.col("recent_team").isNotNull()
    )
    player_weeks = regular_season.groupBy("player_id", *team_week_key).agg(
        *map(_total, player_stats)
    )
    team_weeks = regular_season.groupBy(*team_week_key).agg(
        *(_total(stat, name) for name, stat in team_stats.items())
    )
    season_totals = (
        lookup_join(player_weeks, team_weeks, team_week_key)
        .groupBy("player_id", "season")
        .agg(*map(_total, [*player_stats, *team_stats]))
    )
    shares = {
        name: F.try_divide(
            sum(map(F.col, player_cols)),
            sum(F.col(f"team_{stat}") for stat in team_cols),
        )
        for name, (player_cols, team_cols) in _SHARE_DEFINITIONS.items()
    }
    return season_totals.withColumns(shares).select(
        "player_id",
        "season",
        "tgt_sh",
        "ay_sh",
        "yac_sh",
        (1.5 * F.col("tgt_sh") + 0.8 * F.col("ay_sh")).alias("wopr_y"),
        "ry_sh",
        "rtd_sh",
        "rfd_sh",
        "rtdfd_sh",
        ((F.col("ry_sh") + F.col("rtd_sh")) / 2).alias("dom"),
        (0.8 * F.col("ry_sh") + 0.2 * F.col("rtd_sh")).alias("w8dom"),
        "yptmpa",
        "ppr_sh",
    )
