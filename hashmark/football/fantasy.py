"""Fantasy valuation from projected points and recorded drafts."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashmark.operators.joins import lookup_join
from hashmark.operators.ordering import kth_largest, with_row_number, with_average_rank
from hashmark.session import run_concurrently

# Rank of the last starter at each position in a twelve-team league.
REPLACEMENT_RANKS = {"QB": 12, "RB": 36, "WR": 48, "TE": 12}

# Points added to quarterbacks to reflect that most teams draft more than the one they start.
QB_BONUS = {"QB": 22.0}

# Round team scores to this precision so that floating-point summation order cannot change a draft's winner.
_SCORE_DECIMALS = 6


def _lookup_by_position(mapping: Mapping[str, float]) -> Column:
    return F.try_element_at(
        F.map_from_arrays(F.lit([*mapping]), F.lit([*mapping.values()])),
        F.col("position"),
    )


def with_position_bonus(
    projections: DataFrame, bonus: Mapping[str, float]
) -> DataFrame:
    """Add a per-position bonus to the projected points."""
    return projections.withColumn(
        "points", F.col("points") + F.zeroifnull(_lookup_by_position(bonus))
    )


def compute_replacement_levels(
    projections: DataFrame, ranks: Mapping[str, int] = REPLACEMENT_RANKS
) -> DataFrame:
    """Return the projected points of each position's last starter, omitting positions with too few players."""
    levels = kth_largest(
        projections, ["position"], "points", _lookup_by_position(ranks)
    )
    return levels.withColumnRenamed("points", "replacement_points")


def with_vorp(
    projections: DataFrame, ranks: Mapping[str, int] = REPLACEMENT_RANKS
) -> DataFrame:
    """Add ``vorp``, the points above the position's replacement level."""
    joined = lookup_join(
        projections, compute_replacement_levels(projections, ranks), ["position"]
    )
    return joined.withColumn(
        "vorp", F.col("points") - F.col("replacement_points")
    ).drop("replacement_points")


def deduplicate_projections(projections: DataFrame) -> DataFrame:
    """Deduplicate by player name, keeping ``input_order`` and ``points`` from the player's first input row."""
    first_row_aggs = [
        F.min("input_order").alias("input_order"),
        F.min_by("points", "input_order").alias("points"),
    ]
    return projections.groupBy("player").agg(*first_row_aggs)


def _get_rosters(picks: DataFrame) -> DataFrame:
    return picks.select("draft_id", "team", "player").distinct()


def select_best_teams(picks: DataFrame, projections: DataFrame) -> DataFrame:
    """Return the team with the most projected points in each draft, breaking ties by lowest team number.

    Duplicate picks count once, and players without a projection score 0.
    """
    team_totals = (
        lookup_join(
            _get_rosters(picks), deduplicate_projections(projections), ["player"]
        )
        .groupBy("draft_id", "team")
        .agg(
            F.round(F.zeroifnull(F.sum("points")), _SCORE_DECIMALS).alias(
                "team_points"
            ),
            F.count("player").alias("n_players"),
        )
    )
    best_team = F.min_by(
        F.struct("team", "team_points", "n_players"),
        F.struct(-F.col("team_points"), "team"),
    )
    drafts = team_totals.groupBy("draft_id").agg(
        best_team.alias("best"), F.count("*").alias("n_teams")
    )
    return drafts.select("draft_id", "best.*", "n_teams")


def get_winning_picks(picks: DataFrame, projections: DataFrame) -> DataFrame:
    """Return the players on each draft's best team, one row per draft and player."""
    winners = select_best_teams(picks, projections).select("draft_id", "team")
    return (
        lookup_join(picks, winners, winners.columns, "left_semi")
        .select("draft_id", "player")
        .distinct()
    )


def count_player_wins(picks: DataFrame, projections: DataFrame) -> DataFrame:
    """Return every projected player with ``wins``, the number of drafts in which they were on the best team."""
    wins = (
        get_winning_picks(picks, projections)
        .groupBy("player")
        .agg(F.count("*").alias("wins"))
    )
    return (
        deduplicate_projections(projections)
        .join(wins, "player", "left")
        .fillna(0, "wins")
    )


def count_draft_appearances(picks: DataFrame, projections: DataFrame) -> DataFrame:
    """Count how often each projected player was drafted, overall and by the best team. Scans ``picks`` once."""
    best_teams = select_best_teams(picks, projections).select(
        "draft_id", F.col("team").alias("best_team")
    )
    rosters = lookup_join(_get_rosters(picks), best_teams, ["draft_id"], "inner")
    drafted = rosters.groupBy("draft_id", "player").agg(
        F.bool_or(F.col("team") == F.col("best_team")).alias("won")
    )
    counts = drafted.groupBy("player").agg(
        F.count("*").alias("drafts"), F.count_if("won").alias("wins")
    )
    # Use a null-safe join: plain equality adds a not-null filter to one branch, making Spark scan the picks twice.
    players = projections.select(F.col("player").alias("name")).distinct()
    joined = players.join(
        counts, F.col("name").eqNullSafe(F.col("player")), "left"
    ).fillna(0, ["drafts", "wins"])
    win_rate = F.try_divide("wins", "drafts").alias("win_rate")
    return joined.select(F.col("name").alias("player"), "drafts", "wins", win_rate)


def overall_ranks(wins: DataFrame) -> DataFrame:
    """Rank the output of ``count_player_wins`` by descending wins, breaking ties by input order."""
    ranked = with_row_number(
        wins.orderBy(F.desc("wins"), "input_order"), "overall_rank"
    )
    return ranked.select("player", "wins", "overall_rank")


def rankings(picks: DataFrame, projections: DataFrame) -> DataFrame:
    """Return every projection row with its value over replacement, overall rank and position rank."""
    ranks = overall_ranks(count_player_wins(picks, projections))
    valuations = with_average_rank(
        with_vorp(projections), ["position"], "points", "position_rank"
    )
    return lookup_join(valuations, ranks, ["player"]).select(
        "input_order",
        "player",
        "position",
        "points",
        "vorp",
        "overall_rank",
        "position_rank",
    )


def rank_with_bonus(
    picks: DataFrame, projections: DataFrame, bonus: Mapping[str, float]
) -> DataFrame:
    """Rank players after applying a per-position bonus and add ``rank_gain``, the improvement in overall rank."""
    adjusted, baseline = run_concurrently(
        picks.sparkSession,
        [
            partial(rankings, picks, with_position_bonus(projections, bonus)),
            partial(overall_ranks, count_player_wins(picks, projections)),
        ],
    )
    joined = adjusted.join(
        baseline.select("player", F.col("overall_rank").alias("plain_rank")),
        "player",
        "left",
    )
    return joined.select(
        *adjusted.columns,
        (F.col("plain_rank") - F.col("overall_rank")).alias("rank_gain")
    )


def summarize_draft_positions(picks: DataFrame, projections: DataFrame) -> DataFrame:
    """Return the VORP and the mean, earliest and latest pick of each projected player drafted at least once."""
    pick_stats = (
        picks.groupBy("player", "draft_id")
        .agg(F.min("pick_no").alias("pick"))
        .groupBy("player")
        .agg(
            F.count("*").alias("drafts"),
            F.avg("pick").alias("mean_pick"),
            F.min("pick").alias("earliest_pick"),
            F.max("pick").alias("latest_pick"),
        )
    )
    deduplicated = with_vorp(projections).join(
        deduplicate_projections(projections), "input_order", "left_semi"
    )
    return deduplicated.select("player", "position", "vorp").join(pick_stats, "player")
