"""Game- and team-level metrics derived from plays. Plays are aggregated to games before the shuffle."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hashmark.football.plays import filter_finished_games, filter_regular_season
from hashmark.football.ratings import solve_strengths
from hashmark.functions.basic import all_not_null
from hashmark.functions.betting import over_under_outcome
from hashmark.functions.situation import is_rain
from hashmark.functions.text import parse_decimal
from hashmark.operators.joins import lookup_join
from hashmark.operators.ordering import greatest_per_key, with_quantile_bin
from hashmark.operators.profile import (
    QUARTILES,
    summarize_numeric,
    summarize_text,
    count_values_by_group,
)
from hashmark.operators.unions import union_all
from hashmark.scratch import materialize
from hashmark.seasons import FIRST_LONG_SEASON, LONG_SEASON_GAMES, SHORT_SEASON_GAMES

AVERAGE_RATING = 100

_GAME_VERSION_COLUMNS = ("game_id", "season", "home_team", "away_team", "result")


def get_finished_games(plays: DataFrame, *extra_columns: str) -> DataFrame:
    """Return distinct finished games. Versions that differ in ``result`` or ``extra_columns`` remain separate rows."""
    return (
        filter_finished_games(plays)
        .select(*_GAME_VERSION_COLUMNS, *extra_columns)
        .distinct()
    )


def _side_struct(team: Column, opponent: Column, margin: Column) -> Column:
    return F.struct(
        team.alias("team"), opponent.alias("opponent"), margin.alias("margin")
    )


def _home_away_structs(home_margin: Column) -> Column:
    home = F.col("home_team")
    away = F.col("away_team")
    return F.array(
        _side_struct(home, away, home_margin), _side_struct(away, home, -home_margin)
    )


def explode_team_games(games: DataFrame, home_margin: Column) -> DataFrame:
    """Explode each game into a home and an away row with ``team``, ``opponent`` and ``margin`` columns."""
    return games.select("*", F.inline(_home_away_structs(home_margin)))


def _count_margins(
    positive_alias: str, negative_alias: str, zero_alias: str
) -> list[Column]:
    margin = F.col("margin")
    conditions = {
        positive_alias: margin > 0,
        negative_alias: margin < 0,
        zero_alias: margin == 0,
    }
    return [F.count_if(condition).alias(name) for name, condition in conditions.items()]


def compute_spread_records(plays: DataFrame) -> DataFrame:
    """Compute covers, misses, pushes, cover rate and mean margin against the spread per season and team."""
    games = get_finished_games(
        plays.filter(F.col("spread_line").isNotNull()), "spread_line"
    )
    margin = F.col("margin")
    return (
        explode_team_games(games, F.col("result") - F.col("spread_line"))
        .groupBy("season", "team")
        .agg(
            F.count("*").alias("games"),
            *_count_margins("covers", "misses", "pushes"),
            F.try_divide(F.count_if(margin > 0), F.count_if(margin != 0)).alias(
                "cover_rate"
            ),
            F.avg(margin).alias("mean_margin"),
        )
    )


def get_preseason_win_totals(win_totals: DataFrame) -> DataFrame:
    """Return the highest win total line per season and team."""
    return win_totals.groupBy("season", "team").agg(
        F.max("line").alias("preseason_win_total")
    )


def settle_win_totals(win_totals: DataFrame, plays: DataFrame) -> DataFrame:
    """Return regular-season games played, wins, games left and the bet outcome per season and team with a line.

    Games are deduplicated to their latest delivered score, and ties do not count as wins. ``games_left`` includes
    games without a score and games missing from the schedule. The outcome is ``open`` if the remaining games could
    still change it, and ``unmatched`` if the team has no games.
    """
    scores = filter_regular_season(plays).select(
        "game_id",
        F.isnotnull("result").alias("is_over"),
        "landed_at",
        "season",
        "home_team",
        "away_team",
        "result",
    )
    scheduled_games = F.when(
        F.col("season") < FIRST_LONG_SEASON, SHORT_SEASON_GAMES
    ).otherwise(LONG_SEASON_GAMES)
    records = (
        explode_team_games(
            greatest_per_key(scores, ["game_id"], ["is_over", "landed_at"]),
            F.col("result"),
        )
        .groupBy("season", "team")
        .agg(
            F.count("margin").alias("games"),
            F.count_if(F.col("margin") > 0).alias("wins"),
            (F.greatest(scheduled_games, F.count("*")) - F.count("margin")).alias(
                "games_left"
            ),
        )
    )
    wins = F.col("wins")
    line = F.col("preseason_win_total")
    worst_case = over_under_outcome(wins, line)
    best_case = over_under_outcome(wins + F.col("games_left"), line)
    return (
        get_preseason_win_totals(win_totals.filter(F.isnotnull("line")))
        .join(records, ["season", "team"], "left")
        .withColumn(
            "outcome", F.when(worst_case == best_case, worst_case).otherwise("open")
        )
        .fillna(0, ["games", "wins"])
    )


def compute_prior_records(plays: DataFrame) -> DataFrame:
    """Compute season-to-date wins, losses and ties before each week in which a team played or had possession."""
    outcomes = ("wins", "losses", "ties")
    games = plays.groupBy(*_GAME_VERSION_COLUMNS, "week").agg(
        F.collect_set("posteam").alias("offenses")
    )
    offense_structs = F.transform(
        "offenses", lambda team: _side_struct(team, F.lit(None), F.lit(None))
    )
    sides = games.select(
        "season",
        "week",
        F.inline(F.concat(_home_away_structs(F.col("result")), offense_structs)),
    )
    weekly_records = sides.groupBy("season", "team", "week").agg(
        *_count_margins(*outcomes)
    )
    prior_weeks = (
        Window.partitionBy("season", "team")
        .orderBy("week")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_totals = (
        F.zeroifnull(F.sum(name).over(prior_weeks)).alias(f"{name}_before")
        for name in outcomes
    )
    return weekly_records.select("season", "team", "week", *running_totals)


def with_team_context(plays: DataFrame, win_totals: DataFrame) -> DataFrame:
    """Add the offense's prior record and preseason win total. The play's own week is excluded to avoid leakage."""
    context = compute_prior_records(plays).join(
        get_preseason_win_totals(win_totals), ["season", "team"], "left"
    )
    return lookup_join(
        plays,
        context.withColumnRenamed("team", "posteam"),
        ["season", "week", "posteam"],
    )


def compute_power_ratings(plays: DataFrame) -> DataFrame:
    """Compute team ratings per season, centered on 100, from scoring margins and opponent strength."""
    games = get_finished_games(plays.filter(F.col("home_team") != F.col("away_team")))
    strengths = solve_strengths(explode_team_games(games, F.col("result")))
    return strengths.select(
        "season", "team", "games", (AVERAGE_RATING + F.col("strength")).alias("rating")
    )


def quoted_spread(handicap: Column) -> Column:
    """Convert a betting line to an expected home margin, or null if ``side`` matches neither team."""
    side = F.col("side")
    # Adding 0.0 normalizes -0.0 to 0.0.
    return (
        F.when(side == F.col("home_team"), -handicap).when(
            side == F.col("away_team"), handicap
        )
        + 0.0
    )


def reconcile_spreads(plays: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the quoted and recorded spread ranges and their match status for each game in either table."""
    quotes = lines.select(
        "game_id", quoted_spread(parse_decimal(F.col("line"))).alias("quote")
    )
    spreads = plays.select("game_id", (F.col("spread_line") + 0.0).alias("spread"))
    bounds = {
        "quote_min": F.min("quote"),
        "quote_max": F.max("quote"),
        "spread_min": F.min("spread"),
        "spread_max": F.max("spread"),
    }
    no_quote = F.isnull("quote_min")
    no_spread = F.isnull("spread_min")
    status = (
        F.when(no_quote & no_spread, "neither")
        .when(no_quote, "no_quote")
        .when(no_spread, "no_spread")
        .when(F.least(*bounds) == F.greatest(*bounds), "match")
        .otherwise("differs")
    )
    ranges = (
        union_all([quotes, spreads])
        .groupBy("game_id")
        .agg(*(bound.alias(name) for name, bound in bounds.items()))
    )
    return ranges.withColumn("status", status)


def extract_game_weather(plays: DataFrame) -> DataFrame:
    """Return a rain flag and temperature decile for each distinct game, weather description and temperature."""
    readings = plays.select("game_id", "weather", "temp").distinct()
    binned = with_quantile_bin(readings, "temp", 10, "temp_decile")
    return binned.select(
        *readings.columns, is_rain(F.col("weather")).alias("is_rain"), "temp_decile"
    )


def build_offense_profiles(plays: DataFrame) -> DataFrame:
    """Compute scrimmage play and game counts, exact yards-per-play statistics and the top play type per offense."""
    snaps = plays.filter(all_not_null("posteam", "down", "yards_gained"))
    columns = ("yards_gained", "play_type", "game_id")
    counts = materialize(
        snaps.groupingSets(
            [("posteam", name) for name in columns], "posteam", *columns
        ).count()
    )
    yards = summarize_numeric(
        count_values_by_group(
            counts, ["posteam"], F.col("yards_gained").cast("double"), "count"
        ),
        ["posteam"],
    )
    play_types = summarize_text(
        count_values_by_group(counts, ["posteam"], F.col("play_type"), "count"),
        ["posteam"],
    )
    game_counts = counts.groupBy("posteam").agg(F.count("game_id").alias("n_games"))
    return (
        yards.join(game_counts, "posteam")
        .join(
            play_types.select("posteam", F.col("top_value").alias("top_play_type")),
            "posteam",
            "left",
        )
        .select(
            "posteam",
            F.col("non_null").alias("n_plays"),
            "n_games",
            "mean",
            "std",
            *QUARTILES,
            "top_play_type",
        )
    )
