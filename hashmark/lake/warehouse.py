"""Build a star schema for end users and publish it to the Spark SQL catalog. Every table has one row per key."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashmark.football.players import DESCRIPTIVE_COLUMNS
from hashmark.football.teams import (
    explode_team_games,
    get_preseason_win_totals,
    quoted_spread,
)
from hashmark.functions import spread
from hashmark.functions.text import parse_decimal
from hashmark.lake.tables import Lake
from hashmark.operators.columns import quoted
from hashmark.operators.ordering import greatest_per_key
from hashmark.operators.unions import union_all
from hashmark.session import run_concurrently
from hashmark.sources import filesystem
from hashmark.sources.schemas import GRAINS, PLAY_KEY

WAREHOUSE_KEYS = {
    "dim_game": ("game_id",),
    "dim_team_season": ("season", "team"),
    "dim_player": ("player_id",),
    "fact_play": PLAY_KEY,
    "fact_player_week": GRAINS["player_weekly"],
}
_SEASON_PARTITIONED_TABLES = ("fact_play",)

# Game-level attributes in the play-by-play data.
_GAME_COLUMNS = """
    week season_type start_time home_team away_team home_score away_score result total spread_line total_line div_game
    location roof surface weather temp wind
""".split()
_PLAYER_BIO_COLUMNS = (
    "player_name",
    "position",
    "birth_date",
    "college",
    "rookie_year",
    "draft_club",
    "draft_number",
)


def build_game_dimension(plays: DataFrame, lines: DataFrame) -> DataFrame:
    """Build one row per game from its most frequent attribute set, with home cover margin and quoted spread range."""
    attribute_counts = plays.groupBy("game_id", "season", *_GAME_COLUMNS).count()
    quote = quoted_spread(parse_decimal(F.col("line").cast("string")))
    quote_ranges = lines.groupBy("game_id").agg(
        F.min(quote).alias("quote_min"), F.max(quote).alias("quote_max")
    )
    return (
        greatest_per_key(attribute_counts, ["game_id"], ["count"])
        .drop("count")
        .withColumn("home_cover_margin", F.col("result") - F.col("spread_line"))
        .join(quote_ranges, "game_id", "left")
    )


def build_team_season_dimension(
    games: DataFrame, weekly: DataFrame, win_totals: DataFrame
) -> DataFrame:
    """Build one row per team and season in the games or weekly stats, with its record and preseason win total."""
    team_games = explode_team_games(games, F.col("result")).select(
        "season", "team", "game_id", "margin"
    )
    player_teams = weekly.filter(F.isnotnull("recent_team")).select(
        "season", F.col("recent_team").alias("team")
    )
    margin = F.col("margin")
    return (
        union_all([team_games, player_teams])
        .groupBy("season", "team")
        .agg(
            F.count("game_id").alias("games"),
            F.count_if(margin > 0).alias("wins"),
            F.count_if(margin < 0).alias("losses"),
            F.count_if(margin == 0).alias("ties"),
        )
        .join(get_preseason_win_totals(win_totals), ["season", "team"], "left")
    )


def build_player_dimension(rosters: DataFrame, weekly: DataFrame) -> DataFrame:
    """Return each player's latest roster entry, falling back to their latest name and position in weekly stats."""
    order_by = ["on_roster", "season", "week"]
    roster_players = rosters.withColumn("on_roster", F.lit(True)).select(
        "player_id", *order_by, *_PLAYER_BIO_COLUMNS
    )
    weekly_players = weekly.withColumn("on_roster", F.lit(False)).select(
        "player_id",
        *order_by,
        F.col("player_display_name").alias("player_name"),
        "position",
    )
    all_players = union_all([roster_players, weekly_players]).filter(
        F.isnotnull("player_id")
    )
    return greatest_per_key(all_players, ["player_id"], order_by).drop("season", "week")


def build_play_facts(plays: DataFrame) -> DataFrame:
    """Build the play fact table, adding the offense's current and final margins against the spread."""
    side = F.col("posteam_type")
    line = F.col("spread_line")
    spread_metrics = {
        "spread_line_differential": spread.spread_line_differential(
            side, line, F.col("score_differential")
        ),
        "cover_margin": spread.cover_margin(side, line, F.col("result")),
    }
    return plays.withColumns(spread_metrics).drop(*_GAME_COLUMNS)


def build_player_week_facts(weekly: DataFrame) -> DataFrame:
    """Deduplicate by player and week. Restatements have no timestamp, so keep the row with the most PPR points."""
    return greatest_per_key(
        weekly.drop(*DESCRIPTIVE_COLUMNS),
        GRAINS["player_weekly"],
        ["fantasy_points_ppr"],
    )


def publish_tables(lake: Lake, database: str, tables: Mapping[str, DataFrame]) -> None:
    """Write tables to the warehouse layer and create a view for each in ``database``."""

    def publish_table(name: str, df: DataFrame) -> None:
        table = lake.warehouse(name)
        table.replace(
            df, partition_by=["season"] if name in _SEASON_PARTITIONED_TABLES else []
        )
        if not table.exists():
            # An empty DataFrame writes no partitions, but the view needs a file to infer its schema from.
            table.replace(df)
        path = quoted(filesystem.qualify_path(lake.spark, table.path))
        lake.spark.sql(
            f"CREATE OR REPLACE VIEW {quoted(database)}.{quoted(name)} AS SELECT * FROM parquet.{path}"
        )

    location = filesystem.qualify_path(lake.spark, f"{lake.root}/catalog")
    lake.spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quoted(database)} LOCATION {{location}}",
        location=location,
    )
    run_concurrently(
        lake.spark, (partial(publish_table, name, df) for name, df in tables.items())
    )


def load_warehouse(
    lake: Lake,
    database: str,
    plays: DataFrame,
    weekly: DataFrame,
    rosters: DataFrame,
    lines: DataFrame,
    win_totals: DataFrame,
) -> None:
    """Build and publish all tables in ``WAREHOUSE_KEYS``. ``plays`` must already be deduplicated."""
    independent_tables = {
        "dim_game": build_game_dimension(plays, lines),
        "dim_player": build_player_dimension(rosters, weekly),
        "fact_play": build_play_facts(plays),
        "fact_player_week": build_player_week_facts(weekly),
    }
    publish_tables(lake, database, independent_tables)
    games = lake.warehouse("dim_game").read()
    publish_tables(
        lake,
        database,
        {"dim_team_season": build_team_season_dimension(games, weekly, win_totals)},
    )
