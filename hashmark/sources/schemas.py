"""Declared schemas and intended grains of the datasets."""

from functools import cache

from pyspark.sql.types import StructType

_COLUMNS = {
    "pbp": """
        game_id string, play_id bigint, season int, week int, season_type string, game_date date,
        start_time string, home_team string, away_team string, home_score int, away_score int, result int,
        total int, spread_line double, total_line double, div_game int, location string, roof string,
        surface string, weather string, temp double, wind double, posteam string, posteam_type string,
        defteam string, play_type string, qtr int, game_half string, half_seconds_remaining int,
        game_seconds_remaining int, down int, ydstogo int, goal_to_go int, yardline_100 int,
        side_of_field string, yrdln string, score_differential int, posteam_timeouts_remaining int,
        defteam_timeouts_remaining int, home_timeouts_remaining int, away_timeouts_remaining int,
        yards_gained int, vegas_wp float, play_desc string, landed_at timestamp_ntz
    """,
    "player_weekly": """
        player_id string, player_name string, player_display_name string, position string,
        position_group string, headshot_url string, recent_team string, season int, week int,
        season_type string, completions int, attempts int, passing_yards double, passing_tds int,
        interceptions double, sacks double, sack_yards double, sack_fumbles int, sack_fumbles_lost int,
        passing_air_yards double, passing_yards_after_catch double, passing_first_downs double,
        passing_epa double, passing_2pt_conversions int, pacr double, dakota double, carries int,
        rushing_yards double, rushing_tds int, rushing_fumbles double, rushing_fumbles_lost double,
        rushing_first_downs double, rushing_epa double, rushing_2pt_conversions int, receptions int,
        targets int, receiving_yards double, receiving_tds int, receiving_fumbles double,
        receiving_fumbles_lost double, receiving_air_yards double, receiving_yards_after_catch double,
        receiving_first_downs double, receiving_epa double, receiving_2pt_conversions int, racr double,
        target_share double, air_yards_share double, wopr double, special_teams_tds double,
        fantasy_points double, fantasy_points_ppr double
    """,
    "rosters": """
        player_id string, season int, team string, position string, depth_chart_position string,
        jersey_number string, status string, player_name string, first_name string, last_name string,
        birth_date string, height string, weight string, college string, espn_id string,
        sportradar_id string, yahoo_id string, rotowire_id string, pff_id string, pfr_id string,
        fantasy_data_id string, sleeper_id string, years_exp string, headshot_url string,
        ngs_position string, week int, game_type string, status_description_abbr string,
        football_name string, esb_id string, gsis_it_id string, smart_id string, entry_year int,
        rookie_year int, draft_club string, draft_number string
    """,
    "sc_lines": "game_id string, season int, week int, away_team string, home_team string, side string, line string",
    "win_totals": "team string, season int, line double, over_odds string, under_odds string",
    "prop_pages": "page_id bigint, url string, html string, captured_at timestamp_ntz",
    "game_states": """
        state_id bigint, asked_at timestamp_ntz, away_team string, home_team string, posteam string,
        away_score int, home_score int, away_timeouts_remaining int, home_timeouts_remaining int,
        away_spread double, qtr int, clock_time string, down int, ydstogo int, yardline_100 int,
        receive_2h_ko int, is_pat int
    """,
    "draft_log": "draft_id bigint, pick_no int, team int, player string, logged_at timestamp_ntz",
    "projections": """
        input_order bigint, player string, position string, site_proj double, my_proj string, points double
    """,
}

# The intended unique key of each dataset. The source feeds do not enforce uniqueness.
GRAINS = {
    "pbp": ("game_id", "play_id"),
    "player_weekly": ("player_id", "season", "week"),
    "rosters": ("season", "team", "player_id"),
    "sc_lines": ("game_id", "side"),
    "win_totals": ("season", "team"),
}

PLAY_KEY = GRAINS["pbp"]
DECLARED_DATASETS = tuple(_COLUMNS)


@cache
def schema_of(dataset: str) -> StructType:
    """Return the declared schema of ``dataset``."""
    return StructType.fromDDL(_COLUMNS[dataset])
