import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from hashmark.football import teams
from hashmark.football.ratings import solve_strengths
from hashmark.plans.teams import team_power_ratings
from hashmark.sources.landing import read_dataset
from tests.comparing import assert_same_rows
from tests.samples import table, to_sorted_tuples


def solve_directly(plays: pd.DataFrame) -> dict:
    games = (
        plays[["game_id", "season", "home_team", "away_team", "result"]]
        .dropna()
        .drop_duplicates()
    )
    solution = {}
    for season, season_games in games[games.home_team != games.away_team].groupby(
        "season"
    ):
        team_names = np.unique([season_games.home_team, season_games.away_team])
        design_matrix = (season_games[["home_team"]].to_numpy() == team_names) * 1.0 - (
            season_games[["away_team"]].to_numpy() == team_names
        )
        strengths = np.linalg.solve(
            design_matrix.T @ design_matrix + np.eye(len(team_names)),
            design_matrix.T @ season_games.result.to_numpy(),
        )
        for team, n_games, strength in zip(
            team_names, np.abs(design_matrix).sum(axis=0), strengths, strict=True
        ):
            solution[season, team] = pytest.approx((n_games, 100 + strength), abs=1e-7)
    return solution


def test_ratings_match_closed_form_solution(spark, data_dir):
    ratings = {
        row[:2]: row[2:] for row in team_power_ratings(spark, data_dir).collect()
    }
    assert ratings == solve_directly(pd.read_parquet(f"{data_dir}/pbp.parquet"))


def test_strengths_are_independent_of_opponents_per_task(spark, medium_dir):
    team_games = teams.explode_team_games(
        teams.get_finished_games(read_dataset(spark, medium_dir, "pbp")),
        F.col("result"),
    )
    assert_same_rows(
        solve_strengths(team_games, opponents_per_task=2),
        solve_strengths(team_games),
        tolerance=1e-7,
    )


def test_ratings_include_ties_and_exclude_self_matchups(spark):
    plays = [
        {"season": 2019, "result": 0},
        {"result": 9},
        {"result": 9},
        {"game_id": "g2", "away_team": "HOME"},
    ]
    assert to_sorted_tuples(
        teams.compute_power_ratings(table(spark, "pbp", plays))
    ) == [
        (2019, "AWAY", 1, 100),
        (2019, "HOME", 1, 100),
        (2020, "AWAY", 1, 97),
        (2020, "HOME", 1, 103),
    ]
