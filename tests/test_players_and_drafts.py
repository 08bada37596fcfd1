import pandas as pd
import pytest

from hashmark.football import fantasy, players
from hashmark.plans.fantasy import fantasy_rankings
from hashmark.sources.foreign import REQUIRED_HEADINGS
from tests.comparing import assert_same_rows
from tests.samples import table, to_sorted_tuples


def test_season_rollup_uses_latest_week_attributes_and_sums_nulls_to_zero(spark):
    weekly_rows = [
        {"week": 1, "position": "WR", "player_name": "Early", "targets": 2},
        {"week": 2, "position": "QB", "targets": 3},
        {"week": 2, "position": "RB"},
    ]
    rollup_df = players.season_rollup(table(spark, "player_weekly", weekly_rows))
    assert to_sorted_tuples(
        rollup_df, "position", "player_name", "targets", "wopr_x", "games"
    ) == [("RB", None, 5, 0.0, 3)]


def test_qualification_requires_more_than_ten_weeks(spark):
    week_counts = {"ten": 10, "eleven": 11, None: 12}
    weekly_rows = [
        {"player_name": name, "completions": 0}
        for name, n_weeks in week_counts.items()
        for _ in range(n_weeks)
    ]
    weekly_df = table(spark, "player_weekly", [*weekly_rows, {"player_name": "ten"}])
    all_players_df = players.with_qualified_counts(weekly_df, ["player_name"])
    assert set(to_sorted_tuples(all_players_df, "player_name", "n_weeks")) == {
        ("ten", None),
        ("eleven", 11),
        (None, None),
    }
    assert (
        players.with_qualified_counts(
            weekly_df, ["player_name"], qualified_only=True
        ).count()
        == 11
    )


def test_shares_count_each_team_week_once_and_only_weeks_played(spark):
    weekly_rows = [
        {"player_id": "passer", "week": 1, "attempts": 20},
        {"player_id": "passer", "week": 2, "attempts": 99},
        {"week": 1, "targets": 2},
        {"week": 1, "targets": 3},
    ]
    shares = players.compute_team_shares(
        table(spark, "player_weekly", weekly_rows)
    ).where("player_id = 'p1'")
    assert to_sorted_tuples(shares, "tgt_sh", "rtd_sh", "dom") == [(0.25, None, None)]


def sheet(spark, *records):
    rows = [
        dict(zip(("player", "position", "points"), record), input_order=i)
        for i, record in enumerate(records, start=1)
    ]
    return table(spark, "projections", rows)


def test_best_team_deduplicates_picks_and_breaks_ties_by_team_number(spark):
    projections = sheet(
        spark,
        ("a", "K", 0.1),
        ("b", "K", 0.2),
        ("c", "K", 0.3),
        ("d", "K", None),
        ("d", "K", 99.0),
    )
    rosters = {3: ["a", "b", "b", "d"], 2: ["c", "unlisted"], 1: [None]}
    picks = table(
        spark,
        "draft_log",
        [{"team": team, "player": name} for team in rosters for name in rosters[team]],
    )
    assert to_sorted_tuples(fantasy.select_best_teams(picks, projections)) == [
        (1, 2, 0.3, 2, 3)
    ]
    ranks = fantasy.overall_ranks(fantasy.count_player_wins(picks, projections))
    assert to_sorted_tuples(ranks, "overall_rank", "player", "wins") == [
        (1, "c", 1),
        (2, "a", 0),
        (3, "b", 0),
        (4, "d", 0),
    ]


def test_vorp_is_null_without_replacement_level_player(spark):
    projections = sheet(
        spark,
        ("a", "RB", 270.55),
        ("b", "RB", 88.55),
        ("c", "QB", 300.0),
        ("d", "K", 120.0),
    )
    vorp_df = fantasy.with_vorp(projections, {"RB": 2, "QB": 2})
    assert to_sorted_tuples(vorp_df, "player", "vorp") == [
        ("a", pytest.approx(182)),
        ("b", 0),
        ("c", None),
        ("d", None),
    ]


def test_rankings_report_has_readable_headers(spark, small_dir, tmp_path):
    rankings = fantasy_rankings(spark, small_dir, output_dir=str(tmp_path))
    report = spark.read.csv(str(tmp_path / "fantasy_rankings"), header=True)
    assert report.columns == [
        "Player",
        "Position",
        "Projected Fantasy Points",
        "VORP",
        "Overall Rank",
        "Position Rank",
    ]
    assert report.count() == rankings.count()


def test_rankings_from_csv_match_rankings_from_table(spark, small_dir, tmp_path):
    projections = pd.read_parquet(f"{small_dir}/projections.parquet").sort_values(
        "input_order"
    )
    path = str(tmp_path / "sheet.csv")
    projections.to_csv(
        path,
        columns=["player", "position", "points"],
        header=REQUIRED_HEADINGS,
        index=False,
    )
    assert_same_rows(
        fantasy_rankings(spark, small_dir, sheet=path),
        fantasy_rankings(spark, small_dir),
    )
