"""Tests that run jobs on small synthetic datasets and check the output against hand-calculated results."""

from datetime import date, datetime

import pytest
from pytest import approx

from hashmark.football import props
from hashmark.operators.columns import create_local_dataframe
from hashmark.plans import fantasy, profiles, teams
from tests.samples import write_landing_folder, to_sorted_tuples


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **datasets: job(
        spark, write_landing_folder(spark, tmp_path, **datasets)
    )


def game(week, result, **columns):
    return {"game_id": f"g{week}", "week": week, "result": result, **columns}


def raw_quotes(spark, *quotes):
    """Build a DataFrame of unparsed quotes from (player, day, hour, line, over odds, under odds) tuples."""
    records = [
        (
            page_id,
            0,
            "rec_yards",
            name,
            datetime(2022, 8, day, hour),
            f"Over {line}",
            over,
            f"Under {line}",
            under,
        )
        for page_id, (name, day, hour, line, over, under) in enumerate(quotes)
    ]
    base_ddl = "page_id bigint, player_no int, stat string, player_name string, captured_at timestamp_ntz"
    return create_local_dataframe(
        spark,
        records,
        ", ".join([base_ddl, *(f"{name} string" for name in props.PRICE_COLUMNS)]),
    )


def test_spread_records_count_games_and_exclude_pushes_from_cover_rate(run):
    plays = [
        game(week, result, spread_line=3.0)
        for week, result in [(1, 10), (1, 10), (2, 3), (3, -1), (4, None)]
    ]
    assert to_sorted_tuples(
        run(
            teams.team_spread_records,
            pbp=[*plays, game(5, 7, spread_line=float("nan"))],
        )
    ) == [
        (2020, "AWAY", 3, 1, 1, 1, 0.5, -1.0),
        (2020, "HOME", 3, 1, 1, 1, 0.5, 1.0),
    ]


def test_team_context_uses_only_prior_weeks(run):
    plays = [
        game(1, 7),
        game(2, 0),
        game(3, 3, posteam="AWAY"),
        game(4, None),
        game(4, None, play_id=11, posteam=None),
    ]
    totals = [
        {"team": "HOME", "season": 2020, "line": line}
        for line in (8.5, 9.0, float("nan"))
    ]
    assert [
        row[3:]
        for row in to_sorted_tuples(
            run(teams.plays_with_team_context, pbp=plays, win_totals=totals)
        )
    ] == [
        (1, "HOME", 0, 0, 0, 9.0),
        (2, "HOME", 1, 0, 0, 9.0),
        (3, "AWAY", 0, 1, 1, None),
        (4, "HOME", 2, 0, 1, 9.0),
        (4, None, None, None, None, None),
    ]


def test_spread_reconciliation_negates_home_quotes_before_comparing(run):
    plays = [
        game(week, 0, spread_line=line)
        for week, line in [(1, 3.0), (2, 3.0), (3, 1.0), (4, None)]
    ]
    quotes = [
        (1, "HOME", "-3"),
        (1, "AWAY", "+3.0"),
        (2, "HOME", "3"),
        (3, "AWAY", " 1"),
        (5, "AWAY", "2"),
    ]
    lines = [
        {
            "game_id": f"g{week}",
            "home_team": "HOME",
            "away_team": "AWAY",
            "side": side,
            "line": line,
        }
        for week, side, line in quotes
    ]
    assert to_sorted_tuples(
        run(teams.reconcile_spread_lines, pbp=plays, sc_lines=lines)
    ) == [
        ("g1", 3, 3, 3, 3, "match"),
        ("g2", -3, -3, 3, 3, "differs"),
        ("g3", None, None, 1, 1, "no_quote"),
        ("g4", None, None, None, None, "neither"),
        ("g5", 2, 2, None, None, "no_spread"),
    ]


def test_equal_temperatures_share_a_decile(run):
    readings = [
        ("Light RAIN", 40.0),
        ("Sunny", 60.0),
        (None, 60.0),
        ("grainy", 90.0),
        ("Dome", float("nan")),
    ]
    plays = [
        game(week, 0, weather=weather, temp=temp)
        for week, (weather, temp) in enumerate(readings)
    ]
    features = to_sorted_tuples(run(teams.weather_features, pbp=[*plays, plays[0]]))
    assert [row[3:] for row in features] == [(1, 1), (0, 3), (0, 3), (1, 8), (0, None)]


def test_offense_profile_interpolates_quartiles_and_breaks_ties_by_name(run):
    snaps = [(1, 0, "run"), (1, 2, "pass"), (2, 4, "run"), (2, 10, "pass")]
    plays = [
        game(week, 0, yards_gained=yards, play_type=play_type)
        for week, yards, play_type in snaps
    ]
    profile_df = run(
        teams.profile_team_offense, pbp=[*plays, game(3, 0, yards_gained=50, down=None)]
    )
    assert to_sorted_tuples(profile_df) == [
        ("HOME", 4, 2, 4.0, approx((56 / 3) ** 0.5), 1.5, 3.0, 5.5, "pass")
    ]


def test_win_totals_stay_open_while_remaining_games_can_change_outcome(run):
    def make_season(team, results):
        return [
            game(week, result, game_id=f"{team}{week}", home_team=team)
            for week, result in enumerate(results)
        ]

    plays = [
        *make_season("corrected", [3] * 9 + [-3] * 7),
        game(
            0,
            -3,
            game_id="corrected0",
            home_team="corrected",
            landed_at=datetime(2021, 1, 9),
        ),
        *make_season("tied", [3] * 8 + [0] * 8),
        *make_season("running", [3] * 2 + [-3] * 3),
        *make_season("unfinished", [3] * 8 + [-3] * 8 + [None]),
        *make_season("clinched", [3] * 9),
        *make_season("hopeless", [-3] * 9),
    ]
    lines = dict.fromkeys(
        ["corrected", "running", "unfinished", "clinched", "hopeless", "unknown"], 8.5
    )
    totals = [
        {"team": team, "season": 2020, "line": line}
        for team, line in (lines | {"tied": 8.0}).items()
    ]
    settled_df = run(teams.settle_win_totals, pbp=plays, win_totals=totals)
    assert to_sorted_tuples(
        settled_df, "team", "games", "wins", "games_left", "outcome"
    ) == [
        ("clinched", 9, 9, 7, "over"),
        ("corrected", 16, 8, 0, "under"),
        ("hopeless", 9, 0, 7, "under"),
        ("running", 5, 2, 11, "open"),
        ("tied", 16, 8, 0, "push"),
        ("unfinished", 16, 8, 1, "open"),
        ("unknown", 0, 0, None, "unmatched"),
    ]


def test_line_movement_uses_last_parseable_quote_per_day(spark):
    snapshots = [
        (1, 9, "600.5"),
        (1, 18, "610.5"),
        (2, 9, "off"),
        (4, 9, "605.5"),
        (5, 9, "625.5"),
    ]
    quotes_df = props.parse_quote_prices(
        raw_quotes(spark, *(("A", *row, "-110", "-110") for row in snapshots))
    )
    assert [
        row[2:] for row in to_sorted_tuples(props.compute_line_movement(quotes_df))
    ] == [
        (date(2022, 8, 1), 610.5, 2, None, None, 0),
        (date(2022, 8, 4), 605.5, 1, 610.5, -5, -5),
        (date(2022, 8, 5), 625.5, 1, 605.5, 20, 15),
    ]


def test_fair_odds_never_fall_back_to_an_older_quote(spark):
    older = [(name, 1, 9, "500.5", "-110", "-110") for name in ("even", "unreadable")]
    newer = [
        ("even", 2, 9, "510.5", "EVEN", "\N{MINUS SIGN}150"),
        ("unreadable", 2, 9, "520.5", "n/a", "+120"),
    ]
    assert [
        row[3:]
        for row in to_sorted_tuples(
            props.compute_fair_odds(raw_quotes(spark, *newer, *older))
        )
    ] == [
        (510.5, 100, -150, approx(0.5 / 1.1), approx(0.1)),
        (520.5, None, 120, None, None),
    ]


def sheet(*players):
    return [
        dict(zip(("input_order", "player", "position", "points"), (i, *row)))
        for i, row in enumerate(players)
    ]


def test_average_draft_position_counts_each_draft_once(run):
    tight_ends = sheet(*((f"te{i}", "TE", 200.0 - 10 * i) for i in range(12)))
    picks = [
        {"draft_id": draft, "pick_no": pick, "player": "te0"}
        for draft, pick in [(1, 3), (1, 3), (1, 50), (2, 8)]
    ]
    adp_df = run(
        fantasy.average_draft_positions,
        projections=tight_ends,
        draft_log=[*picks, {"player": "unlisted"}],
    )
    assert to_sorted_tuples(adp_df) == [("te0", "TE", 110.0, 2, 5.5, 3, 8)]


def test_quarterback_bonus_can_change_draft_winner(run):
    players = sheet(("rb", "RB", 110.0), ("qb", "QB", 100.0))
    picks = [{"player": "rb"}, {"player": "qb", "team": 1}]
    ranked_df = run(
        fantasy.fantasy_rankings_qb_bonus, projections=players, draft_log=picks
    )
    assert to_sorted_tuples(
        ranked_df, "player", "points", "overall_rank", "rank_gain"
    ) == [("qb", 122, 1, 1), ("rb", 110, 2, -1)]


def test_indicator_profile_handles_high_cardinality_columns(run):
    plays = [{"surface": f"s{i:04}"} for i in range(5000)]
    profile = to_sorted_tuples(run(profiles.profile_play_indicators, pbp=plays))
    assert profile == [
        (f"surface_s{i:04}", 5000, 1 / 5000, approx(5000**-0.5)) for i in range(1, 5000)
    ]
