import pytest

from hashmark.football import features, plays
from hashmark.football.features import THREE_WAY_FEATURES
from hashmark.operators.columns import MissingColumnsError
from hashmark.plans.features import cover_model_frame
from tests.comparing import assert_same_rows
from tests.samples import write_landing_folder, table, to_sorted_tuples


def kickoff(play_id, receiver, **overrides):
    return {
        "play_id": play_id,
        "play_type": "kickoff",
        "down": None,
        "posteam_type": receiver,
        **overrides,
    }


def test_play_features_match_expected_values(spark):
    rows = [{"play_id": 1, "posteam_type": None}, kickoff(2, "home"), {"play_id": 3}]
    (play,) = features.with_play_features(table(spark, "pbp", rows)).collect()
    assert play.spread_time == pytest.approx(-6.471175)
    assert (play.diff_time_ratio, play.spread_line_differential, play.cover_result) == (
        0,
        6.5,
        0,
    )
    assert (
        play.receive_2h_ko,
        play.is_pat,
        play.posteam_is_home,
        play.is_half_point_spread,
    ) == (0, 0, 1, 1)


@pytest.mark.parametrize(
    ("kickoffs", "home_receives_later"),
    [
        ([kickoff(50, "away"), kickoff(2, "home")], 0),
        ([kickoff(2, "away"), kickoff(50, "home")], 1),
        ([kickoff(2, None), kickoff(50, "home")], 1),
        ([kickoff(2, None), kickoff(2, "home")], 0),
        ([kickoff(2, "home"), kickoff(2, "away")], 1),
        ([kickoff(2, "home", game_id="another")], 1),
    ],
)
def test_first_kickoff_determines_second_half_receiver(
    spark, kickoffs, home_receives_later
):
    features_df = features.with_play_features(table(spark, "pbp", [*kickoffs, {}, {}]))
    assert (
        to_sorted_tuples(features_df, "receive_2h_ko") == [(home_receives_later,)] * 2
    )


def test_drops_plays_with_nan_spread_line(spark, tmp_path):
    data_dir = write_landing_folder(
        spark,
        tmp_path,
        pbp=[{"play_id": 1, "spread_line": float("nan")}, {"play_id": 2}],
    )
    assert to_sorted_tuples(cover_model_frame(spark, data_dir), "play_id") == [(2,)]


def test_error_lists_all_missing_columns(spark):
    with pytest.raises(MissingColumnsError, match="down, game_half"):
        features.with_play_features(table(spark, "pbp", []).drop("down", "game_half"))


@pytest.mark.parametrize(
    ("state", "expected"),
    [
        ({}, (3600, 1800, 3.0, 0, -3)),
        ({"qtr": 2, "away_score": 14}, (2700, 900, 1.103638, 38.055946, 11)),
        ({"qtr": 3, "home_score": 7}, (1800, 1800, 0.406006, -51.723393, -10)),
        ({"posteam": "HOME"}, (3600, 1800, -3.0, 0, 3)),
        ({"posteam": "home"}, (3600, 1800, 3.0, 0, -3)),
        ({"clock_time": "half"}, (None, None, None, None, -3)),
    ],
)
def test_state_features_match_expected_values(spark, state, expected):
    columns = "game_seconds_remaining half_seconds_remaining spread_time diff_time_ratio spread_line_differential"
    (row,) = to_sorted_tuples(
        features.with_state_features(table(spark, "game_states", [state, state])),
        *columns.split()
    )
    assert row == pytest.approx(expected, abs=1e-6)


def test_out_of_range_game_states_produce_null_features(spark):
    states = [
        {"state_id": 1, "qtr": 2**31 - 1},
        {"state_id": 2, "qtr": 900},
        {"state_id": 3, "qtr": -900, "away_spread": 0.0},
        {"state_id": 4, "away_score": 2**31 - 1, "home_score": -5},
    ]
    features_df = features.with_state_features(table(spark, "game_states", states))
    assert features_df.count() == 4
    assert all(
        None in row for row in to_sorted_tuples(features_df, *THREE_WAY_FEATURES)
    )


def test_game_state_and_equivalent_play_have_same_features(spark):
    state = {
        "posteam": "HOME",
        "home_score": 10,
        "away_score": 3,
        "qtr": 3,
        "clock_time": "1:40",
    }
    play = {
        "spread_line": -3.0,
        "score_differential": 7,
        "game_half": "Half2",
        "game_seconds_remaining": 1000,
        "half_seconds_remaining": 1000,
        "posteam_timeouts_remaining": 2,
    }
    assert_same_rows(
        features.with_state_features(table(spark, "game_states", [state])).select(
            *THREE_WAY_FEATURES
        ),
        features.with_play_features(table(spark, "pbp", [play])).select(
            *THREE_WAY_FEATURES
        ),
    )


def test_context_join_fans_out_on_clock_key_but_not_on_play_key(spark):
    pbp_df = table(
        spark,
        "pbp",
        [
            {"play_id": 1},
            {"play_id": 2},
            {"play_id": 3, "game_seconds_remaining": None},
        ],
    )
    keys_df = pbp_df.select(*plays.CLOCK_KEY, "play_id")
    by_clock_df = plays.join_game_context(keys_df, pbp_df)
    by_play_df = plays.join_game_context(keys_df, pbp_df, ["game_id", "play_id"])
    assert to_sorted_tuples(by_clock_df, "play_id", "context_play_id") == [
        (1, 1),
        (1, 2),
        (2, 1),
        (2, 2),
        (3, None),
    ]
    assert to_sorted_tuples(by_play_df, "play_id", "context_play_id") == [
        (1, 1),
        (2, 2),
        (3, 3),
    ]
