from datetime import datetime

import pytest

from hashmark.football.swings import compute_game_swings, get_home_win_probabilities
from hashmark.plans.evaluation_sql import GAME_PROBABILITY_SWINGS
from hashmark.sources.landing import read_dataset
from tests.comparing import assert_same_rows, run_sql
from tests.samples import table, to_sorted_tuples

PLAYS = [
    {"play_id": 1, "vegas_wp": 0.5},
    {"play_id": 2, "vegas_wp": 1.0},
    {
        "play_id": 2,
        "vegas_wp": 0.75,
        "posteam_type": "away",
        "landed_at": datetime(2021, 1, 1),
    },
    {"play_id": 3, "vegas_wp": float("nan")},
    {"play_id": 4, "vegas_wp": 0.0, "posteam_type": None},
    {"play_id": 8, "vegas_wp": 0.75},
    {"play_id": 8, "vegas_wp": 0.125},
    {"play_id": 9, "vegas_wp": 0.25},
    {"game_id": "single", "vegas_wp": 1.0},
    {"game_id": "unusable", "vegas_wp": 1.5},
]


@pytest.mark.parametrize("stretch_bits", [0, 2, 16])
def test_largest_swing_ties_resolve_to_earliest_play(spark, stretch_bits):
    assert to_sorted_tuples(
        compute_game_swings(
            get_home_win_probabilities(table(spark, "pbp", PLAYS * 2)), stretch_bits
        )
    ) == [
        ("g1", 4, 0.5, 0.25, 0.25, 0.75, 1.25, 2, 0.5),
        ("single", 1, 1.0, 1.0, 1.0, 1.0, 0.0, None, None),
    ]


def test_swings_match_reference_sql_when_games_span_many_buckets(spark, dirty_dir):
    swings_df = compute_game_swings(
        get_home_win_probabilities(read_dataset(spark, dirty_dir, "pbp")),
        stretch_bits=7,
    )
    assert_same_rows(swings_df, run_sql(GAME_PROBABILITY_SWINGS, dirty_dir))
