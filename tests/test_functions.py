from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from hashmark.functions import basic, betting, clock, dates, situation, spread, text
from hashmark.operators.columns import create_local_dataframe
from hashmark.seasons import ALL_SEASONS, resolve_seasons, season_on
from tests.samples import session_settings

# Each case is (function, argument types, {arguments: expected result}).
CASES = [
    (
        clock.clock_seconds,
        "string",
        {
            "15:00": 900,
            " 2:7 ": 127,
            "16:75": 1035,
            "12.30": None,
            ":45": None,
            "1:00\n": None,
            "100:00": None,
        },
    ),
    (
        clock.game_seconds_remaining,
        "int string",
        {
            (1, "15:00"): 3600,
            (5, "10:00"): -300,
            (None, "1:00"): None,
            (-(2**31), "1:00"): None,
        },
    ),
    (
        clock.half_seconds_remaining,
        "int int",
        {(2, 2700): 900, (3, 1800): 1800, (5, -300): -300},
    ),
    (clock.elapsed_share, "int", {3600: 0.0, 900: 0.75, -900: 1.25}),
    (
        situation.posteam_is_home,
        "string",
        {"home": 1, "away": 0, "HOME": None, None: None},
    ),
    (
        situation.away_on_offense,
        "string string",
        {("A", "A"): 1, ("a", "A"): 0, (None, None): 0},
    ),
    (
        situation.receive_2h_ko,
        "string string string",
        {
            ("Half1", "home", "away"): 1,
            ("Half1", "home", "home"): 0,
            ("Half1", "home", None): 1,
            ("Half1", None, None): 1,
            ("Half2", "home", "away"): 0,
            (None, "home", "away"): 0,
        },
    ),
    (situation.is_pat, "string", {"extra_point": 1, "run": 0, None: 0}),
    (situation.down_category, "double", {1.0: "down_1", None: None}),
    (situation.is_rain, "string", {"Light RAIN": 1, "terrain": 1, "RAİN": 0, None: 0}),
    (
        spread.posteam_spread,
        "string double",
        {("home", 3.0): 3.0, ("away", 3.0): -3.0, (None, 3.0): -3.0},
    ),
    (
        spread.spread_line_differential,
        "string double int",
        {("home", -6.5, 0): 6.5, ("away", -3.0, 14): 11.0, (None, 1.0, 1): None},
    ),
    (
        spread.is_half_point_spread,
        "double",
        {3.0: 0, -7.0: 0, -6.5: 1, 0.25: 1, None: 1},
    ),
    (
        spread.cover_label,
        "string double int",
        {
            ("home", 3.0, 4): 1,
            ("away", 3.0, 4): 0,
            ("away", 3.0, 3): 0,
            ("home", 3.0, None): 0,
            (None, 3.0, 4): None,
        },
    ),
    (
        spread.cover_label_3way,
        "string double int",
        {
            ("away", 3.0, 2): 1,
            ("home", 3.0, 2): 0,
            ("away", 3.0, 3): 2,
            ("home", None, 1): 2,
            ("", 3.0, 4): None,
        },
    ),
    (
        dates.calendar_season,
        "date",
        {date(2022, 9, 1): 2022, date(2022, 10, 2): 2022, date(2023, 1, 8): 2022},
    ),
    (
        dates.legacy_season,
        "date",
        {date(2022, 9, 1): 2022, date(2022, 10, 2): 2021, date(2023, 1, 8): 2023},
    ),
    (
        text.parse_decimal,
        "string",
        {
            "+3": 3.0,
            "-3.50": -3.5,
            "12D": None,
            "NaN": None,
            " 3": None,
            "3\n": None,
            "3.": None,
            "1e3": None,
        },
    ),
    (
        text.parse_date,
        "string",
        {
            "2000-02-29": date(2000, 2, 29),
            "2001-02-29": None,
            "2001-2-3": None,
            "2001": None,
        },
    ),
    (
        text.clean_line,
        "string",
        {
            "Over 775.5": "775.5",
            "Under 1": "1",
            "over 1": "over 1",
            "UnOver der 2": "2",
        },
    ),
    (text.clean_odds, "string", {"−120": "-120", "+100": "+100", None: None}),
    (
        text.parse_line,
        "string",
        {"Over 650.5": 650.5, "Over\N{NO-BREAK SPACE}650.5": None},
    ),
    (
        text.parse_odds,
        "string",
        {"−115": -115, "+100": 100, "EVEN": None, "1234567890": None, "120.0": None},
    ),
    (
        text.stat_from_url,
        "string",
        {"x?a=b&subcategory=qb-ints": "qb_ints", "no-sign": "no_sign", "x=": ""},
    ),
    (
        betting.implied_probability,
        "int",
        {100: 0.5, -100: 0.5, 300: 0.25, -300: 0.75, 0: None},
    ),
    (
        betting.over_under_outcome,
        "double double",
        {
            (2.0, 1.5): "over",
            (1.0, 1.5): "under",
            (1.0, 1.0): "push",
            (None, 1.0): "unmatched",
        },
    ),
]


@pytest.mark.parametrize(
    ("function", "types", "expected"), CASES, ids=[case[0].__name__ for case in CASES]
)
def test_column_function_returns_expected_values(spark, function, types, expected):
    arguments = [key if isinstance(key, tuple) else (key,) for key in expected]
    df = create_local_dataframe(
        spark,
        arguments,
        ", ".join(f"c{n} {dtype}" for n, dtype in enumerate(types.split())),
    )
    results = df.select(function(*map(F.col, df.columns))).collect()
    assert dict(zip(expected, (value for (value,) in results), strict=True)) == expected


@pytest.mark.parametrize(("corrected", "home_cover"), [(False, (1, 0)), (True, (0, 1))])
def test_spread_flags_are_swapped_unless_corrected(spark, corrected, home_cover):
    games_df = create_local_dataframe(
        spark, [(3.0, 7), (3.0, 3), (None, 7)], "line double, result int"
    )
    flags = spread.beat_spread_flags(F.col("line"), F.col("result"), corrected)
    rows = (
        games_df.withColumns(flags)
        .select("away_beat_spread", "home_beat_spread")
        .collect()
    )
    assert rows == [home_cover, (0, 0), (0, 0)]


def test_sample_std_is_exactly_zero_for_constant_column_and_null_for_single_row(spark):
    value = F.when(F.col("id") >= 0, 7.3)
    assert spark.range(0, 101, 1, 7).agg(basic.sample_std(value)).first()[0] == 0
    assert spark.range(1).agg(basic.sample_std(value)).first()[0] is None


def test_cutoff_ignores_session_time_zone(spark):
    timestamps_df = create_local_dataframe(
        spark,
        [(datetime(2022, 11, 30, 23),), (datetime(2022, 12, 1),)],
        "at timestamp_ntz",
    )
    with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        assert timestamps_df.select(
            dates.is_before(F.col("at"), "2022-12-01")
        ).collect() == [(True,), (False,)]


def test_resolves_seasons_from_arguments_and_dates():
    assert resolve_seasons("all") == resolve_seasons(["all"]) == list(ALL_SEASONS)
    assert resolve_seasons(["2021", 2020, 2021]) == [2020, 2021]
    assert resolve_seasons("2021") == resolve_seasons(2021) == [2021]
    assert (
        resolve_seasons(None, current_season=2022)
        == resolve_seasons([], current_season=2022)
        == [2022]
    )
    assert [season_on(date(2023, month, 1)) for month in (8, 9)] == [2022, 2023]
