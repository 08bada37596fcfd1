from datetime import date

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hashmark.operators import profile, sketches
from hashmark.operators.columns import create_local_dataframe
from hashmark.operators.encoding import with_indicator_columns
from hashmark.operators.grain import audit_grain
from hashmark.operators.harmonize import harmonize_types
from hashmark.plans import profiles
from tests.samples import to_sorted_tuples


@settings(max_examples=10, deadline=None, derandomize=True)
@given(
    st.lists(
        st.floats(-1e6, 1e6) | st.sampled_from([0.0, -0.0, 2.5, float("nan"), None]),
        max_size=40,
    )
)
def test_numeric_profile_matches_pandas(spark, values):
    (row,) = profile.describe_numeric(
        create_local_dataframe(spark, [(value,) for value in values], "v double")
    ).collect()
    expected = pd.Series(values, dtype="float64").describe()
    np.testing.assert_allclose(
        np.array(row[1:], dtype=float), expected, rtol=1e-9, atol=1e-6
    )


def test_stddev_is_numerically_stable_with_large_mean(spark):
    df = create_local_dataframe(
        spark, [(1e12 + offset,) for offset in (1, 2, 3, 4)], "v double"
    )
    (row,) = profile.describe_numeric(df).collect()
    assert (row.std, row.p50) == (
        pytest.approx(np.std([1, 2, 3, 4], ddof=1)),
        1e12 + 2.5,
    )


def test_text_profile_breaks_ties_by_code_point(spark):
    df = create_local_dataframe(
        spark,
        [(text, None) for text in ("a", "a", "B", "B", "", None)],
        "`odd.name` string, s string",
    )
    assert to_sorted_tuples(profile.describe_text(df)) == [
        ("odd.name", 5, 3, "B", 2),
        ("s", 0, 0, None, None),
    ]
    assert profile.describe_all(df).count() == 2


def test_profiles_indicator_columns_with_special_characters_and_case_collisions(spark):
    df = create_local_dataframe(
        spark, [(value,) for value in ("", "${x}", "Turf", "`", "turf")], "s string"
    )
    profile_df = profile.describe_numeric(with_indicator_columns(df, ["s"]))
    assert to_sorted_tuples(profile_df, "column_name", "mean") == [
        (name, 0.2) for name in ("s_${x}", "s_Turf", "s_`", "s_turf#2")
    ]


def test_column_is_cast_only_when_all_values_parse(spark):
    df = create_local_dataframe(
        spark,
        [
            ("2000-01-31", "31", "12", "2000-02-30", None),
            (None, "+4.0", "12D", "2000-01-01", None),
        ],
        "born string, weight string, jersey string, typo string, empty string",
    )
    typed_df = harmonize_types(df, df.columns)
    assert [data_type for _, data_type in typed_df.dtypes] == [
        "date",
        "double",
        "string",
        "string",
        "string",
    ]
    assert to_sorted_tuples(typed_df, "born", "weight", "jersey") == [
        (None, 4.0, "12D"),
        (date(2000, 1, 31), 31.0, "12"),
    ]


def test_grain_audit_distinguishes_exact_duplicates_from_conflicts(spark):
    rows = [
        (1, None, 5),
        (1, 5, None),
        (2, None, None),
        (2, None, None),
        (3, 1, 1),
        (None, 1, 1),
        (None, 2, 2),
    ]
    assert to_sorted_tuples(
        audit_grain(
            create_local_dataframe(spark, rows, "key int, a int, b int"), ["key"]
        )
    ) == [(7, 2, 3, 2, 1)]


def test_approx_distinct_counts_include_empty_strings_and_skip_nulls(spark):
    df = create_local_dataframe(
        spark, [("", None), (" ", None), (None, None), ("", None)], "a string, b string"
    )
    assert to_sorted_tuples(sketches.estimate_distinct(df, ["a", "b"])) == [
        ("a", 3, 2),
        ("b", 0, 0),
    ]


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    plays = pd.read_parquet(f"{data_dir}/pbp.parquet")
    estimates = profiles.approx_distinct_values(spark, data_dir).collect()
    assert len(estimates) == 17
    for name, n_non_null, n_unique in estimates:
        assert n_non_null == plays[name].count()
        assert n_unique == pytest.approx(plays[name].nunique(), rel=0.03, abs=1)


def test_approx_quartiles_are_within_rank_tolerance(spark, data_dir):
    plays_by_season = dict(
        list(pd.read_parquet(f"{data_dir}/pbp.parquet").groupby("season"))
    )
    estimates = profiles.approx_play_quartiles(spark, data_dir).collect()
    columns = {row.column_name for row in estimates}
    assert len(estimates) == 3 * sum(
        plays[name].notna().any()
        for plays in plays_by_season.values()
        for name in columns
    )
    for season, name, pct, n_values, estimate in estimates:
        values = plays_by_season[season][name].dropna().to_numpy("float64")
        assert n_values == len(values) and estimate in values
        assert (values < estimate).mean() <= pct / 100 + 0.01
        assert (values <= estimate).mean() >= pct / 100 - 0.01
