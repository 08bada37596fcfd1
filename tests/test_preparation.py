import math

import pytest
from pyspark.sql import functions as F

from hashmark.operators import encoding, scaling, splits
from hashmark.operators.columns import create_local_dataframe
from hashmark.operators.encoding import Vocabulary
from hashmark.operators.profile import describe_numeric
from hashmark.plans import preparation
from hashmark.sources.landing import read_dataset
from tests.comparing import assert_same_rows, run_sql
from tests.samples import to_sorted_tuples


def assert_test_fraction(set_types, expected_fraction):
    n = len(set_types)
    assert abs((set_types == "test").sum() - expected_fraction * n) <= 2 * math.sqrt(n)


def test_game_split_groups_by_game_and_matches_test_fraction(spark, data_dir):
    result = preparation.split_games(spark, data_dir)
    expected_sql = "SELECT game_id, season, count(*) AS n_plays, season >= 2021 AS is_validation FROM pbp GROUP BY ALL"
    assert_same_rows(result.drop("set_type"), run_sql(expected_sql, data_dir))
    games = result.toPandas()
    assert (games.is_validation == (games.set_type == "validate")).all()
    train_test_games = games[~games.is_validation]
    assert train_test_games.groupby("game_id").set_type.nunique().max() == 1
    for group in [
        train_test_games.drop_duplicates("game_id"),
        *(season_df for _, season_df in train_test_games.groupby("season")),
    ]:
        assert_test_fraction(group.set_type, 0.33)


def test_play_split_groups_by_key_and_matches_test_fraction(spark, data_dir):
    result = preparation.split_plays(spark, data_dir)
    assert_same_rows(
        result.drop("set_type"),
        run_sql("SELECT game_id, play_id, season FROM pbp", data_dir),
    )
    plays = result.toPandas().drop_duplicates()
    assert plays.groupby(["game_id", "play_id"]).set_type.nunique().max() == 1
    assert plays.groupby("game_id").set_type.nunique().min() == 2
    for group in [plays, *(season_df for _, season_df in plays.groupby("season"))]:
        assert_test_fraction(group.set_type, 0.2)


def test_split_assignment_depends_on_seed_but_not_on_other_rows(spark, medium_dir):
    games = read_dataset(spark, medium_dir, "pbp").select("game_id", "season")
    assignments = dict(
        to_sorted_tuples(splits.split_by_game(games), "game_id", "set_type")
    )
    subset_df = splits.split_by_game(
        games.where("season > 2010").distinct().repartition(5)
    )
    assert (
        dict(to_sorted_tuples(subset_df, "game_id", "set_type")).items()
        < assignments.items()
    )
    assert (
        dict(
            to_sorted_tuples(splits.split_by_game(games, seed=1), "game_id", "set_type")
        )
        != assignments
    )


def test_scales_use_population_stddev_and_unit_scale_for_constants(spark):
    df = create_local_dataframe(
        spark,
        [(1, 0.1, None), (3, 0.1, None), (None, 0.1, None)],
        "a int, b double, c int",
    )
    scales = scaling.fit_scales(df, df.columns)
    assert scales == {"a": (2, 1), "b": (pytest.approx(0.1), 1), "c": (None, 1)}
    assert df.select(scales["c"].apply(F.col("a"))).collect() == [(None,)] * 3


def test_frequency_weights_are_equivalent_to_repeated_rows(spark):
    rows = [
        (1, 0.1, None, 3),
        (2, 0.1, None, 1),
        (9, 0.1, None, 4),
        (None, 0.1, None, 5),
    ]
    weighted_df = create_local_dataframe(spark, rows, "a int, b double, c int, n int")
    repeated_df = weighted_df.withColumn("copy", F.explode(F.sequence(F.lit(1), "n")))
    columns = ["a", "b", "c"]
    scales = scaling.fit_weighted_scales(weighted_df, columns, "n")
    assert scales == {
        name: pytest.approx(scale)
        for name, scale in scaling.fit_scales(repeated_df, columns).items()
    }
    assert (
        scaling.fit_medians(weighted_df, columns, "n")
        == scaling.fit_medians(repeated_df, columns)
        == {"a": 5.5, "b": 0.1}
    )


def test_only_nulls_are_filled(spark):
    df = create_local_dataframe(
        spark, [(None, None), (0.0, "")], "wind double, roof string"
    )
    filled_df = scaling.fill_missing(df, {"wind": 2.5, "roof": "missing"}, count="n")
    assert to_sorted_tuples(filled_df) == [(0.0, "", 0), (2.5, "missing", 2)]


def test_reloaded_vocabulary_round_trips_values(spark, tmp_path):
    df = create_local_dataframe(
        spark,
        [("b", 10), ("B", 9), ("", -2), ("é", -10), (None, None)],
        "text string, number int",
    )
    Vocabulary.fit(df, df.columns).save(str(tmp_path / "classes"))
    vocabulary = Vocabulary.load(spark, str(tmp_path / "classes"))
    assert to_sorted_tuples(vocabulary.classes("text"), "code", "text") == list(
        enumerate(["", "B", "b", "é"])
    )
    assert to_sorted_tuples(vocabulary.classes("number"), "code", "number") == list(
        enumerate([-10, -2, 9, 10])
    )
    assert_same_rows(
        vocabulary.decode(vocabulary.encode(df).drop(*df.columns)).select(*df.columns),
        df,
    )


def test_one_hot_sets_no_indicator_for_unseen_category(spark):
    vocabulary = Vocabulary.fit(
        create_local_dataframe(spark, [("dome",), ("open",)], "roof string"), ["roof"]
    )
    encoded_df = vocabulary.one_hot(
        create_local_dataframe(spark, [("open",), ("tent",)], "roof string")
    )
    assert to_sorted_tuples(encoded_df) == [("open", 1, 2), ("tent", None, 2)]


def test_sparse_and_wide_indicators_match(spark):
    rows = [(1, "", None), (2, "a.b", None), (3, "z", None), (4, None, None)]
    df = create_local_dataframe(spark, rows, "id int, s string, t string")
    sparse_df = encoding.with_indicator_names(df, ["s", "t"]).drop("s", "t")
    assert to_sorted_tuples(sparse_df) == [
        (1, [], 2),
        (2, ["s_a.b"], 2),
        (3, ["s_z"], 2),
        (4, [], 2),
    ]
    wide_df = encoding.with_indicator_columns(df, ["s", "t"])
    assert wide_df.columns == ["id", "s_a.b", "s_z"]
    assert sorted(wide_df.collect()) == [(1, 0, 0), (2, 1, 0), (3, 0, 1), (4, 0, 0)]


def test_indicator_profile_matches_numeric_profile_of_encoded_columns(spark):
    df = create_local_dataframe(
        spark, [(value,) for value in ("A", "Turf", "turf", "turf", None)], "s string"
    )
    stats_from_counts = encoding.describe_indicators(df, ["s"])
    stats_from_columns = describe_numeric(encoding.with_indicator_columns(df, ["s"]))
    assert_same_rows(
        stats_from_counts, stats_from_columns.select(stats_from_counts.columns)
    )
