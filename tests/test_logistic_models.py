import numpy as np
import pandas as pd

from hashmark.models import spread
from hashmark.models.logistic import LogisticModel, LogisticSettings, fit_logistic
from hashmark.operators.columns import create_local_dataframe
from hashmark.sources.landing import read_dataset
from tests.comparing import assert_same_rows
from tests.samples import to_sorted_tuples

NUMERIC_FEATURES = ["score_differential", "game_seconds_remaining"]


def load_usable_plays(data_dir):
    plays = pd.read_parquet(f"{data_dir}/pbp.parquet").query("season_type == 'REG'")
    plays = plays.dropna(subset=["result", "spread_line", *NUMERIC_FEATURES])
    return plays.assign(
        away_team_on_offense=plays.posteam == plays.away_team,
        y=plays.result > plays.spread_line,
    )


def fit_by_newton(plays):
    """Fit an exact L2-regularized logistic regression by Newton's method and return a probability predictor."""

    def build_design_matrix(df):
        scaled = (df[NUMERIC_FEATURES] - plays[NUMERIC_FEATURES].mean()) / plays[
            NUMERIC_FEATURES
        ].std(ddof=0)
        is_away = df.away_team_on_offense.astype(float)
        return np.column_stack([scaled, 1 - is_away, is_away, np.ones(len(df))])

    x, y, weights, penalty = (
        build_design_matrix(plays),
        plays.y.to_numpy(),
        np.zeros(5),
        np.diag([1.0, 1, 1, 1, 0]),
    )
    for _ in range(20):
        p = 1 / (1 + np.exp(-x @ weights))
        weights -= np.linalg.solve(
            (x.T * p * (1 - p)) @ x + penalty, x.T @ (p - y) + penalty @ weights
        )
    return lambda df: 1 / (1 + np.exp(-build_design_matrix(df) @ weights))


def test_imputes_nulls_with_median_and_ignores_unseen_categories(spark):
    schema = "y int, line double, team string"
    train_df = create_local_dataframe(
        spark,
        [(1, 1.0, "A"), (1, 2.0, "A"), (0, 3.0, ""), (0, 10.0, ""), (1, None, None)],
        schema,
    )
    model = fit_logistic(
        train_df, LogisticSettings("y", ("line",), ("team",), fill_medians=True)
    )
    test_rows = [
        (0, 2.5, "A"),
        (1, None, "A"),
        (2, 2.5, "new"),
        (3, 2.5, "newer"),
        (4, 2.5, ""),
    ]
    scored_rows = to_sorted_tuples(
        model.score(create_local_dataframe(spark, test_rows, schema))
    )
    assert [row[:3] for row in scored_rows] == test_rows
    p_known, p_imputed, p_unseen, p_other_unseen, p_empty = (
        row[3] for row in scored_rows
    )
    assert p_known == p_imputed > p_unseen == p_other_unseen > p_empty


def test_reloaded_model_produces_identical_scores(spark, dirty_dir, tmp_path):
    examples = spread.matchup_examples(read_dataset(spark, dirty_dir, "pbp"))
    model = fit_logistic(examples.where("season < 2021"), spread.MATCHUP)
    model.save(spark, str(tmp_path))
    loaded_model = LogisticModel.load(spark, str(tmp_path))
    assert loaded_model.settings == spread.MATCHUP
    assert_same_rows(loaded_model.score(examples), model.score(examples), tolerance=0)
