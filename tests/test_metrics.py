import numpy as np
import pytest
from hashmark.operators.columns import create_local_dataframe
from hashmark.plans import evaluation, evaluation_sql
from tests.comparing import assert_same_rows, run_sql


def make_predictions(spark, labels, probabilities):
    rows = zip(map(int, labels), map(float, probabilities), strict=True)
    return create_local_dataframe(spark, rows, "label int, probability double")


@pytest.fixture(params=["spread out", "tied", "crowded", "near certain"])
def outcomes(request):
    rng = np.random.default_rng(3)
    probabilities = rng.random(3000)
    score_distributions = {
        "spread out": probabilities,
        "tied": probabilities.round(1),
        "crowded": 0.5 + probabilities * 1e-9,
        "near certain": 1 - np.exp(-40 * probabilities),
    }
    return rng.random(3000) < probabilities, score_distributions[request.param]


def test_approx_roc_auc_per_season_is_within_tolerance(spark, data_dir):
    exact_auc = run_sql(evaluation_sql.ROC_AUC_BY_SEASON, data_dir)
    assert_same_rows(
        evaluation.approx_roc_auc(spark, data_dir), exact_auc, tolerance=0.0015
    )
