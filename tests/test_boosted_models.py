import json
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import Observation
from hashmark.models.stored_predictions import attach_predictions
from hashmark.operators.columns import create_local_dataframe
from tests.samples import table


def test_attach_predictions_reports_row_counts(spark, caplog):
    plays_df = table(spark, "pbp", [{"play_id": 1}, {"play_id": 1}, {"play_id": 2}])
    predictions_df = create_local_dataframe(
        spark, [("g1", 1, 0.25)], "game_id string, play_id bigint, probability double"
    )
    observation = Observation()
    with caplog.at_level("INFO", "hashmark"):
        assert [
            row.probability
            for row in attach_predictions(
                plays_df, predictions_df, observation
            ).collect()
        ] == [0.25, 0.25]
    assert "3 plays to 1 predictions" in caplog.text
    assert observation.get == {"n_plays": 3, "n_predictions": 1, "n_joined": 2}
