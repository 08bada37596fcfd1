"""Check that every job with an exact result matches its reference SQL on both clean and dirty data."""

import pytest

from hashmark.plans import (
    evaluation,
    evaluation_sql,
    exports,
    exports_sql,
    fantasy,
    fantasy_sql,
    features,
    features_sql,
    lake,
    lake_sql,
    players,
    players_sql,
    preparation,
    preparation_sql,
    profiles,
    profiles_sql,
    streams,
    streams_sql,
    teams,
    teams_sql,
)
from tests.comparing import assert_same_rows, run_sql

CASES = {
    lake.load_player_seasonal: lake_sql.LOAD_PLAYER_SEASONAL,
    lake.load_rosters: lake_sql.LOAD_ROSTERS,
    lake.load_sc_lines: lake_sql.LOAD_SC_LINES,
    lake.load_win_totals: lake_sql.LOAD_WIN_TOTALS,
    lake.build_silver_plays: lake_sql.BUILD_SILVER_PLAYS,
    lake.audit_table_grains: lake_sql.AUDIT_TABLE_GRAINS,
    exports.export_plays_csv: exports_sql.EXPORTED_PLAYS,
    exports.export_plays_zip: exports_sql.EXPORTED_PLAYS,
    exports.export_position_weekly: exports_sql.EXPORTED_QB_WEEKS,
    exports.preview_plays: exports_sql.PREVIEW_PLAYS,
    exports.sort_plays_by_clock: exports_sql.SORT_PLAYS_BY_CLOCK,
    features.cover_model_frame: features_sql.COVER_MODEL_FRAME,
    features.cover_model_frame_3way: features_sql.COVER_MODEL_FRAME_3WAY,
    features.game_state_features: features_sql.GAME_STATE_FEATURES,
    features.spread_outcome_flags: features_sql.SPREAD_OUTCOME_FLAGS,
    features.cover_label_counts: features_sql.COVER_LABEL_COUNTS,
    features.cover_rate_by_state: features_sql.COVER_RATE_BY_STATE,
    features.join_context_by_clock: features_sql.JOIN_CONTEXT_BY_CLOCK,
    features.season_of_game_date: features_sql.SEASON_OF_GAME_DATE,
    preparation.scale_play_features: preparation_sql.SCALE_PLAY_FEATURES,
    preparation.impute_play_features: preparation_sql.IMPUTE_PLAY_FEATURES,
    preparation.one_hot_play_features: preparation_sql.ONE_HOT_PLAY_FEATURES,
    preparation.dummies_drop_first: preparation_sql.DUMMIES_DROP_FIRST,
    preparation.encode_labels: preparation_sql.ENCODE_LABELS,
    evaluation.eval_calibration_bins: evaluation_sql.EVAL_CALIBRATION_BINS,
    evaluation.eval_confusion_counts: evaluation_sql.EVAL_CONFUSION_COUNTS,
    evaluation.eval_log_loss: evaluation_sql.EVAL_LOG_LOSS,
    evaluation.eval_roc_auc: evaluation_sql.EVAL_ROC_AUC,
    evaluation.eval_pr_auc: evaluation_sql.EVAL_PR_AUC,
    evaluation.eval_confusion_matrix: evaluation_sql.EVAL_CONFUSION_MATRIX,
    evaluation.eval_classification_report: evaluation_sql.EVAL_CLASSIFICATION_REPORT,
    evaluation.eval_by_spread_size: evaluation_sql.EVAL_BY_SPREAD_SIZE,
    evaluation.game_probability_swings: evaluation_sql.GAME_PROBABILITY_SWINGS,
    profiles.profile_weekly_stats: profiles_sql.PROFILE_WEEKLY_STATS,
    profiles.profile_plays: profiles_sql.PROFILE_PLAYS,
    profiles.wind_coverage: profiles_sql.WIND_COVERAGE,
    profiles.profile_play_indicators: profiles_sql.PROFILE_PLAY_INDICATORS,
    teams.team_spread_records: teams_sql.TEAM_SPREAD_RECORDS,
    teams.plays_with_team_context: teams_sql.PLAYS_WITH_TEAM_CONTEXT,
    teams.reconcile_spread_lines: teams_sql.RECONCILE_SPREAD_LINES,
    teams.weather_features: teams_sql.WEATHER_FEATURES,
    teams.profile_team_offense: teams_sql.PROFILE_TEAM_OFFENSE,
    teams.settle_win_totals: teams_sql.SETTLE_WIN_TOTALS,
    players.player_stat_variance: players_sql.PLAYER_STAT_VARIANCE,
    players.qualified_player_variance: players_sql.QUALIFIED_PLAYER_VARIANCE,
    players.season_team_shares: players_sql.SEASON_TEAM_SHARES,
    players.weeks_with_qualified_counts: players_sql.WEEKS_WITH_QUALIFIED_COUNTS,
    fantasy.best_team_per_draft: fantasy_sql.BEST_TEAM_PER_DRAFT,
    fantasy.winner_appearances: fantasy_sql.WINNER_APPEARANCES,
    fantasy.fantasy_rankings: fantasy_sql.FANTASY_RANKINGS,
    fantasy.fantasy_rankings_qb_bonus: fantasy_sql.FANTASY_RANKINGS_QB_BONUS,
    fantasy.average_draft_positions: fantasy_sql.AVERAGE_DRAFT_POSITIONS,
    streams.stream_plays_to_bronze: streams_sql.SEASON_TOTALS,
    streams.stream_cover_features: features_sql.COVER_MODEL_FRAME,
    streams.stream_live_games: streams_sql.LIVE_GAMES,
    streams.stream_player_variance: streams_sql.FANTASY_VARIANCE,
    streams.stream_draft_wins: fantasy_sql.DRAFT_WINS,
}


@pytest.mark.parametrize("job", CASES, ids=lambda job: job.__name__)
def test_job_matches_sql(spark, data_dir, job):
    assert_same_rows(job(spark, data_dir), run_sql(CASES[job], data_dir))
