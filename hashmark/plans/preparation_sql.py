"""SQL equivalents of the feature preparation jobs."""

from hashmark.plans.tables_sql import PLAYS

_NUMERIC_COLUMNS = ("spread_line", "wind", "temp", "vegas_wp")
_CATEGORICAL_COLUMNS = ("posteam", "roof", "surface")
_DUMMY_COLUMNS = ("down_str", "location", "surface", "roof")


def _training_statistic(agg_expr: str) -> str:
    return f"(SELECT {agg_expr} FROM {PLAYS} WHERE season < 2021)"


def _scaled(name: str) -> str:
    stddev = _training_statistic(
        f"if(min({name}) = max({name}), 1, stddev_pop({name}))"
    )
    return (
        f"({name} - {_training_statistic(f'avg({name})')}) / {stddev} AS {name}_scaled"
    )


def _median(name: str) -> str:
    return _training_statistic(f"quantile_cont({name}::DOUBLE, 0.5)")


def _one_hot(name: str) -> str:
    categories = _training_statistic(
        f"list_sort(list(DISTINCT coalesce({name}, 'missing')))"
    )
    return f"""
        list_position({categories}, coalesce({name}, 'missing')) - 1 AS {name}_slot,
        coalesce(len({categories}), 0)::INT AS {name}_width"""


def _code(name: str) -> str:
    return f"CASE WHEN {name} IS NOT NULL THEN dense_rank() OVER (ORDER BY {name} NULLS LAST) - 1 END::INT"


SCALE_PLAY_FEATURES = f"""
SELECT game_id, play_id, season, {_scaled("score_differential")}, {_scaled("game_seconds_remaining")} FROM pbp
"""

IMPUTE_PLAY_FEATURES = f"""
SELECT game_id, play_id,
    {", ".join(f"coalesce({name}::DOUBLE, {_median(name)}) AS {name}" for name in _NUMERIC_COLUMNS)},
    {", ".join(f"coalesce({name}, 'missing') AS {name}" for name in _CATEGORICAL_COLUMNS)},
    {" + ".join(f"if(p.{name} IS NULL AND {_median(name)} IS NOT NULL, 1, 0)" for name in _NUMERIC_COLUMNS)}
        + {" + ".join(f"if(p.{name} IS NULL, 1, 0)" for name in _CATEGORICAL_COLUMNS)} AS n_filled
FROM {PLAYS} p
"""

ONE_HOT_PLAY_FEATURES = f"SELECT game_id, play_id, {', '.join(map(_one_hot, _CATEGORICAL_COLUMNS))} FROM pbp"

DUMMIES_DROP_FIRST = f"""
WITH used AS (SELECT *, 'down_' || down AS down_str FROM pbp WHERE season_type = 'REG')
SELECT game_id, play_id,
    {" || ".join(f"if({name} > min({name}) OVER (), ['{name}_' || {name}], [])" for name in _DUMMY_COLUMNS)} AS indicators,
    (SELECT {" + ".join(f"greatest(count(DISTINCT {name}) - 1, 0)" for name in _DUMMY_COLUMNS)} FROM used)::INT
        AS n_indicators
FROM used
"""

ENCODE_LABELS = f"""
SELECT game_id, play_id, play_type, {_code("play_type")} AS play_type_code, result, {_code("result")} AS result_code
FROM pbp
"""
