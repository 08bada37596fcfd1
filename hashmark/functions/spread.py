"""Column expressions for point spread features and labels.

``result`` is the final home score minus the away score, and ``spread_line`` is the expected ``result``. A team
covers when it beats the line. A result equal to the line is a push.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hashmark.functions.basic import flag
from hashmark.functions.clock import time_decay
from hashmark.functions.situation import has_offense, side_sign

DEFTEAM_COVERS, POSTEAM_COVERS, PUSH = 0, 1, 2
COVER_CLASS_NAMES = {
    DEFTEAM_COVERS: "defteam_covers",
    POSTEAM_COVERS: "posteam_covers",
    PUSH: "push",
}


def posteam_spread(posteam_type: Column, spread_line: Column) -> Column:
    """Return the offense's expected winning margin. An unknown offense is treated as the away team."""
    return F.when(posteam_type == "home", spread_line).otherwise(-spread_line)


def spread_time(offense_spread: Column, game_seconds: Column) -> Column:
    """Apply time decay to the offense's expected margin."""
    return offense_spread * time_decay(game_seconds)


def spread_line_differential(
    posteam_type: Column, spread_line: Column, score_differential: Column
) -> Column:
    """Return the offense's current margin against the spread."""
    return score_differential - side_sign(posteam_type) * spread_line


def is_half_point_spread(spread_line: Column) -> Column:
    """Return 0 for a whole-number line, where a push is possible, otherwise 1."""
    return 1 - flag(spread_line == F.rint(spread_line))


def cover_margin(posteam_type: Column, spread_line: Column, result: Column) -> Column:
    """Return the offense's final margin against the spread."""
    return side_sign(posteam_type) * (result - spread_line)


def margin_class(margin: Column) -> Column:
    """Map the offense's margin to a cover class. A null margin is treated as a push."""
    return (
        F.when(margin > 0, POSTEAM_COVERS)
        .when(margin < 0, DEFTEAM_COVERS)
        .otherwise(PUSH)
    )


def cover_label(posteam_type: Column, spread_line: Column, result: Column) -> Column:
    """Return 1 if the offense covered, otherwise 0 (including pushes and unfinished games). Null without an offense."""
    return F.when(
        has_offense(posteam_type),
        flag(cover_margin(posteam_type, spread_line, result) > 0),
    )


def cover_label_3way(
    posteam_type: Column, spread_line: Column, result: Column
) -> Column:
    """Return the offense's cover class, or null if the play has no offense."""
    return F.when(
        has_offense(posteam_type),
        margin_class(cover_margin(posteam_type, spread_line, result)),
    )


def cover_class_name(cover_class: Column) -> Column:
    """Map a cover class to its name."""
    return F.get(F.lit(list(COVER_CLASS_NAMES.values())), cover_class)


def beat_spread_flags(
    spread_line: Column, result: Column, corrected: bool = False
) -> dict[str, Column]:
    """Return the ``away_beat_spread`` and ``home_beat_spread`` flags. Both are 0 for a push or an unknown outcome.

    The default preserves the legacy swapped names, where ``away_beat_spread`` marks a home cover. Set ``corrected``
    to name each flag after the team that actually covered.
    """
    home_covers = flag(result > spread_line)
    away_covers = flag(result < spread_line)
    if corrected:
        return {"away_beat_spread": away_covers, "home_beat_spread": home_covers}
    return {"away_beat_spread": home_covers, "home_beat_spread": away_covers}


def legacy_targets(
    spread_line: Column, result: Column, total: Column
) -> dict[str, Column]:
    """Return the ``beat_spread`` and ``over_under`` targets of early experiments. Neither equals the cover label."""
    return {"beat_spread": result + spread_line > 0, "over_under": result + total}
