"""Column expressions for the game clock."""

from pyspark.sql import Column
from pyspark.sql import functions as F

QUARTER_SECONDS = 900
HALF_SECONDS = 1800
GAME_SECONDS = 3600

# The weight of the pre-game spread decays from 1 to exp(-4) over regulation time.
DECAY_RATE = 4

_CLOCK_PATTERN = r"\A *([0-9]{1,2}):([0-9]{1,2}) *\z"


def clock_seconds(clock_time: Column) -> Column:
    """Parse an ``mm:ss`` string into seconds, returning null for any other format."""
    minutes, seconds = (
        F.regexp_extract(clock_time, _CLOCK_PATTERN, group).try_cast("int")
        for group in (1, 2)
    )
    return minutes * 60 + seconds


def game_seconds_remaining(qtr: Column, clock_time: Column) -> Column:
    """Return the seconds remaining in regulation: negative in overtime, and null on integer overflow."""
    quarters_remaining = 4 - qtr.cast("bigint")
    return (quarters_remaining * QUARTER_SECONDS + clock_seconds(clock_time)).try_cast(
        "int"
    )


def half_seconds_remaining(qtr: Column, game_seconds: Column) -> Column:
    """Return the seconds remaining in the half."""
    return F.when(qtr < 3, game_seconds - HALF_SECONDS).otherwise(game_seconds)


def elapsed_share(game_seconds: Column) -> Column:
    """Return the fraction of regulation time elapsed, without clamping to [0, 1]."""
    return (float(GAME_SECONDS) - game_seconds) / GAME_SECONDS


def time_decay(game_seconds: Column) -> Column:
    """Return the exponential decay weight of pre-game expectations with ``game_seconds`` remaining."""
    return F.exp(-DECAY_RATE * elapsed_share(game_seconds))
