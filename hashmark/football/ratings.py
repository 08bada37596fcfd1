"""Power ratings: team strengths adjusted for strength of schedule.

Within a season the strengths ``r`` solve, for every team,

    (games + 1) * r = the sum over its games of (margin + the opponent's r).

The extra 1 is a ridge term that shrinks teams with few games toward the mean and makes the system positive definite,
with all eigenvalues at least 1. Conjugate gradient therefore converges in a few dozen iterations, and the residual
bounds the error. Each iteration runs one join and one aggregation over all seasons and collects three values per season.
"""

from collections.abc import Sequence
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashmark.functions.basic import ratio_or_zero
from hashmark.scratch import materialize, materialized
from hashmark.session import shuffle_partitions

# Teams with more opponents than this are salted to spread their pairings across multiple tasks.
OPPONENTS_PER_TASK = 100_000

_TOLERANCE = 1e-8
_MAX_ITERATIONS = 5000
_TEAM_KEY = ("season", "team")
_OPPONENT_KEY = ("season", "opponent", "salt")
_STATE_COLUMNS = ("games", "n_salts", "strength", "residual", "direction")


def _with_matvec_product(state: DataFrame, pairings: DataFrame) -> DataFrame:
    """Add ``image``, the product of the system matrix and the search ``direction``."""
    salt = F.explode(F.sequence(F.lit(0), F.col("n_salts") - 1)).alias("salt")
    opponents = state.select(
        "season", F.col("team").alias("opponent"), salt, "direction"
    )
    opponent_term = -F.col("games") * F.col("direction")
    off_diagonal_terms = pairings.join(opponents, list(_OPPONENT_KEY)).select(
        *_TEAM_KEY, opponent_term.alias("image")
    )
    diagonal_terms = state.withColumn(
        "image", (F.col("games") + 1) * F.col("direction")
    )
    terms = diagonal_terms.unionByName(off_diagonal_terms, allowMissingColumns=True)
    return terms.groupBy(*_TEAM_KEY).agg(
        *(F.sum(name).alias(name) for name in (*_STATE_COLUMNS, "image"))
    )


def _compute_step_coefficients(
    state: DataFrame,
) -> list[tuple[int, float, float, float]]:
    """Return the step size (alpha), direction coefficient (beta) and maximum absolute residual per season."""
    diagonal = F.col("games") + 1
    residual = F.col("residual")
    matvec = F.col("image")
    rho = F.sum(residual**2 / diagonal)
    alpha = ratio_or_zero(rho, F.sum(F.col("direction") * matvec))
    # Expand the next rho (preconditioned squared residual norm) over the current state so one aggregation suffices.
    next_rho = (
        rho
        - 2 * alpha * F.sum(residual * matvec / diagonal)
        + alpha**2 * F.sum(matvec**2 / diagonal)
    )
    return (
        state.groupBy("season")
        .agg(alpha, ratio_or_zero(next_rho, rho), F.max(F.abs(residual)))
        .collect()
    )


def _update_solver_state(
    state: DataFrame, coefficients: Sequence[tuple[int, float, float, float]]
) -> DataFrame:
    def lookup_coefficient(index: int) -> Column:
        return F.expr(
            f"map({', '.join(f'{row[0]}, {row[index]!r}D' for row in coefficients)})[season]"
        )

    residual = F.col("residual") - lookup_coefficient(1) * F.col("image")
    return state.withColumns(
        {
            "strength": F.col("strength") + lookup_coefficient(1) * F.col("direction"),
            "residual": residual,
            "direction": residual / (F.col("games") + 1)
            + lookup_coefficient(2) * F.col("direction"),
        }
    )


def _solve_conjugate_gradient(teams: DataFrame, pairings: DataFrame) -> DataFrame:
    state = teams.withColumns(
        {"strength": F.lit(0.0), "direction": F.col("residual") / (F.col("games") + 1)}
    )
    with ExitStack() as cleanup_stack:
        for _ in range(_MAX_ITERATIONS):
            with cleanup_stack.pop_all():
                state = cleanup_stack.enter_context(
                    materialized(_with_matvec_product(state, pairings))
                )
            coefficients = _compute_step_coefficients(state)
            if all(max_residual <= _TOLERANCE for *_, max_residual in coefficients):
                return materialize(state.select(*_TEAM_KEY, "games", "strength"))
            state = _update_solver_state(state, coefficients)
    raise ArithmeticError("The power ratings did not converge.")


def solve_strengths(
    team_games: DataFrame, opponents_per_task: int = OPPONENTS_PER_TASK
) -> DataFrame:
    """Compute ``games`` and ``strength`` per season and team, given one row per game and side.

    Games are aggregated per team pair, and the pairings are partitioned once and cached for all iterations.
    """
    margin = F.sum("margin").cast("double")
    pair_totals = team_games.groupBy(*_TEAM_KEY, "opponent").agg(
        F.count("*").alias("games"), margin.alias("margin")
    )
    with materialized(pair_totals) as pairings:
        teams = pairings.groupBy(*_TEAM_KEY).agg(
            F.sum("games").alias("games"),
            margin.alias("residual"),
            F.ceil(F.count("*") / opponents_per_task).alias("n_salts"),
        )
        salt_counts = teams.select("season", F.col("team").alias("opponent"), "n_salts")
        salt = F.pmod(F.xxhash64("team"), "n_salts").alias("salt")
        salted = pairings.join(salt_counts, ["season", "opponent"]).select(
            *_TEAM_KEY, "opponent", "games", salt
        )
        partitioned = salted.repartition(
            shuffle_partitions(salted.sparkSession), *_OPPONENT_KEY
        ).persist()
        try:
            return _solve_conjugate_gradient(teams, partitioned)
        finally:
            partitioned.unpersist()
