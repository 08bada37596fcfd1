"""Tune boosting hyperparameters with cross-validation grouped by game."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashmark.functions.basic import deterministic_uniform
from hashmark.models.boosting import (
    BoostedClassifier,
    BoostingSettings,
    fit_boosted,
    fit_variants,
)
from hashmark.operators.metrics import roc_auc
from hashmark.operators.splits import SEED, assign_fold
from hashmark.session import run_concurrently

# Fraction of each fit's games (at least one game) used for early stopping. The held-out fold stays unseen.
_EARLY_STOPPING_FRACTION = 0.25

# Fold assignment and the early-stopping split need their own seeds, because the base seed selected the training games.
_FOLD_SEED, _WATCH_SEED = SEED + 1, SEED + 2


def cross_validate(
    df: DataFrame,
    label_col: str,
    features: Sequence[str],
    param_grid: Sequence[BoostingSettings],
    n_folds: int,
) -> dict[BoostingSettings, float | None]:
    """Return the mean held-out ROC-AUC of each grid entry for a binary label. Each game belongs to one fold.

    Fits run concurrently, and fits within a fold share prepared data and common trees. Settings that differ only in
    ``max_trees`` reuse a model that stopped within both limits, since refitting would produce the same model. Folds
    with a single class have no AUC and are excluded from the mean.
    """
    fold = assign_fold(["game_id"], n_folds, _FOLD_SEED)
    random_value = deterministic_uniform(_WATCH_SEED, "game_id")
    settings_groups: dict[BoostingSettings, list[BoostingSettings]] = {}
    for settings in sorted(
        param_grid, key=lambda candidate: (candidate.leaf_penalty, -candidate.max_trees)
    ):
        settings_groups.setdefault(replace(settings, max_trees=0), []).append(settings)

    def evaluate_fold(held_out_fold: int) -> list[dict[BoostingSettings, float | None]]:
        train_df = df.filter(fold != held_out_fold)
        is_validation = random_value <= max(
            _EARLY_STOPPING_FRACTION, train_df.agg(F.min(random_value)).first()[0] or 0
        )

        def compute_auc(model: BoostedClassifier) -> float | None:
            scored_df = model.score(df.filter(fold == held_out_fold))
            eval_df = scored_df.select(
                F.col(label_col).alias("label"),
                model.probability_of(1).alias("probability"),
            )
            return roc_auc(eval_df, []).first()["roc_auc"]

        def evaluate_group(
            group: list[BoostingSettings], model: BoostedClassifier
        ) -> dict[BoostingSettings, float | None]:
            aucs, auc = {}, compute_auc(model)
            for settings in group:
                if model.n_trees > settings.max_trees:
                    model = fit_boosted(
                        train_df, label_col, (0, 1), features, settings, is_validation
                    )
                    auc = compute_auc(model)
                aucs[settings] = auc
            return aucs

        largest_models = fit_variants(
            train_df,
            label_col,
            (0, 1),
            features,
            [group[0] for group in settings_groups.values()],
            is_validation,
        )
        return run_concurrently(
            df.sparkSession,
            (
                partial(evaluate_group, *trial)
                for trial in zip(settings_groups.values(), largest_models)
            ),
        )

    results_by_fold = run_concurrently(
        df.sparkSession,
        (partial(evaluate_fold, held_out_fold) for held_out_fold in range(n_folds)),
    )
    results = [result for fold_results in results_by_fold for result in fold_results]
    mean_aucs = {}
    for settings in param_grid:
        aucs = [
            result[settings] for result in results if result.get(settings) is not None
        ]
        mean_aucs[settings] = sum(aucs) / len(aucs) if aucs else None
    return mean_aucs


def best_settings(mean_aucs: dict[BoostingSettings, float | None]) -> BoostingSettings:
    """Return the settings with the highest mean AUC, breaking ties by fewer trees, then by lower penalty."""
    return min(
        mean_aucs,
        key=lambda settings: (
            -(mean_aucs[settings] or 0),
            settings.max_trees,
            settings.leaf_penalty,
        ),
    )
