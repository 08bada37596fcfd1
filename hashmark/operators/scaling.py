"""Feature standardization and imputation.

Statistics are fitted on one DataFrame and applied to another to avoid leakage from held-out rows. There are only a
few values per column, so they are applied as literals.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashmark.functions.basic import flag
from hashmark.operators.profile import describe_numeric

MISSING_CATEGORY = "missing"


class Scale(NamedTuple):
    """A column's mean (``None`` if all null) and population standard deviation (1 if constant)."""

    mean: float | None
    deviation: float

    def apply(self, value: Column) -> Column:
        """Standardize ``value`` to a z-score."""
        return (value - F.lit(self.mean).cast("double")) / self.deviation


def _is_non_constant(name: str) -> Column:
    return flag(F.min(name) < F.max(name))


def fit_scales(df: DataFrame, columns: Sequence[str]) -> dict[str, Scale]:
    """Compute each column's mean and standard deviation, ignoring nulls."""
    stats = df.agg(
        *(
            F.array(F.avg(name), F.stddev_pop(name) * _is_non_constant(name))
            for name in columns
        )
    ).first()
    return {
        name: Scale(mean, stddev or 1.0)
        for name, (mean, stddev) in zip(columns, stats, strict=True)
    }


def fit_weighted_scales(
    df: DataFrame, columns: Sequence[str], weight_col: str
) -> dict[str, Scale]:
    """Like ``fit_scales``, but use ``weight_col`` as a frequency weight."""

    def weighted_mean(value: Column) -> Column:
        return F.try_divide(
            F.sum(value * F.col(weight_col)),
            F.sum(F.when(value.isNotNull(), F.col(weight_col))),
        )

    means = df.agg(
        *(weighted_mean(F.col(name).cast("double")).alias(name) for name in columns)
    ).first()
    stddevs = df.agg(
        *(
            (
                F.sqrt(weighted_mean((F.col(name) - means[name]) ** 2))
                * _is_non_constant(name)
            ).alias(name)
            for name in columns
        )
    ).first()
    return {name: Scale(means[name], stddevs[name] or 1.0) for name in columns}


def fit_medians(
    df: DataFrame, columns: Sequence[str], weight_col: str | None = None
) -> dict[str, float]:
    """Compute each column's exact median, omitting all-null columns."""
    return dict(
        describe_numeric(df, columns, weight_col)
        .select("column_name", "p50")
        .dropna()
        .collect()
    )


def fill_missing(
    df: DataFrame, fill_values: Mapping[str, float | str], count: str | None = None
) -> DataFrame:
    """Impute nulls from ``fill_values``. ``count`` names an optional column counting the imputed values per row."""
    exprs = {
        name: F.coalesce(name, F.lit(value)) for name, value in fill_values.items()
    }
    if count:
        exprs[count] = sum((flag(F.isnull(name)) for name in fill_values), F.lit(0))
    return df.withColumns(exprs)
