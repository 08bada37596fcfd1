"""MLlib logistic regression on standardized numeric features and one-hot encoded categorical features."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hashmark.models.descriptions import read_description, write_description
from hashmark.operators.encoding import Vocabulary
from hashmark.operators.scaling import (
    MISSING_CATEGORY,
    Scale,
    fill_missing,
    fit_medians,
    fit_weighted_scales,
)
from hashmark.scratch import materialize


@dataclass(frozen=True)
class LogisticSettings:
    """Label, features and hyperparameters. Training minimizes ``c`` times total log loss plus half the squared weights."""

    label: str
    numbers: tuple[str, ...]
    categories: tuple[str, ...]
    fill_medians: bool = False
    c: float = 1.0
    max_iterations: int = 100
    tolerance: float = 1e-6


def _category_columns(categories: Sequence[str]) -> dict[str, Column]:
    return {
        f"_{name}": F.coalesce(F.col(name).cast("string"), F.lit(MISSING_CATEGORY))
        for name in categories
    }


def _with_model_inputs(
    df: DataFrame,
    scales: Mapping[str, Scale],
    categories: Sequence[str],
    vocabulary: Vocabulary | None,
) -> DataFrame:
    scaled_columns = {
        f"_scaled_{name}": F.zeroifnull(scale.apply(F.col(name)))
        for name, scale in scales.items()
    }
    if vocabulary is None:
        return df.withColumns(scaled_columns)
    # Unseen categories map to one extra code, which the one-hot encoder drops.
    code_columns = {
        f"{name}_code": F.coalesce(f"{name}_code", F.lit(size))
        for name, size in vocabulary.sizes.items()
    }
    return vocabulary.encode(df.withColumns(_category_columns(categories))).withColumns(
        scaled_columns | code_columns
    )


@dataclass(frozen=True)
class LogisticModel:
    """A fitted model and its preprocessing state. ``stages`` is ``None`` if the training data was empty.

    Category values stay in the ``vocabulary`` table. Only their coefficients are held in memory.
    """

    settings: LogisticSettings
    medians: dict[str, float]
    scales: dict[str, Scale]
    vocabulary: Vocabulary | None
    stages: PipelineModel | None
    saw_both_labels: bool

    def score(self, df: DataFrame, output_column: str = "probability") -> DataFrame:
        """Add the predicted probability that the label is 1. Unseen categories are encoded as all zeros."""
        if self.stages is None:
            return df.withColumn(output_column, F.lit(0.5))
        packed_df = df.withColumn("_row", F.struct(*df.columns))
        imputed_df = fill_missing(packed_df, self.medians)
        features_df = _with_model_inputs(
            imputed_df, self.scales, self.settings.categories, self.vocabulary
        )
        return self.stages.transform(features_df).select(
            "_row.*", vector_to_array("_pair")[1].alias(output_column)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory."""
        metadata = vars(self) | {"settings": vars(self.settings)}
        for name, artifact in {
            "vocabulary": self.vocabulary,
            "stages": self.stages,
        }.items():
            metadata[name] = artifact is not None
            if artifact is not None:
                artifact.save(f"{path}/{name}")
        write_description(spark, path, metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LogisticModel":
        """Load a saved model."""
        metadata = read_description(spark, path)
        feature_columns = {
            kind: tuple(metadata["settings"][kind])
            for kind in ("numbers", "categories")
        }
        return cls(
            settings=LogisticSettings(**metadata["settings"] | feature_columns),
            medians=metadata["medians"],
            scales={name: Scale(*scale) for name, scale in metadata["scales"].items()},
            vocabulary=(
                Vocabulary.load(spark, f"{path}/vocabulary")
                if metadata["vocabulary"]
                else None
            ),
            stages=PipelineModel.load(f"{path}/stages") if metadata["stages"] else None,
            saw_both_labels=metadata["saw_both_labels"],
        )


def _build_pipeline(settings: LogisticSettings, n_rows: int) -> Pipeline:
    code_columns, encoded_columns = (
        [f"_{name}_{suffix}" for name in settings.categories]
        for suffix in ("code", "encoded")
    )
    encoder = OneHotEncoder(
        inputCols=code_columns,
        outputCols=encoded_columns,
        handleInvalid="keep",
        dropLast=True,
    )
    scaled_columns = [f"_scaled_{name}" for name in settings.numbers]
    regression = LogisticRegression(
        labelCol=settings.label,
        weightCol="count",
        featuresCol="_features",
        probabilityCol="_pair",
        rawPredictionCol="",
        predictionCol="_predicted",
        family="binomial",
        regParam=1 / (settings.c * n_rows),
        standardization=False,
        maxIter=settings.max_iterations,
        tol=settings.tolerance,
    )
    encoder_stages = [encoder] if settings.categories else []
    return Pipeline(
        stages=[
            *encoder_stages,
            VectorAssembler(
                inputCols=scaled_columns + encoded_columns, outputCol="_features"
            ),
            regression,
        ]
    )


def fit_logistic(df: DataFrame, settings: LogisticSettings) -> LogisticModel:
    """Fit the imputation medians, feature scales, category vocabulary and coefficients on ``df``.

    The input is scanned once to aggregate duplicate examples. Later passes use the counts as sample weights, which
    gives the same model from a much smaller table.
    """
    weighted_df = materialize(
        df.groupBy(settings.label, *settings.numbers, *settings.categories).count()
    )
    n_rows, has_both_labels = weighted_df.agg(
        F.sum("count"), F.min(settings.label) < F.max(settings.label)
    ).first()
    if not n_rows:
        return LogisticModel(settings, {}, {}, None, None, False)
    medians = (
        fit_medians(weighted_df, settings.numbers, "count")
        if settings.fill_medians
        else {}
    )
    imputed_df = fill_missing(weighted_df, medians)
    scales = fit_weighted_scales(imputed_df, settings.numbers, "count")
    category_columns = _category_columns(settings.categories)
    vocabulary = (
        Vocabulary.fit(weighted_df.withColumns(category_columns), [*category_columns])
        if category_columns
        else None
    )
    pipeline_model = _build_pipeline(settings, n_rows).fit(
        _with_model_inputs(imputed_df, scales, settings.categories, vocabulary)
    )
    # Clear the training summary: it references the session, which is not serializable after running an ``Observation``.
    pipeline_model.stages[-1]._java_obj.setSummary(
        df.sparkSession._jvm.scala.Option.empty()
    )
    return LogisticModel(
        settings, medians, scales, vocabulary, pipeline_model, has_both_labels
    )
