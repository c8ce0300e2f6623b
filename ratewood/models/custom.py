"""Wraps user-supplied MLlib stages in a model that is saved, loaded and scored like a forest."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewood.models.encoder import Encoder
from ratewood.models.rate_model import RateModel
from ratewood.operators.prepare import prepare_training_rows, with_rate
from ratewood.schema import MOTOR_SPEC, RateSpec
from ratewood.workspace import repartition_if_needed, staging

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CustomModel(RateModel):
    """A fitted pipeline that computes ``prediction`` from the encoder's feature columns."""

    spark: SparkSession
    encoder: Encoder
    stages: PipelineModel

    @classmethod
    def of(
        cls, stages: PipelineModel, training_df: DataFrame, spec: RateSpec
    ) -> "CustomModel":
        """Wrap fitted stages, recording their input columns and the levels seen in training."""
        vocab = (
            Encoder.fit(training_df, spec.categorical)
            if spec.categorical
            else Encoder({}, {})
        )
        encoder = Encoder(
            vocab.level_counts, vocab.levels, dict.fromkeys(spec.numeric, ())
        )
        return cls(training_df.sparkSession, encoder, stages)

    def predict_encoded(
        self, encoded_df: DataFrame, name: str = "prediction"
    ) -> DataFrame:
        # Nest the original row in a struct to avoid name collisions with columns the stages add.
        input_df = encoded_df.select(
            F.struct("*").alias("_row"), *self.encoder.features
        )
        return self.stages.transform(input_df).select(
            "_row.*", F.col("prediction").alias(name)
        )

    @property
    def identity(self) -> str:
        return self.stages.uid


def configure_weight_col(regressor: Estimator, spec: RateSpec) -> Estimator:
    """Return the regressor with ``weightCol`` set, if the spec is weighted and it is supported."""
    if spec.weighted and regressor.hasParam("weightCol"):
        return regressor.copy({regressor.getParam("weightCol"): "weight"})
    if spec.weighted:
        log.warning(
            "%s takes no weights and is fitted without them", type(regressor).__name__
        )
    return regressor


def fit_custom_model(
    df: DataFrame,
    feature_stages: Sequence[Estimator | Transformer],
    regressor: Estimator,
    spec: RateSpec = MOTOR_SPEC,
) -> CustomModel:
    """Fit the stages that add ``features``, then a regressor of ``label``, on the usable rows."""
    labelled_df = with_rate(prepare_training_rows(df, spec), spec, "label")
    training_df = labelled_df.selectExpr(
        *spec.features, "label", f"{spec.exposure} AS weight"
    )
    if training_df.isEmpty():
        raise ValueError("there are no usable rows to fit a model on")
    feature_model = Pipeline(stages=list(feature_stages)).fit(training_df)
    # Materialise the features so that they are not recomputed on each of the regressor's passes.
    with staging(df.sparkSession) as materialise:
        regression_model = configure_weight_col(regressor, spec).fit(
            materialise(feature_model.transform(repartition_if_needed(training_df)))
        )
    return CustomModel.of(
        PipelineModel([feature_model, regression_model]), training_df, spec
    )
