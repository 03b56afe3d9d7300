"""Import externally trained models. Given a signature, they support scoring, saving and registration like any other."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Any, ClassVar

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.util import DefaultParamsReader
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom.errors import MissingModelError, ModelTooLargeError
from scoreloom.models.base import Model
from scoreloom.models.onnx_scoring import onnx_prediction
from scoreloom.operators.feature_set import FeatureSet, Signature
from scoreloom.sources import files

logger = logging.getLogger(__name__)

MAX_ONNX_BYTES = 512 << 20


@dataclass(frozen=True)
class SparkModel(Model):
    """A wrapper for any Spark ML model or fitted pipeline.

    The signature's inputs are passed as named columns, or as a single vector if ``vector_column`` is set. If
    ``prediction_column`` holds a classifier's probabilities, the score is the probability of class 1.
    """

    flavor: ClassVar[str] = "spark_ml"
    transformer: Transformer
    vector_column: str | None = None
    prediction_column: str = "prediction"

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        path: str,
        features: FeatureSet,
        input_names: Sequence[str] | None = None,
    ) -> SparkModel:
        """Load the Spark ML model or pipeline saved at ``path``.

        Its inputs are the columns that its stages read and no earlier stage produces. If the only input is the
        predictor's feature vector, ``input_names`` must list the vector's elements in order.
        """
        transformer = DefaultParamsReader.loadParamsInstance(path, spark)
        stages = list(_flatten_stages(transformer))
        predictor = next(
            (stage for stage in reversed(stages) if stage.hasParam("predictionCol")),
            None,
        )
        if predictor is None:
            raise MissingModelError(f"no stage of {path} makes a prediction")
        (output_col, *_), required_cols = _get_param_columns(
            predictor, "probabilityCol", "predictionCol"
        ), _required_columns(stages)
        if required_cols != [predictor.getFeaturesCol()]:
            return cls(
                _build_signature(features, required_cols, path),
                transformer,
                None,
                output_col,
            )
        return cls(
            _build_signature(features, input_names, path),
            transformer,
            predictor.getFeaturesCol(),
            output_col,
        )

    def predict(
        self, prepared_df: DataFrame, output_col: str = "predicted"
    ) -> DataFrame:
        dtypes = dict(prepared_df.dtypes)
        if self.vector_column:
            input_cols = [array_to_vector(F.col("features")).alias(self.vector_column)]
        else:
            input_cols = [
                (
                    feature.text(dtypes)
                    if feature.is_text
                    else F.get("features", index)
                ).alias(feature.name)
                for index, feature in enumerate(self.signature.features)
            ]
        # Pack the caller's columns into a struct to avoid name collisions with the model's input and output columns.
        scored_df = self.transformer.transform(
            prepared_df.drop(output_col).select(
                F.struct("*").alias("_row"), *input_cols
            )
        )
        predicted = F.col(self.prediction_column)
        if isinstance(scored_df.schema[self.prediction_column].dataType, VectorUDT):
            predicted = F.get(vector_to_array(predicted), 1)
        return scored_df.select("_row.*", predicted.cast("double").alias(output_col))

    def write(self, spark: SparkSession, folder: str) -> dict[str, Any]:
        self.transformer.write().overwrite().save(f"{folder}/spark_ml")
        return {
            "vector_column": self.vector_column,
            "prediction_column": self.prediction_column,
        }

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        folder: str,
        signature: Signature,
        metadata: dict[str, Any],
    ) -> SparkModel:
        return cls(
            signature,
            DefaultParamsReader.loadParamsInstance(f"{folder}/spark_ml", spark),
            **metadata,
        )


@dataclass(frozen=True)
class OnnxModel(Model):
    """A regressor in the ONNX format, which most training libraries can export. Executors need ``onnxruntime``."""

    flavor: ClassVar[str] = "onnx"
    graph: bytes

    @classmethod
    def open(cls, spark: SparkSession, path: str, signature: Signature) -> OnnxModel:
        """Load an ONNX file, which must be small enough to broadcast to every executor."""
        if files.get_file_size(spark, path) > MAX_ONNX_BYTES:
            raise ModelTooLargeError(f"{path} is larger than {MAX_ONNX_BYTES} bytes")
        return cls(signature, files.read_bytes(spark, path))

    def predict(
        self, prepared_df: DataFrame, output_col: str = "predicted"
    ) -> DataFrame:
        broadcast_graph = prepared_df.sparkSession.sparkContext.broadcast(self.graph)
        return prepared_df.withColumn(
            output_col, onnx_prediction(broadcast_graph, F.col("features"))
        )

    def write(self, spark: SparkSession, folder: str) -> dict[str, Any]:
        files.write_bytes(spark, f"{folder}/graph.onnx", self.graph)
        return {}

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        folder: str,
        signature: Signature,
        metadata: dict[str, Any],
    ) -> OnnxModel:
        return cls.open(spark, f"{folder}/graph.onnx", signature)


def import_model(
    spark: SparkSession,
    path: str,
    features: FeatureSet,
    input_names: Sequence[str] | None = None,
) -> Model:
    """Load an ``.onnx`` file or a saved Spark ML model, resolving its input names against ``features``.

    A pipeline declares its own inputs. For a model that takes a single vector, ``input_names`` lists them in order.
    """
    if path.endswith(".onnx"):
        return OnnxModel.open(
            spark, path, _build_signature(features, input_names, path)
        )
    return SparkModel.open(spark, path, features, input_names)


def _build_signature(
    features: FeatureSet, input_names: Sequence[str] | None, path: str
) -> Signature:
    if not input_names:
        raise MissingModelError(
            f"{path} takes one vector and doesn't name its entries, so its inputs must be given"
        )
    signature = features.signature(input_names)
    if unknown_inputs := [
        feature.name for feature in signature.features if feature.column is None
    ]:
        logger.warning(
            "%s asks for %s, which no record has; it gets 0",
            path,
            ", ".join(unknown_inputs),
        )
    return signature


def _flatten_stages(transformer: Transformer) -> Iterator[Transformer]:
    if isinstance(transformer, PipelineModel):
        for stage in transformer.stages:
            yield from _flatten_stages(stage)
    else:
        yield transformer


def _required_columns(stages: Sequence[Transformer]) -> list[str]:
    required_cols, produced_cols = [], set()
    for stage in stages:
        required_cols += [
            name
            for name in _get_param_columns(
                stage, "inputCol", "inputCols", "featuresCol"
            )
            if name not in produced_cols
        ]
        produced_cols.update(
            _get_param_columns(
                stage,
                "outputCol",
                "outputCols",
                "predictionCol",
                "probabilityCol",
                "rawPredictionCol",
            )
        )
    return list(dict.fromkeys(required_cols))


def _get_param_columns(stage: Transformer, *params: str) -> list[str]:
    values = [
        stage.getOrDefault(param)
        for param in params
        if stage.hasParam(param) and stage.isDefined(param)
    ]
    return [
        name
        for value in values
        for name in ([value] if isinstance(value, str) else value)
        if name
    ]
