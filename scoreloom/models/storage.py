"""Model persistence. Each model folder holds a ``model.json`` with the signature, example rows and model artifacts."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import SparkSession

from scoreloom.errors import MissingModelError
from scoreloom.models.base import Dataset, Model
from scoreloom.models.imported import OnnxModel, SparkModel
from scoreloom.models.linear import LinearModel
from scoreloom.models.tree_model import TreeModel
from scoreloom.operators.feature_set import Feature, Signature
from scoreloom.operators.ranking import get_first_rows
from scoreloom.sources import files
from scoreloom.sources.tables import write_snapshot

EXAMPLE_ROWS = 5

_FLAVORS = {
    model_cls.flavor: model_cls
    for model_cls in (LinearModel, TreeModel, SparkModel, OnnxModel)
}


def save_model(
    spark: SparkSession, model: Model, folder: str, examples: Dataset | None = None
) -> None:
    """Save a model, with the first rows of ``examples`` as its input example. The metadata file is written last."""
    if examples is not None:
        inputs_df = examples.rows.select(examples.key, "features")
        write_snapshot(
            get_first_rows(inputs_df, examples.key, EXAMPLE_ROWS),
            f"{folder}/input_example",
        )
    metadata = {
        "flavor": model.flavor,
        "signature": [asdict(feature) for feature in model.signature.features],
        "details": model.write(spark, folder),
    }
    files.write_json_document(spark, f"{folder}/model.json", metadata)


def is_saved(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains a fully written model."""
    return files.exists(spark, f"{folder}/model.json")


def load_model(spark: SparkSession, folder: str) -> Model:
    """Load a model saved by :func:`save_model`."""
    if not is_saved(spark, folder):
        raise MissingModelError(f"no model is saved in {folder}")
    metadata = files.read_json_document(spark, f"{folder}/model.json")
    signature = Signature(
        tuple(Feature(**feature) for feature in metadata["signature"])
    )
    return _FLAVORS[metadata["flavor"]].read(
        spark, folder, signature, metadata["details"]
    )
