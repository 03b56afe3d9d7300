"""Base classes for models and trainers, and the dataset they train on."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Hashable
from dataclasses import asdict, dataclass, field, replace
from threading import Lock
from typing import Any, ClassVar, Self, TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom.operators.feature_set import FeatureSet, Signature
from scoreloom.operators.sampling import TRAIN, exact_split
from scoreloom.operators.scaling import fit_scalers, scaler_to_signature
from scoreloom.session import run_concurrently

T = TypeVar("T")


@dataclass(frozen=True)
class Dataset:
    """Training data with a unique ``key``, a ``features`` array, the label ``actual`` and an optional ``split``."""

    rows: DataFrame
    key: str
    signature: Signature
    _derived: dict[Hashable, Any] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )
    _deriving: Lock = field(default_factory=Lock, init=False, repr=False, compare=False)

    @classmethod
    def of(cls, df: DataFrame, key: str, label: str, signature: Signature) -> Dataset:
        """Build a dataset from labelled rows, preparing their features with the given signature."""
        split_cols = ["split"] if "split" in df.columns else []
        prepared_df = signature.prepare(df).select(
            key, *split_cols, "features", F.col(label).cast("double").alias("actual")
        )
        return cls(prepared_df, key, signature)

    @classmethod
    def whole(cls, df: DataFrame, features: FeatureSet) -> Dataset:
        """Build a dataset from all labelled rows of a raw table, fitting the encoding and scaling on those rows."""
        labelled_df = features.labelled(df)
        return cls.of(
            labelled_df,
            features.key,
            features.label,
            scaler_to_signature(fit_scalers(labelled_df, features)),
        )

    @classmethod
    def with_split(cls, df: DataFrame, features: FeatureSet) -> Dataset:
        """Build a dataset like :meth:`whole`, holding out 20% of the rows for testing."""
        labelled_df = features.labelled(df)
        split_df, signature = run_concurrently(
            df.sparkSession,
            [
                lambda: exact_split(labelled_df, features.key),
                lambda: scaler_to_signature(fit_scalers(labelled_df, features)),
            ],
        )
        return cls.of(split_df, features.key, features.label, signature)

    def derived(self, cache_key: Hashable, compute: Callable[[], T]) -> T:
        """Compute a value from this dataset once and cache it for all trainers that use the same ``cache_key``."""
        with self._deriving:
            if cache_key not in self._derived:
                self._derived[cache_key] = compute()
            return self._derived[cache_key]

    def where(self, condition: Column) -> Dataset:
        """Return a dataset filtered by ``condition``."""
        return replace(self, rows=self.rows.where(condition))

    @property
    def train(self) -> Dataset:
        """The training split."""
        return self.where(F.col("split") == TRAIN)


@dataclass(frozen=True)
class Model(ABC):
    """A fitted regressor and its input signature."""

    flavor: ClassVar[str]
    signature: Signature

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add predictions to raw rows, applying the same preprocessing as in training."""
        return self.predict(self.signature.prepare(df), output_col).drop("features")

    def without_scaler(self) -> Self:
        """Return a copy of the model for inputs that are already scaled."""
        return replace(self, signature=self.signature.without_scaler())

    @abstractmethod
    def predict(
        self, prepared_df: DataFrame, output_col: str = "predicted"
    ) -> DataFrame:
        """Add predictions to rows that already have a ``features`` column."""

    @abstractmethod
    def write(self, spark: SparkSession, folder: str) -> dict[str, Any]:
        """Save the model's artifacts to ``folder`` and return the JSON-serializable metadata :meth:`read` needs."""

    @classmethod
    @abstractmethod
    def read(
        cls,
        spark: SparkSession,
        folder: str,
        signature: Signature,
        metadata: dict[str, Any],
    ) -> Self:
        """Load a model saved by :meth:`write`."""


@dataclass(frozen=True)
class Trainer(ABC):
    """A model type and its hyperparameters."""

    model_type: ClassVar[str]

    @abstractmethod
    def fit(self, dataset: Dataset) -> Model:
        """Fit a model on all rows of ``dataset``."""

    @property
    def params(self) -> dict[str, Any]:
        """The hyperparameters by name, for run tracking."""
        return asdict(self)
