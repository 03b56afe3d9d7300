"""Select and load registered model versions for scoring."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache, partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from scoreloom.errors import MissingModelError, UnloadableVersionError
from scoreloom.models.base import Model
from scoreloom.models.linear import LinearModel, pack_model_terms
from scoreloom.models.storage import is_saved, load_model
from scoreloom.operators.feature_set import FeatureSet
from scoreloom.session import run_concurrently
from scoreloom.tracking import versions
from scoreloom.tracking.registry import Registry

logger = logging.getLogger(__name__)

_MAX_CONCURRENT_LOADS = 8

# A registered run's model is immutable, so cache it to avoid reloading it for every micro-batch.
_load_model_cached = lru_cache(maxsize=8)(load_model)


@dataclass(frozen=True)
class LoadedVersion:
    """A registered version loaded for scoring. ``stage`` is the deployment tag or stage it was selected by."""

    number: int
    stage: str
    model: Model


@dataclass(frozen=True)
class RegisteredModel:
    """Loader for the registered versions of the model ``name``.

    Linear model terms reference inputs in ``features``; a saved model may use any feature in ``offered``.
    """

    registry: Registry
    name: str
    features: FeatureSet
    offered: FeatureSet

    @property
    def versions(self) -> DataFrame:
        """The registry's version rows for this model."""
        return versions.search(self.registry.versions, self.name)

    def by_tag(self) -> LoadedVersion:
        """Load the latest version tagged for staging, falling back to the latest version overall."""
        selected = versions.select_version_by_tag(self.versions).first()
        if selected is None:
            raise MissingModelError(f"{self.name} has no version")
        return self._load(selected, selected.deployment_status)

    def by_stage(self) -> LoadedVersion:
        """Load the latest Production version, falling back to the latest Staging version."""
        selected = versions.select_version_by_stage(
            self.versions, self.registry.stage_events
        ).first()
        if selected is None or selected.model_version is None:
            raise MissingModelError(
                f"{self.name} has no version in Production or Staging"
            )
        return self._load(selected, selected.stage)

    def by_number(self, version_number: int | None = None) -> LoadedVersion:
        """Load the given version, defaulting to the latest."""
        return self._load_tagged(self.registry.version(self.name, version_number))

    def newest_with_terms(self, count: int) -> list[LoadedVersion]:
        """Load the latest ``count`` versions that have linear model terms, oldest first."""
        versions_with_terms = self.versions.join(
            self.registry.terms, "run_id", "left_semi"
        )
        selected = versions_with_terms.orderBy(F.desc("model_version")).take(count)
        if len(selected) < count:
            raise MissingModelError(
                f"{self.name} has fewer than {count} versions with terms"
            )
        return [self._load_tagged(version) for version in reversed(selected)]

    def usable_versions(self) -> DataFrame:
        """Return every version available for scoring, with its ``created_at``.

        For versions with linear model terms, ``model`` holds the packed terms so they can be joined to records.
        For other versions, the saved model must be loaded.
        """
        model_versions = self.versions.select("model_version", "created_at", "run_id")
        packed_terms = pack_model_terms(
            self.registry.terms.join(model_versions, "run_id", "semi"), self.features
        )
        models = packed_terms.join(
            self.registry.saved_models.select("run_id").distinct(), "run_id", "full"
        )
        return model_versions.join(models, "run_id").select(
            "model_version", "created_at", "model"
        )

    def load_all(self, version_numbers: Sequence[int]) -> dict[int, Model]:
        """Load the models for the given versions, logging and skipping any that can't be loaded."""

        def try_load(version: Row) -> LoadedVersion | None:
            try:
                return self._load_tagged(version)
            except UnloadableVersionError as error:
                logger.warning("%s", error)
                return None

        version_rows = self.versions.where(
            F.col("model_version").isin(*version_numbers)
        ).collect()
        loaded = run_concurrently(
            self.registry.spark,
            [partial(try_load, version) for version in version_rows],
            _MAX_CONCURRENT_LOADS,
        )
        return {version.number: version.model for version in loaded if version}

    def linear_models(self) -> dict[int, LinearModel]:
        """Return the linear model of every version that has terms, keyed by version number."""
        terms = F.collect_list(F.struct(*self.registry.terms.columns))
        model_versions = self.versions.select("model_version", "run_id")
        terms_by_version = (
            model_versions.join(self.registry.terms, "run_id")
            .groupBy("model_version")
            .agg(terms)
        )
        return {
            version_number: LinearModel.from_terms(rows, self.features)
            for version_number, rows in terms_by_version.collect()
        }

    def data_date(self, version_number: int) -> str:
        """Return a version's training date, which is required to locate its scaler."""
        version_df = self.versions.where(F.col("model_version") == version_number)
        row = (
            versions.with_data_dates(version_df, self.registry.runs)
            .select("data_date")
            .first()
        )
        if row is None or row.data_date is None:
            raise MissingModelError(
                f"neither version {version_number} of {self.name} nor its run has a data_date tag"
            )
        return row.data_date

    def _load_tagged(self, version: Row) -> LoadedVersion:
        status = (version.tags or {}).get(versions.DEPLOYMENT_TAG)
        return self._load(
            version, versions.UNKNOWN_STATUS if status is None else status
        )

    def _load(self, version: Row, stage: str) -> LoadedVersion:
        """Load the run's saved model or, if it has none, build a linear model from its terms (one row per feature)."""
        spark = self.registry.spark
        model_path = self.registry.artifact(version.run_id, "model")
        version_number = version.model_version
        if version.run_id and is_saved(spark, model_path):
            try:
                return LoadedVersion(
                    version_number, stage, _load_model_cached(spark, model_path)
                )
            except Exception as error:
                raise UnloadableVersionError(
                    self.name, version_number, f"can't be read from {model_path}"
                ) from error
        terms = self.registry.terms.where(F.col("run_id") == version.run_id).collect()
        if not terms:
            raise UnloadableVersionError(
                self.name, version_number, "has no terms and no saved model"
            )
        return LoadedVersion(
            version_number, stage, LinearModel.from_terms(terms, self.features)
        )
