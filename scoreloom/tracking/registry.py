"""Registry of training runs and model versions, backed by append-only Parquet tables and an artifact directory."""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import partial
from threading import Lock
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scoreloom.errors import MissingModelError
from scoreloom.functions.dates import time_literal, utc_now
from scoreloom.local import local_frame
from scoreloom.models.base import Dataset, Model
from scoreloom.models.linear import LinearModel
from scoreloom.models.storage import save_model
from scoreloom.operators.running import add_row_numbers
from scoreloom.session import checkpoint, run_concurrently
from scoreloom.sources import files
from scoreloom.sources.schemas import TABLE_SCHEMAS
from scoreloom.sources.tables import table_path
from scoreloom.tracking.runs import FINISHED
from scoreloom.tracking.versions import (
    STAGES,
    assign_version_numbers,
    plan_promotions,
    search,
)

_SCHEMAS = {**TABLE_SCHEMAS, "saved_models": "run_id string, flavor string"}
_STAGE_CHANGE_SCHEMA = "model_name string, model_version bigint, to_stage string"


def derive_run_id(*parts: str) -> str:
    """Hash ``parts`` into a deterministic run ID, so that a restarted job can identify its existing runs."""
    return hashlib.sha256(json.dumps(parts).encode()).hexdigest()[:32]


@dataclass
class Run:
    """A single training run. ``curves`` holds per-step metric values, starting at step 1."""

    experiment: str
    run_name: str
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    start_time: datetime = field(default_factory=utc_now)
    status: str = FINISHED
    tags: dict[str, Any] = field(default_factory=dict)
    params: dict[str, Any] = field(default_factory=dict)
    metrics: dict[str, float] = field(default_factory=dict)
    curves: dict[str, Sequence[float]] = field(default_factory=dict)

    def record(self) -> dict[str, Any]:
        """Return the run's row for the runs table."""
        return {
            **vars(self),
            "tags": _stringify_values(self.tags),
            "params": _stringify_values(self.params),
        }

    def entries(self, logged_at: datetime) -> list[dict[str, Any]]:
        """Return the run's rows for the metrics table. Scalar metrics use epoch milliseconds as their step."""
        epoch_millis = int(logged_at.replace(tzinfo=UTC).timestamp() * 1000)
        points = [(key, value, epoch_millis) for key, value in self.metrics.items()]
        points += [
            (key, value, step)
            for key, curve in self.curves.items()
            for step, value in enumerate(curve, 1)
        ]
        return [
            {
                "run_id": self.run_id,
                "metric_key": key,
                "metric_value": value,
                "step": step,
                "logged_at": logged_at,
            }
            for key, value, step in points
        ]


@dataclass(frozen=True)
class Registry:
    """The registry tables under ``root``. A table that doesn't exist yet is read as empty.

    Parquet has no transactions, so only one job may write at a time. All writes are safe to retry.
    """

    spark: SparkSession
    root: str
    _appending: dict[str, Lock] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    @property
    def runs(self) -> DataFrame:
        """All training runs."""
        return self._read("training_runs")

    @property
    def metrics(self) -> DataFrame:
        """All metric entries."""
        return self._read("run_metrics")

    @property
    def versions(self) -> DataFrame:
        """All registered model versions."""
        return self._read("model_versions")

    @property
    def stage_events(self) -> DataFrame:
        """All stage changes."""
        return self._read("stage_events")

    @property
    def terms(self) -> DataFrame:
        """The weights and scaling parameters of all linear models."""
        return self._read("model_terms")

    @property
    def saved_models(self) -> DataFrame:
        """The runs whose models have no linear terms and can only be loaded from artifacts."""
        return self._read("saved_models")

    def artifact(self, run_id: str, name: str) -> str:
        """Return the path of a run artifact. The model artifact is named ``model``."""
        return f"{self._artifacts}/{run_id}/{name}"

    def import_tables(self, source: Registry, *table_names: str) -> None:
        """Seed this registry with tables copied from ``source``, skipping any that are already populated."""
        empty_tables = [name for name in table_names if self._read(name).isEmpty()]
        run_concurrently(
            self.spark,
            [partial(self._append, name, source._read(name)) for name in empty_tables],
        )

    def log_model(
        self, run: Run, model: Model, examples: Dataset | None = None
    ) -> None:
        """Save a model as a run artifact, and log its terms if it is linear or its flavor otherwise."""
        save_model(self.spark, model, self.artifact(run.run_id, "model"), examples)
        if isinstance(model, LinearModel):
            table_name = "model_terms"
            rows = model.to_terms(run.run_id)
        else:
            table_name = "saved_models"
            rows = [{"run_id": run.run_id, "flavor": model.flavor}]
        if self._read(table_name).where(F.col("run_id") == run.run_id).isEmpty():
            self._append_rows(table_name, rows)

    def logged(self, run_ids: Sequence[str]) -> set[str]:
        """Return the subset of ``run_ids`` that are already logged."""
        return {
            row.run_id
            for row in self.runs.where(F.col("run_id").isin(*run_ids))
            .select("run_id")
            .collect()
        }

    def log_run(self, run: Run) -> None:
        """Log a run that has ended, unless it is already logged.

        The run's row is written last, so it acts as a commit marker for the metrics.
        """
        if not self.logged([run.run_id]):
            self._append_rows("run_metrics", run.entries(utc_now()))
            self._append_rows("training_runs", [run.record()])

    def register(self, entries: DataFrame) -> DataFrame:
        """Register the next version for each entry whose run has none, and return those entries with their versions.

        Each entry has a ``model_name``, a ``run_id``, the run's ``start_time`` and the version's ``tags``.
        """
        new_versions = checkpoint(assign_version_numbers(entries, self.versions))
        if not new_versions.isEmpty():
            source_uri = F.concat_ws(
                "/", F.lit(self._artifacts), "run_id", F.lit("model")
            )
            enriched_df = new_versions.withColumns(
                {"source_uri": source_uri, "created_at": time_literal(utc_now())}
            )
            self._append("model_versions", enriched_df)
        return new_versions

    def register_run(self, model_name: str, run: Run, tags: Mapping[str, Any]) -> int:
        """Return the version of ``model_name`` produced by ``run``, registering one if it doesn't exist."""
        version = F.col("model_version")
        run_version = F.when(F.col("run_id") == run.run_id, version)
        existing_version, latest_version = (
            search(self.versions, model_name)
            .agg(F.max(run_version), F.max(version))
            .first()
        )
        if existing_version is not None:
            return existing_version
        row = {
            "model_name": model_name,
            "model_version": (latest_version or 0) + 1,
            "run_id": run.run_id,
            "source_uri": self.artifact(run.run_id, "model"),
            "created_at": utc_now(),
            "tags": _stringify_values(tags),
        }
        self._append_rows("model_versions", [row])
        return row["model_version"]

    def add_saved_versions(
        self, versions: Sequence[Mapping[str, Any]], flavor: str
    ) -> None:
        """Append rows to the versions table for models that are already saved as run artifacts."""
        self._append_rows(
            "saved_models",
            [{"run_id": version["run_id"], "flavor": flavor} for version in versions],
        )
        self._append_rows("model_versions", versions)

    def version(self, model_name: str, model_version: int | None = None) -> Row:
        """Return the row for the given model version, or for the latest version by default."""
        versions = search(self.versions, model_name)
        candidates = (
            versions
            if model_version is None
            else versions.where(F.col("model_version") == model_version)
        )
        row = candidates.orderBy(F.desc("model_version")).first()
        if row is None:
            raise MissingModelError(
                f"{model_name} has no version"
                + ("" if model_version is None else f" {model_version}")
            )
        return row

    def set_stage(self, model_name: str, model_version: int, stage: str) -> None:
        """Transition a registered version to ``stage``, leaving other versions unchanged."""
        if stage not in STAGES:
            raise ValueError(f"the stage must be one of {', '.join(STAGES)}")
        change = {
            "model_name": model_name,
            "model_version": self.version(model_name, model_version).model_version,
            "to_stage": stage,
        }
        self._log_changes(local_frame(self.spark, [change], _STAGE_CHANGE_SCHEMA))

    def promote(self) -> DataFrame:
        """Promote each model's latest Staging version, archive the versions it replaces, and return the changes."""
        changes = checkpoint(plan_promotions(self.versions, self.stage_events))
        if not changes.isEmpty():
            self._log_changes(changes)
        return changes

    @property
    def _artifacts(self) -> str:
        return f"{self.root}/artifacts"

    def _log_changes(self, changes: DataFrame) -> None:
        last_seq = self.stage_events.agg(F.max("seq")).first()[0] or 0
        numbered_df = add_row_numbers(changes, "seq", ["model_name", "model_version"])
        event_columns = {
            "seq": F.col("seq") + last_seq + 1,
            "stage": F.col("to_stage"),
            "changed_at": time_literal(utc_now()),
        }
        self._append("stage_events", numbered_df.withColumns(event_columns))

    def _read(self, table_name: str) -> DataFrame:
        if files.exists(self.spark, table_path(self.root, table_name)):
            return self.spark.read.schema(_SCHEMAS[table_name]).parquet(
                table_path(self.root, table_name)
            )
        return local_frame(self.spark, [], _SCHEMAS[table_name])

    def _append(self, table_name: str, df: DataFrame) -> None:
        writer = df.select(*StructType.fromDDL(_SCHEMAS[table_name]).names).write.mode(
            "append"
        )
        # Concurrent appends to one path would share a staging directory, so serialize them with a per-table lock.
        with self._appending.setdefault(table_name, Lock()):
            writer.parquet(table_path(self.root, table_name))

    def _append_rows(self, table_name: str, rows: Sequence[Mapping[str, Any]]) -> None:
        if rows:
            self._append(
                table_name,
                local_frame(self.spark, rows, _SCHEMAS[table_name]).coalesce(1),
            )


def _stringify_values(values: Mapping[str, Any]) -> dict[str, str]:
    return {key: str(value) for key, value in values.items()}
