"""Incremental Parquet tables with atomic batch commits. Each table supports a single writer."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from scoreloom.local import local_frame
from scoreloom.operators.ranking import get_max_row_per_key
from scoreloom.sources import files

BATCH = "batch"
_COMMIT_MARKER = "_COMMITTED"


@dataclass(frozen=True)
class BatchLog:
    """A log of numbered batches. A batch is visible once its commit marker exists, and reusing its ID overwrites it."""

    spark: SparkSession
    root: str
    schema: str

    def numbers(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        markers = files.glob_paths(self.spark, self.root, f"{BATCH}=*/{_COMMIT_MARKER}")
        return sorted(
            int(marker.split("/")[0].removeprefix(f"{BATCH}=")) for marker in markers
        )

    def folder(self, batch_id: int) -> str:
        """Return the partition directory of a batch."""
        return f"{self.root}/{BATCH}={batch_id}"

    def put(self, df: DataFrame, batch_id: int | None = None) -> int:
        """Write and commit a batch under ``batch_id`` (the next ID by default), and return the ID."""
        if batch_id is None:
            batch_id = max(self.numbers(), default=-1) + 1
        df.select(*StructType.fromDDL(self.schema).names).write.mode(
            "overwrite"
        ).parquet(self.folder(batch_id))
        files.write_bytes(self.spark, f"{self.folder(batch_id)}/{_COMMIT_MARKER}")
        return batch_id

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        return self.read_numbered(
            self.numbers() if batch_ids is None else batch_ids
        ).drop(BATCH)

    def read_numbered(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, including the ``batch`` ID column."""
        schema = f"{self.schema}, {BATCH} bigint"
        if not batch_ids:
            return local_frame(self.spark, [], schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.root)
            .parquet(*map(self.folder, batch_ids))
        )


class UpsertTable:
    """A merge-on-read table with one row per key. Upsert cost scales with batch size rather than table size.

    Batches are appended to a change log and merged with the latest snapshot on read; every ``snapshot_every`` batches
    they are compacted into a new snapshot. ``merge`` reduces rows to one per key and must accept its own
    output as input. By default, the row from the latest batch is kept.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        keys: Sequence[str],
        merge: Callable[[DataFrame], DataFrame] | None = None,
        snapshot_every: int = 16,
    ) -> None:
        self.changes = BatchLog(spark, f"{root}/changes", schema)
        self.snapshots = BatchLog(spark, f"{root}/snapshots", schema)
        self._merge = merge or (lambda df: get_max_row_per_key(df, keys, [BATCH]))
        self._snapshot_every = snapshot_every

    def upsert(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Upsert a batch with one row per key. Pass ``batch_id`` to make retries safe if the merge isn't idempotent."""
        self.changes.put(df, batch_id)
        if len(self._live()[1]) >= self._snapshot_every:
            self.snapshot()

    def read(self) -> DataFrame:
        """Read the current state of the table."""
        return self._merged(*self._live())

    def snapshot(self) -> None:
        """Compact pending changes into a new snapshot, so reads are a plain scan until the next upsert."""
        snapshot_ids, change_ids = self._live()
        if change_ids:
            self.snapshots.put(self._merged(snapshot_ids, change_ids), change_ids[-1])

    def superseded(self) -> list[str]:
        """Return the obsolete directories that a retention policy can expire. The table itself never deletes them."""
        *older_ids, latest_id = self.snapshots.numbers() or [0]
        # Keep the change batch with the snapshot's ID, because the next batch ID is derived from it.
        compacted_ids = [
            batch_id for batch_id in self.changes.numbers() if batch_id < latest_id
        ]
        return [
            *map(self.snapshots.folder, older_ids),
            *map(self.changes.folder, compacted_ids),
        ]

    def _live(self) -> tuple[list[int], list[int]]:
        """Return the ID of the latest snapshot, if any, and the IDs of the change batches after it."""
        snapshot_ids = self.snapshots.numbers()[-1:]
        return snapshot_ids, [
            batch_id
            for batch_id in self.changes.numbers()
            if batch_id > max(snapshot_ids, default=-1)
        ]

    def _merged(
        self, snapshot_ids: Sequence[int], change_ids: Sequence[int]
    ) -> DataFrame:
        base_df = self.snapshots.read_numbered(snapshot_ids)
        merged_df = (
            self._merge(base_df.unionByName(self.changes.read_numbered(change_ids)))
            if change_ids
            else base_df
        )
        return merged_df.select(*base_df.drop(BATCH).columns)
