"""Parquet file stream sources and helpers for starting queries on them."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from scoreloom.lake import Lake
from scoreloom.session import new_scratch_path

REPLAY_BATCHES = 3

# Late data is always accepted, so state is never evicted and must be kept on disk rather than on the heap.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_QUERY_START_LOCK = Lock()


@dataclass(frozen=True)
class Feed:
    """A streaming source backed by a directory of incoming Parquet files.

    Each micro-batch reads up to ``files_per_batch`` files. A query stops after processing the files available at
    startup, unless ``poll`` sets a processing-time trigger interval such as '30 seconds'.
    """

    folder: str
    files_per_batch: int | None = None
    poll: str | None = None

    @classmethod
    def replay(
        cls,
        spark: SparkSession,
        path: str,
        schema: str,
        num_batches: int = REPLAY_BATCHES,
    ) -> Feed:
        """Create a source that replays an existing table in micro-batches, to backfill a streaming job.

        A table with enough files is read in place. Otherwise its rows are first copied, unchanged, into more files.
        """
        df = spark.read.schema(schema).parquet(path)
        if len(df.inputFiles()) < max(num_batches, 2):
            path = new_scratch_path(spark, "replay")
            df.write.option(
                "maxRecordsPerFile", math.ceil(df.count() / num_batches)
            ).parquet(path)
            df = spark.read.schema(schema).parquet(path)
        return cls(path, math.ceil(len(df.inputFiles()) / num_batches))

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """Read the directory as a streaming DataFrame with the given schema."""
        rate_limit = (
            {"maxFilesPerTrigger": self.files_per_batch} if self.files_per_batch else {}
        )
        # By default Spark ignores files more than a week older than the newest one, which would skip late uploads.
        return (
            spark.readStream.schema(schema)
            .options(maxFileAge="36500d", **rate_limit)
            .parquet(self.folder)
        )

    def start(self, lake: Lake, name: str, writer: DataStreamWriter) -> StreamingQuery:
        """Start a query, checkpointing it in the lake under ``name`` so that it can resume after a restart."""
        trigger = {"processingTime": self.poll} if self.poll else {"availableNow": True}
        with _QUERY_START_LOCK, _apply_state_defaults(lake.spark):
            return (
                writer.option("checkpointLocation", lake.path(f"checkpoints/{name}"))
                .trigger(**trigger)
                .start()
            )

    def for_each_batch(
        self,
        lake: Lake,
        name: str,
        stream: DataFrame,
        batch_handler: Callable[[DataFrame, int], object],
    ) -> StreamingQuery:
        """Start a query that calls ``batch_handler`` with each micro-batch's new or updated rows and its batch ID.

        Delivery is at-least-once: a batch may be reprocessed after a restart.
        """
        return self.start(
            lake,
            name,
            stream.writeStream.outputMode("update").foreachBatch(batch_handler),
        )


@contextmanager
def _apply_state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs, so that a query copies them at startup."""
    session_conf = spark.conf.getAll
    unset_keys = [key for key in STATE_DEFAULTS if key not in session_conf]
    for key in unset_keys:
        spark.conf.set(key, STATE_DEFAULTS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
