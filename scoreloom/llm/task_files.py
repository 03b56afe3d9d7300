"""Task-side file I/O for formats with no Spark writer. The output directory must be accessible to all executors.

Each task attempt writes uniquely named files and returns the names as rows, which Spark commits as the directory's
manifest. Readers only use files in the manifest, so orphaned files from failed or speculative attempts are ignored.
"""

from __future__ import annotations

import posixpath
import uuid

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from scoreloom.sources.tables import write_snapshot


def new_file_name(file_index: int, extension: str) -> str:
    """Generate a unique file name for the current task. Names sort by partition id, then file index."""
    return f"part-{TaskContext.get().partitionId():07d}-{file_index:06d}-{uuid.uuid4().hex[:12]}{extension}"


def write_file(directory: str, file_name: str, content: bytes | bytearray) -> None:
    """Write a file to ``directory``, which must be an absolute path or a URI."""
    fs, root = FileSystem.from_uri(directory)
    fs.create_dir(root)
    with fs.open_output_stream(
        posixpath.join(root, file_name), compression=None
    ) as file:
        file.write(content)


def open_file(directory: str, file_name: str) -> pa.NativeFile:
    """Open a file in ``directory`` for random-access reads."""
    fs, root = FileSystem.from_uri(directory)
    return fs.open_input_file(posixpath.join(root, file_name))


def commit_manifest(files_df: DataFrame, directory: str) -> DataFrame:
    """Materialize ``files_df`` to trigger the file writes, and commit its rows as the directory's manifest."""
    return write_snapshot(files_df, f"{directory}/manifest")


def read_manifest(spark: SparkSession, directory: str) -> DataFrame:
    """Read the latest committed manifest for ``directory``."""
    return spark.read.parquet(f"{directory}/manifest")
