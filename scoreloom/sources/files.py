"""List directories and read or write small files on any Hadoop-compatible file system."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def glob_paths(spark: SparkSession, root: str, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern under ``root``, relative to ``root``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, f"{root}/{pattern}")
    prefix = _qualify_path(spark, root) + "/"
    return sorted(
        status.getPath().toString().removeprefix(prefix)
        for status in fs.globStatus(hadoop_path) or []
    )


def find_any_data_file(spark: SparkSession, directory: str) -> str | None:
    """Return the path of any data file in ``directory`` without a full listing, or None if there are none."""
    fs, hadoop_path = _get_filesystem_and_path(spark, directory)
    statuses = fs.listStatusIterator(hadoop_path)
    while statuses.hasNext():
        path = statuses.next().getPath()
        if not path.getName().startswith(("_", ".")):
            return path.toString()
    return None


def get_file_size(spark: SparkSession, path: str) -> int:
    """Return the file size in bytes."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).getLen()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into driver memory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes = b"") -> None:
    """Create or overwrite a small file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_json_document(spark: SparkSession, path: str) -> Any:
    """Read and parse a JSON file."""
    return json.loads(read_bytes(spark, path))


def write_json_document(spark: SparkSession, path: str, value: Any) -> None:
    """Create or overwrite a JSON file."""
    write_bytes(spark, path, json.dumps(value, indent=2).encode())


def list_data_files(spark: SparkSession, root: str) -> DataFrame:
    """List the relative ``path`` and ``length`` of each file under ``root``, without opening it.

    Marker and checksum files are excluded.
    """
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root)
    )
    relative_path = F.substr("path", F.lit(len(_qualify_path(spark, root)) + 2))
    return files_df.select(relative_path.alias("path"), "length")


def build_folder_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Aggregate data file count and size per directory under ``root``. ``dataset`` is the first path segment."""
    directory = F.regexp_replace("path", "/?[^/]*$", "")
    return (
        list_data_files(spark, root)
        .groupBy(
            directory.alias("folder"),
            F.substring_index(directory, "/", 1).alias("dataset"),
        )
        .agg(F.count("*").alias("file_count"), F.sum("length").alias("total_bytes"))
    )


def _get_filesystem_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    sc = spark.sparkContext
    hadoop_path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


def _qualify_path(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString().rstrip("/")
