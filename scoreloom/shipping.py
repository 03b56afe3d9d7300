"""Distribute the library to executors so that their Python workers can import it."""

from __future__ import annotations

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from scoreloom.session import new_scratch_path
from scoreloom.sources.files import write_bytes

_PACKAGE_DIR = Path(__file__).parent
_ARCHIVE_NAME = "scoreloom-library.zip"
_SHIP_LOCK = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Zip the library's source and distribute it to all executors, once per application.

    This is a no-op if the library was imported from an archive, as executors already have it through ``--py-files``.
    """
    sc = spark.sparkContext
    with _SHIP_LOCK:
        if not _PACKAGE_DIR.is_dir() or any(
            path.endswith(_ARCHIVE_NAME) for path in sc.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source_file in _PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    str(source_file.relative_to(_PACKAGE_DIR.parent)),
                    source_file.read_bytes(),
                )
        path = f"{new_scratch_path(spark, 'library')}/{_ARCHIVE_NAME}"
        write_bytes(spark, path, buffer.getvalue())
        sc.addPyFile(path)
