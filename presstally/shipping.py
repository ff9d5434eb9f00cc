"""Distribute this package to executors for the few jobs that run Python code on them."""

from __future__ import annotations

import io
import uuid
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark.sql import SparkSession

from presstally.filesystem import publish_small_file, qualify_path
from presstally.workspace import shared_folder

_shipped_sessions = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on all executors, including those that start later."""
    sc = spark.sparkContext
    if sc in _shipped_sessions:
        return
    package_dir = Path(__file__).parent
    # If the package was imported from an archive, the user has already distributed it.
    if package_dir.is_dir():
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for source in package_dir.rglob("*.py"):
                archive.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        path = f"{shared_folder(spark)}/presstally/library-{uuid.uuid4().hex}.zip"
        publish_small_file(spark, path, buffer.getvalue())
        sc.addPyFile(qualify_path(spark, path))
    _shipped_sessions.add(sc)
