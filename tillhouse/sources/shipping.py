"""Distribute this library to the executors so it does not need to be installed on them."""

from __future__ import annotations

import io
import weakref
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from tillhouse.sources.folders import Folder, new_scratch_location

_contexts_with_library = weakref.WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Make the library importable in Python tasks via a zip archive in the shared scratch directory."""
    sc = spark.sparkContext
    if sc in _contexts_with_library:
        return
    package_dir = Path(__file__).resolve().parents[1]
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    shared_dir, _, archive_name = f"{new_scratch_location(spark)}.zip".rpartition("/")
    folder = Folder(spark, shared_dir)
    folder.create_file(archive_name, zip_buffer.getvalue())
    sc.addPyFile(f"{folder.uri}/{archive_name}")
    _contexts_with_library.add(sc)
