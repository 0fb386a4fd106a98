"""Helpers for Python tasks on executors: package distribution and file system access."""

from __future__ import annotations

import io
import zipfile
from pathlib import Path
from threading import Lock
from weakref import WeakSet

from pyarrow import fs
from pyspark import SparkContext
from pyspark.sql import SparkSession

from lakeshape import storage

_shipped_to: WeakSet[SparkContext] = WeakSet()
_shipping_lock = Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python tasks, even if it isn't installed on the executors.

    Skipped if the package was imported from an archive, since ``--py-files`` has already distributed it.
    """
    package_dir = Path(__file__).parent
    sc = spark.sparkContext
    with _shipping_lock:
        if sc in _shipped_to or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        path = f"{storage.new_scratch_path(spark, 'code')}.zip"
        storage.create_file(spark, path, buffer.getvalue())
        sc.addPyFile(storage.qualified_uri(spark, path))
        _shipped_to.add(sc)


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a URI from ``storage.qualified_uri`` to an Arrow file system and path for use in a task."""
    # Arrow uses the s3 scheme where Hadoop uses s3a.
    file_system, root = fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
    return file_system, root.rstrip("/")
