"""Utilities for paths and small state files on the cluster's shared file system.

All operations use the Hadoop FileSystem API, so any URI that Spark can write to is supported.
"""

from __future__ import annotations

import hashlib
import os
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lakeshape.session import is_local

SCRATCH_ENV_VAR = "LAKESHAPE_SCRATCH"

# Spark's readers skip names that start with an underscore.
SUPERSEDED_FOLDER = "_superseded"

_SAFE_NAME_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9._-]{0,99}")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named in ``spark.checkpoint.dir``.

    A local session, whose tasks all run on one machine, may name it in the environment variable
    ``LAKESHAPE_SCRATCH`` instead. The library never picks a folder itself.
    """
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not folder and is_local(spark):
        folder = os.environ.get(SCRATCH_ENV_VAR)
    if not folder:
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path inside the shared folder."""
    return f"{get_shared_folder(spark)}/lakeshape/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Write ``df`` to a temporary Parquet table in the shared folder and read it back.

    The result survives executor loss, has no lineage, and gives the planner accurate size statistics.
    It is deleted when the application exits.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "step")
    df.write.parquet(path, mode="errorifexists", compression=compression)
    file_system, hadoop_path = _locate(spark, path)
    file_system.deleteOnExit(hadoop_path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_and_count(
    df: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize ``df`` and count its rows, or only those matching ``condition``, in the same pass."""
    observation = Observation()
    count_expr = F.count("*") if condition is None else F.count_if(condition)
    materialized_df = materialize(df.observe(observation, count_expr.alias("rows")))
    return materialized_df, observation.get["rows"]


def folder_name(name: str) -> str:
    """Sanitize a table or dataset name, which may come from the data, into a single path segment.

    Safe names are returned unchanged. Other names keep their alphanumeric characters and get a hash suffix,
    which prevents path traversal and name collisions.
    """
    if _SAFE_NAME_PATTERN.fullmatch(name):
        return name
    slug = "-".join(re.findall(r"[A-Za-z0-9]+", name))[:60] or "unnamed"
    return f"{slug}-{hashlib.sha256(name.encode()).hexdigest()[:16]}"


def _locate(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Qualify ``path`` with the scheme and host Spark uses, so other libraries resolve the same location."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it doesn't exist."""
    file_system, hadoop_path = _locate(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)
    )


def create_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they don't exist."""
    file_system, hadoop_path = _locate(spark, path)
    file_system.mkdirs(hadoop_path)


def _new_staging_path(path: str) -> str:
    return f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"


def _move(spark: SparkSession, path: str, new_path: str) -> None:
    file_system, hadoop_path = _locate(spark, path)
    if not file_system.rename(hadoop_path, _locate(spark, new_path)[1]):
        raise OSError(f"Could not move {path} to {new_path}")


class StagedWrites:
    """Folder overwrites that are staged next to their targets and committed once all writes are complete.

    Replaced data isn't deleted. It moves to the sibling folder ``_superseded``, from where it can be
    restored. A storage lifecycle rule should be configured to expire it.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._drafts: dict[str, str] = {}

    def begin(self, path: str) -> str:
        """Return a new staging path for ``path``. If nothing is written there, committing only archives ``path``."""
        self._drafts[path] = _new_staging_path(path)
        return self._drafts[path]

    def current(self, path: str) -> str:
        """Return the staging path for ``path`` if it has one, otherwise ``path`` itself."""
        return self._drafts.get(path, path)

    def commit(self) -> None:
        """Archive the existing targets and move the staging folders into place."""
        for path, staging_path in self._drafts.items():
            parent, _, name = path.rpartition("/")
            if exists(self._spark, path):
                create_folder(self._spark, f"{parent}/{SUPERSEDED_FOLDER}")
                _move(
                    self._spark,
                    path,
                    f"{parent}/{SUPERSEDED_FOLDER}/{name}-{datetime.now(UTC):%Y%m%dT%H%M%S%f}",
                )
            if exists(self._spark, staging_path):
                _move(self._spark, staging_path, path)

    def discard(self) -> None:
        """Delete the staging folders, leaving the targets unchanged."""
        for staging_path in self._drafts.values():
            remove_owned_folder(self._spark, staging_path)


@contextmanager
def drafting(spark: SparkSession) -> Iterator[StagedWrites]:
    """Stage writes and commit them when the block exits. If it raises, all targets are left unchanged."""
    staged_writes = StagedWrites(spark)
    try:
        yield staged_writes
    except Exception:
        staged_writes.discard()
        raise
    staged_writes.commit()


def remove_owned_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder. Use only for folders the caller named and created in this run."""
    file_system, hadoop_path = _locate(spark, path)
    file_system.delete(hadoop_path, True)


def create_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file."""
    create_file(spark, path, text.encode())


def create_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Atomically create a small file."""
    staging_path = _new_staging_path(path)
    file_system, hadoop_path = _locate(spark, staging_path)
    stream = file_system.create(hadoop_path)
    try:
        stream.write(content)
    finally:
        stream.close()
    _move(spark, staging_path, path)


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    return read_file(spark, path).decode()


def read_file(spark: SparkSession, path: str) -> bytes:
    """Read a small file as bytes."""
    file_system, hadoop_path = _locate(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()
