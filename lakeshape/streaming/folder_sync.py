"""Sync a folder to any target file system. Listing, comparison and copying all run on the executors."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lakeshape import storage
from lakeshape.operators.columns import literal_table, union_all
from lakeshape.sources.lake import Lake, Run
from lakeshape.streaming import file_copies
from lakeshape.workers import ship_package

_COPY_LOG_SCHEMA = """
    file_path string, modified_ns bigint, process string, version string, code string,
    started_at timestamp_ntz, finished_at timestamp_ntz
"""


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the files under a folder as ``file_path``, ``size`` and ``modified_ns``.

    Empty and hidden files are included. Subfolders at the same depth are listed in parallel.
    """
    ship_package(spark)
    list_folders = partial(
        file_copies.list_folders, storage.qualified_uri(spark, folder)
    )
    folders = literal_table(spark, [{"file_path": ""}], "file_path string")
    folder_count = 1
    levels = []
    while folder_count:
        repartitioned = folders.repartition(
            min(folder_count, spark.sparkContext.defaultParallelism)
        )
        entries = repartitioned.mapInArrow(
            list_folders, from_arrow_schema(file_copies.LISTING_SCHEMA)
        )
        entries, folder_count = storage.materialize_and_count(
            entries, F.col("is_folder")
        )
        folders = entries.where("is_folder")
        levels.append(entries)
    return union_all(levels).where("NOT is_folder").drop("is_folder")


@dataclass(frozen=True)
class FolderSync:
    """Incremental sync to a target folder, with every copy logged in the lake."""

    lake: Lake
    target: str

    def run(self, source: str) -> Run:
        """Copy files that are missing from the target, differ in size, or were modified since their last copy."""
        spark = self.lake.spark
        run = Run("Sync of a folder", "sync_folder")
        latest_copies = self._latest().select(
            "file_path", F.col("modified_ns").alias("copied_ns")
        )
        # Rows are tiny but expensive to process, so set the partition count instead of letting Spark size by bytes.
        num_partitions = spark.sparkContext.defaultParallelism
        files = (
            list_files(spark, source)
            .join(latest_copies, "file_path", "left")
            .repartition(num_partitions)
        )
        # Materialize before copying so a retried task doesn't treat files from its failed attempt as already synced.
        stale = storage.materialize(
            files.mapInArrow(
                partial(file_copies.select_outdated, self._uri()), files.schema
            )
        )
        to_copy = (
            stale.select("file_path", "modified_ns")
            .repartition(num_partitions)
            .withColumns(run.lineage())
        )
        copy_files = partial(
            file_copies.copy_files, storage.qualified_uri(spark, source), self._uri()
        )
        to_copy.mapInArrow(copy_files, _COPY_LOG_SCHEMA).write.parquet(
            self._log_path(), mode="append"
        )
        return run

    def copies(self) -> DataFrame:
        """Return the full copy log: one row per copy, with its run's lineage."""
        spark, path = self.lake.spark, self._log_path()
        return spark.read.load(
            [path] if storage.exists(spark, path) else [], "parquet", _COPY_LOG_SCHEMA
        )

    def inventory(self) -> DataFrame:
        """Return each copied file with ``times_copied``, its latest lineage, and its target size and checksum."""
        ship_package(self.lake.spark)
        schema = (
            f"{_COPY_LOG_SCHEMA}, times_copied int, size_bytes bigint, sha256 string"
        )
        files = self._latest().repartition(
            self.lake.spark.sparkContext.defaultParallelism
        )
        return files.mapInArrow(partial(file_copies.measure_files, self._uri()), schema)

    def _latest(self) -> DataFrame:
        copies = self.copies()
        latest = F.max_by(F.struct(copies.columns[1:]), "started_at").alias("last")
        per_file = copies.groupBy("file_path").agg(
            latest, F.count("*").cast("int").alias("times_copied")
        )
        return per_file.select("file_path", "last.*", "times_copied")

    def _uri(self) -> str:
        return storage.qualified_uri(self.lake.spark, self.target)

    def _log_path(self) -> str:
        return self.lake.path("streams", "folder_sync", self._uri())


def sync_folder(
    spark: SparkSession, source: str, lake: str | None = None, target: str | None = None
) -> DataFrame:
    """Copy new and changed files from the ``source`` folder to ``target`` and return the target's inventory.

    The target defaults to the lake's ``files`` folder. Target files are never deleted. Each copy is logged in the lake.
    """
    data_lake = Lake.open(spark, lake)
    sync = FolderSync(data_lake, target or data_lake.path("files"))
    sync.run(source)
    return sync.inventory()
