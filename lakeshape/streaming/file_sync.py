"""Incrementally publish byte-for-byte copies of new or changed landed files."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeshape import storage
from lakeshape.operators.ranking import last_per_key
from lakeshape.sources.lake import Lake, Run
from lakeshape.sources.schemas import LANDED_FILE
from lakeshape.sources.stored_table import KeyedTable
from lakeshape.streaming import file_copies
from lakeshape.streaming.inbox import read_inbox_stream, run_available_now
from lakeshape.workers import ship_package

_PUBLISH_LOG_SCHEMA = """
    file_path string, modified_at timestamp_ntz, source_sha256 string, batch bigint, process string,
    version string, code string, started_at timestamp_ntz, finished_at timestamp_ntz
"""

# A late-arriving older version of a file must not overwrite a newer one.
_NEEDS_SYNC = """
    stored IS NULL OR modified_at > stored.modified_at
    OR (modified_at = stored.modified_at AND source_sha256 <> stored.source_sha256)
"""


@dataclass(frozen=True)
class FileSync:
    """Syncs files to the lake's ``files`` folder and logs which run published each one."""

    lake: Lake

    def run(self, files_df: DataFrame) -> Run:
        """Publish the files of an inbox stream that aren't in the target yet, or have changed since they were copied.

        Change detection uses only paths, modification times and checksums. The copy tasks then read the bytes
        directly from the inbox, so file content is never shuffled.
        """
        run = Run("Sync of landed files", "sync_files")
        publish_log = self._publications()
        copy_to_target = partial(file_copies.publish_rows, self._target())
        location_columns = {
            "inbox_file": F.col("_metadata.file_path"),
            "inbox_row": F.col("_metadata.row_index"),
        }
        checksum = F.sha2("content", 256).alias("source_sha256")
        metadata_df = files_df.withColumns(location_columns).select(
            "file_path", "modified_at", checksum, *location_columns
        )

        def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
            latest_df = last_per_key(
                batch_df, "file_path", ["modified_at", "source_sha256"]
            )
            joined_df, _ = publish_log.with_stored(
                latest_df, "modified_at", "source_sha256"
            )
            num_partitions = self.lake.spark.sparkContext.defaultParallelism
            changed_df = (
                joined_df.filter(_NEEDS_SYNC)
                .drop("stored")
                .repartition(num_partitions, "inbox_file")
                .sortWithinPartitions(*location_columns)
            )
            with_lineage_df = changed_df.withColumns(
                {"batch": F.lit(batch_id).cast("bigint"), **run.lineage()}
            )
            publish_log.put(
                with_lineage_df.mapInArrow(copy_to_target, publish_log.schema)
            )

        ship_package(self.lake.spark)
        run_available_now(
            self.lake.spark,
            metadata_df.writeStream.foreachBatch(publish_batch),
            self._folder(),
        )
        return run

    def inventory(self) -> DataFrame:
        """Return each published file with its lineage and its current size and SHA-256 checksum in the target."""
        ship_package(self.lake.spark)
        schema = f"{_PUBLISH_LOG_SCHEMA}, size_bytes bigint, sha256 string"
        return (
            self._publications()
            .read()
            .mapInArrow(partial(file_copies.measure_files, self._target()), schema)
        )

    def _folder(self) -> str:
        return self.lake.path("streams", "file_sync")

    def _target(self) -> str:
        return storage.qualified_uri(self.lake.spark, self.lake.path("files"))

    def _publications(self) -> KeyedTable:
        schema = StructType.fromDDL(_PUBLISH_LOG_SCHEMA)
        return KeyedTable(
            self.lake.spark,
            f"{self._folder()}/publications",
            schema,
            ["file_path"],
            "batch",
        )


def sync_files(
    spark: SparkSession,
    source: str,
    lake: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Publish new and changed files from the inbox ``source`` and return the target's inventory."""
    sync = FileSync(Lake.open(spark, lake))
    sync.run(read_inbox_stream(spark, source, LANDED_FILE, files_per_batch))
    return sync.inventory()
