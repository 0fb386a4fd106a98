"""Versioned Parquet tables that remain readable during updates."""

from __future__ import annotations

import json
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeshape import storage
from lakeshape.operators.ranking import last_per_key
from lakeshape.session import get_setting

BUCKET_COLUMN = "bucket"
DEFAULT_BUCKETS = 16

_FULL, _CHANGES = "full", "changes"


@dataclass(frozen=True)
class VersionedTable:
    """A table that writes each version to a new, numbered folder.

    A version is committed once Spark writes its ``_SUCCESS`` marker, so an interrupted write leaves the
    previous version current and never affects its readers. Only one writer is supported at a time.
    The writer deletes the folders it created once they are two versions out of date.
    """

    spark: SparkSession
    path: str
    schema: StructType
    _written: set[str] = field(default_factory=set, init=False, compare=False)

    def read(self) -> DataFrame:
        """Read the current version. The result is empty before the first write."""
        return self._scan(self.current_folders())

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table's contents with ``df``."""
        self._write(df, _FULL)

    def current_folders(self) -> list[str]:
        """Return the latest full snapshot and later change sets, oldest first. Earlier folders are safe to expire."""
        folders: list[str] = []
        for folder in self._newest_first():
            folders.insert(0, folder)
            if folder.endswith(_FULL):
                break
        return folders

    def _states(self) -> list[str]:
        return [
            name
            for name in storage.list_names(self.spark, self.path)
            if name[0].isdigit()
        ]

    def _newest_first(self) -> Iterator[str]:
        folders = (f"{self.path}/{name}" for name in reversed(self._states()))
        return (
            folder
            for folder in folders
            if storage.exists(self.spark, f"{folder}/_SUCCESS")
        )

    def _buckets_in(self, folder: str) -> dict[int, str]:
        names = (
            name
            for name in storage.list_names(self.spark, folder)
            if name.startswith(BUCKET_COLUMN)
        )
        return {int(name.partition("=")[2]): f"{folder}/{name}" for name in names}

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            *folders, recursiveFileLookup=True
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.select(self.schema.names).write

    def _write(self, df: DataFrame, version_type: str) -> None:
        versions, active_folders = self._states(), self.current_folders()
        next_version = int(versions[-1].partition("-")[0]) + 1 if versions else 0
        folder = f"{self.path}/{next_version:010d}-{version_type}"
        writer = self._writer(df).option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.parquet(folder, mode="errorifexists")
        active_folders += self.current_folders()
        for stale_folder in [
            path
            for path in self._written
            if not any(active.startswith(path) for active in active_folders)
        ]:
            storage.remove_owned_folder(self.spark, stale_folder)
            self._written.remove(stale_folder)
        self._written.add(folder)


@dataclass(frozen=True)
class BucketedTable(VersionedTable):
    """A versioned table whose ``replace`` overwrites only the buckets present in the input's ``bucket`` column."""

    def current_folders(self) -> list[str]:
        """Return the latest folder for each bucket."""
        latest_by_bucket: dict[int, str] = {}
        for folder in self._newest_first():
            latest_by_bucket = self._buckets_in(folder) | latest_by_bucket
        return list(latest_by_bucket.values())

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return (
            df.select(*self.schema.names, BUCKET_COLUMN)
            .hint("rebalance", BUCKET_COLUMN)
            .write.partitionBy(BUCKET_COLUMN)
        )


@dataclass(frozen=True)
class KeyedTable(VersionedTable):
    """A versioned table that holds the latest record for each key, hash-bucketed by key.

    A merge reads only the buckets of the incoming keys and writes only the changed rows. After
    ``max_change_sets`` merges, the change sets are compacted into a new full snapshot.
    """

    keys: Sequence[str]
    version: str
    max_change_sets: int = 16

    @cached_property
    def bucket(self) -> Column:
        """The bucket ID expression. ``spark.lakeshape.stateBuckets`` fixes the bucket count at table creation."""
        path = f"{self.path}/_buckets"
        if not storage.exists(self.spark, path):
            storage.create_text_file(
                self.spark,
                path,
                get_setting(self.spark, "stateBuckets") or str(DEFAULT_BUCKETS),
            )
        key_columns = (F.col(key).cast(self.schema[key].dataType) for key in self.keys)
        return F.pmod(
            F.xxhash64(*key_columns), int(storage.read_text_file(self.spark, path))
        ).alias(BUCKET_COLUMN)

    def read(self, buckets: Collection[int] | None = None) -> DataFrame:
        """Read the latest row per key, optionally limited to ``buckets``. Small change sets don't shuffle the snapshot."""
        folders = self.current_folders()
        snapshot_df = self._scan(self._only(buckets, folders[:1]))
        if len(folders) < 2:
            return snapshot_df
        changes_df = self._scan(self._only(buckets, folders[1:]))
        unchanged_df = snapshot_df.join(changes_df, list(self.keys), "left_anti")
        return unchanged_df.unionByName(self._latest(changes_df)).select(
            self.schema.names
        )

    def merge(self, batch_df: DataFrame) -> set[int]:
        """Upsert a batch, replacing whole rows with newer versions. Stale or replayed rows are ignored.

        Returns the buckets of the batch's keys.
        """
        incoming_df, buckets = self.with_stored(
            self._latest(batch_df.select(self.schema.names))
        )
        self.put(
            incoming_df.filter(
                F.isnull("stored")
                | (F.col(self.version) > F.col("stored")[self.version])
            )
        )
        return buckets

    def with_stored(self, df: DataFrame, *columns: str) -> tuple[DataFrame, set[int]]:
        """Add a ``stored`` struct with each key's current version and ``columns``, or null for a new key.

        Keys in ``df`` must be unique. Also returns the buckets of those keys, which are the only ones read.
        """
        keys = list(self.keys)
        stored_columns = [self.version, *columns]
        observation = Observation()
        df = storage.materialize(
            df.observe(
                observation, F.to_json(F.collect_set(self.bucket)).alias("buckets")
            )
        )
        buckets = set(json.loads(observation.get["buckets"]))
        stored_df = self._scan(self._only(buckets, self.current_folders())).select(
            *keys, *stored_columns
        )
        # Semi-join first to avoid shuffling the table when there are few incoming keys.
        latest_df = self._latest(stored_df.join(df, keys, "left_semi"))
        return (
            df.join(
                latest_df.select(*keys, F.struct(stored_columns).alias("stored")),
                keys,
                "left",
            ),
            buckets,
        )

    def put(self, df: DataFrame) -> None:
        """Write rows without a version check. They must have unique keys and be new or newer than the stored rows."""
        folders = self.current_folders()
        self._write(df, _CHANGES if folders else _FULL)
        if len(folders) >= self.max_change_sets:
            self.replace(self.read())

    def _only(self, buckets: Collection[int] | None, folders: list[str]) -> list[str]:
        if buckets is None:
            return folders
        return [
            path
            for folder in folders
            for bucket, path in self._buckets_in(folder).items()
            if bucket in buckets
        ]

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return (
            df.select(*self.schema.names, self.bucket)
            .hint("rebalance", BUCKET_COLUMN)
            .write.partitionBy(BUCKET_COLUMN)
        )

    def _latest(self, df: DataFrame) -> DataFrame:
        return last_per_key(df, self.keys, [self.version])
