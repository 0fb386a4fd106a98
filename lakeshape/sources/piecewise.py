"""Resumable table ingestion: write one partition at a time so an interrupted load does not start over."""

from __future__ import annotations

import hashlib
import json
import math
from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeshape import storage
from lakeshape.operators.columns import move_keys_first
from lakeshape.operators.ordering import KeyRanges
from lakeshape.parallel import parallel_map
from lakeshape.sources.csv_files import ROWS_PER_FILE, read_csv, write_csv
from lakeshape.sources.lake import PublishedDataset, Run, Zone

MIN_PARTITIONS = 4

_PLAN_FILE = "plan.json"


def _compute_file_boundaries(
    source_df: DataFrame, rows_per_piece: int
) -> list[tuple[str, int]]:
    """Return the starting (file path, row index) of each partition after the first, with files ordered by path."""
    file_row_counts = sorted(source_df.groupBy("_metadata.file_path").count().collect())
    *file_offsets, total_rows = accumulate(
        (row_count for _, row_count in file_row_counts), initial=0
    )
    num_partitions = min(total_rows, _partition_count(total_rows, rows_per_piece))
    boundaries = []
    for offset in (
        partition_id * total_rows // num_partitions
        for partition_id in range(1, num_partitions)
    ):
        file_index = bisect_right(file_offsets, offset) - 1
        boundaries.append(
            (file_row_counts[file_index][0], offset - file_offsets[file_index])
        )
    return boundaries


def _partition_filter(cuts: Sequence[tuple[str, int]], partition_id: int) -> Column:
    """Build a predicate that selects one partition's rows and lets Spark prune unrelated files."""
    file_path = F.col("_metadata.file_path")
    row_index = F.col("_metadata.row_index")
    predicate = F.lit(True)
    if partition_id > 0:
        file, row = cuts[partition_id - 1]
        predicate &= (file_path >= file) & ((file_path > file) | (row_index >= row))
    if partition_id < len(cuts):
        file, row = cuts[partition_id]
        predicate &= (file_path <= file) & ((file_path < file) | (row_index < row))
    return predicate


def _partition_count(rows: int, rows_per_piece: int) -> int:
    return max(MIN_PARTITIONS, math.ceil(rows / rows_per_piece))


@dataclass(frozen=True)
class ResumableDataset:
    """A dataset with one subfolder per partition ("piece") of about ``rows_per_piece`` rows.

    The first run saves the partition boundaries. Parquet tables are split by file and row index, and other sources
    by pushed-down key ranges, so the source is read about once regardless of the partition count. Each partition is
    one parallel write to a staging folder that readers skip until it is committed. Later runs write only the
    partitions that aren't marked complete.
    """

    zone: Zone
    name: str
    keys: Sequence[str]
    rows_per_piece: int = 1_000_000_000
    max_rows_per_file: int = ROWS_PER_FILE

    def land(
        self, df: DataFrame, process: str, code: str, max_pieces: int | None = None
    ) -> bool:
        """Write up to ``max_pieces`` missing partitions and return whether the load is complete.

        ``df`` must be a plain scan of the source. A single manifest row is recorded when the load completes.
        """
        plan = self._resume(df, Run(process, code))
        completed = self.finished_pieces()
        partition_ids = range(len(plan["cuts"]) + 1)
        key_ranges = KeyRanges(df.select(*self.keys).schema, plan["cuts"])
        missing = [
            partition_id
            for partition_id in partition_ids
            if partition_id not in completed
        ]
        to_write = missing[:max_pieces]

        def write_partition(partition_id: int) -> None:
            partition_df = df.filter(
                _partition_filter(plan["cuts"], partition_id)
                if plan["files"]
                else key_ranges.contains(partition_id)
            )
            with storage.drafting(self._spark) as staged_writes:
                staging_path = staged_writes.begin(self.piece_path(partition_id))
                row_count = write_csv(
                    move_keys_first(partition_df, self.keys),
                    staging_path,
                    self.zone.dialect,
                    False,
                    self.max_rows_per_file,
                )
            storage.create_text_file(
                self._spark, self._progress(partition_id), str(row_count)
            )

        parallel_map(self._spark, write_partition, to_write, at_once=2)
        if to_write != missing:
            return False
        total_rows = sum(
            int(storage.read_text_file(self._spark, self._progress(partition_id)))
            for partition_id in partition_ids
        )
        dataset = PublishedDataset(
            self.zone, self.name, move_keys_first(df, self.keys).schema, total_rows
        )
        self.zone.lake.record(
            Run(process, code, None, plan["version"], plan["started_at"], [dataset])
        )
        return True

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read the completed partitions."""
        paths = [
            self.piece_path(partition_id) for partition_id in self.finished_pieces()
        ]
        return read_csv(self._spark, paths, self.zone.dialect, schema)

    def finished_pieces(self) -> list[int]:
        """Return the sorted IDs of the completed partitions."""
        return sorted(
            int(name)
            for name in storage.list_names(self._spark, self._progress(""))
            if name.isdigit()
        )

    def piece_path(self, partition_id: int) -> str:
        """Return the output folder of a partition."""
        return f"{self.zone.path(self.name)}/piece-{partition_id:04d}"

    @property
    def _spark(self) -> SparkSession:
        return self.zone.lake.spark

    def _progress(self, entry: int | str) -> str:
        return f"{self.zone.path(self.name)}/_progress/{entry}"

    def _cut_keys(self, df: DataFrame) -> Sequence[str]:
        row_count = df.count()
        return KeyRanges.quantiles(
            df, self.keys, row_count, _partition_count(row_count, self.rows_per_piece)
        ).cuts

    def _resume(self, df: DataFrame, new_run: Run) -> dict:
        plan_path = self._progress(_PLAN_FILE)
        file_listing = "\n".join(sorted(df.inputFiles()))
        listing_hash = (
            file_listing and hashlib.sha256(file_listing.encode()).hexdigest()
        )
        if not storage.exists(self._spark, plan_path):
            boundaries = (
                _compute_file_boundaries(df, self.rows_per_piece)
                if listing_hash
                else self._cut_keys(df)
            )
            plan = {
                "version": new_run.version,
                "started_at": new_run.started_at,
                "files": listing_hash,
                "cuts": boundaries,
            }
            storage.create_text_file(self._spark, plan_path, json.dumps(plan))
        plan = json.loads(storage.read_text_file(self._spark, plan_path))
        if plan["files"] != listing_hash:
            raise ValueError(
                f"The landing of {self.name} began with other source files; land these under a new name"
            )
        return plan
