"""Data lake layout: zones of CSV datasets and a manifest recording which run published each dataset.

::

    ROOT/landing/crm/contact/       raw entities, per source system
    ROOT/process/crm/Program/       cleaned and joined datasets
    ROOT/tables/marketing/          Parquet tables: loads, rejects and current-state tables
    ROOT/manifest/RUN.json          one row per dataset of a completed run
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeshape import storage
from lakeshape.operators.columns import move_keys_first, union_all
from lakeshape.session import get_setting
from lakeshape.sources.csv_files import (
    PIPE_QUOTED,
    ROWS_PER_FILE,
    Dialect,
    read_csv,
    write_csv,
)
from lakeshape.sources.schemas import TABLE_BY_ENTITY
from lakeshape.sources.tables import ParquetFolder

log = logging.getLogger(__name__)

MANIFEST_SCHEMA = """
    zone string, system string, dataset string, row_count bigint, process string, version string, code string,
    started_at timestamp_ntz, finished_at timestamp_ntz
"""


def utc_now() -> str:
    """Return the current UTC time as an ISO 8601 string without an offset."""
    return datetime.now(UTC).replace(tzinfo=None).isoformat(timespec="microseconds")


@dataclass(frozen=True)
class Zone:
    """A source system's datasets at one pipeline stage. Dataset folder names start with ``prefix``."""

    lake: Lake
    name: str
    system: str
    dialect: Dialect
    prefix: str = ""

    @property
    def folder(self) -> str:
        """The folder that contains the zone's datasets."""
        return self.lake.path(self.name, self.system)

    def path(self, dataset: str) -> str:
        """Return the dataset's folder path."""
        return f"{self.folder}/{self.prefix}{storage.folder_name(dataset)}"

    def read(self, dataset: str) -> DataFrame:
        """Read a dataset as string columns named from its header."""
        return read_csv(self.lake.spark, self.path(dataset), self.dialect)

    def entity(self, name: str, *other_names: str) -> DataFrame:
        """Read and union the landed entities ``name`` and ``other_names``, applying declared types by column name."""
        return TABLE_BY_ENTITY[name].apply(
            union_all([self.read(dataset) for dataset in (name, *other_names)])
        )


@dataclass(frozen=True)
class PublishedDataset:
    """A dataset written by a run."""

    zone: Zone
    dataset: str
    schema: StructType
    rows: int

    def read(self, keep_empty: bool = False) -> DataFrame:
        """Read the dataset. ``keep_empty`` preserves empty strings, so the rows exactly match those written."""
        zone = self.zone
        return read_csv(
            zone.lake.spark,
            zone.path(self.dataset),
            zone.dialect,
            self.schema,
            keep_empty,
        )


@dataclass
class Run:
    """A job execution: ``process`` is the description, ``code`` the job name and ``version`` the run ID.

    Overwrites are staged and become readable once the run completes.
    """

    process: str
    code: str
    drafts: storage.StagedWrites | None = None
    version: str = field(default_factory=lambda: str(uuid.uuid4()))
    started_at: str = field(default_factory=utc_now)
    published: list[PublishedDataset] = field(default_factory=list)

    def publish(
        self,
        zone: Zone,
        dataset: str,
        df: DataFrame,
        keys: Sequence[str] = (),
        append: bool = False,
        max_rows_per_file: int = ROWS_PER_FILE,
    ) -> PublishedDataset:
        """Overwrite or append to a dataset with ``df``, placing the key columns first."""
        df = move_keys_first(df, keys) if keys else df
        path = (self.drafts.current if append else self.drafts.begin)(
            zone.path(dataset)
        )
        row_count = write_csv(df, path, zone.dialect, append, max_rows_per_file)
        log.info(
            "Run %s wrote %d rows to %s", self.version, row_count, zone.path(dataset)
        )
        result = PublishedDataset(zone, dataset, df.schema, row_count)
        self.published.append(result)
        return result

    def lineage(self) -> dict[str, Column]:
        """Return the lineage columns that link individual rows or files to this run."""
        string_columns = {
            "process": F.lit(self.process),
            "version": F.lit(self.version),
            "code": F.lit(self.code),
        }
        return string_columns | {
            "started_at": F.lit(self.started_at).cast("timestamp_ntz")
        }

    def publish_single_file(
        self, zone: Zone, dataset: str, df: DataFrame
    ) -> PublishedDataset:
        """Overwrite a dataset with a single file. The write runs in one task, so use it only for small results."""
        return self.publish(zone, dataset, df.repartition(1), max_rows_per_file=0)


@dataclass(frozen=True)
class Lake:
    """A data lake whose zones, tables and manifest are stored under one root folder."""

    spark: SparkSession
    root: str

    @classmethod
    def open(cls, spark: SparkSession, root: str | None = None) -> Lake:
        """The lake at ``root``, else at ``spark.lakeshape.root``, else a new one in the shared folder."""
        return cls(
            spark,
            (
                root
                or get_setting(spark, "root")
                or storage.new_scratch_path(spark, "lake")
            ).rstrip("/"),
        )

    def path(self, *segments: str) -> str:
        """Build a path under the lake root, escaping special characters in ``segments``."""
        return "/".join([self.root, *map(storage.folder_name, segments)])

    def landing(
        self, system: str, dialect: Dialect = PIPE_QUOTED, prefix: str = ""
    ) -> Zone:
        """Return the landing zone for a source system's raw entities."""
        return Zone(self, "landing", system, dialect, prefix)

    def process(self, system: str, dialect: Dialect = PIPE_QUOTED) -> Zone:
        """Return the process zone for datasets derived from a source system."""
        return Zone(self, "process", system, dialect)

    def tables(self, subject: str) -> ParquetFolder:
        """Return the lake's Parquet tables for a subject area."""
        return ParquetFolder(self.spark, self.path("tables", subject))

    @contextmanager
    def run(self, process: str, code: str) -> Iterator[Run]:
        """Yield a run, then commit its staged writes and record it in the manifest if the block succeeds."""
        with storage.drafting(self.spark) as staged_writes:
            run = Run(process, code, staged_writes)
            yield run
        self.record(run)

    def record(self, run: Run) -> None:
        """Record a completed run in the manifest. This is idempotent.

        Each run writes its own file, so concurrent runs never overwrite each other's rows.
        """
        path = self.path("manifest", f"{run.version}.json")
        if storage.exists(self.spark, path):
            return
        lineage = {
            "process": run.process,
            "version": run.version,
            "code": run.code,
            "started_at": run.started_at,
            "finished_at": utc_now(),
        }
        rows = (
            {
                "zone": output.zone.name,
                "system": output.zone.system,
                "dataset": output.dataset,
                "row_count": output.rows,
            }
            for output in run.published
        )
        storage.create_text_file(
            self.spark, path, "".join(json.dumps(row | lineage) + "\n" for row in rows)
        )

    def manifest(self) -> DataFrame:
        """Read the manifest, which has one row per dataset and completed run."""
        path = self.path("manifest")
        return self.spark.read.json(
            [path] if storage.exists(self.spark, path) else [], MANIFEST_SCHEMA
        )
