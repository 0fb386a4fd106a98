"""Mart definition and publishing helpers."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lakeshape.parallel import parallel_map
from lakeshape.sources import open_tables
from lakeshape.sources.lake import Lake, PublishedDataset
from lakeshape.sources.tables import EntitySource


@dataclass(frozen=True)
class Mart:
    """A dataset named ``SYSTEM.name``. ``build`` returns the key column first; ``key_header`` renames it on write."""

    system: str
    name: str
    build: Callable[[EntitySource], DataFrame]
    key_header: str | None = None

    @property
    def dataset(self) -> str:
        """The name of the mart's output directory."""
        return f"{self.system}.{self.name}"

    def rows_to_publish(self, tables: EntitySource) -> DataFrame:
        """Build the mart, renaming its key column to ``key_header`` if set."""
        df = self.build(tables)
        return (
            df.withColumnRenamed(df.columns[0], self.key_header)
            if self.key_header
            else df
        )


def publish_marts(
    marts: Sequence[Mart],
    job_code: str,
    spark: SparkSession,
    source: str,
    lake: str | None,
) -> list[PublishedDataset]:
    """Build and overwrite marts in parallel, as a single run of the job ``job_code``."""
    tables = open_tables(spark, source)
    target = Lake.open(spark, lake)
    with target.run("Export of admissions marts", job_code) as run:

        def publish(mart: Mart) -> PublishedDataset:
            return run.publish(
                target.process(mart.system.lower()),
                mart.dataset,
                mart.rows_to_publish(tables),
            )

        return parallel_map(spark, publish, marts)


def publish_mart(
    mart: Mart, spark: SparkSession, source: str, lake: str | None
) -> DataFrame:
    """Publish one mart and read it back, so that downstream actions don't recompute it."""
    (published,) = publish_marts(
        [mart], f"export_{mart.system.lower()}_marts", spark, source, lake
    )
    return published.read(keep_empty=True)
