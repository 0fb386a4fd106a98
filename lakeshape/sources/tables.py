"""Storage-independent access to collections of named tables."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from threading import Lock
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshape import storage
from lakeshape.sources.schemas import ENTITY_COLUMN, TABLE_BY_ENTITY, TABLES


class EntitySource(Protocol):
    """An input source for transforms, such as source tables or a landed zone of the lake."""

    def entity(self, name: str, *other_entities: str) -> DataFrame:
        """Read an entity and any ``other_entities`` in the same table, cast to their declared types."""


class TableSource(ABC):
    """A collection of named tables. Tables with a registered schema are cast to their declared types."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self._opened: dict[str, DataFrame] = {}
        self._opening: dict[str, Lock] = {}

    @abstractmethod
    def table_names(self) -> list[str]:
        """List the tables that currently exist."""

    @abstractmethod
    def _open(self, name: str, keys: Sequence[str]) -> DataFrame: ...

    def table(self, name: str, keys: Sequence[str] = ()) -> DataFrame:
        """Read a whole table. ``keys`` are the partitioning columns for sources that read by key range."""
        # Opening a table runs a job or plans key ranges, so lock per table and share the result across threads.
        with self._opening.setdefault(name, Lock()):
            if name not in self._opened:
                schema = TABLES.get(name)
                self._opened[name] = (
                    schema.apply(self._open(name, schema.keys))
                    if schema
                    else self._open(name, keys)
                )
            return self._opened[name]

    def entity(self, name: str, *other_entities: str) -> DataFrame:
        """Read the rows of an entity and any ``other_entities`` from the table that contains them."""
        schema = TABLE_BY_ENTITY[name]
        df = self.table(schema.name)
        return (
            df.filter(F.col(ENTITY_COLUMN).isin(name, *other_entities))
            if schema.stacked
            else df
        )


class ParquetFolder(TableSource):
    """A folder in which each table is a file or folder named ``NAME.parquet``."""

    _SUFFIX = ".parquet"

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark)
        self.path = path.rstrip("/")

    def table_names(self) -> list[str]:
        names = storage.list_names(self.spark, self.path)
        return [
            name.removesuffix(self._SUFFIX)
            for name in names
            if name.endswith(self._SUFFIX)
        ]

    def _open(self, name: str, keys: Sequence[str]) -> DataFrame:
        return self.spark.read.parquet(self._path_of(name))

    def replace_table(self, name: str, df: DataFrame) -> None:
        """Overwrite the table with ``df``. A failed write leaves the table unchanged."""
        with storage.drafting(self.spark) as staged_writes:
            df.write.parquet(staged_writes.begin(self._path_of(name)))
        self._opened[name] = self.spark.read.schema(df.schema).parquet(
            self._path_of(name)
        )

    def _path_of(self, name: str) -> str:
        return f"{self.path}/{storage.folder_name(name)}{self._SUFFIX}"


def list_stacked_tables(df: DataFrame, column: str) -> list[str]:
    """Return the sorted, distinct table names in the discriminator ``column`` of a multi-table DataFrame."""
    return sorted(name for (name,) in df.select(column).distinct().collect())
