"""Dump the music store database to the landing zone."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshape import storage
from lakeshape.operators.columns import conform_schema, quoted, union_all
from lakeshape.parallel import parallel_map
from lakeshape.sources import open_tables
from lakeshape.sources.csv_files import DOUBLE_QUOTED
from lakeshape.sources.lake import Lake, PublishedDataset, Zone
from lakeshape.sources.schemas import ENTITY_COLUMN, STORE, STORE_COLUMNS
from lakeshape.sources.tables import TableSource

# SQLite internal metadata tables.
SYSTEM_TABLES = ("sqlite_sequence", "sqlite_stat1")


def get_dump_zone(lake: Lake) -> Zone:
    """Return the landing zone for the store dump, which has one ``table=NAME`` folder per table."""
    return lake.landing("store", DOUBLE_QUOTED, prefix="table=")


@dataclass(frozen=True)
class StoreDump:
    """Entity source backed by the store dump in the lake. Tables missing from the source are read as empty."""

    lake: Lake

    def entity(self, name: str, *other_names: str) -> DataFrame:
        """Return the union of the dumped tables ``name`` and ``other_names``, cast to their declared types."""
        spark = self.lake.spark
        zone = get_dump_zone(self.lake)
        if not storage.exists(spark, zone.folder):
            raise FileNotFoundError(f"The store has not been dumped to {zone.folder}")
        dfs = [
            zone.entity(table)
            for table in (name, *other_names)
            if storage.exists(spark, zone.path(table))
        ]
        return union_all(
            [conform_schema(df, STORE.columns) for df in dfs or [spark.range(0)]]
        )


def _split_by_entity(df: DataFrame) -> dict[str, DataFrame]:
    """Split a stacked table by entity, keeping each entity's declared columns and any others with non-null values."""
    columns = df.drop(ENTITY_COLUMN).columns
    non_null_counts = df.groupBy(ENTITY_COLUMN).agg(
        *(F.count(quoted(column)).alias(column) for column in columns)
    )
    tables = {}
    for counts in non_null_counts.collect():
        name = counts[ENTITY_COLUMN]
        entity_cols = [
            quoted(column)
            for column in columns
            if counts[column] or column in STORE_COLUMNS.get(name, ())
        ]
        tables[name] = df.filter(F.col(ENTITY_COLUMN) == name).select(entity_cols)
    return tables


def dump_tables(
    tables: TableSource, lake: Lake, skip: Collection[str] = SYSTEM_TABLES
) -> list[PublishedDataset]:
    """Dump each discovered table unchanged to a dataset of the same name, and remove the dumps of dropped tables.

    If the source stacks the store's tables in a single table, it is split by entity first.
    """
    names, get_table, zone = tables.table_names(), tables.table, get_dump_zone(lake)
    if STORE.name in names:
        entity_dfs = _split_by_entity(tables.table(STORE.name))
        names, get_table = sorted(entity_dfs), entity_dfs.get
    with lake.run("Dump of the store database", "dump_store_database") as run:
        for existing_name in storage.list_names(lake.spark, zone.folder):
            if existing_name.startswith(zone.prefix):
                run.drafts.begin(f"{zone.folder}/{existing_name}")
        names_to_dump = [name for name in names if name not in skip]
        parallel_map(
            lake.spark,
            lambda name: run.publish(zone, name, get_table(name)),
            names_to_dump,
        )
        storage.create_folder(lake.spark, zone.folder)
    return run.published


def dump_store_database(
    spark: SparkSession, source: str, lake: str | None = None
) -> DataFrame:
    """Discover and dump the store's tables, and return control totals computed from each dump."""
    dumps = dump_tables(open_tables(spark, source), Lake.open(spark, lake))
    table_dfs = [
        dump.read().withColumn("table_name", F.lit(dump.dataset)) for dump in dumps
    ] or [spark.range(0)]
    combined_df = union_all(
        [
            conform_schema(df, "table_name string, row_id bigint, name string")
            for df in table_dfs
        ]
    )
    return combined_df.groupBy("table_name").agg(
        F.count("*").alias("dumped_rows"),
        F.count_distinct("row_id").alias("distinct_ids"),
        F.max("row_id").alias("max_id"),
        F.sum(F.zeroifnull(F.length("name"))).alias("name_chars"),
    )
