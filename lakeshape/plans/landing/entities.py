"""Config-driven ingestion of entities into the landing zone."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshape.operators.columns import union_all
from lakeshape.parallel import parallel_map
from lakeshape.plans.choices import choose, configured_listing
from lakeshape.sources.lake import PublishedDataset, Run, Zone
from lakeshape.sources.schemas import ENTITY_COLUMN
from lakeshape.sources.tables import TableSource


@dataclass(frozen=True)
class EntitySpec:
    """Ingestion config for the dataset ``name``: source table, key columns, and an optional entity and SQL filter."""

    name: str
    table: str
    keys: Sequence[str]
    entity: str | None = None
    filter: str = "true"

    def owns_row(self) -> Column:
        """Return a predicate matching this entity's rows in the source table, ignoring ``filter``."""
        return F.col(ENTITY_COLUMN) == self.entity if self.entity else F.lit(True)

    def rows_to_land(self, tables: TableSource) -> DataFrame:
        """Return this entity's rows that match ``filter``."""
        return (
            tables.table(self.table, self.keys)
            .filter(self.owns_row())
            .filter(self.filter)
        )


def load_entity_specs(
    spark: SparkSession, system: str, selected: Sequence[str] | None = None
) -> list[EntitySpec]:
    """Load the specs for all of a source system's entities, or only the ``selected`` ones.

    Reads the TOML file set in ``spark.lakeshape.entities.SYSTEM``, falling back to the built-in file.
    """
    configs = configured_listing(
        spark, f"entities.{system}", __package__, f"{system}_entities.toml"
    )
    return [EntitySpec(name, **configs[name]) for name in choose(configs, selected)]


def land_entities(
    tables: TableSource, specs: Sequence[EntitySpec], zone: Zone, run: Run
) -> list[PublishedDataset]:
    """Write the entities to ``zone`` in parallel, overwriting each entity's folder."""

    def land_entity(spec: EntitySpec) -> PublishedDataset:
        return run.publish(zone, spec.name, spec.rows_to_land(tables), spec.keys)

    return parallel_map(tables.spark, land_entity, specs)


def count_source_rows(tables: TableSource, specs: Sequence[EntitySpec]) -> DataFrame:
    """Count unfiltered ``source_rows`` per ``entity``, scanning each table once. Empty entities are omitted."""
    entity_dfs = []
    for table in {spec.table for spec in specs}:
        name_exprs = [
            F.when(spec.owns_row(), spec.name) for spec in specs if spec.table == table
        ]
        entity_dfs.append(
            tables.table(table).select(F.explode(F.array(*name_exprs)).alias("entity"))
        )
    return (
        union_all(entity_dfs)
        .dropna()
        .groupBy("entity")
        .agg(F.count("*").alias("source_rows"))
    )
