"""Ingest CRM entities into the landing zone."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshape.operators.columns import literal_table, union_all
from lakeshape.plans.landing.entities import (
    EntitySpec,
    load_entity_specs,
    count_source_rows,
    land_entities,
)
from lakeshape.sources import open_tables
from lakeshape.sources.lake import Lake, Run
from lakeshape.sources.tables import TableSource

_CHECKED_CONTACT_COLUMNS = (
    "person_id",
    "full_name",
    "gender",
    "email_address",
    "telephone",
    "mkt_city",
    "school_fit",
    "description",
    "modifiedon",
)


def land_crm(tables: TableSource, specs: Sequence[EntitySpec], lake: Lake) -> Run:
    """Write CRM entities to the landing zone in a single run."""
    with lake.run("Landing of CRM entities", "ingest_crm_entities") as run:
        land_entities(tables, specs, lake.landing("crm"), run)
    return run


def ingest_crm_entities(
    spark: SparkSession,
    source: str,
    lake: str | None = None,
    entities: Sequence[str] | None = None,
) -> DataFrame:
    """Ingest all or selected CRM entities, applying each entity's configured filter.

    Returns the source row count, landed row count and landed distinct key count for each entity.
    """
    tables = open_tables(spark, source)
    specs = load_entity_specs(spark, "crm", entities)
    landed = {
        output.dataset: output
        for output in land_crm(tables, specs, Lake.open(spark, lake)).published
    }
    key_dfs = [
        landed[spec.name]
        .read()
        .select(
            F.lit(spec.name).alias("entity"),
            F.to_json(F.struct(*spec.keys)).alias("key"),
        )
        for spec in specs
    ]
    landed_counts = (
        union_all(key_dfs)
        .groupBy("entity")
        .agg(
            F.count("*").alias("landed_rows"),
            F.count_distinct("key").alias("landed_keys"),
        )
    )
    names = literal_table(
        spark, [{"entity": spec.name} for spec in specs], "entity string"
    )
    return (
        names.join(count_source_rows(tables, specs), "entity", "left")
        .join(landed_counts, "entity", "left")
        .fillna(0)
    )


def csv_append_sink(
    spark: SparkSession,
    source: str,
    lake: str | None = None,
    cutoffs: Sequence[str] = ("2015-01-01", "2016-01-01"),
) -> DataFrame:
    """Backfill the opportunity version log one period at a time and return it.

    The first period overwrites the dataset. Later periods append new files with their own headers, so
    existing files are not modified and no header row ends up in the data.
    """
    versions = (
        open_tables(spark, source)
        .entity("opportunity")
        .select(
            "opportunity_id",
            "modifiedon",
            "person_id",
            "program_id",
            "statecode",
            "start_date",
            "initial_contact",
        )
    )
    target = Lake.open(spark, lake)
    with target.run("Backfill of opportunity versions", "csv_append_sink") as run:
        for start, end in pairwise([None, *sorted(cutoffs), None]):
            period_df = (
                versions.filter(F.col("modifiedon") >= start) if start else versions
            )
            period_df = (
                period_df.filter(F.col("modifiedon") < end) if end else period_df
            )
            version_log = run.publish(
                target.landing("crm"),
                "opportunity_log",
                period_df,
                append=start is not None,
            )
    return version_log.read()


def csv_lake_round_trip(
    spark: SparkSession,
    source: str,
    lake: str | None = None,
    columns: Sequence[str] = _CHECKED_CONTACT_COLUMNS,
) -> DataFrame:
    """Land the active contacts and read ``columns`` back from the files, by name and with their declared types.

    Every transform of landed data uses this read path. It is lossless, except that empty strings become null.
    """
    target = Lake.open(spark, lake)
    land_crm(
        open_tables(spark, source), load_entity_specs(spark, "crm", ["contact"]), target
    )
    return target.landing("crm").entity("contact").select(*columns)
