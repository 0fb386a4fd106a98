"""Incremental upserts and change detection for opportunity extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeshape.operators.changes import diff_snapshots
from lakeshape.plans.crm import get_latest_versions
from lakeshape.sources import open_tables
from lakeshape.sources.lake import Lake
from lakeshape.sources.schemas import OPPORTUNITY
from lakeshape.sources.stored_table import KeyedTable

STORED_COLUMNS = (
    "opportunity_id",
    "person_id",
    "program_id",
    "offering_id",
    "statecode",
    "statuscode",
    "end_date",
    "online_application_progress",
    "createdon",
    "modifiedon",
)

CHANGE_DETECTION_COLUMNS = (
    "end_date",
    "offering_id",
    "online_application_progress",
    "program_id",
    "statecode",
    "statuscode",
)


def current_opportunities(lake: Lake) -> KeyedTable:
    """Return the lake table that stores the latest version of each opportunity."""
    schema = StructType([OPPORTUNITY.struct[name] for name in STORED_COLUMNS])
    return KeyedTable(
        lake.spark,
        lake.path("tables", "crm", "opportunities"),
        schema,
        OPPORTUNITY.keys,
        "modifiedon",
    )


def merge_opportunities(
    spark: SparkSession, source: str, lake: str | None = None
) -> DataFrame:
    """Upsert the extract in ``source`` into the lake's current opportunities table and return its contents.

    Extracts may overlap, arrive late or be replayed: a stored row is only replaced by a newer version.
    """
    target_table = current_opportunities(Lake.open(spark, lake))
    target_table.merge(open_tables(spark, source).entity("opportunity"))
    return target_table.read()


def opportunity_snapshot_diff(
    spark: SparkSession, source: str, since: str = "2016-01-01"
) -> DataFrame:
    """Classify opportunities as new, changed or unchanged since a date, and list the tracked columns that changed."""
    versions = open_tables(spark, source).entity("opportunity")
    old_snapshot = get_latest_versions(
        versions.filter(F.col("modifiedon") < since), *CHANGE_DETECTION_COLUMNS
    )
    new_snapshot = get_latest_versions(versions, *CHANGE_DETECTION_COLUMNS)
    return diff_snapshots(
        old_snapshot, new_snapshot, "opportunity_id", CHANGE_DETECTION_COLUMNS
    ).selectExpr(
        "opportunity_id",
        "change_type",
        "changed_columns",
        "old.statecode AS old_statecode",
        "new.statecode AS new_statecode",
    )
