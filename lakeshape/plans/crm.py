"""Business rules shared by the CRM marts and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshape.operators.joins import semi_join
from lakeshape.operators.ranking import last_per_key
from lakeshape.sources.schemas import ACTIVE
from lakeshape.sources.tables import EntitySource

# CRM language ids.
ENGLISH, SPANISH = 1033, 3082

# Opportunity states. Unlike other entities, opportunities have no inactive state.
OPEN = "statecode = 0"
WON = "statecode = 1"
LOST = "statecode = 2"

# Statuses that indicate a payout, for financial aid and fellowships respectively.
GRANTED = "status <=> 'Granted'"
APPROVED = "status <=> 'Approved'"

# Event registration status that indicates attendance.
ATTENDED = "status <=> 'Confirmed attendance'"


def filter_active_contacts(df: DataFrame, tables: EntitySource) -> DataFrame:
    """Return the rows whose ``person_id`` belongs to an active contact."""
    return semi_join(df, tables.entity("contact").filter(ACTIVE), "person_id")


def get_latest_versions(opportunities: DataFrame, *columns: str) -> DataFrame:
    """Return the latest version of each opportunity, with ``columns`` if given or all columns otherwise.

    Opportunities are extracted from a live source, so one id can have multiple versions and exact duplicates.
    """
    versions = (
        opportunities.select("opportunity_id", "modifiedon", *columns)
        if columns
        else opportunities
    )
    return last_per_key(versions, "opportunity_id", ["modifiedon"])


def get_option_labels(
    stringmap: DataFrame, object_name: str, language_id: int = ENGLISH
) -> DataFrame:
    """Return the ``attribute``, ``code`` and ``label`` for an object's coded columns in the given language."""
    options = stringmap.filter(
        (F.col("objecttypecode") == object_name) & (F.col("langid") == language_id)
    )
    return options.selectExpr(
        "attributename AS attribute", "attributevalue AS code", "value AS label"
    )
