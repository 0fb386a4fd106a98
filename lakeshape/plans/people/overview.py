"""A summary of CRM and online application data, with one row per person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshape.operators.aggregates import money_total
from lakeshape.operators.columns import union_all
from lakeshape.operators.joins import semi_join, lookup
from lakeshape.plans.crm import APPROVED, ATTENDED, GRANTED, WON, get_latest_versions
from lakeshape.plans.people.identity import link_applicants_to_contacts
from lakeshape.sources import open_tables
from lakeshape.sources.schemas import ACTIVE
from lakeshape.sources.tables import EntitySource

_COUNT_COLUMNS = (
    "events_attended",
    "opportunities",
    "won",
    "online_applications",
    "enrollments",
)


def _get_attendances(tables: EntitySource) -> DataFrame:
    events = tables.entity("event").filter(ACTIVE).selectExpr("record_id AS event_id")
    attended = semi_join(
        tables.entity("registration").filter(f"{ACTIVE} AND {ATTENDED}"),
        events,
        "event_id",
    )
    return attended.select("person_id", "event_id").distinct()


def _get_granted_amounts(tables: EntitySource) -> DataFrame:
    admissions = tables.entity("admission").selectExpr(
        "record_id AS parent_id", "person_id"
    )
    grants = (
        tables.entity("grant")
        .filter(f"{ACTIVE} AND {GRANTED}")
        .selectExpr("record_id AS grant_id", "parent_id")
    )
    approved_fellowships = tables.entity("fellowship").filter(
        f"{ACTIVE} AND {APPROVED}"
    )
    amounts = approved_fellowships.selectExpr("parent_id AS grant_id", "amount")
    return lookup(
        amounts, lookup(grants, admissions, "parent_id", "inner"), "grant_id", "inner"
    )


def person_overview(spark: SparkSession, source: str) -> DataFrame:
    """Summarize each active person's events attended, opportunities, wins, applications, enrollments and aid granted.

    The sources are unioned and aggregated once, which avoids join fan-out inflating the metrics.
    """
    tables = open_tables(spark, source)
    latest_opportunities = get_latest_versions(
        tables.entity("opportunity"), "person_id", "statecode"
    )
    applications = link_applicants_to_contacts(
        tables.entity("applicant").filter("application_num IS NOT NULL"), tables
    )
    facts = [
        tables.entity("contact")
        .filter(ACTIVE)
        .selectExpr("person_id", "true AS active"),
        _get_attendances(tables).selectExpr("person_id", "true AS events_attended"),
        latest_opportunities.selectExpr(
            "person_id", "true AS opportunities", f"{WON} AS won"
        ),
        applications.selectExpr("person_id", "true AS online_applications"),
        tables.entity("admission")
        .filter(ACTIVE)
        .selectExpr("person_id", "true AS enrollments"),
        _get_granted_amounts(tables).select("person_id", "amount"),
    ]
    metrics = [
        *(F.count_if(name).alias(name) for name in _COUNT_COLUMNS),
        money_total("amount").alias("aid_granted"),
    ]
    totals = (
        union_all(facts, fill_missing=True)
        .groupBy("person_id")
        .agg(*metrics, F.bool_or("active").alias("listed"))
    )
    return totals.filter("listed").drop("listed")
