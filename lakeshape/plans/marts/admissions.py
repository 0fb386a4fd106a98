"""Admissions funnel marts: opportunities, enrollments and financial aid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshape.functions.text import non_blank
from lakeshape.operators.aggregates import concat_values_per_key
from lakeshape.operators.joins import semi_join, lookup
from lakeshape.operators.labels import decode_options
from lakeshape.operators.ranking import first_per_key, pivot_slots, top_per_key
from lakeshape.plans.crm import (
    APPROVED,
    GRANTED,
    get_latest_versions,
    filter_active_contacts,
    get_option_labels,
)
from lakeshape.plans.marts.publishing import Mart, publish_mart
from lakeshape.sources.schemas import ACTIVE
from lakeshape.sources.tables import EntitySource

FELLOWSHIP_SLOTS = 3
_SLOT_COLUMN_TEMPLATES = {
    "name": "fellowship{}",
    "kind": "fellowship{}_type",
    "status": "fellowship{}_status",
    "amount": "fellowship{}_amount",
}


def _build_opportunity(tables: EntitySource) -> DataFrame:
    registrations = (
        tables.entity("registration")
        .filter(f"{ACTIVE} AND createdon IS NOT NULL")
        .selectExpr("person_id", "createdon AS registered", "record_id AS registration")
    )
    first_touches = first_per_key(
        registrations, "person_id", ["registered", "registration"]
    )
    contacts = (
        tables.entity("contact")
        .filter(ACTIVE)
        .select("person_id")
        .join(first_touches, "person_id", "left")
    )
    attributed = lookup(
        get_latest_versions(tables.entity("opportunity")),
        contacts,
        "person_id",
        "inner",
        hot=True,
    )
    labels = get_option_labels(tables.entity("stringmap"), "opportunity")
    return decode_options(attributed, labels, ["statuscode"]).selectExpr(
        "opportunity_id",
        "person_id",
        "program_id",
        "offering_id",
        "IF(registered <= createdon, registration, NULL) AS event_reg_id",
        "statuscode AS opportunity_status",
        "start_date AS starting_date",
        "end_date AS ending_date",
        "online_application_date",
        "online_application_progress",
        "initial_contact_category AS opp_initial_contact_category",
        "initial_contact AS opp_initial_contact",
        "createdon AS creation_date",
        "modifiedon AS last_update",
    )


def _build_enrollment(tables: EntitySource) -> DataFrame:
    admissions = filter_active_contacts(
        tables.entity("admission").filter(ACTIVE), tables
    )
    recommender_names = (
        tables.entity("recommender")
        .filter(ACTIVE)
        .select(F.col("parent_id").alias("record_id"), non_blank("name").alias("name"))
    )
    # Filter out rows with a missing or placeholder parent first, to avoid aggregating rows the join would drop.
    recommender_names = semi_join(recommender_names, admissions, "record_id", hot=True)
    recommenders = concat_values_per_key(
        recommender_names, "record_id", "name", "recommenders"
    )
    return admissions.join(recommenders, "record_id", "left").selectExpr(
        "record_id AS enrollment_id",
        "offering_id",
        "person_id",
        "status AS enrollment_status",
        "fee_paid",
        "recommenders",
        "opportunity_id",
        "last_status_change",
        "modifiedon AS last_update",
    )


def get_reportable_aids(tables: EntitySource) -> DataFrame:
    """Return active financial aid records for admissions of active contacts, keyed by ``financial_aid_id``."""
    admissions = filter_active_contacts(tables.entity("admission"), tables).selectExpr(
        "record_id AS parent_id"
    )
    grants = semi_join(tables.entity("grant").filter(ACTIVE), admissions, "parent_id")
    return grants.withColumnRenamed("record_id", "financial_aid_id")


def get_active_fellowships(tables: EntitySource) -> DataFrame:
    """Return active fellowships with their ``financial_aid_id``."""
    return (
        tables.entity("fellowship")
        .filter(ACTIVE)
        .withColumnRenamed("parent_id", "financial_aid_id")
    )


def assign_fellowship_slots(fellowships: DataFrame) -> DataFrame:
    """Return the top fellowships per aid record with their rank as ``slot``: approved first, then newest first."""
    priority = [F.expr(APPROVED).desc(), F.desc_nulls_last("createdon"), "record_id"]
    return top_per_key(
        fellowships, "financial_aid_id", priority, FELLOWSHIP_SLOTS, "slot"
    )


def _build_financial_aid(tables: EntitySource) -> DataFrame:
    fellowships = get_active_fellowships(tables)
    slots = pivot_slots(
        assign_fellowship_slots(fellowships),
        "financial_aid_id",
        "slot",
        FELLOWSHIP_SLOTS,
        _SLOT_COLUMN_TEMPLATES,
    )
    approved_totals = (
        fellowships.filter(APPROVED)
        .groupBy("financial_aid_id")
        .agg(F.sum("amount").alias("approved"))
    )
    return (
        get_reportable_aids(tables)
        .join(slots, "financial_aid_id", "left")
        .join(approved_totals, "financial_aid_id", "left")
        .selectExpr(
            "financial_aid_id",
            "parent_id AS enrollment_id",
            "status AS financial_aid_status",
            f"CAST(IF({GRANTED}, zeroifnull(approved), 0) AS decimal(18,2)) AS amount_granted",
            "revision",
            "direct_award",
            "clause_accepted",
            *slots.columns[1:],
            "last_status_change",
        )
    )


OPPORTUNITY = Mart("CRM", "Opportunity", _build_opportunity)
ENROLLMENT = Mart("CRM", "Enrollment", _build_enrollment)
FINANCIAL_AID = Mart("CRM", "FinancialAid", _build_financial_aid)


def mart_opportunity(
    spark: SparkSession, source: str, lake: str | None = None
) -> DataFrame:
    """Publish the latest version of each opportunity, open or closed, that belongs to an active contact.

    ``event_reg_id`` uses first-touch attribution: it is the contact's earliest active event registration,
    provided that it was created no later than the opportunity.
    """
    return publish_mart(OPPORTUNITY, spark, source, lake)


def mart_enrollment(
    spark: SparkSession, source: str, lake: str | None = None
) -> DataFrame:
    """Publish active admissions of active contacts, with recommenders as a sorted, comma-separated string."""
    return publish_mart(ENROLLMENT, spark, source, lake)


def mart_financial_aid(
    spark: SparkSession, source: str, lake: str | None = None
) -> DataFrame:
    """Publish active financial aid records of active contacts, with up to three fellowships pivoted into columns.

    A record should have at most three fellowships. If it has more, approved ones take priority, then the
    newest; ``amount_granted`` still sums all approved fellowships.
    """
    return publish_mart(FINANCIAL_AID, spark, source, lake)
