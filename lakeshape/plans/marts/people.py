"""Marts for CRM contacts and their detail records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshape.functions.academic import count_countries_abroad, split_grade
from lakeshape.operators.columns import conform_schema, rename_columns
from lakeshape.operators.joins import lookup
from lakeshape.operators.labels import decode_options
from lakeshape.operators.ranking import last_per_key
from lakeshape.plans.crm import filter_active_contacts, get_option_labels
from lakeshape.plans.marts.publishing import Mart, publish_mart
from lakeshape.plans.people.careers import (
    get_career_countries,
    compute_experience_totals,
)
from lakeshape.sources.schemas import ACTIVE
from lakeshape.sources.tables import EntitySource


def _get_active_details(tables: EntitySource, entity: str) -> DataFrame:
    return filter_active_contacts(tables.entity(entity).filter(ACTIVE), tables)


def _build_person(tables: EntitySource) -> DataFrame:
    countries = (
        get_career_countries(tables)
        .groupBy("person_id")
        .agg(F.count_distinct("country").alias("countries"))
    )
    contacts = (
        tables.entity("contact")
        .filter(ACTIVE)
        .join(compute_experience_totals(tables), "person_id", "left")
        .join(countries, "person_id", "left")
        .withColumn("visited_countries", count_countries_abroad("countries"))
    )
    labels = get_option_labels(tables.entity("stringmap"), "contact")
    return decode_options(
        contacts, labels, ["gender", "contact_type", "candidate_status"]
    ).selectExpr(
        "person_id",
        "full_name",
        "gender",
        "email_address",
        "telephone",
        "contact_type",
        "candidate_status",
        "interest_type",
        "initial_contact_category",
        "initial_contact",
        "primary_nationality",
        "home_country",
        "mkt_country",
        "mkt_geographical_area",
        "mkt_province",
        "mkt_city",
        "years AS total_years_experience",
        "subjective_classification",
        "communication_language",
        "visited_countries",
        "school_fit",
        "modifiedon AS last_update",
        "createdon AS creation_date",
    )


def _build_event_registration(tables: EntitySource) -> DataFrame:
    registrations = (
        tables.entity("registration")
        .filter(ACTIVE)
        .select("record_id", "person_id", "event_id", "createdon", "status")
    )
    events = (
        tables.entity("event").filter(ACTIVE).withColumnRenamed("record_id", "event_id")
    )
    return lookup(registrations, events, "event_id", "inner").selectExpr(
        "record_id AS event_reg_id",
        "person_id",
        "name AS event_name",
        "start_date AS event_date",
        "createdon AS event_reg_date",
        "category AS event_type",
        "status AS attendance",
        "geographical_area",
        "country",
        "province",
        "city",
        "venue AS location",
    )


def _build_admission_test(tables: EntitySource) -> DataFrame:
    return (
        _get_active_details(tables, "test")
        .select("*", *split_grade("detail", "kind"))
        .selectExpr(
            "record_id AS admission_test_id",
            "person_id",
            "program_id",
            "name AS test_name",
            "kind AS test_grade_type",
            "score",
            "multiscore",
            "literal_grade",
            "min_value",
            "max_value",
            "status AS channel",
            "start_date AS test_date",
            "createdon AS creation_date",
        )
    )


def _build_academic_training(tables: EntitySource) -> DataFrame:
    return _get_active_details(tables, "training").selectExpr(
        "record_id AS academic_training_id",
        "person_id",
        "name AS title",
        "level_name AS education_level",
        "kind AS academic_discipline",
        "organization AS institution",
        "detail AS average_grade",
        "country",
        "city",
        "start_date AS starting_date",
        "end_date AS ending_date",
    )


def _build_language_competence(tables: EntitySource) -> DataFrame:
    key_columns = ["person_id", "name"]
    levels = (
        tables.entity("language")
        .filter(ACTIVE)
        .select(*key_columns, "record_id", "level_number", "level_name")
    )
    # Break ties by lowest record_id; bitwise NOT reverses its sort order.
    highest_levels = last_per_key(
        levels, key_columns, ["level_number", F.bitwise_not("record_id")]
    )
    return filter_active_contacts(highest_levels, tables).selectExpr(
        "record_id AS language_competence_id",
        "person_id",
        "name AS language",
        "level_number",
        "level_name AS level",
    )


def _build_nationality_record(tables: EntitySource) -> DataFrame:
    return _get_active_details(tables, "nationality").selectExpr(
        "record_id AS nationality_record_id",
        "person_id",
        "country AS nationality",
        "kind AS document_type",
        "detail AS document",
    )


def _build_professional_experience(tables: EntitySource) -> DataFrame:
    return tables.entity("experience").selectExpr(
        "record_id AS prof_experience_id",
        "person_id",
        "name AS title",
        "organization",
        "country",
        "city",
        "start_date AS starting_date",
        "end_date AS ending_date",
        "statecode",
    )


def _build_historic_contact(tables: EntitySource) -> DataFrame:
    column_mapping = {
        "record_id": "historic_contact_id",
        "start_date": "initial_date",
        "end_date": "final_date",
        "kind": "contact_type",
        "status": "candidate_status",
    }
    return conform_schema(
        rename_columns(tables.entity("history"), column_mapping),
        """
        historic_contact_id bigint, person_id bigint, initial_date date, final_date date, contact_type string,
        candidate_status string, geographical_area string, country string, province string
        """,
    )


PERSON = Mart("CRM", "Person", _build_person)
EVENT_REGISTRATION = Mart("CRM", "EventRegistration", _build_event_registration)
ADMISSION_TEST = Mart("CRM", "AdmissionTest", _build_admission_test)
ACADEMIC_TRAINING = Mart("CRM", "AcademicTraining", _build_academic_training)
LANGUAGE_COMPETENCE = Mart("CRM", "LanguageCompetence", _build_language_competence)
NATIONALITY_RECORD = Mart("CRM", "NationalityRecord", _build_nationality_record)
PROFESSIONAL_EXPERIENCE = Mart(
    "CRM", "ProfessionalExperience", _build_professional_experience
)
HISTORIC_CONTACT = Mart("CRM", "HistoricContact", _build_historic_contact)


def mart_person(spark: SparkSession, source: str, lake: str | None = None) -> DataFrame:
    """Publish active contacts with option labels, non-overlapping years of experience and visited country count."""
    return publish_mart(PERSON, spark, source, lake)


def mart_event_registration(
    spark: SparkSession, source: str, lake: str | None = None
) -> DataFrame:
    """Publish active registrations for active events, regardless of contact status or attendance."""
    return publish_mart(EVENT_REGISTRATION, spark, source, lake)


def mart_admission_test(
    spark: SparkSession, source: str, lake: str | None = None
) -> DataFrame:
    """Publish active admission tests of active contacts, parsing results into score, multiscore or literal grade."""
    return publish_mart(ADMISSION_TEST, spark, source, lake)


def mart_academic_training(
    spark: SparkSession, source: str, lake: str | None = None
) -> DataFrame:
    """Publish active education records of active contacts, leaving the grade as free text."""
    return publish_mart(ACADEMIC_TRAINING, spark, source, lake)


def mart_language_competence(
    spark: SparkSession, source: str, lake: str | None = None
) -> DataFrame:
    """Publish the highest active proficiency level per active contact and language."""
    return publish_mart(LANGUAGE_COMPETENCE, spark, source, lake)


def mart_nationality_record(
    spark: SparkSession, source: str, lake: str | None = None
) -> DataFrame:
    """Publish active nationality records of active contacts, with their identity documents."""
    return publish_mart(NATIONALITY_RECORD, spark, source, lake)


def mart_professional_experience(
    spark: SparkSession, source: str, lake: str | None = None
) -> DataFrame:
    """Publish all employment records without filtering or cleaning."""
    return publish_mart(PROFESSIONAL_EXPERIENCE, spark, source, lake)


def mart_historic_contact(
    spark: SparkSession, source: str, lake: str | None = None
) -> DataFrame:
    """Publish each contact's type and status history; columns missing from the source are null."""
    return publish_mart(HISTORIC_CONTACT, spark, source, lake)
