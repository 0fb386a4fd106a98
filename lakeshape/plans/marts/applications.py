"""Online application (OA) marts. Unlike the CRM marts, these do not filter out any people."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshape.functions.academic import count_countries_abroad
from lakeshape.functions.keys import country_key
from lakeshape.functions.lists import coalesce_empty_array
from lakeshape.functions.text import non_blank, strip
from lakeshape.operators.columns import union_all
from lakeshape.operators.joins import flag_matching
from lakeshape.plans.marts.publishing import Mart, publish_mart, publish_marts
from lakeshape.sources.tables import EntitySource


def _format_recommender(letter: Column) -> Column:
    """Format a recommender as 'name, job title, place', skipping missing fields."""
    return F.concat_ws(
        ", ", *(non_blank(letter[field]) for field in ("name", "job_title", "place"))
    )


def _build_person(tables: EntitySource) -> DataFrame:
    letters = F.array_compact(coalesce_empty_array("letters"))
    named_letters = F.filter("letters", lambda letter: strip(letter["name"]) != "")
    recommenders = F.array_join(F.transform(named_letters, _format_recommender), "; ")
    countries = F.concat(
        coalesce_empty_array("trainings.country"),
        coalesce_empty_array("experiences.country"),
    )
    distinct_countries = F.array_distinct(
        F.array_compact(F.transform(countries, country_key))
    )
    return tables.entity("applicant").select(
        "person_id_oa",
        "full_name",
        "email_address",
        "telephone",
        "home_country",
        "years_of_experience",
        "registration_date",
        "last_update",
        "transferred_to_crm",
        count_countries_abroad(F.array_size(distinct_countries)).alias(
            "visited_countries"
        ),
        (F.array_size(letters) > 0).alias("recommended_oa"),
        F.nullif(recommenders, F.lit("")).alias("recommenders_oa"),
    )


def _build_application(tables: EntitySource) -> DataFrame:
    applications = (
        tables.entity("applicant")
        .filter("application_num IS NOT NULL")
        .selectExpr(
            "application_num AS online_application_num",
            "person_id_oa",
            "opportunity_id",
            "program_id",
            "offering_id",
            "enrollment_id",
            "progress",
            "transferred_to_crm",
            "remarks",
            "price",
            "last_update",
        )
    )
    admissions = tables.entity("admission").selectExpr("record_id AS enrollment_id")
    flagged = flag_matching(
        applications,
        tables.entity("opportunity"),
        "opportunity_id",
        "opportunity_linked",
    )
    return flag_matching(flagged, admissions, "enrollment_id", "enrollment_linked")


def _build_details(list_name: str, tables: EntitySource) -> DataFrame:
    return (
        tables.entity("applicant")
        .select(
            "person_id_oa",
            "transferred_to_crm",
            F.posexplode(list_name).alias("list_index", "detail"),
        )
        .filter("detail IS NOT NULL")
        .select("detail.*", "person_id_oa", "list_index", "transferred_to_crm")
    )


PERSON = Mart("OA", "Person", _build_person, "PersonIdOA")
APPLICATION = Mart(
    "OA", "OnlineApplication", _build_application, "OnlineApplicationNum"
)
DETAIL_MARTS = (
    Mart(
        "OA",
        "AcademicTraining",
        partial(_build_details, "trainings"),
        "AcademicTrainingNum",
    ),
    Mart(
        "OA",
        "ProfessionalExperience",
        partial(_build_details, "experiences"),
        "ProfessionalExperienceNum",
    ),
    Mart("OA", "AdmissionTest", partial(_build_details, "tests"), "TestNumber"),
    Mart(
        "OA",
        "LanguageCompetence",
        partial(_build_details, "languages"),
        "LanguageCompetenceIdOA",
    ),
    Mart(
        "OA",
        "NationalityRecord",
        partial(_build_details, "nationalities"),
        "NationalityRecordIdOA",
    ),
    Mart(
        "OA",
        "AppliedInstitution",
        partial(_build_details, "institutions"),
        "AppliedInstitutionNum",
    ),
)


def mart_oa_person(
    spark: SparkSession, source: str, lake: str | None = None
) -> DataFrame:
    """Publish all applicants with their visited country count, recommendation flag and recommender list.

    The flag and the list are separate columns because some letters have no recommender name.
    """
    return publish_mart(PERSON, spark, source, lake).withColumnRenamed(
        PERSON.key_header, "person_id_oa"
    )


def mart_oa_application(
    spark: SparkSession, source: str, lake: str | None = None
) -> DataFrame:
    """Publish all started applications, flagging whether their opportunity and enrollment exist in the CRM."""
    published = publish_mart(APPLICATION, spark, source, lake)
    return published.withColumnRenamed(APPLICATION.key_header, "online_application_num")


def mart_oa_details(
    spark: SparkSession, source: str, lake: str | None = None
) -> DataFrame:
    """Explode the form's six detail arrays, publish each as its own mart, and return their union."""
    published = publish_marts(DETAIL_MARTS, "export_oa_marts", spark, source, lake)
    mart_dfs = [
        output.read(keep_empty=True)
        .withColumnRenamed(mart.key_header, "num")
        .withColumn("mart", F.lit(mart.name))
        for mart, output in zip(DETAIL_MARTS, published, strict=True)
    ]
    return union_all(mart_dfs, fill_missing=True).select(
        "mart",
        "person_id_oa",
        "list_index",
        "num",
        "name",
        "organization",
        "country",
        "start_date",
        "end_date",
        "score",
        "level_number",
        "document",
        "area",
        "transferred_to_crm",
    )
