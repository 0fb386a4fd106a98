"""Catalog marts: programs, their schools and their offerings."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshape.functions.academic import academic_year, parse_intake, season
from lakeshape.operators.joins import anti_join, semi_join, lookup, resolve_bridge_table
from lakeshape.operators.labels import decode_enum, decode_options
from lakeshape.plans.crm import get_option_labels
from lakeshape.plans.marts.publishing import Mart, publish_mart
from lakeshape.session import get_setting
from lakeshape.sources.schemas import ACTIVE
from lakeshape.sources.tables import EntitySource

# Some programs exist only for CRM bookkeeping. A program with a null flag is treated as real.
IS_FICTITIOUS = "untrueprogram <=> 1"

STATES = {0: "Active", 1: "Inactive"}

DEFAULT_DEADLINE_DAYS = 30


def _get_real_programs(tables: EntitySource) -> DataFrame:
    return (
        tables.entity("program")
        .filter(f"NOT ({IS_FICTITIOUS})")
        .withColumnRenamed("programid", "program_id")
    )


def _build_program(tables: EntitySource) -> DataFrame:
    types = tables.entity("programtype").selectExpr(
        "record_id AS programtypeid", "category", "name AS program_type"
    )
    groups = tables.entity("agrupation").selectExpr(
        "record_id AS agrupationid", "name AS program_group"
    )
    programs = lookup(
        lookup(_get_real_programs(tables), types, "programtypeid"),
        groups,
        "agrupationid",
    )
    labels = get_option_labels(tables.entity("stringmap"), "program")
    return decode_options(
        programs, labels, ["academiccatalog", "comercialcatalog", "commercialized"]
    ).selectExpr(
        "program_id",
        "longname AS name",
        "shortname AS short_name",
        "category",
        "program_type",
        "program_group",
        "format_displayname AS format",
        "languageidname AS language",
        "academiccatalog AS in_academic_catalog",
        "comercialcatalog AS in_commercial_catalog",
        "statecode_displayname AS status",
        "commercialized",
    )


def _build_program_schools(tables: EntitySource) -> DataFrame:
    bridge = tables.entity("program_school").select("program_id", "school_id")
    schools = (
        tables.entity("school")
        .filter(ACTIVE)
        .selectExpr("record_id AS school_id", "name AS school")
    )
    return resolve_bridge_table(
        semi_join(bridge, _get_real_programs(tables), "program_id"),
        schools,
        "school_id",
    )


def with_sales_deadline(offerings: DataFrame, programs: DataFrame) -> DataFrame:
    """Add ``sales_deadline``, a configurable number of days before the offering's start date.

    ``spark.lakeshape.salesDeadline.daysByProgramType`` is a JSON object mapping program type IDs to
    days. ``spark.lakeshape.salesDeadline.days`` sets the default for all other programs.
    """
    spark = offerings.sparkSession
    days = F.lit(int(get_setting(spark, "salesDeadline.days") or DEFAULT_DEADLINE_DAYS))
    if days_by_type := json.loads(
        get_setting(spark, "salesDeadline.daysByProgramType") or "{}"
    ):
        offerings = lookup(
            offerings, programs.select("program_id", "programtypeid"), "program_id"
        )
        days = F.coalesce(decode_enum("programtypeid", days_by_type), days)
    return offerings.withColumn("sales_deadline", F.date_sub("start_date", days))


def _build_offering(tables: EntitySource) -> DataFrame:
    programs = tables.entity("program").withColumnRenamed("programid", "program_id")
    offerings = anti_join(
        tables.entity("product"), programs.filter(IS_FICTITIOUS), "program_id"
    )
    derived_columns = {
        "season": season("intake_month"),
        "academic_year": academic_year("intake_month"),
        "status": decode_enum("statecode", STATES),
    }
    return (
        with_sales_deadline(offerings, programs)
        .withColumn("intake_month", parse_intake("name"))
        .withColumns(derived_columns)
        .selectExpr(
            "record_id AS offering_id",
            "program_id",
            "name AS intake",
            "season",
            "academic_year",
            "start_date AS starting_date",
            "end_date AS ending_date",
            "sales_deadline",
            "status",
            "commercialized",
        )
    )


PROGRAM = Mart("CRM", "Program", _build_program)
PROGRAM_SCHOOLS = Mart("CRM", "ProgramSchools", _build_program_schools)
OFFERING = Mart("CRM", "Offering", _build_offering)


def mart_program(
    spark: SparkSession, source: str, lake: str | None = None
) -> DataFrame:
    """Publish all real programs, active or not, with their category, type and group."""
    return publish_mart(PROGRAM, spark, source, lake)


def mart_program_schools(
    spark: SparkSession, source: str, lake: str | None = None
) -> DataFrame:
    """Publish one row per real program and active school that runs it."""
    return publish_mart(PROGRAM_SCHOOLS, spark, source, lake)


def mart_offering(
    spark: SparkSession, source: str, lake: str | None = None
) -> DataFrame:
    """Publish all offerings except those of fictitious programs, with season, academic year and sales deadline."""
    return publish_mart(OFFERING, spark, source, lake)
