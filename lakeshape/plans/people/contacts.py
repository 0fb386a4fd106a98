"""Contact data cleaning and normalization."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshape.functions.missing import null_if_missing, is_na_value
from lakeshape.functions.sequences import seeded_random_ints
from lakeshape.functions.text import strip, title_case
from lakeshape.operators.columns import map_columns, union_all
from lakeshape.sources import open_tables


def clean_text_columns(
    spark: SparkSession,
    source: str,
    columns: Sequence[str] = (
        "full_name",
        "email_address",
        "telephone",
        "mkt_city",
        "description",
    ),
    rule: Callable[[Column], Column] = strip,
) -> DataFrame:
    """Apply ``rule`` to the given contact ``columns`` and add the trimmed name in upper case and title case."""
    name = strip("full_name")
    contacts = (
        open_tables(spark, source)
        .entity("contact")
        .select(
            "person_id",
            *columns,
            F.upper(name).alias("name_upper"),
            title_case(name).alias("name_title"),
        )
    )
    return map_columns(contacts, rule, columns)


def normalize_missing(
    spark: SparkSession,
    source: str,
    columns: Sequence[str] = ("telephone", "home_country", "mkt_city"),
) -> DataFrame:
    """Replace placeholders such as 'N/A' and 'NULL' in ``columns`` with null, counting replacements per contact."""
    na_count = sum(is_na_value(name).cast("int") for name in columns)
    contacts = (
        open_tables(spark, source)
        .entity("contact")
        .select("person_id", *columns, na_count.alias("nulled"))
    )
    return map_columns(contacts, null_if_missing, columns)


def union_people(spark: SparkSession, source: str) -> DataFrame:
    """Union contacts and online applicants without deduplicating; columns missing from a source are null."""
    tables = open_tables(spark, source)
    shared = ("full_name", "email_address", "telephone", "home_country")
    contacts = tables.entity("contact").selectExpr(
        "'CRM' AS source",
        "person_id AS source_id",
        *shared,
        "mkt_city",
        "statecode",
        "createdon AS created_at",
    )
    applicants = tables.entity("applicant").selectExpr(
        "'OA' AS source",
        "person_id_oa AS source_id",
        *shared,
        "transferred_to_crm",
        "registration_date AS created_at",
    )
    return union_all([contacts, applicants], fill_missing=True).select(
        "source",
        "source_id",
        *shared,
        "mkt_city",
        "statecode",
        "transferred_to_crm",
        "created_at",
    )


def random_ints(
    spark: SparkSession,
    source: str,
    low: int = 0,
    high: int = 5,
    count: int = 10,
    seed: int = 42,
) -> DataFrame:
    """Generate ``count`` seeded random integers from ``low`` to ``high`` per contact, e.g. to assign test groups."""
    draws = seeded_random_ints("person_id", low, high, count, seed)
    return (
        open_tables(spark, source)
        .entity("contact")
        .select("person_id", draws.alias("draws"))
    )
