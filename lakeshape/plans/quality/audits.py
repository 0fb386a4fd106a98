"""Profiles, repeated keys, missing owners, codes without labels, surplus fellowships and unreadable files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshape.operators.aggregates import MONEY_TOTAL, money_total
from lakeshape.operators.columns import map_columns, union_all
from lakeshape.operators.labels import decode_enum
from lakeshape.operators.profiling import audit_keys, profile_columns
from lakeshape.parallel import parallel_map
from lakeshape.plans.crm import APPROVED, ENGLISH, SPANISH
from lakeshape.plans.marts.admissions import (
    FELLOWSHIP_SLOTS,
    get_active_fellowships,
    assign_fellowship_slots,
    get_reportable_aids,
)
from lakeshape.sources import open_tables, schemas
from lakeshape.sources.landed_files import summarize_file_outcomes

AUDITED_TABLES = (
    schemas.LEDGER_POSTING,
    schemas.STORE,
    schemas.OPPORTUNITY,
    schemas.LEDGER_ACCOUNT,
)

# The parent of each entity in the admissions table.
PARENT_ENTITIES = {
    "admission": "contact",
    "recommender": "admission",
    "grant": "admission",
    "fellowship": "grant",
}

# The columns that hold option codes, per CRM object.
CODED_COLUMNS = {
    "contact": ("gender", "contact_type", "candidate_status"),
    "program": (
        "programtype",
        "commercialized",
        "academiccatalog",
        "comercialcatalog",
        "untrueprogram",
    ),
}


def profile_table(
    spark: SparkSession, source: str, table: str = schemas.CONTACT.name
) -> DataFrame:
    """Profile a table: its row count, and each column's name, type, non-null count and maximum text length."""
    return profile_columns(open_tables(spark, source).table(table))


def key_audit(spark: SparkSession, source: str) -> DataFrame:
    """Check whether the extracts' sort and join keys are unique. Company codes are compared case-insensitively."""
    tables = open_tables(spark, source)

    def audit_table(table: schemas.TableSchema) -> DataFrame:
        df = tables.table(table.name)
        df = (
            map_columns(df, F.upper, "dataareaid") if "dataareaid" in table.keys else df
        )
        return audit_keys(df, table.keys).select(
            F.lit(table.name).alias("table_name"), "*"
        )

    return union_all(parallel_map(spark, audit_table, AUDITED_TABLES))


def orphan_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count each CRM entity's rows with a null, unknown, inactive or active parent. Most marts keep only the last."""
    tables = open_tables(spark, source)
    person_records = tables.table(schemas.PERSON_RECORD.name).select(
        F.lit(schemas.PERSON_RECORD.name), "entity", F.lit("contact"), "person_id"
    )
    admissions = tables.entity(*PARENT_ENTITIES).select(
        F.lit(schemas.ADMISSION.name),
        "entity",
        decode_enum("entity", PARENT_ENTITIES),
        F.expr("IF(entity = 'admission', person_id, parent_id)"),
    )
    parent_keys = ["owner_entity", "owner_id"]
    children = person_records.union(admissions).toDF(
        "table_name", "entity", *parent_keys
    )
    child_counts = children.groupBy(children.columns).count()
    parents = (
        tables.entity("contact")
        .select(F.lit("contact"), "person_id", "statecode")
        .union(
            tables.entity("admission", "grant").select(
                "entity", "record_id", "statecode"
            )
        )
        .toDF(*parent_keys, "statecode")
        .selectExpr(*parent_keys, "statecode <=> 0 AS active")
    )
    count_conditions = {
        "row_count": "true",
        "null_owner": "owner_id IS NULL",
        "unknown_owner": "owner_id IS NOT NULL AND active IS NULL",
        "inactive_owner": "NOT active",
        "active_owner": "active",
    }
    return (
        child_counts.join(parents, parent_keys, "left")
        .groupBy("table_name", "entity")
        .agg(
            *(
                F.expr(f"sum(IF({condition}, count, 0)) AS {name}")
                for name, condition in count_conditions.items()
            )
        )
    )


def option_code_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count each option code's uses and add its English and Spanish labels. A null label means it can't be decoded."""
    tables = open_tables(spark, source)
    option_keys = ["object_name", "attribute", "code"]
    codes = [
        tables.entity(name)
        .withColumn("object_name", F.lit(name))
        .unpivot("object_name", list(columns), *option_keys[1:])
        for name, columns in CODED_COLUMNS.items()
    ]
    usage_counts = (
        union_all(codes)
        .filter("code IS NOT NULL")
        .groupBy(option_keys)
        .agg(F.count("*").alias("uses"))
    )
    languages = {"label_en": ENGLISH, "label_es": SPANISH}
    labels = (
        tables.entity("stringmap")
        .groupBy("objecttypecode", "attributename", "attributevalue")
        .agg(
            *(
                F.min(F.when(F.col("langid") == language, F.col("value")))
                for language in languages.values()
            )
        )
        .toDF(*option_keys, *languages)
    )
    return usage_counts.join(labels, option_keys, "left")


def fellowship_overflow_audit(spark: SparkSession, source: str) -> DataFrame:
    """Find aid records with more fellowships than the mart has slots, and total the approved ones that it omits.

    The mart treats a fourth fellowship as a data entry error. If an omitted fellowship is approved, the
    amounts in the slots no longer add up to the amount granted.
    """
    tables = open_tables(spark, source)

    def aggregate_fellowships(fellowships: DataFrame, alias: str) -> DataFrame:
        metrics = F.struct(
            F.count("*").alias("fellowships"),
            F.count_if(F.expr(APPROVED)).alias("approved"),
            money_total(F.when(F.expr(APPROVED), F.col("amount"))).alias("amount"),
        )
        return fellowships.groupBy("financial_aid_id").agg(metrics.alias(alias))

    fellowships = get_active_fellowships(tables)
    overflow_totals = aggregate_fellowships(fellowships, "held").filter(
        F.col("held.fellowships") > FELLOWSHIP_SLOTS
    )
    return (
        get_reportable_aids(tables)
        .join(overflow_totals, "financial_aid_id")
        .join(
            aggregate_fellowships(assign_fellowship_slots(fellowships), "shown"),
            "financial_aid_id",
        )
        .selectExpr(
            "financial_aid_id",
            "status AS financial_aid_status",
            "held.fellowships",
            "held.approved - shown.approved AS hidden_approved",
            f"CAST(held.amount - shown.amount AS {MONEY_TOTAL}) AS hidden_amount",
        )
    )


def landed_file_audit(spark: SparkSession, source: str) -> DataFrame:
    """Summarize what loading the landed files would accept and reject, per dataset and dialect.

    A file with an unknown dialect is unreadable. Blocks are validated against their folder's header, and count as
    headless if that header is missing or unreadable.
    """
    return summarize_file_outcomes(
        open_tables(spark, source).entity("file"), ["dataset", "dialect"]
    )
