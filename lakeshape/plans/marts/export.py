"""Jobs that publish all marts of a source system in a single run."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshape.operators.columns import literal_table, union_all
from lakeshape.plans.choices import choose
from lakeshape.plans.marts import activities, admissions, applications, catalog, people
from lakeshape.plans.marts.publishing import Mart, publish_marts

# Schedule the slowest marts first so that faster ones can fill idle workers.
CRM_MARTS = (
    people.PERSON,
    admissions.OPPORTUNITY,
    admissions.FINANCIAL_AID,
    admissions.ENROLLMENT,
    activities.LEAD_FOLLOWUP,
    activities.OPPORTUNITY_TASK,
    catalog.PROGRAM,
    catalog.OFFERING,
    catalog.PROGRAM_SCHOOLS,
    people.LANGUAGE_COMPETENCE,
    people.EVENT_REGISTRATION,
    people.ADMISSION_TEST,
    people.ACADEMIC_TRAINING,
    people.NATIONALITY_RECORD,
    people.PROFESSIONAL_EXPERIENCE,
    people.HISTORIC_CONTACT,
)

OA_MARTS = (applications.PERSON, applications.APPLICATION, *applications.DETAIL_MARTS)


def _select_marts(marts: Sequence[Mart], names: Sequence[str] | None) -> list[Mart]:
    marts_by_name = {mart.name: mart for mart in marts}
    return [marts_by_name[name] for name in choose(marts_by_name, names)]


def export_crm_marts(
    spark: SparkSession,
    source: str,
    lake: str | None = None,
    marts: Sequence[str] | None = None,
) -> DataFrame:
    """Publish all or selected CRM marts and return the row count of each published dataset."""
    published = publish_marts(
        _select_marts(CRM_MARTS, marts), "export_crm_marts", spark, source, lake
    )
    rows = union_all(
        [
            output.read().select(F.lit(output.dataset).alias("dataset"))
            for output in published
        ]
    )
    datasets = literal_table(
        spark, [{"dataset": output.dataset} for output in published], "dataset string"
    )
    return datasets.join(
        rows.groupBy("dataset").agg(F.count("*").alias("row_count")), "dataset", "left"
    ).fillna(0)


def export_oa_marts(
    spark: SparkSession,
    source: str,
    lake: str | None = None,
    marts: Sequence[str] | None = None,
) -> DataFrame:
    """Publish all or selected OA marts and return each one's key column, row count and distinct applicant count."""
    published = publish_marts(
        _select_marts(OA_MARTS, marts), "export_oa_marts", spark, source, lake
    )
    applicant_id_dfs = [
        output.read()
        .withColumnRenamed(applications.PERSON.key_header, "person_id_oa")
        .select(F.lit(output.dataset).alias("dataset"), "person_id_oa")
        for output in published
    ]
    counts = (
        union_all(applicant_id_dfs)
        .groupBy("dataset")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("person_id_oa").alias("people"),
        )
    )
    keys = [
        {"dataset": output.dataset, "key_column": output.schema.names[0]}
        for output in published
    ]
    return (
        literal_table(spark, keys, "dataset string, key_column string")
        .join(counts, "dataset", "left")
        .fillna(0)
    )
