"""Deterministic identity resolution: exact-match links between records of the same person."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshape.functions.keys import email_key, phone_key
from lakeshape.functions.missing import NA_VALUES, null_if_missing
from lakeshape.functions.text import non_blank
from lakeshape.operators.graphs import connected_components
from lakeshape.operators.joins import (
    LinkRule,
    flag_matching,
    semi_join,
    link_records,
    lookup,
)
from lakeshape.plans.crm import get_latest_versions
from lakeshape.sources import open_tables
from lakeshape.sources.schemas import ACTIVE
from lakeshape.sources.tables import EntitySource

# An e-mail address or phone number shared by more contacts than this is treated as a placeholder or switchboard.
MAX_CONTACTS_PER_IDENTIFIER = 10

_IDENTIFIER_NORMALIZERS = {"email_address": email_key, "telephone": phone_key}
_NAMIBIA = "NA"


def build_id_link_rules(tables: EntitySource) -> list[LinkRule]:
    """Build the rules that link an applicant to a contact by a CRM id on the application, most reliable first.

    The rules force sort-merge joins. Spark estimates a wide table's id columns as a small fraction of its compressed
    file size, and would otherwise collect millions of ids on the driver to broadcast them.
    """

    def filter_to_known_contacts(df: DataFrame) -> DataFrame:
        return semi_join(df, tables.entity("contact").hint("merge"), "person_id").hint(
            "merge"
        )

    enrollments = tables.entity("admission").select("record_id", "person_id")
    opportunities = get_latest_versions(
        tables.entity("opportunity"), "person_id"
    ).select("opportunity_id", "person_id")
    return [
        LinkRule(
            "enrollment", F.col("enrollment_id"), filter_to_known_contacts(enrollments)
        ),
        LinkRule(
            "opportunity",
            F.col("opportunity_id"),
            filter_to_known_contacts(opportunities),
        ),
    ]


def link_applicants_to_contacts(
    applicants: DataFrame, tables: EntitySource
) -> DataFrame:
    """Return each applicant's ``person_id``, ``link_rule`` and count of contacts with its e-mail (``email_matches``)."""
    email = email_key("email_address").alias("address")
    contacts_by_email = (
        tables.entity("contact")
        .groupBy(email)
        .agg(F.min("person_id").alias("person_id"), F.count("*").alias("email_matches"))
    )
    applicants = applicants.select(
        "person_id_oa", "enrollment_id", "opportunity_id", email
    )
    rules = [
        *build_id_link_rules(tables),
        LinkRule("email", F.col("address"), contacts_by_email),
    ]
    return link_records(applicants, rules, "person_id", "link_rule").select(
        "person_id_oa",
        "person_id",
        "link_rule",
        F.zeroifnull("email_matches").alias("email_matches"),
    )


def link_applicants(spark: SparkSession, source: str) -> DataFrame:
    """Link each applicant to a contact by enrollment, opportunity or e-mail, in that order, and record the rule used.

    ``email_matches`` counts the contacts with the applicant's address, which indicates how reliable an e-mail link is.
    """
    tables = open_tables(spark, source)
    return link_applicants_to_contacts(tables.entity("applicant"), tables)


def with_clusters(
    contacts: DataFrame, max_holders: int = MAX_CONTACTS_PER_IDENTIFIER
) -> DataFrame:
    """Cluster contacts by shared e-mail or phone, adding ``cluster_id`` (lowest ``person_id``) and ``cluster_size``."""
    identifier_columns = ["kind", "value"]
    keys = F.array(
        *(normalize(field) for field, normalize in _IDENTIFIER_NORMALIZERS.items())
    )
    identifiers = contacts.select(
        "person_id", F.posexplode(keys).alias(*identifier_columns)
    ).filter("value IS NOT NULL")
    shared_identifiers = (
        identifiers.groupBy(identifier_columns)
        .agg(F.min("person_id").alias("first_holder"), F.count("*").alias("holders"))
        .filter(F.col("holders").between(2, max_holders))
    )
    edges = lookup(
        identifiers, shared_identifiers, identifier_columns, "inner", hot=True
    )
    members = connected_components(edges.select("person_id", "first_holder"))
    sizes = members.groupBy("component").agg((F.count("*") + 1).alias("size"))
    clustered = lookup(members, sizes, "component", hot=True).unionByName(
        sizes.withColumn("node", F.col("component"))
    )
    return contacts.join(
        clustered.withColumnRenamed("node", "person_id"), "person_id", "left"
    ).selectExpr(
        *contacts.columns,
        "coalesce(component, person_id) AS cluster_id",
        "coalesce(size, 1) AS cluster_size",
    )


def person_identity_clusters(
    spark: SparkSession, source: str, max_holders: int = MAX_CONTACTS_PER_IDENTIFIER
) -> DataFrame:
    """Cluster contacts that are transitively connected by shared e-mail addresses or phone numbers.

    Identifiers shared by more than ``max_holders`` contacts are ignored. A cluster's id is its
    lowest ``person_id``.
    """
    contacts = open_tables(spark, source).entity("contact")
    return with_clusters(contacts, max_holders).select(
        "person_id", "cluster_id", "cluster_size"
    )


def merged_contacts(
    spark: SparkSession,
    source: str,
    fields: Sequence[str] = (
        "full_name",
        "email_address",
        "telephone",
        "home_country",
        "mkt_city",
    ),
) -> DataFrame:
    """Merge duplicate contacts into one row per person, so that mailings and head counts include each person once.

    Each field takes the trimmed value of the cluster's most recently modified contact that has one. Markers such as
    'N/A' count as missing, except for the country code 'NA'. A placeholder address or switchboard number is used
    only if the cluster has no other. A person is ``active`` if any of their contacts is.
    """
    source_contacts = open_tables(spark, source).entity("contact")
    contacts = with_clusters(source_contacts)
    for field, normalize in _IDENTIFIER_NORMALIZERS.items():
        placeholders = (
            source_contacts.groupBy(normalize(field).alias("identifier"))
            .count()
            .filter(F.col("count") > MAX_CONTACTS_PER_IDENTIFIER)
        )
        keyed = contacts.withColumn("identifier", normalize(field))
        contacts = flag_matching(keyed, placeholders, "identifier", f"shared_{field}")

    def get_latest_value(field: str) -> Column:
        is_country = field.endswith(("country", "nationality"))
        na_values = [
            marker for marker in NA_VALUES if not is_country or marker != _NAMIBIA
        ]
        value = null_if_missing(non_blank(field), na_values)
        order_by = ["modifiedon", "person_id"]
        if normalize := _IDENTIFIER_NORMALIZERS.get(field):
            order_by.insert(0, normalize(field).isNotNull() & ~F.col(f"shared_{field}"))
        return F.max_by(value, F.when(value.isNotNull(), F.struct(*order_by))).alias(
            field
        )

    return contacts.groupBy("cluster_id").agg(
        F.count("*").alias("contacts"),
        (F.count_if(F.expr(ACTIVE)) > 0).alias("active"),
        *map(get_latest_value, fields),
        F.min("createdon").alias("first_created"),
    )
