"""The program dimension: seven CRM entities cleaned, decoded and joined."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshape.functions.missing import NOT_AVAILABLE, coalesce_not_available
from lakeshape.functions.text import strip
from lakeshape.operators.columns import (
    empty_as_null,
    map_columns,
    nullify_where,
    rename_columns,
)
from lakeshape.operators.joins import inherit_from_parents, lookup, resolve_bridge_table
from lakeshape.operators.labels import decode_options
from lakeshape.plans.choices import choose
from lakeshape.plans.crm import ENGLISH, get_option_labels
from lakeshape.plans.landing.crm import land_crm
from lakeshape.plans.landing.entities import load_entity_specs
from lakeshape.sources import open_tables
from lakeshape.sources.lake import Lake, Run
from lakeshape.sources.schemas import ACTIVE
from lakeshape.sources.tables import EntitySource

INPUT_ENTITIES = (
    "program",
    "programtype",
    "program_school",
    "school",
    "agrupation",
    "program_core",
    "stringmap",
)
STAGES = ("landing", "process")

# The default group id that reports use for programs without a group.
UNKNOWN_GROUP_ID = "4F4C54C3-4A70-4588-8F11-C5E919A9CE75"

# Corporate codes are entered manually; 0 and anything above this are placeholders.
MAX_CORPORATE_ID = 1_000_000

_COLUMN_RENAMES = {
    "programid": "program_id",
    "corporateprogramid": "corporate_program_id",
    "name": "crm_label",
    "programtypeid": "program_type_id",
    "agrupationid": "program_group_id",
    "studytype_displayname": "study_type",
    "format_displayname": "format",
    "belongto_displayname": "belong_to",
    "campusplace_displayname": "campus",
    "location_displayname": "location",
    "languageidname": "language",
    "secretaryidname": "secretary",
    "dirigidoa": "aimed_at",
    "createdon": "creation_date",
    "directoridname": "director",
    "statecode_displayname": "status",
}
_PICKLIST_COLUMNS = ["study_type", "format", "belong_to", "campus", "language"]
_FREE_TEXT_COLUMNS = ["location", "secretary", "aimed_at", "director"]
_CODED_COLUMNS = [
    "academiccatalog",
    "comercialcatalog",
    "programtype",
    "untrueprogram",
    "commercialized",
]

_OUTPUT_COLUMNS = (
    "program_id",
    "location",
    "creation_date",
    "aimed_at",
    "language",
    "study_type",
    "crm_label",
    "short_name",
    "corporate_program_id",
    "campus",
    "status",
    "format",
    "director",
    "long_name",
    "program_type_id",
    "secretary",
    "belong_to",
    "program_group_id",
    "corporate_program_type_id",
    "program_category",
    "program_type",
    "school",
    "program_group",
    "academiccatalog AS is_in_academic_catalog",
    "comercialcatalog AS is_in_commercial_catalog",
    "programtype AS plus_system_program_type",
    "untrueprogram AS is_untrue_program",
    "commercialized",
)


def _clean_programs(programs: DataFrame) -> DataFrame:
    """Rename and clean columns. Nulls are filled before trimming, so whitespace-only values become empty, not 'N/A'."""
    renamed = rename_columns(empty_as_null(programs), _COLUMN_RENAMES)
    filled = renamed.fillna(NOT_AVAILABLE, _PICKLIST_COLUMNS + _FREE_TEXT_COLUMNS)
    stripped = map_columns(filled, strip, [*_FREE_TEXT_COLUMNS, "crm_label"])
    cleaned = nullify_where(
        stripped,
        "corporate_program_id",
        lambda code: (code == 0) | (code > MAX_CORPORATE_ID),
    )
    return cleaned.withColumns(
        {
            "long_name": F.coalesce("longname", "shortname", "crm_label"),
            "short_name": F.coalesce("shortname", "crm_label"),
        }
    )


def build_program_dimension(tables: EntitySource, language: int = ENGLISH) -> DataFrame:
    """Build the dimension with one row per program, school and distinct name pair inherited from a core program."""

    def read_lookup_table(entity: str, *columns: str, where: str = "true") -> DataFrame:
        return empty_as_null(tables.entity(entity).filter(where).selectExpr(*columns))

    programs = _clean_programs(tables.entity("program"))
    types = read_lookup_table(
        "programtype", "record_id", "corporate_id", "category", "name", "name_es"
    ).select(
        F.col("record_id").alias("program_type_id"),
        F.col("corporate_id").alias("corporate_program_type_id"),
        coalesce_not_available("category").alias("program_category"),
        coalesce_not_available("name", "name_es").alias("program_type"),
    )
    groups = read_lookup_table(
        "agrupation",
        "record_id AS program_group_id",
        "name AS program_group",
        where=ACTIVE,
    )
    schools = read_lookup_table(
        "school", "record_id AS school_id", "name AS school", where=ACTIVE
    )
    program_schools = resolve_bridge_table(
        read_lookup_table("program_school", "program_id", "school_id"),
        schools,
        "school_id",
    )
    cores = read_lookup_table("program_core", "program_id", "core_id", where=ACTIVE)
    labels = empty_as_null(
        get_option_labels(tables.entity("stringmap"), "program", language)
    )

    enriched = lookup(
        lookup(programs, types, "program_type_id"), groups, "program_group_id"
    )
    decoded = decode_options(enriched, labels, _CODED_COLUMNS).fillna(
        {
            "program_group_id": UNKNOWN_GROUP_ID,
            "program_group": NOT_AVAILABLE,
            "untrueprogram": "No",
        }
    )
    # Both joins use program_id as the join key, so the wide rows are shuffled only once.
    names = programs.select("program_id", "long_name", "short_name")
    with_core_names = inherit_from_parents(
        decoded, cores, "program_id", "core_id", names
    )
    return lookup(with_core_names, program_schools, "program_id").selectExpr(
        *_OUTPUT_COLUMNS
    )


def _publish(tables: EntitySource, lake: Lake, language: int = ENGLISH) -> Run:
    with lake.run("Program dimension", "program_dimension") as run:
        run.publish(
            lake.process("crm"), "Program", build_program_dimension(tables, language)
        )
    return run


def program_dimension(
    spark: SparkSession, source: str, lake: str | None = None, language: int = ENGLISH
) -> DataFrame:
    """Publish the program dimension directly from the source tables, and return it."""
    (dimension,) = _publish(
        open_tables(spark, source), Lake.open(spark, lake), language
    ).published
    return dimension.read(keep_empty=True)


def crm_landing_to_process(
    spark: SparkSession,
    source: str,
    lake: str | None = None,
    stages: Sequence[str] = STAGES,
) -> DataFrame:
    """Land the dimension's inputs, then build it from the landed files only. ``stages`` selects which steps run.

    Returns the manifest rows of the published datasets.
    """
    stages = choose(STAGES, stages)
    target = Lake.open(spark, lake)
    runs = []
    if "landing" in stages:
        runs.append(
            land_crm(
                open_tables(spark, source),
                load_entity_specs(spark, "crm", INPUT_ENTITIES),
                target,
            )
        )
    if "process" in stages:
        runs.append(_publish(target.landing("crm"), target))
    return (
        target.manifest()
        .filter(F.col("version").isin([run.version for run in runs]))
        .drop("system")
    )
