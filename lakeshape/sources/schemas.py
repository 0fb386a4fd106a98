"""Source table definitions: keys, schemas and the entities each table contains."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from lakeshape.operators.columns import cast_columns

# Discriminator column that identifies each row's entity in a multi-entity table.
ENTITY_COLUMN = "entity"

# Predicate for active CRM records. A null state is not active.
ACTIVE = "statecode = 0"


@dataclass(frozen=True)
class TableSchema:
    """The schema of a source table. ``columns`` is a Spark DDL string."""

    name: str
    entities: tuple[str, ...]
    keys: tuple[str, ...]
    columns: str

    @property
    def stacked(self) -> bool:
        """Whether several entities share the table."""
        return len(self.entities) > 1

    @cached_property
    def struct(self) -> StructType:
        """The declared schema as a ``StructType``."""
        return StructType.fromDDL(self.columns)

    def apply(self, df: DataFrame) -> DataFrame:
        """Cast the columns in ``df`` to their declared types. Missing columns only fail the jobs that need them."""
        existing_columns = {name.lower() for name in df.columns}
        return cast_columns(
            df,
            {
                field.name: field.dataType
                for field in self.struct
                if field.name in existing_columns
            },
        )


CONTACT = TableSchema(
    "crm_contact",
    entities=("contact",),
    keys=("person_id",),
    columns="""
        person_id bigint, statecode int, full_name string, gender int, email_address string, telephone string,
        contact_type int, candidate_status int, interest_type string, initial_contact_category string,
        initial_contact string, primary_nationality string, home_country string, mkt_country string,
        mkt_geographical_area string, mkt_province string, mkt_city string, subjective_classification string,
        communication_language string, school_fit boolean, description string, createdon timestamp_ntz,
        modifiedon timestamp_ntz
    """,
)

PERSON_RECORD = TableSchema(
    "crm_person_record",
    entities=(
        "experience",
        "training",
        "language",
        "nationality",
        "test",
        "history",
        "registration",
    ),
    keys=("record_id",),
    columns="""
        record_id bigint, entity string, person_id bigint, statecode int, name string, organization string,
        kind string, detail string, status string, level_number int, level_name string, min_value double,
        max_value double, country string, city string, start_date date, end_date date, program_id string,
        event_id string, createdon timestamp_ntz
    """,
)

OPPORTUNITY = TableSchema(
    "crm_opportunity",
    entities=("opportunity",),
    keys=("opportunity_id",),
    columns="""
        opportunity_id bigint, person_id bigint, program_id string, offering_id string, statecode int,
        statuscode int, start_date date, end_date date, online_application_date date,
        online_application_progress int, initial_contact_category string, initial_contact string,
        createdon timestamp_ntz, modifiedon timestamp_ntz
    """,
)

ADMISSION = TableSchema(
    "crm_admission",
    entities=("admission", "recommender", "grant", "fellowship"),
    keys=("record_id",),
    columns="""
        record_id bigint, entity string, parent_id bigint, statecode int, status string, person_id bigint,
        opportunity_id bigint, offering_id string, fee_paid boolean, revision boolean, direct_award boolean,
        clause_accepted boolean, name string, kind string, amount decimal(18,2),
        last_status_change timestamp_ntz, createdon timestamp_ntz, modifiedon timestamp_ntz
    """,
)

PROGRAM = TableSchema(
    "crm_program",
    entities=("program",),
    keys=("programid",),
    columns="""
        programid string, corporateprogramid bigint, name string, longname string, shortname string,
        programtypeid string, agrupationid string, studytype_displayname string, format_displayname string,
        belongto_displayname string, campusplace_displayname string, location_displayname string,
        languageidname string, secretaryidname string, dirigidoa string, createdon timestamp_ntz,
        directoridname string, programtype int, statecode_displayname string, commercialized int,
        academiccatalog int, comercialcatalog int, untrueprogram int
    """,
)

CATALOG = TableSchema(
    "crm_catalog",
    entities=(
        "programtype",
        "school",
        "agrupation",
        "team",
        "businessunit",
        "program_school",
        "program_core",
        "product",
        "event",
    ),
    keys=("record_id",),
    columns="""
        record_id string, entity string, statecode int, isdisabled int, name string, name_es string,
        category string, corporate_id bigint, program_id string, school_id string, core_id string,
        commercialized boolean, start_date date, end_date date, geographical_area string, country string,
        province string, city string, venue string
    """,
)

STRINGMAP = TableSchema(
    "crm_stringmap",
    entities=("stringmap",),
    keys=("stringmapid",),
    columns="""
        stringmapid string, attributename string, attributevalue int, value string, objecttypecode string,
        langid int
    """,
)

APPLICANT = TableSchema(
    "oa_applicant",
    entities=("applicant",),
    keys=("person_id_oa",),
    columns="""
        person_id_oa bigint, full_name string, email_address string, telephone string, home_country string,
        years_of_experience string, transferred_to_crm boolean, registration_date timestamp_ntz,
        last_update timestamp_ntz, application_num bigint, opportunity_id bigint, enrollment_id bigint,
        program_id string, offering_id string, progress int, price decimal(18,2), remarks string,
        interests array<string>,
        letters array<struct<num bigint, name string, job_title string, place string>>,
        trainings array<struct<
            num bigint, name string, organization string, country string, start_date date, end_date date>>,
        experiences array<struct<
            num bigint, name string, organization string, country string, start_date date, end_date date>>,
        languages array<struct<num bigint, name string, level_number int>>,
        tests array<struct<num bigint, name string, score string>>,
        nationalities array<struct<num bigint, name string, document string>>,
        institutions array<struct<num bigint, name string, area string>>
    """,
)

LEDGER_ACCOUNT = TableSchema(
    "erp_ledgertable",
    entities=("account",),
    keys=("dataareaid", "accountnum"),
    columns="accountnum string, accountname string, accountpltype int, dataareaid string",
)

LEDGER_POSTING = TableSchema(
    "erp_ledgertrans",
    entities=("posting",),
    keys=("dataareaid", "recid"),
    columns="""
        accountnum string, transdate date, voucher string, txt string, amountmst decimal(18,2),
        currencycode string, dimension string, createddatetime timestamp_ntz, dataareaid string, recid bigint
    """,
)

LANDED_FILE = TableSchema(
    "landing_file",
    entities=("file",),
    keys=("file_path",),
    columns="""
        file_path string, dataset string, dialect string, charset string, modified_at timestamp_ntz,
        content binary
    """,
)

STORE = TableSchema(
    "store_dump",
    entities=(
        "artists",
        "albums",
        "genres",
        "media_types",
        "tracks",
        "customers",
        "invoices",
        "invoice_items",
    ),
    keys=(ENTITY_COLUMN, "row_id"),
    columns="""
        row_id bigint, entity string, name string, artist_id bigint, album_id bigint, media_type_id bigint,
        genre_id bigint, composer string, unit_price double, invoice_id bigint, track_id bigint,
        quantity bigint, customer_id bigint, invoice_date timestamp_ntz, first_name string, last_name string,
        company string
    """,
)

# Columns of each store table, excluding ``row_id``.
STORE_COLUMNS = {
    "artists": ("name",),
    "albums": ("name", "artist_id"),
    "genres": ("name",),
    "media_types": ("name",),
    "tracks": (
        "name",
        "album_id",
        "media_type_id",
        "genre_id",
        "composer",
        "unit_price",
    ),
    "customers": ("first_name", "last_name", "company"),
    "invoices": ("customer_id", "invoice_date"),
    "invoice_items": ("unit_price", "invoice_id", "track_id", "quantity"),
}

TABLES = {
    table.name: table
    for table in (
        CONTACT,
        PERSON_RECORD,
        OPPORTUNITY,
        ADMISSION,
        PROGRAM,
        CATALOG,
        STRINGMAP,
        APPLICANT,
        LEDGER_ACCOUNT,
        LEDGER_POSTING,
        LANDED_FILE,
        STORE,
    )
}

TABLE_BY_ENTITY = {
    entity: table for table in TABLES.values() for entity in table.entities
}
