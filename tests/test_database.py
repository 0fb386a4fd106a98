"""Tests for JDBC reads and writes, using the embedded Derby database that ships with Spark."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from lakeshape.plans.landing.crm import ingest_crm_entities
from lakeshape.plans.landing.store import dump_store_database
from lakeshape.sources.database import Database, SqlDialect
from tests.awkward import EDGE_CASE_TEXTS
from tests.support import assert_rows, read_csv_files, executed_plan


@pytest.fixture
def database(spark, database_name):
    return Database.configured(spark, database_name)


def partition_sizes(df):
    return [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]


def test_unconfigured_database_error_names_missing_setting(spark):
    with pytest.raises(ValueError, match="spark.lakeshape.database.other.url"):
        Database.configured(spark, "other")


def test_dialect_escapes_identifiers_and_literals():
    assert SqlDialect().name('a"b') == '"a""b"'
    assert SqlDialect(text_prefix="N").literal("o'x") == "N'o''x'"
    assert SqlDialect(backslash="\\\\").literal("a\\") == "'a\\\\'"


def test_replace_table_overwrites_table_and_preserves_values(spark, database):
    timestamp = datetime(2016, 3, 27, 2, 30, 0, 123456)
    rows = [
        (n, text, timestamp, date(1900, 1, 1), Decimal("-0.01"))
        for n, text in enumerate([*EDGE_CASE_TEXTS, None, "x" * 70_000])
    ]
    df = spark.createDataFrame(
        rows, "id long, text string, time timestamp_ntz, day date, amount decimal(18,2)"
    )
    database.replace_table("odd name", spark.range(3))
    database.replace_table("odd name", df)
    assert_rows(database.table("odd name"), rows)


def test_failed_load_leaves_table_unchanged(spark, database):
    database.replace_table("codes", spark.range(3))
    with pytest.raises(Py4JJavaError, match="truncation"):
        database.replace_table(
            "codes", spark.sql("SELECT 'too long' AS code"), "code varchar(2)"
        )
    assert database.table_names() == ["codes"]
    assert database.table("codes").count() == 3


def test_task_retry_does_not_leave_duplicate_rows(spark, database, monkeypatch):
    original_jdbc, attempts = DataFrameWriter.jdbc, []

    def write_with_one_retry(writer, url, table, mode, properties):
        original_jdbc(writer, url, table, mode, properties)
        if not attempts:
            original_jdbc(writer, url, table, "append", properties)
        attempts.append(table)

    monkeypatch.setattr(DataFrameWriter, "jdbc", write_with_one_retry)
    database.replace_table("numbers", spark.range(5))
    assert_rows(database.table("numbers"), [(n,) for n in range(5)])


def test_scan_on_skewed_composite_key_returns_all_rows_in_bounded_partitions(
    spark, database
):
    rows = [("big", n**3) for n in range(400)] + [
        (name, n) for name in ("BIG", "o'x", "ñ", "") for n in range(25)
    ]
    rows.append(("big", None))
    database.replace_table(
        "postings",
        spark.createDataFrame(rows, "company string, id long"),
        "company varchar(9)",
    )
    scan_df = database.scan("postings", ["company", "id"], rows_per_range=60)
    assert_rows(scan_df, rows)
    assert max(partition_sizes(scan_df)) <= 60


@pytest.mark.parametrize("count", [0, 1, 5, 200])
def test_scan_on_string_key_has_at_least_four_partitions(spark, database, count):
    guids_df = spark.range(count).selectExpr("md5(string(id)) AS guid")
    database.replace_table("guids", guids_df, "guid varchar(32)")
    scan_df = database.scan("guids", ["guid"])
    assert_rows(scan_df, guids_df.collect())
    assert scan_df.rdd.getNumPartitions() >= 4


def test_table_without_key_is_partitioned_by_numeric_column(spark, database):
    database.replace_table(
        "log", spark.range(100).selectExpr("'text' AS note", "id DIV 5 AS day")
    )
    assert sorted(partition_sizes(database.table("log"))) == [25] * 4


def test_max_connections_limits_scan_partitions(spark, database_name, configure):
    configure(f"spark.lakeshape.database.{database_name}.maxConnections", "2")
    database = Database.configured(spark, database_name)
    database.replace_table("numbers", spark.range(100))
    sizes = partition_sizes(database.scan("numbers", ["id"], rows_per_range=10))
    assert (len(sizes), sum(sizes)) == (2, 100)


def test_ingests_entities_from_database_with_filter_pushdown(
    spark, database, database_name
):
    database.replace_table(
        "crm_contact",
        spark.range(50).selectExpr("id % 2 AS statecode", "id AS person_id"),
    )
    summary_df = ingest_crm_entities(
        spark, f"database:{database_name}", entities=["contact"]
    )
    assert_rows(summary_df, [("contact", 50, 25, 25)])
    assert "EqualTo(statecode,0)" in executed_plan(
        database.scan("crm_contact").filter("statecode = 0")
    )


def test_dump_discovers_tables_and_reads_by_primary_key(
    spark, database, database_name, lake
):
    for statement in (
        'CREATE TABLE "artists" ("row_id" BIGINT PRIMARY KEY, "name" VARCHAR(20))',
        """INSERT INTO "artists" VALUES (1, 'a;b'), (7, NULL)""",
        'CREATE TABLE "sqlite_stat1" ("name" VARCHAR(20))',
    ):
        database.execute(statement)
    assert database.primary_key("artists") == ["row_id"]
    assert_rows(
        dump_store_database(spark, f"database:{database_name}", lake),
        [("artists", 2, 2, 7, 3)],
    )
    assert {tuple(file[0]) for file in read_csv_files(lake, '"')} == {
        ("row_id", "name")
    }


def test_rows_with_null_keys_are_partitioned_by_non_null_columns(spark, database):
    # One third of the rows have one null key column, and another third have both null.
    rows = [
        (7 if n % 3 == 0 else None, Decimal(n) if n % 3 < 2 else None, n)
        for n in range(300)
    ] + [(None,) * 3] * 2
    database.replace_table(
        "postings",
        spark.createDataFrame(rows, "company int, voucher decimal(9,0), line long"),
    )
    predicates = database.key_ranges(
        "postings", ["company", "voucher"], rows_per_range=20
    )
    assert (
        max(
            database.query(
                f'SELECT COUNT(*) AS n FROM "postings" WHERE {predicate}'
            ).first()[0]
            for predicate in predicates
        )
        <= 20
    )
    assert_rows(
        database.scan("postings", ["company", "voucher"], rows_per_range=20), rows
    )
