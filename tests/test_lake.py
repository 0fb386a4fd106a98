"""Tests for data lake output: file contents, overwrite behaviour and the manifest."""

import itertools
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from lakeshape import storage
from lakeshape.jobs import JOBS
from lakeshape.plans.applicants.values import nested_to_text
from lakeshape.plans.landing.crm import csv_append_sink, ingest_crm_entities
from lakeshape.plans.landing.erp import ingest_erp_entities
from lakeshape.plans.landing.store import dump_store_database
from lakeshape.plans.ledger.accounts import ledger_accounts
from lakeshape.plans.ledger.facts import ledger_posting_facts
from lakeshape.plans.marts.export import export_crm_marts, export_oa_marts
from lakeshape.plans.programs.dimension import crm_landing_to_process, program_dimension
from lakeshape.plans.store.listings import csv_split_sink, sorted_track_export
from lakeshape.plans.store.sales import (
    store_landing_to_process,
    track_buyers_nested,
    track_sales_wide,
)
from lakeshape.sources.csv_files import (
    DOUBLE_QUOTED,
    PIPE_QUOTED,
    ROWS_PER_FILE,
    Dialect,
    read_csv,
    write_csv,
)
from lakeshape.sources.lake import Lake
from lakeshape.sql import load_equivalent_sql
from tests.support import (
    assert_matches_sql,
    assert_rows,
    read_csv_files,
    read_table,
    collect_records,
    run_sql,
)


@pytest.mark.parametrize("dialect", [PIPE_QUOTED, DOUBLE_QUOTED])
def test_csv_round_trip_preserves_special_characters(spark, tmp_path, dialect):
    special_chars = '|";\n\r a\\#\0\N{ZERO WIDTH NO-BREAK SPACE}'
    values = [
        None,
        *(
            "".join(chars)
            for length in range(4)
            for chars in itertools.product(special_chars, repeat=length)
        ),
    ]
    rows = list(zip(values, reversed(values), strict=True))
    df = spark.createDataFrame(pa.table({"a": values, "b": values[::-1]}))
    path = str(tmp_path / "out")

    assert write_csv(df, path, dialect) == len(rows)
    assert_rows(read_csv(spark, path, dialect, keep_empty=True), rows)
    assert_rows(
        read_csv(spark, path, dialect), [(a or None, b or None) for a, b in rows]
    )
    python_records = [
        record for file in read_csv_files(path, dialect.quote) for record in file[1:]
    ]
    assert sorted(python_records) == sorted([a or "", b or ""] for a, b in rows)


def test_csv_round_trip_preserves_typed_and_nested_values(spark, tmp_path):
    timestamp = datetime(1900, 1, 1, 2, 3, 4, 567891)
    rows = [
        (
            -(2**63),
            1e-300,
            Decimal("-0.01"),
            False,
            date(1500, 1, 1),
            timestamp,
            [timestamp, None],
        ),
        (0, float("inf"), None, None, None, None, None),
    ]
    schema = "n long, x double, m decimal(18,2), b boolean, d date, t timestamp_ntz, l array<timestamp_ntz>"
    df = spark.createDataFrame(rows, schema)
    write_csv(df, str(tmp_path / "out"), PIPE_QUOTED)
    assert_rows(read_csv(spark, str(tmp_path / "out"), PIPE_QUOTED, df.schema), rows)


def test_read_csv_infers_types_when_enabled(spark, tmp_path):
    write_csv(
        spark.sql("SELECT '7' AS n, '1.5' AS x, 'a;b' AS t"),
        str(tmp_path / "out"),
        DOUBLE_QUOTED,
    )
    assert_rows(
        read_csv(spark, str(tmp_path / "out"), DOUBLE_QUOTED, infer_types=True),
        [(7, 1.5, "a;b")],
    )


def test_read_csv_supports_cp1252_and_crlf(spark, tmp_path):
    (tmp_path / "export.csv").write_bytes(
        'n;in €\r\n7;"“Año”; 5 €"\r\n'.encode("cp1252")
    )
    df = read_csv(
        spark,
        str(tmp_path),
        Dialect('"', line_end="\r\n"),
        infer_types=True,
        charset="cp1252",
    )
    assert collect_records(df) == [{"n": 7, "in €": "“Año”; 5 €"}]


def test_read_csv_fails_on_header_schema_mismatch(spark, tmp_path):
    df = spark.sql("SELECT 'x' AS a, 'y' AS b")
    write_csv(df, str(tmp_path / "out"), PIPE_QUOTED)
    with pytest.raises((PySparkException, Py4JJavaError), match="FAILED_READ_FILE"):
        read_csv(
            spark, str(tmp_path / "out"), PIPE_QUOTED, df.select("b", "a").schema
        ).collect()


def test_folder_name_sanitizes_unsafe_names_without_collisions():
    names = ["..", ".", "", "a/b", "a b", "_hidden", "*", "x" * 999]
    folders = [storage.folder_name(name) for name in names]
    assert len(set(folders)) == len(names)
    assert all(
        folder.replace("-", "").isalnum() and len(folder) < 100 for folder in folders
    )
    assert storage.folder_name("CRM.Person") == "CRM.Person"


def test_rerun_overwrites_landing_files_and_appends_to_manifest(
    spark, awkward_source, lake
):
    for _ in range(2):
        ingest_erp_entities(spark, awkward_source, lake)
    posting_count = len(read_table(awkward_source, "erp_ledgertrans"))
    files = read_csv_files(f"{lake}/landing/erp/LEDGERTRANS", "|")
    assert {tuple(file[0][:3]) for file in files} == {
        ("dataareaid", "recid", "accountnum")
    }
    assert sum(len(file) - 1 for file in files) == posting_count

    runs = [
        row
        for row in collect_records(Lake.open(spark, lake).manifest())
        if row["dataset"] == "LEDGERTRANS"
    ]
    assert len({run["version"] for run in runs}) == 2
    assert all(
        run["row_count"] == posting_count and run["started_at"] < run["finished_at"]
        for run in runs
    )
    assert {run["code"] for run in runs} == {"ingest_erp_entities"}


def test_entities_and_filters_are_configurable(
    spark, tables, lake, tmp_path, configure
):
    config_path = tmp_path / "entities.toml"
    config_path.write_text(
        '[gone]\ntable = "crm_contact"\nkeys = ["statecode", "person_id"]\nfilter = "statecode = 1"'
    )
    configure("spark.lakeshape.entities.crm", str(config_path))
    configure("spark.lakeshape.root", lake)
    source = tables(
        crm_contact=[{"person_id": 1, "statecode": 0}, {"person_id": 2, "statecode": 1}]
    )
    assert_rows(ingest_crm_entities(spark, source), [("gone", 2, 1, 1)])
    assert [record[:2] for record in read_csv_files(lake, "|")[0]] == [
        ["statecode", "person_id"],
        ["1", "2"],
    ]
    with pytest.raises(ValueError, match="contact"):
        ingest_crm_entities(spark, source, entities=["contact"])


def test_failed_landing_writes_no_manifest_row_and_skips_process_stage(
    spark, tables, lake
):
    source = tables()
    pq.write_table(
        pa.table({"programid": ["p"], "untrueprogram": ["not a number"]}),
        f"{source}/crm_program.parquet",
    )
    with pytest.raises((PySparkException, Py4JJavaError), match="not a number"):
        crm_landing_to_process(spark, source, lake)
    assert Lake.open(spark, lake).manifest().isEmpty()
    assert not Path(lake, "process").exists()


def test_program_dimension_fails_on_missing_required_column(spark, tables):
    source = tables()
    path = f"{source}/crm_program.parquet"
    pq.write_table(pq.read_table(path).drop_columns(["statecode_displayname"]), path)
    with pytest.raises(ValueError, match="statecode_displayname"):
        program_dimension(spark, source)


def test_full_pipeline_publishes_program_dimension_after_landing(spark, source, lake):
    manifest = collect_records(crm_landing_to_process(spark, source, lake))
    landing_rows, (process_row,) = (
        [row for row in manifest if row["zone"] == zone]
        for zone in ("landing", "process")
    )
    assert len(landing_rows) == 7
    assert len({row["version"] for row in manifest}) == 2
    assert all(
        row["started_at"] <= row["finished_at"] <= process_row["started_at"]
        for row in landing_rows
    )
    assert (
        process_row["row_count"]
        == run_sql(source, load_equivalent_sql(program_dimension)).num_rows
    )


def test_process_stage_requires_only_landing_files(spark, awkward_source, lake):
    crm_landing_to_process(spark, awkward_source, lake, stages=["landing"])
    assert (
        crm_landing_to_process(spark, "nowhere", lake, stages=["process"]).count() == 1
    )
    schema = program_dimension(spark, awkward_source).schema
    published_df = read_csv(
        spark, f"{lake}/process/crm/Program", PIPE_QUOTED, schema, keep_empty=True
    )
    assert_matches_sql(
        published_df, awkward_source, load_equivalent_sql(program_dimension)
    )


def test_account_dimension_builds_from_landed_chart_of_accounts(
    spark, awkward_source, lake
):
    ingest_erp_entities(spark, awkward_source, lake, entities=["LEDGERTABLE"])
    accounts_df = ledger_accounts(spark, "nowhere", lake, landed=True)
    assert_matches_sql(
        accounts_df, awkward_source, load_equivalent_sql(ledger_accounts)
    )


def test_wide_table_built_from_dump_matches_equivalent_sql(spark, source, lake):
    wide_df = store_landing_to_process(spark, source, lake)
    assert_matches_sql(wide_df, source, load_equivalent_sql(track_sales_wide))


def test_store_tables_require_only_dump_files(spark, awkward_source, lake):
    dump_store_database(spark, awkward_source, lake)
    wide_df = track_sales_wide(spark, "nowhere", lake, from_dump=True, single_file=True)
    assert_matches_sql(wide_df, awkward_source, load_equivalent_sql(track_sales_wide))
    assert [
        file[0] for file in read_csv_files(f"{lake}/process/store/canciones", '"')
    ] == [wide_df.columns]
    nested_df = track_buyers_nested(spark, "nowhere", lake, from_dump=True)
    assert_matches_sql(
        nested_df, awkward_source, load_equivalent_sql(track_buyers_nested)
    )


def test_dump_contains_only_current_source_tables_and_their_columns(
    spark, tables, lake
):
    genre = {"entity": "genres", "row_id": 1, "name": "Jazz"}
    customer = {"entity": "customers", "row_id": 1}
    dump_store_database(spark, tables(store_dump=[genre, customer]), lake)
    ((header, _),) = read_csv_files(f"{lake}/landing/store/table=customers", '"')
    assert header == ["row_id", "first_name", "last_name", "company"]
    dump_store_database(spark, tables(store_dump=[genre]), lake)
    assert [
        read_csv_files(folder, '"')
        for folder in Path(lake, "landing/store").glob("table=*")
    ] == [[[["row_id", "name"], ["1", "Jazz"]]]]
    assert_rows(
        Lake.open(spark, lake).manifest().select("dataset"),
        [("genres",), ("genres",), ("customers",)],
    )


def test_posting_facts_rebuild_overwrites_only_selected_years(spark, tables, lake):
    def make_postings(text):
        days = [date(2015, 12, 31), date(2016, 1, 1), None]
        return [
            {"dataareaid": "a", "recid": n, "transdate": day, "txt": text}
            for n, day in enumerate(days)
        ]

    ingest_erp_entities(spark, tables(erp_ledgertrans=make_postings("old")), lake)
    ledger_posting_facts(spark, "nowhere", lake, landed=True)
    rebuilt_df = ledger_posting_facts(
        spark, tables(erp_ledgertrans=make_postings("new")), lake, years=[2016, None]
    )
    assert_rows(
        rebuilt_df.select("posting_year", "txt"),
        [(2015, "old"), (2016, "new"), (None, "new")],
    )


def test_exported_mart_row_counts_match_individual_jobs(spark, awkward_source, lake):
    counts = {
        row["dataset"]: row["row_count"]
        for row in collect_records(export_crm_marts(spark, awkward_source, lake))
    }
    jobs = {name.replace("_", ""): job for name, job in JOBS.items()}
    for dataset, count in counts.items():
        job = jobs[dataset.lower().replace("crm.", "mart").replace("online", "")]
        sql = load_equivalent_sql(job)
        assert (
            count
            == (
                run_sql(awkward_source, sql).num_rows
                if sql
                else job(spark, awkward_source).count()
            )
            > 0
        )
    assert len(counts) == 16
    assert_rows(
        Lake.open(spark, lake).manifest().select("dataset", "row_count"), counts.items()
    )


def test_exports_only_selected_marts_and_writes_header_when_empty(
    spark, empty_source, lake
):
    assert_rows(
        export_crm_marts(spark, empty_source, lake, marts=["Person"]),
        [("CRM.Person", 0)],
    )
    export_oa_marts(spark, empty_source, lake, marts=["AdmissionTest"])
    assert [file[0][0] for file in read_csv_files(lake, "|")] == [
        "person_id",
        "TestNumber",
    ]
    with pytest.raises(ValueError, match="Persons"):
        export_crm_marts(spark, empty_source, lake, marts=["Persons"])


def test_publish_single_file_ignores_rows_per_file_limit(spark, lake):
    target_lake = Lake.open(spark, lake)
    df = spark.range(ROWS_PER_FILE + 1, numPartitions=1)
    with target_lake.run("process", "code") as run:
        run.publish(target_lake.process("any"), "cut", df)
        run.publish_single_file(target_lake.process("any"), "whole", df)
    assert [
        len(read_csv_files(f"{lake}/process/any/{name}", "|"))
        for name in ("cut", "whole")
    ] == [2, 1]


def test_append_leaves_existing_files_unchanged(spark, tmp_path):
    folder = tmp_path / "log"
    write_csv(spark.range(3), str(folder), PIPE_QUOTED)
    original_contents = {path: path.read_bytes() for path in folder.glob("part-*")}
    write_csv(spark.range(3, 5), str(folder), PIPE_QUOTED, append=True)
    assert original_contents == {path: path.read_bytes() for path in original_contents}
    assert_rows(
        read_csv(spark, str(folder), PIPE_QUOTED), [(str(n),) for n in range(5)]
    )


def test_backfill_is_idempotent(spark, awkward_source, lake):
    csv_append_sink(spark, awkward_source, lake)
    assert_matches_sql(
        csv_append_sink(spark, awkward_source, lake),
        awkward_source,
        load_equivalent_sql(csv_append_sink),
    )


@pytest.mark.parametrize("count", [0, 200, 275])
def test_csv_split_sink_deduplicates_artists_and_limits_rows_per_file(
    spark, tables, lake, count
):
    artists = [
        {"entity": "artists", "row_id": n, "name": f"a;\n{n}" if n else ""}
        for n in range(count)
    ]
    exported_df = csv_split_sink(spark, tables(store_dump=artists * 2), lake)
    assert_rows(
        exported_df.drop("file_name"),
        [(artist["row_id"], artist["name"] or None) for artist in artists],
    )
    assert (
        exported_df.groupBy("file_name")
        .count()
        .filter("count > 100 OR file_name IS NULL")
        .isEmpty()
    )
    assert all(
        file[0] == ["artist_id", "name"] and len(file) <= 101
        for file in read_csv_files(lake, '"')
    )


def test_sorted_export_preserves_row_order_when_files_are_read_by_name(
    spark, sample_source, lake
):
    row_count = sorted_track_export(spark, sample_source, lake).count()
    files = read_csv_files(lake, '"')
    assert len(files) > 1
    assert [int(record[0]) for file in files for record in file[1:]] == list(
        range(row_count)
    )


def test_json_round_trip_preserves_letters(spark, source):
    result_df = nested_to_text(spark, source).select(
        "person_id_oa", F.json_array_length("letters_json"), "letters"
    )
    letters_by_applicant = {
        row["person_id_oa"]: row["letters"]
        for row in read_table(source, "oa_applicant")
    }
    assert_rows(
        result_df,
        [
            (key, None if letters is None else len(letters), letters)
            for key, letters in letters_by_applicant.items()
        ],
    )
