"""Test landed-file jobs against a pure Python reference implementation that parses the same bytes."""

import gzip
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from lakeshape.functions.parsing import parse_integer
from lakeshape.plans.landing.files import collect_files
from lakeshape.plans.marketing.attribution import campaign_attribution
from lakeshape.plans.marketing.engagement import campaign_engagement
from lakeshape.plans.marketing.folders import load_export_folder
from lakeshape.plans.marketing.loads import (
    csv_typed_scan,
    load_marketing_archives,
    load_marketing_exports,
)
from lakeshape.plans.marts.activities import (
    csv_legacy_scan,
    mart_lead_followup,
    mart_opportunity_task,
)
from lakeshape.plans.quality.audits import landed_file_audit
from lakeshape.plans.store.playlists import csv_blocks_scan, csv_inferred_scan
from lakeshape.sources.database import Database
from lakeshape.sources.lake import Lake
from lakeshape.sources.landed_files import get_valid_records, unpack_files
from tests.landed import (
    LEGACY_COLUMNS,
    MAIL_COLUMNS,
    csv_bytes,
    make_landed_file,
    records_to_dicts,
    iter_valid_records,
    parse_records,
    zip_bytes,
)
from tests.support import assert_rows, read_table, collect_records


def integer(text, pattern=r"([+-]?[0-9]+)"):
    match = re.fullmatch(pattern, text or "")
    return int(match[1]) if match and -(2**63) <= int(match[1]) < 2**63 else None


def reference_parse_id(text):
    return integer(text, r"([+-]?[0-9]+)(\.0+)?")


def number(text):
    return (
        float(text)
        if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?", text or "")
        else None
    )


def reference_parse_time(text, fmt="%Y-%m-%d %H:%M:%S"):
    try:
        return datetime.strptime(text or "", fmt)
    except ValueError:
        return None


def reference_parse_euros(text):
    match = re.fullmatch(r"([0-9]{1,16}),([0-9]{2}) €", text or "")
    return Decimal(f"{match[1]}.{match[2]}") if match else None


def read_block_tables(source):
    """Return (folder, header, records by block name) for each folder with a header. Unreadable blocks are empty."""
    folders = defaultdict(dict)
    for file in read_table(source, "landing_file"):
        if file["dialect"] == "blocks":
            folder, _, name = file["file_path"].rpartition("/")
            folders[folder][name.removesuffix(".csv.gz")] = parse_records(file) or []
    return [
        (folder, blocks["00000"].pop(0), blocks)
        for folder, blocks in folders.items()
        if blocks.get("00000")
    ]


def test_exports_are_loaded_as_text(spark, source):
    expected = (
        (file["dataset"], file["file_path"], *map(record.get, MAIL_COLUMNS))
        for file, record in iter_valid_records(source, "mail")
    )
    assert_rows(load_marketing_exports(spark, source), expected)


def test_archives_are_loaded_as_text(spark, source):
    expected = (
        (file["file_path"], *map(row.get, MAIL_COLUMNS))
        for file, row in iter_valid_records(source, "mail_zip")
    )
    assert_rows(load_marketing_archives(spark, source), expected)


def test_typed_scan_counts_unparseable_values(spark, source, configure):
    # One of the timestamps falls in this time zone's spring DST gap.
    configure("spark.sql.session.timeZone", "Europe/Madrid")
    expected = []
    for file, record in iter_valid_records(source, "mail"):
        raw = [record.get(name) for name in ("message_id", "action_time", "amount")]
        parsed = [
            integer(raw[0]),
            reference_parse_time(raw[1], "%d/%m/%Y %H:%M:%S"),
            reference_parse_euros(raw[2]),
        ]
        error_count = sum(
            text is not None and value is None
            for text, value in zip(raw, parsed, strict=True)
        )
        expected.append(
            (
                file["file_path"],
                parsed[0],
                record.get("action"),
                parsed[1],
                parsed[2],
                error_count,
            )
        )
    assert_rows(csv_typed_scan(spark, source), expected)


def test_typed_scan_raises_on_unknown_column(spark, awkward_source):
    with pytest.raises(ValueError, match="mesage_id"):
        csv_typed_scan(
            spark,
            awkward_source,
            {"message_id": parse_integer, "mesage_id": parse_integer},
        )


def test_campaign_engagement_deduplicates_records(spark, source):
    contacts = read_table(source, "crm_contact")
    crm_emails = {
        (contact["email_address"] or "").strip().lower()
        for contact in contacts
        if contact["statecode"] == 0
    }
    distinct = {
        tuple(map(record.get, MAIL_COLUMNS[:5]))
        for _, record in iter_valid_records(source, "mail", "mail_zip")
    }
    action_counts = defaultdict(Counter)
    recipients = defaultdict(set)
    for _, campaign, email, action, _ in distinct:
        action_counts[campaign][action] += 1
        recipients[campaign] |= {(email or "").strip().lower()} - {""}
    expected = (
        (
            name,
            counts["sent"],
            counts["open"],
            counts["click"],
            len(recipients[name]),
            len(recipients[name] & crm_emails),
        )
        for name, counts in action_counts.items()
    )
    assert_rows(campaign_engagement(spark, source), expected)


def test_legacy_scan_preserves_quoted_line_breaks(spark, source):
    expected = []
    for file, row in iter_valid_records(source, "legacy"):
        key = next(iter(row.values()))
        free_text = row.get("notes", row.get("call_feedback"))
        expected.append(
            (file["file_path"], key, row["subject"], free_text, row["status"])
        )
    assert_rows(csv_legacy_scan(spark, source), expected)


@pytest.mark.parametrize(
    ("job", "dataset", "columns"),
    [
        (
            mart_opportunity_task,
            "task",
            ("task_id", "status", "creation_date", "actual_end"),
        ),
        (mart_lead_followup, "followup", LEGACY_COLUMNS["followup"]),
    ],
)
def test_legacy_marts_are_typed_and_deduplicated(spark, source, job, dataset, columns):
    def parse_field(name, text):
        return (
            reference_parse_id(text)
            if name.endswith("_id")
            else (
                reference_parse_time(text) if name.endswith(("_date", "_end")) else text
            )
        )

    expected = {
        tuple(parse_field(name, record[name]) for name in columns)
        for file, record in iter_valid_records(source, "legacy")
        if file["dataset"] == dataset
    }
    assert_rows(job(spark, source), expected)


def test_blocks_are_reassembled_in_numeric_order(spark, source):
    expected = []
    for folder, header, blocks in read_block_tables(source):
        sorted_names = sorted(
            (name for name in blocks if name.startswith("00000")),
            key=lambda name: int(name[6:] or 0),
        )
        rows = records_to_dicts(
            header, [record for name in sorted_names for record in blocks[name]]
        )
        expected += [
            (
                folder,
                n,
                reference_parse_id(row["playlist_id"]),
                reference_parse_id(row["track_id"]),
                number(row["rating"]),
                row["note"],
            )
            for n, row in enumerate(rows, 1)
        ]
    assert_rows(csv_blocks_scan(spark, source), expected)


def test_types_are_inferred_from_every_value(spark, source):
    expected = []
    for folder, header, blocks in read_block_tables(source):
        rows = records_to_dicts(
            header, [record for block in blocks.values() for record in block]
        )
        for ordinal, name in enumerate(header, 1):
            values = [row[name] for row in rows if row[name]]
            parsers = {
                "empty": lambda _: None,
                "integer": integer,
                "float": number,
                "text": str,
            }
            inferred_type = next(
                type_name
                for type_name, parse in parsers.items()
                if None not in map(parse, values)
            )
            expected.append(
                (folder, ordinal, name, inferred_type, len(rows), len(values))
            )
    assert_rows(csv_inferred_scan(spark, source), expected)


def test_file_audit_accounts_for_every_file_and_record(spark, source):
    totals = defaultdict(Counter)
    files = read_table(source, "landing_file")
    headers = {folder: header for folder, header, _ in read_block_tables(source)}
    for file in files:
        records, counts = parse_records(file), totals[file["dataset"], file["dialect"]]
        folder, _, name = file["file_path"].rpartition("/")
        if file["dialect"] == "blocks" and name != "00000.csv.gz":
            header, data_records = headers.get(folder), records or []
        else:
            header, *data_records = records or [None]
        counts.update(
            files=1,
            unreadable=records is None,
            headless=records is not None and not header,
        )
        for record in data_records:
            if not header:
                counts["stray"] += 1
            else:
                counts[
                    (
                        "misshapen"
                        if len(record) != len(header)
                        else "header" if record == header else "sound"
                    )
                ] += 1
    metrics = (
        "files",
        "unreadable",
        "headless",
        "sound",
        "misshapen",
        "header",
        "misquoted",
        "stray",
    )
    expected = [
        (*key, *(counts[metric] for metric in metrics))
        for key, counts in totals.items()
    ]
    assert sum(counts["files"] for counts in totals.values()) == len(files)
    assert_rows(landed_file_audit(spark, source), expected)


def test_file_audit_reports_truncated_blocks_missing_headers_unknown_dialects_and_unclosed_quotes(
    spark, tables
):
    # The files and their defects are synthetic.
    block = gzip.compress(b"1;2\n3\n")
    files = [
        make_landed_file("a/00000.csv.gz", "d", "blocks", gzip.compress(b"x;y\n")),
        make_landed_file("a/00000_1.csv.gz", "d", "blocks", block),
        make_landed_file("a/00000_2.csv.gz", "d", "blocks", block[:-4]),
        make_landed_file("b/00000_1.csv.gz", "d", "blocks", block),
        make_landed_file("sheet.xls", "d", "sheet", b"x;y\n1;2\n"),
        make_landed_file(
            "open.csv", "d", "mail", b'x;y\r\n0;0\r\n1;"open\r\n2;b\r\n3;c\r\n'
        ),
    ]
    assert_rows(
        landed_file_audit(spark, tables(landing_file=files)).drop("dataset"),
        [
            ("blocks", 4, 1, 1, 1, 1, 0, 0, 2),
            ("sheet", 1, 1, 0, 0, 0, 0, 0, 0),
            ("mail", 1, 0, 0, 1, 0, 0, 1, 0),
        ],
    )


def test_attribution_matches_brute_force(spark, source):
    def normalize_email(text):
        return (text or "").strip().lower()

    touches_by_email = defaultdict(set)
    for _, row in iter_valid_records(source, "mail", "mail_zip"):
        action_time = reference_parse_time(row.get("action_time"), "%d/%m/%Y %H:%M:%S")
        if (
            normalize_email(row.get("email"))
            and action_time
            and row.get("campaign")
            and row.get("action") in ("open", "click")
        ):
            touches_by_email[normalize_email(row["email"])].add(
                (action_time, row["campaign"], row["action"])
            )
    contacts = {
        row["person_id"]: row
        for row in read_table(source, "crm_contact")
        if row["statecode"] == 0
    }
    versions = sorted(
        read_table(source, "crm_opportunity"), key=lambda row: row["modifiedon"]
    )
    expected = []
    for key, row in {row["opportunity_id"]: row for row in versions}.items():
        if row["person_id"] in contacts:
            touches = (
                touches_by_email[
                    normalize_email(contacts[row["person_id"]]["email_address"])
                ]
                if row["createdon"]
                else ()
            )
            ages = [
                (row["createdon"] - action_time, campaign)
                for action_time, campaign, _ in touches
            ]
            recent = [
                (age, campaign)
                for age, campaign in ages
                if timedelta(0) <= age <= timedelta(90)
            ]
            first, last = (
                min([(sign * age, name) for age, name in recent], default=(0, None))[1]
                for sign in (-1, 1)
            )
            expected.append(
                (key, row["person_id"], row["statecode"], len(recent), first, last)
            )
    assert_rows(campaign_attribution(spark, source), expected)


def test_attribution_window_bounds_are_inclusive(spark, tables):
    campaigns_by_time = {
        "31/12/2016 23:59:59": "early",
        "01/01/2017 00:00:00": "b a",
        "01/04/2017 00:00:00": "z y y",
    }
    rows = [
        (" A@mail.example", name, "open", ts)
        for ts, names in campaigns_by_time.items()
        for name in names.split()
    ]
    created = datetime(2017, 4, 1)
    content = csv_bytes([("email", "campaign", "action", "action_time"), *rows], "mail")
    source = tables(
        landing_file=[make_landed_file("a", "d", "mail", content)],
        crm_contact=[
            {"person_id": 1, "statecode": 0, "email_address": "a@mail.example"}
        ],
        crm_opportunity=[
            {
                "opportunity_id": 5,
                "person_id": 1,
                "createdon": created,
                "modifiedon": created,
            }
        ],
    )
    assert_rows(campaign_attribution(spark, source), [(5, 1, None, 4, "a", "y")])


def test_folder_load_preserves_all_columns_without_python_workers(
    spark, tmp_path, lake, monkeypatch
):
    # The exports and their defects are synthetic.
    files = {
        "west/a.csv": 'id;note;id;rate\r\n1;"Año; ""5 €""\r\n";9;2\r\nshort\r\n2;"open;9;3\r\n'.encode(
            "cp1252"
        ),
        "west/undecodable.csv": b"id\r\n\x81\r\n",
        "world/deep/b.csv": "\N{ZERO WIDTH NO-BREAK SPACE}rate;ID;id;new.one\n1e1;ж;;\n".encode(),
    }
    for path, content in files.items():
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_bytes(content)
    monkeypatch.setattr(spark.sparkContext, "pythonExec", "no-such-interpreter")
    exports = [
        {"path": "west", "dataset": "d", "charset": "cp1252"},
        {"path": "world", "dataset": "d"},
    ]
    loaded = collect_records(
        load_export_folder(spark, str(tmp_path), lake, exports=exports).orderBy(
            "file_path"
        )
    )
    assert [[tuple(cell.values()) for cell in row["cells"]] for row in loaded] == [
        [
            ("id", 1, None, None),
            ("note", None, None, 'Año; "5 €"\r\n'),
            ("rate", None, 2.0, None),
        ],
        [("ID", None, None, "ж"), ("rate", None, 10.0, None)],
    ]
    target = Lake.open(spark, lake)
    table = target.tables("marketing").table("marketing_export_d")
    assert table.columns == ["file_path", "ID", "id_1", "new.one", "note", "rate"]
    assert_rows(
        target.tables("rejects").table("export_folders").select("record_no", "reason"),
        [
            (2, "wrong number of fields"),
            (3, "broken quoting"),
            (None, "unreadable file: not in its charset"),
        ],
    )


def test_table_is_truncated_when_dataset_has_no_files(spark, tables, lake):
    for dataset in ("old", "new"):
        load_marketing_exports(
            spark,
            tables(
                landing_file=[make_landed_file("a", dataset, "mail", b"link\r\nx\r\n")]
            ),
            lake,
        )
    marketing_tables = Lake.open(spark, lake).tables("marketing")
    assert [
        marketing_tables.table(f"marketing_export_{dataset}").count()
        for dataset in ("old", "new")
    ] == [0, 1]


@pytest.fixture
def faulty_files(tables):
    """Create two synthetic files per dialect: one with a valid and a short record, and one that is unreadable."""
    mail = csv_bytes(
        [("message_id", "amount"), ("1", "5,00 €"), ("short",)], "mail", "cp1252"
    )
    legacy = gzip.compress(
        csv_bytes([("task_id", "status"), ("1", "Open"), ("short",)], "legacy")
    )
    return tables(
        landing_file=[
            make_landed_file("a.csv", "info", "mail", mail, "cp1252"),
            make_landed_file("wrong-charset.csv", "info", "mail", mail, "utf-8"),
            make_landed_file("a.zip", "info", "mail_zip", zip_bytes(mail), "cp1252"),
            make_landed_file(
                "two-members.zip", "info", "mail_zip", zip_bytes(mail, mail), "cp1252"
            ),
            make_landed_file("a.gz", "task", "legacy", legacy),
            make_landed_file("not-gzip.gz", "task", "legacy", b"plain text"),
        ]
    )


@pytest.mark.parametrize(
    ("job", "table", "readable", "unreadable"),
    [
        (load_marketing_exports, "marketing_exports", "a.csv", "wrong-charset.csv"),
        (load_marketing_archives, "marketing_archives", "a.zip", "two-members.zip"),
        (csv_legacy_scan, "legacy_files", "a.gz", "not-gzip.gz"),
    ],
)
def test_load_reports_rejects_and_is_idempotent(
    spark, faulty_files, lake, job, table, readable, unreadable
):
    job(spark, faulty_files, lake)
    assert job(spark, faulty_files, lake).count() == 1
    rejects = Lake.open(spark, lake).tables("rejects").table(table)
    assert_rows(
        rejects.selectExpr(
            "file_path", "record_no", "substring_index(reason, ':', 1)", "fields"
        ),
        [
            (readable, 2, "wrong number of fields", ["short"]),
            (unreadable, None, "unreadable file", None),
        ],
    )


def test_archive_load_is_profiled(spark, faulty_files, lake):
    load_marketing_archives(spark, faulty_files, lake)
    profile = collect_records(
        Lake.open(spark, lake).tables("profiles").table("marketing_archives")
    )
    assert {(column["data_kind"], column["row_count"]) for column in profile} == {
        ("text", 1)
    }
    assert {column["column_name"] for column in profile if column["non_null"]} == {
        "file_path",
        "message_id",
        "amount",
    }


def test_exports_and_archives_load_into_database(spark, faulty_files, database_name):
    for job in (load_marketing_exports, load_marketing_archives):
        assert_rows(
            job(spark, faulty_files, database=database_name).select(
                "message_id", "amount"
            ),
            [("1", "5,00 €")],
        )
    assert Database.configured(spark, database_name).table_names() == [
        "marketing_archives",
        "marketing_export_info",
    ]


def test_collect_files_reads_from_folder(spark, tmp_path):
    (tmp_path / "export.zip").write_bytes(
        zip_bytes(csv_bytes([("campaign",), ("Año €",)], "mail", "cp1252"))
    )
    files = collect_files(spark, str(tmp_path), "marketing", "mail_zip", "cp1252")
    records = get_valid_records(unpack_files(files, "mail_zip"), ["campaign"])
    assert_rows(
        records.select("file_path", "campaign"),
        [(f"{tmp_path}/export.zip".lstrip("/"), "Año €")],
    )
