"""Test that streaming results match batch results regardless of arrival order, restarts and replays."""

import hashlib
import os
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from lakeshape.sources.lake import Lake
from lakeshape.sources.stored_table import VersionedTable
from lakeshape.sql import load_equivalent_sql
from lakeshape.streaming.file_sync import sync_files
from lakeshape.streaming.folder_sync import sync_folder
from lakeshape.streaming.ledger_totals import update_daily_totals
from lakeshape.streaming.marketing_activity import (
    read_rejected_activity,
    update_marketing_activity,
)
from lakeshape.streaming.opportunity_states import update_opportunity_states
from tests.landed import make_landed_file, iter_valid_records
from tests.support import (
    assert_matches_sql,
    assert_rows,
    read_table,
    collect_records,
    write_table,
)


@pytest.fixture
def inbox(tmp_path):
    return tmp_path / "inbox"


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (update_daily_totals, "erp_ledgertrans"),
        (update_opportunity_states, "crm_opportunity"),
    ],
)
def test_written_but_uncommitted_batch_is_not_double_counted(
    spark, awkward_source, inbox, lake, monkeypatch, job, table
):
    rows = read_table(awkward_source, table)
    original_replace = VersionedTable.replace

    def write_input_file(part):
        write_table(inbox / f"{part}.parquet", table, rows[part::4])

    def replace_and_crash(versioned_table, df):
        original_replace(versioned_table, df)
        raise RuntimeError("outage")

    write_input_file(0)
    write_input_file(1)
    job(spark, str(inbox), lake, files_per_batch=1)
    write_input_file(2)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="outage"
    ):
        patch.setattr(VersionedTable, "replace", replace_and_crash)
        job(spark, str(inbox), lake)
    write_input_file(3)
    assert_matches_sql(
        job(spark, str(inbox), lake), awkward_source, load_equivalent_sql(job)
    )


def test_redelivered_records_are_deduplicated_after_restart(
    spark, awkward_source, inbox, lake
):
    files = read_table(awkward_source, "landing_file")
    duplicate_files = [
        file | {"file_path": f"again/{file['file_path']}"} for file in files
    ]
    for batch_id, batch in enumerate([files[:12], files[12:] + duplicate_files]):
        write_table(inbox / f"{batch_id}.parquet", "landing_file", batch)
        update_marketing_activity(spark, str(inbox), lake)
    # Simulate a crash: deleting the checkpoint commit file forces a replay of the last batch.
    for commit_file in Path(lake, "streams/marketing/progress/commits").glob("*1*"):
        commit_file.unlink()
    activity_df = update_marketing_activity(spark, str(inbox), lake)

    fields = ("message_id", "email", "action", "action_time")
    expected = {
        (file["dataset"], *map(record.get, fields))
        for file, record in iter_valid_records(awkward_source, "mail")
    }
    assert_rows(activity_df, expected)
    reasons = {
        row["reason"].partition(":")[0]
        for row in collect_records(read_rejected_activity(Lake.open(spark, lake)))
    }
    assert reasons == {"unreadable file", "wrong number of fields"}
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_only_new_and_changed_files_are_published(spark, inbox, lake):
    def sync_batch(batch_name, *files):
        rows = [
            make_landed_file(path, "any", "mail", content, day=day)
            for path, content, day in files
        ]
        write_table(inbox / f"{batch_name}.parquet", "landing_file", rows)
        return {
            row["file_path"]: row
            for row in collect_records(sync_files(spark, str(inbox), lake))
        }

    first = sync_batch(
        "a",
        ("x/kept.gz", b"\0\xff", 1),
        ("x/changed", b"old", 1),
        ("_empty 5%", b"", 1),
        ("../out", b"!", 1),
    )
    second = sync_batch("b", ("x/kept.gz", b"\0\xff", 1), ("x/changed", b"new", 3))
    third = sync_batch("c", ("x/changed", b"stale", 2))

    assert third == second
    assert [
        path for path in second if second[path]["version"] != first[path]["version"]
    ] == ["x/changed"]
    assert second["x/changed"]["sha256"] == hashlib.sha256(b"new").hexdigest()
    assert all(
        row["process"] and row["code"] and row["started_at"] <= row["finished_at"]
        for row in third.values()
    )
    contents = {
        path: Path(lake, "files", path).read_bytes()
        for path in ("x/kept.gz", "x/changed", "_empty 5%")
    }
    assert contents == {"x/kept.gz": b"\0\xff", "x/changed": b"new", "_empty 5%": b""}
    assert third["../out"]["size_bytes"] == 1
    assert not Path(lake, "out").exists()

    assert (
        sync_batch("d", ("x/changed", b"same time, other bytes", 3))["x/changed"][
            "size_bytes"
        ]
        == 22
    )


def test_folder_sync_copies_new_changed_and_missing_files_without_deleting(
    spark, tmp_path, lake
):
    source = tmp_path / "source"
    target = tmp_path / "target"
    (source / "a/b c").mkdir(parents=True)
    contents = {
        "kept": b"1",
        "a/b c/_empty 5%": b"",
        "a/rewritten": b"ab",
        "a/gone": b"2",
    }
    contents |= {"lost": b"3", "longer": b"4"}
    for path, content in contents.items():
        (source / path).write_bytes(content)
    sync_folder(spark, str(source), lake, str(target))

    unchanged_stat = (target / "kept").stat()
    original_mtime_ns = (source / "longer").stat().st_mtime_ns
    changes = {"a/rewritten": b"ba", "longer": b"44", "a/new": b"5"}
    for path, content in changes.items():
        (source / path).write_bytes(content)
    os.utime(source / "longer", ns=(original_mtime_ns, original_mtime_ns))
    (source / "a/gone").unlink()
    (target / "lost").unlink()
    inventory_df = sync_folder(spark, str(source), lake, str(target)).select(
        "file_path", "times_copied", "sha256"
    )

    recopied = {"a/rewritten", "longer", "lost"}
    expected = contents | changes
    assert_rows(
        inventory_df,
        [
            (path, 1 + (path in recopied), hashlib.sha256(expected[path]).hexdigest())
            for path in expected
        ],
    )
    assert {path: (target / path).read_bytes() for path in expected} == expected
    assert (target / "kept").stat().st_mtime_ns == unchanged_stat.st_mtime_ns
