"""Test failure recovery: interrupted jobs leave their output readable and complete on rerun."""

from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from lakeshape import storage
from lakeshape.operators.ordering import number_rows
from lakeshape.plans.opportunities.changes import merge_opportunities
from lakeshape.sources import piecewise
from lakeshape.sources.lake import Lake
from lakeshape.sources.piecewise import ResumableDataset
from lakeshape.sources.stored_table import KeyedTable, VersionedTable
from lakeshape.storage import SCRATCH_ENV_VAR, StagedWrites, get_shared_folder
from tests.support import assert_rows, read_csv_files


def expect_outage():
    return pytest.raises((PySparkException, Py4JJavaError), match="outage")


def make_failing_rows(spark, failing_id):
    """Return a 1,000-row DataFrame that raises an error when `value` is evaluated for `failing_id`."""
    return spark.range(1000).selectExpr(
        f"IF(id = {failing_id}, raise_error('outage'), id * 2) AS value", "id"
    )


def test_interrupted_landing_resumes_without_rewriting_completed_chunks(spark, lake):
    target = Lake.open(spark, lake)
    valid_df = make_failing_rows(spark, -1)
    dataset = ResumableDataset(
        target.landing("erp"), "rows", ["id"], max_rows_per_file=100
    )

    def get_file_mtimes():
        return {
            path: path.stat().st_mtime_ns
            for path in Path(lake).glob("landing/erp/rows/piece-*/part-*")
        }

    with expect_outage():
        dataset.land(make_failing_rows(spark, 999), "process", "code")
    assert dataset.finished_pieces() == [0, 1, 2]
    assert 0 < dataset.read().count() < 1000
    assert target.manifest().isEmpty()

    partial_mtimes = get_file_mtimes()
    assert dataset.land(valid_df, "process", "code")
    final_mtimes = get_file_mtimes()
    assert partial_mtimes.items() < final_mtimes.items()
    assert dataset.land(valid_df, "process", "code")
    assert get_file_mtimes() == final_mtimes

    assert_rows(dataset.read(), [(str(n), str(2 * n)) for n in range(1000)])
    assert all(
        file[0] == ["id", "value"] and len(file) <= 101
        for file in read_csv_files(lake, "|")
    )
    assert_rows(target.manifest().select("dataset", "row_count"), [("rows", 1000)])


def test_readers_ignore_corrupt_file_in_incomplete_chunk(spark, lake):
    dataset = ResumableDataset(Lake.open(spark, lake).landing("erp"), "rows", ["id"])
    assert not dataset.land(spark.range(1000), "process", "code", max_pieces=1)
    landed_count = dataset.read().count()
    Path(dataset.piece_path(1)).mkdir()
    Path(dataset.piece_path(1), "part-00000.csv.gz").write_text(
        "made up: not gzip at all"
    )
    assert dataset.read().count() == landed_count
    assert dataset.land(spark.range(1000), "process", "code")
    assert dataset.read().count() == 1000


def test_landing_file_source_avoids_full_scan_per_chunk(
    spark, lake, tmp_path, monkeypatch
):
    spark.range(1000, numPartitions=5).write.parquet(str(tmp_path / "source"))
    source = spark.read.parquet(str(tmp_path / "source"))
    zone = Lake.open(spark, lake).landing("erp")
    files_read = []
    dataset = ResumableDataset(zone, "rows", ["id"], rows_per_piece=150)
    write_csv = piecewise.write_csv

    def write_csv_spy(chunk_df, *args):
        scan = chunk_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        files_read.append(scan.selectedPartitions().totalNumberOfFiles())
        return write_csv(chunk_df, *args)

    monkeypatch.setattr(piecewise, "write_csv", write_csv_spy)
    assert not dataset.land(source, "process", "code", max_pieces=2)
    storage.create_text_file(
        spark,
        f"{StagedWrites(spark).begin(dataset.piece_path(2))}/part-0.csv.gz",
        "made up: torn",
    )
    assert_rows(zone.read("rows"), [(str(n),) for n in range(2 * 1000 // 7)])
    with pytest.raises(ValueError, match="other source files"):
        dataset.land(spark.read.parquet(source.inputFiles()[0]), "process", "code")
    assert dataset.land(source, "process", "code")
    assert_rows(zone.read("rows"), [(str(n),) for n in range(1000)])
    assert len(files_read) == 7 and max(files_read) == 2


def test_failed_rerun_keeps_datasets_consistent_with_manifest(spark, lake):
    target = Lake.open(spark, lake)
    zone = target.process("any")
    tables = target.tables("any")

    def publish(first_df, second_df):
        with target.run("process", "code") as run:
            run.publish(zone, "first", first_df)
            run.publish(zone, "second", second_df)

    publish(spark.range(10), spark.range(20))
    tables.replace_table("third", spark.range(30))
    with expect_outage():
        publish(spark.range(5), make_failing_rows(spark, 999))
    with expect_outage():
        tables.replace_table("third", make_failing_rows(spark, 999))
    assert [
        zone.read("first").count(),
        zone.read("second").count(),
        tables.table("third").count(),
    ] == [10, 20, 30]
    assert_rows(
        target.manifest().select("dataset", "row_count"),
        [("first", 10), ("second", 20)],
    )
    assert storage.list_names(spark, zone.folder) == ["first", "second"]


def test_writer_expires_only_its_own_old_snapshots(spark, tmp_path):
    previous_writer, writer = (
        VersionedTable(spark, str(tmp_path), spark.range(0).schema) for _ in range(2)
    )
    previous_writer.replace(spark.range(1))
    for row_count in range(2, 6):
        writer.replace(spark.range(row_count))
    assert storage.list_names(spark, str(tmp_path)) == [
        f"{version:010d}-full" for version in (0, 3, 4)
    ]
    assert writer.read().count() == 5


def test_merge_prunes_buckets_by_key(spark, tmp_path):
    df = spark.range(1000).selectExpr("id", "1 AS version")
    table = KeyedTable(spark, str(tmp_path), df.schema, ["id"], "version")
    assert len(table.merge(df)) == 16
    joined_df, (bucket,) = table.with_stored(df.filter("id = 7"))
    assert {
        Path(file).parent.name
        for file in joined_df.inputFiles()
        if str(tmp_path) in file
    } == {f"bucket={bucket}"}
    assert_rows(joined_df, [(7, 1, {"version": 1})])


def test_failed_merge_preserves_previous_state(spark, tmp_path):
    initial_df = spark.range(10).selectExpr("1L AS value", "id")
    table = KeyedTable(
        spark, str(tmp_path / "table"), initial_df.schema, ["id"], "value"
    )
    assert table.read().isEmpty()
    table.merge(initial_df)
    with expect_outage():
        table.merge(make_failing_rows(spark, 500))
    spark.range(1).selectExpr("99L AS value", "id").write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet(str(tmp_path / "table" / "0000000005-changes"))
    assert_rows(table.read(), [(1, n) for n in range(10)])
    table.merge(make_failing_rows(spark, -1))
    assert_rows(table.read(), [(max(1, 2 * n), n) for n in range(1000)])


def test_change_sets_are_compacted_into_new_snapshot(spark, tmp_path):
    batches = [
        spark.range(n, n + 3).selectExpr("id", f"{n} AS version") for n in range(4)
    ]
    table = KeyedTable(
        spark,
        str(tmp_path / "table"),
        batches[0].schema,
        ["id"],
        "version",
        max_change_sets=2,
    )
    for batch in batches:
        table.merge(batch)
    assert len(table.current_folders()) == 2
    assert_rows(table.read(), [(0, 0), (1, 1), (2, 2), (3, 3), (4, 3), (5, 3)])


def test_late_and_replayed_extracts_do_not_overwrite_newer_versions(
    spark, tables, lake
):
    def make_version(opportunity_id, year, program_id):
        return {
            "opportunity_id": opportunity_id,
            "modifiedon": datetime(year, 1, 1),
            "program_id": program_id,
        }

    oldest = tables(
        crm_opportunity=[
            make_version(1, 2014, "old"),
            make_version(1, 2014, "old"),
            make_version(2, 2014, "old"),
        ]
    )
    newest = tables(crm_opportunity=[make_version(1, 2016, None)])
    late = tables(
        crm_opportunity=[
            make_version(1, 2015, "late"),
            make_version(2, 2015, "late"),
            make_version(3, 2015, "late"),
        ]
    )
    for extract in (oldest, newest, late, oldest):
        merged_df = merge_opportunities(spark, extract, lake)
    assert_rows(
        merged_df.select("opportunity_id", "program_id"),
        [(1, None), (2, "late"), (3, "late")],
    )


def test_row_numbering_is_deterministic_after_shuffle_output_loss(spark):
    numbered_rdd = number_rows(
        spark.range(20_000).repartition(7), "id", "n", start=0
    ).rdd
    partitions = list(range(numbered_rdd.getNumPartitions()))
    rows_before = spark.sparkContext.runJob(numbered_rdd, list, partitions[::2])
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    rows_after = spark.sparkContext.runJob(numbered_rdd, list, partitions[1::2])
    assert sorted(rows_before + rows_after) == [(n, n) for n in range(20_000)]


def test_cluster_does_not_fall_back_to_local_scratch_folder(monkeypatch):
    monkeypatch.setenv(SCRATCH_ENV_VAR, "/local")
    cluster = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster)
    cluster.conf["spark.checkpoint.dir"] = "hdfs:///scratch/"
    assert get_shared_folder(cluster) == "hdfs:///scratch"
