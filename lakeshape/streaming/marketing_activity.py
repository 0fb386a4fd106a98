"""Load marketing activity into a single table, deduplicating records from overlapping exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshape import storage
from lakeshape.sources.lake import Lake
from lakeshape.sources.landed_files import validate_records, unpack_files
from lakeshape.sources.schemas import LANDED_FILE
from lakeshape.streaming.inbox import read_inbox_stream, run_available_now

_DEDUP_COLUMNS = ("message_id", "email", "action", "action_time")

_OUTPUT_SCHEMA = """
    dataset string, message_id string, email string, action string, action_time string,
    reject struct<file_path string, record_no bigint, reason string, fields array<string>>, outcome string
"""


def _folder(lake: Lake) -> str:
    return lake.path("streams", "marketing")


def _written(lake: Lake, outcome: str) -> DataFrame:
    path = f"{_folder(lake)}/records"
    records = lake.spark.read.load(
        [path] if storage.exists(lake.spark, path) else [], "parquet", _OUTPUT_SCHEMA
    )
    return records.filter(F.col("outcome") == outcome)


def read_loaded_activity(lake: Lake) -> DataFrame:
    """Return the deduplicated records loaded so far."""
    return _written(lake, "loaded").select("dataset", *_DEDUP_COLUMNS)


def read_rejected_activity(lake: Lake) -> DataFrame:
    """Return the rejected files and records with their rejection reasons."""
    return _written(lake, "rejected").select("dataset", "reject.*")


def update_marketing_activity(
    spark: SparkSession,
    source: str,
    lake: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Load new exports from the ``source`` inbox and return all activity loaded so far.

    A record can be redelivered at any time, so the deduplication state never expires. Each micro-batch
    writes its loaded and rejected records to its own partition, which is overwritten on replay.
    """
    data_lake = Lake.open(spark, lake)
    chunks = unpack_files(
        read_inbox_stream(spark, source, LANDED_FILE, files_per_batch), "mail"
    )
    reject = F.when(
        F.isnotnull("reason"), F.struct("file_path", "record_no", "reason", "fields")
    )
    records = validate_records(chunks, _DEDUP_COLUMNS).select(
        "dataset", *_DEDUP_COLUMNS, reject.alias("reject")
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        output_df = batch_df.withColumn(
            "outcome", F.expr("IF(reject IS NULL, 'loaded', 'rejected')")
        )
        output_df.write.parquet(
            f"{_folder(data_lake)}/records/batch={batch_id}",
            "overwrite",
            partitionBy="outcome",
        )

    run_available_now(
        spark,
        records.dropDuplicates().writeStream.foreachBatch(write_batch),
        _folder(data_lake),
    )
    return read_loaded_activity(data_lake)
