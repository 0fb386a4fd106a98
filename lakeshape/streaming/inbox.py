"""Read an inbox folder as a stream and run streaming queries until all available files are processed."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from lakeshape.session import is_local
from lakeshape.sources.schemas import TableSchema

# RocksDB keeps state on disk instead of the executor heap; changelog checkpointing saves only each batch's changes.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_inbox_stream(
    spark: SparkSession,
    inbox: str,
    table: TableSchema,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from ``inbox`` and its subfolders using the table's declared schema."""
    reader = spark.readStream.schema(table.struct).option("recursiveFileLookup", True)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(inbox)


def run_available_now(
    spark: SparkSession, writer: DataStreamWriter, stream_dir: str
) -> None:
    """Process all available data, resuming from the checkpoint under ``stream_dir``."""
    with _use_state_defaults(spark):
        query = (
            writer.option("checkpointLocation", f"{stream_dir}/progress")
            .trigger(availableNow=True)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _use_state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply state store defaults to config keys that are not already set.

    A query copies the session config when it starts, so the caller's session can be restored right afterwards.
    """
    defaults = dict(_STATE_DEFAULTS)
    if is_local(spark):
        # Each shuffle partition has its own state store, and the default of 200 is far too many for one machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
