"""Process Arrow text batches with NumPy, in slices sized independently of Spark's batch size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshape.workers import ship_package

SLICE_BYTES = 1 << 20
_ROW_OVERHEAD_BYTES = 32
_MAX_BUFFERED_COUNTS = 300_000
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_tasks(spark: SparkSession) -> None:
    """Ship the package to executors and cap the Arrow batch size at a few slices, unless already configured.

    Several copies of each batch are held off-heap, so Spark's default batch size inflates executor memory usage.
    """
    ship_package(spark)
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, 6_000_000)


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total weight of at most ``limit`` each. An oversized item gets its own slice."""
    cum_weights = np.cumsum(weights, dtype=np.int64)
    start = 0
    while start < len(cum_weights):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    cum_weights,
                    cum_weights[start] - weights[start] + limit,
                    side="right",
                )
            ),
        )
        yield slice(start, stop)
        start = stop


def text_slices(texts: pa.Array, limit: int) -> Iterator[slice]:
    """Yield row slices of about ``limit`` bytes without splitting any text."""
    return slice_by_weight(
        pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_OVERHEAD_BYTES, limit
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about ``limit`` bytes in ``column``."""
    for batch in batches:
        for row_slice in text_slices(batch[column], limit):
            yield batch[row_slice]


def make_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    limit: int = SLICE_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF from a vectorized function that returns one ``return_type`` value per text."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in text_slices(texts, limit):
                yield func(texts[row_slice])

    configure_arrow_tasks(spark)
    return F.arrow_udf(process_batches, return_type)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Configure the session for this package's Arrow tasks and apply ``func`` with ``mapInArrow``."""
    configure_arrow_tasks(df.sparkSession)
    return df.mapInArrow(func, schema)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(content: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. This is the inverse of ``flatten_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def append_terminator(
    content: np.ndarray, offsets: np.ndarray, terminator: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Append ``terminator`` to each flattened text and return the updated bytes and offsets."""
    terminators = np.frombuffer(terminator * (len(offsets) - 1), np.uint8)
    terminated = np.insert(
        content, np.repeat(offsets[1:], len(terminator)), terminators
    )
    return terminated, offsets + len(terminator) * np.arange(len(offsets))


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2] - boundaries[::2]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Expand segment lengths into one segment ID per element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment as float64. Empty segments sum to 0."""
    sums = np.zeros(len(offsets) - 1)
    non_empty = offsets[:-1] < offsets[1:]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=np.float64)
    return sums


def scramble(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def combine_counts(tables: Iterable[pa.Table]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate the last column, ``count``, by the others in a bounded buffer. Spark computes the final sums."""

    def sum_counts(partials: list[pa.Table]) -> pa.Table:
        keys = partials[0].column_names[:-1]
        totals = (
            pa.concat_tables(partials)
            .group_by(keys, use_threads=False)
            .aggregate([("count", "sum")])
        )
        return totals.select([*keys, "count_sum"]).rename_columns([*keys, "count"])

    buffer = []
    for table in tables:
        buffer.append(table)
        if sum(map(len, buffer)) >= 2 * _MAX_BUFFERED_COUNTS:
            buffer = [sum_counts(buffer)]
            if len(buffer[0]) >= _MAX_BUFFERED_COUNTS:
                yield from buffer.pop().to_batches(1 << 16)
    if buffer:
        yield from sum_counts(buffer).to_batches(1 << 16)
