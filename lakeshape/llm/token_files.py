"""Read and write a tokenized corpus as compact binary files, sorted by ascending ``doc_id``.

Token ids are replaced by their corpus frequency rank, so that most fit in one byte, and encoded with Stream VByte.
A corpus directory contains:

- ``part-N-ATTEMPT.svb``: concatenated document records. Each has a little-endian header (1 byte: has-id flag;
  8: document id; 4: token count; 4: encoded size in bytes) followed by its encoded ranks.
- ``ids_by_rank.u32``: the token id of each rank, as little-endian unsigned 32-bit integers.
- ``index``: a Parquet table of each ``part``'s ``file``, ``documents``, ``tokens`` and ``first_token``.

The index is written last and lists only completed files, so failed or retried tasks can't corrupt the corpus.
"""

from __future__ import annotations

import math
import struct
from collections.abc import Iterable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lakeshape import storage
from lakeshape.llm import stream_vbyte
from lakeshape.llm.batches import (
    SLICE_BYTES,
    combine_counts,
    flatten_bytes,
    map_batches,
    split_batches,
    make_text_udf,
)
from lakeshape.llm.tokenizing import load_encoder
from lakeshape.operators.ordering import KeyRanges, add_exclusive_running_total
from lakeshape.workers import resolve_filesystem

_HEADER = struct.Struct("<?qII")
_RANKS_FILE = "ids_by_rank.u32"
_INDEX_FOLDER = "index"
_PART_SCHEMA = "part int, file string, documents bigint, tokens bigint"
_DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "start": pa.int64(), "ids": pa.binary()}
)


def _count_ids(
    id_type: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def count_batch(batch: pa.RecordBatch) -> pa.Table:
        counts = np.bincount(flatten_bytes(batch["ids"])[0].view(id_type))
        return pa.table({"id": np.flatnonzero(counts), "count": counts[counts > 0]})

    return combine_counts(map(count_batch, split_batches(batches, "ids")))


def _encode_ranks(id_type: str, ranks: np.ndarray, packed: pa.Array) -> pa.Array:
    documents = (np.frombuffer(ids, id_type) for ids in packed.to_pylist())
    return pa.array(
        [stream_vbyte.encode(ranks.take(ids)) for ids in documents], pa.binary()
    )


def _write_part(
    folder: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    task, (file_system, root) = TaskContext.get(), resolve_filesystem(folder)
    file_name = f"part-{task.partitionId():07d}-{task.taskAttemptId()}.svb"
    num_docs = 0
    num_tokens = 0
    with file_system.open_output_stream(
        f"{root}/{file_name}", compression=None, buffer_size=SLICE_BYTES
    ) as stream:
        for batch in split_batches(batches, "coded"):
            for doc_id, token_count, encoded in zip(
                *batch.to_pydict().values(), strict=True
            ):
                stream.write(
                    _HEADER.pack(
                        doc_id is not None, doc_id or 0, token_count, len(encoded)
                    )
                    + encoded
                )
                num_docs, num_tokens = num_docs + 1, num_tokens + token_count
    part = pa.array([task.partitionId()], pa.int32())
    yield pa.record_batch(
        {
            "part": part,
            "file": [file_name],
            "documents": [num_docs],
            "tokens": [num_tokens],
        }
    )


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int = 0,
    tokens_per_file: int = 25_000_000,
) -> None:
    """Tokenize every text once, append ``end_id``, and write the corpus to a new ``folder``.

    ``tokenizer_file`` is a Hugging Face tokenizers JSON file, read only on the driver. A null or empty text is encoded
    as just ``end_id``. Null document ids sort first, and ties are broken by a hash of the tokens.
    """
    spark = documents.sparkSession
    if storage.list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    vocab_size = 1 + max(
        end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()
    )
    id_type = "<u2" if vocab_size <= 1 << 16 else "<u4"

    tokenize = make_text_udf(
        spark,
        lambda texts: load_encoder(tokenizer_json, id_type).encode(texts, end_id),
        "binary",
    )
    tokenized = documents.select(
        F.col("doc_id").cast("bigint"), tokenize("text").alias("ids")
    )
    # The row id is only there so that large groups of duplicate rows can be split across files.
    tiebreakers = {
        "ids_hash": F.xxhash64("ids"),
        "row": F.monotonically_increasing_id(),
    }
    tokenized = storage.materialize(
        tokenized.withColumns(tiebreakers), compression="zstd"
    )

    partial_counts = map_batches(
        tokenized.select("ids"), partial(_count_ids, id_type), "id bigint, count bigint"
    )
    id_counts = (
        partial_counts.groupBy("id").agg(F.sum("count").alias("count")).toArrow()
    )
    frequencies = np.zeros(vocab_size, np.int64)
    frequencies[id_counts["id"].to_numpy()] = id_counts["count"].to_numpy()
    ids_by_rank = np.argsort(-frequencies, kind="stable")
    storage.create_file(
        spark, f"{folder}/{_RANKS_FILE}", ids_by_rank.astype("<u4").tobytes()
    )

    sort_keys = ["doc_id", *tiebreakers]
    num_files = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(frequencies.sum() / tokens_per_file),
    )
    ranges = KeyRanges.sample(tokenized, sort_keys, tokenized.count(), num_files)
    encode = make_text_udf(
        spark,
        partial(_encode_ranks, id_type, np.argsort(ids_by_rank).astype(np.uint32)),
        "binary",
    )
    token_count = F.expr(f"octet_length(ids) DIV {np.dtype(id_type).itemsize}")
    encoded = ranges.assign(tokenized, "part").select(
        "part", *sort_keys, token_count.alias("count"), encode("ids").alias("coded")
    )
    ordered = (
        encoded.repartitionById(len(ranges), "part")
        .sortWithinPartitions(sort_keys)
        .select("doc_id", "count", "coded")
    )
    write_part = partial(_write_part, storage.qualified_uri(spark, folder))
    part_metadata = storage.materialize(map_batches(ordered, write_part, _PART_SCHEMA))
    index = add_exclusive_running_total(
        part_metadata, F.col("tokens"), "part", "first_token", rows=len(ranges)
    )
    index.write.parquet(f"{folder}/{_INDEX_FOLDER}")


def _read_parts(
    folder: str, ids_by_rank: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, root = resolve_filesystem(folder)
    for part in (row for batch in batches for row in batch.to_pylist()):
        with file_system.open_input_stream(
            f"{root}/{part['file']}", None, SLICE_BYTES
        ) as stream:
            token_offset, buffer = part["first_token"], []
            for remaining_docs in reversed(range(part["documents"])):
                has_id, doc_id, token_count, encoded_size = _HEADER.unpack(
                    stream.read(_HEADER.size)
                )
                ids = ids_by_rank.take(
                    stream_vbyte.decode(stream.read(encoded_size), token_count)
                )
                buffer.append(
                    {
                        "doc_id": doc_id if has_id else None,
                        "start": token_offset,
                        "ids": ids.tobytes(),
                    }
                )
                token_offset += token_count
                if (
                    not remaining_docs
                    or token_offset - buffer[0]["start"] >= SLICE_BYTES
                ):
                    yield pa.RecordBatch.from_pylist(buffer, _DOCUMENT_SCHEMA)
                    buffer = []


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a tokenized corpus as ``doc_id``, ``start`` (the document's token offset in the corpus) and ``ids``.

    ``ids`` holds the original token ids, packed into one binary value as little-endian unsigned 32-bit integers.
    """
    index = spark.read.parquet(f"{folder}/{_INDEX_FOLDER}")
    ids_by_rank = np.frombuffer(
        storage.read_file(spark, f"{folder}/{_RANKS_FILE}"), "<u4"
    )
    read_parts = partial(_read_parts, storage.qualified_uri(spark, folder), ids_by_rank)
    partitioned_index = index.repartitionById(max(1, index.count()), "part")
    return map_batches(
        partitioned_index, read_parts, "doc_id bigint, start bigint, ids binary"
    )
