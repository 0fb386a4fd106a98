"""Decompress and parse CSV files stored in a binary column, which Spark has no built-in function for."""

from __future__ import annotations

import codecs
import csv
import gzip
import io
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import islice

import pyarrow as pa

RECORDS_PER_CHUNK = 1_000
RECORDS_PER_BATCH = 20_000

CHUNK_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "dataset": pa.string(),
        "dialect": pa.string(),
        "header": pa.list_(pa.string()),
        "records_before": pa.int64(),
        "records": pa.list_(pa.list_(pa.string())),
        "error": pa.string(),
    }
)

# Standard library exceptions for corrupt or encrypted archives, undecodable bytes and unknown charsets.
_READ_ERRORS = (
    OSError,
    EOFError,
    ValueError,
    LookupError,
    RuntimeError,
    zlib.error,
    zipfile.BadZipFile,
)


def _open_text(content: bytes, container: str | None, charset: str) -> io.TextIOWrapper:
    stream = io.BytesIO(content)
    if container == "gzip":
        stream = gzip.GzipFile(fileobj=stream)
    elif container == "zip":
        archive = zipfile.ZipFile(stream)
        members = [member for member in archive.infolist() if not member.is_dir()]
        if len(members) != 1:
            raise ValueError(f"the archive holds {len(members)} files instead of one")
        stream = archive.open(members[0])
    if stream.read(len(codecs.BOM_UTF8)) != codecs.BOM_UTF8:
        stream.seek(0)
    return io.TextIOWrapper(stream, encoding=charset, newline="")


def _iter_records(reader: Iterator[list[str]]) -> Iterator[list[str] | None]:
    """None stands for a record with broken quoting. An unclosed quote takes the rest of the file with it."""
    while True:
        try:
            # The reader ends a record at either CR or LF. Dropping empty records handles CR LF and LF CR.
            yield from filter(None, reader)
            return
        except csv.Error:
            yield None


def _iter_chunks(file: dict) -> Iterator[dict]:
    file_metadata = {name: file[name] for name in ("file_path", "dataset", "dialect")}
    open_text = partial(_open_text, file["content"], file["container"], file["charset"])
    try:
        if file["quote"] is None:
            raise LookupError("unknown dialect")
        text_stream = open_text()
        # Validate the whole file first, so that a file corrupted near its end emits no records at all.
        while text_stream.read(1 << 20):
            pass
        records = _iter_records(
            csv.reader(
                open_text(),
                delimiter=file["separator"],
                quotechar=file["quote"],
                strict=True,
            )
        )
        header = next(records, []) if file["has_header"] else []
        if header is None:
            raise ValueError("broken quoting in the header")
    except _READ_ERRORS as error:
        yield file_metadata | {
            "records": [],
            "error": f"{type(error).__name__}: {error}",
        }
        return
    record_offset = 0
    while (chunk := list(islice(records, RECORDS_PER_CHUNK))) or not record_offset:
        yield file_metadata | {
            "header": header or None,
            "records_before": record_offset,
            "records": chunk,
        }
        record_offset += RECORDS_PER_CHUNK


def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parse each file into one or more chunks of records and yield them in Arrow batches of bounded size."""
    csv.field_size_limit(2**31 - 1)
    pending_chunks, pending_size = [], 0
    for batch in batches:
        for file in batch.to_struct_array():
            for chunk in _iter_chunks(file.as_py()):
                pending_chunks.append(chunk)
                pending_size += len(chunk["records"]) + 1
                if pending_size >= RECORDS_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(pending_chunks, CHUNK_SCHEMA)
                    pending_chunks, pending_size = [], 0
    if pending_chunks:
        yield pa.RecordBatch.from_pylist(pending_chunks, CHUNK_SCHEMA)
