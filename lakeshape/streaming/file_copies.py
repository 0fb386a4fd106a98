"""List, copy and checksum individual files on the executors, which Spark has no source or sink for.

Folders are given as qualified URIs. Files are copied through a bounded buffer to a staging path and then moved
into place, so a failed or retried task never leaves a partial file at the target path.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs

from lakeshape.workers import resolve_filesystem

LISTING_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "is_folder": pa.bool_(),
        "size": pa.int64(),
        "modified_ns": pa.int64(),
    }
)

_MAX_NAME_BYTES = 255
_BUFFER_BYTES = 8 << 20


def safe_target_path(file_path: str) -> str:
    """Return ``file_path`` unchanged, or a hashed fallback if it is invalid or would escape the target folder."""
    parts = file_path.split("/")
    if any(
        part in ("", ".", "..") or "\0" in part or len(part.encode()) > _MAX_NAME_BYTES
        for part in parts
    ):
        return f"_unsafe_names/{hashlib.sha256(file_path.encode()).hexdigest()}"
    return file_path


class Folder:
    """Access to the files under a root folder by relative path."""

    def __init__(self, uri: str) -> None:
        self._files, self._root = resolve_filesystem(uri)

    def _locate(self, file_path: str) -> str:
        return f"{self._root}/{safe_target_path(file_path)}"

    def entries(self, subfolder: str) -> list[fs.FileInfo]:
        """List the direct children of a subfolder. Pass '' to list the root folder."""
        return self._files.get_file_info(fs.FileSelector(f"{self._root}/{subfolder}"))

    def look_up(self, file_paths: list[str]) -> list[fs.FileInfo]:
        """Return each file's metadata. Size and modification time are None for missing files."""
        return self._files.get_file_info(list(map(self._locate, file_paths)))

    def read(self, file_path: str) -> Iterator[bytes]:
        """Yield a file's content in chunks."""
        with self._files.open_input_file(self._locate(file_path)) as stream:
            yield from iter(
                partial(stream.read, min(stream.size(), _BUFFER_BYTES)), b""
            )

    def write(self, file_path: str, content: Iterable[bytes]) -> None:
        """Create or replace a file."""
        path = self._locate(file_path)
        folder = path.rpartition("/")[0]
        staging_path = f"{folder}/_draft-{uuid.uuid4().hex}"
        self._files.create_dir(folder)
        with self._files.open_output_stream(staging_path, compression=None) as stream:
            stream.writelines(content)
        self._files.move(staging_path, path)


def _with_finished_at(batch: pa.RecordBatch) -> pa.RecordBatch:
    now = pa.scalar(datetime.now(UTC).replace(tzinfo=None), pa.timestamp("us"))
    return batch.append_column("finished_at", pa.repeat(now, len(batch)))


def _iter_file_contents(parquet_uri: str) -> Iterator[pa.Scalar]:
    file_system, path = resolve_filesystem(parquet_uri)
    with pq.ParquetFile(path, filesystem=file_system) as parquet_file:
        for batch in parquet_file.iter_batches(16, columns=["content"]):
            yield from batch["content"]


def publish_rows(
    target: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write each ``file_path`` from the ``content`` at row ``inbox_row`` of the Parquet file ``inbox_file``.

    Input must be sorted by ``inbox_file`` and ``inbox_row``. The output drops both and adds ``finished_at``.
    """
    folder, current_file, contents = Folder(target), None, iter(())
    for batch in batches:
        for row in batch.select(["file_path", "inbox_file", "inbox_row"]).to_pylist():
            if row["inbox_file"] != current_file:
                current_file, contents = row["inbox_file"], enumerate(
                    _iter_file_contents(row["inbox_file"])
                )
            content = next(
                content
                for row_index, content in contents
                if row_index == row["inbox_row"]
            )
            folder.write(row["file_path"], [content.as_py()])
        yield _with_finished_at(batch.drop_columns(["inbox_file", "inbox_row"]))


def list_folders(
    source: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """List the folder at each ``file_path``, yielding batches with ``LISTING_SCHEMA``."""
    folder = Folder(source)
    for subfolder in (
        path for batch in batches for path in batch["file_path"].to_pylist()
    ):
        entries = [
            entry
            for entry in folder.entries(subfolder)
            if entry.is_file or entry.type == fs.FileType.Directory
        ]
        paths = [f"{subfolder}/{entry.base_name}".lstrip("/") for entry in entries]
        metadata_columns = (
            [not e.is_file for e in entries],
            [e.size for e in entries],
            [e.mtime_ns for e in entries],
        )
        yield pa.record_batch([paths, *metadata_columns], schema=LISTING_SCHEMA)


def select_outdated(
    target: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Select the listed files that are missing from the target, differ in size, or changed since the last copy.

    ``copied_ns`` is the source file's modification time when it was last copied. If no copy is recorded,
    the target file's modification time is used instead.
    """

    def is_outdated(source_file: dict, target_file: fs.FileInfo) -> bool:
        if target_file.size != source_file["size"]:
            return True
        if source_file["copied_ns"] is None:
            return source_file["modified_ns"] > target_file.mtime_ns
        return source_file["modified_ns"] != source_file["copied_ns"]

    folder = Folder(target)
    for batch in batches:
        outdated_mask = map(
            is_outdated,
            batch.to_pylist(),
            folder.look_up(batch["file_path"].to_pylist()),
        )
        yield batch.filter(pa.array(outdated_mask, pa.bool_()))


def copy_files(
    source: str, target: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Copy each ``file_path`` from ``source`` to ``target`` and add ``finished_at``."""
    source_folder = Folder(source)
    target_folder = Folder(target)
    for batch in batches:
        for file_path in batch["file_path"].to_pylist():
            target_folder.write(file_path, source_folder.read(file_path))
        yield _with_finished_at(batch)


def measure_files(
    target: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Keep the rows whose ``file_path`` exists in the target, and add each file's ``size_bytes`` and ``sha256``."""
    folder = Folder(target)

    def compute_sha256(file_path: str) -> str:
        hasher = hashlib.sha256()
        for chunk in folder.read(file_path):
            hasher.update(chunk)
        return hasher.hexdigest()

    for batch in batches:
        sizes = pa.array(
            [file.size for file in folder.look_up(batch["file_path"].to_pylist())],
            pa.int64(),
        )
        existing = batch.append_column("size_bytes", sizes).filter(sizes.is_valid())
        yield existing.append_column(
            "sha256",
            pa.array(
                map(compute_sha256, existing["file_path"].to_pylist()), pa.string()
            ),
        )
