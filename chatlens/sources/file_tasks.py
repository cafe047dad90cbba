"""Executor-side file operations. Functions that take ``batches`` are passed to ``mapInArrow``.

Tasks may run twice or fail midway, so output is written to a temporary file (a draft) outside the store and
renamed into place once complete. This module is pickled by value for executors and must not import the rest of
the library.
"""

import hashlib
import io
import os
import posixpath
import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import suppress
from functools import lru_cache
from itertools import groupby, islice
from operator import itemgetter
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import csv, fs

Batches = Iterator[pa.RecordBatch]

CHUNK_BYTES = 8 << 20
NAMES_PER_BATCH = 10_000


def is_mounted(uri: str) -> bool:
    """Return whether the URI refers to a file system mounted on every node rather than a storage API."""
    return uri.startswith("file:")


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    if is_mounted(uri):
        return fs.LocalFileSystem(), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe=":/@"))


class _MountedFileSystem:
    """The PyArrow file system methods used for copying, implemented with Python I/O to use less CPU per call."""

    def open_input_file(self, path: str) -> io.FileIO:
        return io.FileIO(path.encode())

    def open_output_stream(self, path: str, compression: None) -> io.FileIO:
        return io.FileIO(path.encode(), "w")

    def create_dir(self, path: str) -> None:
        if not os.path.isdir(path.encode()):
            os.makedirs(path.encode(), exist_ok=True)

    def move(self, path: str, target: str) -> None:
        os.replace(path.encode(), target.encode())


def _resolve_for_copying(uri: str) -> tuple[fs.FileSystem | _MountedFileSystem, str]:
    filesystem, root = _resolve_filesystem(uri)
    return _MountedFileSystem() if is_mounted(uri) else filesystem, root


def list_children(store_uri: str, want_folders: bool, batches: Batches) -> Batches:
    """List the immediate children of each ``path``: directories if ``want_folders`` is set, otherwise files."""
    for batch in batches:
        for parent in batch["path"].to_pylist():
            names = _child_names(store_uri, parent, want_folders)
            while batch_names := list(islice(names, NAMES_PER_BATCH)):
                yield pa.record_batch(
                    {"path": [posixpath.join(parent, name) for name in batch_names]}
                )


def _child_names(store_uri: str, parent: str, want_folders: bool) -> Iterator[str]:
    store_fs, root = _resolve_filesystem(store_uri)
    folder = posixpath.join(root, parent)
    if is_mounted(store_uri):
        with suppress(FileNotFoundError), os.scandir(folder.encode()) as entries:
            yield from (
                entry.name.decode(errors="replace")
                for entry in entries
                if entry.is_dir() == want_folders
            )
    else:
        entries = store_fs.get_file_info(fs.FileSelector(folder, allow_not_found=True))
        yield from (
            entry.base_name for entry in entries if entry.is_file != want_folders
        )


def measure_files(store_uri: str, batches: Batches) -> Batches:
    """Add the ``size`` of each ``path``, or null if the file is inaccessible."""
    store_fs, root = _resolve_filesystem(store_uri)
    for batch in batches:
        entries = store_fs.get_file_info(
            [f"{root}/{path}" for path in batch["path"].to_pylist()]
        )
        yield batch.append_column(
            "size", pa.array([entry.size for entry in entries], pa.int64())
        )


def copy_files(
    store_uri: str, drafts_uri: str, source_uri: str | None, batches: Batches
) -> Batches:
    """Copy each ``source`` to its ``target`` and replace both columns with ``sha256`` and ``error``.

    ``source`` is a path relative to ``source_uri``, or the file's bytes if ``source_uri`` is None.
    """
    writer = WholeFileWriter(store_uri, drafts_uri)
    source_fs, source_root = (
        _resolve_for_copying(source_uri) if source_uri else (None, None)
    )

    def open_source(source):
        return (
            source_fs.open_input_file(f"{source_root}/{source}")
            if source_uri
            else io.BytesIO(source)
        )

    for batch in batches:
        digests, errors = [], []
        for source, target in zip(batch["source"], batch["target"].to_pylist()):
            digest = error = None
            try:
                if not source.is_valid:
                    raise OSError("the source has no readable content")
                with open_source(source.as_py()) as reader:
                    digest = writer.write(target, reader)
            except OSError as exc:
                error = str(exc)
            digests.append(digest)
            errors.append(error)
        passthrough = batch.drop_columns(["source", "target"])
        yield pa.record_batch(
            [
                *passthrough.columns,
                pa.array(digests, pa.string()),
                pa.array(errors, pa.string()),
            ],
            names=[*passthrough.schema.names, "sha256", "error"],
        )


class WholeFileWriter:
    """Writes files to a store atomically. A draft left by a failed write is overwritten by the next write."""

    def __init__(self, store_uri: str, drafts_uri: str):
        self._system, self._root = _resolve_for_copying(store_uri)
        self._draft_folder = f"{_resolve_filesystem(drafts_uri)[1]}/{uuid.uuid4().hex}"
        self._draft = f"{self._draft_folder}/draft"
        self._create_folder = lru_cache(NAMES_PER_BATCH)(self._system.create_dir)

    def write(self, path: str, reader) -> str:
        """Copy the reader's contents to ``path``, relative to the store root, and return the SHA-256 digest."""
        digest = hashlib.sha256()
        target = f"{self._root}/{path}"
        self._create_folder(self._draft_folder)
        with self._system.open_output_stream(self._draft, compression=None) as writer:
            while chunk := reader.read(CHUNK_BYTES):
                digest.update(chunk)
                # Unbuffered writes may be partial, so loop until the whole chunk is written.
                while chunk:
                    chunk = chunk[writer.write(chunk) :]
        self._create_folder(target.rpartition("/")[0])
        self._system.move(self._draft, target)
        return digest.hexdigest()


def discard_own_files(scratch_uri: str, batches: Batches) -> Batches:
    """Delete the files this run wrote to its scratch directory, using the paths in the write results."""
    scratch_fs, root = _resolve_filesystem(scratch_uri)
    for batch in batches:
        for path in batch["path"].to_pylist():
            with suppress(FileNotFoundError):
                scratch_fs.delete_file(f"{root}/{path}")
    yield from ()


def write_csv_pieces(parts_uri: str, batches: Batches) -> Batches:
    """Write sorted ``line`` values to one part file and yield a piece (byte range) per chat in each batch."""
    parts_fs, root = _resolve_filesystem(parts_uri)
    part_name = f"part-{uuid.uuid4().hex}.csv"
    parts_fs.create_dir(root)
    with parts_fs.open_output_stream(f"{root}/{part_name}") as writer:
        for batch in filter(len, batches):
            lines = batch["line"].cast(pa.large_binary())
            _, offset_buffer, data_buffer = lines.buffers()
            offsets = np.frombuffer(offset_buffer, np.int64)[
                lines.offset : lines.offset + len(lines) + 1
            ]
            chat_ids = batch["chat_id"].to_numpy()
            run_starts = np.flatnonzero(np.r_[True, chat_ids[1:] != chat_ids[:-1]])
            run_ends = np.r_[run_starts[1:], len(chat_ids)]
            batch_offset = writer.tell()
            writer.write(data_buffer[offsets[0] : offsets[-1]])
            pieces = batch.drop_columns("line").take(run_starts)
            pieces = pieces.append_column("part", pa.repeat(part_name, len(run_starts)))
            pieces = pieces.append_column(
                "part_offset", pa.array(batch_offset + offsets[run_starts] - offsets[0])
            )
            pieces = pieces.append_column(
                "length", pa.array(offsets[run_ends] - offsets[run_starts])
            )
            yield pieces.append_column("records", pa.array(run_ends - run_starts))


def assemble_csv_drafts(
    drafts_uri: str, parts_uri: str, header: bytes, batches: Batches
) -> Batches:
    """Copy pieces, sorted by draft and offset, into draft files and yield the bytes ``written`` per ``path``.

    On a mounted file system each piece is written at its offset. Otherwise pieces are written sequentially.
    """
    drafts_fs, root = _resolve_filesystem(drafts_uri)
    parts_fs, parts_root = _resolve_filesystem(parts_uri)
    drafts_fs.create_dir(root)
    pieces = (piece for batch in batches for piece in batch.to_pylist())
    bytes_written = Counter()
    for draft, draft_pieces in groupby(pieces, itemgetter("draft")):
        path = f"{root}/{draft}"
        with (
            _open_without_truncating(path)
            if is_mounted(drafts_uri)
            else drafts_fs.open_output_stream(path)
        ) as writer:
            for piece in draft_pieces:
                with parts_fs.open_input_file(
                    f"{parts_root}/{piece['part']}"
                ) as part_file:
                    data, offset = (
                        part_file.read_at(piece["length"], piece["part_offset"]),
                        piece["offset"],
                    )
                if offset == len(header):
                    data, offset = header + data, 0
                if is_mounted(drafts_uri):
                    writer.seek(offset)
                bytes_written[piece["path"]] += writer.write(data)
    if bytes_written:
        yield pa.record_batch(
            {"path": list(bytes_written), "written": list(bytes_written.values())}
        )


def _open_without_truncating(path: str):
    """Open a file for writing, preserving data that other tasks have written at other offsets."""
    return os.fdopen(os.open(path, os.O_WRONLY | os.O_CREAT, 0o666), "wb")


def publish_drafts(store_uri: str, drafts_uri: str, batches: Batches) -> Batches:
    """Validate each file against ``size`` and ``written``, then rename ``draft`` to ``path`` if not yet published."""
    (store_fs, root), (_, drafts_root) = _resolve_filesystem(
        store_uri
    ), _resolve_filesystem(drafts_uri)
    create_folder = lru_cache(store_fs.create_dir)
    for batch in batches:
        for file in batch.to_pylist():
            draft, target = store_fs.get_file_info(
                [f"{drafts_root}/{file['draft']}", f"{root}/{file['path']}"]
            )
            if (
                not (target if target.is_file else draft).size
                == file["written"]
                == file["size"]
            ):
                raise OSError(f"the export {target.path} is incomplete")
            if not target.is_file:
                create_folder(posixpath.dirname(target.path))
                store_fs.move(draft.path, target.path)
    yield from ()


def read_csv_pieces(
    store_uri: str, header: bytes, schema: pa.Schema, batches: Batches
) -> Batches:
    """Parse byte ranges of published files, adding each record's ``username`` and ``position``.

    Each file must start with the header and match the ``size`` recorded in its pieces.
    """
    store_fs, root = _resolve_filesystem(store_uri)
    parse_options = csv.ParseOptions(newlines_in_values=True)
    convert_options = csv.ConvertOptions(
        column_types=schema,
        null_values=[""],
        strings_can_be_null=True,
        quoted_strings_can_be_null=False,
    )
    for batch in batches:
        chunk_ids = np.cumsum(batch["length"].to_numpy()) // CHUNK_BYTES
        for chunk_id in np.unique(chunk_ids):
            pieces = batch.filter(chunk_ids == chunk_id)
            data = bytearray()
            for piece in pieces.to_pylist():
                with store_fs.open_input_file(f"{root}/{piece['path']}") as file:
                    if (
                        file.size() != piece["size"]
                        or file.read_at(len(header), 0) != header
                    ):
                        raise OSError(
                            f"{root}/{piece['path']} is not the file that was exported"
                        )
                    data += file.read_at(piece["length"], piece["offset"])
            read_options = csv.ReadOptions(
                column_names=schema.names, use_threads=False, block_size=len(data) + 1
            )
            table = csv.read_csv(
                pa.BufferReader(data), read_options, parse_options, convert_options
            )
            record_counts = pieces["records"].to_numpy()
            piece_indices = np.repeat(np.arange(len(pieces)), record_counts)
            position_offsets = pieces["first_position"].to_numpy() - (
                np.cumsum(record_counts) - record_counts
            )
            table = table.append_column(
                "username", pieces["username"].take(piece_indices)
            )
            table = table.append_column(
                "position",
                pa.array(np.arange(len(table)) + position_offsets[piece_indices]),
            )
            yield from table.to_batches()
