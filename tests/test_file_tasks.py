"""Tests that file I/O tasks are idempotent, since Spark retries them after executor loss."""

import io
import os
import subprocess
import sys
from hashlib import sha256

import pyarrow as pa
import pytest

from chatlens import FileStore
from chatlens.jobs.media import mirror_files
from chatlens.sources import file_tasks
from tests.builders import read_file_tree, write_files

CRASH_DURING_COPY_SCRIPT = """
import os, runpy, sys, types
chunks = [b"pic"]
reader = types.SimpleNamespace(read=lambda size: chunks.pop() if chunks else os._exit(9))
runpy.run_path(sys.argv[1])["WholeFileWriter"](*sys.argv[2:]).write("1/a.jpeg", reader)
"""

PIECES = [
    {
        "path": "x/chat.csv",
        "draft": "d",
        "part": "p",
        "part_offset": n,
        "length": 4,
        "offset": 2 + n,
    }
    for n in (0, 4)
]
FILE = {"draft": "d", "path": "x/chat.csv", "size": 10, "written": 10}


def run(task, *args, rows: list[dict]) -> list[dict]:
    return [
        row
        for batch in task(*args, iter([pa.RecordBatch.from_pylist(rows)]))
        for row in batch.to_pylist()
    ]


def test_copy_is_idempotent(tmp_path):
    rows = [{"id": 1, "source": b"picture", "target": "1/a.jpeg"}]
    folder_uris = f"file:{tmp_path}/store", f"file:{tmp_path}/drafts"
    first, second = (
        run(file_tasks.copy_files, *folder_uris, None, rows=rows) for _ in range(2)
    )
    assert first == second and first[0]["error"] is None
    assert read_file_tree(tmp_path) == {"store/1/a.jpeg": b"picture"}


def test_copy_between_mounted_stores_bypasses_pyarrow_filesystem(tmp_path, monkeypatch):
    monkeypatch.setattr(file_tasks.fs, "LocalFileSystem", object)
    write_files(tmp_path, {"origin/1/a.jpeg": b"picture"})
    folder_uris = (f"file:{tmp_path}/{name}" for name in ("store", "drafts", "origin"))
    run(
        file_tasks.copy_files,
        *folder_uris,
        rows=[{"source": "1/a.jpeg", "target": "1/7.jpeg"}],
    )
    assert read_file_tree(tmp_path / "store") == {"1/7.jpeg": b"picture"}


@pytest.mark.parametrize("mounted", [True, False])
def test_copy_handles_edge_cases_and_errors_consistently_across_stores(
    tmp_path, monkeypatch, mounted
):
    monkeypatch.setattr(file_tasks, "is_mounted", lambda uri: mounted)
    monkeypatch.setattr(file_tasks, "CHUNK_BYTES", 4)
    valid_files = {"1/long.gz": b"several chunks", "1/empty": b"", "чат/.имя %20": b"x"}
    write_files(tmp_path / "origin", valid_files)
    write_files(tmp_path / "store", {"1/empty": b"stale", "file": b""})
    invalid_copies = [
        (None, "2/a"),
        ("1/absent", "2/b"),
        ("1", "2/c"),
        ("1/long.gz", "file/d"),
    ]
    rows = [
        {"source": source, "target": target}
        for source, target in [*invalid_copies, *zip(valid_files, valid_files)]
    ]
    folder_uris = (
        f"file://{tmp_path}/{name}" for name in ("store", "drafts", "origin")
    )
    receipts = [
        (row["sha256"], bool(row["error"]))
        for row in run(file_tasks.copy_files, *folder_uris, rows=rows)
    ]
    assert receipts == [(None, True)] * len(invalid_copies) + [
        (sha256(content).hexdigest(), False) for content in valid_files.values()
    ]
    assert read_file_tree(tmp_path / "store") == valid_files | {"file": b""}


def test_copy_handles_short_writes(tmp_path, monkeypatch):
    class ShortWriteFileIO(io.FileIO):
        def write(self, content):
            return super().write(content[:2])

    monkeypatch.setattr(io, "FileIO", ShortWriteFileIO)
    folder_uris = f"file:{tmp_path}/store", f"file:{tmp_path}/drafts"
    run(
        file_tasks.copy_files,
        *folder_uris,
        None,
        rows=[{"source": b"picture", "target": "1/a.jpeg"}],
    )
    assert read_file_tree(tmp_path) == {"store/1/a.jpeg": b"picture"}


def test_crash_during_copy_leaves_no_partial_files_in_store(spark, tmp_path):
    source_dir = write_files(tmp_path / "origin", {"1/a.jpeg": b"picture"})
    store = FileStore(spark, tmp_path / "store")
    with store.drafts() as drafts_uri:
        process = subprocess.run(
            [
                sys.executable,
                "-c",
                CRASH_DURING_COPY_SCRIPT,
                file_tasks.__file__,
                store.uri,
                drafts_uri,
            ]
        )
        assert process.returncode == 9 and b"pic" in read_file_tree(tmp_path).values()
        assert read_file_tree(tmp_path / "store") == {}
    mirror_files(FileStore(spark, source_dir), store)
    assert read_file_tree(tmp_path) == {
        "origin/1/a.jpeg": b"picture",
        "store/1/a.jpeg": b"picture",
    }


def test_large_directory_listing_is_batched(tmp_path, monkeypatch):
    monkeypatch.setattr(file_tasks, "NAMES_PER_BATCH", 100)
    write_files(tmp_path, {f"1/{n}": b"" for n in range(250)} | {"2/a": b""})
    batches = file_tasks.list_children(
        f"file:{tmp_path}", False, iter([pa.record_batch({"path": ["1", "2"]})])
    )
    assert list(map(len, batches)) == [100, 100, 50, 1]


def test_listing_handles_non_utf8_filename(tmp_path):
    write_files(tmp_path, {os.fsdecode(b"1/\xff.jpeg"): b"picture"})
    assert (
        len(
            run(
                file_tasks.list_children,
                f"file:{tmp_path}",
                False,
                rows=[{"path": "1"}],
            )
        )
        == 1
    )


def test_stripe_assembly_is_order_independent_and_idempotent(tmp_path):
    write_files(tmp_path, {"parts/p": b"one\ntwo\n"})
    store_uri, drafts_uri, parts_uri = (
        f"file:{tmp_path}/{name}" for name in ("store", "drafts", "parts")
    )
    for piece, expected_bytes in ((PIECES[1], 4), (PIECES[0], 6), (PIECES[1], 4)):
        assert (
            run(
                file_tasks.assemble_csv_drafts,
                drafts_uri,
                parts_uri,
                b"h\n",
                rows=[piece],
            )[0]["written"]
            == expected_bytes
        )
    for _ in range(2):
        run(file_tasks.publish_drafts, store_uri, drafts_uri, rows=[FILE])
    assert read_file_tree(tmp_path / "store") == {"x/chat.csv": b"h\none\ntwo\n"}


@pytest.mark.parametrize(
    ("draft", "written"),
    [(b"h\n", 10), (b"\0\0\0\0\0\0two\n", 4)],
    ids=["short", "with a hole"],
)
def test_incomplete_draft_is_not_published(tmp_path, draft, written):
    write_files(tmp_path, {"d": draft})
    with pytest.raises(OSError, match="incomplete"):
        run(
            file_tasks.publish_drafts,
            f"file:{tmp_path}/store",
            f"file:{tmp_path}",
            rows=[FILE | {"written": written}],
        )
    assert read_file_tree(tmp_path / "store") == {}


@pytest.mark.parametrize(
    "content",
    [b"?\none\ntwo\n", b"h\none\ntwo\nmore\n"],
    ids=["other header", "longer"],
)
def test_read_detects_file_modified_after_export(tmp_path, content):
    write_files(tmp_path, {"x/chat.csv": content})
    with pytest.raises(OSError, match="not the file that was exported"):
        run(
            file_tasks.read_csv_pieces,
            f"file:{tmp_path}",
            b"h\n",
            pa.schema({"h": pa.string()}),
            rows=[PIECES[1] | FILE],
        )


def test_remote_store_requires_only_sequential_streams(tmp_path, monkeypatch):
    monkeypatch.setattr(file_tasks, "is_mounted", lambda uri: False)
    store_uri = f"file://{tmp_path}/my store"
    drafts_uri = f"file://{tmp_path}/my drafts"
    run(
        file_tasks.copy_files,
        store_uri,
        drafts_uri,
        None,
        rows=[{"source": b"one\ntwo\n", "target": "parts/p"}],
    )
    run(
        file_tasks.assemble_csv_drafts,
        drafts_uri,
        f"{store_uri}/parts",
        b"h\n",
        rows=PIECES,
    )
    run(file_tasks.publish_drafts, store_uri, drafts_uri, rows=[FILE])

    assert (tmp_path / "my store/x/chat.csv").read_bytes() == b"h\none\ntwo\n"
    assert run(
        file_tasks.list_children, store_uri, False, rows=[{"path": "parts"}]
    ) == [{"path": "parts/p"}]
    assert len(run(file_tasks.list_children, store_uri, True, rows=[{"path": ""}])) == 2
