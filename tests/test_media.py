"""Tests for the media jobs on a real filesystem. File contents, links and malicious file names are synthetic."""

from hashlib import sha256

import pytest

from chatlens import Archive, FileStore
from chatlens.jobs import media
from chatlens.operators.folder_tree import resolve_paths
from chatlens.operators.media import archived_files
from chatlens.plans.data_folder import LINK_PREFIX, Sandbox
from chatlens.schemas import (
    CHATS,
    COPY_RECEIPTS,
    LEGACY_FILES,
    MEDIA_FILES,
    MESSAGES,
    USERS,
)
from tests.builders import (
    read_file_tree,
    make_df,
    local_path,
    message,
    write_files,
    write_folder,
)
from tests.comparison import assert_rows, collect_sorted_rows
from tests.faults import Stopped, stop_at_commit

PREFIX = "https://store.example/"


def photo(message_id: int, file_name: str | None, **columns) -> dict:
    return message(
        message_id, **{"content_type": "photo", "metadata": file_name, **columns}
    )


def test_listing_includes_hidden_and_empty_files_and_ignores_other_depths(
    spark, tmp_path
):
    files = {
        "1/.hidden": b"ab",
        "1/_empty": b"",
        "_x/имя %20:#": b"c",
        "stray": b"s",
        "1/deeper/file": b"d",
    }
    listing = FileStore(spark, write_files(tmp_path, files)).listing()
    assert_rows(
        listing, [("1", ".hidden", 2), ("1", "_empty", 0), ("_x", "имя %20:#", 1)]
    )
    assert FileStore(spark, tmp_path / "not there").listing().isEmpty()


def test_upload_releases_files_only_after_links_are_committed(spark, archive, tmp_path):
    messages = [
        photo(1, "a.jpeg"),
        photo(2, "shared.mp4"),
        photo(3, "shared.mp4", content_type="text"),
        photo(4, "unreadable.png"),
        photo(5, "absent.png"),
        photo(6, "../../secret.txt"),
        photo(7, ""),
    ]
    archive.commit(
        append={
            MESSAGES: make_df(spark, MESSAGES, messages),
            CHATS: make_df(spark, CHATS, [(1,)]),
        }
    )
    staged_files = {"1/a.jpeg": b"picture", "1/shared.mp4": b""}
    write_files(tmp_path / "staging", staged_files).joinpath(
        "1/unreadable.png"
    ).symlink_to("nowhere")
    (tmp_path / "secret.txt").write_text("outside staging")
    stores = (
        FileStore(spark, tmp_path / "staging"),
        FileStore(spark, tmp_path / "store"),
    )
    released = []

    def record_release(files_df):
        assert (
            Archive(spark, archive.path)
            .read(MESSAGES)
            .where("uploaded IS NOT NULL")
            .count()
            == 2
        )
        released.extend(collect_sorted_rows(files_df))

    with stop_at_commit(), pytest.raises(Stopped):
        media.upload_media(archive, *stores, PREFIX, record_release)
    assert released == []

    result_df = media.upload_media(archive, *stores, PREFIX, record_release)
    expected = [
        (1, "uploaded"),
        (2, "uploaded"),
        (4, "failed"),
        (5, "missing"),
        (6, "missing"),
        (7, "no_name"),
    ]
    assert_rows(result_df.select("id", "status"), expected)
    assert released == [("1", "a.jpeg", 7)]
    assert read_file_tree(tmp_path / "store") == {
        "1/1.jpeg": b"picture",
        "1/2.mp4": b"",
    }
    assert read_file_tree(tmp_path / "staging") == staged_files
    assert_rows(
        archive.read(COPY_RECEIPTS).selectExpr("id", "url", "error IS NOT NULL"),
        [
            (1, PREFIX + "1/1.jpeg", False),
            (2, PREFIX + "1/2.mp4", False),
            (4, None, True),
        ],
    )

    (tmp_path / "staging/1/nowhere").write_bytes(b"mended")
    retry_df = media.upload_media(archive, *stores, PREFIX)
    assert_rows(retry_df.where("status = 'uploaded'").select("id"), [(4,)])


def test_file_is_released_only_if_linked_object_exists_in_store(
    spark, archive, tmp_path
):
    links = {
        "kept": PREFIX + "1/0",
        "dead": PREFIX + "1/1",
        "old": "https://old.example/d/a/view",
        "foreign": "x:1/0",
    }
    messages = [
        photo(n, name, uploaded=link) for n, (name, link) in enumerate(links.items())
    ]
    messages += [
        photo(8, "shared", uploaded=links["kept"]),
        photo(9, "shared", uploaded=""),
    ]
    archive.commit(
        append={
            MESSAGES: make_df(spark, MESSAGES, messages),
            CHATS: make_df(spark, CHATS, [(1,)]),
        }
    )
    staging_dir = write_files(
        tmp_path / "staging", {f"1/{name}": b"x" for name in [*links, "shared"]}
    )
    store_dir = write_files(tmp_path / "store", {"1/0": b"x"})
    released = []
    media.upload_media(
        archive,
        FileStore(spark, staging_dir),
        FileStore(spark, store_dir),
        PREFIX,
        released.append,
    )
    assert_rows(*released, [("1", "kept", 1)])


def test_archived_files_handles_null_duplicate_and_escaped_names(spark):
    escaped_name = "escaped-" + sha256(b"a/b").hexdigest()
    long_name = "x" * 300
    keys = {
        "twice": "1/0",
        "a/b": "1/0",
        "": "1/0",
        None: "1/0",
        "long": f"1/{long_name}",
        "bare": "1",
        "no key": "",
    }
    messages = [
        photo(n, name, uploaded=PREFIX + key)
        for n, (name, key) in enumerate(keys.items())
    ]
    messages += [messages[0], photo(9, "no chat", chat=None, uploaded=PREFIX + "1/0")]
    archived = [("1", name, 1) for name in ("twice", "twice", escaped_name, "", "long")]
    unarchived = [
        ("1", None, 1),
        (None, "no chat", 1),
        ("1", "bare", 1),
        ("1", "no key", 1),
        ("01", "twice", 1),
    ]
    object_keys = [
        "1/0",
        "1/0",
        "1/escaped-" + sha256(long_name.encode()).hexdigest(),
        "1",
        "",
        None,
    ]
    released_df = archived_files(
        spark.createDataFrame(
            archived + unarchived, "folder string, name string, size bigint"
        ),
        make_df(spark, MESSAGES, messages),
        spark.createDataFrame([(key,) for key in object_keys], "object_key string"),
        PREFIX,
    )
    assert_rows(released_df, archived)


def test_interrupted_upload_resumes_from_last_commit(spark, archive, tmp_path):
    messages = [photo(n, f"{n}.png") for n in range(30)]
    archive.commit(
        append={
            MESSAGES: make_df(spark, MESSAGES, messages),
            CHATS: make_df(spark, CHATS, [(1,)]),
        }
    )
    files = {f"1/{n}.png": bytes([n]) for n in range(30)}
    stores = FileStore(spark, write_files(tmp_path / "staging", files)), FileStore(
        spark, tmp_path / "store"
    )

    with stop_at_commit(2), pytest.raises(Stopped):
        media.upload_media(archive, *stores, PREFIX, files_per_commit=10)
    pending_ids = collect_sorted_rows(
        archive.read(MESSAGES).where("uploaded IS NULL").select("id")
    )
    assert 0 < len(pending_ids) < 30

    assert_rows(
        media.upload_media(archive, *stores, PREFIX, files_per_commit=10).select("id"),
        pending_ids,
    )
    assert_rows(archive.read(COPY_RECEIPTS).select("id"), [(n,) for n in range(30)])
    assert read_file_tree(tmp_path / "store") == files


def test_sandbox_deletes_staged_files_after_upload(spark, tmp_path):
    files = [("staging", "1", "a.jpeg", 1, b"a"), ("staging", "1", "orphan", 1, b"o")]
    tables = {
        MESSAGES: [photo(1, "a.jpeg")],
        CHATS: [(1,)],
        USERS: [],
        MEDIA_FILES: files,
    }
    sandbox = Sandbox(spark, write_folder(tmp_path, tables))
    media.upload_media(
        sandbox.archive,
        sandbox.staging,
        sandbox.store,
        LINK_PREFIX,
        sandbox.stage_files(),
    )
    assert read_file_tree(local_path(sandbox.staging.uri)) == {"1/orphan": b"o"}


def test_migration_retries_only_unmigrated_files(spark, archive, tmp_path):
    messages = [
        photo(n, "x.gif", uploaded=f"https://old.example/d/{file}/view")
        for n, file in enumerate("abc")
    ]
    archive.commit(
        append={
            MESSAGES: make_df(
                spark, MESSAGES, [*messages, photo(9, "y", uploaded="elsewhere")]
            )
        }
    )

    def migrate(**contents):
        legacy_df = make_df(
            spark,
            LEGACY_FILES,
            [{"file_id": file, "content": data} for file, data in contents.items()],
        )
        return media.migrate_media(
            archive,
            legacy_df,
            FileStore(spark, tmp_path / "store"),
            "old.example",
            PREFIX,
        )

    assert_rows(
        migrate(a=b"A", b=None).select("id", "status"),
        [(0, "migrated"), (1, "failed"), (2, "missing")],
    )
    assert_rows(
        migrate(a=b"changed", b=b"B").select("id", "status"),
        [(1, "migrated"), (2, "missing")],
    )
    assert read_file_tree(tmp_path / "store") == {"1/0.gif": b"A", "1/1.gif": b"B"}
    expected_links = [
        (PREFIX + "1/0.gif",),
        (PREFIX + "1/1.gif",),
        ("https://old.example/d/c/view",),
        ("elsewhere",),
    ]
    assert_rows(archive.read(MESSAGES).select("uploaded"), expected_links)


def test_legacy_mirror_prevents_path_traversal_and_skips_complete_files(
    spark, tmp_path
):
    staged_files = {
        "7/same": b"kept",
        "7/short": b"h",
        "7/broken": b"as before",
        "8/other": b"untouched",
    }
    staging = FileStore(spark, write_files(tmp_path / "deep/staging", staged_files))
    files = {
        "same": b"SAME",
        "short": b"full",
        "broken": None,
        "new": b"data",
        "../../escape": b"evil",
    }
    entries = [("d", "root", "7", True)] + [
        (f"f-{name}", "d", name, False, 4, data) for name, data in files.items()
    ]
    legacy_df = make_df(spark, LEGACY_FILES, entries)

    actions = dict(
        collect_sorted_rows(
            media.mirror_legacy_folders(legacy_df, staging).select("name", "action")
        )
    )
    assert actions == {
        "same": "skip",
        "short": "replace",
        "broken": "failed",
        "new": "copy",
        "../../escape": "copy",
    }
    written_files = read_file_tree(tmp_path)
    assert all(path.startswith("deep/staging/") for path in written_files)
    assert sorted(written_files.values()) == [
        b"as before",
        b"data",
        b"evil",
        b"full",
        b"kept",
        b"untouched",
    ]

    assert_rows(
        media.mirror_legacy_folders(legacy_df, staging).groupBy("action").count(),
        [("skip", 4), ("failed", 1)],
    )


def test_failed_copy_leaves_no_temp_file(spark, tmp_path):
    source = FileStore(
        spark, write_files(tmp_path / "origin", {"1/blocked": b"x", "1/free.gz": b"y"})
    )
    (tmp_path / "store/1/blocked/inner").mkdir(parents=True)
    receipts_df = media.mirror_files(source, FileStore(spark, tmp_path / "store"))
    assert_rows(
        receipts_df.selectExpr("name", "error IS NULL"),
        [("blocked", False), ("free.gz", True)],
    )
    assert read_file_tree(tmp_path / "store") == {"1/free.gz": b"y"}


def test_resolve_paths_handles_deep_nesting_and_returns_null_for_invalid_parents(spark):
    nested_dirs = [
        (f"d{n}", f"d{n - 1}" if n else "root", str(n), True) for n in range(20)
    ]
    invalid_entries = [
        ("x", "y", "x", True),
        ("y", "x", "y", True),
        ("z", "leaf", "z", True),
        ("w", "x", "w", False),
    ]
    paths_df = resolve_paths(
        make_df(
            spark,
            LEGACY_FILES,
            [*nested_dirs, *invalid_entries, ("leaf", "d19", "a.txt", False)],
        )
    )
    expected = [
        (f"d{n}", True, "/".join(map(str, range(n + 1))), n + 1) for n in range(20)
    ]
    expected.append(("leaf", False, expected[-1][2] + "/a.txt", 21))
    assert_rows(
        paths_df,
        expected + [(entry[0], entry[3], None, None) for entry in invalid_entries],
    )
