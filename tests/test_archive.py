"""Tests for versioned tables, scratch storage and loading. All names and messages are synthetic test data."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import PySparkException

from chatlens import Archive
from chatlens.jobs.imports import DOWNLOAD_REQUESTS
from chatlens.schemas import CHATS, MESSAGES, USERS
from chatlens.sources.archive import ConcurrentCommitError
from chatlens.sources.folders import HadoopFolder
from chatlens.sources.scratch import ScratchFolder, checkpoint_root
from tests.builders import read_file_tree, make_df, local_path, message, write_folder
from tests.comparison import assert_rows


def read_chat_titles(archive):
    return Archive(archive.spark, archive.path).read(CHATS).select("id", "title")


def test_upsert_keeps_latest_row_per_key(spark, archive):
    assert archive.read(CHATS).isEmpty()
    archive.commit(append={CHATS: make_df(spark, CHATS, [(1, "a"), (2, "b")])})
    snapshot_df = archive.read(CHATS)
    archive.commit(upsert={CHATS: make_df(spark, CHATS, [(2, "b2"), (3, "c")])})
    archive.commit(
        upsert={CHATS: make_df(spark, CHATS, [(3, None)])},
        append={CHATS: make_df(spark, CHATS, [(4, "d")])},
    )

    assert_rows(read_chat_titles(archive), [(1, "a"), (2, "b2"), (3, None), (4, "d")])
    assert_rows(snapshot_df.select("title"), [("a",), ("b",)])
    assert_rows(archive.appended_since(CHATS, 1).select("id"), [(4,)])

    archive.compact(CHATS)
    assert archive.part_count(CHATS) == 1
    obsolete = [local_path(folder) for folder in archive.obsolete_folders()]
    assert len(obsolete) == 4
    assert not any(
        local_path(file).parent in obsolete for file in archive.read(CHATS).inputFiles()
    )
    assert_rows(read_chat_titles(archive), [(1, "a"), (2, "b2"), (3, None), (4, "d")])
    with pytest.raises(ValueError):
        archive.appended_since(CHATS, 1)


def test_revision_updates_only_mutable_columns_of_existing_rows(spark, archive):
    def make_batch(*rows):
        return {MESSAGES: make_df(spark, MESSAGES, rows)}

    archive.commit(
        append=make_batch(
            message(1, message_text="kept", metadata="a"), message(2, metadata="b")
        )
    )
    archive.commit(
        revise=make_batch(
            message(1, message_text="ignored", metadata="a2"),
            message(3, metadata="stray"),
        )
    )
    archive.commit(revise=make_batch(message(1, metadata=None, uploaded="link")))

    stored_df = archive.read(MESSAGES).select(
        "id", "message_text", "metadata", "uploaded"
    )
    assert_rows(stored_df, [(1, "kept", None, "link"), (2, None, "b", None)])
    with pytest.raises(ValueError):
        archive.commit(upsert=make_batch(message(1)))


def test_small_commits_are_compacted_without_rewriting_base_files(
    spark, archive, monkeypatch
):
    monkeypatch.setattr("chatlens.sources.archive.FOLD_AT", 2)
    archive.commit(replace={MESSAGES: make_df(spark, MESSAGES, [message(0)])})
    base_files = set(archive.read(MESSAGES).inputFiles())
    for step in range(1, 6):
        archive.commit(
            append={MESSAGES: make_df(spark, MESSAGES, [message(step)])},
            revise={
                MESSAGES: make_df(
                    spark, MESSAGES, [message(step // 3, uploaded=f"link {step}")]
                )
            },
            upsert={
                CHATS: make_df(spark, CHATS, [(step // 3, f"title {step}")]),
                DOWNLOAD_REQUESTS: make_df(
                    spark, DOWNLOAD_REQUESTS, [(1, step // 3, "path")]
                ),
            },
        )

    assert (archive.part_count(MESSAGES), archive.part_count(CHATS)) == (5, 2)
    assert base_files < set(archive.read(MESSAGES).inputFiles())
    links = [(0, "link 2"), (1, "link 5"), (2, None), (3, None), (4, None), (5, None)]
    assert_rows(archive.read(MESSAGES).select("id", "uploaded"), links)
    assert_rows(read_chat_titles(archive), [(0, "title 2"), (1, "title 5")])
    assert_rows(archive.read(DOWNLOAD_REQUESTS), [(1, 0, "path"), (1, 1, "path")])
    assert_rows(
        archive.appended_since(MESSAGES, version=3).select("id"), [(3,), (4,), (5,)]
    )


def test_lookups_and_filters_use_latest_revision(spark, archive):
    def make_batch(*links):
        return {
            MESSAGES: make_df(
                spark,
                MESSAGES,
                [message(message_id, uploaded=link) for message_id, link in links],
            )
        }

    archive.commit(append=make_batch((1, "old"), (2, "old"), (3, None), (4, None)))
    archive.commit(revise=make_batch((2, "new"), (3, "old"), (4, "old")))
    archive.commit(revise=make_batch((4, "new")))
    assert_rows(
        archive.state_where(MESSAGES, "uploaded = 'old'").select("id"), [(1,), (3,)]
    )
    batch_df = make_df(
        spark, MESSAGES, [message(1), message(4), message(4), message(5)]
    )
    assert_rows(
        archive.lookup(MESSAGES, batch_df).select("id", "uploaded"),
        [(1, "old"), (4, "new")],
    )


def test_compaction_preserves_concurrent_commits_and_auto_compactions(
    spark, archive, monkeypatch
):
    def commit(step: int):
        archive.commit(
            append={MESSAGES: make_df(spark, MESSAGES, [message(step)])},
            revise={
                MESSAGES: make_df(
                    spark, MESSAGES, [message(1, uploaded=f"link {step}")]
                )
            },
            upsert={CHATS: make_df(spark, CHATS, [(step, "title")])},
        )

    monkeypatch.setattr("chatlens.sources.archive.FOLD_AT", 2)
    commit(1)
    first_compactor = Archive(spark, archive.path)
    second_compactor = Archive(spark, archive.path)
    commit(2)
    first_compactor.compact(MESSAGES)
    assert_rows(
        Archive(spark, archive.path).read(MESSAGES).select("id", "uploaded"),
        [(1, "link 2"), (2, None)],
    )
    assert_rows(read_chat_titles(archive), [(1, "title"), (2, "title")])
    with pytest.raises(ConcurrentCommitError, match="replaced"):
        second_compactor.compact(MESSAGES)


def test_failed_commit_leaves_tables_unchanged(spark, archive):
    archive.commit(append={CHATS: make_df(spark, CHATS, [(1, "a")])})
    failing_df = (
        make_df(spark, USERS, [(1,)])
        .repartition(2)
        .selectExpr("* EXCEPT (type)", "raise_error('lost') AS type")
    )
    with pytest.raises(PySparkException):
        archive.commit(
            replace={CHATS: make_df(spark, CHATS, [(2, "b")]), USERS: failing_df}
        )
    assert_rows(read_chat_titles(archive), [(1, "a")])


def test_rejects_commit_from_stale_writer(spark, archive):
    stale_writer = Archive(spark, archive.path)
    archive.commit(append={CHATS: make_df(spark, CHATS, [(1, "first")])})
    with pytest.raises(ConcurrentCommitError):
        stale_writer.commit(append={CHATS: make_df(spark, CHATS, [(1, "second")])})
    assert_rows(read_chat_titles(archive), [(1, "first")])


def test_exactly_one_concurrent_writer_claims_each_version(spark, tmp_path):
    folder = HadoopFolder(spark, tmp_path)
    with ThreadPoolExecutor(8) as pool:
        for version in map(str, range(10)):
            assert (
                sum(pool.map(folder.claim, [version] * 8, ["winner"] * 8, "abcdefgh"))
                == 1
            )


def test_archive_opens_at_latest_version(spark, archive):
    for version in range(1, 11):
        archive.commit(marks={"step": version})
        reopened = Archive(spark, archive.path)
        assert (reopened.version, reopened.marks) == (version, {"step": version})


def test_attached_files_are_never_modified(spark, archive, tmp_path):
    source = write_folder(tmp_path / "source", {CHATS: [(1, "a")]})
    before = read_file_tree(source)
    archive.attach({CHATS: source / "chats.parquet"})
    archive.commit(upsert={CHATS: make_df(spark, CHATS, [(1, "b")])})
    archive.compact(CHATS)
    assert_rows(read_chat_titles(archive), [(1, "b")])
    assert read_file_tree(source) == before


def test_scratch_folder_is_under_checkpoint_dir(spark):
    (path,) = ScratchFolder(spark).materialize(spark.range(1).coalesce(1)).inputFiles()
    assert checkpoint_root(spark).removeprefix("file:") in path


def test_cluster_requires_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", lambda *_: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(spark)
