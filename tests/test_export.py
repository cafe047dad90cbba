"""Tests for the CSV export, verified with Python's csv module.

All names and messages are synthetic.
"""

import csv
import io
from datetime import timedelta

import pytest

from chatlens import Archive, FileStore
from chatlens.jobs.export import export_chats
from chatlens.jobs.scheduled import refresh_channels
from chatlens.schemas import CHANNEL_POSTS, CHAT_PROFILES, CHATS, MESSAGES, WATCH_LIST
from chatlens.sources import file_tasks
from chatlens.sources.chat_csv import FILE_ORDER, publish_chat_files, read_chat_files
from chatlens.sources.editions import list_superseded_versions
from chatlens.sources.folders import HadoopFolder
from tests.awkward_data import EDGE_CASE_TEXTS
from tests.builders import (
    NOON,
    PHOTO,
    read_current_export,
    read_file_tree,
    make_df,
    local_path,
    message,
    post,
    write_files,
    write_folder,
)
from tests.comparison import assert_rows
from tests.faults import Stopped, stop_at_commit

HEADER = (
    "id,send_date,chat_id,sender_user_id,content_type,message_text,metadata,uploaded\n"
)


def in_file_order(spark, messages):
    return (
        make_df(spark, MESSAGES, messages)
        .repartitionByRange(*FILE_ORDER)
        .sortWithinPartitions(*FILE_ORDER)
    )


def test_export_distinguishes_null_from_empty_and_replaces_files_on_rerun(
    spark, archive, tmp_path
):
    chats = make_df(
        spark,
        CHATS,
        [
            (1, "", "news"),
            (2, "", "news"),
            (3, "", None),
            (4, "", "../up"),
            (5, "", "empty"),
        ],
    )

    def export(*messages):
        archive.commit(
            replace={MESSAGES: make_df(spark, MESSAGES, messages), CHATS: chats}
        )
        export_chats(archive, tmp_path / "work", FileStore(spark, tmp_path / "store"))
        return read_current_export(tmp_path / "store")

    files = export(
        *(
            message(1, chat_id, message_text="a longer first edition")
            for chat_id in (1, 2, 3, 4, 404)
        )
    )
    assert sorted(files) == ["___up.4.csv", "chat.3.csv", "news.1.csv", "news.2.csv"]

    files = export(message(1, message_text='say "hi", \\', metadata=""))
    assert list(files) == ["news.1.csv"]
    assert (
        files["news.1.csv"].decode()
        == HEADER + '1,2023-01-02 12:00:00+00,1,1,,"say ""hi"", \\","",\n'
    )


def test_renamed_chat_has_one_current_file_with_untruncated_name(spark, tmp_path):
    store = FileStore(spark, tmp_path / "store")
    messages = in_file_order(spark, [message(1), message(2), message(3, 2)])
    publish_chat_files(
        messages, make_df(spark, CHATS, [(1, "", "old")]), tmp_path / "work", store
    )
    publish_chat_files(
        messages,
        make_df(spark, CHATS, [(1, "", "n" * 70), (2, "", "я" * 255)]),
        tmp_path / "work",
        store,
    )

    files = read_current_export(tmp_path / "store")
    assert (
        "n" * 70 + ".1.csv" in files
        and max(files).replace("/", "") == "я" * 255 + ".2.csv"
    )
    assert sorted(
        row["id"]
        for content in files.values()
        for row in csv.DictReader(io.StringIO(content.decode()))
    ) == ["1", "2", "3"]
    assert [
        list(read_file_tree(local_path(folder)))
        for folder in list_superseded_versions(store)
    ] == [["old.1.csv"]]


@pytest.fixture(params=["mounted", "joins files", "streams only"])
def kind_of_store(request, monkeypatch):
    """Simulate each storage backend with local files: mounted, remote with concat (HDFS), and stream-only."""
    concatenated_names = []

    def fake_concatenate(folder, *names):
        paths = [local_path(folder.uri) / name for name in names]
        paths[0].write_bytes(b"".join(path.read_bytes() for path in paths))
        concatenated_names.extend(names)

    if request.param != "mounted":
        monkeypatch.setattr(file_tasks, "is_mounted", lambda uri: False)
    if request.param == "joins files":
        monkeypatch.setattr(HadoopFolder, "can_concatenate", lambda folder: True)
        monkeypatch.setattr(HadoopFolder, "concatenate", fake_concatenate)
    yield
    assert bool(concatenated_names) == (request.param == "joins files")


def test_chat_spanning_partitions_is_exported_as_one_sorted_file(
    spark, tmp_path, kind_of_store
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "17")
    texts = enumerate(EDGE_CASE_TEXTS * 25)
    messages = [
        message(n, sent=NOON - timedelta(minutes=n // 3), message_text=text)
        for n, text in texts
    ]
    store = FileStore(session, tmp_path / "store")
    messages_df = in_file_order(session, messages)
    chats_df = make_df(session, CHATS, [(1, "", "busy")])
    write_files(tmp_path / "work", {"notes.txt": b"not the export's"})

    index = publish_chat_files(
        messages_df, chats_df, tmp_path / "work", store, stripe_bytes=20_000
    )

    assert read_file_tree(tmp_path / "work") == {"notes.txt": b"not the export's"}
    assert index.select("part").distinct().count() > 1
    sorted_messages = sorted(messages, key=lambda m: (m["send_date"], m["id"]))
    (content,) = read_current_export(tmp_path / "store").values()
    records = [
        (int(r["id"]), r["message_text"])
        for r in csv.DictReader(io.StringIO(content.decode(), newline=""))
    ]
    assert records == [(m["id"], m["message_text"] or "") for m in sorted_messages]
    assert_rows(
        read_chat_files(index, store).select(
            "position", "id", "send_date", "message_text"
        ),
        [
            (position, m["id"], m["send_date"], m["message_text"])
            for position, m in enumerate(sorted_messages, 1)
        ],
    )


def test_channel_refresh_resumes_after_interruption_at_any_stage(spark, tmp_path):
    dumps = {
        CHANNEL_POSTS: [post(1, 5, PHOTO, text="look")],
        CHAT_PROFILES: [(1, NOON, 1, "channel", "News", "news")],
    }
    dump_dir = write_folder(tmp_path / "dumps", dumps)
    staging = FileStore(
        spark, write_files(tmp_path / "staging", {"1/5.jpeg": b"picture"})
    )
    store = FileStore(spark, tmp_path / "store")
    watch_list = make_df(spark, WATCH_LIST, [("news",)])

    def run_refresh():
        archive = Archive(spark, tmp_path / "archive")
        refresh_channels(
            archive, dump_dir, watch_list, staging, store, "store:", tmp_path / "work"
        )

    for stage in (1, 2):
        with stop_at_commit(stage, after=True), pytest.raises(Stopped):
            run_refresh()
    run_refresh()

    expected_row = (
        '5,2023-01-02 12:00:00+00,1,1,"photo","look","5.jpeg","store:1/5.jpeg"\n'
    )
    assert read_file_tree(tmp_path / "store/1") == {"5.jpeg": b"picture"}
    assert read_current_export(tmp_path / "store") == {
        "news.1.csv": (HEADER + expected_row).encode()
    }
    assert len(read_file_tree(tmp_path / "store")) == 3
