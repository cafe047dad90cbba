"""Tests for the command-line interface. All names and messages are synthetic test data."""

import shlex

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from chatlens.cli import COMMANDS, main
from chatlens.schemas import CHATS, MESSAGES, USERS
from chatlens.sources.tables import table_path
from tests.builders import (
    read_current_export,
    read_file_tree,
    message,
    text_message,
    write_files,
    write_folder,
)


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``@`` to the test's temporary directory."""
    return lambda line: main(shlex.split(line.replace("@", f"{tmp_path}/")), spark)


def test_load_upload_export_and_show(run, tmp_path):
    photo = message(1, content_type="photo", metadata="a.png")
    write_folder(
        tmp_path / "data", {MESSAGES: [photo], CHATS: [(1, "News", "news")], USERS: []}
    )
    write_files(tmp_path / "staging", {"1/a.png": b"picture"})

    run("load --archive @archive --source @data")
    run(
        "upload-media --archive @archive --staging @staging --store @store --link-prefix s: --release-list @free"
    )
    run("export --archive @archive --export-dir @work --store @store")
    run("show --archive @archive --table messages --output @copy")

    assert list(read_file_tree(tmp_path / "store/1")) == ["1.png"]
    assert list(read_current_export(tmp_path / "store")) == ["news.1.csv"]
    assert pq.read_table(tmp_path / "free")["name"].to_pylist() == ["a.png"]
    assert pq.read_table(tmp_path / "copy")["uploaded"].to_pylist() == ["s:1/1.png"]


def test_analyze_audit_and_sql_commands(run, archive, tmp_path):
    messages = [
        message(1, sender=1),
        message(2, sender=2),
        message(3, sender=2),
        message(1, chat=2),
    ]
    tables = {
        MESSAGES: messages,
        CHATS: [(1, "Ann's"), (2, "Other")],
        USERS: [(1, "Ann"), (2, "Bo")],
    }
    data_dir = write_folder(tmp_path / "data", tables)
    archive.attach({table: table_path(data_dir, table) for table in tables})

    run(
        """analyze --archive @archive --name user_share --title "Ann's" --output @shares"""
    )
    run("audit --archive @archive --output @coverage")
    statement = "SELECT uid FROM users_by_message_count JOIN chats ON title = chat_title WHERE title = :title"
    run(
        f"sql --archive @archive --statement '{statement}' --title Other --output @answer"
    )

    assert pq.read_table(tmp_path / "shares")["first_name"].to_pylist() == ["Bo", "Ann"]
    assert sorted(
        pq.read_table(tmp_path / "coverage")["message_count"].to_pylist()
    ) == [1, 3]
    assert pq.read_table(tmp_path / "answer")["uid"].to_pylist() == [1]


def test_stems_topics_and_store_inventory_are_configurable(run, archive, tmp_path):
    messages = [
        text_message(1, "a cat"),
        text_message(2, "dogs"),
        text_message(3, "вирус"),
        message(4, uploaded="s:1/4"),
    ]
    tables = {MESSAGES: messages, CHATS: [(1, "Pets")], USERS: []}
    data_dir = write_folder(tmp_path / "data", tables)
    archive.attach({table: table_path(data_dir, table) for table in tables})
    pq.write_table(
        pa.table({"folder": ["1"], "name": ["4"], "size": [7]}), tmp_path / "objects"
    )

    run(
        "analyze --archive @archive --name keyword_filter --stems cat dog --output @found"
    )
    run("topics --archive @archive --topic pets=cat,dog fish=carp --output @topics")
    store_options = "--store @nowhere --store-inventory @objects --link-prefix s: --link-pattern old:"
    run(
        f"audit --archive @archive --name media_link_audit {store_options} --output @links"
    )

    assert pq.read_table(tmp_path / "found")["id"].to_pylist() == [1, 2]
    assert sorted(
        pq.read_table(tmp_path / "topics/monthly")["mention_count"].to_pylist()
    ) == [0, 2]
    assert pq.read_table(tmp_path / "links")["status"].to_pylist() == ["ok"]


def test_query_command_prints_results(run, data_root, capsys):
    run(f"query --name pending_media_count --data {data_root}/sf0.001")
    assert "pending_count" in capsys.readouterr().out


def test_queries_command_lists_descriptions(capsys):
    main(["queries"])
    assert "How many photos and videos" in capsys.readouterr().out


def test_invalid_arguments_exit_with_helpful_message(run):
    with pytest.raises(SystemExit, match="user_share"):
        run("query --name nonsense --data @")
    with pytest.raises(SystemExit, match="--no-pseudonyms"):
        run("report --archive @archive --output @reports")


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_has_help(run, capsys, command):
    with pytest.raises(SystemExit):
        run(f"{command.__name__.replace('_', '-')} --help")
    assert command.__doc__.split()[0] in capsys.readouterr().out
