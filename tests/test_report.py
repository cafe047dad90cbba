"""Tests for the report job's output. All names and messages are synthetic."""

import pyarrow.parquet as pq
import pytest

from chatlens.jobs.aliases import AliasVault
from chatlens.jobs.report import write_report
from chatlens.schemas import ALIAS_WORDS, CHATS, MESSAGES, USERS
from tests.builders import parse_datetime, make_df, local_path, message, text_message
from tests.comparison import assert_rows

FRIDAY = parse_datetime("2023-01-06 10:00")


@pytest.fixture
def filled(spark, archive):
    messages = [text_message(n, "Secret words", sent=FRIDAY) for n in range(100)]
    messages += [
        message(100, content_type="messagePhoto"),
        message(101, sender=2, sent=FRIDAY),
    ]
    messages += [message(n, chat=2, sender=2) for n in range(3)] + [
        message(1, chat=3, sender=99)
    ]
    archive.commit(
        append={
            MESSAGES: make_df(spark, MESSAGES, messages),
            CHATS: make_df(
                spark,
                CHATS,
                [(1, "Secret club"), (2, "Secret den"), (3, "Secret news")],
            ),
            USERS: make_df(
                spark, USERS, [(1, "Secret", "Ann", "secret_ann"), (2, "Secret", "Bo")]
            ),
        }
    )
    return archive


def test_report_does_not_leak_names_titles_or_message_text(spark, filled, tmp_path):
    vault = AliasVault(
        tmp_path / "vault",
        make_df(spark, ALIAS_WORDS, [("otter",), ("heron",)]),
        "salt",
    )
    report = write_report(filled, tmp_path / "reports", vault)

    report_dir = local_path(report.folder)
    assert (report_dir / "_SUCCESS").exists()
    assert {path.name for path in report_dir.iterdir() if path.is_dir()} == set(
        report.tables
    )
    for name in report.tables:
        rows = pq.read_table(report_dir / name).to_pylist()
        assert rows and "secret" not in str(rows).lower(), name
    headline_df = report.tables["headline"].drop("top_title", "second_title")
    assert_rows(headline_df, [(102, 3, 1, "Friday", "messageText", 2, 51.0)])


def test_chat_without_known_authors_still_has_headline(filled, tmp_path):
    report = write_report(
        filled, tmp_path / "reports", None, title_pattern="%news", pseudonyms=False
    )
    assert_rows(
        report.tables["headline"],
        [("Secret news", 1, None, None, 0, None, None, 0, None)],
    )


def test_empty_archive_produces_empty_tables(archive, tmp_path):
    assert (
        write_report(archive, tmp_path / "reports", None, pseudonyms=False)
        .tables["headline"]
        .isEmpty()
    )


def test_pseudonymization_is_enabled_by_default(archive, tmp_path):
    with pytest.raises(ValueError, match="vault"):
        write_report(archive, tmp_path / "reports", None)
