"""Idempotency tests: a stream that fails after committing a batch but before checkpointing must not double-count it.

All names and messages are synthetic.
"""

from datetime import date, timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from chatlens import Archive
from chatlens.schemas import CHANNEL_POSTS, CHATS, GROUP_HISTORY, MESSAGES, QUARANTINE
from chatlens.sources.dumps import read_landing_stream, write_json_lines
from chatlens.streaming import ingest, monitors
from chatlens.streaming.runner import StreamTarget
from tests.builders import (
    NOON,
    PHOTO,
    VIDEO_ATTRIBUTE,
    parse_datetime,
    document,
    fetch_record,
    make_df,
    message,
    payload,
    post,
)
from tests.comparison import assert_rows
from tests.faults import stop_at_commit

DAY = date(2023, 1, 2)
LONG_AGO = parse_datetime("2015-01-01 12:00")


@pytest.fixture
def run_with_replay(spark, tmp_path):
    def run(table, start_query, *batches) -> Archive:
        landing_dir = str(tmp_path / "landing")
        target = StreamTarget(
            str(tmp_path / "archive"), str(tmp_path / "progress"), state_partitions=2
        )
        for rows in batches:
            write_json_lines(make_df(spark, table, rows).coalesce(1), landing_dir)

        def run_to_completion():
            start_query(
                read_landing_stream(spark, landing_dir, table, max_files=1), target
            ).awaitTermination()

        with stop_at_commit(after=True), pytest.raises(StreamingQueryException):
            run_to_completion()
        run_to_completion()
        return Archive(spark, target.archive_dir)

    return run


def test_channel_posts_are_upserted_across_batches_and_late_posts_are_kept(
    run_with_replay,
):
    archive = run_with_replay(
        CHANNEL_POSTS,
        ingest.ingest_channel_posts,
        [post(1, 1, PHOTO, text="first"), post(2, None)],
        [
            post(3, 1, document(VIDEO_ATTRIBUTE), text="edited"),
            post(4, 2, sent=LONG_AGO, text="old"),
        ],
    )
    stored_df = archive.read(MESSAGES).select("id", "content_type", "message_text")
    assert_rows(stored_df, [(1, "video", "first"), (2, "text", "old")])
    assert_rows(archive.read(QUARANTINE).select("fetch_id"), [(2,)])


def test_group_messages_are_deduplicated(run_with_replay):
    archive = run_with_replay(
        GROUP_HISTORY,
        ingest.ingest_group_history,
        [fetch_record(1, payload=payload(9, text="first"))],
        [
            fetch_record(2, payload=payload(9, text="edited")),
            fetch_record(3, payload=payload(1, sent=LONG_AGO, text="old")),
        ],
    )
    assert_rows(
        archive.read(MESSAGES).select("id", "message_text"), [(9, "first"), (1, "old")]
    )


def test_concurrent_streams_can_write_to_same_archive(spark, archive, tmp_path):
    feeds = {
        CHANNEL_POSTS: (ingest.ingest_channel_posts, [post(1, 1, chat=1)]),
        GROUP_HISTORY: (
            ingest.ingest_group_history,
            [fetch_record(1, payload=payload(1, chat=-2))],
        ),
    }
    for feed, (_, rows) in feeds.items():
        write_json_lines(make_df(spark, feed, rows), f"{tmp_path}/{feed.name}")
    queries = []
    for feed, (start_query, _) in feeds.items():
        target = StreamTarget(archive.path, f"{tmp_path}/progress/{feed.name}")
        queries.append(
            start_query(
                read_landing_stream(spark, f"{tmp_path}/{feed.name}", feed), target
            )
        )
    for query in queries:
        query.awaitTermination()
    assert_rows(
        Archive(spark, archive.path).read(MESSAGES).select("chat_id"), [(1,), (-2,)]
    )


def test_conversation_sizes_quarantine_late_data_and_tolerate_future_timestamps(
    run_with_replay,
):
    hour = timedelta(hours=1)
    archive = run_with_replay(
        GROUP_HISTORY,
        partial(monitors.follow_conversation_sizes, allowed_delay=hour),
        [
            fetch_record(1, payload=payload(1)),
            fetch_record(
                2, payload=payload(2, sent=parse_datetime("2200-01-01 12:00"))
            ),
        ],
        [
            fetch_record(3, payload=payload(1)),
            fetch_record(4, NOON + hour, payload=payload(3)),
        ]
        + [
            fetch_record(5, NOON + hour + timedelta(seconds=1), payload=payload(4)),
            fetch_record(6),
        ],
    )
    assert_rows(
        archive.read(monitors.LIVE_SIZES), [(1, DAY, 2), (1, date(2200, 1, 1), 1)]
    )
    assert_rows(
        archive.read(QUARANTINE).select("fetch_id", "reason"),
        [(5, "late"), (6, "not_object")],
    )


def test_out_of_order_message_updates_conversation_opening(run_with_replay):
    def make_message(message_id, sender, time):
        return message(message_id, sender=sender, sent=parse_datetime(f"{DAY} {time}"))

    archive = run_with_replay(
        MESSAGES,
        monitors.follow_openings,
        [make_message(3, 1, "10:00"), make_message(4, 2, "11:00")],
        [make_message(2, 2, "09:58:59.5"), make_message(1, 3, "06:59")],
    )
    openings_df = monitors.waiting_times(archive.read(monitors.LIVE_OPENINGS))
    assert_rows(
        openings_df, [(1, DAY, 2, parse_datetime("2023-01-02 09:58:59.5"), 1, 60)]
    )


def test_coverage_counts_each_message_once(spark, run_with_replay):
    start_query = partial(
        monitors.follow_coverage, chats=make_df(spark, CHATS, [(1, "News", "news")])
    )
    archive = run_with_replay(
        MESSAGES,
        start_query,
        [message(1, metadata=""), message(1, chat=2)],
        [message(2, sent=LONG_AGO)],
    )
    assert_rows(
        archive.read(monitors.LIVE_COVERAGE), [(1, "news", LONG_AGO, NOON, 2, 1, 0)]
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_edit_can_increase_mention_count_but_not_post_count(run_with_replay):
    start_query = partial(monitors.follow_mentions, stems=["flu"])
    archive = run_with_replay(
        CHANNEL_POSTS,
        start_query,
        [post(1, 1), post(2, 2, text="flu")],
        [post(3, 1, text="flu"), post(4, 2), post(5, 3)],
    )
    assert_rows(archive.read(monitors.LIVE_MENTIONS), [(1, DAY, 3, 2)])
