"""Tests for merges and imports. All names and messages are synthetic."""

import random

import pytest

from chatlens import Archive, FileStore
from chatlens.jobs import imports, updates
from chatlens.jobs.activity_counts import ACTIVITY_COUNTS, refresh_activity_counts
from chatlens.operators import feeds, merge
from chatlens.schemas import (
    CHANNEL_POSTS,
    CHAT_PROFILES,
    CHATS,
    COPY_RECEIPTS,
    GROUP_HISTORY,
    MESSAGES,
    QUARANTINE,
    USER_PROFILES,
    USERS,
    WATCH_LIST,
)
from tests.builders import (
    NOON,
    PHOTO,
    VIDEO_ATTRIBUTE,
    parse_datetime,
    document,
    make_df,
    group_records,
    message,
    payload,
    post,
    web_page,
    write_files,
    write_folder,
)
from tests.comparison import assert_rows, collect_sorted_rows
from tests.faults import Stopped, stop_at_commit

MEDIA_BY_TYPE = {
    "photo": PHOTO,
    "video": document(VIDEO_ATTRIBUTE),
    "web": web_page(None),
    "text": None,
}


def test_batch_merge_matches_sequential_upserts(spark, archive):
    rng = random.Random(3)
    keys = [(chat_id, post_id) for chat_id in (1, 2) for post_id in range(60)]
    existing_rows = [
        (
            post_id,
            NOON,
            chat_id,
            9,
            rng.choice([*MEDIA_BY_TYPE, None]),
            "old",
            "old.bin",
            rng.choice([None, None, ""]),
        )
        for chat_id, post_id in rng.sample(keys, 70)
    ]
    posts = [
        (n, *rng.choice(keys), rng.choice([*MEDIA_BY_TYPE, "photo", "video"]))
        for n in range(300)
    ]

    expected_by_key = {(row[2], row[0]): list(row) for row in existing_rows}
    for fetch_id, chat_id, post_id, content_type in posts:
        metadata = {"photo": f"{post_id}.jpeg", "video": f"{post_id}.mp4"}.get(
            content_type
        )
        row = expected_by_key.setdefault(
            (chat_id, post_id),
            [post_id, NOON, chat_id, chat_id, None, f"edit {fetch_id}", None, None],
        )
        if row[7] is None and row[4] not in ("text", "web"):
            row[4], row[6] = content_type, metadata

    archive.commit(append={MESSAGES: make_df(spark, MESSAGES, existing_rows)})
    records = [
        post(n, post_id, MEDIA_BY_TYPE[content_type], chat_id, text=f"edit {n}")
        for n, chat_id, post_id, content_type in posts
    ]
    validated = feeds.check(
        make_df(spark, CHANNEL_POSTS, rng.sample(records, 300) + records[:40]),
        CHANNEL_POSTS,
    )
    updates.merge_channel_posts(archive, validated)
    assert_rows(archive.read(MESSAGES), expected_by_key.values())

    rerun_changes = updates.merge_channel_posts(archive, validated)
    assert_rows(rerun_changes.select("action").distinct(), [("unchanged",)])
    assert_rows(archive.read(MESSAGES), expected_by_key.values())


def test_profile_upsert_overwrites_existing_values_with_null(spark):
    existing = make_df(spark, CHATS, [(1, "a", "x"), (2, None, None), (3, "c", "z")])
    profiles = make_df(spark, CHATS, [(1, "a", None), (2, None, None), (4, None, None)])
    changes = merge.profile_changes(existing, profiles, CHATS)
    assert_rows(
        changes,
        [
            (1, "a", None, "updated"),
            (2, None, None, "unchanged"),
            (4, None, None, "inserted"),
        ],
    )


def test_latest_successful_receipt_sets_upload_link(spark, archive):
    archive.commit(
        append={
            MESSAGES: make_df(
                spark, MESSAGES, [message(1, uploaded="old", metadata="m"), message(2)]
            )
        }
    )
    attempts = [(1, "first", None), (1, "second", None), (1, "third", "reset")]
    attempts += [(2, "half", "timeout"), (9, "stray", None)]
    receipts = make_df(
        spark,
        COPY_RECEIPTS,
        [(n, NOON, 1, *attempt) for n, attempt in enumerate(attempts)],
    )

    assert updates.apply_receipts(archive, receipts).count() == 1
    assert updates.apply_receipts(archive, receipts).isEmpty()
    assert_rows(
        archive.read(MESSAGES).select("id", "metadata", "uploaded"),
        [(1, "m", "second"), (2, None, None)],
    )
    problems = archive.read(updates.RECEIPT_PROBLEMS)
    assert_rows(
        problems, [(1, 2, "only_failures", "timeout"), (1, 9, "no_message", None)]
    )


def test_group_import_recovers_from_interruption_and_is_idempotent(
    spark, archive, tmp_path
):
    archive.commit(
        append={
            MESSAGES: make_df(spark, MESSAGES, [message(5)]),
            USERS: make_df(spark, USERS, [(7, "Old")]),
        }
    )
    duplicates = payload(6, sender=7, text="first"), payload(6, sender=7, text="edit")
    dumps = {
        GROUP_HISTORY: group_records(
            payload(4), *duplicates, payload(1, chat=2, sender=8), "{"
        ),
        CHAT_PROFILES: [
            (1, NOON, 2, "group", "Club"),
            (2, NOON, 2, "group", "Renamed"),
            (3, NOON, 1, "group", "Club"),
        ],
        USER_PROFILES: [(1, NOON, 7, "New"), (2, NOON, 8, "Elsewhere")],
    }
    dump_dir = write_folder(tmp_path / "dumps", dumps)
    watch_list = make_df(spark, WATCH_LIST, [("Club",)])

    with stop_at_commit(), pytest.raises(Stopped):
        imports.import_groups(archive, dump_dir, watch_list)
    archive = Archive(spark, archive.path)
    assert archive.version == 1

    inserted = imports.import_groups(archive, dump_dir, watch_list)
    assert_rows(inserted.select("chat_id", "id", "message_text"), [(1, 6, "first")])
    assert_rows(archive.read(imports.FETCH_COUNTS), [(1, 3, 2, 1)])

    assert imports.import_groups(archive, dump_dir, watch_list).isEmpty()
    assert_rows(archive.read(MESSAGES).select("id"), [(5,), (6,)])
    assert_rows(
        archive.read(CHATS).select("id", "title"), [(1, "Club"), (2, "Renamed")]
    )
    assert_rows(archive.read(USERS).select("id", "first_name"), [(7, "New")])
    assert_rows(
        archive.read(QUARANTINE).select("fetch_id", "reason"), [(4, "not_object")]
    )


def test_channel_import_resumes_from_latest_post_unless_redownloading(
    spark, archive, tmp_path
):
    archive.commit(
        append={MESSAGES: make_df(spark, MESSAGES, [message(5, content_type="text")])}
    )
    posts = [
        post(1, 2, PHOTO, sent=parse_datetime("2022-02-23 23:59:59")),
        post(2, 3, PHOTO, sent=parse_datetime("2022-02-24 00:00")),
        post(3, 6, PHOTO),
        post(4, 7, PHOTO),
        post(5, 1, PHOTO, chat=2),
    ]
    profiles = [
        (1, NOON, 1, "channel", "News", "news"),
        (2, NOON, 2, "channel", "Other", "other"),
    ]
    dump_dir = write_folder(
        tmp_path / "dumps", {CHANNEL_POSTS: posts, CHAT_PROFILES: profiles}
    )
    staging = FileStore(spark, write_files(tmp_path / "staging", {"1/7.jpeg": b""}))
    watch_list = make_df(spark, WATCH_LIST, [("news",), ("OTHER",)])

    result = imports.import_channels(archive, dump_dir, watch_list, staging)
    assert_rows(archive.read(MESSAGES).select("id"), [(5,), (6,), (7,)])
    assert_rows(result.downloads, [(1, 6, "1/6.jpeg")])

    imports.import_channels(archive, dump_dir, watch_list, staging, redownload=True)
    assert_rows(archive.read(MESSAGES).select("id"), [(3,), (5,), (6,), (7,)])
    assert_rows(
        archive.read(imports.DOWNLOAD_REQUESTS).select("path"),
        [("1/3.jpeg",), ("1/6.jpeg",)],
    )
    assert_rows(archive.read(CHATS), [(1, "News", "news")])


def test_download_request_is_pending_until_file_is_staged_or_uploaded(
    spark, archive, tmp_path
):
    dumps = {
        CHANNEL_POSTS: [post(n, n, PHOTO) for n in (1, 2, 3)],
        CHAT_PROFILES: [(1, NOON, 1, "channel", "News", "news")],
    }
    watch_list = make_df(spark, WATCH_LIST, [("news",)])
    staging = FileStore(spark, tmp_path / "staging")

    def import_and_get_requests(run_name: str, tables: dict) -> list[tuple]:
        imports.import_channels(
            archive, write_folder(tmp_path / run_name, tables), watch_list, staging
        )
        return collect_sorted_rows(archive.read(imports.DOWNLOAD_REQUESTS).select("id"))

    assert import_and_get_requests("first", dumps) == [(1,), (2,), (3,)]
    write_files(tmp_path / "staging", {"1/1.jpeg": b""})
    archive.commit(
        revise={
            MESSAGES: make_df(
                spark, MESSAGES, [message(2, content_type="photo", uploaded="link")]
            )
        }
    )
    assert import_and_get_requests("quiet", dumps | {CHANNEL_POSTS: []}) == [(3,)]
    write_files(tmp_path / "staging", {"1/3.jpeg": b""})
    assert import_and_get_requests("replayed", dumps) == []


def test_activity_counts_include_each_batch_exactly_once(spark, archive):
    archive.commit(append={MESSAGES: make_df(spark, MESSAGES, [message(1)])})
    refresh_activity_counts(archive)
    records = group_records(payload(1), payload(2), payload(2), payload(3, sender=2))
    for _ in range(2):
        updates.append_group_messages(
            archive, feeds.check(make_df(spark, GROUP_HISTORY, records), GROUP_HISTORY)
        )
        refresh_activity_counts(archive)
    counts = archive.read(ACTIVITY_COUNTS)
    assert_rows(
        counts.select("sender_user_id", "message_count", "added_count"),
        [(1, 2, 1), (2, 1, 1)],
    )

    archive.compact(MESSAGES)
    refresh_activity_counts(archive)
    assert_rows(
        archive.read(ACTIVITY_COUNTS).drop("added_count"),
        collect_sorted_rows(counts.drop("added_count")),
    )
