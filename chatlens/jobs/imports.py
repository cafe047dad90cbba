"""Scheduled incremental imports of watched groups and channels from a dump directory.

Each import updates all affected tables in one atomic commit. A failed run changes nothing and is safe to
retry; it cannot leave messages committed without their senders.
"""

from dataclasses import dataclass
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame

from chatlens.jobs.updates import IS_CHANGE, get_archived_state, get_sender_changes
from chatlens.operators import feeds, merge, resume
from chatlens.operators.coverage import ARCHIVE_FLOOR
from chatlens.operators.media import pending_download_requests, required_media_paths
from chatlens.schemas import (
    CHANNEL_POSTS,
    CHAT_PROFILES,
    CHATS,
    FEEDS,
    GROUP_HISTORY,
    MESSAGES,
    QUARANTINE,
    USER_PROFILES,
    USERS,
    Table,
)
from chatlens.session import run_concurrently
from chatlens.sources.archive import Archive
from chatlens.sources.dumps import read_dump
from chatlens.sources.file_store import FileStore

# Dump record counts per watched chat from the latest group import.
FETCH_COUNTS = Table(
    "fetch_counts",
    {
        "chat_id": "bigint",
        "fetched": "bigint",
        "message_count": "bigint",
        "increment_count": "bigint",
    },
    key=("chat_id",),
)

# Media files for the messenger client to download, as of the latest channel import.
DOWNLOAD_REQUESTS = Table(
    "download_requests",
    {"chat_id": "bigint", "id": "bigint", "path": "string"},
    key=("chat_id", "id", "path"),
)

# Accepted and rejected record counts per feed from the latest validation. Redelivered records are counted once.
FEED_COUNTS = Table(
    "feed_counts",
    {"feed": "string", "accepted": "bigint", "rejected": "bigint"},
    key=("feed",),
)


@dataclass(frozen=True)
class ChannelImportResult:
    """Profiles of the watched ``channels``, ``merged`` message keys with their merge action, and pending ``downloads``."""

    channels: DataFrame
    merged: DataFrame
    downloads: DataFrame


def import_groups(archive: Archive, dump_dir: str, watch_list: DataFrame) -> DataFrame:
    """Append and return new messages from watched groups, upserting their senders and all group profiles."""
    validated_feeds = _parse_and_validate_dumps(
        archive, dump_dir, GROUP_HISTORY, CHAT_PROFILES, USER_PROFILES
    )
    groups = feeds.get_latest_profiles(
        feeds.get_accepted_records(validated_feeds[CHAT_PROFILES])
    ).where("kind = 'group'")
    watched_groups = feeds.filter_watched_profiles(groups, watch_list)
    resume_points = archive.scratch.materialize(
        resume.resume_points(
            _get_chat_messages(archive, watched_groups), watched_groups
        )
    )

    fetched_messages = feeds.get_accepted_records(validated_feeds[GROUP_HISTORY])
    new_messages = archive.scratch.materialize(
        merge.deduplicate_group_messages(
            resume.filter_incremental(fetched_messages, resume_points, GROUP_HISTORY)
        )
    )
    counts = resume.fetch_counts({GROUP_HISTORY: fetched_messages}, resume_points).join(
        resume_points, "chat_id", "left_semi"
    )
    previous_version = archive.version
    archive.commit(
        append={MESSAGES: new_messages},
        upsert={
            CHATS: merge.profile_changes(archive.read(CHATS), groups, CHATS).where(
                IS_CHANGE
            ),
            USERS: get_sender_changes(
                archive, validated_feeds[USER_PROFILES], new_messages
            ).where(IS_CHANGE),
            QUARANTINE: _union_rejected_records(validated_feeds),
        },
        replace={FETCH_COUNTS: counts},
    )
    return archive.appended_since(MESSAGES, previous_version)


def import_channels(
    archive: Archive,
    dump_dir: str,
    watch_list: DataFrame,
    staging: FileStore,
    redownload: bool = False,
    backfill_start: datetime = ARCHIVE_FLOOR,
) -> ChannelImportResult:
    """Upsert watched channels, merge their posts starting from the latest stored post, and list missing media.

    ``redownload`` reprocesses from ``backfill_start`` instead, which fills gaps and picks up edited media.
    An existing download request stays pending until the file is staged or its message has a link.
    """
    validated_feeds = _parse_and_validate_dumps(
        archive, dump_dir, CHANNEL_POSTS, CHAT_PROFILES
    )
    channels = feeds.get_latest_profiles(
        feeds.get_accepted_records(validated_feeds[CHAT_PROFILES])
    ).where("kind = 'channel'")
    channels = archive.scratch.materialize(
        feeds.filter_watched_profiles(channels, watch_list)
    )
    resume_points = resume.resume_points(
        _get_chat_messages(archive, channels), channels, backfill_start, redownload
    )

    posts = archive.scratch.materialize(
        resume.filter_incremental(
            feeds.get_accepted_records(validated_feeds[CHANNEL_POSTS]),
            resume_points,
            CHANNEL_POSTS,
        )
    )
    existing_requests = archive.read(DOWNLOAD_REQUESTS)
    staged_files = staging.listing()
    lookup_keys = posts.select(*MESSAGES.key).union(
        existing_requests.select(*MESSAGES.key)
    )
    archived_state = archive.scratch.materialize(
        get_archived_state(archive, lookup_keys)
    )
    merged, downloads = archive.scratch.materialize_all(
        merge.merge_posts(archived_state, posts),
        pending_download_requests(
            existing_requests.unionByName(required_media_paths(posts, archived_state)),
            archived_state,
            staged_files,
        ),
    )
    archive.commit(
        append={MESSAGES: merged.where("action = 'inserted'")},
        revise={MESSAGES: merged.where("action = 'updated'")},
        upsert={
            CHATS: merge.profile_changes(archive.read(CHATS), channels, CHATS).where(
                IS_CHANGE
            ),
            QUARANTINE: _union_rejected_records(validated_feeds),
        },
        replace={DOWNLOAD_REQUESTS: downloads},
    )
    return ChannelImportResult(
        channels, merged.select(*MESSAGES.key, "action"), downloads
    )


def validate_dumps(archive: Archive, dump_dir: str) -> None:
    """Quarantine invalid records from all four feeds and overwrite ``FEED_COUNTS`` without importing anything."""
    validated_feeds = _parse_and_validate_dumps(archive, dump_dir, *FEEDS)
    counts = [
        records.select("fetch_id", "record")
        .distinct()
        .selectExpr(
            f"'{feed.name}' AS feed",
            "count_if(record IS NULL) AS accepted",
            "count(record) AS rejected",
        )
        for feed, records in validated_feeds.items()
    ]
    archive.commit(
        upsert={QUARANTINE: _union_rejected_records(validated_feeds)},
        replace={FEED_COUNTS: reduce(DataFrame.union, counts)},
    )


def _get_chat_messages(archive: Archive, chats: DataFrame) -> DataFrame:
    return archive.lookup(MESSAGES, chats.selectExpr("id AS chat_id"), ["chat_id"])


def _parse_and_validate_dumps(
    archive: Archive, dump_dir: str, *feed_tables: Table
) -> dict[Table, DataFrame]:
    """Parse and validate each feed once, materializing the result in columnar format for downstream steps."""

    def validate_feed(feed: Table) -> DataFrame:
        return archive.scratch.materialize(
            feeds.check(read_dump(archive.spark, dump_dir, feed), feed)
        )

    return dict(
        zip(
            feed_tables,
            run_concurrently(
                archive.spark, [partial(validate_feed, feed) for feed in feed_tables]
            ),
        )
    )


def _union_rejected_records(validated_feeds: dict[Table, DataFrame]) -> DataFrame:
    return reduce(
        DataFrame.union,
        (
            feeds.get_rejected_records(records, feed)
            for feed, records in validated_feeds.items()
        ),
    )
