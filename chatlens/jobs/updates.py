"""Apply a full batch, covering any chats, to the archive. Used for backfills, repairs and streaming micro-batches.

Each job is idempotent and makes a single commit. Feed records are passed as the output of ``feeds.check``,
so that invalid records are quarantined in the same commit.
"""

from pyspark.sql import DataFrame

from chatlens.operators import merge
from chatlens.operators.feeds import (
    get_accepted_records,
    get_latest_profiles,
    get_rejected_records,
)
from chatlens.schemas import (
    CHANNEL_POSTS,
    CHAT_PROFILES,
    CHATS,
    GROUP_HISTORY,
    MESSAGES,
    QUARANTINE,
    USER_PROFILES,
    USERS,
    Table,
)
from chatlens.sources.archive import Archive

RECEIPT_PROBLEMS = Table(
    "receipt_problems",
    {"chat_id": "bigint", "id": "bigint", "problem": "string", "last_error": "string"},
    key=MESSAGES.key,
)

IS_CHANGE = "action != 'unchanged'"


def get_archived_state(archive: Archive, batch: DataFrame) -> DataFrame:
    """Return the key and mutable columns of archived messages matching the batch, without reading their text."""
    return archive.lookup(MESSAGES, batch).select(merge.STATE_COLUMNS)


def upsert_chats(archive: Archive, checked_profiles: DataFrame) -> DataFrame:
    """Upsert the latest profile of every chat. Returns those profiles with their ``action``."""
    changes = merge.profile_changes(
        archive.read(CHATS),
        get_latest_profiles(get_accepted_records(checked_profiles)),
        CHATS,
    )
    changes = archive.scratch.materialize(changes)
    archive.commit(
        upsert={
            CHATS: changes.where(IS_CHANGE),
            QUARANTINE: get_rejected_records(checked_profiles, CHAT_PROFILES),
        }
    )
    return changes


def sync_users(
    archive: Archive, checked_profiles: DataFrame, messages: DataFrame
) -> DataFrame:
    """Upsert the latest profile of every sender in ``messages``. Returns those profiles with their ``action``."""
    changes = archive.scratch.materialize(
        get_sender_changes(archive, checked_profiles, messages)
    )
    archive.commit(
        upsert={
            USERS: changes.where(IS_CHANGE),
            QUARANTINE: get_rejected_records(checked_profiles, USER_PROFILES),
        }
    )
    return changes


def get_sender_changes(
    archive: Archive, checked_profiles: DataFrame, messages: DataFrame
) -> DataFrame:
    """Return the changes that ``sync_users`` would apply, without committing them."""
    profiles = get_latest_profiles(get_accepted_records(checked_profiles)).join(
        merge.distinct_senders(messages), "id", "left_semi"
    )
    return merge.profile_changes(archive.read(USERS), profiles, USERS)


def append_group_messages(archive: Archive, checked_history: DataFrame) -> None:
    """Append group messages missing from the archive, regardless of age. Existing rows are not rewritten."""
    incoming = get_accepted_records(checked_history)
    archive.commit(
        append={
            MESSAGES: merge.new_group_messages(
                get_archived_state(archive, incoming), incoming
            )
        },
        upsert={QUARANTINE: get_rejected_records(checked_history, GROUP_HISTORY)},
    )


def merge_channel_posts(archive: Archive, checked_posts: DataFrame) -> DataFrame:
    """Insert new posts and update those not yet finalized. Returns each key in the batch with its ``action``."""
    posts = get_accepted_records(checked_posts)
    merged = archive.scratch.materialize(
        merge.merge_posts(get_archived_state(archive, posts), posts)
    )
    archive.commit(
        append={MESSAGES: merged.where("action = 'inserted'")},
        revise={MESSAGES: merged.where("action = 'updated'")},
        upsert={QUARANTINE: get_rejected_records(checked_posts, CHANNEL_POSTS)},
    )
    return merged.select(*MESSAGES.key, "action")


def apply_receipts(archive: Archive, receipts: DataFrame) -> DataFrame:
    """Commit the links of an interrupted run's successful copies, and return the keys and links that changed.

    Receipts that match no message, and messages whose attempts all failed, are listed in ``RECEIPT_PROBLEMS``.
    """
    outcomes = archive.scratch.materialize(merge.receipt_outcomes(receipts))
    existing = archive.scratch.materialize(get_archived_state(archive, outcomes))
    updates = merge.get_link_updates(existing, outcomes)
    archive.commit(
        revise={MESSAGES: updates},
        replace={RECEIPT_PROBLEMS: merge.receipt_problems(existing, outcomes)},
    )
    return updates.select(*MESSAGES.key, "uploaded")
