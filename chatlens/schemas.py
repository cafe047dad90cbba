"""Schemas for the archive's tables, feeds, settings and file listings."""

from collections.abc import Mapping
from dataclasses import dataclass

SHORT_TEXT_LIMIT = 255


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name, schema and constraints.

    ``key`` and ``required`` columns are non-nullable, and ``short`` columns have a length limit. ``revisable``
    columns can be updated in an archive without reading or rewriting the rest of the row. A ``clustered`` table is
    range-partitioned by key on write, so that lookups can skip most of its files.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    short: tuple[str, ...] = ()
    revisable: tuple[str, ...] = ()
    clustered: bool = False

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{column} {sql_type}" for column, sql_type in self.columns.items()
        )

    @property
    def values(self) -> list[str]:
        """The names of the non-key columns."""
        return [column for column in self.columns if column not in self.key]


MESSAGES = Table(
    "messages",
    {
        "id": "bigint",
        "send_date": "timestamp",
        "chat_id": "bigint",
        "sender_user_id": "bigint",
        "content_type": "string",
        "message_text": "string",
        "metadata": "string",
        "uploaded": "string",
    },
    key=("chat_id", "id"),
    required=("send_date", "sender_user_id"),
    short=("content_type", "uploaded"),
    revisable=("content_type", "metadata", "uploaded"),
    clustered=True,
)

CHATS = Table(
    "chats",
    {"id": "bigint", "title": "string", "username": "string"},
    key=("id",),
    short=("title", "username"),
)

USERS = Table(
    "users",
    {
        "id": "bigint",
        "first_name": "string",
        "last_name": "string",
        "username": "string",
        "type": "string",
    },
    key=("id",),
    short=("first_name", "last_name", "username", "type"),
)

ARCHIVE_TABLES = (MESSAGES, CHATS, USERS)

# Every feed record starts with its log sequence number (higher is later) and the poll timestamp.
_FETCH_METADATA_COLUMNS = {"fetch_id": "bigint", "fetched_at": "timestamp"}

_MEDIA = """struct<
    kind: string,
    document: struct<attributes: array<struct<kind: string, file_name: string>>>,
    webpage: struct<kind: string, url: string>>"""

GROUP_HISTORY = Table("group_history", {**_FETCH_METADATA_COLUMNS, "payload": "string"})

CHANNEL_POSTS = Table(
    "channel_posts",
    {
        **_FETCH_METADATA_COLUMNS,
        "id": "bigint",
        "channel_id": "bigint",
        "date": "timestamp",
        "message": "string",
        "media": _MEDIA,
    },
)

CHAT_PROFILES = Table(
    "chat_profiles",
    {
        **_FETCH_METADATA_COLUMNS,
        "id": "bigint",
        "kind": "string",
        "title": "string",
        "username": "string",
    },
)

USER_PROFILES = Table("user_profiles", {**_FETCH_METADATA_COLUMNS, **USERS.columns})

FEEDS = (GROUP_HISTORY, CHANNEL_POSTS, CHAT_PROFILES, USER_PROFILES)

WATCH_LIST = Table("watch_list", {"chat_name": "string"})

ALIAS_WORDS = Table("alias_words", {"word": "string"})

MEDIA_FILES = Table(
    "media_files",
    {
        "store": "string",
        "folder": "string",
        "name": "string",
        "size": "bigint",
        "content": "binary",
    },
    key=("store", "folder", "name"),
)

LEGACY_FILES = Table(
    "legacy_files",
    {
        "file_id": "string",
        "parent_id": "string",
        "title": "string",
        "is_folder": "boolean",
        "size": "bigint",
        "content": "binary",
    },
    key=("file_id",),
)

COPY_RECEIPTS = Table(
    "copy_receipts",
    {
        "receipt_id": "bigint",
        "finished_at": "timestamp",
        "chat_id": "bigint",
        "id": "bigint",
        "url": "string",
        "error": "string",
    },
    key=("chat_id", "id", "receipt_id"),
)

# Rejected input. ``record`` holds the row as one JSON line, so it can be corrected and reingested.
QUARANTINE = Table(
    "quarantine",
    {
        "source": "string",
        "fingerprint": "string",
        "fetch_id": "bigint",
        "reason": "string",
        "record": "string",
    },
    key=("source", "fingerprint"),
)
