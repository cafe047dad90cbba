"""Plans for reading feeds and ingesting them into the archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.functions.text import display_name
from chatlens.jobs import imports, load, scheduled, updates
from chatlens.jobs.activity_counts import ACTIVITY_COUNTS, refresh_activity_counts
from chatlens.operators import feeds, merge, resume
from chatlens.operators.pseudonyms import CHAT, depseudonymize
from chatlens.plans.data_folder import Sandbox, read_accepted, read_validated
from chatlens.plans.shared_sql import (
    DISPLAY_NAME,
    MIN_FETCH_DATE,
    GROUP_MESSAGES,
    MESSAGE_COLUMNS,
    NEW_GROUP_MESSAGES,
    POSTS,
    PROFILES,
    SIZES,
    STORED,
    satisfies_constraints,
    labelled_ctes,
    merged,
)
from chatlens.schemas import (
    ARCHIVE_TABLES,
    CHANNEL_POSTS,
    CHAT_PROFILES,
    CHATS,
    GROUP_HISTORY,
    MESSAGES,
    QUARANTINE,
    USER_PROFILES,
    USERS,
    WATCH_LIST,
    Table,
)
from chatlens.sources.archive import Archive
from chatlens.sources.tables import read_table, read_tables

_ADDED_COLUMNS = (
    "chat_id",
    "id",
    "send_date",
    "sender_user_id",
    "content_type",
    "message_text",
)

GROUP_HISTORY_SOURCE_SQL = f"""
WITH {GROUP_MESSAGES}
SELECT fetch_id, id, send_date, chat_id, sender_user_id, content_type, message_text FROM group_messages"""


def group_history_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid messages from a JSON Lines dump of group history, deduplicated by fetch id."""
    dump_dir = Sandbox(spark, data_dir).dump_as_json_lines(GROUP_HISTORY)
    return feeds.deduplicate_by_fetch_id(
        read_accepted(spark, dump_dir, GROUP_HISTORY).drop("fetched_at")
    )


CHANNEL_HISTORY_SOURCE_SQL = (
    f"WITH {POSTS} SELECT fetch_id, {MESSAGE_COLUMNS} FROM posts"
)


def channel_history_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid channel posts in the messages schema, deduplicated by fetch id."""
    posts = read_accepted(spark, data_dir, CHANNEL_POSTS).withColumn(
        "uploaded", F.expr("string(NULL)")
    )
    return feeds.deduplicate_by_fetch_id(posts.select("fetch_id", *MESSAGES.columns))


CLASSIFY_MEDIA_SQL = f"WITH {POSTS} SELECT fetch_id, chat_id, id, content_type, filename, url, metadata FROM posts"


def classify_media(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the content type and the file name or URL of each fetched channel post."""
    posts = read_accepted(spark, data_dir, CHANNEL_POSTS)
    media = posts.select(
        "fetch_id", "chat_id", "id", "content_type", "filename", "url", "metadata"
    )
    return feeds.deduplicate_by_fetch_id(media)


DIRECTORY_SOURCE_SQL = f"""
WITH {PROFILES}
SELECT 'chat' AS entity, id, kind, title AS name, username, fetch_id FROM last_chats
UNION ALL SELECT 'user', id, type, {DISPLAY_NAME}, username, fetch_id FROM last_users"""


def directory_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest profile of each chat and user in the profile dumps."""
    chats = feeds.get_latest_profiles(read_accepted(spark, data_dir, CHAT_PROFILES))
    users = feeds.get_latest_profiles(read_accepted(spark, data_dir, USER_PROFILES))
    users = users.withColumn("name", display_name("first_name", "last_name"))
    return chats.selectExpr(
        "'chat' AS entity", "id", "kind", "title AS name", "username", "fetch_id"
    ).union(users.selectExpr("'user'", "id", "type", "name", "username", "fetch_id"))


FEED_QUARANTINE_SQL = f"""
WITH {GROUP_MESSAGES}
SELECT DISTINCT * FROM (
    SELECT 'group_history' AS feed, fetch_id,
           CASE WHEN NOT is_object THEN 'not_object' WHEN id IS NULL THEN 'id' WHEN send_date IS NULL THEN 'date'
                WHEN chat_id IS NULL THEN 'chat_id' WHEN sender_user_id IS NULL THEN 'sender_user_id' END AS reason
    FROM payloads
    UNION ALL
    SELECT 'channel_posts', fetch_id,
           CASE WHEN id IS NULL THEN 'id' WHEN date IS NULL THEN 'date' WHEN channel_id IS NULL THEN 'channel_id' END
    FROM channel_posts
    UNION ALL SELECT 'chat_profiles', fetch_id, 'id' FROM chat_profiles WHERE id IS NULL
    UNION ALL SELECT 'user_profiles', fetch_id, 'id' FROM user_profiles WHERE id IS NULL)
WHERE reason IS NOT NULL"""


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the four feeds and return the quarantined records with the first check each one failed."""
    archive = Sandbox(spark, data_dir).archive
    imports.validate_dumps(archive, data_dir)
    return archive.read(QUARANTINE).selectExpr("source AS feed", "fetch_id", "reason")


CHATS_IN_SQL = f"""
WITH {PROFILES} SELECT id, kind, title, username FROM (FROM watched_groups UNION ALL FROM watched_channels)"""


def chats_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the groups and channels that the watch list selects for import."""
    profiles = feeds.get_latest_profiles(read_accepted(spark, data_dir, CHAT_PROFILES))
    return feeds.filter_watched_profiles(
        profiles, read_table(spark, data_dir, WATCH_LIST)
    ).select("id", "kind", "title", "username")


WATCH_LIST_AUDIT_SQL = f"""
WITH {PROFILES},
listed AS (
    SELECT chat_name, count(*) AS times_listed,
           (SELECT count(*) FROM watched_groups WHERE title = chat_name)
           + (SELECT count(*) FROM watched_channels WHERE username = chat_name) AS chat_count
    FROM watch_list WHERE chat_name IS NOT NULL GROUP BY chat_name)
SELECT chat_name,
       CASE WHEN chat_count > 0 THEN 'watched'
            WHEN EXISTS (FROM chat_profiles WHERE id IS NOT NULL AND (kind = 'group' AND title = chat_name
                         OR kind = 'channel' AND username = chat_name)) THEN 'outdated'
            ELSE 'unknown' END AS status,
       chat_count, times_listed
FROM listed"""


def watch_list_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify watch list names as watched, outdated or unknown. The last two silently fetch nothing."""
    profiles = read_accepted(spark, data_dir, CHAT_PROFILES)
    return feeds.watch_list_audit(profiles, read_table(spark, data_dir, WATCH_LIST))


DISTINCT_SENDERS_SQL = (
    f"WITH {GROUP_MESSAGES} SELECT DISTINCT sender_user_id AS id FROM group_messages"
)


def distinct_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct senders in a group history dump, whose profiles must be fetched."""
    return merge.distinct_senders(read_accepted(spark, data_dir, GROUP_HISTORY))


RESUME_POINTS_SQL = f"""
WITH {STORED}
SELECT c.id AS chat_id, coalesce(max(m.id), 0) AS last_id, coalesce(max(send_date), {MIN_FETCH_DATE}) AS lower_bound
FROM chats c LEFT JOIN stored m ON m.chat_id = c.id GROUP BY c.id"""


def resume_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chat's high-water marks: the message id and date from which the next fetch resumes."""
    return resume.resume_points(*read_tables(spark, data_dir, MESSAGES, CHATS))


_OF_ITS_CHAT = "FROM stored s WHERE s.chat_id = f.chat_id"
_ABOVE_LAST_ID = f"f.id > (SELECT coalesce(max(s.id), 0) {_OF_ITS_CHAT})"
_FROM_NEWEST_DATE = f"f.send_date >= (SELECT coalesce(max(s.send_date), {MIN_FETCH_DATE}) {_OF_ITS_CHAT})"

INCREMENT_BY_ID_SQL = f"""
WITH {STORED}, {GROUP_MESSAGES}
SELECT fetch_id, chat_id, id, send_date FROM group_messages f WHERE {_ABOVE_LAST_ID}"""


def increment_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fetched group messages with an id above their chat's highest stored id (0 if there is none)."""
    return _read_incremental(spark, data_dir, GROUP_HISTORY)


INCREMENT_BY_DATE_SQL = f"""
WITH {STORED}, {POSTS}
SELECT fetch_id, chat_id, id, send_date FROM posts f WHERE {_FROM_NEWEST_DATE}"""


def increment_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the channel posts sent at or after their chat's latest stored message (``MIN_FETCH_DATE`` if none)."""
    return _read_incremental(spark, data_dir, CHANNEL_POSTS)


BATCH_COUNTS_SQL = f"""
WITH {STORED}, {GROUP_MESSAGES}, {POSTS}
SELECT feed, chat_id, count(*) AS fetched, count(DISTINCT id) AS message_count,
       count(DISTINCT id) FILTER (beyond) AS increment_count
FROM (SELECT 'group_history' AS feed, chat_id, id, {_ABOVE_LAST_ID} AS beyond FROM group_messages f
      UNION ALL SELECT 'channel_posts', chat_id, id, {_FROM_NEWEST_DATE} FROM posts f)
GROUP BY feed, chat_id"""


def batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fetched records, distinct messages and messages past the resume point, per feed and chat."""
    records_by_feed = {
        feed: read_accepted(spark, data_dir, feed)
        for feed in (GROUP_HISTORY, CHANNEL_POSTS)
    }
    return resume.fetch_counts(
        records_by_feed,
        resume.stored_resume_points(read_table(spark, data_dir, MESSAGES)),
    )


def _upsert_sql(table: Table, profiles: str) -> str:
    old_values, new_values = (
        ", ".join(f"{alias}.{column}" for column in table.values) for alias in "sp"
    )
    return f"""
SELECT p.id, {new_values},
       CASE WHEN s.id IS NULL THEN 'inserted' WHEN ({old_values}) IS DISTINCT FROM ({new_values}) THEN 'updated'
            ELSE 'unchanged' END AS action
FROM {profiles} p LEFT JOIN {table.name} s ON s.id = p.id
UNION ALL SELECT *, 'unchanged' FROM {table.name} ANTI JOIN {profiles} USING (id)"""


UPSERT_CHATS_SQL = f"WITH {PROFILES} {_upsert_sql(CHATS, 'last_chats')}"


def upsert_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all fetched chat profiles and return the chats table with each row's merge action."""
    archive = Sandbox(spark, data_dir).archive
    return _with_actions(
        archive,
        CHATS,
        updates.upsert_chats(archive, read_validated(spark, data_dir, CHAT_PROFILES)),
    )


SYNC_USERS_SQL = f"""
WITH {PROFILES}, {GROUP_MESSAGES}, senders AS (FROM last_users WHERE id IN (SELECT sender_user_id FROM group_messages))
{_upsert_sql(USERS, 'senders')}"""


def sync_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the profiles of the group feed's senders and return the users table with each row's merge action."""
    archive = Sandbox(spark, data_dir).archive
    messages = read_accepted(spark, data_dir, GROUP_HISTORY)
    changes = updates.sync_users(
        archive, read_validated(spark, data_dir, USER_PROFILES), messages
    )
    return _with_actions(archive, USERS, changes)


APPEND_MESSAGES_SQL = f"""
WITH {NEW_GROUP_MESSAGES}
SELECT {MESSAGE_COLUMNS}, false AS added FROM stored UNION ALL SELECT *, true FROM new_messages"""


def append_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill from the group feed and return the messages table with the appended rows flagged."""
    sandbox = Sandbox(spark, data_dir)
    existing = sandbox.archive.read(MESSAGES)
    base_version = sandbox.archive.version
    updates.append_group_messages(sandbox.archive, sandbox.checked(GROUP_HISTORY))
    added = sandbox.archive.appended_since(MESSAGES, base_version)
    return existing.selectExpr("*", "false AS added").union(
        added.selectExpr("*", "true")
    )


MERGE_MESSAGES_SQL = f"""
WITH {STORED}, {POSTS}, {merged()}
SELECT m.*, CASE WHEN s.id IS NULL THEN 'inserted'
                 WHEN (s.content_type, s.metadata) IS DISTINCT FROM (m.content_type, m.metadata) THEN 'updated'
                 ELSE 'unchanged' END AS action
FROM (FROM merged SEMI JOIN posts USING (chat_id, id)) m LEFT JOIN stored s ON s.chat_id = m.chat_id AND s.id = m.id"""


def merge_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the full channel feed into the archive and return the feed's messages with their merge actions."""
    sandbox = Sandbox(spark, data_dir)
    actions = updates.merge_channel_posts(
        sandbox.archive, sandbox.checked(CHANNEL_POSTS)
    )
    merged_messages = sandbox.archive.lookup(MESSAGES, actions)
    return merged_messages.join(actions, merge.MESSAGE_KEY).select(
        *MESSAGES.columns, "action"
    )


_GROUP_IMPORT = f"""{STORED}, {GROUP_MESSAGES}, {PROFILES},
added AS (
    SELECT {MESSAGE_COLUMNS} FROM group_messages f WHERE chat_id IN (SELECT id FROM watched_groups) AND {_ABOVE_LAST_ID}
    QUALIFY fetch_id = min(fetch_id) OVER (PARTITION BY chat_id, id)),
fetched_groups AS (FROM last_chats WHERE kind = 'group'),
senders AS (FROM last_users WHERE id IN (SELECT sender_user_id FROM added)),
chats_after AS ({_upsert_sql(CHATS, 'fetched_groups')}),
users_after AS ({_upsert_sql(USERS, 'senders')})"""

GROUP_HISTORY_IMPORT_SQL = f"""
WITH {_GROUP_IMPORT}
SELECT chat_id, m.id, send_date, sender_user_id, content_type, message_text,
       c.title AS chat_title, u.username AS sender_username
FROM added m JOIN chats_after c ON c.id = chat_id LEFT JOIN users_after u ON u.id = sender_user_id"""


def group_history_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the watched groups and return the new messages with their updated chat title and sender username."""
    sandbox = Sandbox(spark, data_dir)
    added = imports.import_groups(sandbox.archive, data_dir, sandbox.table(WATCH_LIST))
    titles = sandbox.archive.read(CHATS).selectExpr(
        "id AS chat_id", "title AS chat_title"
    )
    senders = sandbox.archive.read(USERS).selectExpr(
        "id AS sender_user_id", "username AS sender_username"
    )
    enriched = added.join(titles, "chat_id").join(senders, "sender_user_id", "left")
    return enriched.select(*_ADDED_COLUMNS, "chat_title", "sender_username")


IMPORT_AND_REPORT_SQL = f"""
WITH {_GROUP_IMPORT},
{labelled_ctes(f'(SELECT {MESSAGE_COLUMNS} FROM stored UNION ALL FROM added)', 'chats_after', 'users_after')}, {SIZES},
ranking AS (
    SELECT chat_title, count(*) AS n, row_number() OVER (ORDER BY count(*) DESC, chat_title) AS nth
    FROM titled GROUP BY chat_title),
leader AS (FROM ranking WHERE nth = 1),
talk AS (FROM authored SEMI JOIN leader USING (chat_title)),
its_sizes AS (FROM sizes SEMI JOIN leader USING (chat_title))
SELECT chat_title AS top_title, n AS top_count,
       (SELECT chat_title FROM ranking WHERE nth = 2) AS second_title,
       (SELECT n FROM ranking WHERE nth = 2) AS second_count,
       (SELECT count(DISTINCT name) FROM talk WHERE user_message_count > 100) AS active_authors,
       (SELECT dayname(send_date) FROM talk GROUP BY ALL ORDER BY count(*) DESC, min(isodow(send_date)) LIMIT 1)
           AS heaviest_day,
       (SELECT content_type FROM talk GROUP BY ALL ORDER BY count(*) DESC, content_type NULLS LAST LIMIT 1)
           AS top_content_type,
       (SELECT count(*) FROM its_sizes) AS total_convos, (SELECT avg(n_messages) FROM its_sizes) AS mean_convo_length
FROM leader"""


def import_and_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the watched groups, write the report and return its headline metrics with depseudonymized titles."""
    sandbox = Sandbox(spark, data_dir)
    watch_list = sandbox.table(WATCH_LIST)
    output_dir = sandbox.scratch.path("reports")
    report = scheduled.import_and_report(
        sandbox.archive, data_dir, watch_list, output_dir, sandbox.vault
    )
    return depseudonymize(
        report.tables["headline"],
        sandbox.vault.aliases(),
        {"top_title": CHAT, "second_title": CHAT},
    )


CHANNEL_HISTORY_DOWNLOAD_SQL = f"""
WITH {STORED}, {POSTS}, {PROFILES},
taken AS (FROM posts f WHERE chat_id IN (SELECT id FROM watched_channels) AND {_FROM_NEWEST_DATE}), {merged('taken')}
FROM merged WHERE chat_id IN (SELECT id FROM watched_channels)"""


def channel_history_download(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally import the watched channels and return all their messages."""
    sandbox = Sandbox(spark, data_dir)
    result = imports.import_channels(
        sandbox.archive, data_dir, sandbox.table(WATCH_LIST), sandbox.staging
    )
    messages = sandbox.archive.read(MESSAGES).join(
        result.channels.selectExpr("id AS chat_id"), "chat_id", "left_semi"
    )
    return messages.select(*MESSAGES.columns)


def _column_profile_sql(table: Table, column: str) -> str:
    return f"""
SELECT '{table.name}' AS table_name, '{column}' AS column_name, '{table.columns[column]}' AS column_type,
       count(*) FILTER (fits) AS row_count, count(*) FILTER (fits AND {column} IS NULL) AS null_count,
       count(*) FILTER (NOT fits) AS rejected_count
FROM (SELECT *, {satisfies_constraints(table)} AS fits FROM {table.name})"""


ARCHIVE_TABLE_LOAD_SQL = " UNION ALL ".join(
    _column_profile_sql(table, column)
    for table in ARCHIVE_TABLES
    for column in table.columns
)


def archive_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset the archive, load the three tables with constraints enforced, and return a profile of each column."""
    sandbox = Sandbox(spark, data_dir)
    load.load_tables(
        sandbox.archive,
        {table: sandbox.table(table) for table in ARCHIVE_TABLES},
        mode="reset",
    )
    return load.describe_tables(sandbox.archive)


ACTIVITY_COUNTS_REFRESH_SQL = f"""
SELECT chat_id, sender_user_id, date_trunc('month', send_date)::DATE AS month,
       count(*) AS message_count, count(*) FILTER (added) AS added_count
FROM ({APPEND_MESSAGES_SQL}) GROUP BY ALL"""


def activity_counts_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize monthly counts per chat and sender, backfill from the group feed, then refresh incrementally."""
    sandbox = Sandbox(spark, data_dir)
    refresh_activity_counts(sandbox.archive)
    updates.append_group_messages(sandbox.archive, sandbox.checked(GROUP_HISTORY))
    refresh_activity_counts(sandbox.archive)
    return sandbox.archive.read(ACTIVITY_COUNTS)


def _read_incremental(spark: SparkSession, data_dir: str, feed: Table) -> DataFrame:
    high_water_marks = resume.stored_resume_points(
        read_table(spark, data_dir, MESSAGES)
    )
    increment = resume.filter_incremental_all_chats(
        read_accepted(spark, data_dir, feed), high_water_marks, feed
    )
    return feeds.deduplicate_by_fetch_id(
        increment.select("fetch_id", "chat_id", "id", "send_date")
    )


def _with_actions(archive: Archive, table: Table, changes: DataFrame) -> DataFrame:
    return (
        archive.read(table)
        .join(changes.select("id", "action"), "id", "left")
        .fillna("unchanged", "action")
    )
