"""Plans for transferring and auditing media files and for exporting chats."""

from pyspark.sql import DataFrame, SparkSession

from chatlens.functions.files import is_valid_path_segment
from chatlens.jobs import media as media_jobs
from chatlens.jobs import scheduled, updates
from chatlens.jobs.export import export_chats
from chatlens.operators import media, merge
from chatlens.operators.coverage import coverage_by_chat
from chatlens.operators.folder_tree import resolve_paths
from chatlens.plans.data_folder import (
    LEGACY_LINK_PATTERN,
    LINK_PREFIX,
    Sandbox,
    read_accepted,
    read_listing,
)
from chatlens.plans.shared_sql import (
    COVERAGE_MEASURES,
    MIN_FETCH_DATE,
    POSTS,
    PROFILES,
    STAGED,
    STORED,
    extension,
    merged,
)
from chatlens.schemas import (
    CHANNEL_POSTS,
    CHATS,
    COPY_RECEIPTS,
    LEGACY_FILES,
    MESSAGES,
    WATCH_LIST,
)
from chatlens.sources.file_store import FileStore
from chatlens.sources.tables import read_table, read_tables

_OBJECT_KEY = f"chat_id || '/' || id || {extension('metadata')}"


def _candidates_sql(
    messages: str = "messages", chat_ids: str = "SELECT id FROM chats"
) -> str:
    return f"""
candidates AS (
    SELECT chat_id, id, content_type, metadata, {_OBJECT_KEY} AS object_key, name IS NOT NULL AS is_staged, content
    FROM {messages} LEFT JOIN staged ON folder = chat_id::VARCHAR AND name = metadata
    WHERE chat_id IN ({chat_ids}) AND content_type NOT IN ('text', 'web')
      AND uploaded IS NULL AND metadata IS NOT NULL)"""


DOWNLOAD_PLAN_SQL = f"""
WITH {STORED}, {POSTS}, {merged()}, {STAGED}
SELECT DISTINCT chat_id, id, chat_id || '/' || filename AS path
FROM effective ANTI JOIN staged ON folder = chat_id::VARCHAR AND name = filename WHERE filename IS NOT NULL"""


def download_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the channel feed's media files that the messenger client still has to download."""
    posts = read_accepted(spark, data_dir, CHANNEL_POSTS)
    messages = read_table(spark, data_dir, MESSAGES)
    return media.download_plan(
        posts,
        merge.get_stored_state(messages, posts),
        read_listing(spark, data_dir, "staging"),
    )


UPLOAD_CANDIDATES_SQL = f"WITH {STAGED}, {_candidates_sql()} SELECT chat_id, id, content_type, metadata FROM candidates"


def upload_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the upload backlog: messages that reference a media file but have no link."""
    candidates = media.upload_candidates(*read_tables(spark, data_dir, MESSAGES, CHATS))
    return candidates.select("chat_id", "id", "content_type", "metadata")


UPLOAD_PLAN_SQL = f"""
WITH {STAGED}, {_candidates_sql()}
SELECT chat_id, id, object_key,
       CASE WHEN metadata = '' THEN 'no_name' WHEN is_staged THEN 'ready' ELSE 'missing' END AS status
FROM candidates"""


def upload_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each upload candidate's object key and whether its file is ready, missing or unnamed."""
    plan = media.upload_plan(
        *read_tables(spark, data_dir, MESSAGES, CHATS),
        read_listing(spark, data_dir, "staging"),
    )
    return plan.select("chat_id", "id", "object_key", "status")


MEDIA_UPLOAD_SQL = f"""
WITH {STAGED}, {_candidates_sql()}
SELECT chat_id, id, status, IF(status = 'uploaded', object_key, NULL) AS object_key,
       IF(status = 'uploaded', '{LINK_PREFIX}' || object_key, NULL) AS uploaded,
       IF(status = 'uploaded', sha256(content), NULL) AS sha256
FROM (SELECT *, CASE WHEN metadata = '' THEN 'no_name' WHEN NOT is_staged THEN 'missing'
                     WHEN content IS NULL THEN 'failed' ELSE 'uploaded' END AS status
      FROM candidates)"""


def media_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upload pending media, store the links, clean up the staged files and return each message's upload status."""
    sandbox = Sandbox(spark, data_dir)
    release_files = sandbox.stage_files()
    return media_jobs.upload_media(
        sandbox.archive, sandbox.staging, sandbox.store, LINK_PREFIX, release_files
    )


MIGRATION_PLAN_SQL = f"""
SELECT chat_id, id, uploaded, coalesce(string_split(uploaded, '/')[-2], uploaded) AS file_id,
       {_OBJECT_KEY} AS object_key
FROM messages WHERE contains(uploaded, '{LEGACY_LINK_PATTERN}')"""


def migration_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages still linked to the legacy store, with their source file id and target object key."""
    plan = media.migration_plan(
        read_table(spark, data_dir, MESSAGES), LEGACY_LINK_PATTERN
    )
    return plan.select("chat_id", "id", "uploaded", "file_id", "object_key")


MEDIA_STORE_MIGRATION_SQL = f"""
SELECT chat_id, id, file_id, object_key,
       CASE WHEN title IS NULL THEN 'missing' WHEN content IS NULL THEN 'failed' ELSE 'migrated' END AS status,
       IF(content IS NULL, uploaded, '{LINK_PREFIX}' || object_key) AS uploaded, sha256(content) AS sha256
FROM ({MIGRATION_PLAN_SQL}) LEFT JOIN legacy_files USING (file_id)"""


def media_store_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate media from the legacy store to the object store and return each message's resulting link."""
    sandbox = Sandbox(spark, data_dir)
    return media_jobs.migrate_media(
        sandbox.archive,
        sandbox.table(LEGACY_FILES),
        sandbox.store,
        LEGACY_LINK_PATTERN,
        LINK_PREFIX,
    )


APPLY_RECEIPTS_SQL = """
SELECT chat_id, id, coalesce(link, uploaded) AS uploaded, coalesce(link, uploaded) IS DISTINCT FROM uploaded AS changed
FROM messages LEFT JOIN (SELECT chat_id, id, arg_max(url, receipt_id) AS link FROM copy_receipts
                         WHERE url IS NOT NULL AND error IS NULL GROUP BY ALL) USING (chat_id, id)"""


def apply_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover links from the receipts of an interrupted upload or migration and return every message's link."""
    sandbox = Sandbox(spark, data_dir)
    relinked = updates.apply_receipts(sandbox.archive, sandbox.table(COPY_RECEIPTS))
    changes = relinked.selectExpr("chat_id", "id", "true AS changed")
    links = sandbox.archive.read(MESSAGES).select("chat_id", "id", "uploaded")
    return links.join(changes, merge.MESSAGE_KEY, "left").fillna(False, "changed")


RECEIPT_PROBLEMS_SQL = """
SELECT chat_id, id, IF(count(send_date) = 0, 'no_message', 'only_failures') AS problem,
       arg_max(error, receipt_id) FILTER (error IS NOT NULL) AS last_error
FROM copy_receipts LEFT JOIN messages USING (chat_id, id) GROUP BY chat_id, id
HAVING count(send_date) = 0 OR NOT bool_or(url IS NOT NULL AND error IS NULL)"""


def receipt_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report receipts that cannot be applied because every copy attempt failed or the message is not stored."""
    messages, receipts = read_tables(spark, data_dir, MESSAGES, COPY_RECEIPTS)
    return merge.receipt_problems(
        merge.get_stored_state(messages, receipts), merge.receipt_outcomes(receipts)
    )


SYNC_PLAN_SQL = """
SELECT IF(a.store = 'staging', 'upload', 'download') AS direction, a.folder, a.name, a.size,
       CASE WHEN b.name IS NULL THEN 'copy' WHEN a.size = b.size THEN 'skip' ELSE 'replace' END AS action
FROM media_files a LEFT JOIN media_files b
ON a.folder = b.folder AND a.name = b.name AND b.store = IF(a.store = 'staging', 'bucket', 'staging')
WHERE a.store IN ('staging', 'bucket')"""


def sync_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files to copy, skip or replace to sync staging and the object store in each direction."""
    return media.sync_plan(
        read_listing(spark, data_dir, "staging"),
        read_listing(spark, data_dir, "bucket"),
    )


BLOB_COPY_SQL = f"""
WITH {STAGED}
SELECT folder, name, action, sha256(content) AS sha256, content IS NULL AS failed
FROM ({SYNC_PLAN_SQL}) JOIN staged USING (folder, name) WHERE direction = 'upload' AND action != 'skip'"""


def blob_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror staging to the object store and return the receipt for each copy."""
    sandbox = Sandbox(spark, data_dir)
    sandbox.stage_files()
    receipts = media_jobs.mirror_files(sandbox.staging, sandbox.store)
    return receipts.selectExpr(
        "folder", "name", "action", "sha256", "error IS NOT NULL AS failed"
    )


MEDIA_MANIFEST_SQL = f"""
WITH {STAGED}
SELECT folder, name, octet_length(content) AS size FROM staged
WHERE content IS NOT NULL AND list_bool_and([
    part NOT IN ('', '.', '..') AND strlen(part) <= 255 AND NOT contains(part, '/') AND NOT contains(part, chr(0))
    FOR part IN [folder, name]])"""


def media_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the staged files to a folder tree and return its listing, including empty and hidden files."""
    sandbox = Sandbox(spark, data_dir)
    sandbox.stage_files(
        read_listing(spark, data_dir, "staging").where(
            is_valid_path_segment("folder") & is_valid_path_segment("name")
        )
    )
    return FileStore(spark, sandbox.staging.uri).listing()


LEGACY_FOLDER_DOWNLOAD_SQL = f"""
WITH {STAGED},
wanted AS (
    SELECT DISTINCT ON (parent.title, file.title) parent.title AS folder, file.title AS name, file.*
    FROM legacy_files file JOIN legacy_files parent ON parent.file_id = file.parent_id
    WHERE parent.is_folder AND NOT file.is_folder ORDER BY file.file_id)
SELECT folder, name, file_id,
       CASE WHEN w.size = s.size THEN 'skip' WHEN w.content IS NULL THEN 'failed'
            WHEN s.store IS NULL THEN 'copy' ELSE 'replace' END AS action,
       IF(action = 'skip', NULL, sha256(w.content)) AS sha256
FROM wanted w LEFT JOIN staged s USING (folder, name)"""


def legacy_folder_download(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror the legacy store's folders to staging and return the action taken for each file."""
    sandbox = Sandbox(spark, data_dir)
    return media_jobs.mirror_legacy_folders(
        sandbox.table(LEGACY_FILES), sandbox.staging
    )


LEGACY_STORE_PATHS_SQL = """
WITH RECURSIVE tree AS (
    SELECT file_id, is_folder, title AS path, 1 AS depth FROM legacy_files WHERE parent_id = 'root'
    UNION ALL
    SELECT entry.file_id, entry.is_folder, path || '/' || title, depth + 1
    FROM tree JOIN legacy_files entry ON parent_id = tree.file_id WHERE tree.is_folder AND parent_id != 'root')
SELECT file_id, is_folder, path, depth FROM legacy_files LEFT JOIN tree USING (file_id, is_folder)"""


def legacy_store_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the full path and depth of each legacy store entry by following parent ids."""
    return resolve_paths(read_table(spark, data_dir, LEGACY_FILES))


MEDIA_LINK_AUDIT_SQL = f"""
SELECT link,
       CASE WHEN has_object AND n > 0 THEN 'ok' WHEN has_object THEN 'unlinked'
            WHEN starts_with(link, '{LINK_PREFIX}') THEN 'broken'
            WHEN contains(link, '{LEGACY_LINK_PATTERN}') THEN 'legacy' ELSE 'foreign' END AS status,
       coalesce(n, 0) AS message_count
FROM (SELECT uploaded AS link, count(*) AS n FROM messages WHERE uploaded IS NOT NULL GROUP BY ALL)
FULL JOIN (SELECT DISTINCT '{LINK_PREFIX}' || folder || '/' || name AS link, true AS has_object
           FROM media_files WHERE store = 'bucket') USING (link)"""


def media_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile archive links with the object store to find broken links, unlinked objects and legacy links."""
    messages = read_table(spark, data_dir, MESSAGES)
    objects = read_listing(spark, data_dir, "bucket")
    return media.link_audit(messages, objects, LINK_PREFIX, LEGACY_LINK_PATTERN)


STAGING_CLEANUP_PLAN_SQL = f"""
WITH {STAGED}
SELECT folder, name, size,
       CASE WHEN count(m.id) = 0 THEN 'orphan'
            WHEN bool_or(uploaded IS NULL AND c.id IS NOT NULL AND content_type NOT IN ('text', 'web')) THEN 'pending'
            WHEN bool_or(uploaded IS NULL) THEN 'stuck' ELSE 'removable' END AS status
FROM staged LEFT JOIN messages m ON chat_id::VARCHAR = folder AND metadata = name LEFT JOIN chats c ON c.id = chat_id
GROUP BY folder, name, size"""


def staging_cleanup_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify staged files as pending upload, removable, stuck or orphaned. Nothing is deleted."""
    staged_files = read_listing(spark, data_dir, "staging")
    return media.staging_cleanup_plan(
        staged_files, *read_tables(spark, data_dir, MESSAGES, CHATS)
    )


EXPORT_CHAT_CSV_SQL = f"""
WITH {STORED}
SELECT m.*, username, row_number() OVER (PARTITION BY chat_id ORDER BY send_date, m.id) AS position
FROM stored m JOIN chats ON chats.id = chat_id"""


def export_chat_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one time-ordered CSV file per chat, and read the published files back."""
    sandbox = Sandbox(spark, data_dir)
    return export_chats(sandbox.archive, sandbox.scratch.path("export"), sandbox.store)


ARCHIVE_REFRESH_SQL = f"""
WITH {STORED}, {POSTS}, {PROFILES}, {STAGED},
chats_after AS (
    SELECT id AS chat_id, username FROM watched_channels
    UNION ALL SELECT id, username FROM chats ANTI JOIN watched_channels USING (id)),
taken AS (FROM posts WHERE chat_id IN (SELECT id FROM watched_channels) AND send_date >= {MIN_FETCH_DATE}), {merged('taken')},
{_candidates_sql('merged', 'SELECT chat_id FROM chats_after')},
linked AS (
    SELECT m.* REPLACE (coalesce(uploaded, object_key) AS uploaded)
    FROM merged m LEFT JOIN (FROM candidates WHERE metadata != '' AND content IS NOT NULL) USING (chat_id, id))
SELECT chat_id, username, message_count, min_date, max_date, media_count, uploaded_count
FROM (SELECT chat_id, username, {COVERAGE_MEASURES} FROM linked JOIN chats_after USING (chat_id) GROUP BY ALL)"""


def archive_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scheduled channel refresh end to end and return per-chat coverage of the published CSV files."""
    sandbox = Sandbox(spark, data_dir)
    release_files = sandbox.stage_files()
    published = scheduled.refresh_channels(
        sandbox.archive,
        data_dir,
        sandbox.table(WATCH_LIST),
        sandbox.staging,
        sandbox.store,
        LINK_PREFIX,
        sandbox.scratch.path("export"),
        release=release_files,
    )
    return coverage_by_chat(published, "username").select(
        "chat_id",
        "username",
        "message_count",
        "min_date",
        "max_date",
        "media_count",
        "uploaded_count",
    )
