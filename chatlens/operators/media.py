"""Plans and audits for media files. They compare tables with listings (``folder, name, size``) and copy no files.

A file is downloaded to *staging* as ``<chat id>/<metadata>`` and uploaded to the object store as
``<chat id>/<message id><extension>``. Its link is then stored in the message's ``uploaded`` column.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.functions.files import extract_file_id, object_name, store_path
from chatlens.operators.merge import (
    HAS_FINAL_TYPE,
    IS_SETTLED,
    MESSAGE_KEY,
    STATE_COLUMNS,
)
from chatlens.operators.ranking import top_n_per_group

# Plans include the columns needed to update a message, so storing the link does not require rereading the archive.
_PLAN_COLUMNS = STATE_COLUMNS

IS_PENDING_UPLOAD = (
    f"uploaded IS NULL AND metadata IS NOT NULL AND NOT {HAS_FINAL_TYPE}"
)
_SYNC_ACTION = "CASE WHEN target_size IS NULL THEN 'copy' WHEN size = target_size THEN 'skip' ELSE 'replace' END"


def download_plan(
    posts: DataFrame, messages: DataFrame, staged: DataFrame
) -> DataFrame:
    """Return the ``path`` of each file required by accepted channel posts that is not yet staged."""
    return _exclude_staged(required_media_paths(posts, messages), staged)


def required_media_paths(posts: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the staging ``path`` of each file required by accepted channel posts.

    A post is ignored if its message is already settled (see ``IS_SETTLED``), in the archive or by an earlier post.
    """
    files = posts.where("filename IS NOT NULL").groupBy(*MESSAGE_KEY, "filename")
    files = files.agg(F.expr("min(fetch_id) AS first_seen"))
    first_final_fetches = (
        posts.where(HAS_FINAL_TYPE)
        .groupBy(*MESSAGE_KEY)
        .agg(F.expr("min(fetch_id) AS settled_at"))
    )
    return (
        files.join(messages.where(IS_SETTLED), MESSAGE_KEY, "left_anti")
        .join(first_final_fetches, MESSAGE_KEY, "left")
        .where("settled_at IS NULL OR first_seen <= settled_at")
        .selectExpr(*MESSAGE_KEY, "chat_id || '/' || filename AS path")
    )


def pending_download_requests(
    requests: DataFrame, messages: DataFrame, staged: DataFrame
) -> DataFrame:
    """Return deduplicated download requests whose file is not staged and whose message has no link yet."""
    return _exclude_staged(
        requests.distinct().join(
            messages.where("uploaded IS NOT NULL"), MESSAGE_KEY, "left_anti"
        ),
        staged,
    )


def upload_candidates(messages: DataFrame, chats: DataFrame) -> DataFrame:
    """Return messages in known chats that reference a media file and have no link yet."""
    return messages.where(IS_PENDING_UPLOAD).join(
        chats.selectExpr("id AS chat_id"), "chat_id", "left_semi"
    )


def upload_plan(messages: DataFrame, chats: DataFrame, staged: DataFrame) -> DataFrame:
    """Return each upload candidate's staging ``source``, object store ``object_key`` and ``target``, and ``status``.

    The status is ``no_name`` for an empty file name, ``missing`` if the file is not staged, and ``ready`` otherwise.
    """
    candidates = upload_candidates(messages, chats).selectExpr(
        "*", "string(chat_id) AS folder", "metadata AS name"
    )
    joined = _with_location(candidates).join(
        _with_location(staged).selectExpr("location", "true AS staged"),
        "location",
        "left",
    )
    status = "CASE WHEN metadata = '' THEN 'no_name' WHEN staged THEN 'ready' ELSE 'missing' END AS status"
    return _with_object_key_and_target(joined).selectExpr(
        *_PLAN_COLUMNS, "location AS source", "object_key", "target", status
    )


def migration_plan(messages: DataFrame, link_pattern: str) -> DataFrame:
    """Return the legacy ``file_id``, new ``object_key`` and ``target`` for message links containing ``link_pattern``."""
    legacy_messages = _with_object_key_and_target(
        messages.where(F.col("uploaded").contains(link_pattern))
    )
    return legacy_messages.select(
        *_PLAN_COLUMNS,
        extract_file_id("uploaded").alias("file_id"),
        "object_key",
        "target",
    )


def sync_plan(local: DataFrame, remote: DataFrame) -> DataFrame:
    """Return each file's sync action (``copy``, ``skip`` or ``replace``) per direction, comparing by size only.

    ``upload`` syncs local to remote and ``download`` syncs remote to local. A single join covers both directions.
    """
    joined = local.selectExpr("folder", "name", "size AS local_size").join(
        remote.selectExpr("folder", "name", "size AS remote_size"),
        ["folder", "name"],
        "full",
    )
    directions = """stack(2, 'upload', local_size, remote_size, 'download', remote_size, local_size)
                    AS (direction, size, target_size)"""
    files = joined.selectExpr("folder", "name", directions).where("size IS NOT NULL")
    return files.selectExpr(
        "direction", "folder", "name", "size", f"{_SYNC_ACTION} AS action"
    )


def folder_download_plan(legacy_files: DataFrame, staged: DataFrame) -> DataFrame:
    """Plan a sync from the legacy store to staging, placing each file under its parent folder's title.

    Legacy titles are not unique; if several files share a folder title and name, the smallest ``file_id`` is kept.
    """
    folders = legacy_files.where("is_folder").selectExpr(
        "file_id AS parent_id", "title AS folder"
    )
    files = legacy_files.where("NOT is_folder").selectExpr(
        "file_id", "parent_id", "title AS name", "size"
    )
    deduped = top_n_per_group(
        files.join(folders, "parent_id"), ["folder", "name"], ["file_id"]
    )
    joined = _with_location(deduped).join(
        _with_location(staged).selectExpr("location", "size AS target_size"),
        "location",
        "left",
    )
    return joined.selectExpr(
        "folder", "name", "file_id", "location AS target", f"{_SYNC_ACTION} AS action"
    )


def link_audit(
    messages: DataFrame, objects: DataFrame, link_prefix: str, legacy_pattern: str
) -> DataFrame:
    """Reconcile message links with stored objects, returning each link's ``status`` and ``message_count``.

    Aggregating a union instead of joining avoids skew when many messages share a link.
    """
    message_links = messages.where("uploaded IS NOT NULL").selectExpr(
        "uploaded AS link", "false AS is_object"
    )
    object_links = objects.select(
        F.concat(F.lit(link_prefix), "folder", F.lit("/"), "name"), F.lit(True)
    )
    links = message_links.union(object_links).groupBy("link")
    links = links.agg(
        F.expr("any(is_object) AS has_object"),
        F.expr("count_if(NOT is_object) AS message_count"),
    )
    status = (
        F.when(F.col("has_object"), F.expr("IF(message_count > 0, 'ok', 'unlinked')"))
        .when(F.col("link").startswith(link_prefix), "broken")
        .when(F.col("link").contains(legacy_pattern), "legacy")
        .otherwise("foreign")
    )
    return links.select("link", status.alias("status"), "message_count")


def staging_cleanup_plan(
    staged: DataFrame, messages: DataFrame, chats: DataFrame
) -> DataFrame:
    """Return the cleanup ``status`` of each staged file.

    ``orphan``: no message references it. ``pending``: the next upload will include it. ``stuck``: a referencing
    message has no link but is not eligible for upload. ``removable``: every referencing message has a link.
    """
    file_refs = messages.where("metadata IS NOT NULL").groupBy("chat_id", "metadata")
    file_refs = file_refs.agg(
        F.expr(f"any({IS_PENDING_UPLOAD}) AS awaited"),
        F.expr("any(uploaded IS NULL) AS unlinked"),
    )
    file_refs = file_refs.join(
        chats.selectExpr("id AS chat_id", "true AS known_chat"), "chat_id", "left"
    ).selectExpr(
        "string(chat_id) AS folder",
        "metadata AS name",
        "CASE WHEN awaited AND known_chat THEN 'pending' WHEN unlinked THEN 'stuck' ELSE 'removable' END AS status",
    )
    files = _with_location(staged).join(
        _with_location(file_refs).select("location", "status"), "location", "left"
    )
    return files.selectExpr(
        "folder", "name", "size", "coalesce(status, 'orphan') AS status"
    )


def archived_files(
    staged: DataFrame, messages: DataFrame, objects: DataFrame, link_prefix: str
) -> DataFrame:
    """Return staged files that are safe to delete because every referencing message links to an existing object.

    ``objects`` lists the store's objects by ``object_key``. If a link is broken, external or legacy, the staged
    file may be the only copy.
    """
    key = F.when(
        F.col("uploaded").startswith(link_prefix),
        F.substr("uploaded", F.lit(len(link_prefix) + 1)),
    )
    file_refs = _prefilter_staged_messages(
        messages.where("metadata IS NOT NULL"), staged
    )
    file_refs = _with_location_from_path(
        file_refs.select("chat_id", "metadata", key.alias("object_key")), "object_key"
    )
    # '' matches no file. A nullable join key would make Spark add a filter that splits each path a dozen more times.
    existing = _with_location_from_path(objects, "object_key").selectExpr(
        "coalesce(location, '') AS location", "true AS present"
    )
    files = file_refs.join(existing, "location", "left").groupBy("chat_id", "metadata")
    deletable = files.agg(F.expr("every(present IS NOT NULL) AS safe")).where("safe")
    deletable = _with_location(
        deletable.selectExpr("string(chat_id) AS folder", "metadata AS name")
    )
    return (
        _with_location(staged).join(deletable, "location", "left_semi").drop("location")
    )


def _prefilter_staged_messages(messages: DataFrame, staged: DataFrame) -> DataFrame:
    """Filter to messages that reference a staged file.

    Joining on path hashes is cheaper than joining on paths, but hash collisions can cause rare false positives.
    """
    path_hash = F.xxhash64("location").alias("path_hash")
    file_refs = _with_location(
        messages.selectExpr("*", "string(chat_id) AS folder", "metadata AS name")
    )
    return file_refs.select(*messages.columns, path_hash).join(
        _with_location(staged).select(path_hash), "path_hash", "left_semi"
    )


def _exclude_staged(requests: DataFrame, staged: DataFrame) -> DataFrame:
    return (
        _with_location_from_path(requests, "path")
        .join(_with_location(staged), "location", "left_anti")
        .select(*requests.columns)
    )


def _with_location_from_path(files: DataFrame, path_column: str) -> DataFrame:
    parts = f"split({path_column}, '/', 2)"
    return _with_location(
        files.selectExpr("*", f"get({parts}, 0) AS folder", f"get({parts}, 1) AS name")
    )


def _with_location(files: DataFrame) -> DataFrame:
    """Add the ``location`` join key, a normalized path that is the same for a raw name and its escaped form."""
    return files.withColumn("location", store_path("folder", "name"))


def _with_object_key_and_target(messages: DataFrame) -> DataFrame:
    with_parts = messages.withColumns(
        {"folder": F.expr("string(chat_id)"), "object": object_name("id", "metadata")}
    )
    return with_parts.withColumns(
        {
            "object_key": F.concat_ws("/", "folder", "object"),
            "target": store_path("folder", "object"),
        }
    )
