"""Copy media between the legacy store, staging and the object store.

Executors copy each file atomically. A failed copy produces a receipt with an error and does not affect other
copies. Links are committed only after the copies finish, so a restart retries exactly the messages that do
not have their new link yet.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.functions.files import store_path
from chatlens.operators import media
from chatlens.operators.merge import MESSAGE_KEY
from chatlens.schemas import CHATS, COPY_RECEIPTS, MESSAGES
from chatlens.sources.archive import Archive
from chatlens.sources.file_store import FileStore, repartition_files
from chatlens.sources.scratch import ScratchFolder

# Uploads commit links in batches of up to roughly this many files, to limit the work lost on interruption.
FILES_PER_COMMIT = 10_000_000


def upload_media(
    archive: Archive,
    staging: FileStore,
    store: FileStore,
    link_prefix: str,
    release: Callable[[DataFrame], None] | None = None,
    files_per_commit: int = FILES_PER_COMMIT,
) -> DataFrame:
    """Copy pending media from staging to the store and update each message's link.

    Staging is owned by the upstream producer, so this job never deletes from it. After committing the links, it
    calls ``release`` with the staged files whose messages all link to stored objects, including on a resumed run.
    Returns each candidate's ``status`` (``uploaded``, ``failed``, ``missing`` or ``no_name``) and new object.
    """
    pending = archive.state_where(MESSAGES, media.IS_PENDING_UPLOAD)
    n_batches = pending.count() // files_per_commit + 1
    plan = media.upload_plan(pending, archive.read(CHATS), staging.listing())
    plan = plan.withColumn("instalment", F.pmod(F.hash(*MESSAGE_KEY), n_batches))
    plan = archive.scratch.materialize(plan, "instalment")
    receipts = []
    for batch_id in range(n_batches):
        files = plan.where(f"instalment = {batch_id} AND status = 'ready'").drop(
            "instalment", "status"
        )
        receipts.append(
            _commit_links(archive, store.put(files, origin=staging), link_prefix)
        )
    receipts = reduce(DataFrame.union, receipts)
    if release:
        # An inventory-based listing does not include this run's uploads yet.
        listed_objects = store.listing().selectExpr(
            "folder || '/' || name AS object_key"
        )
        objects = listed_objects.union(
            receipts.where("error IS NULL").select("object_key")
        )
        media_messages = archive.state_where(MESSAGES, "metadata IS NOT NULL")
        release(
            media.archived_files(
                staging.listing(), media_messages, objects, link_prefix
            )
        )

    attempted = receipts.selectExpr(
        *MESSAGE_KEY,
        "IF(error IS NULL, 'uploaded', 'failed') AS status",
        "IF(error IS NULL, object_key, NULL) AS object_key",
        "link AS uploaded",
        "sha256",
    )
    skipped = plan.where("status != 'ready'").select(*MESSAGE_KEY, "status")
    return attempted.unionByName(skipped, allowMissingColumns=True)


def migrate_media(
    archive: Archive,
    legacy_files: DataFrame,
    store: FileStore,
    link_pattern: str,
    link_prefix: str,
) -> DataFrame:
    """Copy the media of messages whose link contains ``link_pattern`` into the store, and rewrite their links.

    ``legacy_files`` is the legacy store as a table with ``file_id`` and ``content``. Returns each matching
    message's ``status`` (``migrated``, ``failed`` or ``missing``) and resulting link.
    """
    legacy_messages = archive.state_where(
        MESSAGES, F.col("uploaded").contains(link_pattern)
    )
    plan = archive.scratch.materialize(
        media.migration_plan(legacy_messages, link_pattern)
    )
    copy_results = store.put(
        _join_file_content(plan, legacy_files).select(*MESSAGE_KEY, "source", "target")
    )
    status = "CASE WHEN sha256 IS NOT NULL THEN 'migrated' WHEN error IS NOT NULL THEN 'failed' ELSE 'missing' END"
    receipts = plan.join(copy_results, MESSAGE_KEY, "left").withColumn(
        "status", F.expr(status)
    )
    receipts = receipts.withColumn(
        "error",
        F.expr("IF(status = 'missing', 'the old store has no such file', error)"),
    )
    return _commit_links(archive, receipts, link_prefix).selectExpr(
        *MESSAGE_KEY,
        "file_id",
        "object_key",
        "status",
        "coalesce(link, uploaded) AS uploaded",
        "sha256",
    )


def mirror_legacy_folders(legacy_files: DataFrame, staging: FileStore) -> DataFrame:
    """Download the legacy files that are missing from staging or differ in size.

    Returns each file's ``action``: ``copy``, ``replace``, ``skip``, or ``failed``, which leaves staging unchanged.
    """
    plan = ScratchFolder(staging.spark).materialize(
        media.folder_download_plan(legacy_files, staging.listing())
    )
    to_copy = _join_file_content(plan.where("action != 'skip'"), legacy_files).select(
        "file_id", "source", "target"
    )
    results = plan.join(staging.put(to_copy), "file_id", "left")
    return results.selectExpr(
        "folder",
        "name",
        "file_id",
        "IF(error IS NULL, action, 'failed') AS action",
        "sha256",
    )


def mirror_files(origin: FileStore, store: FileStore) -> DataFrame:
    """Copy files that are missing from ``store`` or differ in size, preserving their names. Returns the receipts."""
    pending = media.sync_plan(origin.listing(), store.listing()).where(
        "direction = 'upload' AND action != 'skip'"
    )
    to_copy = pending.select(
        "folder", "name", "action", store_path("folder", "name").alias("source")
    )
    # Materialize the plan first: a retried task would list the store again and see some copies as already done.
    plan = ScratchFolder(store.spark).materialize(to_copy)
    return store.put(plan.withColumn("target", F.col("source")), origin=origin)


def _join_file_content(plan: DataFrame, legacy_files: DataFrame) -> DataFrame:
    """Add file content with an inner join, so Spark can broadcast a small plan instead of shuffling the content.

    The result is repartitioned only if the table has fewer partitions than there are cores.
    """
    files = legacy_files.selectExpr("file_id", "content AS source")
    n_cores = files.sparkSession.sparkContext.defaultParallelism
    joined = files.join(plan, "file_id")
    return (
        joined
        if files.rdd.getNumPartitions() >= n_cores
        else repartition_files(joined, "target")
    )


def _commit_links(archive: Archive, receipts: DataFrame, link_prefix: str) -> DataFrame:
    """Commit the links of the successful copies with a receipt for every attempt, numbered by archive version."""
    with_links = receipts.withColumn(
        "link", F.when(F.isnull("error"), F.concat(F.lit(link_prefix), "object_key"))
    )
    audit_columns = (
        f"{archive.version + 1} AS receipt_id",
        "current_timestamp() AS finished_at",
    )
    archive.commit(
        append={
            COPY_RECEIPTS: with_links.selectExpr(
                *audit_columns, *MESSAGE_KEY, "link AS url", "error"
            )
        },
        revise={
            MESSAGES: with_links.where("link IS NOT NULL").withColumn(
                "uploaded", F.col("link")
            )
        },
    )
    return with_links
