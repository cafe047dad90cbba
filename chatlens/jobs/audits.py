"""Audits of a live archive. They read the snapshot it was opened at and never modify the archive or its stores."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.operators import coverage, media
from chatlens.operators.history import History
from chatlens.schemas import ARCHIVE_TABLES, CHATS, MESSAGES
from chatlens.session import run_concurrently
from chatlens.sources.archive import Archive
from chatlens.sources.file_store import FileStore
from chatlens.sources.tables import write_result


@dataclass(frozen=True)
class Deployment:
    """An archive with its file stores, object store link prefix and legacy store link pattern.

    Each audit requires only the settings it uses.
    """

    archive: Archive
    staging: FileStore | None = None
    store: FileStore | None = None
    link_prefix: str | None = None
    link_pattern: str | None = None

    def need(self, setting: str):
        if getattr(self, setting) is None:
            raise ValueError(f"this audit needs the setting {setting}")
        return getattr(self, setting)


def _make_table_audit(
    audit: Callable[..., DataFrame], *tables
) -> Callable[[Deployment], DataFrame]:
    return lambda site: audit(*map(site.archive.read, tables))


def _links(site: Deployment) -> DataFrame:
    linked_messages = site.archive.state_where(MESSAGES, "uploaded IS NOT NULL")
    return media.link_audit(
        linked_messages,
        site.need("store").listing(),
        site.need("link_prefix"),
        site.need("link_pattern"),
    )


def _audit_staged_files(site: Deployment) -> DataFrame:
    media_messages = site.archive.state_where(MESSAGES, "metadata IS NOT NULL")
    return media.staging_cleanup_plan(
        site.need("staging").listing(), media_messages, site.archive.read(CHATS)
    )


def _audit_pending_uploads(site: Deployment) -> DataFrame:
    pending_uploads = site.archive.state_where(MESSAGES, media.IS_PENDING_UPLOAD)
    return media.upload_plan(
        pending_uploads, site.archive.read(CHATS), site.need("staging").listing()
    )


def _audit_pending_migrations(site: Deployment) -> DataFrame:
    pattern = site.need("link_pattern")
    return media.migration_plan(
        site.archive.state_where(MESSAGES, F.col("uploaded").contains(pattern)), pattern
    )


AUDITS: dict[str, Callable[[Deployment], DataFrame]] = {
    "chat_coverage": _make_table_audit(coverage.chat_coverage, MESSAGES, CHATS),
    "late_start_chats": _make_table_audit(coverage.late_start_chats, MESSAGES, CHATS),
    "pending_media_count": _make_table_audit(
        coverage.pending_media_count, MESSAGES, CHATS
    ),
    "channel_history_gaps": _make_table_audit(coverage.channel_history_gaps, MESSAGES),
    "unreported_messages": _make_table_audit(
        coverage.unreported_messages, *ARCHIVE_TABLES
    ),
    "media_link_audit": _links,
    "staging_cleanup_plan": _audit_staged_files,
    "upload_plan": _audit_pending_uploads,
    "migration_plan": _audit_pending_migrations,
    "sync_plan": lambda site: media.sync_plan(
        site.need("staging").listing(), site.need("store").listing()
    ),
}


def audit_archive(site: Deployment, output_dir: str) -> DataFrame:
    """Write the full gap, link and staging audit results and a per-chat ``summary`` to a new ``output_dir``.

    Returns the summary: one row per chat that has messages, with missing metrics filled with 0.
    """

    def write_findings(name: str) -> DataFrame:
        return write_result(AUDITS[name](site), f"{output_dir}/{name}")

    archive = site.archive
    audit_names = ("channel_history_gaps", "media_link_audit", "staging_cleanup_plan")
    gaps, links, files = run_concurrently(
        archive.spark, [partial(write_findings, name) for name in audit_names]
    )
    history = History.of(*map(archive.read, ARCHIVE_TABLES))
    linked_messages = archive.state_where(MESSAGES, "uploaded IS NOT NULL")
    link_counts = linked_messages.groupBy("chat_id", F.expr("uploaded AS link")).count()
    flagged_links_by_chat = link_counts.join(
        links.where("status IN ('broken', 'legacy')"), "link"
    ).groupBy("chat_id")
    chat_files = files.withColumn(
        "chat_id", F.expr("try_cast(folder AS bigint)")
    ).where("string(chat_id) = folder")
    metric_dfs = [
        history.messages.groupBy("chat_id").agg(F.expr("count(*) AS message_count")),
        gaps.groupBy("chat_id").agg(
            F.expr("count(*) AS gap_count"),
            F.expr("try_sum(missing_count) AS missing_posts"),
        ),
        flagged_links_by_chat.agg(
            *(
                F.expr(f"sum(IF(status = '{status}', count, 0)) AS {status}_links")
                for status in ("broken", "legacy")
            )
        ),
        chat_files.groupBy("chat_id").agg(
            *(
                F.expr(f"count_if(status = '{status}') AS {status}_files")
                for status in ("pending", "removable")
            )
        ),
        *_compute_chat_activity(history),
    ]
    summary = reduce(
        lambda left, right: left.join(right, "chat_id", "left"), metric_dfs
    ).fillna(0)
    return write_result(summary, f"{output_dir}/summary")


def _compute_chat_activity(history: History) -> tuple[DataFrame, DataFrame]:
    """Count each chat's known authors and the days with daytime messages from at least one or exactly one of them."""
    authors = history.of_known_senders(
        history.messages.groupBy("chat_id", "sender_user_id").count()
    )
    daily_senders = (
        history.daytime().groupBy("chat_id", "day", "sender_user_id").count()
    )
    daily_author_counts = (
        history.of_known_senders(daily_senders)
        .groupBy("chat_id", "day")
        .agg(F.expr("count(*) AS voices"))
    )
    return (
        authors.groupBy("chat_id").agg(F.expr("count(*) AS author_count")),
        daily_author_counts.groupBy("chat_id").agg(
            F.expr("count(*) AS opened_days"),
            F.expr("count_if(voices = 1) AS unanswered_days"),
        ),
    )
