"""The two scheduled end-to-end pipelines, from dumps to published results.

Every stage is idempotent and commits before the next begins, so an interrupted pipeline can be resumed
by rerunning it.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from chatlens.jobs.aliases import AliasVault
from chatlens.jobs.export import export_chats
from chatlens.jobs.imports import import_channels, import_groups
from chatlens.jobs.media import upload_media
from chatlens.jobs.report import Report, write_report
from chatlens.sources.archive import Archive
from chatlens.sources.file_store import FileStore


def refresh_channels(
    archive: Archive,
    dump_dir: str,
    watch_list: DataFrame,
    staging: FileStore,
    store: FileStore,
    link_prefix: str,
    export_dir: str,
    redownload: bool = True,
    release: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """Import the watched channels, upload their media and export every chat. Returns the published records."""
    import_channels(archive, dump_dir, watch_list, staging, redownload)
    upload_media(archive, staging, store, link_prefix, release)
    return export_chats(archive, export_dir, store)


def import_and_report(
    archive: Archive,
    dump_dir: str,
    watch_list: DataFrame,
    output_dir: str,
    vault: AliasVault | None,
    **report_options
) -> Report:
    """Import the watched groups, creating the archive if it does not exist, and write the report."""
    import_groups(archive, dump_dir, watch_list)
    return write_report(archive, output_dir, vault, **report_options)
