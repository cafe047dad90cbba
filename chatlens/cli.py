"""Command-line interface for all jobs. Each command's options are generated from its function signature."""

import argparse
import inspect
import json
import secrets
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from chatlens.functions.text import KEYWORD_STEMS
from chatlens.jobs import imports, media, scheduled, updates
from chatlens.jobs.activity_counts import ACTIVITY_COUNTS, refresh_activity_counts
from chatlens.jobs.aliases import AliasVault
from chatlens.jobs.analyses import build_analyses
from chatlens.jobs.audits import AUDITS, Deployment, audit_archive
from chatlens.jobs.database_sync import sync_database
from chatlens.jobs.export import export_chats
from chatlens.jobs.load import REJECTED_ROWS, describe_tables, load_tables
from chatlens.jobs.report import write_report
from chatlens.jobs.topics import track_topics
from chatlens.models.unanswered import HOLDOUT_START_DATE
from chatlens.operators import feeds, shares
from chatlens.operators.edits import edit_history
from chatlens.operators.history import History
from chatlens.operators.ranking import sort_for_display
from chatlens.plans import catalog
from chatlens.schemas import (
    ALIAS_WORDS,
    ARCHIVE_TABLES,
    CHANNEL_POSTS,
    CHATS,
    COPY_RECEIPTS,
    GROUP_HISTORY,
    LEGACY_FILES,
    MESSAGES,
    QUARANTINE,
    WATCH_LIST,
    Table,
)
from chatlens.session import build_session
from chatlens.sources.archive import Archive
from chatlens.sources.database import Database
from chatlens.sources.dumps import read_dump, read_landing_stream
from chatlens.sources.editions import list_superseded_versions
from chatlens.sources.file_store import FileStore
from chatlens.sources.tables import read_table
from chatlens.streaming import ingest, monitors
from chatlens.streaming.runner import StreamTarget

TABLES_BY_NAME = {
    table.name: table
    for table in (
        *ARCHIVE_TABLES,
        QUARANTINE,
        REJECTED_ROWS,
        COPY_RECEIPTS,
        ACTIVITY_COUNTS,
        updates.RECEIPT_PROBLEMS,
        imports.FETCH_COUNTS,
        imports.FEED_COUNTS,
        imports.DOWNLOAD_REQUESTS,
        monitors.LIVE_COVERAGE,
        monitors.LIVE_MENTIONS,
        monitors.LIVE_OPENINGS,
        monitors.LIVE_SIZES,
    )
}


def queries() -> None:
    """List the named queries and their descriptions."""
    for name, plan in catalog().items():
        print(f"{name:30}{plan.run.__doc__}")


def query(spark: SparkSession, name: str, data: str, output: str | None = None) -> None:
    """Run a named query on a data directory and show the result or write it to a new Parquet directory."""
    _write_or_show(_resolve_choice(catalog(), name).run(spark, data), output)


def analyze(
    spark: SparkSession,
    archive: str,
    name: str,
    title: str | None = None,
    time_zone: str = "UTC",
    stems: Sequence[str] = KEYWORD_STEMS,
    held_out_from: str = HOLDOUT_START_DATE.isoformat(),
    model_dir: str | None = None,
    output: str | None = None,
) -> None:
    """Run a named analysis on an archive, optionally filtered by chat title, and sort the result."""
    analysis = _resolve_choice(
        build_analyses(stems, date.fromisoformat(held_out_from), model_dir), name
    )
    history = History.of(
        *map(Archive(spark, archive).read, ARCHIVE_TABLES), time_zone=time_zone
    )
    result = analysis(history if title is None else history.titled(title))
    _write_or_show(
        (
            result.orderBy("place", "chat_title")
            if name == "chat_share"
            else sort_for_display(result)
        ),
        output,
    )


def topics(
    spark: SparkSession, archive: str, output: str, topic: Sequence[str]
) -> None:
    """Write the mentions and monthly spread of one or more topics, each specified as name=stem,stem."""
    stems_by_topic = {
        name: stems.split(",")
        for name, _, stems in (entry.partition("=") for entry in topic)
    }
    if any("" in stems for stems in stems_by_topic.values()):
        raise SystemExit("give each topic as name=stem,stem")
    _write_or_show(
        track_topics(Archive(spark, archive), output, stems_by_topic).orderBy(
            "topic", "month"
        )
    )


def edits(
    spark: SparkSession, archive: str, dumps: str, output: str | None = None
) -> None:
    """List all versions of messages whose text differs between or within the archive and the dumps."""
    accepted_dfs = (
        feeds.get_accepted_records(feeds.check(read_dump(spark, dumps, feed), feed))
        for feed in (GROUP_HISTORY, CHANNEL_POSTS)
    )
    _write_or_show(
        edit_history(Archive(spark, archive).read(MESSAGES), *accepted_dfs), output
    )


def audit(
    spark: SparkSession,
    archive: str,
    name: str = "chat_coverage",
    staging: FileStore | None = None,
    store: FileStore | None = None,
    link_prefix: str | None = None,
    link_pattern: str | None = None,
    output: str | None = None,
) -> None:
    """Audit an archive and its stores. Use --name all to write gap, link and staging audits with a per-chat summary."""
    deployment = Deployment(
        Archive(spark, archive), staging, store, link_prefix, link_pattern
    )
    if name != "all":
        _write_or_show(_resolve_choice(AUDITS, name)(deployment), output)
    elif output:
        _write_or_show(audit_archive(deployment, output))
    else:
        raise SystemExit("pass --output, a new folder for the findings")


def sql(
    spark: SparkSession,
    archive: str,
    statement: str,
    title: str | None = None,
    output: str | None = None,
) -> None:
    """Run Spark SQL on the archive tables and the users_by_message_count view. Binds --title to :title."""
    chat_archive = Archive(spark, archive)
    for name, table in TABLES_BY_NAME.items():
        chat_archive.read(table).createOrReplaceTempView(name)
    shares.create_user_counts_view(History.of(*map(chat_archive.read, ARCHIVE_TABLES)))
    _write_or_show(spark.sql(statement, args={"title": title}), output)


def show(
    spark: SparkSession, archive: str, table: str, output: str | None = None
) -> None:
    """Show an archive table or write it to a new Parquet directory."""
    _write_or_show(
        Archive(spark, archive).read(_resolve_choice(TABLES_BY_NAME, table)), output
    )


def load(
    spark: SparkSession,
    archive: str,
    source: str,
    mode: str = "create",
    jdbc_options: str | None = None,
) -> None:
    """Load messages, chats and users from a data directory or a JDBC URL. Modes: create, reset, append."""
    read_jdbc = partial(_build_database(source, jdbc_options).read, spark)
    read_source = (
        read_jdbc if source.startswith("jdbc:") else partial(read_table, spark, source)
    )
    chat_archive = Archive(spark, archive)
    load_tables(
        chat_archive, {table: read_source(table) for table in ARCHIVE_TABLES}, mode
    )
    _write_or_show(describe_tables(chat_archive))


def write_database(
    spark: SparkSession,
    archive: str,
    url: str,
    dumps: str | None = None,
    jdbc_options: str | None = None,
) -> None:
    """Sync the archive to a relational database and merge in channel posts from the dumps, if provided."""
    sync_database(Archive(spark, archive), _build_database(url, jdbc_options), dumps)


def validate(spark: SparkSession, archive: str, dumps: str) -> None:
    """Validate all four feeds and quarantine invalid records without importing anything."""
    chat_archive = Archive(spark, archive)
    imports.validate_dumps(chat_archive, dumps)
    _write_or_show(chat_archive.read(imports.FEED_COUNTS))


def import_groups(
    spark: SparkSession, archive: str, dumps: str, watch_list: str
) -> None:
    """Import new messages and their senders for the watched groups."""
    chat_archive = Archive(spark, archive)
    imports.import_groups(
        chat_archive, dumps, _read_list(spark, watch_list, WATCH_LIST)
    )
    _write_or_show(chat_archive.read(imports.FETCH_COUNTS))


def import_channels(
    spark: SparkSession,
    archive: str,
    dumps: str,
    watch_list: str,
    staging: FileStore,
    redownload: bool = False,
) -> None:
    """Merge new posts from the watched channels and list the media to download."""
    watch_list_df = _read_list(spark, watch_list, WATCH_LIST)
    result = imports.import_channels(
        Archive(spark, archive), dumps, watch_list_df, staging, redownload
    )
    _write_or_show(result.merged.groupBy("action").count())


def upload_media(
    spark: SparkSession,
    archive: str,
    staging: FileStore,
    store: FileStore,
    link_prefix: str,
    release_list: str | None = None,
) -> None:
    """Upload pending media and append the staged files that are safe to delete to the release list."""
    result = media.upload_media(
        Archive(spark, archive),
        staging,
        store,
        link_prefix,
        _make_list_writer(release_list),
    )
    _write_or_show(result.groupBy("status").count())


def migrate_media(
    spark: SparkSession,
    archive: str,
    legacy_store: str,
    store: FileStore,
    link_pattern: str,
    link_prefix: str,
) -> None:
    """Migrate media from the legacy store (a Parquet table) to the object store."""
    legacy_files = spark.read.schema(LEGACY_FILES.ddl).parquet(legacy_store)
    result = media.migrate_media(
        Archive(spark, archive), legacy_files, store, link_pattern, link_prefix
    )
    _write_or_show(result.groupBy("status").count())


def mirror_legacy(spark: SparkSession, legacy_store: str, staging: FileStore) -> None:
    """Copy legacy store files that are missing from staging or differ in size."""
    legacy_files = spark.read.schema(LEGACY_FILES.ddl).parquet(legacy_store)
    _write_or_show(
        media.mirror_legacy_folders(legacy_files, staging).groupBy("action").count()
    )


def mirror(spark: SparkSession, source: FileStore, target: FileStore) -> None:
    """Copy source files that are missing from the target or differ in size, and show any failures."""
    _write_or_show(media.mirror_files(source, target).where("error IS NOT NULL"))


def apply_receipts(spark: SparkSession, archive: str, receipts: str) -> None:
    """Update media links from a Parquet log of copy receipts and show unresolved problems."""
    chat_archive = Archive(spark, archive)
    updates.apply_receipts(
        chat_archive, spark.read.schema(COPY_RECEIPTS.ddl).parquet(receipts)
    )
    _write_or_show(chat_archive.read(updates.RECEIPT_PROBLEMS))


def export(
    spark: SparkSession, archive: str, export_dir: str, store: FileStore
) -> None:
    """Publish one time-ordered CSV file per chat."""
    export_chats(Archive(spark, archive), export_dir, store)


def refresh(
    spark: SparkSession,
    archive: str,
    dumps: str,
    watch_list: str,
    staging: FileStore,
    store: FileStore,
    link_prefix: str,
    export_dir: str,
    redownload: bool = True,
    release_list: str | None = None,
) -> None:
    """Run the scheduled channel pipeline: import-channels, upload-media and export."""
    watch_list_df = _read_list(spark, watch_list, WATCH_LIST)
    release_writer = _make_list_writer(release_list)
    scheduled.refresh_channels(
        Archive(spark, archive),
        dumps,
        watch_list_df,
        staging,
        store,
        link_prefix,
        export_dir,
        redownload,
        release_writer,
    )


def report(
    spark: SparkSession,
    archive: str,
    output: str,
    vault: str | None = None,
    alias_words: str | None = None,
    pseudonyms: bool = True,
    title_pattern: str = "%",
    time_zone: str = "UTC",
    dumps: str | None = None,
    watch_list: str | None = None,
) -> None:
    """Write a report on the most active chat. If dumps and a watch list are provided, import the groups first."""
    if pseudonyms and not (vault and alias_words):
        raise SystemExit("pass --vault and --alias-words, or --no-pseudonyms")
    if bool(dumps) != bool(watch_list):
        raise SystemExit("--dumps and --watch-list go together")
    alias_vault = None
    if pseudonyms:
        # The vault persists assigned aliases, so each run can use a fresh salt, leaving no stored secret to leak.
        alias_vault = AliasVault(
            vault, _read_list(spark, alias_words, ALIAS_WORDS), secrets.token_hex()
        )
    options = {
        "title_pattern": title_pattern,
        "pseudonyms": pseudonyms,
        "time_zone": time_zone,
    }
    if dumps:
        watch_list_df = _read_list(spark, watch_list, WATCH_LIST)
        result = scheduled.import_and_report(
            Archive(spark, archive),
            dumps,
            watch_list_df,
            output,
            alias_vault,
            **options,
        )
    else:
        result = write_report(Archive(spark, archive), output, alias_vault, **options)
    print(result.folder)
    _write_or_show(result.tables["headline"])


def count_activity(spark: SparkSession, archive: str) -> None:
    """Refresh the stored monthly message counts per chat and sender."""
    refresh_activity_counts(Archive(spark, archive))


def compact(spark: SparkSession, archive: str, table: str = MESSAGES.name) -> None:
    """Compact a table's accumulated changes into a single directory clustered by key."""
    Archive(spark, archive).compact(_resolve_choice(TABLES_BY_NAME, table))


def obsolete(spark: SparkSession, archive: str, store: FileStore | None = None) -> None:
    """List unused archive directories and superseded exports. They can be deleted once they have no active readers."""
    for folder in Archive(spark, archive).obsolete_folders() + (
        list_superseded_versions(store) if store else []
    ):
        print(folder)


def stream(
    spark: SparkSession,
    job: str,
    archive: str,
    landing: str,
    progress: str,
    file_format: str = "json",
    every: str | None = None,
    delay_hours: int = 72,
    stems: Sequence[str] = KEYWORD_STEMS,
) -> None:
    """Stream from a landing directory. Jobs: channel-posts, group-history, sizes, mentions, coverage, openings."""
    chats = Archive(spark, archive).read(CHATS)
    delay = timedelta(hours=delay_hours)
    jobs = {
        "channel-posts": (CHANNEL_POSTS, ingest.ingest_channel_posts),
        "group-history": (GROUP_HISTORY, ingest.ingest_group_history),
        "sizes": (
            GROUP_HISTORY,
            partial(monitors.follow_conversation_sizes, allowed_delay=delay),
        ),
        "mentions": (CHANNEL_POSTS, partial(monitors.follow_mentions, stems=stems)),
        "coverage": (MESSAGES, partial(monitors.follow_coverage, chats=chats)),
        "openings": (MESSAGES, monitors.follow_openings),
    }
    table, start_query = _resolve_choice(jobs, job)
    start_query(
        read_landing_stream(spark, landing, table, file_format),
        StreamTarget(archive, progress, every),
    ).awaitTermination()


COMMANDS = (
    queries,
    query,
    analyze,
    topics,
    edits,
    audit,
    sql,
    show,
    load,
    write_database,
    validate,
    import_groups,
    import_channels,
    upload_media,
    migrate_media,
    mirror_legacy,
    mirror,
    apply_receipts,
    export,
    refresh,
    report,
    count_activity,
    compact,
    obsolete,
    stream,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the arguments and run the selected command, using the given Spark session or creating one if needed."""
    parser = argparse.ArgumentParser(
        prog="chatlens", description="Analytics and upkeep for chat history archives."
    )
    parser.add_argument(
        "--master", help="Spark master; by default the one given to spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        subparser = subparsers.add_parser(
            _to_kebab_case(command.__name__),
            help=command.__doc__,
            description=command.__doc__,
        )
        subparser.set_defaults(command=command)
        for parameter in inspect.signature(command).parameters.values():
            if parameter.name != "spark":
                subparser.add_argument(
                    f"--{_to_kebab_case(parameter.name)}", **_argparse_kwargs(parameter)
                )
        for store_param in _get_store_params(command):
            subparser.add_argument(
                f"--{store_param}-inventory",
                help="a Parquet listing (folder, name, size) to use for it",
            )
            subparser.add_argument(
                f"--{store_param}-drafts",
                help="where its unfinished files go; by default beside it",
            )
    arguments = vars(parser.parse_args(argv))
    command = arguments.pop("command")
    master = arguments.pop("master")
    if "spark" in inspect.signature(command).parameters:
        arguments["spark"] = spark or build_session(master)
    for store_param in _get_store_params(command):
        inventory_path = arguments.pop(f"{store_param}_inventory")
        drafts_dir = arguments.pop(f"{store_param}_drafts")
        if arguments[store_param]:
            listing = (
                arguments["spark"].read.parquet(inventory_path)
                if inventory_path
                else None
            )
            arguments[store_param] = FileStore(
                arguments["spark"], arguments[store_param], listing, drafts_dir
            )
    command(**arguments)


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")


def _get_store_params(command: Callable) -> list[str]:
    return [
        name
        for name, annotation in inspect.get_annotations(command).items()
        if annotation in (FileStore, FileStore | None)
    ]


def _argparse_kwargs(parameter: inspect.Parameter) -> dict:
    nargs_kwargs = {"nargs": "+"} if parameter.annotation == Sequence[str] else {}
    if parameter.default is inspect.Parameter.empty:
        return {"required": True, **nargs_kwargs}
    if parameter.default is None:
        return {}
    default_kwargs = {"default": parameter.default, "help": "default: %(default)s"}
    if parameter.annotation is bool:
        return {**default_kwargs, "action": argparse.BooleanOptionalAction}
    return default_kwargs | (nargs_kwargs or {"type": parameter.annotation})


def _build_database(url: str, options_file: str | None) -> Database:
    """Create a ``Database``, reading JDBC options from a JSON file to keep credentials out of the process list."""
    return Database(
        url, json.loads(Path(options_file).read_text()) if options_file else {}
    )


def _resolve_choice(choices: dict, name: str):
    if name not in choices:
        raise SystemExit(f"unknown name {name!r}; choose from: {', '.join(choices)}")
    return choices[name]


def _read_list(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read a single-column config list from a Parquet table or a text file with one entry per line."""
    if path.endswith(".parquet"):
        return spark.read.schema(table.ddl).parquet(path)
    return spark.read.text(path).where("value != ''").toDF(*table.columns)


def _make_list_writer(path: str | None) -> Callable[[DataFrame], None] | None:
    return (lambda files: files.write.mode("append").parquet(path)) if path else None


def _write_or_show(df: DataFrame, output: str | None = None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show(truncate=40)
