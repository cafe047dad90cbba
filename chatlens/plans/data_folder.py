"""Load a data folder as a ``History`` for analysis, or as a sandbox for running jobs in isolation."""

from collections.abc import Callable
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chatlens.functions.files import store_path
from chatlens.jobs.aliases import AliasVault
from chatlens.operators import feeds
from chatlens.operators.history import History
from chatlens.schemas import ALIAS_WORDS, ARCHIVE_TABLES, FEEDS, MEDIA_FILES, Table
from chatlens.session import run_concurrently, is_local, parallelism
from chatlens.sources import file_tasks
from chatlens.sources.archive import Archive
from chatlens.sources.database import Database
from chatlens.sources.dumps import (
    JSON_OUTPUT_OPTIONS,
    json_lines_path,
    read_dump,
    read_landing_stream,
    write_json_lines,
)
from chatlens.sources.file_store import FileStore, run_tasks, repartition_files
from chatlens.sources.folders import HadoopFolder
from chatlens.sources.scratch import ScratchFolder
from chatlens.sources.tables import read_table, read_tables, table_path
from chatlens.streaming.runner import StreamTarget

# URL prefix of object store links, and the substring that identifies legacy store links.
LINK_PREFIX = "https://objects.example.org/archive/"
LEGACY_LINK_PATTERN = "drive.example.com"

# Plans use a public salt so that they are reproducible. Production reports need a secret salt.
PLAN_SALT = "chatlens"


def read_history(spark: SparkSession, data_dir: str) -> History:
    """Load the messages, chats and users tables as a ``History``."""
    return History.of(*read_tables(spark, data_dir, *ARCHIVE_TABLES))


def read_validated(spark: SparkSession, data_dir: str, feed: Table) -> DataFrame:
    """Read and validate a feed, tagging each invalid record with its rejection reason."""
    return feeds.check(read_dump(spark, data_dir, feed), feed)


def read_accepted(spark: SparkSession, data_dir: str, feed: Table) -> DataFrame:
    """Read the feed records that pass validation."""
    return feeds.get_accepted_records(read_validated(spark, data_dir, feed))


def read_listing(spark: SparkSession, data_dir: str, store: str) -> DataFrame:
    """Read the file listing of the ``staging`` or ``bucket`` store from ``media_files``."""
    return (
        read_table(spark, data_dir, MEDIA_FILES)
        .where(F.col("store") == store)
        .drop("store")
    )


class Sandbox:
    """A temporary deployment seeded with a data folder's unmodified rows. It lasts until the application ends."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self.scratch = ScratchFolder(spark)

    def table(self, table: Table) -> DataFrame:
        """Read a table from the data folder."""
        return read_table(self.spark, self.data_dir, table)

    def checked(self, feed: Table) -> DataFrame:
        """Parse and validate a feed, materializing the result to avoid recomputation."""
        return self.scratch.materialize(read_validated(self.spark, self.data_dir, feed))

    @cached_property
    def archive(self) -> Archive:
        """An archive initialized from the data folder's three tables, which are referenced rather than copied."""
        archive = Archive(self.spark, self.scratch.path("archive"))
        archive.attach(
            {table: table_path(self.data_dir, table) for table in ARCHIVE_TABLES}
        )
        return archive

    @cached_property
    def vault(self) -> AliasVault:
        """An initially empty alias vault that uses the data folder's word pool."""
        return AliasVault(
            self.scratch.path("vault"), self.table(ALIAS_WORDS), PLAN_SALT
        )

    @cached_property
    def store(self) -> FileStore:
        """The object store, with its listing taken from ``media_files``. New objects go to a scratch folder."""
        return FileStore(
            self.spark,
            self.scratch.path("store"),
            read_listing(self.spark, self.data_dir, "bucket"),
        )

    @cached_property
    def staging(self) -> FileStore:
        """The staging store, with its listing taken from ``media_files``. Files exist only after ``stage_files``."""
        return FileStore(
            self.spark,
            self.scratch.path("staging"),
            read_listing(self.spark, self.data_dir, "staging"),
        )

    def stage_files(
        self, files: DataFrame | None = None
    ) -> Callable[[DataFrame], None]:
        """Write the files with non-null content to staging.

        Returns a ``release`` hook for the upload job, which can remove only files that this call wrote.
        """
        files = (
            read_listing(self.spark, self.data_dir, "staging")
            if files is None
            else files
        )
        files = files.where("content IS NOT NULL").withColumn(
            "path", store_path("folder", "name")
        )
        copy_tasks = files.selectExpr("path", "path AS target", "content AS source")
        receipts = self.staging.put(repartition_files(copy_tasks, "path"))
        if error := receipts.selectExpr("max(error)").first()[0]:
            raise OSError(f"could not fill the sandbox's staging folder: {error}")

        def release_files(removable_files: DataFrame) -> None:
            to_delete = receipts.join(
                removable_files.select(store_path("folder", "name").alias("path")),
                "path",
                "left_semi",
            )
            run_tasks(
                to_delete.select("path"),
                partial(file_tasks.discard_own_files, self.staging.uri),
            )

        return release_files

    def dump_as_json_lines(self, feed: Table) -> str:
        """Write a feed in the messenger client's JSON Lines format and return the dump folder."""
        write_json_lines(
            self.table(feed), json_lines_path(self.scratch.path("dumps"), feed)
        )
        return self.scratch.path("dumps")

    def empty_database(self) -> Database:
        """Return a new Apache Derby database embedded in the Spark process. No server is started."""
        if not is_local(self.spark):
            raise RuntimeError(
                "executors in other processes cannot see an embedded database; pass a Database"
            )
        database_dir = self.scratch.path("database").removeprefix("file:")
        self.spark._jvm.System.setProperty(
            "derby.stream.error.file", f"{database_dir}.log"
        )
        return Database(f"jdbc:derby:{database_dir};create=true")

    def embedded_database(self) -> Database:
        """Load the three archive tables into an ``empty_database`` and return it."""
        database = self.empty_database()
        first_write, *other_writes = [
            partial(database.write, table, self.table(table))
            for table in reversed(ARCHIVE_TABLES)
        ]
        # Run one write first: the first connection creates the database, which Derby cannot do concurrently.
        first_write()
        run_concurrently(self.spark, other_writes)
        return database

    def replay(
        self,
        table: Table,
        start_query: Callable[[DataFrame, StreamTarget], StreamingQuery],
        num_batches: int = 3,
    ) -> Archive:
        """Replay a table in batches, restarting the streaming query for each, and return the resulting archive.

        Feeds are written as JSON Lines in fetch order. Other tables are written as Parquet, in no particular order.
        """
        df = self.table(table)
        if table in FEEDS:
            min_id, max_id = df.selectExpr(
                "coalesce(min(fetch_id), 0)", "coalesce(max(fetch_id), 0)"
            ).first()
            file_format = "json"
            batch_expr = (
                f"(fetch_id - {min_id}BD) DIV {(max_id - min_id) // num_batches + 1}"
            )
        else:
            file_format = "parquet"
            batch_expr = f"pmod(hash({', '.join(table.key)}), {num_batches})"
        writer = df.withColumn("delivery", F.expr(batch_expr)).write.partitionBy(
            "delivery"
        )
        writer.options(**JSON_OUTPUT_OPTIONS).save(
            self.scratch.path("stream/due"), file_format
        )

        folder = HadoopFolder(self.spark, self.scratch.path("stream"))
        target = StreamTarget(
            self.archive.path,
            f"{folder.uri}/progress",
            state_partitions=parallelism(self.spark),
        )
        for batch_index in range(num_batches):
            if folder.contains(pending_dir := f"due/delivery={batch_index}"):
                folder.rename(pending_dir, f"landing/{batch_index}")
                start_query(
                    read_landing_stream(
                        self.spark, f"{folder.uri}/landing", table, file_format
                    ),
                    target,
                ).awaitTermination()
        return Archive(self.spark, self.archive.path)
