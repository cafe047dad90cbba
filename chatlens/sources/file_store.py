"""Distributed listing and writing of ``<folder>/<name>`` files in a staging area or object store."""

import io
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from chatlens.session import parallelism
from chatlens.sources import file_tasks
from chatlens.sources.folders import HadoopFolder
from chatlens.sources.scratch import ScratchFolder

cloudpickle.register_pickle_by_value(file_tasks)


def repartition_files(files_df: DataFrame, *columns: str) -> DataFrame:
    """Repartition a file listing across all cores.

    Each row is tiny relative to the I/O it triggers, so adaptive query execution, which sizes partitions by
    shuffle bytes, would otherwise coalesce them into a few tasks.
    """
    return files_df.repartition(parallelism(files_df.sparkSession), *columns)


def run_tasks(
    files_df: DataFrame, task: Callable[[file_tasks.Batches], file_tasks.Batches]
) -> None:
    """Run a task that returns no rows on each partition, for its side effects."""
    files_df.mapInArrow(task, "done boolean").write.format("noop").mode("append").save()


class FileStore:
    """A file store rooted at ``path``, on a mounted file system or any storage that Hadoop and PyArrow both support.

    ``inventory`` is a precomputed listing (``folder, name, size``), such as an object store inventory report, that
    replaces directory traversal. Files are written under ``draft_dir`` and renamed into the store once complete, so
    it must be on the same file system. It defaults to the store's parent directory.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        inventory: DataFrame | None = None,
        draft_dir: str | None = None,
    ):
        folder = HadoopFolder(spark, path)
        self.spark = spark
        self.uri = folder.uri
        self._inventory = inventory
        self._draft_dir = (
            draft_dir or (folder.root.getParent() or folder.root).toString()
        )

    @contextmanager
    def drafts(self) -> Iterator[str]:
        """Yield a temporary directory for drafts. It is deleted on exit, including files left by failed tasks."""
        scratch = ScratchFolder(self.spark, self._draft_dir)
        try:
            yield scratch.path("drafts")
        finally:
            scratch.discard()

    def listing(self) -> DataFrame:
        """Return one row per file: ``folder, name, size``.

        Spark's file sources skip empty files and names starting with ``.`` or ``_``, and hold the full listing
        on the driver. Instead, executors list each directory, then repartition the paths to fetch file sizes.
        """
        if self._inventory is not None:
            return self._inventory.select("folder", "name", "size")
        root_df = self.spark.sql("SELECT '' AS path")
        folders_df = root_df.mapInArrow(
            partial(file_tasks.list_children, self.uri, True), "path string"
        )
        files_df = repartition_files(folders_df, "path").mapInArrow(
            partial(file_tasks.list_children, self.uri, False), "path string"
        )
        sizes_df = repartition_files(files_df, "path").mapInArrow(
            partial(file_tasks.measure_files, self.uri), "path string, size bigint"
        )
        return sizes_df.selectExpr(
            "split_part(path, '/', 1) AS folder",
            "split_part(path, '/', 2) AS name",
            "size",
        )

    def put(self, files_df: DataFrame, origin: "FileStore | None" = None) -> DataFrame:
        """Eagerly copy files into the store and return one result row per file.

        ``target`` is the destination ``store_path``. ``source`` is the ``store_path`` in ``origin``, or the file's
        bytes if no origin is given. Results retain the other columns and add ``sha256``, or ``error`` on failure.
        They are materialized before returning, so downstream actions never repeat a copy.
        """
        if origin:
            files_df = repartition_files(files_df, "target")
        passthrough_fields = [
            field for field in files_df.schema if field.name not in ("source", "target")
        ]
        schema = (
            StructType(passthrough_fields)
            .add("sha256", "string")
            .add("error", "string")
        )
        with self.drafts() as drafts_uri:
            copy_task = partial(
                file_tasks.copy_files, self.uri, drafts_uri, origin and origin.uri
            )
            return ScratchFolder(self.spark).materialize(
                files_df.mapInArrow(copy_task, schema)
            )

    def put_text(self, path: str, text: str) -> None:
        """Atomically create or overwrite a small text file."""
        with self.drafts() as drafts_uri:
            file_tasks.WholeFileWriter(self.uri, drafts_uri).write(
                path, io.BytesIO(text.encode())
            )
