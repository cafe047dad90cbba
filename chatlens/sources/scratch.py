"""Intermediate results that outlive any executor, kept under ``spark.checkpoint.dir``."""

import tempfile
import uuid
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from chatlens.session import run_concurrently, is_local
from chatlens.sources.folders import HadoopFolder


def checkpoint_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, setting it if needed. Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="chatlens-"))
    return sc.getCheckpointDir()


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly compute a DataFrame and truncate its lineage with a reliable checkpoint."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


class ScratchFolder:
    """A uniquely named temporary directory, created lazily under ``parent`` or the checkpoint directory.

    It is deleted by ``discard`` or, on a best-effort basis, at application shutdown.
    """

    def __init__(self, spark: SparkSession, parent: str | None = None):
        self.spark = spark
        self._parent = parent
        self._name = f"scratch-{uuid.uuid4().hex}"

    @cached_property
    def _folder(self) -> HadoopFolder:
        folder = HadoopFolder(
            self.spark, f"{self._parent or checkpoint_root(self.spark)}/{self._name}"
        )
        folder.file_system.mkdirs(folder.root)
        folder.file_system.deleteOnExit(folder.root)
        return folder

    def path(self, name: str) -> str:
        return f"{self._folder.uri}/{name}"

    def materialize(self, df: DataFrame, *partition_by: str) -> DataFrame:
        """Write a DataFrame to Parquet and read it back.

        Unlike a checkpoint, the result has size statistics. Spark broadcasts it if it is under the broadcast
        threshold and shuffles it otherwise, so joining a small batch does not shuffle the archive.
        """
        path = self.path(uuid.uuid4().hex)
        df.write.partitionBy(*partition_by).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def materialize_all(self, *dfs: DataFrame) -> list[DataFrame]:
        """Materialize independent DataFrames concurrently."""
        return run_concurrently(
            self.spark, [partial(self.materialize, df) for df in dfs]
        )

    def discard(self) -> None:
        """Recursively delete the directory created by this instance."""
        self._folder.file_system.cancelDeleteOnExit(self._folder.root)
        self._folder.file_system.delete(self._folder.root, True)
        del self._folder
