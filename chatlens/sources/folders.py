"""Directory utilities for any Hadoop-compatible file system."""

import uuid
from contextlib import suppress

from pyspark.sql import SparkSession


class HadoopFolder:
    """A directory accessed through the Hadoop FileSystem API, so paths resolve as they do in ``spark.read``."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._new_array = spark.sparkContext._gateway.new_array
        hadoop_path = self._path_class(str(path))
        self.file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.root = self.file_system.makeQualified(hadoop_path)
        self.uri: str = self.root.toString()

    def contains(self, name: str) -> bool:
        return self.file_system.exists(self._child(name))

    def names_in(self, folder: str) -> list[str]:
        entries = (
            self.file_system.listStatus(self._child(folder))
            if self.contains(folder)
            else []
        )
        return sorted(entry.getPath().getName() for entry in entries)

    def read_text(self, name: str) -> str:
        stream = self.file_system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small text file, failing if it already exists."""
        stream = self.file_system.create(self._child(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or directory, raising ``FileExistsError`` if the destination exists."""
        target = self._child(new_name)
        self.file_system.mkdirs(target.getParent())
        if self.file_system.exists(target) or not self.file_system.rename(
            self._child(name), target
        ):
            raise FileExistsError(f"{self.uri}/{new_name}")

    def can_concatenate(self) -> bool:
        """Return whether the file system supports native concatenation, as HDFS does without copying data."""
        return self.file_system.hasPathCapability(
            self.root, "fs.capability.paths.concat"
        )

    def concatenate(self, target_name: str, *source_names: str) -> None:
        """Append the source files to the target file."""
        source_paths = self._new_array(self._path_class, len(source_names))
        for index, name in enumerate(source_names):
            source_paths[index] = self._child(name)
        self.file_system.concat(self._child(target_name), source_paths)

    def claim(self, folder: str, name: str, text: str) -> bool:
        """Atomically create a directory containing one file. Return False if another writer created it first.

        A file rename may silently overwrite a concurrent writer's file. A directory rename never does, so
        exactly one concurrent caller reads back its own text.
        """
        temp_dir = f"{folder}.{uuid.uuid4().hex}.draft"
        self.create_text(f"{temp_dir}/{name}", text)
        with suppress(FileExistsError):
            self.rename(temp_dir, folder)
        return self.read_text(f"{folder}/{name}") == text

    def _child(self, name: str):
        return self._path_class(self.root, name)
