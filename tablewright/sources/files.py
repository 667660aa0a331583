"""File system operations that the DataFrame API does not provide."""

import uuid
from collections.abc import Collection

from pyspark.sql import SparkSession


def listing_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that make parallel file listing use one task per core, not per file."""
    num_tasks = spark.sparkContext.defaultParallelism
    return {"spark.sql.sources.parallelPartitionDiscovery.parallelism": str(num_tasks)}


class Folder:
    """A folder on any file system accessible through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._hadoop_path(path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())
        self._own: set[str] = set()

    @property
    def qualified_path(self) -> str:
        """The folder's absolute path, including the file system scheme."""
        return self._files.makeQualified(self._root).toString()

    @property
    def uri(self) -> str:
        """The `qualified_path` with all special characters percent-encoded."""
        return self._files.makeQualified(self._root).toUri().toASCIIString()

    @property
    def address(self) -> str:
        """The `uri` as Spark scans report it, with non-ASCII characters left unencoded."""
        return self._files.makeQualified(self._root).toUri().toString()

    def names(self) -> list[str]:
        """Return the sorted non-hidden entry names, or an empty list if the folder is missing."""
        if not self._files.exists(self._root):
            return []
        names = (
            status.getPath().getName() for status in self._files.listStatus(self._root)
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._files.open(self._hadoop_path(self._root, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a small file atomically, so readers never see a partial write."""
        temp_path = self._hadoop_path(self._root, f".draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        target_path = self._hadoop_path(self._root, name)
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.path}/{name}")
        self._own.add(name)

    def new_name(self, prefix: str = "") -> str:
        """Generate and track a unique name for an entry that is about to be written."""
        name = prefix + uuid.uuid4().hex
        self._own.add(name)
        return name

    def remove_own(self, keep: Collection[str]) -> None:
        """Delete only the entries created through this instance, except those in `keep`."""
        for name in self._own.difference(keep):
            self._files.delete(self._hadoop_path(self._root, name), True)
        self._own.intersection_update(keep)

    def remove_from_own(self, name: str, files: Collection[str]) -> bool:
        """Delete `files` from subfolder `name` if this instance created it; else return False."""
        if name not in self._own:
            return False
        for file in files:
            self._files.delete(self._hadoop_path(self._root, f"{name}/{file}"), False)
        return True


class TemporaryFolder(Folder):
    """A new folder that is deleted on application exit, unless removed earlier."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        if self._files.exists(self._root):
            raise FileExistsError(path)
        self._files.mkdirs(self._root)
        self._files.deleteOnExit(self._root)

    def remove(self) -> None:
        """Delete the folder immediately."""
        self._files.delete(self._root, True)
        self._files.cancelDeleteOnExit(self._root)
